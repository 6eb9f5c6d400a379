"""Run data quality checks on a table before publishing it to analysts."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from lintel.catalog import query
from lintel.operators.checks import Check, ChecksFailed, Tables, with_failed_checks
from lintel.operators.reshape import literal_rows
from lintel.plans.quality.suite import (
    GOLD_FACT_CHECKS,
    MART_FACT_CHECKS,
    read_tables_for_checks,
)
from lintel.plans.warehouse.layout import Warehouse
from lintel.session import run_in_parallel
from lintel.sources.tables import Table, create_scratch_table

log = logging.getLogger(__name__)

POLICIES = ("report", "stop", "quarantine")


@dataclass(frozen=True)
class CheckedRows:
    """Rows annotated with ``broken_checks``, and the names of the checks that failed on at least one row."""

    rows: DataFrame
    failed_checks: list[str]

    @classmethod
    def of(cls, tables: Tables, checks: Sequence[Check]) -> CheckedRows:
        """Run ``checks``, which must all target the same table."""
        checked_df = with_failed_checks(tables, checks)
        failures = (
            checked_df.select(explode("broken_checks").alias("name"))
            .distinct()
            .collect()
        )
        return cls(checked_df, sorted(row.name for row in failures))

    def publish(
        self, target: Table, policy: str, quarantine: Table | None = None
    ) -> None:
        """Overwrite ``target`` with the rows, handling failed checks according to ``policy``.

        ``report`` logs the failures and publishes all rows. ``stop`` raises ``ChecksFailed`` and leaves the target
        unchanged. ``quarantine`` writes the invalid rows to ``quarantine`` and then publishes the valid ones.
        """
        if policy not in POLICIES:
            raise ValueError(
                f"The policy must be one of {', '.join(POLICIES)}, not {policy!r}"
            )
        if policy == "quarantine" and quarantine is None:
            raise ValueError("The quarantine policy needs a quarantine table")
        if self.failed_checks and policy == "stop":
            raise ChecksFailed(self.failed_checks)
        if self.failed_checks:
            log.warning(
                "Publishing under %r although checks failed: %s",
                policy,
                ", ".join(self.failed_checks),
            )
        df = self.rows
        if policy == "quarantine":
            quarantine.replace(df.filter("size(broken_checks) > 0"))
            df = df.filter("size(broken_checks) = 0")
        target.replace(df.drop("broken_checks"))


def publish_facts(warehouse: Warehouse, policy: str) -> None:
    """Validate the gold facts and write ``published_facts`` and ``quarantined_facts`` according to ``policy``."""
    checked = CheckedRows.of(warehouse.star_tables(), GOLD_FACT_CHECKS)
    checked.publish(
        warehouse.table("published_facts"), policy, warehouse.table("quarantined_facts")
    )


@query
def quality_gated_publish(
    spark: SparkSession, data_dir: str, policies: Sequence[str] = POLICIES
) -> DataFrame:
    """Publish the stored facts to a separate target per policy, and count the published and quarantined rows.

    The fact checks run once, before anything is published. The counts show how many rows each policy would exclude.
    """
    checked = CheckedRows.of(
        read_tables_for_checks(spark, data_dir, MART_FACT_CHECKS), MART_FACT_CHECKS
    )

    def count_rows(table: Table) -> Column:
        return lit(table.read().count() if table.exists() else 0).cast("bigint")

    def publish(policy: str) -> dict:
        target = create_scratch_table(spark, "published")
        quarantine = create_scratch_table(spark, "quarantine")
        with suppress(ChecksFailed):
            checked.publish(target, policy, quarantine)
        return {
            "policy": policy,
            "failed_checks": len(checked.failed_checks),
            "published_rows": count_rows(target),
            "quarantined_rows": count_rows(quarantine),
        }

    return literal_rows(
        spark,
        run_in_parallel(spark, *(partial(publish, policy) for policy in policies)),
    )
