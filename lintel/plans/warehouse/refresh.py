"""Warehouse refresh: run bronze, silver, gold and the data quality checks in order, resumable at each layer."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lintel.catalog import query
from lintel.operators.checks import Check, ChecksFailed, count_failures
from lintel.operators.columns import utc_now
from lintel.plans.quality.suite import WAREHOUSE_CHECKS
from lintel.plans.warehouse.bronze import load_bronze, restore_landing_folder
from lintel.plans.warehouse.gold import build_gold
from lintel.plans.warehouse.layout import (
    GOLD_TABLES,
    LAYER_TABLES,
    Warehouse,
    require_settings,
)
from lintel.plans.warehouse.rules import DEFAULT_AS_OF, SilverRules
from lintel.plans.warehouse.silver import build_silver
from lintel.sources.files import Folder
from lintel.sources.inputs import read_input

log = logging.getLogger(__name__)

# Layers in execution order, mapped to the tables they write.
LAYERS = {
    "bronze": ("bronze",),
    "silver": ("silver",),
    "gold": GOLD_TABLES,
    "checks": ("check_results",),
}


class RunStopped(Exception):
    """Raise from ``before_table`` to stop a run intentionally, for example at a deadline. Never retried."""


@dataclass(frozen=True)
class RefreshRun:
    """A single warehouse refresh. Rerunning with the same ``run_id`` resumes it instead of starting over.

    Silver is built from the ``bronze`` DataFrame if provided, otherwise from the warehouse's bronze table.
    The ``before_table`` hook is called with each table's name just before that table is built.

    The four gold tables are always published atomically. A ``gated`` run validates each layer as soon as it is built
    and publishes the star schema only if all non-bronze checks pass. Otherwise it raises ``ChecksFailed`` and the
    previous version stays published. The ``before_checks`` hook is called with the layer name before each gate.
    """

    warehouse: Warehouse
    rules: SilverRules | None = None
    source: str | None = None
    bronze: DataFrame | None = None
    drop_copies: bool = False
    keep_unknown_columns: bool = False
    keep_outliers: bool = False
    checks: Sequence[Check] = tuple(WAREHOUSE_CHECKS)
    stop_on_failed_checks: bool = False
    gated: bool = False
    retries: int = 1
    retry_delay_seconds: float = 0
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    before_table: Callable[[str], None] = lambda name: None
    before_checks: Callable[[str], None] = lambda layer: None

    def run(self, layers: Sequence[str] = tuple(LAYERS)) -> list[str]:
        """Build the requested ``layers`` that this run has not yet completed, and return their names.

        If a layer exhausts its retries, its error is raised and downstream layers do not run.
        """
        self._check_settings(layers)
        layers = [
            layer
            for layer in LAYERS
            if layer in layers and not (self.gated and layer == "checks")
        ]
        built_layers = []
        for layer in layers:
            if self._is_finished(layer):
                log.info("Run %s: %s is already finished", self.run_id, layer)
            else:
                self._build_with_retries(layer)
                self._record_finished(layer)
                built_layers.append(layer)
            if self.gated:
                self._gate(layer, is_first=layer == layers[0])
            if layer == "gold":
                self.warehouse.publish_star(self.run_id)
        if "checks" in layers:
            self._apply_failure_policy()
        return built_layers

    def _check_settings(self, layers: Sequence[str]) -> None:
        if unknown_layers := set(layers) - set(LAYERS):
            raise ValueError(f"Unknown layers: {', '.join(sorted(unknown_layers))}")
        required = {"target": self.warehouse.root}
        if "bronze" in layers:
            required["source"] = self.source
        if "silver" in layers:
            required["as_of"] = self._as_of
        require_settings(**required)
        for entry in self._entries():
            if self._as_of and entry["as_of"] not in (None, self._as_of):
                raise ValueError(
                    f"Run {self.run_id} was started as of {entry['as_of']}, not {self._as_of}"
                )

    def _build_with_retries(self, layer: str) -> None:
        for retries_left in range(self.retries, -1, -1):
            try:
                return self._build(layer)
            except Exception as error:
                if isinstance(error, RunStopped) or not retries_left:
                    raise
                log.warning(
                    "Run %s: %s failed and will be tried again: %s",
                    self.run_id,
                    layer,
                    error,
                )
                time.sleep(self.retry_delay_seconds)

    def _build(self, layer: str) -> None:
        warehouse = self.warehouse
        if layer == "gold":
            build_gold(warehouse, before_table=self.before_table, publish=False)
            return
        self.before_table(*LAYERS[layer])
        if layer == "bronze":
            load_bronze(
                warehouse,
                self.source,
                drop_copies=self.drop_copies,
                keep_unknown_columns=self.keep_unknown_columns,
            )
        elif layer == "silver":
            bronze = (
                warehouse.table("bronze").read() if self.bronze is None else self.bronze
            )
            build_silver(
                warehouse, bronze, self.rules, keep_outliers=self.keep_outliers
            )
        else:
            check_warehouse(warehouse, self.checks, self.bronze)

    def _gate(self, layer: str, is_first: bool) -> None:
        """Run a layer's quality gate and save the results. A run's first gate also checks the upstream layers."""
        self.before_checks(layer)
        table_names = [
            name
            for step in _layers_through(layer)
            if is_first or step == layer
            for name in LAYERS[step]
        ]
        if checks := [check for check in self.checks if check.table in table_names]:
            check_warehouse(self.warehouse, checks, self.bronze, append=not is_first)
            if failed_checks := [
                row
                for row in self._failed_checks(table_names)
                if row.table_name != "bronze"
            ]:
                raise ChecksFailed(list(map(_format_check_name, failed_checks)))

    def _apply_failure_policy(self) -> None:
        if (
            failed_checks := self._failed_checks(LAYER_TABLES)
        ) and self.stop_on_failed_checks:
            raise ChecksFailed(list(map(_format_check_name, failed_checks)))

    def _failed_checks(self, table_names: Sequence[str]) -> list[Row]:
        results_df = self.warehouse.table("check_results").read()
        failed_checks = results_df.filter(
            ~col("passed") & col("table_name").isin(*table_names)
        ).collect()
        for row in failed_checks:
            log.warning(
                "%s.%s fails %s: %d",
                row.table_name,
                row.column_name,
                row.check_name,
                row.failures,
            )
        return failed_checks

    @property
    def _as_of(self) -> str | None:
        return self.rules.as_of.isoformat() if self.rules and self.rules.as_of else None

    @property
    def _journal(self) -> Folder:
        return self.warehouse.folder(f"_runs/{self.run_id}")

    def _entries(self) -> list[dict]:
        journal = self._journal
        return [
            journal.read_json(name)
            for name in journal.names()
            if name.endswith(".json")
        ]

    def _versions_through(self, layer: str) -> dict[str, int]:
        return {
            name: self.warehouse.table(name).version
            for step in _layers_through(layer)
            for name in LAYERS[step]
        }

    def _is_finished(self, layer: str) -> bool:
        """Return whether the layer completed and neither its tables nor any upstream tables have changed since."""
        recorded_versions = [
            entry["versions"] for entry in self._entries() if entry["layer"] == layer
        ]
        return (
            bool(recorded_versions)
            and self._versions_through(layer) in recorded_versions
        )

    def _record_finished(self, layer: str) -> None:
        entry = {
            "layer": layer,
            "as_of": self._as_of,
            "versions": self._versions_through(layer),
        }
        self._journal.write_json(f"{utc_now():%Y%m%dT%H%M%S%f}-{layer}.json", entry)
        log.info("Run %s: finished %s", self.run_id, layer)


def _layers_through(layer: str) -> list[str]:
    return list(LAYERS)[: list(LAYERS).index(layer) + 1]


def _format_check_name(result: Row) -> str:
    return f"{result.table_name}.{result.column_name} {result.check_name}"


def check_warehouse(
    warehouse: Warehouse,
    checks: Sequence[Check],
    bronze: DataFrame | None = None,
    append: bool = False,
) -> DataFrame:
    """Run ``checks`` on the current tables, whether published or not.

    Overwrite the results table, or add to it if ``append`` is set, and return its full contents.
    """
    tables = {} if bronze is None else {"bronze": bronze}
    table_names = {check.table for check in checks} | {
        check.parent[0] for check in checks if check.parent
    }
    tables |= {
        name: warehouse.table(name).read() for name in table_names - tables.keys()
    }
    results_table = warehouse.table("check_results")
    (results_table.append if append else results_table.replace)(
        count_failures(tables, checks)
    )
    return results_table.read()


def build_run_report(warehouse: Warehouse) -> DataFrame:
    """Return row counts per existing layer table and failure counts per check, as ``measure`` and ``amount``."""
    counts_df = warehouse.row_counts().selectExpr(
        "table_name", "'*' AS column_name", "'rows' AS measure", "row_count AS amount"
    )
    results_df = warehouse.table("check_results").read()
    return counts_df.union(
        results_df.select("table_name", "column_name", "check_name", "failures")
    )


def full_refresh(
    spark: SparkSession, source: str, target: str, as_of: date
) -> DataFrame:
    """Rebuild the warehouse at ``target`` from the CSV files in ``source`` and return the run report."""
    warehouse = Warehouse(spark, target)
    RefreshRun(warehouse, SilverRules(as_of), source).run()
    return build_run_report(warehouse)


def compute_segment_totals(warehouse: Warehouse) -> DataFrame:
    """Aggregate listing count, total price and total days on market by country and price segment."""
    gold_tables = warehouse.star_tables()
    facts_df = gold_tables["fact_listings"].join(
        gold_tables["dim_location"].select("location_key", "country"), "location_key"
    )
    return facts_df.groupBy("country", "price_segment").agg(
        count("*").alias("listing_count"),
        F.sum("price").alias("total_price"),
        F.sum("days_on_market").alias("total_days_on_market"),
    )


@query
def warehouse_full_refresh(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build all layers from the source CSV files and report row counts and check failures.

    Each layer reads the table written by the previous one. The data quality checks run last and are non-blocking, so
    the report covers both what was built and its quality.
    """
    return full_refresh(
        spark,
        restore_landing_folder(spark, data_dir),
        Warehouse.in_scratch(spark).root,
        as_of,
    )


@query
def warehouse_resume(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Simulate recovery: interrupt a run halfway through gold, resume it and return the segment totals.

    The resumed run finds silver marked complete in the journal and builds only gold. Its totals by country and price
    segment match those of an uninterrupted run.
    """

    def stop_before_large_tables(name: str) -> None:
        if name in ("dim_property", "fact_listings"):
            raise RunStopped(f"Stopped before {name}")

    warehouse = Warehouse.in_scratch(spark)
    refresh = RefreshRun(
        warehouse,
        SilverRules(as_of),
        bronze=read_input(spark, data_dir, "raw_listings"),
    )
    with suppress(RunStopped):
        replace(refresh, before_table=stop_before_large_tables).run(["silver", "gold"])
    refresh.run(["silver", "gold"])
    return compute_segment_totals(warehouse)
