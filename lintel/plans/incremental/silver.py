"""Incremental silver refresh that matches a full rebuild without rereading bronze.

Imputed values depend on all listings, so a batch can also affect rows that it does not contain. The value counts behind
the medians and modes are therefore persisted and updated with each change. Only updated listings and listings whose
imputed values changed are written to silver.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lintel.catalog import query
from lintel.operators.bounds import within_bounds
from lintel.operators.impute import FillValues, merge_value_counts
from lintel.plans.incremental.current import FollowedListings
from lintel.plans.incremental.increments import date_increments
from lintel.plans.warehouse.rules import DEFAULT_AS_OF, SilverRules
from lintel.plans.warehouse.silver import with_metrics
from lintel.schema import ATTRIBUTE_COLUMNS
from lintel.sources.buckets import force_bucketed_scan
from lintel.sources.inputs import read_input
from lintel.sources.keyed_tables import KEY_HASH, RETIRED, KeyedTable
from lintel.sources.scratch import create_scratch_folder, scratch_scope
from lintel.sources.tables import Table


class IncrementalSilver:
    """A silver table and the state needed to refresh it incrementally, stored under one directory."""

    def __init__(self, spark: SparkSession, path: str, rules: SilverRules):
        self.rules = rules
        self.imputer = rules.imputer
        self.listings = FollowedListings(
            spark, f"{path}/typed_listings", ATTRIBUTE_COLUMNS, rules.clean
        )
        self.counts = Table(spark, f"{path}/value_counts")
        self.fill_values = Table(spark, f"{path}/fill_values")
        self.silver = KeyedTable(spark, f"{path}/listings", ["listing_id"])

    def start(self, bronze: DataFrame) -> None:
        """Run a full build of silver and its state. This is the only time bronze is read."""
        self.listings.start(bronze)
        typed_listings = self.listings.table.read_hashed()
        self.counts.replace(self.imputer.count_values(typed_listings))
        valid_listings = self.imputer.fill(typed_listings, self._refit()).filter(
            within_bounds(self.rules.bounds)
        )
        with force_bucketed_scan(bronze.sparkSession):
            self.silver.replace(
                with_metrics(valid_listings, self.rules.as_of, col(KEY_HASH)),
                notes=self._notes(),
            )

    def merge(self, updates: DataFrame, batch: str) -> None:
        """Update the listings, the value counts and silver, in that order. A retry runs only the unfinished steps."""
        for _ in self.merge_steps(updates, batch):
            pass

    def merge_steps(self, updates: DataFrame, batch: str) -> Iterator[str]:
        """Like ``merge``, but yield each batch ID once applied: any pending from an earlier run, then this one."""
        if (
            as_of := self.silver.stored.notes().get("as_of")
        ) != self.rules.as_of.isoformat():
            raise ValueError(
                f"Silver was started as of {as_of}; start it again to move it to {self.rules.as_of}"
            )
        for changes, batch_id in self.listings.merge_for(
            self.silver.stored, updates, batch
        ):
            count_deltas = self.imputer.count_values(changes, col("sign"))
            self.counts.rewrite(
                merge_value_counts(self.counts.read().unionByName(count_deltas)),
                batch=batch_id,
            )
            self.silver.apply_changes(
                self._outdated_rows(changes), batch=batch_id, notes=self._notes()
            )
            yield batch_id

    def read(self) -> DataFrame:
        """Return the current silver rows."""
        return self.silver.read()

    def _outdated_rows(self, changes: DataFrame) -> DataFrame:
        """Recompute rows whose source or imputed values changed, marking withdrawn or out-of-bounds ones as retired."""
        old_fills = FillValues.load(
            self.fill_values, self.silver.stored.notes()["fill_values"]
        )
        new_fills = self._refit()
        all_listings = self.listings.table.read().withColumn("is_change", lit(False))
        changed = (
            changes.filter(~col(RETIRED))
            .drop(RETIRED, "sign")
            .withColumn("is_change", lit(True))
        )
        with_nulls = all_listings.filter(
            " OR ".join(f"{name} IS NULL" for name in self.imputer.rules)
        )
        compared = self.imputer.compare(
            with_nulls.unionByName(changed), old_fills, new_fills, "fill_has_moved"
        )
        # A listing can be in both inputs. Keep the with_nulls row if its imputed values differ, else the changed row.
        reimputed = self.imputer.fill(
            compared.filter("fill_has_moved <> is_change"), new_fills
        )
        is_retired = col("is_withdrawn") | ~within_bounds(self.rules.bounds)
        return with_metrics(reimputed, self.rules.as_of, is_retired.alias(RETIRED))

    def _refit(self) -> FillValues:
        with scratch_scope():
            self.imputer.fit_counts(self.counts.read()).save(self.fill_values)
        return FillValues.load(self.fill_values)

    def _notes(self) -> dict:
        return {
            "as_of": self.rules.as_of.isoformat(),
            "fill_values": self.fill_values.version,
        }


@query
def silver_incremental_refresh(
    spark: SparkSession, data_dir: str, increments: int = 2, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build silver, apply the change feed in ``increments`` batches, and return the final rows.

    The result matches a full rebuild from the active listings, including listings that were never updated but whose
    nulls are now imputed with a different median or mode.
    """
    silver = IncrementalSilver(
        spark, create_scratch_folder(spark, "silver"), SilverRules(as_of)
    )
    silver.start(read_input(spark, data_dir, "raw_listings"))
    for updates, batch in date_increments(
        read_input(spark, data_dir, "listing_updates"), increments
    ):
        silver.merge(updates, batch)
    return silver.read()
