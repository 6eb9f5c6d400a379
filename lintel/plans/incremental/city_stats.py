"""Listing counts and averages per city, maintained incrementally as listings change, switch city or are withdrawn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from lintel.catalog import query
from lintel.functions.exact_sums import from_units, to_units, unit_exponent
from lintel.functions.numbers import positive_or_null
from lintel.plans.incremental.current import FollowedListings
from lintel.plans.incremental.increments import date_increments
from lintel.plans.warehouse.rules import clean
from lintel.schema import CITY
from lintel.sources.inputs import read_input
from lintel.sources.scratch import create_scratch_folder
from lintel.sources.tables import Table

_AVERAGE_COLUMNS = {"price": "avg_price", "surface_m2": "avg_surface"}


class CityStatistics:
    """Running totals per city, stored as exact integers so that retracting a version leaves no rounding error."""

    def __init__(self, spark: SparkSession, path: str):
        self.listings = FollowedListings(
            spark, f"{path}/listings", [*CITY, *_AVERAGE_COLUMNS], clean
        )
        self.totals = Table(spark, f"{path}/totals")

    def start(self, bronze: DataFrame) -> None:
        """Rebuild the totals from the latest version of each listing in ``bronze``."""
        self.listings.start(bronze)
        self.totals.replace(_add_up(_compute_city_deltas(self.listings.read(), lit(1))))

    def merge(self, updates: DataFrame, batch: str) -> None:
        """Apply ``updates`` to the totals, adding the new current versions and retracting those they supersede."""
        for changes, batch_id in self.listings.merge_for(self.totals, updates, batch):
            combined = self.totals.read().unionByName(
                _compute_city_deltas(changes, col("sign"))
            )
            self.totals.rewrite(_add_up(combined), batch=batch_id)

    def read(self) -> DataFrame:
        """Return each city's current listing count and the means of its positive prices and surface areas."""

        def mean(measure: str) -> Column:
            has_value = (col("measure") == measure) & isnotnull("exponent")
            total = F.sum(when(has_value, from_units(col("units"), col("exponent"))))
            return total / F.sum(when(has_value, col("listings")))

        listing_count = expr(
            "sum(listings) FILTER (WHERE measure = 'price') AS listing_count"
        )
        return (
            self.totals.read()
            .groupBy(*CITY)
            .agg(
                listing_count, *(mean(m).alias(a) for m, a in _AVERAGE_COLUMNS.items())
            )
        )


def _compute_city_deltas(listings: DataFrame, sign: Column) -> DataFrame:
    """Return each listing's delta to its city's totals, one row per measure. A ``sign`` of -1 is a retraction."""
    unpivoted = listings.withColumn("listings", sign).unpivot(
        [*CITY, "listings"], list(_AVERAGE_COLUMNS), "measure", "value"
    )
    value = positive_or_null(col("value"))
    with_exponent = unpivoted.withColumn("exponent", unit_exponent(value))
    return with_exponent.withColumn(
        "units", to_units(value * col("listings"), col("exponent"))
    ).drop("value")


def _add_up(deltas: DataFrame) -> DataFrame:
    grouped = deltas.groupBy(*CITY, "measure", "exponent")
    return grouped.agg(
        F.sum("listings").alias("listings"), F.sum("units").alias("units")
    ).filter("listings <> 0")


@query
def city_stats_incremental(
    spark: SparkSession, data_dir: str, increments: int = 2
) -> DataFrame:
    """Build city statistics from bronze, apply the change feed in ``increments`` batches, and return the result.

    The result matches a full aggregation of the active listings, with no imputation or filtering.
    """
    statistics = CityStatistics(spark, create_scratch_folder(spark, "city-statistics"))
    statistics.start(read_input(spark, data_dir, "raw_listings"))
    for updates, batch in date_increments(
        read_input(spark, data_dir, "listing_updates"), increments
    ):
        statistics.merge(updates, batch)
    return statistics.read()
