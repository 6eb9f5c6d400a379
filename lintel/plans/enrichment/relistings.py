"""Entity resolution for homes that are relisted under new listing ids.

Two listings are linked if they share a location and property attributes and are close in surface area, date and price.
Each connected component is one home. To avoid pairwise comparison, listings are bucketed into grid cells small enough
that all listings in a cell are linked, and only neighbouring cells are compared.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    exists,
    floor,
    log,
    struct,
    unix_date,
    xxhash64,
)

from lintel.catalog import query
from lintel.functions.numbers import positive_or_null
from lintel.operators.components import connected_components
from lintel.operators.joins import join_on
from lintel.operators.proximity import neighbours
from lintel.sources.scratch import stage
from lintel.sources.star import Star

_ATTRIBUTES = ["property_type", "num_rooms", "floor", "year_built"]
_BLOCKING_KEYS = ["location_key", *_ATTRIBUTES]
_CELL_KEYS = [*_BLOCKING_KEYS, "surface_m2", "period", "band"]


@dataclass(frozen=True)
class LinkRule:
    """Tolerances for linking two listings. The lower price must be at least ``price_ratio`` times the higher."""

    surface_gap: int = 1
    days_gap: int = 60
    price_ratio: Fraction = Fraction(19, 20)


def resolve_homes(star: Star, rule: LinkRule = LinkRule()) -> DataFrame:
    """Return each listing with its home's key (the smallest listing key), listing count and first listing date."""
    # Price bands are slightly narrower than the allowed ratio, so rounding cannot put unlinked prices in one band.
    band_width = -math.log(rule.price_ratio) * (1 - 1e-6)
    grid_cols = {
        "period": floor(unix_date("listing_date") / (rule.days_gap + 1)),
        "band": floor(log(positive_or_null(col("price"))) / band_width),
    }
    joined = star.unambiguous(properties=_ATTRIBUTES, dates=["listing_date"])
    listings = stage(
        joined.withColumns(grid_cols).select(
            "listing_key", *_CELL_KEYS, "listing_date", "price"
        )
    )

    cells = stage(_aggregate_cells(listings.dropna(subset=_CELL_KEYS)))
    components = join_on(
        cells, connected_components(_find_linked_cells(cells, rule)), ["node"], "left"
    )
    relisted_cells = components.filter("component IS NOT NULL OR listings > 1").drop(
        "days"
    )
    member_cells = stage(
        relisted_cells.withColumn("component", coalesce("component", "node"))
    )
    homes = member_cells.groupBy("component").agg(
        F.min("node").alias("home_key"),
        F.sum("listings").alias("home_listings"),
        F.min("first_day").alias("first_listed"),
    )
    return join_on(
        listings, join_on(member_cells, homes, ["component"]), _CELL_KEYS, "left"
    ).selectExpr(
        "listing_key",
        "coalesce(home_key, listing_key) AS home_key",
        "coalesce(home_listings, 1) AS home_listings",
        "coalesce(first_listed, listing_date) AS first_listed",
    )


def _aggregate_cells(listings: DataFrame) -> DataFrame:
    """Return one row per grid cell with its daily price ranges, using its smallest listing key as the node id."""
    daily_stats = listings.groupBy(*_CELL_KEYS, "listing_date").agg(
        F.min("listing_key").alias("node"),
        count("*").alias("listings"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    )
    return daily_stats.groupBy(*_CELL_KEYS).agg(
        F.min("node").alias("node"),
        F.sum("listings").alias("listings"),
        F.min("listing_date").alias("first_day"),
        collect_list(struct("listing_date", "low", "high")).alias("days"),
    )


def _find_linked_cells(cells: DataFrame, rule: LinkRule) -> DataFrame:
    """Return the edges between cells with linked listings. Only each day's min and max prices need comparing."""

    def meets_price_ratio(a: Column, b: Column) -> Column:
        return (
            a["high"] * rule.price_ratio.denominator
            >= b["low"] * rule.price_ratio.numerator
        )

    def is_linked(a: Column, b: Column) -> Column:
        days_apart = F.abs(datediff(a["listing_date"], b["listing_date"]))
        return (
            (days_apart <= rule.days_gap)
            & meets_price_ratio(a, b)
            & meets_price_ratio(b, a)
        )

    max_distances = {"surface_m2": max(rule.surface_gap, 0.5), "period": 1, "band": 2}
    candidate_pairs = neighbours(
        cells.drop("listings", "first_day"), _BLOCKING_KEYS, max_distances
    ).filter("node < other.node")
    edges = candidate_pairs.filter(
        exists("days", lambda a: exists("other.days", lambda b: is_linked(a, b)))
    )
    return edges.select(
        xxhash64(*_BLOCKING_KEYS).alias("block"),
        col("node").alias("a"),
        col("other.node").alias("b"),
    )


@query
def relisting_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings by home to detect relistings that deduplicating by id would miss.

    Listings are linked if location, type, rooms, floor and year built match and they are within one square metre,
    sixty days and five percent in price. ``first_listed`` shows how long a home has really been on the market.
    """
    return resolve_homes(Star.read(spark, data_dir))
