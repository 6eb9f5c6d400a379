"""Listing lifecycle reports (entries, price changes and withdrawals) over all versions in bronze and the change feed.

Versions with the same ingestion timestamp are deduplicated with the warehouse's tie-breakers. Every job pre-aggregates
a listing to one row, or one per day or week, before its rows are shuffled to a single task. Rows without an id cannot
be tracked and are excluded.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    floor,
    greatest,
    isnotnull,
    lag,
    lit,
    product,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
)

from lintel.catalog import query
from lintel.functions.text import is_blank
from lintel.operators.dedup import first_per_key
from lintel.operators.joins import join_on
from lintel.operators.quantiles import quantiles
from lintel.operators.reshape import explode_variants
from lintel.operators.skew import fits_one_task
from lintel.plans.incremental.current import newest_first, one_per_moment, read_versions
from lintel.plans.warehouse.rules import DEFAULT_AS_OF, clean
from lintel.plans.warehouse.silver import get_tie_breakers
from lintel.sources.inputs import read_input
from lintel.sources.scratch import stage


def summarize_price_changes(versions: DataFrame) -> DataFrame:
    """Count net price cuts and increases per city, and compute the median cut as a fraction of the initial price."""
    offers = _clean_listing_history(versions, "city", "price").filter(
        "NOT is_withdrawn AND price > 0"
    )
    timestamped_offer = struct("ingestion_timestamp", "price", "city")
    first = F.min(timestamped_offer)
    last = F.max(timestamped_offer)
    per_listing = offers.groupBy("listing_id").agg(
        last["city"].alias("city"), (1 - last["price"] / first["price"]).alias("cut")
    )
    cuts = stage(per_listing.groupBy("city", "cut").agg(count("*").alias("listings")))

    counts = cuts.groupBy("city").agg(
        F.sum("listings").alias("listing_count"),
        expr("sum(IF(cut > 0, listings, 0)) AS cut_count"),
        expr("sum(IF(cut < 0, listings, 0)) AS raised_count"),
    )
    medians = quantiles(
        cuts.filter("cut > 0"),
        ["city"],
        col("cut"),
        {"median_cut": 0.5},
        "listings",
        is_small=fits_one_task(cuts),
    )
    return join_on(counts, medians.drop("value_count"), ["city"], "left")


def compute_market_flow(versions: DataFrame) -> DataFrame:
    """Count each type of inflow and outflow per week and city, based on each listing's end-of-week state."""
    week_start = trunc(to_date("ingestion_timestamp"), "week")
    weekly = versions.filter(~is_blank("listing_id")).withColumn(
        "week_start", week_start
    )
    states = first_per_key(
        weekly,
        ["listing_id", "week_start"],
        [*newest_first(), *get_tie_breakers(["city"])],
    )
    states = clean(
        states.selectExpr(
            "listing_id", "week_start", "city", "NOT is_withdrawn AS is_active"
        )
    )

    window = Window.partitionBy("listing_id").orderBy("week_start")
    is_active = col("is_active")
    was_active = lag("is_active", 1, False).over(window)
    city = col("city")
    old_city = lag("city").over(window)
    has_moved = is_active & was_active & ~city.eqNullSafe(old_city)
    activation_type = when(
        count_if(is_active).over(window) == 1, "new_listings"
    ).otherwise("returned_listings")
    inflow_type = when(has_moved, "moved_in").when(
        is_active & ~was_active, activation_type
    )
    outflow_type = when(has_moved, "moved_out").when(
        was_active & ~is_active, "withdrawn_listings"
    )
    transitions = states.withColumns(
        {"entering": inflow_type, "leaving": outflow_type, "old_city": old_city}
    )

    directions = (("city", "entering", 1), ("old_city", "leaving", -1))
    events = explode_variants(
        {"city": col(city_column), "way": col(flow_column), "change": lit(sign)}
        for city_column, flow_column, sign in directions
    )
    flow_types = (
        "new_listings",
        "returned_listings",
        "moved_in",
        "moved_out",
        "withdrawn_listings",
    )
    flows = (
        transitions.select("week_start", events)
        .filter("way IS NOT NULL")
        .groupBy("week_start", "city")
    )
    return flows.agg(
        *(
            count_if(col("way") == flow_type).alias(flow_type)
            for flow_type in flow_types
        ),
        F.sum("change").alias("net_change"),
    )


def compute_survival_curves(
    versions: DataFrame, observed_from: date, observed_to: date
) -> DataFrame:
    """Compute Kaplan-Meier survival (``still_listed``) per property type for each week with a withdrawal.

    Weeks are numbered from 0, starting on the day a listing was first offered. A listing is at risk only during the
    weeks within the observation period, up to the first withdrawal after that offer.
    """
    timestamp = col("ingestion_timestamp")
    is_withdrawn = col("is_withdrawn")
    observed = _clean_listing_history(versions, "property_type").filter(
        to_date(timestamp) <= observed_to
    )
    daily = observed.groupBy("listing_id", to_date(timestamp).alias("day")).agg(
        F.min(
            when(~is_withdrawn, struct(timestamp.alias("moment"), "property_type"))
        ).alias("offer"),
        F.max(when(is_withdrawn, timestamp)).alias("withdrawal"),
    )
    daily = daily.withColumn(
        "offer", F.min("offer").over(Window.partitionBy("listing_id"))
    )
    offer_date = to_date("offer.moment")
    withdrawal_date = F.min(when(expr("withdrawal > offer.moment"), col("day")))
    intervals = (
        daily.groupBy("listing_id", "offer")
        .agg(withdrawal_date.alias("withdrawn"))
        .select(
            "offer.property_type",
            offer_date.alias("offered"),
            greatest(offer_date, lit(observed_from)).alias("first_day"),
            coalesce("withdrawn", lit(observed_to)).alias("last_day"),
            isnotnull("withdrawn").alias("was_withdrawn"),
        )
        .filter("offered IS NOT NULL AND first_day <= last_day")
    )

    first_week, last_week = (
        floor(datediff(bound, "offered") / 7).cast("int")
        for bound in ("first_day", "last_day")
    )
    events = explode_variants(
        [
            {"week_no": first_week, "joining": lit(1), "withdrawn": lit(False)},
            {
                "week_no": last_week,
                "joining": lit(0),
                "withdrawn": col("was_withdrawn"),
            },
            {"week_no": last_week + 1, "joining": lit(-1), "withdrawn": lit(False)},
        ]
    )
    cumulative_window = Window.partitionBy("property_type").orderBy("week_no")
    weekly_events = intervals.select("property_type", events).groupBy(
        "property_type", "week_no"
    )
    risk_table = weekly_events.agg(
        F.sum(F.sum("joining")).over(cumulative_window).alias("at_risk"),
        count_if("withdrawn").alias("withdrawals"),
    )
    survival_probability = product(1 - try_divide("withdrawals", "at_risk")).over(
        cumulative_window
    )
    return risk_table.filter("withdrawals > 0").withColumn(
        "still_listed", survival_probability
    )


def _clean_listing_history(versions: DataFrame, *columns: str) -> DataFrame:
    deduplicated = one_per_moment(versions, columns)
    return clean(
        deduplicated.select(
            "listing_id", "ingestion_timestamp", "is_withdrawn", *columns
        )
    )


@query
def asking_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of listings with a price cut or increase in each city, and the median cut.

    Cuts signal a slowing market before price levels do. Each listing's last valid price is compared with its first,
    and the listing is attributed to the city of that last version.
    """
    return summarize_price_changes(read_versions(spark, data_dir))


@query
def weekly_market_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly listing inflows and outflows that account for changes in each city's inventory.

    Weeks start on Monday. Updates that do not change the city are ignored, as are withdrawals reversed within the same
    week. A withdrawal is attributed to the city where the listing was last active, so the cumulative sum of
    ``net_change`` equals a city's inventory.
    """
    return compute_market_flow(read_versions(spark, data_dir))


@query
def time_to_withdrawal(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the share of listings still on the market, by property type and weeks since the first offer.

    A mean over withdrawn listings would ignore those still active (right censoring). Withdrawals are known only from
    the start of the change feed, so older listings enter the risk set at their age on that day (left truncation).
    """
    (feed_start,) = (
        read_input(spark, data_dir, "listing_updates").agg(F.min("batch_date")).first()
    )
    return compute_survival_curves(
        read_versions(spark, data_dir), feed_start or as_of, as_of
    )
