"""Convert asking prices to euros, so that averages don't mix currencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    desc,
    explode,
    inline_outer,
    lit,
    sequence,
    struct,
    when,
)

from lintel.catalog import query
from lintel.functions.money import parse_money
from lintel.functions.numbers import positive_or_null
from lintel.operators.dedup import first_per_key
from lintel.operators.joins import lookup
from lintel.sources.inputs import read_input

BASE_CURRENCY = "EUR"


def forward_fill_daily_rates(rates: DataFrame, max_age_days: int = 7) -> DataFrame:
    """Return the latest valid rate per currency and ``day``, forward-filled for at most ``max_age_days``.

    Exploding each rate over the days it covers turns an as-of join into an equi-join.
    """
    valid_rates = rates.withColumn(
        "rate", positive_or_null(col("eur_per_unit"))
    ).filter("rate IS NOT NULL")
    exploded_rates = valid_rates.withColumn(
        "age", explode(sequence(lit(0), lit(max_age_days)))
    )
    daily_rates = exploded_rates.withColumn("day", date_add("rate_date", "age"))
    latest_rates = first_per_key(
        daily_rates, ["currency", "day"], ["age", desc("published_at"), desc("rate")]
    )
    return latest_rates.select("currency", "day", "rate_date", "rate")


def convert_prices_to_eur(listings: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert each parseable price at its ingestion date's rate. Rows without a rate get a null ``price_eur``."""
    money = parse_money(col("price"))
    price_struct = struct(
        money.amount.alias("amount"),
        coalesce(money.currency, lit(BASE_CURRENCY)).alias("currency"),
    )
    # The generator makes the filter and the join key reuse the parsed values instead of parsing the string again.
    parsed = listings.select(
        "listing_id", "ingestion_timestamp", inline_outer(array(price_struct))
    )
    with_day = parsed.filter("amount IS NOT NULL").withColumn(
        "day", col("ingestion_timestamp").cast("date")
    )
    with_rates = lookup(
        with_day, forward_fill_daily_rates(rates), ["currency", "day"]
    ).drop("day")
    rate = when(col("currency") == BASE_CURRENCY, 1.0).otherwise(col("rate"))
    rate_date = when(col("currency") != BASE_CURRENCY, col("rate_date"))
    return with_rates.withColumns(
        {"rate_date": rate_date, "rate": rate, "price_eur": col("amount") * rate}
    )


@query
def price_in_euro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parseable bronze price in euros, with the exchange rate applied.

    Prices without a currency default to euros. Rates are forward-filled for up to a week to cover weekends and
    holidays; future rates are never used.
    """
    return convert_prices_to_eur(
        read_input(spark, data_dir, "raw_listings"),
        read_input(spark, data_dir, "fx_rates"),
    )
