"""Change feed monitors for missing values and category drift."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    unix_date,
    when,
)

from lintel.catalog import query
from lintel.functions.text import is_blank, lower_case
from lintel.operators.reshape import explode_variants
from lintel.schema import CATEGORY_COLUMNS, TEXT_COLUMNS
from lintel.sources.inputs import read_input
from lintel.sources.scratch import stage
from lintel.sources.tables import Table, create_scratch_table


def compute_missing_rates(
    updates: DataFrame, baseline_days: int = 7, tolerance: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Compute the missing-value rate per batch date and column, and compare it with a trailing baseline.

    ``is_alert`` flags an increase of more than ``tolerance``. The comparison uses integer arithmetic, so that rounding
    errors cannot trigger an alert exactly at the threshold.
    """
    blank_flags = updates.select(
        "update_id",
        "batch_date",
        *(is_blank(name).alias(name) for name in TEXT_COLUMNS),
    )
    blank_counts = (count_if(name).alias(name) for name in TEXT_COLUMNS)
    daily_counts = (
        blank_flags.distinct()
        .groupBy("batch_date")
        .agg(count("*").alias("row_count"), *blank_counts)
    )
    unpivoted_df = daily_counts.unpivot(
        ["batch_date", "row_count"], list(TEXT_COLUMNS), "column_name", "missing_count"
    )

    baseline_window = (
        Window.partitionBy("column_name")
        .orderBy(unix_date("batch_date"))
        .rangeBetween(-baseline_days, -1)
    )
    row_count = col("row_count")
    missing_count = col("missing_count")
    baseline_rows = F.sum(row_count).over(baseline_window)
    baseline_missing = F.sum(missing_count).over(baseline_window)
    decimal_type = "decimal(38, 0)"
    scaled_increase = (
        missing_count.cast(decimal_type) * baseline_rows
        - baseline_missing.cast(decimal_type) * row_count
    )
    is_alert = (
        scaled_increase * tolerance.denominator
        > row_count.cast(decimal_type) * baseline_rows * tolerance.numerator
    )
    return unpivoted_df.select(
        "batch_date",
        "column_name",
        row_count,
        missing_count,
        (missing_count / row_count).alias("missing_rate"),
        (baseline_missing / baseline_rows).alias("baseline_rate"),
        coalesce(is_alert, lit(False)).alias("is_alert"),
    )


def record_alerts(rates: DataFrame, alerts: Table) -> None:
    """Append the alert rows from ``compute_missing_rates`` that are not already in the table."""
    alerts_df = rates.filter("is_alert")
    alerts.append(
        alerts_df.join(alerts.read(), ["batch_date", "column_name"], "left_anti")
        if alerts.exists()
        else alerts_df
    )


def compute_distribution_drift(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's total variation distance between two DataFrames, and count the values unique to each.

    Case and surrounding spaces are ignored, and all blanks are treated as one category.
    """
    union_df = old_df.select(lit(False).alias("is_new"), *columns).union(
        new_df.select(lit(True), *columns)
    )
    values = union_df.select(
        "is_new",
        explode_variants(
            {"column_name": lit(name), "value": lower_case(name)} for name in columns
        ),
    )
    by_value = values.groupBy("column_name", "value")
    counts = stage(
        by_value.agg(
            count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new")
        )
    )

    old_total, new_total = (
        counts.filter(col("column_name") == columns[0])
        .agg(F.sum("old"), F.sum("new"))
        .first()
    )
    frequency_diff = F.abs(
        try_divide("old", lit(old_total or 0)) - try_divide("new", lit(new_total or 0))
    )

    def build_drift_metrics(name: str) -> dict:
        matches_column = col("column_name") == name
        distance = F.sum(when(matches_column, frequency_diff)) / 2
        return {
            "column_name": lit(name),
            "distance": when(distance > 1, 1.0).otherwise(distance),
            "new_values": count(when(matches_column & (col("old") == 0), col("value"))),
            "lost_values": count(
                when(matches_column & (col("new") == 0), col("value"))
            ),
        }

    return counts.agg(explode_variants(map(build_drift_metrics, columns)))


@query
def quality_alerts_daily(
    spark: SparkSession, data_dir: str, alerts: Table | None = None
) -> DataFrame:
    """Return the daily missing-value rates of the change feed, and append new alerts to the ``alerts`` table.

    An alert fires when a column's missing rate exceeds that of the preceding week by more than ten percentage points.
    Silver would silently impute those values, so a broken export has to be caught here.
    """
    rates = stage(compute_missing_rates(read_input(spark, data_dir, "listing_updates")))
    record_alerts(rates, alerts or create_scratch_table(spark, "alerts"))
    return rates


@query
def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure category drift in the change feed relative to bronze, from which the imputation values are derived.

    ``distance`` is 0 for identical distributions and 1 for disjoint ones. Messages are deduplicated first.
    """
    messages = (
        read_input(spark, data_dir, "listing_updates")
        .select("update_id", *CATEGORY_COLUMNS)
        .distinct()
    )
    return compute_distribution_drift(
        read_input(spark, data_dir, "raw_listings"), messages, CATEGORY_COLUMNS
    )
