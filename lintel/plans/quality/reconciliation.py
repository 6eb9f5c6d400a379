"""Reconcile the warehouse layers to verify that no listing was dropped or duplicated.

The declared checks validate one table or key at a time. A gold layer built from stale silver data would pass all of
them, but would fail reconciliation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, zeroifnull

from lintel.catalog import query
from lintel.operators.reshape import explode_variants, union_all
from lintel.plans.warehouse.layout import Warehouse
from lintel.plans.warehouse.refresh import RefreshRun
from lintel.plans.warehouse.rules import DEFAULT_AS_OF, SilverRules
from lintel.schema import LOCATION_COLUMNS
from lintel.sources.inputs import read_input


def reconcile(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Compare control totals between consecutive layers.

    Returns one row per ``balance`` with the upstream total (``expected``), the downstream total (``found``) and
    ``is_balanced``. The warehouse must have been built with its outliers kept, since they account for the listings
    excluded from silver.
    """

    def read_table(name: str) -> DataFrame:
        return warehouse.table(name).read()

    silver = read_table("silver")
    count_expr = "count(*)"
    fact_totals = {
        "fact_rows": count_expr,
        "fact_surface": "sum(surface_m2)",
        "fact_days_on_market": "sum(days_on_market)",
    }
    control_totals = [
        _aggregate_balance_side(
            bronze.select("listing_id").distinct(), "expected", listings=count_expr
        ),
        _aggregate_balance_side(silver, "found", listings=count_expr),
        _aggregate_balance_side(read_table("outliers"), "found", listings=count_expr),
        _aggregate_balance_side(
            silver,
            "expected",
            **fact_totals,
            property_rows=count_expr,
            located_listings=count_expr,
        ),
        _aggregate_balance_side(
            silver.select(*LOCATION_COLUMNS).distinct(),
            "expected",
            location_rows=count_expr,
        ),
        _aggregate_balance_side(
            silver.select("listing_date").distinct(), "expected", time_rows=count_expr
        ),
        _aggregate_balance_side(read_table("fact_listings"), "found", **fact_totals),
        _aggregate_balance_side(
            read_table("dim_property"), "found", property_rows=count_expr
        ),
        _aggregate_balance_side(
            read_table("dim_location"), "found", location_rows=count_expr
        ),
        _aggregate_balance_side(
            read_table("dim_location"),
            "found",
            located_listings="sum(listing_count_neighborhood)",
        ),
        _aggregate_balance_side(read_table("dim_time"), "found", time_rows=count_expr),
    ]
    balances = (
        union_all(control_totals)
        .groupBy("balance")
        .pivot("side", ["expected", "found"])
        .sum("amount")
    )
    return balances.withColumn("is_balanced", col("expected") == col("found"))


def _aggregate_balance_side(
    table: DataFrame, side: str, **aggregates: str
) -> DataFrame:
    """Compute a table's contribution to one side of each named balance."""
    return table.agg(
        explode_variants(
            {
                "balance": lit(balance),
                "side": lit(side),
                "amount": zeroifnull(expr(aggregate)),
            }
            for balance, aggregate in aggregates.items()
        )
    )


@query
def warehouse_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build silver and gold, and reconcile each stored layer with its upstream layer.

    Every bronze listing must be in silver or the outliers table, and gold must match silver's row counts and totals.
    """
    warehouse = Warehouse.in_scratch(spark)
    bronze = read_input(spark, data_dir, "raw_listings")
    RefreshRun(warehouse, SilverRules(as_of), bronze=bronze, keep_outliers=True).run(
        ["silver", "gold"]
    )
    return reconcile(warehouse, bronze)
