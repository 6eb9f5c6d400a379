"""The data dictionary: the warehouse's catalog metadata and the data quality checks on each column."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lintel.catalog import query
from lintel.operators.checks import Check
from lintel.plans.quality.suite import WAREHOUSE_CHECKS
from lintel.plans.warehouse.layout import LAYER_TABLES, NAMESPACE_LAYERS, Warehouse
from lintel.plans.warehouse.refresh import RefreshRun
from lintel.plans.warehouse.rules import DEFAULT_AS_OF, SilverRules
from lintel.sources.inputs import read_input

_METADATA_COLUMNS = ("table_name", "column_name", "data_type", "checks", "parent_table")
_DESCRIPTION_COLUMNS = ("table_description", "column_description")


def build_data_dictionary(
    warehouse: Warehouse, checks: Sequence[Check] = tuple(WAREHOUSE_CHECKS)
) -> DataFrame:
    """Return one row per column of the registered layer tables, with names, types and descriptions from the catalog."""
    entries = [
        entry for table in LAYER_TABLES for entry in _entries(warehouse, table, checks)
    ]
    metadata = pa.Table.from_pylist(
        entries,
        pa.schema(
            dict.fromkeys([*_METADATA_COLUMNS, *_DESCRIPTION_COLUMNS], pa.string())
        ),
    )
    with_row_counts = warehouse.spark.createDataFrame(metadata).join(
        warehouse.row_counts(), "table_name"
    )
    return with_row_counts.select(
        *_METADATA_COLUMNS, "row_count", *_DESCRIPTION_COLUMNS
    )


def _entries(
    warehouse: Warehouse, table: str, checks: Sequence[Check]
) -> Iterator[dict]:
    view = warehouse.view_name(table)
    table_description = warehouse.spark.catalog.getTable(view).description
    for column in warehouse.spark.table(view).schema:
        column_checks = [
            check
            for check in checks
            if (check.table, check.column) == (table, column.name)
        ]
        yield {
            "table_name": table,
            "column_name": column.name.lower(),
            "data_type": column.dataType.simpleString().removesuffix("_ntz"),
            "checks": ",".join(sorted(check.kind for check in column_checks)) or None,
            "parent_table": next(
                (check.parent[0] for check in column_checks if check.parent), None
            ),
            "table_description": table_description,
            "column_description": column.metadata.get("comment"),
        }


@query
def warehouse_data_dictionary(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build and register a warehouse, and list every column with its type, checks, parent table and description.

    The descriptions match the output of SQL ``DESCRIBE``. The views are registered in a temporary namespace that is
    dropped afterwards, so the views of an existing warehouse are unaffected.
    """
    namespace = f"lintel_{uuid.uuid4().hex}"
    warehouse = replace(
        Warehouse.in_scratch(spark),
        namespaces=dict.fromkeys(NAMESPACE_LAYERS, namespace),
    )
    warehouse.table("bronze").replace(read_input(spark, data_dir, "raw_listings"))
    RefreshRun(warehouse, SilverRules(as_of)).run(["silver", "gold"])
    try:
        warehouse.register()
        return build_data_dictionary(warehouse)
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {namespace} CASCADE")
