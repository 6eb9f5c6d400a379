"""Warehouse storage layout: one namespace per layer under a root directory."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from lintel.operators.reshape import union_all
from lintel.plans.warehouse.descriptions import TABLE_DESCRIPTIONS, describe_column
from lintel.sources.files import Folder
from lintel.sources.scratch import create_scratch_folder
from lintel.sources.tables import Table

NAMESPACE_LAYERS = ("bronze", "silver", "gold")
GOLD_TABLES = ("dim_time", "dim_location", "dim_property", "fact_listings")
LAYER_TABLES = ("bronze", "silver", *GOLD_TABLES)

# Maps each logical table name to its layer and its physical name within that layer's namespace.
_TABLES = {
    "bronze": ("bronze", "raw_listings"),
    "silver": ("silver", "listings"),
    "outliers": ("silver", "outliers"),
    **{
        name: ("gold", name)
        for name in (
            *GOLD_TABLES,
            "check_results",
            "published_facts",
            "quarantined_facts",
        )
    },
}

# Tables with one row per listing share the same bucketing, so they can be derived and joined without a shuffle.
_BUCKET_BY = {
    "silver": "listing_id",
    "fact_listings": "property_key",
    "dim_property": "property_key",
}


class MissingSettingsError(ValueError):
    """Raised before processing starts when required settings are missing. Lists all of them."""

    def __init__(self, names: list[str]):
        super().__init__(f"Missing settings: {', '.join(names)}")
        self.names = names


def require_settings(**settings: object) -> None:
    """Raise ``MissingSettingsError`` if any setting is ``None`` or blank."""
    if missing := [
        name
        for name, value in settings.items()
        if value is None or not str(value).strip()
    ]:
        raise MissingSettingsError(missing)


@dataclass(frozen=True)
class Warehouse:
    """Provides access to each layer's tables. Namespaces default to the layer name unless set in ``namespaces``."""

    spark: SparkSession
    root: str | None
    namespaces: Mapping[str, str | None] = field(default_factory=dict)

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse that exists for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def namespace(self, layer: str) -> str:
        """Return the namespace used for a layer in storage and in the catalog."""
        return (self.namespaces.get(layer) or "").strip() or layer

    def create_namespaces(self) -> None:
        """Create each layer's directory if it does not exist."""
        for layer in NAMESPACE_LAYERS:
            self.folder(self.namespace(layer)).create()

    def folder(self, name: str) -> Folder:
        """Return a directory under the warehouse root."""
        require_settings(target=self.root)
        return Folder(self.spark, f"{self.root}/{name}")

    def table(self, name: str) -> Table:
        """Return one of the ``LAYER_TABLES`` or an auxiliary table such as ``outliers``. It may not exist yet."""
        layer, physical_name = _TABLES[name]
        return Table(
            self.spark,
            self.folder(f"{self.namespace(layer)}/{physical_name}").path,
            _BUCKET_BY.get(name),
        )

    def publish_star(self, run_id: str | None = None) -> None:
        """Atomically publish the current versions of all gold tables."""
        self._release.annotate(
            {
                "versions": {name: self.table(name).version for name in GOLD_TABLES},
                "run": run_id,
            }
        )

    def published_run(self) -> str | None:
        """Return the ID of the run that built the published star schema."""
        return self._release.notes().get("run")

    def star_tables(self) -> dict[str, DataFrame]:
        """Read the published gold tables as a consistent snapshot of one build, ignoring any later writes."""
        if not (versions := self._release.notes().get("versions")):
            raise FileNotFoundError(f"No star has been published at {self.root}")
        return {
            name: self.table(name).read(version) for name, version in versions.items()
        }

    def row_counts(self) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for each existing layer table."""
        return union_all(
            self.table(name)
            .read()
            .agg(lit(name).alias("table_name"), count("*").alias("row_count"))
            for name in LAYER_TABLES
            if self.table(name).exists()
        )

    def view_name(self, name: str) -> str:
        """What SQL users call a table, such as ``gold.fact_listings``."""
        layer, physical_name = _TABLES[name]
        return f"{_quote_identifier(self.namespace(layer))}.{physical_name}"

    def register(self) -> None:
        """Register catalog views, with descriptions, for the current tables and the published star schema."""
        published_versions = self._release.notes().get("versions", {})
        for name, (layer, _) in _TABLES.items():
            table = self.table(name)
            version = published_versions.get(name)
            if (folders := table.folders(version)) and (
                version or name not in GOLD_TABLES
            ):
                select_sql = " UNION ALL ".join(
                    f"SELECT * FROM parquet.{_quote_identifier(folder)}"
                    for folder in folders
                )
                column_names = table.read(version).columns
                columns_ddl = ", ".join(
                    _quote_identifier(column)
                    + _format_comment_clause(describe_column(name, column))
                    for column in column_names
                )
                view_ddl = f"{self.view_name(name)} ({columns_ddl}){_format_comment_clause(TABLE_DESCRIPTIONS[name])}"
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.namespace(layer))}"
                )
                self.spark.sql(f"CREATE OR REPLACE VIEW {view_ddl} AS {select_sql}")

    @property
    def _release(self) -> Table:
        return Table(
            self.spark, self.folder(f"{self.namespace('gold')}/_published").path
        )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _format_comment_clause(comment: str | None) -> str:
    return (
        " COMMENT '" + comment.replace("\\", "\\\\").replace("'", "\\'") + "'"
        if comment
        else ""
    )
