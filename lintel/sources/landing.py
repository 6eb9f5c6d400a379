"""Landing zone for incoming CSV deliveries.

Each file in the folder is a delivery, identified by its path and modification time. Deliveries restored from an
archive table keep their original ID and arrival time instead: each is stored in a ``delivery=<id>@<time>`` subfolder,
and the hidden ``_names`` table holds their original file names.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    regexp_extract,
    substring_index,
    translate,
    xxhash64,
)

from lintel.session import run_in_parallel, get_shuffle_partitions
from lintel.sources.csv_files import CsvFiles
from lintel.sources.files import Folder

_NAMES_FOLDER = "_names"
_DELIVERY_FOLDER_PATTERN = r"/delivery=(-?\d+)@([^/]+)/[^/]+\z"


def restore_deliveries(archive_df: DataFrame, folder: str) -> None:
    """Write each row (``file_id``, ``file_name``, ``received_at``, ``content``) to ``folder`` as one CSV file."""
    spark = archive_df.sparkSession
    partition_value = concat_ws(
        "@", "file_id", translate(col("received_at").cast("string"), " :", "T_")
    )
    files = archive_df.select(partition_value.alias("delivery"), "content").repartition(
        get_shuffle_partitions(spark), "delivery"
    )
    run_in_parallel(
        spark,
        lambda: archive_df.select("file_id", "file_name")
        .write.mode("append")
        .parquet(f"{folder}/{_NAMES_FOLDER}/sent"),
        lambda: files.write.mode("append").partitionBy("delivery").text(folder),
    )


def list_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_id``, ``file_name``, ``received_at`` and ``path`` of every delivery in the folder."""
    file_name = substring_index("path", "/", -1)
    files = (
        CsvFiles(spark, folder)
        .listing()
        .withColumns({"file_id": delivery_id(), "received_at": arrival_time()})
    )
    if Folder(spark, folder).exists(_NAMES_FOLDER):
        names_df = spark.read.schema("file_id bigint, file_name string").parquet(
            f"{folder}/{_NAMES_FOLDER}/sent"
        )
        files = files.join(names_df.distinct(), "file_id", "left")
        file_name = coalesce("file_name", file_name)
    return files.select("file_id", file_name.alias("file_name"), "received_at", "path")


def open_deliveries(spark: SparkSession, paths: Iterable[str]) -> CsvFiles:
    """Return a reader for exactly these paths, escaping any glob characters that Spark would expand."""
    return CsvFiles(spark, [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths])


def delivery_id() -> Column:
    """Derive the delivery ID from the file's ``uri`` and ``modified_at``."""
    return coalesce(
        regexp_extract("uri", _DELIVERY_FOLDER_PATTERN, 1).try_cast("bigint"),
        xxhash64("uri", "modified_at"),
    )


def arrival_time(default: Column | None = None) -> Column:
    """Return the archived arrival time, falling back to ``default`` if given, otherwise the file modification time."""
    archived_time = translate(
        regexp_extract("uri", _DELIVERY_FOLDER_PATTERN, 2), "T_", " :"
    ).try_cast("timestamp_ntz")
    return coalesce(
        archived_time,
        col("modified_at").cast("timestamp_ntz") if default is None else default,
    )
