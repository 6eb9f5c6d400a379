"""CSV reader that resolves columns from each file's own header and reads every field as a string.

Files up to a size threshold are parsed whole, without a shuffle. Larger files are read as parallel input splits
(blocks), even though a quoted field may contain line breaks and span any number of blocks. Both code paths produce
the same records. Compressed files always use the second path, where Spark's text reader decompresses them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    get,
    lag,
    last,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_replace,
    sort_array,
    struct,
    timestamp_millis,
    transform,
    when,
)

from lintel.functions.csv_text import (
    ends_inside_quotes,
    header_names,
    split_fields,
    split_records,
    unquote,
)
from lintel.session import session_settings
from lintel.sources.files import get_file_status
from lintel.sources.scratch import stage

WHOLE_FILE_SETTING = "spark.lintel.wholeFileBytes"
DEFAULT_WHOLE_FILE_BYTES = 32 * 1024 * 1024
MAX_COLUMNS = 2000

_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"


class CsvFiles:
    """Recursive reader for UTF-8 CSV files under ``paths``. Spark ignores names starting with ``_`` or ``.``."""

    def __init__(self, spark: SparkSession, paths: str | Sequence[str]):
        self.spark = spark
        self.paths = [paths] if isinstance(paths, str) else list(paths)

    def listing(self) -> DataFrame:
        """Return the ``path``, ``uri`` and ``modified_at`` of every file without opening it.

        Spark's file index includes zero-byte files but its scan skips them, so their status is fetched individually.
        """
        files = self._load("binaryFile")
        scanned_df = files.select("path", *_file_metadata_columns())
        indexed_uris = files.inputFiles()
        if len(indexed_uris) == scanned_df.count():
            return scanned_df
        normalized_uri = regexp_replace("uri", "^file:/+", "file:/")
        indexed_df = self.spark.createDataFrame(pa.table({"uri": indexed_uris}))
        skipped = (
            indexed_df.select(normalized_uri)
            .subtract(scanned_df.select(normalized_uri))
            .collect()
        )
        statuses = pa.Table.from_pylist(
            [{"uri": uri, **get_file_status(self.spark, uri)} for (uri,) in skipped]
        )
        return scanned_df.union(
            self.spark.createDataFrame(statuses).select(
                "path", "uri", timestamp_millis("modified")
            )
        )

    def column_names(self) -> list[str]:
        """Return the distinct lowercase header names of all files with records, ordered by earliest position."""
        headers = (
            self._records({"names": header_names(col("header"))})
            .select("names")
            .distinct()
        )
        by_name = (
            headers.select(posexplode("names"))
            .filter("col <> ''")
            .groupBy(lower("col").alias("name"))
        )
        columns = (
            by_name.agg(F.min("pos").alias("pos"))
            .orderBy("pos", "name")
            .take(MAX_COLUMNS + 1)
        )
        if len(columns) > MAX_COLUMNS:
            raise ValueError(
                f"The headers name more than {MAX_COLUMNS} columns; do all files have a header?"
            )
        return [row.name for row in columns]

    def read(
        self, columns: Sequence[str], file_columns: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Read one row per record, matching ``columns`` to each header, ignoring case and surrounding whitespace.

        Duplicate header names resolve to the first occurrence. Extra fields are dropped, missing fields and columns
        are null, and an empty field is ``''``. ``file_columns`` are computed once per file from its ``uri`` and
        ``modified_at``, and appended to each row.
        """
        file_columns = file_columns or {}
        requested_names = lit([name.upper() for name in columns])
        positions = transform(
            requested_names, lambda name: array_position("names", name).cast("int") - 1
        )
        records = self._records(
            {
                "names": header_names(col("header")),
                "positions": positions,
                **file_columns,
            }
        )
        fields_df = records.withColumn("fields", split_fields(col("record")))
        values = (
            unquote(F.expr(f"get(fields, positions[{n}])")).alias(name)
            for n, name in enumerate(columns)
        )
        return fields_df.select(*values, *file_columns)

    def _records(self, file_columns: Mapping[str, Column]) -> DataFrame:
        """Return every non-header ``record`` with the ``file_columns`` of its source file."""
        max_bytes = int(
            self.spark.conf.get(WHOLE_FILE_SETTING, str(DEFAULT_WHOLE_FILE_BYTES))
        )
        read_by_line = (col("_metadata.file_size") > max_bytes) | col(
            "_metadata.file_name"
        ).rlike(_COMPRESSED_SUFFIX_PATTERN)
        files = self._load("binaryFile")
        records = _parse_whole_files(files.filter(~read_by_line), file_columns)
        if files.filter(read_by_line).isEmpty():
            return records
        return records.unionByName(
            _parse_split_files(self._load("text").filter(read_by_line), file_columns)
        )

    def _load(self, file_format: str) -> DataFrame:
        try:
            with limit_file_listing_tasks(self.spark):
                return (
                    self.spark.read.format(file_format)
                    .option("recursiveFileLookup", True)
                    .load(self.paths)
                )
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise FileNotFoundError(error.getMessage()) from None
            raise


def limit_file_listing_tasks(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit file listing to one task per core. By default, Spark launches one per subfolder."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return session_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def _file_metadata_columns() -> list[Column]:
    return [
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_modification_time").alias("modified_at"),
    ]


def _with_per_file_columns(
    files: DataFrame, file_columns: Mapping[str, Column]
) -> DataFrame:
    """Add the columns sequentially, since each may reference earlier ones."""
    for name, expr in file_columns.items():
        files = files.withColumn(name, expr)
    return files


def _parse_whole_files(
    files: DataFrame, file_columns: Mapping[str, Column]
) -> DataFrame:
    parsed_df = files.select(
        *_file_metadata_columns(),
        split_records(col("content").cast("string")).alias("records"),
    )
    enriched_df = _with_per_file_columns(
        parsed_df.withColumn("header", get("records", 0)), file_columns
    )
    exploded_df = enriched_df.select(
        *file_columns, posexplode_outer("records").alias("record_no", "record")
    )
    return exploded_df.filter("record_no > 0").drop("record_no")


def _parse_split_files(
    text_df: DataFrame, file_columns: Mapping[str, Column]
) -> DataFrame:
    """Parse large files line by line. Only multiline records need to be reassembled."""
    lines = text_df.select(
        *_file_metadata_columns(),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line_no"),
        col("value").alias("line"),
    )
    lines = _with_record_end_line(lines).withColumn("place", struct("block", "line_no"))

    sorted_lines = sort_array(collect_list(struct("place", "line")))["line"]
    prefixes = (
        lines.filter("last_line <> line_no")
        .groupBy("last_line")
        .agg(array_join(sorted_lines, "\n").alias("start"))
    )
    records = (
        lines.filter("last_line = line_no")
        .join(stage(prefixes), "last_line", "left")
        .withColumn("record", concat_ws("\n", "start", "line"))
        .filter("record <> ''")
    )
    headers = records.groupBy("uri", "modified_at").agg(
        F.min(struct("place", "record")).alias("first")
    )
    enriched_df = _with_per_file_columns(
        headers.withColumn("header", col("first.record")), file_columns
    )
    files = stage(
        enriched_df.select(
            "uri", col("first.place.line_no").alias("header_line"), *file_columns
        )
    )
    return (
        records.join(files, "uri")
        .filter("line_no <> header_line")
        .select(*file_columns, "record")
    )


def _with_record_end_line(lines: DataFrame) -> DataFrame:
    """Add ``last_line``, the line number on which each line's record ends.

    A task cannot know whether its block starts inside quotes, so it computes both cases. One summary row per block
    then resolves the actual state. A quote still open at the end of the file is treated as malformed, and each of
    its lines becomes a separate record.
    """
    block_window = Window.partitionBy("uri", "block")
    line = col("line")
    transitions = {
        "if_outside": ends_inside_quotes(line, False),
        "if_inside": ends_inside_quotes(line, True),
    }
    state_df = _accumulate_quote_state(
        lines.withColumns(transitions), block_window.orderBy("line_no")
    )
    reverse_window = block_window.orderBy(desc("line_no"))
    end_lines = {
        f"end_{case}": F.min(when(~col(case), col("line_no"))).over(reverse_window)
        for case in transitions
    }
    lines = stage(state_df.withColumns(end_lines))

    summaries = lines.groupBy("uri", "block").agg(
        *(max_by(case, "line_no").alias(case) for case in transitions),
        *(F.min(end).alias(end) for end in end_lines),
    )
    file_window = Window.partitionBy("uri").orderBy("block")
    resolved_df = _accumulate_quote_state(summaries, file_window).withColumn(
        "starts_inside", lag("if_outside", 1, False).over(file_window)
    )
    end_in_block = when(col("starts_inside"), col("end_if_inside")).otherwise(
        col("end_if_outside")
    )
    later_blocks = (
        Window.partitionBy("uri")
        .orderBy(desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_end = last(end_in_block, ignorenulls=True).over(later_blocks)
    blocks = stage(
        resolved_df.select("uri", "block", "starts_inside", next_end.alias("next_end"))
    )
    return lines.join(blocks, ["uri", "block"]).withColumn(
        "last_line", coalesce(end_in_block, "next_end", "line_no")
    )


def _accumulate_quote_state(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose the quote-state transitions of all text segments from the start of the window to the current row.

    ``if_outside`` and ``if_inside`` indicate whether a segment ends inside quotes, given its starting state.
    Each segment preserves, toggles or forces the state. The cumulative state is therefore the last forced value,
    inverted once for every toggling segment after it.
    """
    outside = col("if_outside")
    inside = col("if_inside")
    flipped = col("flipped")
    forced = last(when(outside == inside, outside != flipped), ignorenulls=True).over(
        window
    )
    flip_count = count_if(outside & ~inside).over(window)
    state_df = segments.withColumn("flipped", flip_count % 2 == 1).withColumn(
        "forced", forced
    )
    states = {
        "if_outside": F.expr("coalesce(forced, false)"),
        "if_inside": F.expr("coalesce(forced, true)"),
    }
    return state_df.withColumns(
        {case: state != flipped for case, state in states.items()}
    ).drop("flipped", "forced")
