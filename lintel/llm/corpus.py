"""Utilities for reading corpus tables and applying per-document copy counts to their rows."""

from __future__ import annotations

import os
import re

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    desc,
    explode,
    expr,
    first,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    struct,
    when,
    xxhash64,
)

from lintel.llm.bloom import BlockedBloomFilter, split_by_bloom_filter
from lintel.operators.skew import Transform, get_hot_group_threshold
from lintel.session import get_shuffle_partitions
from lintel.sources.scratch import coalesce_small_output, stage

# Each filter adds one lookup per row. Less common copy counts are resolved with a join instead.
_MAX_BLOOM_FILTERS = 4


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and a path within it."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def normalized_words() -> Column:
    """Split ``text`` into lowercase alphanumeric tokens so that matching ignores case and punctuation."""
    return regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def row_key() -> Column:
    """Build a ``key`` that identifies rows even with null or duplicate ids. Only identical rows share a key."""
    return struct(
        "doc_id", xxhash64(struct("*").cast("string")).alias("content")
    ).alias("key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``row`` struct alongside its ``key`` to avoid name collisions with temporary columns."""
    return docs.select(struct("*").alias("row"), row_key())


def explode_copies(rows: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by its ``count_col`` value, replacing that column with a zero-based ``copy`` index.

    Rows are identified by ``key``. Very large counts are split into chunks that are distributed across tasks.
    """
    spark = rows.sparkSession
    num_copies = col(count_col)
    chunk_size = get_hot_group_threshold(spark)
    chunks = rows.filter(num_copies.between(1, chunk_size)).withColumn(
        "copy", lit(0).cast("long")
    )
    if not (hot_rows := rows.filter(num_copies > chunk_size)).isEmpty():
        hot_rows = hot_rows.withColumn(
            "copy", explode(sequence(lit(0), num_copies - 1, lit(chunk_size)))
        )
        chunks = chunks.union(
            hot_rows.repartition(get_shuffle_partitions(spark), "key", "copy")
        )
    return chunks.withColumn(
        "copy",
        explode(sequence("copy", least(col("copy") + chunk_size, num_copies) - 1)),
    ).drop(count_col)


def guess_once(rows: DataFrame) -> DataFrame:
    """Set the estimated copy count (``guess``) to 1 for every row."""
    return rows.withColumn("guess", lit(1))


def build_copy_estimator(copy_counts: DataFrame) -> Transform:
    """Build a transform that estimates copies per row, with a Bloom filter for each of the most common multipliers.

    ``copy_counts`` must be materialized and include unchanged keys, or ``apply_copy_counts`` cannot fix wrong estimates.
    """
    changed = copy_counts.filter("present <> copies AND copies % present = 0")
    changed = changed.select("key", expr("copies div present").alias("times"))
    most_common = (
        changed.groupBy("times")
        .count()
        .orderBy(desc("count"), "times")
        .take(_MAX_BLOOM_FILTERS)
    )
    filters = {
        multiplier: BlockedBloomFilter.of(
            changed.filter(col("times") == multiplier), "key"
        )
        for multiplier, _ in most_common
    }

    def estimate_copies(rows: DataFrame) -> DataFrame:
        rows = guess_once(rows)
        for multiplier, bloom_filter in reversed(filters.items()):
            rows = bloom_filter.probe(rows, "key", "_listed")
            rows = rows.withColumn(
                "guess", when(col("_listed"), multiplier).otherwise(col("guess"))
            ).drop("_listed")
        return rows

    return estimate_copies


def apply_copy_counts(
    docs: DataFrame, copy_counts: DataFrame, estimate_copies: Transform = guess_once
) -> DataFrame:
    """Drop or replicate rows so that each ``key`` in ``copy_counts`` has ``copies`` rows instead of ``present``.

    Only rows that ``estimate_copies`` may get wrong are joined; a Bloom filter lets the rest bypass the shuffle.
    Identical rows are deduplicated before the join so that heavy duplication cannot skew a single task.
    """
    misestimated = estimate_copies(copy_counts).filter("present * guess <> copies")
    corrections = stage(
        coalesce_small_output(misestimated.select("key", "present", "copies"))
    )
    candidates, resolved = split_by_bloom_filter(
        estimate_copies(to_keyed_rows(docs)), corrections, "key"
    )
    if not (duplicate_keys := corrections.filter("present > 1")).isEmpty():
        duplicates, candidates = split_by_bloom_filter(
            candidates, duplicate_keys, "key"
        )
        deduplicated = duplicates.groupBy("key").agg(
            first("row").alias("row"), F.sum("guess").alias("guess")
        )
        with_counts = deduplicated.join(corrections, "key", "left").select(
            "row", "key", coalesce("copies", "guess").alias("copies")
        )
        resolved = resolved.unionByName(
            guess_once(
                explode_copies(
                    stage(coalesce_small_output(with_counts)), "copies"
                ).drop("copy")
            )
        )
    corrected = candidates.join(corrections, "key", "left").select(
        "row", coalesce("copies", "guess").alias("times")
    )
    replicate_expr = explode(array_repeat(lit(0), col("times").cast("int")))
    return (
        corrected.union(resolved.select("row", "guess"))
        .select("row", replicate_expr)
        .select("row.*")
    )
