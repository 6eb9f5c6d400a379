"""Detect benchmark contamination in training documents using only built-in Spark functions.

A 20-word item inside a 20,000-word document has a Jaccard similarity near zero, so standard MinHash banding misses it.
This module uses containment instead: the fraction of the item's shingles present in the document. It is estimated as
the fraction of the item's MinHash sketch (its smallest shingle hashes) found in the document (Koslicki and Zabeti,
"Improving MinHash via the containment index", 2019).

As in LSH Ensemble (Zhu et al., 2016), the indexed sets are partitioned by size and each partition is tuned for its
upper bound. Each sketch is longer than the number of shingles a match may lack, so there are no false negatives.
A document's sketch keeps its hashes up to the maximum hash of the partitions whose items it is long enough to contain.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    asc_nulls_first,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    row_number,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lintel.llm.bloom import split_by_bloom_filter
from lintel.llm.corpus import to_keyed_rows, normalized_words, read_table, row_key
from lintel.llm.joins import skew_aware_lookup
from lintel.sources.scratch import coalesce_small_output, stage

# A match shares at least this many sketch hashes with its item, which prunes most chance hits before the exact check.
_GUARANTEED_HITS = 3
# Shingles in more items than this are template text. Joining on one pairs each document containing it with all of them.
_TEMPLATE_ITEMS = 8


@dataclass(frozen=True)
class ContainmentRule:
    """Match documents containing at least a ``threshold`` fraction of an item's distinct ``shingle_words``-grams.

    If the sketches total at most ``broadcast_hashes`` hashes (about 50 bytes each), they are broadcast to avoid
    shuffling the corpus. Otherwise a shuffle join is used, with the same result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    broadcast_hashes: int = 2_000_000

    def required(self, num_shingles: Column) -> Column:
        """Return the minimum number of shared shingles needed to match an item with ``num_shingles`` shingles."""
        return greatest(ceil(num_shingles * self.threshold - 1e-9), lit(1))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return one row for each pair of a document and a ``benchmark`` item (``item_id``, ``text``) that it contains.

    The output has ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles``, their ratio ``containment`` and the
    row's ``key``. Words are case-insensitive alphanumeric tokens. An item shorter than one shingle matches any document
    that contains its words consecutively. Null texts and texts without words never match.
    Duplicate rows in either table are reported once; ids may be null or duplicated. Other columns are dropped, and the
    result is empty if either table is empty. Items quoted by much of the corpus are salted to avoid skew.
    """
    items = stage(coalesce_small_output(_prepare_benchmark_items(benchmark, rule)))
    sketches = stage(coalesce_small_output(_build_sketches(items, rule)))
    candidates = skew_aware_lookup(
        stage(coalesce_small_output(_find_candidate_pairs(docs, sketches, rule))),
        items,
        "item",
        "inner",
    )
    candidate_items = collect_list(struct("item_id", "shingles", "width")).alias(
        "items"
    )
    candidates_by_doc = stage(
        coalesce_small_output(candidates.groupBy("key").agg(candidate_items))
    )

    texts, _ = split_by_bloom_filter(
        docs.select(row_key(), "text"), candidates_by_doc, "key"
    )
    texts = texts.join(candidates_by_doc, "key").withColumn("words", normalized_words())
    doc_shingles = flatten(transform(array_distinct("items.width"), _shingles))
    pairs = texts.select("key", "items", doc_shingles.alias("held")).select(
        "key", "held", inline("items")
    )
    shared_count = F.size(array_intersect("held", "shingles")).alias("shared_shingles")
    overlaps = pairs.select(
        "key", "item_id", F.size("shingles").alias("item_shingles"), shared_count
    )
    matches = coalesce_small_output(
        overlaps.filter(
            col("shared_shingles") >= rule.required(col("item_shingles"))
        ).distinct()
    )
    containment = (col("shared_shingles") / col("item_shingles")).alias("containment")
    return matches.select(
        "key.doc_id", "item_id", "item_shingles", "shared_shingles", containment, "key"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination`` and return the rest unchanged."""
    contaminated = stage(find_contamination(docs, benchmark, rule).select("key"))
    candidates, clean = split_by_bloom_filter(to_keyed_rows(docs), contaminated, "key")
    return clean.unionByName(candidates.join(contaminated, "key", "left_anti")).select(
        "row.*"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document-item pairs where the document has at least 80% of the benchmark item's five-word shingles."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).drop(
        "key"
    )


def _prepare_benchmark_items(benchmark: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Deduplicate items and add a surrogate id, their ``width``-word shingles and a power-of-two ``size_bound``."""
    tokenized = (
        benchmark.select("item_id", normalized_words().alias("words"))
        .filter(F.size("words") > 0)
        .distinct()
    )
    tokenized = tokenized.withColumn(
        "width", least(F.size("words"), lit(rule.shingle_words))
    )
    items = tokenized.select(
        "item_id", "width", array_distinct(_shingles(col("width"))).alias("shingles")
    )
    size_bound = F.pow(lit(2), ceil(log2(F.size("shingles")))).cast("long")
    return items.withColumns(
        {"item": monotonically_increasing_id(), "size_bound": size_bound}
    )


def _build_sketches(items: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Return one row per ``hash`` in each item's sketch, with the minimum hit count (``sure``) of a true match.

    This lower bound holds for any choice of shingles, so template shingles are ranked last.
    """
    with_size = items.withColumn("size", F.size("shingles"))
    shingles = with_size.select(
        "item", "size_bound", "size", "width", explode("shingles").alias("text")
    )
    tokenized = shingles.withColumn("words", split("text", " "))
    hashes = tokenized.withColumn(
        "hash", _shingle_hash(lit(0), rule.shingle_words)
    ).drop("text", "words")
    templates = (
        hashes.groupBy("hash")
        .agg(count("*").alias("uses"))
        .filter(col("uses") > _TEMPLATE_ITEMS)
    )
    rank_window = Window.partitionBy("item").orderBy(asc_nulls_first("uses"), "hash")
    ranked = hashes.join(templates, "hash", "left").withColumn(
        "rank", row_number().over(rank_window)
    )

    size, bound = col("size"), col("size_bound")
    sketch_size = least(size, bound - rule.required(bound) + _GUARANTEED_HITS)
    min_hits = (sketch_size - (size - rule.required(size))).alias("sure")
    return ranked.filter(col("rank") <= sketch_size).select(
        "hash", "item", min_hits, "size", "size_bound", "width"
    )


def _find_candidate_pairs(
    docs: DataFrame, sketches: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Return (``key``, ``item``) pairs with enough shared sketch hashes. Texts are shingled at every width in use."""
    stats = (
        rule.required(F.min("size")).alias("shortest"),
        F.max("hash").alias("ceiling"),
        count("*").alias("n"),
    )
    partitions = sketches.groupBy("size_bound", "width").agg(*stats).collect()
    widths = sorted({part.width for part in partitions}) or [rule.shingle_words]
    eligible_max_hashes = (
        when(F.size("words") >= part.shortest, lit(part.ceiling)) for part in partitions
    )
    max_hash = array_max(array(lit(None).cast("long"), *eligible_max_hashes)).alias(
        "ceiling"
    )

    tokenized = docs.select(row_key(), normalized_words().alias("words")).select(
        "key", "words", max_hash
    )
    positions = tokenized.withColumn("at", explode(_shingle_positions(lit(widths[0]))))
    hash_cols = [_shingle_hash(col("at"), width) for width in widths]
    hashes = positions.withColumn(
        "hash", explode(array(*hash_cols)) if len(widths) > 1 else hash_cols[0]
    )
    index = sketches.select("hash", "item", "sure")
    if sum(part.n for part in partitions) <= rule.broadcast_hashes:
        index = broadcast(index)
    hits = hashes.filter("hash <= ceiling").select("key", "hash").join(index, "hash")
    hit_counts = hits.groupBy("key", "item", "sure").agg(
        F.size(collect_set("hash")).alias("hits")
    )
    return hit_counts.filter("hits >= sure").select("key", "item")


def _shingle_positions(width: Column) -> Column:
    return sequence(lit(0), greatest(F.size("words") - width, lit(0)))


def _shingles(width: Column) -> Column:
    return transform(
        _shingle_positions(width),
        lambda start: array_join(F.slice("words", start + 1, width), " "),
    )


def _shingle_hash(start: Column, width: int) -> Column:
    """Hash a shingle's words directly, so the corpus scan builds no shingle strings and stays in whole-stage codegen."""
    return xxhash64(*(get("words", start + i) for i in range(width)))
