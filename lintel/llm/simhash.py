"""SimHash near-duplicate detection (Charikar, "Similarity estimation techniques from rounding algorithms", 2002)."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, lower, lpad, struct

from lintel.llm.anchors import build_anchor_edges
from lintel.llm.batches import split_text_batches
from lintel.llm.corpus import apply_copy_counts, read_table, row_key, text_or_empty
from lintel.llm.joins import skew_aware_lookup
from lintel.operators.components import connected_components
from lintel.operators.group_batches import Batches, map_batches
from lintel.sources.scratch import coalesce_small_output, stage

_HASH_SEED = 42
_CHUNK_PATTERN = re.compile(rb"(?s).{1,262144}\S*")


@dataclass(frozen=True)
class SimHashConfig:
    """Words per shingle, maximum Hamming distance between matching fingerprints, and number of anchor ``sections``."""

    shingle_words: int = 4
    max_distance: int = 4
    sections: int = 3


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Also returns the row's ``key`` and, as ``keeper``, the key of its group's representative. Fingerprints are
    deduplicated before comparison, so a group of any size costs one row per member.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Each row gets the fingerprint of its
    own text, even if its id is duplicated. Null ids sort last, so one is chosen only if its group has no other id.
    Other columns are dropped, and empty input returns no rows.
    """
    fingerprint_fn = partial(_fingerprint_batches, config.shingle_words)
    texts = docs.select(row_key(), text_or_empty())
    hashed_docs = stage(
        map_batches(
            texts, fingerprint_fn, f"key {dict(texts.dtypes)['key']}, fingerprint long"
        )
    )

    sort_key = struct(isnull("key.doc_id").alias("no_id"), "key")
    vertices = stage(
        coalesce_small_output(
            hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
    )
    edges = coalesce_small_output(
        build_anchor_edges(vertices, config.max_distance, config.sections)
    )
    components = connected_components(edges.withColumn("block", lit(0))).toDF(
        "fingerprint", "component"
    )
    members = stage(coalesce_small_output(components.join(vertices, "fingerprint")))
    representatives = stage(
        coalesce_small_output(
            members.groupBy("component").agg(F.min("first").alias("leader"))
        )
    )
    assignments = skew_aware_lookup(
        members.drop("first"), representatives, "component", "inner"
    )

    keeper = coalesce("leader", "first")["key"].alias("keeper")
    lookup = stage(
        coalesce_small_output(
            vertices.join(assignments, "fingerprint", "left").select(
                "fingerprint", keeper
            )
        )
    )
    groups = skew_aware_lookup(hashed_docs, lookup, "fingerprint", "inner")
    return groups.select(
        "key.doc_id",
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
        "key",
        "keeper",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one unchanged row per near-duplicate group: the smallest id, with ties broken by row hash."""
    groups = near_duplicate_groups(docs, config)
    copies = F.max(col("key") == col("keeper")).cast("int")
    return apply_copy_counts(
        docs,
        groups.groupBy("key").agg(count("*").alias("present"), copies.alias("copies")),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint, as 16 hexadecimal digits, and its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def _fingerprint_batches(shingle_words: int, batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        bits = [
            _majority_bits(text, shingle_words)
            for text in batch["text"].cast(pa.large_binary()).to_pylist()
        ]
        fingerprints = np.packbits(bits, bitorder="little").view("<i8")
        yield pa.record_batch({"key": batch["key"], "fingerprint": fingerprints})


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    """Return a mask of the bits set in more than half of the shingles' XXH64 hashes, counting duplicates."""
    bit_counts, num_hashes = np.zeros(64, np.int64), 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_hashes += len(hashes)
    return 2 * bit_counts > num_hashes


def _shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield the shingles of each chunk of the text; a text with fewer than ``size`` words is a single shingle.

    On bytes, ``lower`` affects only A to Z and ``split`` recognizes only ASCII whitespace.
    """
    overlap, word_count = [], 0
    for chunk in _CHUNK_PATTERN.finditer(text):
        chunk_words = chunk[0].lower().split()
        words, word_count = overlap + chunk_words, word_count + len(chunk_words)
        yield map(b" ".join, zip(*(words[n:] for n in range(size))))
        overlap = words[max(0, len(words) - size + 1) :]
    if 0 < word_count < size:
        yield iter([b" ".join(overlap)])
