"""Proximity and fuzzy joins that avoid an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    levenshtein,
    lit,
    sequence,
    struct,
)

from lintel.operators.reshape import explode_variants

_TILE_WIDTH_IN_RADII = 4


def neighbours(
    df: DataFrame, keys: Sequence[str], max_distances: Mapping[str, float]
) -> DataFrame:
    """Join each row to every row, including itself, that has the same ``keys`` and is in range on all coordinates.

    ``max_distances`` maps each coordinate column to its maximum absolute difference. The matched row is added as the
    struct ``other``. Coordinates are bucketed into tiles, and each row probes only the tiles that its search range
    overlaps. Aggregate rows with identical coordinates first, because they all match one another.
    """
    probe_side = df
    build_side = df.select(*keys, struct(*df.drop(*keys).columns).alias("other"))
    tile_cols = [f"_tile_{name}" for name in max_distances]
    in_range = lit(True)
    for tile_col, (name, radius) in zip(tile_cols, max_distances.items()):
        coord = col(name).cast("double")
        other_coord = col("other")[name].cast("double")
        tile_width = radius * _TILE_WIDTH_IN_RADII
        overlapping_tiles = sequence(
            floor((coord - radius) / tile_width), floor((coord + radius) / tile_width)
        )
        probe_side = probe_side.withColumn(tile_col, explode(overlapping_tiles))
        build_side = build_side.withColumn(tile_col, floor(other_coord / tile_width))
        in_range &= F.abs(coord - other_coord) <= radius
    return (
        probe_side.join(build_side, [*keys, *tile_cols])
        .filter(in_range)
        .drop(*tile_cols)
    )


def fuzzy_join(
    words: DataFrame,
    word_col: str,
    dictionary: DataFrame,
    entry_col: str,
    keys: Sequence[str],
    max_edits: int,
) -> DataFrame:
    """Match words to dictionary entries with equal ``keys`` and a Levenshtein distance of at most ``max_edits``.

    The result has the columns ``keys``, ``word_col``, ``entry_col`` and ``distance``, and may contain duplicates.

    Each entry is split into ``max_edits + 1`` segments. Up to ``max_edits`` edits leave at least one segment intact
    and near its original offset, so each word probes a fixed number of substrings regardless of its length. There are
    no false negatives (Li, Deng, Wang and Feng, "Pass-Join", 2011).
    """
    num_segments = max_edits + 1
    length = col("_length")
    segment = col("_piece")
    start, end = (
        floor(length * n / num_segments).cast("int") for n in (segment, segment + 1)
    )

    entries = dictionary.select(*keys, entry_col, F.length(entry_col).alias("_length"))
    segments = entries.withColumn("_piece", explode(lit(list(range(num_segments)))))
    segment_index = segments.withColumn(
        "_text", col(entry_col).substr(start + 1, end - start)
    )

    # When probing segment n, allow at most n edits before it and max_edits - n after it.
    probe_variants = explode_variants(
        {
            "_length": F.length(word_col) - length_diff,
            "_piece": lit(n),
            "_shift": lit(shift),
        }
        for length_diff in range(-max_edits, max_edits + 1)
        for n in range(num_segments)
        for shift in range(-n, n + 1)
        if abs(length_diff - shift) <= max_edits - n
    )
    offset = start + col("_shift")
    exploded_words = words.select(*keys, word_col, probe_variants).filter(offset >= 0)
    probes = exploded_words.withColumn(
        "_text", col(word_col).substr(offset + 1, end - start)
    )
    candidates = probes.join(segment_index, [*keys, "_length", "_piece", "_text"])
    scored = candidates.select(
        *keys,
        word_col,
        entry_col,
        levenshtein(word_col, entry_col, max_edits).alias("distance"),
    )
    return scored.filter("distance >= 0")
