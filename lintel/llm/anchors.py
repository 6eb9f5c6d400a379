"""Hamming-distance similarity join on 64-bit fingerprints using the anchor points algorithm (Afrati et al., "Fuzzy
joins using MapReduce", 2012).

Anchors are the codewords of a covering code: every value has a home anchor within the covering radius. Any value
within the threshold of that value is then within radius + threshold of its home anchor. Each value is therefore emitted
as a build row (``resident``) for its home anchor and as a probe row for every anchor within that distance, and the
build and probe rows are compared per anchor.

A single code over all 64 bits would need about 130,000 probes per fingerprint at a threshold of 4. The bits are
therefore split into sections, each with its own code. Section thresholds are chosen so that a pair exceeding all of
them also exceeds the overall threshold. There are no false negatives, and a threshold of 4 with 3 sections needs about
40 probes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from operator import add, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    count_if,
    desc,
    explode,
    from_json,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from lintel.llm.batches import offsets
from lintel.operators.components import component_roots
from lintel.operators.group_batches import map_whole_groups
from lintel.sources.scratch import stage


@dataclass(frozen=True)
class Section:
    """A range of ``width`` bits starting at ``shift``. Pairs within ``threshold`` bits in this range are candidates.

    The anchors form a Hamming code (covering radius 1) over as many low-order bits as possible, with the remaining
    bits unconstrained. With a threshold of 0, every value is its own anchor (covering radius 0).
    """

    shift: int
    width: int
    threshold: int

    @property
    def radius(self) -> int:
        """Covering radius: the maximum Hamming distance from a value to its home anchor."""
        return min(self.threshold, 1)

    @property
    def _check_bits(self) -> int:
        return self.radius * ((self.width + 1).bit_length() - 1)

    def flips(self) -> list[list[int]]:
        """Return, for each syndrome, the XOR masks that map a value to the anchors it probes, home anchor first."""
        num_syndromes = 1 << self._check_bits
        masks_by_syndrome: list[list[int]] = [[] for _ in range(num_syndromes)]
        for distance in range(self.radius + self.threshold + 1):
            for bits in combinations(range(self.width), distance):
                syndrome = reduce(
                    xor, (bit + 1 for bit in bits if bit + 1 < num_syndromes), 0
                )
                masks_by_syndrome[syndrome].append(sum(1 << bit for bit in bits))
        return masks_by_syndrome

    def value(self, fingerprint: Column) -> Column:
        """Extract this section's bits from a fingerprint."""
        return shiftrightunsigned(fingerprint, self.shift).bitwiseAND(
            (1 << self.width) - 1
        )

    def syndrome(self, value: Column) -> Column:
        """Compute the syndrome: the XOR of the 1-based positions of the coded bits that are set (0 for an anchor)."""
        parities = []
        for check_bit in range(self._check_bits):
            mask = sum(
                1 << position - 1
                for position in range(1 << self._check_bits)
                if position >> check_bit & 1
            )
            parities.append(bit_count(value.bitwiseAND(mask)) % 2 * (1 << check_bit))
        return reduce(add, parities, lit(0))


def split_into_sections(max_distance: int, num_sections: int) -> list[Section]:
    """Split 64 bits into sections with ``sum(threshold + 1) > max_distance``. Higher thresholds get more bits."""
    if num_sections < 2:
        raise ValueError("Anchors need at least two sections.")
    threshold_sum = max(0, max_distance + 1 - num_sections)
    thresholds = [
        threshold_sum // num_sections + (i < threshold_sum % num_sections)
        for i in range(num_sections)
    ]
    cumulative_weights = offsets(np.add(thresholds, 2))
    boundaries = (64 * cumulative_weights // cumulative_weights[-1]).tolist()
    return [
        Section(boundaries[i], boundaries[i + 1] - boundaries[i], thresholds[i])
        for i in range(num_sections)
    ]


def build_anchor_edges(
    df: DataFrame, max_distance: int, num_sections: int = 3, tile_side: int = 256
) -> DataFrame:
    """Build edges (``a``, ``b``) between the distinct ``fingerprint`` values in ``df``.

    The edges form the same connected components as all pairs within ``max_distance``. Each task reduces its matches to
    a spanning forest, so dense clusters do not emit every pair. To mitigate skew, a hot anchor is split into tiles of
    about ``tile_side`` build rows by ``tile_side`` probe rows, which are distributed across tasks.

    With three sections, 1 in 20,000 unrelated pairs is compared. Above about a billion fingerprints, two sections are
    cheaper: 188 probes per fingerprint, but only 1 in 700,000 pairs is compared. Both find the same matches.
    """
    sections = split_into_sections(max_distance, num_sections)
    anchored_df = reduce(
        DataFrame.union,
        (_assign_anchors(df, i, section) for i, section in enumerate(sections)),
    )
    tiled_df = _assign_tiles(anchored_df, tile_side)
    build_edges = partial(_build_spanning_edges, max_distance)
    return map_whole_groups(
        tiled_df, ["anchor", "tile"], [desc("resident")], build_edges, "a long, b long"
    ).distinct()


def _assign_anchors(df: DataFrame, section_index: int, section: Section) -> DataFrame:
    """Emit each fingerprint as a build row (``resident``) for its home anchor and a probe row per anchor in range."""
    value = section.value(col("fingerprint"))
    masks = from_json(
        lit(str([[flips[0], *flips] for flips in section.flips()])),
        "array<array<long>>",
    )
    exploded_df = df.select(
        "fingerprint", posexplode(masks[section.syndrome(value)]).alias("visit", "flip")
    )
    anchor = shiftleft(value.bitwiseXOR(col("flip")), 6) + section_index
    return exploded_df.select(
        anchor.alias("anchor"), "fingerprint", (col("visit") == 0).alias("resident")
    )


def _assign_tiles(anchored_df: DataFrame, tile_side: int) -> DataFrame:
    """Replicate build rows across one row of the anchor's tile grid and probes down one column, so pairs meet once."""
    is_build = col("resident")
    grid_dims = (
        ceil(count_if(is_build) / tile_side).alias("rows"),
        ceil(count_if(~is_build) / tile_side).alias("columns"),
    )
    hot_anchors_df = stage(
        anchored_df.groupBy("anchor").agg(*grid_dims).filter("columns > 1")
    )
    grid_df = (
        anchored_df.join(hot_anchors_df, "anchor", "left")
        .fillna(1, ["rows", "columns"])
        .filter("rows > 0")
    )

    n_rows = col("rows")
    n_cols = col("columns")
    step = col("step")
    salt = xxhash64("fingerprint")
    replicated_df = grid_df.withColumn(
        "step", explode(sequence(lit(0), when(is_build, n_cols).otherwise(n_rows) - 1))
    )
    tile = when(is_build, pmod(salt, n_rows) * n_cols + step).otherwise(
        step * n_cols + pmod(salt, n_cols)
    )
    return replicated_df.select("anchor", tile.alias("tile"), "resident", "fingerprint")


def _build_spanning_edges(
    max_distance: int, rows: pa.Table, tile: np.ndarray
) -> pa.Table:
    """Compare all probe rows with each build row of their tile in turn, and return a spanning forest of the matches."""
    fingerprints = rows["fingerprint"].to_numpy().view(np.uint64)
    is_build = rows["resident"].to_numpy()
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    probe_indices = np.flatnonzero(~is_build)
    build_indices = offsets(np.bincount(tile))[tile[probe_indices]]
    edges = [np.empty((2, 0), np.int64)]
    while (is_active := is_build[build_indices]).any():
        probe_indices = probe_indices[is_active]
        build_indices = build_indices[is_active]
        a = fingerprints[build_indices]
        b = fingerprints[probe_indices]
        is_match = (a < b) & (np.bitwise_count(a ^ b) <= max_distance)
        edges.append(
            node_ids[np.stack([build_indices[is_match], probe_indices[is_match]])]
        )
        build_indices = build_indices + 1
    roots = nodes[component_roots(*np.concatenate(edges, axis=1), len(nodes))]
    return pa.table(
        {
            "a": roots[roots != nodes].view(np.int64),
            "b": nodes[roots != nodes].view(np.int64),
        }
    )
