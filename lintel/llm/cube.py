"""Balanced sampling with the cube method (Deville and Tillé, "Efficient balanced sampling", 2004).

A stratum's inclusion probabilities form a point in the unit cube, and a sample is a vertex. The flight phase is a
zero-mean random walk, which preserves each unit's inclusion probability. Every step lies in the null space of the two
balancing constraints, so the expected unit count and expected total size are preserved exactly. The landing phase
enumerates all roundings of the few remaining units.

The flight phase runs on bounded-size blocks, then repeats on the pooled undecided units (Chauvet, "Stratified
balanced sampling", 2009). This bounds the data per task regardless of stratum size.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, floor, pmod

from lintel.llm.batches import offsets
from lintel.operators.group_batches import map_whole_groups
from lintel.sources.scratch import stage

LANDING_UNITS = 10

_NUM_CONSTRAINTS = 2
_SNAP_TOLERANCE = 1e-9


def balanced_sample(units: DataFrame, units_per_block: int = 4096) -> DataFrame:
    """Draw a balanced sample by rounding each unit's ``probability`` to 0 or 1, preserving the other columns.

    Each unit also needs a ``size``, a non-null ``stratum``, that stratum's unit count ``stratum_units``, and a random
    64-bit ``draw``. These determine the result, independent of partitioning. Per stratum, the sampled unit count is
    within two of its expected value, and the sampled total size is within half the size of the largest unit.
    """
    fan_in = units_per_block // LANDING_UNITS
    if fan_in < 2:
        raise ValueError(f"A block needs room for at least {2 * LANDING_UNITS} units.")
    pending = units.withColumn("blocks", ceil(col("stratum_units") / units_per_block))
    pending = pending.withColumn("block", pmod("draw", "blocks"))
    merged_block_cols = {
        "blocks": ceil(col("blocks") / fan_in),
        "block": floor(col("block") / fan_in),
    }
    is_decided = col("probability").isin(0, 1)
    decided_dfs = []
    while True:
        schema = pending.schema.simpleString()
        sampled = stage(
            map_whole_groups(
                pending, ["stratum", "block"], ["draw", "size"], _sample_blocks, schema
            )
        )
        decided_dfs.append(sampled.filter(is_decided))
        pending = sampled.filter(~is_decided).withColumns(merged_block_cols)
        if pending.isEmpty():
            return reduce(DataFrame.union, decided_dfs).select(*units.columns)


def run_flight_phase(
    probabilities: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most ``LANDING_UNITS`` units. Each step moves disjoint triples until a unit in each is 0 or 1."""
    point = _snap_to_bounds(probabilities)
    while len(undecided := np.flatnonzero(point % 1)) > LANDING_UNITS:
        num_triples = min(len(undecided) // 3, len(undecided) - LANDING_UNITS)
        triples = rng.permutation(undecided)[: 3 * num_triples].reshape(-1, 3)
        direction = np.cross(sizes[triples], np.ones(3))
        direction[~direction.any(axis=1)] = (1, -1, 0)
        forward = _max_step_size(point[triples], direction)
        backward = _max_step_size(point[triples], -direction)
        step = np.where(
            rng.random(num_triples) * (forward + backward) < backward,
            forward,
            -backward,
        )
        point[triples] = _snap_to_bounds(point[triples] + step[:, None] * direction)
    return point


def run_landing_phase(point: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the vertex closest to the expected total size, among those near the expected unit count."""
    undecided = np.flatnonzero(point % 1)
    vertices = np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    deltas = vertices - point[undecided]
    count_error = np.abs(deltas.sum(axis=1))
    size_error = np.abs((deltas * sizes[undecided]).sum(axis=1))
    rounded = point.copy()
    rounded[undecided] = vertices[
        np.lexsort((count_error, size_error, count_error >= _NUM_CONSTRAINTS))[0]
    ]
    return rounded


def _sample_blocks(units: pa.Table, block: np.ndarray) -> pa.Table:
    point = units["probability"].to_numpy().copy()
    sizes = units["size"].to_numpy().astype(np.float64)
    seeds = units["draw"].to_numpy().view(np.uint64)
    is_whole_stratum = units["blocks"].to_numpy() == 1
    for start, end in pairwise(offsets(np.bincount(block)).tolist()):
        rng = np.random.default_rng([int(seeds[start]), end - start])
        flight_result = run_flight_phase(point[start:end], sizes[start:end], rng)
        point[start:end] = (
            run_landing_phase(flight_result, sizes[start:end])
            if is_whole_stratum[start]
            else flight_result
        )
    return units.set_column(
        units.schema.get_field_index("probability"), "probability", pa.array(point)
    )


def _max_step_size(point: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return the largest step along ``direction`` that keeps each row of ``point`` inside the unit cube."""
    with np.errstate(divide="ignore"):
        return (np.where(direction > 0, 1 - point, point) / np.abs(direction)).min(
            axis=1
        )


def _snap_to_bounds(point: np.ndarray) -> np.ndarray:
    return np.where(
        point < _SNAP_TOLERANCE, 0.0, np.where(point > 1 - _SNAP_TOLERANCE, 1.0, point)
    )
