"""Apply vectorized functions to batches of many small groups.

``applyInArrow`` calls Python once per group, so call overhead dominates when groups have only a few rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

import lintel

Batches = Iterator[pa.RecordBatch]
GroupFunction = Callable[[pa.Table, np.ndarray], pa.Table]


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Call ``mapInArrow`` with this package pickled by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(lintel)
    return rows.mapInArrow(function, schema)


def map_values(
    function: Callable[[pa.Array], pa.Array], return_type: str, column: Column
) -> Column:
    """Apply ``function`` to ``column`` as an Arrow UDF, pickling the code by value as in ``map_batches``."""

    def run(batch: pa.Array) -> pa.Array:
        return function(batch)

    cloudpickle.register_pickle_by_value(lintel)
    return arrow_udf(run, return_type)(column)


def map_whole_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    function: GroupFunction,
    schema: str,
) -> DataFrame:
    """Call ``function`` on batches of complete groups, sorted by ``keys`` and ``order``, with each row's group index.

    Keys must not be null, and the caller must ensure that every group fits in memory.
    """

    def run(batches: Batches) -> Batches:
        for table in _align_batches_to_groups(batches, keys):
            yield from function(
                table, np.cumsum(_group_starts(table, keys)) - 1
            ).to_batches()

    return map_batches(
        rows.repartition(*keys).sortWithinPartitions(*keys, *order), run, schema
    )


def _group_starts(rows: pa.Table | pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    key_changes = [
        np.asarray(pc.not_equal(rows[key][1:], rows[key][:-1]), dtype=bool)
        for key in keys
    ]
    return np.concatenate([[True], np.logical_or.reduce(key_changes)])


def _align_batches_to_groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield tables of complete groups, buffering the last group of each batch because it may continue in the next."""
    buffer = []
    for batch in batches:
        if last_group_start := np.flatnonzero(_group_starts(batch, keys))[-1]:
            yield pa.Table.from_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)
