"""Exact k-nearest-neighbour search within a lookback window, without comparing all pairs."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    floor,
    sort_array,
    struct,
)

from lintel.operators.dedup import top_per_key
from lintel.operators.group_batches import map_whole_groups
from lintel.operators.joins import join_on


def with_nearest_earlier(
    df: DataFrame,
    keys: Sequence[str],
    size_col: str,
    day_col: str,
    payload_cols: Sequence[str],
    k: int,
    max_days: int,
) -> DataFrame:
    """Add ``nearest``: up to ``k`` rows with the same keys, 1 to ``max_days`` days earlier, closest in ``size_col``.

    The column is an array of ``payload_cols`` structs, ordered by size difference, then most recent day, then payload.
    ``size_col`` and ``day_col`` must hold integers. A row with a null size, day or key has no neighbours.

    Rows with the same keys, size and day have the same neighbours, and only the first ``k`` of them are candidate
    neighbours for other rows. A task therefore processes at most ``k`` rows per size and day, over two periods of
    ``max_days``, regardless of how many rows a key has.
    """
    join_keys = [*keys, size_col, day_col]
    candidates = top_per_key(
        df.dropna(subset=join_keys).select(*join_keys, *payload_cols),
        join_keys,
        payload_cols,
        k,
        "_rank",
    )
    period = floor(col(day_col) / max_days)
    bucketed = candidates.withColumn(
        "_period", explode(array(period, period + 1))
    ).select(
        *join_keys,
        "_period",
        ((col("_rank") == 1) & (col("_period") == period)).alias("_asks"),
        struct(*payload_cols).alias("_payload"),
    )

    def find_neighbours(table: pa.Table, group_ids: np.ndarray) -> pa.Table:
        sizes, days = (
            table[name].to_numpy().astype(np.int64) for name in (size_col, day_col)
        )
        queries = np.flatnonzero(table["_asks"].to_numpy())
        matches = _search_outwards(
            group_ids, sizes, days.max() - days, queries, k, max_days
        )
        counts = (matches >= 0).sum(axis=1)
        match_idx = matches[matches >= 0]
        query_idx = np.repeat(queries, counts)
        payloads = table["_payload"].combine_chunks().take(match_idx)
        fields = [
            np.abs(sizes[match_idx] - sizes[query_idx]),
            days[query_idx] - days[match_idx],
            payloads,
        ]
        structs = pa.StructArray.from_arrays(fields, ["difference", "age", "payload"])
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
        return (
            table.select(join_keys)
            .take(queries)
            .append_column("_found", pa.ListArray.from_arrays(offsets, structs))
        )

    dtypes = dict(bucketed.dtypes)
    neighbours_type = (
        f"array<struct<difference: bigint, age: bigint, payload: {dtypes['_payload']}>>"
    )
    schema = ", ".join(
        [*(f"{name} {dtypes[name]}" for name in join_keys), f"_found {neighbours_type}"]
    )
    neighbours = map_whole_groups(
        bucketed,
        [*keys, "_period"],
        [size_col, desc(day_col), "_payload"],
        find_neighbours,
        schema,
    )
    top_k = neighbours.select(
        *join_keys, F.slice(sort_array("_found"), 1, k)["payload"].alias("nearest")
    )
    return join_on(df, top_k, join_keys, "left").withColumn(
        "nearest", coalesce("nearest", array())
    )


def _search_outwards(
    group_ids: np.ndarray,
    sizes: np.ndarray,
    ages: np.ndarray,
    queries: np.ndarray,
    k: int,
    max_days: int,
) -> np.ndarray:
    """Return the indices of each query row's ``k`` nearest rows in each size direction, padded with -1.

    Rows must be sorted by group, size and age, so each size forms a run that can be binary searched for the day range.
    All queries advance one run per iteration, and stop once they have ``k`` matches or reach the end of their group.
    """
    is_run_start = np.concatenate(
        [[True], (group_ids[1:] != group_ids[:-1]) | (sizes[1:] != sizes[:-1])]
    )
    run_ids = np.cumsum(is_run_start) - 1
    group_by_run = np.append(group_ids[is_run_start], -1)
    stride = ages.max() + max_days + 1
    sort_keys = run_ids * stride + ages

    matches = np.full((len(queries), 2, k), -1)
    for direction, (start_offset, step) in enumerate([(0, 1), (-1, -1)]):
        active = np.arange(len(queries))
        cursors = run_ids[queries] + start_offset
        counts = np.zeros(len(queries), dtype=int)
        while (
            is_pending := (group_by_run[cursors] == group_ids[queries[active]])
            & (counts < k)
        ).any():
            active = active[is_pending]
            cursors = cursors[is_pending]
            counts = counts[is_pending]
            query_keys = cursors * stride + ages[queries[active]]
            starts = np.searchsorted(sort_keys, query_keys, side="right")
            new_counts = np.minimum(
                np.searchsorted(sort_keys, query_keys + max_days, side="right")
                - starts,
                k - counts,
            )
            for i in range(new_counts.max()):
                has_match = new_counts > i
                matches[active[has_match], direction, counts[has_match] + i] = (
                    starts[has_match] + i
                )
            cursors = cursors + step
            counts = counts + new_counts
    return matches.reshape(len(queries), 2 * k)
