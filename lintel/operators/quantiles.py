"""Exact medians and quantiles per group, for groups of any size.

Spark's ``percentile`` keeps all distinct values of a group in one task's memory. This module avoids that with two
passes: a histogram locates the bins that contain the target ranks, then only the values in those bins are fetched.
Both passes must see identical values, so stage nondeterministic inputs such as floating-point sums or sketches.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    floor,
    lit,
    log2,
    signum,
    struct,
    when,
)

from lintel.operators.joins import join_on
from lintel.operators.reshape import expand_grouping_sets
from lintel.operators.skew import get_hot_group_threshold
from lintel.sources.scratch import stage

_BANDS_PER_DOUBLING = 128
_BINS_PER_SPLIT = 4096
_EXPONENT_SENTINEL = -1100


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    fractions: Mapping[str, float],
    weight_col: str | None = None,
    count_col: str = "value_count",
    *,
    is_small: bool = False,
) -> DataFrame:
    """Return one row per non-empty group, with its keys, value count and a column per entry in ``fractions``.

    Quantiles are linearly interpolated, so the median of an even count is the mean of the middle two. Null values are
    ignored, null keys form a group, and ``weight_col`` holds frequency weights. Set ``is_small`` if the input is known
    to fit in one task: groups are then sorted directly, which is faster and gives the same result.
    """
    values = _prepare_weighted_values(df, value, weight_col).select(
        *keys, "_value", "_weight"
    )
    ranked = (
        _rank_values(values, keys)
        if is_small
        else _rank_candidates(values, keys, fractions.values())
    )
    quantile_exprs = (
        _interpolate_quantile(q, lambda agg: agg).alias(name)
        for name, q in fractions.items()
    )
    return (
        ranked.groupBy(*keys, "_total")
        .agg(*quantile_exprs)
        .withColumnRenamed("_total", count_col)
    )


def with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    fractions: Mapping[str, float],
    weight_col: str | None = None,
    count_col: str = "value_count",
    *,
    is_small: bool = False,
) -> DataFrame:
    """Add each group's ``quantiles`` output to its rows, dropping rows where ``value`` is null."""
    weighted = _prepare_weighted_values(df, value, weight_col).drop(
        count_col, *fractions
    )
    if is_small:
        window = Window.partitionBy(*keys)
        quantile_exprs = {
            name: _interpolate_quantile(q, lambda agg: agg.over(window))
            for name, q in fractions.items()
        }
        result = _rank_values(weighted, keys).withColumns(
            {count_col: col("_total"), **quantile_exprs}
        )
    else:
        result = join_on(
            weighted,
            stage(quantiles(df, keys, value, fractions, weight_col, count_col)),
            keys,
        )
    return result.drop("_value", "_weight", "_through", "_total")


def rollup_quantiles(
    df: DataFrame,
    level_col: str,
    grouping_sets: Mapping[str, Sequence[str]],
    value: Column,
    fractions: Mapping[str, float],
    weight_col: str | None = None,
) -> DataFrame:
    """Compute ``quantiles`` and ``value_sum`` for every named grouping set, in a total of two passes over ``df``.

    The finest-grained histogram is rolled up to each level. The second pass fetches the target bins of all levels.
    """
    all_keys = list(
        dict.fromkeys(
            key for level_keys in grouping_sets.values() for key in level_keys
        )
    )
    keys = [level_col, *all_keys]
    fine_band_keys = [*all_keys, "_band"]
    band_keys = [level_col, *all_keys, "_band"]
    values = (
        _prepare_weighted_values(df, value, weight_col)
        .withColumn("_band", _band())
        .select(*fine_band_keys, "_value", "_weight")
    )
    fine_bins = stage(
        _aggregate_bins(
            values,
            fine_band_keys,
            F.sum(col("_value") * col("_weight")).alias("value_sum"),
        )
    )

    expanded_bins = expand_grouping_sets(
        fine_bins.withColumn("_fine", struct(*fine_band_keys)), level_col, grouping_sets
    )
    agg_funcs = {
        "_value": F.min,
        "_to": F.max,
        "_weight": F.sum,
        "_rows": F.sum,
        "value_sum": F.sum,
    }
    bins = expanded_bins.groupBy(*band_keys).agg(
        *(func(name).alias(name) for name, func in agg_funcs.items())
    )
    bins = _rank_values(bins, keys).withColumn(
        "value_sum", F.sum("value_sum").over(Window.partitionBy(*keys))
    )
    target_bins = stage(
        _select_target_bins(bins, [*band_keys, "value_sum"], fractions.values())
    )

    candidates = join_on(
        values,
        join_on(expanded_bins, target_bins, band_keys, "left_semi").select("_fine.*"),
        fine_band_keys,
        "left_semi",
    )
    ranked = _refine_bins(
        expand_grouping_sets(candidates, level_col, grouping_sets),
        band_keys,
        target_bins,
        fractions.values(),
    )
    quantile_exprs = (
        _interpolate_quantile(q, lambda agg: agg).alias(name)
        for name, q in fractions.items()
    )
    with_sums = ranked.unionByName(
        target_bins.select(*keys, "_total", "value_sum"), allowMissingColumns=True
    )
    result = with_sums.groupBy(*keys, "_total").agg(
        *quantile_exprs, F.max("value_sum").alias("value_sum")
    )
    return result.withColumnRenamed("_total", "value_count")


def _prepare_weighted_values(
    df: DataFrame, value: Column, weight_col: str | None
) -> DataFrame:
    weight = col(weight_col) if weight_col else lit(1)
    weighted = df.withColumns(
        {"_value": value.cast("double"), "_weight": weight.cast("bigint")}
    )
    return weighted.filter("_value IS NOT NULL")


def _cumulative_weight(
    keys: Sequence[str], frame_end: int = Window.currentRow
) -> Column:
    window = Window.partitionBy(*keys).orderBy("_value")
    return F.sum("_weight").over(
        window.rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _rank_values(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each row's inclusive cumulative weight (``_through``) and its group's total weight (``_total``)."""
    total_weight = _cumulative_weight(keys, Window.unboundedFollowing)
    return values.withColumns(
        {"_through": _cumulative_weight(keys), "_total": total_weight}
    )


def _position(q: float) -> Column:
    """Return the zero-based, fractional position of quantile ``q`` in the group's sorted values."""
    return (col("_total") - 1) * q


def _interpolate_quantile(q: float, wrap_agg: Callable[[Column], Column]) -> Column:
    """Interpolate between the two values around quantile ``q``. ``wrap_agg`` can apply a window to each aggregate."""
    position = _position(q)
    lower, upper = (
        wrap_agg(F.min(when(col("_through") > rank, col("_value"))))
        for rank in (floor(position), ceil(position))
    )
    upper_weight = position - floor(position)
    return when(lower == upper, lower).otherwise(
        lower * (1 - upper_weight) + upper * upper_weight
    )


def _rank_candidates(
    values: DataFrame, keys: Sequence[str], fractions: Collection[float]
) -> DataFrame:
    """Rank values as ``_rank_values`` does, but only a bounded number of them around the target ranks.

    The initial bins are log-scale bands, which need no prior knowledge of the distribution. A target bin that is too
    large for one task is split 4096 ways, which can happen at most four times given a double's 53-bit precision.
    """
    values = values.withColumn("_band", _band())
    band_keys = [*keys, "_band"]
    return _refine_bins(
        values,
        band_keys,
        stage(
            _select_target_bins(
                _rank_values(_aggregate_bins(values, band_keys), keys),
                band_keys,
                fractions,
            )
        ),
        fractions,
    )


def _band() -> Column:
    return signum("_value") * floor(
        (log2(F.abs("_value")) - _EXPONENT_SENTINEL) * _BANDS_PER_DOUBLING
    )


def _refine_bins(
    values: DataFrame,
    band_keys: Sequence[str],
    target_bins: DataFrame,
    fractions: Collection[float],
) -> DataFrame:
    """Split oversized ``target_bins`` until each fits in a task, then return their ranked values."""
    bin_keys = [*band_keys, "_before", "_total"]
    cumulative_weight = col("_before") + _cumulative_weight(bin_keys)
    sub_bin = floor(expr("try_divide(_value - _from, _to - _from)") * _BINS_PER_SPLIT)
    is_too_large = (col("_rows") > get_hot_group_threshold(values.sparkSession)) & (
        col("_from") < col("_to")
    )
    while True:
        candidates = join_on(
            values.select(*band_keys, "_value", "_weight"), target_bins, band_keys
        ).filter("_value BETWEEN _from AND _to")
        values = candidates.groupBy(*bin_keys, "_from", "_to", "_value").agg(
            F.sum("_weight").alias("_weight")
        )
        if target_bins.filter(is_too_large).isEmpty():
            return values.withColumn("_through", cumulative_weight)
        values = stage(values)
        bins = _aggregate_bins(
            values.withColumn("_cut", sub_bin), [*bin_keys, "_cut"]
        ).withColumn("_through", cumulative_weight)
        target_bins = stage(_select_target_bins(bins, band_keys, fractions))


def _aggregate_bins(
    values: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute each bin's minimum (used as its sort key), maximum, total weight and row count."""
    return values.groupBy(*keys).agg(
        F.min("_value").alias("_value"),
        F.max("_value").alias("_to"),
        F.sum("_weight").alias("_weight"),
        count("*").alias("_rows"),
        *extra_aggs,
    )


def _select_target_bins(
    bins: DataFrame, band_keys: Sequence[str], fractions: Collection[float]
) -> DataFrame:
    """Return the ranked bins that contain a target rank, with their value range and preceding cumulative weight."""
    start_rank = col("_through") - col("_weight")
    end_rank = col("_through")
    contains_rank = (
        (start_rank <= ceil(_position(q))) & (end_rank > floor(_position(q)))
        for q in fractions
    )
    return bins.filter(reduce(or_, contains_rank)).select(
        *band_keys,
        col("_value").alias("_from"),
        "_to",
        start_rank.alias("_before"),
        "_total",
        "_rows",
    )
