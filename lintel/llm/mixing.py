"""Mix corpus sources to target weights by downsampling or upsampling their documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from lintel.llm.corpus import (
    apply_copy_counts,
    build_copy_estimator,
    explode_copies,
    read_table,
    row_key,
    text_or_empty,
)
from lintel.llm.cube import balanced_sample
from lintel.llm.joins import skew_aware_lookup
from lintel.sources.scratch import coalesce_small_output, stage


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing. Sizes are word counts.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence cycled over the sources
    in code point order, nulls last. The total target is ``budget`` times the corpus size. Each source is capped at
    ``max_epochs`` times its own size, and any excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.5
    max_epochs: float = 2
    seed: int = 0


def plan_mix(
    docs: DataFrame, config: MixConfig = MixConfig(), block_docs: int = 4096
) -> DataFrame:
    """Compute how many ``copies`` of each row of ``docs`` (``doc_id``, ``text``, ``source``) to include in the mix.

    Also returns ``size``, ``source_size``, ``target``, ``taken`` (size times copies), ``source`` and the row's ``key``.
    At 1.3 epochs, every document in a source is included once, and again with probability 0.3. Cube method sampling
    keeps each source within half a document of its target size and within two of its expected document count.

    The plan is deterministic regardless of partitioning. Null texts have size 0, null is treated as its own source,
    and sources with no words get no copies. Null or duplicate ids get no special treatment, and identical rows are
    sampled individually. Other columns are dropped, and an empty input produces an empty plan.
    """
    size = (
        regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+"))
        .cast("long")
        .alias("size")
    )
    metadata = docs.select(row_key(), struct("source").alias("origin"), size)
    doc_sizes = stage(
        coalesce_small_output(metadata.groupBy(*metadata.columns).count())
    )
    with_targets = skew_aware_lookup(
        doc_sizes, stage(_compute_source_targets(doc_sizes, config)), "origin", "inner"
    )
    units = explode_copies(with_targets, "count")

    epochs = least(
        coalesce(try_divide("target", "source_size"), lit(0.0)),
        lit(float(config.max_epochs)),
    )
    units = units.withColumns(
        {"probability": epochs % 1, "draw": xxhash64(lit(config.seed), "key", "copy")}
    )
    copies = (floor(epochs) + col("probability")).cast("int")
    return balanced_sample(units, block_docs).select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * copies).alias("taken"),
        copies.alias("copies"),
        "origin.source",
        "key",
    )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Resample ``docs`` using the copy counts from ``plan_mix``. Rows are unchanged, so copies share a ``doc_id``."""
    totals = (count("*").alias("present"), F.sum("copies").alias("copies"))
    copy_counts = stage(
        coalesce_small_output(plan_mix(docs, config).groupBy("key").agg(*totals))
    )
    return apply_copy_counts(docs, copy_counts, build_copy_estimator(copy_counts))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count under the default ``MixConfig``, with its source's size and target."""
    return plan_mix(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    ).drop("key")


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target size by water-filling. The unpartitioned windows see only one row per source.

    Sources are sorted in the order they reach their caps. Assuming all earlier sources are capped, the remaining budget
    per unit of remaining weight is a lower bound on the true level. It is exact for one source, so the maximum is used.
    """
    totals = (
        F.sum(col("size") * col("count")).alias("source_size"),
        F.sum("count").alias("stratum_units"),
    )
    sources = doc_sizes.groupBy("origin").agg(*totals)
    sources = sources.withColumn(
        "stratum", row_number().over(Window.orderBy(asc_nulls_last("origin.source")))
    )
    weight = _weight(config.weights)
    cap = col("source_size") * float(config.max_epochs)

    running_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "stratum")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = F.sum("source_size").over(full_window) * float(config.budget) - (
        F.sum(cap).over(running_window) - cap
    )
    remaining_weight = F.sum(weight).over(full_window) - (
        F.sum(weight).over(running_window) - weight
    )
    levels = sources.withColumn(
        "level", when(weight > 0, remaining_budget / remaining_weight).otherwise(0.0)
    )
    return levels.withColumn(
        "target", least(cap, weight * F.max("level").over(full_window))
    ).drop("level")


def _weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return lit([float(weight) for weight in weights])[
            (col("stratum") - 1) % len(weights)
        ]
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = map_from_arrays(
        lit(list(named_weights)), lit(list(named_weights.values()))
    ).cast("map<string, double>")
    source = col("origin.source")
    return when(source.isNull(), float(weights.get(None, 0))).otherwise(
        coalesce(weight_map[source], lit(0.0))
    )
