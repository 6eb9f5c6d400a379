"""Anomaly detection for listings whose values are individually within bounds but implausible in combination.

Each signal is a metric that is stable within a peer group, such as the area per room of a studio. A listing's
deviation is its robust z-score relative to the peer median, and its anomaly score is the Euclidean norm of all its
deviations. Only observed values are scored, since imputed values carry no information about the listing.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    expr,
    greatest,
    lit,
    rint,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from lintel.catalog import query
from lintel.functions.text import concat_matching_names
from lintel.operators.joins import join_on
from lintel.operators.quantiles import quantiles
from lintel.operators.reshape import explode_variants
from lintel.operators.sequences import with_rank
from lintel.operators.skew import fits_one_task
from lintel.plans.warehouse.rules import DEFAULT_AS_OF, SilverRules
from lintel.plans.warehouse.silver import select_valid_listings
from lintel.schema import CITY, NUMBER_COLUMNS
from lintel.sources.inputs import read_input
from lintel.sources.scratch import stage


class AnomalySignal(NamedTuple):
    """A SQL expression, the columns that define its peer groups, and a lower bound on the spread within a group."""

    value: str
    peers: tuple[str, ...]
    min_spread: float

    def measured(self) -> Column:
        """Return the signal value, or null if the value or any peer group column is null."""
        return when(concat(*self.peers).isNotNull(), expr(self.value))


SIGNALS = {
    "price_for_city": AnomalySignal("ln(price) - ln(surface_m2)", CITY, 0.25),
    "surface_for_type": AnomalySignal("ln(surface_m2)", ("property_type",), 0.25),
    "area_per_room": AnomalySignal(
        "ln(surface_m2 / num_rooms)", ("property_type",), 0.25
    ),
    "bathrooms_per_room": AnomalySignal(
        "ln(num_bathrooms / num_rooms)", ("property_type",), 0.35
    ),
    "floor_for_type": AnomalySignal("ln(1 + floor)", ("property_type",), 0.5),
    "age_for_energy_rating": AnomalySignal("year_built", ("energy_rating",), 20.0),
}
MIN_PEERS = 8
ANOMALY_THRESHOLD = 5.0

_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
_NORMAL_IQR = 1.349
_CATEGORICAL_COLUMNS = (*CITY, "property_type", "energy_rating")
_INPUT_COLUMNS = (*_CATEGORICAL_COLUMNS, *NUMBER_COLUMNS)


def with_anomaly_scores(listings: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, ``is_suspicious``, and the ``main_signal`` with its signed ``main_deviation``.

    If a listing's peer group is too small, the signal falls back to the weighted average of all groups' statistics. A
    signal with a null input has zero deviation.
    """
    peer_stats = stage(_compute_peer_stats(listings))
    weighted_means = (
        F.sum(col(name) * col("value_count")) / F.sum("value_count")
        for name in ("median", "spread")
    )
    defaults = {
        signal: stats
        for signal, *stats in peer_stats.groupBy("signal")
        .agg(*weighted_means)
        .collect()
    }

    joined, deviations = listings, {}
    for peer_keys in dict.fromkeys(signal.peers for signal in SIGNALS.values()):
        joined = join_on(
            joined,
            _select_reliable_peer_stats(peer_stats, peer_keys),
            peer_keys,
            "left",
        )
    for name, signal in SIGNALS.items():
        default_median, default_spread = map(lit, defaults.get(name, [0.0, 0.0]))
        spread = greatest(
            coalesce(f"{name}_spread", default_spread), lit(signal.min_spread)
        )
        deviations[name] = zeroifnull(
            (signal.measured() - coalesce(f"{name}_median", default_median)) / spread
        )

    score = F.round(sqrt(sum(col(name) * col(name) for name in SIGNALS)), 6)
    candidates = (
        struct(F.abs(name), lit(name).alias("signal"), col(name).alias("deviation"))
        for name in SIGNALS
    )
    main_signal = greatest(*candidates)
    return joined.withColumns(deviations).select(
        *listings.columns,
        score.alias("anomaly_score"),
        (score >= ANOMALY_THRESHOLD).alias("is_suspicious"),
        main_signal["signal"].alias("main_signal"),
        main_signal["deviation"].alias("main_deviation"),
    )


def _select_reliable_peer_stats(
    peer_stats: DataFrame, peer_keys: tuple[str, ...]
) -> DataFrame:
    """Pivot to one row per peer group, with the median and spread of each signal with at least ``MIN_PEERS`` values."""
    signal_names = [
        name for name, signal in SIGNALS.items() if signal.peers == peer_keys
    ]
    reliable = peer_stats.filter(
        col("signal").isin(signal_names) & (col("value_count") >= MIN_PEERS)
    )
    agg_exprs = (
        F.max(when(col("signal") == name, col(stat))).alias(f"{name}_{stat}")
        for name in signal_names
        for stat in ("median", "spread")
    )
    return reliable.groupBy(
        *(col("peers")[i].alias(column) for i, column in enumerate(peer_keys))
    ).agg(*agg_exprs)


def _compute_peer_stats(listings: DataFrame) -> DataFrame:
    """Compute ``median`` and ``spread`` per signal and peer group from histograms of values rounded to two decimals."""
    signal_values = explode_variants(
        {
            "signal": lit(name),
            "peers": array(*signal.peers),
            "value": rint(signal.measured() * 100) / 100,
        }
        for name, signal in SIGNALS.items()
    )
    histograms = stage(
        listings.select(signal_values).groupBy("signal", "peers", "value").count()
    )
    quartiles = quantiles(
        histograms,
        ["signal", "peers"],
        col("value"),
        _QUARTILES,
        "count",
        is_small=fits_one_task(histograms),
    )
    return quartiles.withColumn("spread", (col("q3") - col("q1")) / _NORMAL_IQR)


def rank_anomalies(bronze: DataFrame, rules: SilverRules) -> DataFrame:
    """Return every silver listing with its score, ``anomaly_rank`` and the names of its imputed columns.

    The imputed listings are staged. Otherwise each of three passes would repeat the imputation, and Spark would fuse
    imputation and scoring into a generated method too large for the JVM to compile.
    """
    silver = select_valid_listings(
        bronze, rules, _CATEGORICAL_COLUMNS, source_suffix="_source"
    )
    observed_flags = (
        (col(f"{name}_source") == "given").alias(f"{name}_given")
        for name in _INPUT_COLUMNS
    )
    silver = stage(silver.select("listing_id", *_INPUT_COLUMNS, *observed_flags))
    filled_columns = concat_matching_names(
        {name: ~col(f"{name}_given") for name in _INPUT_COLUMNS}
    )
    observed_values = (
        when(col(f"{name}_given"), col(name)).alias(name) for name in _INPUT_COLUMNS
    )
    display_columns = (
        struct(*_INPUT_COLUMNS).alias("shown"),
        filled_columns.alias("filled_columns"),
    )
    scored = with_anomaly_scores(
        silver.select("listing_id", *observed_values, *display_columns)
    )
    scored = scored.withColumns(
        {name: col("shown")[name] for name in _INPUT_COLUMNS}
    ).drop("shown")
    return with_rank(scored, [desc("anomaly_score"), "listing_id"], "anomaly_rank")


@query
def listing_anomaly_scores(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank all silver listings by anomaly score and report the main contributing signal for each.

    A studio of 400 square metres or a villa priced at a month's rent passes every bounds check but ranks at the top
    here. The columns named in ``filled_columns`` were imputed in silver and are excluded from scoring.
    """
    return rank_anomalies(
        read_input(spark, data_dir, "raw_listings"), SilverRules(as_of)
    )
