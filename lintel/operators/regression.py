"""Linear regression on numeric and categorical features that handles nulls, outliers and unseen levels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    zeroifnull,
)

from lintel.operators.dedup import top_per_key
from lintel.operators.joins import lookup
from lintel.operators.quantiles import quantiles
from lintel.operators.skew import fits_one_task
from lintel.session import run_in_parallel
from lintel.sources.scratch import stage

# Pseudo-count that shrinks a rare level's effect towards zero.
_PRIOR_ROWS = 1.0
_RIDGE_PENALTY = 1e-4
_RANGE_QUANTILES = {"low": 0.002, "middle": 0.5, "high": 0.998}


@dataclass(frozen=True)
class LinearModel:
    """Linear model with coefficients for numeric features and frequent levels, and a lookup table for rare levels.

    ``ranges`` holds the lower bound, median and upper bound of each numeric column: nulls are imputed with the median
    and outliers are clipped to the bounds. ``levels`` lists the frequent values of each categorical column. The
    high-cardinality columns in ``many_levels`` also have rare levels, whose smoothed mean residuals are stored in
    ``rare_effects`` (``name``, ``level``, ``effect``). Unseen levels have no effect.
    """

    ranges: dict[str, list[float]]
    levels: dict[str, list[str]]
    many_levels: Sequence[str] = ()
    coefficients: Sequence[float] = ()
    intercept: float = 0.0
    rare_effects: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target: Column,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        max_levels: int = 50,
    ) -> LinearModel:
        """Fit by least squares, one-hot encoding the ``max_levels`` most frequent levels of each categorical column."""
        ranges, top_levels = run_in_parallel(
            df.sparkSession,
            lambda: _compute_feature_ranges(df, numeric_cols),
            lambda: _get_most_frequent_levels(df, categorical_cols, max_levels + 1),
        )
        levels = {
            name: sorted(values[:max_levels]) for name, values in top_levels.items()
        }
        return cls(
            ranges,
            levels,
            [name for name, values in top_levels.items() if values[max_levels:]],
        ).refit(df, target)

    def refit(self, df: DataFrame, target: Column) -> LinearModel:
        """Fit the same features to a new target. The normal equations are aggregated in one distributed pass."""
        if df.isEmpty():
            return self
        features = array_to_vector(array(*self._features() or [lit(0.0)]))
        training_data = df.select(
            features.alias("features"), target.cast("double").alias("label")
        )
        fitted = GeneralizedLinearRegression(
            family="gaussian", regParam=_RIDGE_PENALTY
        ).fit(training_data)
        model = LinearModel(
            self.ranges,
            self.levels,
            (),
            fitted.coefficients.toArray().tolist(),
            fitted.intercept,
        )
        for name in self.many_levels:
            model = model._with_rare_levels(df, target, name)
        return model

    def predict(self, df: DataFrame, column: str) -> DataFrame:
        """Add the prediction for each row as ``column``. Predictions are never null."""
        terms = (
            feature * weight
            for feature, weight in zip(self._features(), self.coefficients)
        )
        df = df.withColumn(column, sum(terms, lit(self.intercept)))
        for name in self.many_levels:
            effects = (
                self.rare_effects.filter(col("name") == name)
                .select("level", "effect")
                .toDF(name, "_effect")
            )
            df = lookup(df, effects, [name]).withColumn(
                column, col(column) + zeroifnull("_effect")
            )
            df = df.drop("_effect")
        return df

    def plain_values(self) -> dict:
        """Return all fields except ``rare_effects`` as a JSON-serializable dict."""
        return {
            name: value for name, value in vars(self).items() if name != "rare_effects"
        }

    def _with_rare_levels(
        self, df: DataFrame, target: Column, name: str
    ) -> LinearModel:
        rare_rows = self.predict(
            df.filter(~col(name).isin(self.levels[name])), "_expected"
        )
        effect = (F.sum(target - col("_expected")) / (count("*") + _PRIOR_ROWS)).alias(
            "effect"
        )
        effects = rare_rows.groupBy(
            lit(name).alias("name"), col(name).alias("level")
        ).agg(effect)
        effects = (
            effects if self.rare_effects is None else effects.union(self.rare_effects)
        )
        return replace(
            self, many_levels=[*self.many_levels, name], rare_effects=stage(effects)
        )

    def _features(self) -> list[Column]:
        numeric = [
            least(greatest(coalesce(name, lit(median)), lit(lower)), lit(upper))
            - median
            for name, (lower, median, upper) in self.ranges.items()
        ]
        one_hot = [
            col(name).eqNullSafe(level).cast("double")
            for name, levels in self.levels.items()
            for level in levels
        ]
        return numeric + one_hot


def _compute_feature_ranges(
    df: DataFrame, numeric_cols: Sequence[str]
) -> dict[str, list[float]]:
    """Compute exact clipping bounds and medians. A quantile sketch would make the model depend on row order."""
    values = df.select(*(col(name).cast("double") for name in numeric_cols)).unpivot(
        [], list(numeric_cols), "name", "value"
    )
    counts = stage(values.groupBy("name", "value").count())
    ranges = quantiles(
        counts,
        ["name"],
        col("value"),
        _RANGE_QUANTILES,
        "count",
        is_small=fits_one_task(counts),
    )
    return {
        name: stats
        for name, *stats in sorted(ranges.select("name", *_RANGE_QUANTILES).collect())
    }


def _get_most_frequent_levels(
    df: DataFrame, categorical_cols: Sequence[str], limit: int
) -> dict[str, list[str]]:
    counts = (
        df.unpivot([], list(categorical_cols), "name", "level")
        .dropna()
        .groupBy("name", "level")
        .count()
    )
    ranked = top_per_key(
        counts, ["name"], [desc("count"), "level"], limit, "rank"
    ).select("rank", "name", "level")
    top_levels = sorted(ranked.collect())
    return {
        name: [row.level for row in top_levels if row.name == name]
        for name in categorical_cols
    }
