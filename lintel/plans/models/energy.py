"""Predict missing energy ratings from building features instead of imputing the mode.

Ratings are ordinal, so the model regresses on their index in the scale and rounds to the nearest rating.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    floor,
    get,
    greatest,
    least,
    lit,
    when,
)

from lintel.catalog import query
from lintel.operators.dedup import filter_unique_keys
from lintel.operators.regression import LinearModel
from lintel.schema import COUNT_COLUMNS
from lintel.session import run_in_parallel
from lintel.sources.inputs import read_input
from lintel.sources.scratch import stage

RATINGS = ["A", "B", "C", "D", "E", "F", "G"]

_NUMERIC_FEATURES = ("surface_m2", *COUNT_COLUMNS)
_CATEGORICAL_FEATURES = ("property_type", "condition", "heating_type", "parking")


@dataclass(frozen=True)
class RatingModel:
    """A linear regression on the rating's ordinal index, and the ratings seen in training."""

    position: LinearModel
    seen: list[str]

    @classmethod
    def fit(cls, train_df: DataFrame) -> RatingModel:
        """Fit the model on properties whose ``energy_rating`` is one of the ``RATINGS``."""
        target = array_position(lit(RATINGS), col("energy_rating")) - 1
        regressor, rating_rows = run_in_parallel(
            train_df.sparkSession,
            lambda: LinearModel.fit(
                train_df, target, _NUMERIC_FEATURES, _CATEGORICAL_FEATURES
            ),
            lambda: train_df.select("energy_rating").distinct().collect(),
        )
        return cls(regressor, sorted(row.energy_rating for row in rating_rows))

    def predict(self, properties: DataFrame) -> DataFrame:
        """Add ``predicted_rating``: the nearest of the ratings seen in training, or null if there were none."""
        predictions = self.position.predict(properties, "predicted_rating")
        return predictions.withColumn(
            "predicted_rating", self._nearest_rating(col("predicted_rating"))
        )

    def _nearest_rating(self, position: Column) -> Column:
        if not self.seen:
            return lit(None).cast("string")
        cutoffs = [
            (RATINGS.index(better) + RATINGS.index(worse)) / 2
            for better, worse in pairwise(self.seen)
        ]
        # Cutoffs are multiples of 0.5, so a lookup table with bins of width 0.5 covers them all.
        bin_labels = [
            self.seen[sum(cutoff <= i / 2 for cutoff in cutoffs)]
            for i in range(2 * len(RATINGS))
        ]
        bin_index = least(
            greatest(floor(position * 2), lit(0)), lit(len(bin_labels) - 1)
        )
        return get(lit(bin_labels), bin_index.cast("int"))


def predict_energy_ratings(properties: DataFrame) -> DataFrame:
    """Predict ratings for unrated properties and for a holdout set of rated ones used to evaluate the model.

    The holdout set consists of the keys ending in 0 or 5. Properties with a null or duplicate key are dropped.
    """
    is_rated = coalesce(col("energy_rating").isin(RATINGS), lit(False))
    role = (
        when(~is_rated, "missing")
        .when(col("property_key").rlike(r"[05]\z"), "holdout")
        .otherwise("training")
    )
    dataset = stage(
        filter_unique_keys(properties.drop("created_at"), "property_key").withColumn(
            "row_role", role
        )
    )
    model = RatingModel.fit(dataset.filter("row_role = 'training'"))
    predictions = model.predict(dataset.filter("row_role <> 'training'"))
    return predictions.select(
        "property_key", "row_role", "energy_rating", "predicted_rating"
    )


@query
def energy_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict energy ratings for the stored properties that lack one, and for a holdout set.

    ``row_role`` is ``missing`` or ``holdout``. Holdout ratings are excluded from training, so they can be used to
    evaluate the model.
    """
    return predict_energy_ratings(read_input(spark, data_dir, "mart_properties"))
