"""Hedonic price model: log price per square metre is the sum of a location effect and property feature effects.

Locations have too high a cardinality to be regression features, so their effects are estimated as mean residuals.
Each neighborhood is shrunk toward its city and each city toward its country, more strongly the fewer listings it has.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    struct,
    unix_date,
)

from lintel.catalog import query
from lintel.operators.joins import join_on
from lintel.operators.regression import LinearModel
from lintel.schema import COUNT_COLUMNS, FEATURE_COLUMNS, LOCATION_COLUMNS
from lintel.sources.scratch import stage
from lintel.sources.star import Star, with_unit_price
from lintel.sources.tables import Table, create_scratch_table

_CATEGORICAL_FEATURES = ("property_type", *FEATURE_COLUMNS)
_NUMERIC_FEATURES = (*COUNT_COLUMNS, "log_surface", "day")

# Shrinkage strength: the weight of the parent location's effect, as a pseudo-count of listings.
_PRIOR_LISTINGS = 1.0
# Clip residuals to this magnitude, so that a 10x typo has the same influence as a price that is off by 4.5x.
_MAX_RESIDUAL = 1.5


@dataclass(frozen=True)
class PriceModel:
    """A linear regression on property features, combined with a lookup table of location effects."""

    features: LinearModel
    places: DataFrame

    @classmethod
    def fit(cls, listings: DataFrame) -> PriceModel:
        """Fit feature effects, then location effects, and refit both so that neither absorbs the other."""
        train_df = _with_features(listings)
        target = log(col("price") / col("surface_m2"))
        initial_model = LinearModel.fit(
            train_df, target, _NUMERIC_FEATURES, _CATEGORICAL_FEATURES
        )
        train_df = initial_model.predict(train_df, "expected")
        expected = col("expected")
        enriched_df = _with_location_effect(
            train_df, _compute_location_effects(train_df, target - expected)
        )
        feature_model = initial_model.refit(
            enriched_df,
            expected + _clip_residual(target - expected - col("place_effect")),
        )
        return cls(
            feature_model,
            _compute_location_effects(
                feature_model.predict(train_df, "expected"), target - expected
            ),
        )

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add ``predicted_price`` to listings with a positive surface. Unseen locations fall back to their parent."""
        enriched_df = _with_location_effect(
            self.features.predict(_with_features(listings), "expected"), self.places
        )
        price = col("surface_m2") * exp(col("expected") + col("place_effect"))
        return enriched_df.select(*listings.columns, price.alias("predicted_price"))

    def save(self, table: Table) -> None:
        """Atomically overwrite ``table`` with all components of the model."""
        model_df = self.places.select(struct("*").alias("place"))
        if (rare_effects := self.features.rare_effects) is not None:
            model_df = model_df.unionByName(
                rare_effects.select(struct("*").alias("rare_level")),
                allowMissingColumns=True,
            )
        table.replace(model_df, notes=self.features.plain_values())

    @classmethod
    def load(cls, table: Table) -> PriceModel:
        """Load the most recently saved model from ``table``."""
        model_df = table.read()
        components = {
            name: model_df.filter(isnotnull(name)).select(f"{name}.*")
            for name in model_df.columns
        }
        return cls(
            LinearModel(**table.notes(), rare_effects=components.get("rare_level")),
            components["place"],
        )


def _with_features(listings: DataFrame) -> DataFrame:
    return listings.withColumns(
        {"log_surface": log("surface_m2"), "day": unix_date("listing_date")}
    )


def _clip_residual(residual: Column) -> Column:
    return least(greatest(residual, lit(-_MAX_RESIDUAL)), lit(_MAX_RESIDUAL))


def _compute_location_effects(df: DataFrame, residual: Column) -> DataFrame:
    """Return one row per neighborhood with ``country_effect``, ``city_effect`` and ``neighborhood_effect``."""
    totals = df.groupBy(*LOCATION_COLUMNS).agg(
        F.count("*").alias("listings"), F.sum(_clip_residual(residual)).alias("total")
    )
    effects, prior = {}, lit(0.0)
    for depth, level in enumerate(LOCATION_COLUMNS, 1):
        total, count = (
            F.sum(name).over(Window.partitionBy(*LOCATION_COLUMNS[:depth]))
            for name in ("total", "listings")
        )
        effects[f"{level}_effect"] = prior = (total + _PRIOR_LISTINGS * prior) / (
            count + _PRIOR_LISTINGS
        )
    return stage(totals.withColumns(effects).select(*LOCATION_COLUMNS, *effects))


def _with_location_effect(df: DataFrame, location_effects: DataFrame) -> DataFrame:
    """Add ``place_effect`` from the row's neighborhood, falling back to its city, then its country, then zero."""
    for depth, level in enumerate(LOCATION_COLUMNS, 1):
        effects = location_effects.groupBy(*LOCATION_COLUMNS[:depth]).agg(
            first(f"{level}_effect").alias(f"{level}_effect")
        )
        df = join_on(df, effects, LOCATION_COLUMNS[:depth], "left")
    return df.withColumn(
        "place_effect",
        coalesce(
            *(f"{level}_effect" for level in reversed(LOCATION_COLUMNS)), lit(0.0)
        ),
    )


def select_valuation_listings(star: Star) -> DataFrame:
    """Select the model's input columns for listings that have exactly one row in the star, a date and a price."""
    joined = with_unit_price(
        star.unambiguous(
            LOCATION_COLUMNS, [*_CATEGORICAL_FEATURES, *COUNT_COLUMNS], ["listing_date"]
        )
    )
    columns = [
        "listing_key",
        "price",
        "surface_m2",
        "listing_date",
        *LOCATION_COLUMNS,
        *_CATEGORICAL_FEATURES,
        *COUNT_COLUMNS,
    ]
    return joined.filter("listing_date IS NOT NULL").select(*columns)


@query
def price_valuation_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2023, 7, 1),
    model: Table | None = None,
) -> DataFrame:
    """Train on the listings before ``cutoff``, save the model to ``model``, and score the remaining listings.

    Each holdout listing is returned with its asking price and predicted price. Its asking price does not leak into
    the prediction.
    """
    listings = stage(select_valuation_listings(Star.read(spark, data_dir)))
    is_train = col("listing_date") < cutoff
    model = model or create_scratch_table(spark, "price-model")
    PriceModel.fit(listings.filter(is_train)).save(model)
    return (
        PriceModel.load(model)
        .predict(listings.filter(~is_train))
        .select("listing_key", "price", "predicted_price")
    )
