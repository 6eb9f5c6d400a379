import math

import pytest
from pyspark.sql.functions import lit

from lintel.functions.geo import EARTH_RADIUS_KM, great_circle_km
from lintel.functions.keys import surrogate_key
from tests.helpers import make_df


def test_surrogate_key_distinguishes_column_boundaries_and_nulls(spark):
    natural_keys = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    keys_df = (
        make_df(spark, "x string, y string", natural_keys * 2)
        .select(surrogate_key("x", "y"))
        .distinct()
    )
    assert keys_df.dropna().count() == len(natural_keys)


@pytest.mark.parametrize(
    "points, degrees",
    [
        ((0, 179.5, 0, -179.5), 1),
        ((89, 0, 89, 180), 2),
        ((10, 20, -10, -160), 180),
        ((48, 2, 48, 2), 0),
    ],
)
def test_great_circle_km_handles_antimeridian_pole_and_antipodes(
    spark, points, degrees
):
    (distance_km,) = spark.range(1).select(great_circle_km(*map(lit, points))).first()
    assert distance_km == pytest.approx(EARTH_RADIUS_KM * math.radians(degrees))
