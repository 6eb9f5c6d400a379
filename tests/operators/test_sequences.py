import random
from lintel.operators.skew import HOT_GROUP_SETTING, Groups
from lintel.session import session_settings
from tests.helpers import make_df, collect_sorted


def test_detects_hot_groups_above_threshold(spark):
    df = make_df(spark, "key string", [("a",)] * 3 + [(None,)] * 4 + [("b",)] * 4)
    assert Groups.measure(df, ["key"]).hot is None
    with session_settings(spark, {HOT_GROUP_SETTING: "3"}):
        assert collect_sorted(Groups.measure(df, ["key"]).hot) == [(None,), ("b",)]
