from lintel.operators.dedup import (
    collapse_duplicates,
    filter_unique_keys,
    keep_earliest,
    keep_latest,
    top_per_key,
)
from tests.helpers import assert_same_rows, make_df, collect_sorted

SCHEMA = "id string, a string, b string, time int"
VERSIONS = [
    ("1", "old", "x", 1),
    ("1", "new", None, 2),
    (" 1", "other id", "x", 1),
    (None, "z", "x", 1),
    (None, "y", "x", 2),
    ("tie", "", "a", 5),
    ("tie", None, "\U0001f3e0", 5),
    ("tie", None, "Ａ", 5),
    ("tie", None, "Ａ", 5),
]


def test_keep_latest_returns_one_intact_row_per_key_regardless_of_input_order(spark):
    expected = [
        ("1", "new", None, 2),
        (" 1", "other id", "x", 1),
        (None, "y", "x", 2),
        ("tie", None, "Ａ", 5),
    ]
    for rows in (VERSIONS, VERSIONS[::-1], expected):
        assert_same_rows(
            keep_latest(make_df(spark, SCHEMA, rows), ["id"], "time").collect(),
            expected,
        )


def test_null_timestamp_is_treated_as_latest(spark):
    df = make_df(spark, SCHEMA, [("1", "stamped", "", 9), ("1", "unstamped", "", None)])
    assert collect_sorted(keep_latest(df, ["id"], "time"), "a") == [("unstamped",)]


def test_keep_earliest_counts_removed_rows(spark):
    earliest_df = keep_earliest(make_df(spark, SCHEMA, VERSIONS), ["id"], "time")
    expected = [
        ("1", "old", "x", 1),
        (" 1", "other id", "x", 0),
        (None, "z", "x", 1),
        ("tie", None, "Ａ", 3),
    ]
    assert_same_rows(
        collect_sorted(earliest_df, "id", "a", "b", "removed_rows"), expected
    )


def test_collapse_duplicates_ignores_timestamp_and_distinguishes_null_from_empty(spark):
    df = make_df(spark, "a string, time int", [(None, 3), (None, 2), ("", 4)])
    assert_same_rows(
        collapse_duplicates(df, "time").collect(), [(None, 2, 2), ("", 4, 1)]
    )


def test_drops_all_rows_with_duplicate_or_null_keys(spark):
    assert collect_sorted(
        filter_unique_keys(make_df(spark, SCHEMA, VERSIONS[:4]), "id")
    ) == [(" 1", "other id", "x", 1)]


def test_top_per_key_numbers_rows_within_each_key(spark):
    df = make_df(spark, "key string, n int", [("a", 3), ("a", 1), ("a", 2), (None, 9)])
    assert_same_rows(
        top_per_key(df, ["key"], ["n"], 2, "no").collect(),
        [("a", 1, 1), ("a", 2, 2), (None, 9, 1)],
    )
