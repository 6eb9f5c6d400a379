import pytest
from pyspark.sql.functions import lit

from lintel.operators.impute import (
    GLOBAL_MODE,
    GROUP_MODE,
    MEDIAN,
    FillRule,
    FillValues,
    Imputer,
    merge_value_counts,
)
from lintel.operators.local_medians import GroupingLevel, fill_from_local_medians
from lintel.sources.tables import Table
from tests.helpers import make_df, collect_sorted

SCHEMA = "id int, town string, kind string, rooms bigint, floor bigint"
ROWS = [
    (1, "p", "b", 1, None),
    (2, "p", "a", 2, None),
    (3, "p", None, None, None),
    (4, None, "c", None, None),
    (5, None, None, None, None),
    (6, "q", None, None, None),
    (7, "r", "b", None, None),
]
IMPUTER = Imputer(
    {
        "town": FillRule([GLOBAL_MODE]),
        "kind": FillRule([GROUP_MODE, GLOBAL_MODE], "unknown"),
        "rooms": FillRule([MEDIAN]),
        "floor": FillRule([MEDIAN], 0),
    },
    group="town",
)


@pytest.fixture(scope="module")
def rows(spark):
    return make_df(spark, SCHEMA, ROWS)


@pytest.fixture(scope="module")
def learned(rows):
    return IMPUTER.fit(rows)


@pytest.fixture(scope="module")
def filled(rows, learned):
    return {row.id: row for row in IMPUTER.fill(rows, learned, "_from").collect()}


def test_mode_ties_resolve_to_smallest_value(filled):
    assert (filled[3].kind, filled[3].kind_from) == ("a", GROUP_MODE)


def test_null_keys_form_own_group_even_when_key_is_imputed(filled):
    assert (filled[5].town, filled[5].kind) == ("p", "c")


def test_all_null_group_falls_back_to_global_mode(filled):
    assert (filled[6].kind, filled[6].kind_from) == ("b", GLOBAL_MODE)


def test_medians_are_not_rounded_and_existing_values_are_preserved(filled):
    assert [(filled[n].rooms, filled[n].rooms_from) for n in (1, 3)] == [
        (1.0, "given"),
        (1.5, MEDIAN),
    ]


def test_all_null_column_falls_back_to_constant(filled):
    assert {(row.floor, row.floor_from) for row in filled.values()} == {
        (0.0, "constant")
    }


def test_fill_values_round_trip_through_save_and_load(spark, rows, learned, tmp_path):
    table = Table(spark, tmp_path)
    learned.save(table)
    assert collect_sorted(IMPUTER.fill(rows, FillValues.load(table))) == collect_sorted(
        IMPUTER.fill(rows, learned)
    )


def test_merge_value_counts_subtracts_removed_rows(rows):
    removed_counts = IMPUTER.count_values(rows.filter("id <= 2"), lit(-1))
    merged_counts = merge_value_counts(IMPUTER.count_values(rows).union(removed_counts))
    assert collect_sorted(merged_counts) == collect_sorted(
        IMPUTER.count_values(rows.filter("id > 2"))
    )


def test_local_medians_require_min_count_and_non_null_key(spark):
    observed_rows = [
        (0, "a", 1.0),
        (0, "a", 2.0),
        (0, "b", 10.0),
        (0, None, 20.0),
        (0, None, 30.0),
    ]
    df = make_df(
        spark,
        "id int, town string, size double",
        [*observed_rows, (1, "a", None), (2, "b", None), (3, None, None)],
    )
    imputed_df = fill_from_local_medians(
        df,
        {"size": "origin"},
        [GroupingLevel("town", ["town"], 2), GroupingLevel("all")],
    )
    assert collect_sorted(imputed_df.filter("id > 0"), "id", "size", "origin") == [
        (1, 1.5, "town"),
        (2, 10, "all"),
        (3, 10, "all"),
    ]
