import pytest

from lintel.operators.bounds import Bound, violated_bounds, within_bounds
from lintel.operators.checks import (
    count_failures,
    parse_checks,
    holds,
    not_null,
    relationship,
    unique,
    with_failed_checks,
)
from tests.helpers import assert_same_rows, make_df, collect_sorted

CHECKS = [
    unique("child", "id"),
    not_null("child", "id"),
    relationship("child", "parent_id", "parent", "id"),
    holds("amount_positive", "child", "amount", "amount > 0"),
]


@pytest.fixture(scope="module")
def tables(spark):
    child_rows = [
        (1, "a", 1, 5.0),
        (2, "a", 9, 0.0),
        (3, "a", 9, None),
        (4, None, None, 1.0),
        (5, None, 1, 1.0),
    ]
    return {
        "child": make_df(
            spark,
            "row int, id string, parent_id int, amount double",
            [*child_rows, (6, "", 1, 1.0)],
        ),
        "parent": make_df(spark, "id int", [(1,), (1,), (None,)]),
    }


def test_unique_check_counts_values_and_other_checks_count_rows(tables):
    failure_counts = collect_sorted(
        count_failures(tables, CHECKS), "check_name", "failures"
    )
    assert dict(failure_counts) == {
        "unique": 1,
        "not_null": 2,
        "relationships": 2,
        "amount_positive": 1,
    }


def test_valid_rows_pass_all_checks(tables):
    results = count_failures(
        {**tables, "child": tables["child"].filter("row IN (1, 6)")}, CHECKS
    )
    assert collect_sorted(results, "failures", "passed") == [(0, True)] * len(CHECKS)


def test_annotates_each_row_with_failed_checks(tables):
    assert dict(
        collect_sorted(with_failed_checks(tables, CHECKS), "row", "broken_checks")
    ) == {
        1: ["id_unique"],
        2: ["id_unique", "parent_id_relationships", "amount_positive"],
        3: ["id_unique", "parent_id_relationships"],
        4: ["id_not_null"],
        5: ["id_not_null"],
        6: [],
    }


def test_parses_toml_checks_and_rejects_unknown_check_type():
    toml_config = 'relationship = [{table = "child", column = "parent_id", parent = "parent", parent_column = "id"}]'
    assert parse_checks(toml_config) == [CHECKS[2]]
    with pytest.raises(ValueError, match="uniq"):
        parse_checks('uniq = [{table = "child", column = "id"}]')


def test_range_bounds_are_inclusive_and_reject_nulls(spark):
    bounds = {"price": Bound(above=0), "size": Bound(20, 1000)}
    expected = [
        (0.01, 20.0, True, None),
        (1.0, 1000.0, True, None),
        (1.0, 19.6, False, "size"),
        (0.0, 1000.4, False, "price,size"),
        (None, 50.0, False, "price"),
    ]
    df = make_df(spark, "price double, size double", expected)
    assert_same_rows(
        collect_sorted(df, "*", within_bounds(bounds), violated_bounds(bounds)),
        expected,
    )
