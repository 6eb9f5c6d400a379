"""Check search operators that avoid all-pairs comparison against brute-force implementations."""

import random

import pytest

from lintel.operators.components import connected_components
from lintel.operators.nearest import with_nearest_earlier
from lintel.operators.proximity import neighbours, fuzzy_join
from lintel.operators.skew import HOT_GROUP_SETTING
from lintel.session import session_settings
from tests.helpers import edit_distance, make_df, collect_sorted

SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


def test_nearest_earlier_matches_brute_force(spark):
    rng = random.Random(11)
    rows = [
        (
            n,
            rng.choice(["hot", "hot", "b", None]),
            rng.randrange(8),
            rng.randrange(-25, 25),
        )
        for n in range(500)
    ]
    rows += [(500 + n, "hot", 4, 0) for n in range(60)] + [
        (600, "alone", 2**31 - 1, 0),
        (601, "b", None, 3),
    ]

    def find_nearest_brute_force(key, size, day):
        candidates = [
            row
            for row in rows
            if None not in (key, size, row[2])
            and row[1] == key
            and 1 <= day - row[3] <= 10
        ]
        return [
            row[0]
            for row in sorted(
                candidates, key=lambda row: (abs(row[2] - size), -row[3], row[0])
            )[:3]
        ]

    df = make_df(spark, "id int, key string, size int, day int", rows)
    with session_settings(spark, SMALL_ARROW_BATCH_CONF):
        actual = with_nearest_earlier(
            df, ["key"], "size", "day", ["id"], k=3, max_days=10
        ).collect()
    assert {row.id: [neighbour.id for neighbour in row.nearest] for row in actual} == {
        row[0]: find_nearest_brute_force(*row[1:]) for row in rows
    }


def test_finds_neighbours_across_tiles_without_duplicates(spark):
    rng = random.Random(2)
    points = [
        (n, rng.choice("ab"), rng.uniform(-9, 9), rng.randint(-20, 20))
        for n in range(300)
    ]
    df = make_df(spark, "id int, key string, x double, y int", points)
    expected = [
        (a[0], b[0])
        for a in points
        for b in points
        if a[1] == b[1] and abs(a[2] - b[2]) <= 1 and abs(a[3] - b[3]) <= 2
    ]
    assert (
        collect_sorted(neighbours(df, ["key"], {"x": 1, "y": 2}), "id", "other.id")
        == expected
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark, max_edits):
    rng = random.Random(4)
    words, entries = (
        {"".join(rng.choices("abé🏠", k=rng.randint(1, 7))) for _ in range(90)}
        for _ in range(2)
    )
    dfs = [
        make_df(spark, f"{name} string", zip(texts))
        for name, texts in (("word", words), ("entry", entries))
    ]
    matches_df = fuzzy_join(dfs[0], "word", dfs[1], "entry", [], max_edits)
    pairs = (
        (word, entry, edit_distance(word, entry)) for word in words for entry in entries
    )
    assert set(collect_sorted(matches_df)) == {
        pair for pair in pairs if pair[2] <= max_edits
    }


@pytest.mark.parametrize("hot_above", [10_000, 40])
def test_connected_components_of_chains_stars_and_cycles(spark, hot_above):
    rng = random.Random(6)
    chain = rng.sample(range(300), 300)
    edges = [("x", a, b) for a, b in zip(chain, chain[1:])] + [
        ("x", 1000, 1001 + n) for n in range(50)
    ]
    edges += [
        ("y", 2000, 2001),
        ("y", 2001, 2002),
        ("y", 2002, 2000),
        ("y", 2002, 2000),
        ("y", 3000, 3001),
    ]
    nodes_by_component = {}
    with session_settings(
        spark, {HOT_GROUP_SETTING: str(hot_above), **SMALL_ARROW_BATCH_CONF}
    ):
        for node, component in connected_components(
            make_df(spark, "block string, a int, b int", edges)
        ).collect():
            nodes_by_component.setdefault(component, []).append(node)
    expected = [range(300), range(1000, 1051), range(2000, 2003), range(3000, 3002)]
    assert sorted(map(sorted, nodes_by_component.values())) == list(map(list, expected))
