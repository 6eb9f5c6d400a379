import random
import re

import pytest

from lintel.llm.decontamination import (
    ContainmentRule,
    benchmark_contamination,
    drop_contaminated,
    find_contamination,
)
from tests.helpers import assert_same_rows, make_df, recorded_writes, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    plan_of,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def shingles(text, size):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_matches(docs, items, rule=ContainmentRule()):
    items = [
        (item_id, item_shingles)
        for item_id, text in items
        if (item_shingles := shingles(text, rule.shingle_words))
    ]
    widths = {len(shingle) for _, item_shingles in items for shingle in item_shingles}
    for doc_id, text in docs:
        doc_shingles = {
            shingle for width in widths for shingle in shingles(text, width)
        }
        for item_id, item_shingles in items:
            if (
                containment := len(item_shingles & doc_shingles) / len(item_shingles)
            ) >= rule.threshold:
                yield doc_id, item_id, len(item_shingles), len(
                    item_shingles & doc_shingles
                ), containment


def test_corpus_contamination_matches_brute_force(spark, data_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"]) for row in read_table_rows(data_dir, "benchmark")
    ]
    expected = list(brute_force_matches(docs, items))
    matches_df = benchmark_contamination(spark, data_dir)
    assert expected and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", plan_of(matches_df)
    )
    assert_same_rows(matches_df.collect(), expected)


@pytest.mark.parametrize(
    "rule", [ContainmentRule(), ContainmentRule(3, 0.5, broadcast_hashes=0)]
)
def test_finds_all_matches_across_lengths_and_overlaps_with_shared_template(
    spark, rule
):
    rng = random.Random(0)
    template = "which of the following is true of "
    items = [
        (n, template * (n % 2) + generate_text(n, rng.choice([5, 9, 14, 24, 60, 300])))
        for n in range(40)
    ]
    docs = []
    for n in range(400):
        words = rng.choice(items)[1].split()
        excerpt = " ".join(words[: round(len(words) * rng.uniform(0.4, 1))])
        docs.append(
            (n, f"{template}{generate_text(-n, rng.choice([0, 50, 3000]))} {excerpt}")
        )
    matches_df = find_contamination(
        documents(spark, docs), make_df(spark, ITEM_SCHEMA, items), rule
    )
    assert_same_rows(
        matches_df.drop("key").collect(), brute_force_matches(docs, items, rule)
    )


@pytest.mark.parametrize(
    "rule", [ContainmentRule(), ContainmentRule(broadcast_hashes=0)]
)
def test_item_shorter_than_shingle_matches_at_any_position(spark, rule):
    items = list(
        enumerate(["a1", "b1 b2", "c1, C2 c3", "d1 d2 d3 d4", "e1 b1 b2 e4 e5 e6"])
    )
    contexts = [
        ("", ""),
        ("", generate_text(1, 30)),
        (generate_text(2, 30), ""),
        (generate_text(3, 30), generate_text(4, 30)),
        ("so", ""),
    ]
    contaminated_texts = [
        f"{prefix} {text} {suffix}" for _, text in items for prefix, suffix in contexts
    ]
    docs = list(enumerate([*contaminated_texts, "a11 b2 b1 c1 c2 so c3 d1 d2 d3"]))
    matches = (
        find_contamination(
            documents(spark, docs), make_df(spark, ITEM_SCHEMA, items), rule
        )
        .drop("key")
        .collect()
    )
    assert len(matches) == len(contaminated_texts) + len(contexts)
    assert_same_rows(matches, brute_force_matches(docs, items, rule))


def test_threshold_is_inclusive_and_matching_ignores_case_and_punctuation(spark):
    words = generate_text(3, 14).split()
    docs = documents(
        spark,
        [
            " ".join(words[:11]) + " no " * 9,
            " ".join(words[:12]),
            ",\n".join(words).upper(),
        ],
    )
    matches_df = find_contamination(
        docs, make_df(spark, ITEM_SCHEMA, [(7, " ".join(words))])
    )
    assert collect_sorted(matches_df, "doc_id", "containment") == [(1, 0.8), (2, 1.0)]


def test_skewed_item_uses_salted_join_without_python_udfs(spark):
    items = [(n, generate_text(n, 20)) for n in range(10)]
    excerpts = [
        items[0][1] if n % 3 == 0 else items[n // 50 % 10][1] * (n % 50 == 0)
        for n in range(900)
    ]
    docs = [
        (n, f"{generate_text(100 + n, 40)} {excerpt}")
        for n, excerpt in enumerate(excerpts)
    ]
    with recorded_writes() as written_dfs:
        matches_df = find_contamination(
            documents(spark, docs), make_df(spark, ITEM_SCHEMA, items)
        )
    assert_same_rows(matches_df.drop("key").collect(), brute_force_matches(docs, items))
    plans = "\n".join(map(plan_of, [*written_dfs, matches_df]))
    assert re.search(r"Join \[item#\w+, .*_salt#", plans) and not re.search(
        "Python|InArrow|Pandas", plans
    )


def test_handles_edge_case_documents_and_items(spark):
    prefix = " ".join(generate_text(1).split()[:20])
    suffix = " ".join(generate_text(5, 70_000).split()[-15:])
    items = [
        (1, prefix),
        (1, prefix),
        (None, suffix),
        (3, None),
        (4, "?!"),
        (5, prefix.split()[0]),
        (6, "X" * 20_000),
    ]
    docs = make_edge_case_documents(spark)
    benchmark = with_conflicting_columns(make_df(spark, ITEM_SCHEMA, items))
    expected = [(-8, 6), (1, 1), (1, 5), (5, None), (5, 5), (9, 1), (9, 5)]
    assert_same_rows(
        collect_sorted(find_contamination(docs, benchmark), "doc_id", "item_id"),
        expected,
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.dtypes == docs.dtypes
    expected_clean = [
        row
        for row in EDGE_CASE_ROWS
        if row[0] not in (5, -8) and row[1] != generate_text(1)
    ]
    assert_same_rows(
        collect_sorted(clean_df, "doc_id", "text", "source"), expected_clean
    )


def test_empty_inputs_produce_no_matches(spark):
    assert (
        drop_contaminated(
            documents(spark, [generate_text(1)]), make_df(spark, ITEM_SCHEMA, [])
        ).count()
        == 1
    )
    assert (
        find_contamination(
            documents(spark, []), make_df(spark, ITEM_SCHEMA, [(1, generate_text(1))])
        ).collect()
        == []
    )
