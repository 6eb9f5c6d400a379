from collections import Counter

import pytest

import corpus_pipeline
from lintel.llm.corpus import read_table
from lintel.sources.scratch import stage
from tests.helpers import collect_sorted
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)


def test_each_stage_removes_only_its_target_documents(spark, data_dir):
    # Synthetic test data: a toxic text, exact and near duplicates, and a text containing a benchmark item.
    benchmark_text = read_table_rows(data_dir, "benchmark")[0]["text"]
    clean_texts = [generate_text(n, 1500 if n == 1 else 100) for n in range(12)]
    bad_texts = [
        f"{generate_text(20, 50)} idiot, stupid loser, moron",
        clean_texts[0],
        f"{clean_texts[1]} more",
        f"{generate_text(21)} {benchmark_text}",
    ]
    docs, counts_by_stage = (
        documents(
            spark,
            [(n, text, "abc"[n % 3]) for n, text in enumerate(clean_texts + bad_texts)],
        ),
        [],
    )
    for _, stage_fn in corpus_pipeline.STAGES:
        docs = stage(stage_fn(spark, docs, data_dir))
        counts_by_stage.append(Counter(row.doc_id for row in docs.collect()))
    assert [sorted(set(range(16)) - set(ids)) for ids in counts_by_stage[:3]] == [
        [12],
        [12, 13, 14],
        [12, 13, 14, 15],
    ]
    assert (
        counts_by_stage[3] == counts_by_stage[4]
        and max(counts_by_stage[3].values()) == 2
        and counts_by_stage[3].keys() <= counts_by_stage[2].keys()
    )


def test_run_matches_applying_stages_sequentially(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    for _, stage_fn in corpus_pipeline.STAGES:
        assert docs.dtypes == read_table(spark, data_dir, "documents").dtypes
        docs = stage(stage_fn(spark, docs, data_dir))
    assert collect_sorted(corpus_pipeline.run(spark, data_dir)) == collect_sorted(docs)


@pytest.mark.parametrize("rows", [0, 100])
def test_all_stages_handle_edge_case_rows_and_empty_input(spark, data_dir, rows):
    docs = make_edge_case_documents(spark).limit(rows)
    input_rows = set(collect_sorted(docs))
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        docs = stage(stage_fn(spark, docs, data_dir))
        assert set(collect_sorted(docs)) <= input_rows
    assert (
        corpus_pipeline.token_ids(spark, docs, data_dir).count()
        == docs.count()
        >= bool(rows)
    )
