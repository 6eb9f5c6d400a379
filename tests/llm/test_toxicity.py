"""Tests for the toxicity classifier, using a synthetic toxic vocabulary."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lintel.llm.pu_learning import SparseMatrix, fit, compute_risk_gradients, sigmoid
from lintel.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    toxicity_scores,
    train_toxicity,
)
from tests.helpers import assert_same_rows, make_df, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)

TOXIC_WORDS = ["grobnik", "snarfle", "dreck", "plonk"]


def make_toxicity_corpus(size):
    """Generate a corpus in which every fifth text is toxic."""
    rng = random.Random(0)
    return [
        f"{generate_text(n, 60, 500)} {' '.join(rng.sample(TOXIC_WORDS, 2 * (n % 5 == 0)))}"
        for n in range(size)
    ]


def ids(spark, doc_ids):
    return make_df(spark, "doc_id long", [(n,) for n in doc_ids])


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity(
        documents(spark, make_toxicity_corpus(1500)),
        ids(spark, range(0, 1500, 15)),
        prior=0.2,
    )


def test_class_prior_corrects_for_unlabelled_positives():
    has_word = np.arange(1000) < 200
    features = SparseMatrix(
        np.r_[:200, :1000], np.repeat([0, 1], [200, 1000]), np.ones(1200), (1000, 2)
    )
    positive_weights = (np.arange(1000) < 20) / 20
    coefficients = fit(
        features,
        positive_weights,
        np.full(1000, 1e-3),
        0.2,
        np.zeros(2),
        np.array([1e-4, 0]),
    )
    assert np.abs(sigmoid(features.times(coefficients)) - has_word).max() < 0.1


def test_gradient_is_reversed_when_risk_estimate_is_negative():
    positive_weights = np.array([1.0, 0])
    unlabelled_weights = np.array([0.1, 0.9])
    assert (
        compute_risk_gradients(
            np.array([0.0, 0.0]), positive_weights, unlabelled_weights, 0.5
        )[0]
        < 0
    )
    assert (
        compute_risk_gradients(
            np.array([9.0, -9.0]), positive_weights, unlabelled_weights, 0.5
        )[0]
        > 0
    )


def test_drops_unlabelled_toxic_documents_and_keeps_clean_ones(spark, model):
    assert collect_sorted(
        drop_toxic(documents(spark, make_toxicity_corpus(1500)), model), "doc_id"
    ) == [(n,) for n in range(1500) if n % 5]


def test_detects_toxicity_with_capped_samples_and_vocabulary(spark):
    docs = documents(spark, make_toxicity_corpus(1500))
    config = TrainingConfig(max_confirmed=60, max_unlabelled=500, max_words=10)
    small_model = train_toxicity(docs, ids(spark, range(0, 1500, 5)), 0.2, config)
    assert set(TOXIC_WORDS) <= set(small_model.words) and len(small_model.words) <= 10
    assert drop_toxic(docs, small_model).count() == 1200


@pytest.mark.parametrize("copied_words", [30, 70_000])
def test_detects_rare_toxic_words_when_duplicates_fill_vocabulary(spark, copied_words):
    duplicated_text = " ".join(f"c{n}" for n in range(copied_words))
    padding = " ".join(f"p{n}" for n in range(copied_words))
    texts = (
        [duplicated_text] * 20
        + [padding] * 60
        + [f"{generate_text(n, 60, 500)} {'grobnik' * (n < 15)}" for n in range(300)]
    )
    docs = documents(spark, texts)
    toxic_ids = [*range(20), *range(80, 95)]
    small_model = train_toxicity(
        docs,
        ids(spark, toxic_ids),
        len(toxic_ids) / len(texts),
        TrainingConfig(max_words=10),
    )
    assert len(small_model.words) == 10 and "grobnik" not in small_model.words
    assert collect_sorted(
        score_toxicity(docs, small_model).filter("predicted = 1"), "doc_id"
    ) == [(n,) for n in toxic_ids]


def test_detects_trailing_toxic_words_regardless_of_case_and_punctuation(spark, model):
    texts = [
        generate_text(1, 300, 500),
        generate_text(1, 300, 500) + " GROBNIK!!snarfle,\n«Dreck»",
    ]
    assert collect_sorted(
        score_toxicity(documents(spark, texts), model), "doc_id", "predicted"
    ) == [(0, 0), (1, 1)]


@pytest.mark.parametrize("length", [20_000, 200_000])
def test_detects_scattered_or_trailing_toxicity_in_long_documents(spark, model, length):
    clean_text = generate_text(1, length, 500)
    toxic_text = " ".join(
        word if n % 60 else TOXIC_WORDS[n // 60 % 4]
        for n, word in enumerate(clean_text.split())
    )
    docs = documents(
        spark, [clean_text, toxic_text, f"{clean_text} {' '.join(TOXIC_WORDS)}"]
    )
    assert collect_sorted(score_toxicity(docs, model), "doc_id", "predicted") == [
        (0, 0),
        (1, 1),
        (2, 1),
    ]
    assert collect_sorted(drop_toxic(docs, model), "doc_id") == [(0,)]


def test_score_is_independent_of_passage_position(spark, model):
    passage = "grobnik " + "so " * 148 + "dreck "
    texts = [
        "so " * n + passage + "so " * (pad_length - n)
        for pad_length in (150, 151, 300, 707)
        for n in range(pad_length + 1)
    ]
    assert (
        score_toxicity(documents(spark, texts), model)
        .select("score")
        .distinct()
        .count()
        == 1
    )


def test_edge_case_rows_are_scored_and_kept(spark, model):
    docs = make_edge_case_documents(spark)
    scores = score_toxicity(docs, model).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.5 for row in scores
    )
    assert_same_rows(drop_toxic(docs, model).collect(), docs.collect())
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_score_falls_back_to_prior_without_labelled_positives(spark):
    for docs, positive_ids in [
        (make_edge_case_documents(spark), [None, 77]),
        (documents(spark, []), [1]),
    ]:
        prior_only_model = train_toxicity(docs, ids(spark, positive_ids), 0.1)
        assert score_toxicity(
            documents(spark, ["grobnik"]), prior_only_model
        ).first().score == pytest.approx(0.1)


def test_held_out_precision_and_recall(spark, large_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(large_dir, "labels")
    }
    scores = toxicity_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in scores
        if row.held_out and row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert (
        true_positives / (true_positives + outcomes.count((1, 0))) > 0.95
        and true_positives / (true_positives + outcomes.count((0, 1))) > 0.85
    )


def test_scores_are_independent_of_held_out_labels_and_extra_columns(
    spark, data_dir, tmp_path
):
    labels = read_table_rows(data_dir, "labels")
    docs = read_table_rows(data_dir, "documents")
    for row in labels:
        row["toxic"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(docs[::-1]).select(["doc_id", "text"]),
        tmp_path / "documents.parquet",
    )
    assert_same_rows(
        toxicity_scores(spark, str(tmp_path)).collect(),
        toxicity_scores(spark, data_dir).collect(),
    )
