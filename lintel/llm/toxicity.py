"""Score texts for toxicity with a model trained on confirmed toxic documents and the unlabelled rest of the corpus.

Moderators confirm toxic content but rarely label clean content, so no document is treated as a negative example (see
``pu_learning``). Spark counts words across the corpus and selects those overrepresented in confirmed documents. A
linear model over these words is fitted on a bounded sample and then scores full texts without a shuffle.

Each text is fully covered by overlapping windows and gets the maximum window score, so surrounding text cannot dilute
a toxic passage.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    isnotnull,
    lit,
    ln,
    pmod,
    try_divide,
    xxhash64,
)

from lintel.llm.batches import SMALL_BATCH_SETTINGS, offsets, places, split_text_batches
from lintel.llm.corpus import read_table, text_or_empty
from lintel.llm.pu_learning import SparseMatrix, fit, sigmoid
from lintel.operators.group_batches import Batches, map_batches, map_values
from lintel.session import session_settings
from lintel.sources.scratch import coalesce_small_output, stage

THRESHOLD = 0.5

# G-test critical value at p = 0.001 for independence between a word and the label.
_CHI_SQUARED_THRESHOLD = 10.83
# Windows overlap by half, so any passage up to one stride long is fully contained in a window.
_STRIDE = 150
_WINDOW_WORDS = 2 * _STRIDE
# A word's feature value is 1 in a full window and higher in a shorter text, which has fewer chance matches.
_SMOOTHING_WORDS = 100
# Round one trains on each text's window with the most vocabulary words; round two on the first model's top window.
_TRAINING_ROUNDS = 2
_SAMPLING_BUCKETS = 1 << 40
_HASHED_FEATURES = 1 << 16
# The seed used by Spark's ``xxhash64``.
_HASH_SEED = 42


@dataclass(frozen=True)
class TrainingConfig:
    """Memory limits and regularization for training. Word counts and the prior always cover all rows.

    At most ``max_confirmed`` documents are used as positives; the rest are treated as unlabelled. About
    ``max_unlabelled`` unlabelled texts are randomly sampled. The ``max_words`` most significant predictive words get
    dedicated weights; the others share a fixed number of hashed weights and take 8 bytes each. ``penalty`` is the L1
    strength: each unit of weight must reduce the loss by the equivalent of that many examples.
    """

    max_confirmed: int = 50_000
    max_unlabelled: int = 150_000
    max_words: int = 20_000
    penalty: float = 0.3


@dataclass(frozen=True)
class Vocabulary:
    """Predictive ``words`` with dedicated features, plus sorted hashes (``further``) of those that share features."""

    words: pa.Array
    further: np.ndarray

    @property
    def features(self) -> int:
        """The total number of dedicated and hashed features."""
        return len(self.words) + min(len(self.further), _HASHED_FEATURES)

    def features_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's feature index, or -1 if unknown. Hashed features are assigned round-robin in hash order."""
        word_indices = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        if not len(self.further):
            return word_indices
        encoded = words.cast(pa.binary()).to_pylist()
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, encoded, repeat(_HASH_SEED)), np.uint64
        ).view(np.int64)
        positions = np.searchsorted(self.further, hashes) % len(self.further)
        return np.where(
            self.further[positions] == hashes,
            len(self.words) + positions % _HASHED_FEATURES,
            word_indices,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model with one weight per ``vocabulary`` feature, followed by a short-text weight and the intercept.

    Only the intercept can be negative, so no word can offset another and length alone never makes a text toxic.
    """

    vocabulary: Vocabulary
    weights: np.ndarray

    @property
    def words(self) -> list[str]:
        """The words with dedicated weights, in the same order as ``weights``."""
        return self.vocabulary.words.to_pylist()

    def score(self) -> Column:
        """Return the probability that ``text`` is toxic, as the maximum over its windows. Null is treated as empty."""
        return map_values(
            partial(_scores, self.vocabulary, self.weights), "double", text_or_empty()
        )


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on ``docs``, given the toxic fraction ``prior`` and the ``doc_id`` of ``confirmed`` toxic documents.

    Null texts are treated as empty, null ids are never confirmed, and a confirmed id applies to all rows with that id.
    If there are no confirmed documents or no predictive words, the model predicts the prior for every text.
    """
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    ids = (
        confirmed.select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"))
        .limit(config.max_confirmed)
    )
    joined = docs.select("doc_id", text_or_empty()).join(
        broadcast(ids.withColumn("known", lit(1))), "doc_id", "left"
    )
    texts = joined.select("text", isnotnull("known").alias("confirmed"))

    vocabulary = _select_vocabulary(texts, prior, config.max_words)
    initial_weights = np.append(
        np.zeros(vocabulary.features + 1), np.log(prior / (1 - prior))
    )
    if not vocabulary.features:
        return ToxicityModel(vocabulary, initial_weights)

    sizes = dict(texts.groupBy("confirmed").count().collect())
    weights = np.ones_like(initial_weights)
    for _ in range(_TRAINING_ROUNDS):
        sample = _sample_training_set(
            texts, vocabulary, weights, config.max_unlabelled / sizes.get(False, 1)
        )
        is_confirmed, counts = (
            sample["confirmed"].to_numpy(),
            sample["count"].to_numpy(),
        )
        positive, unconfirmed = (
            counts * mask / max(1, counts[mask].sum())
            for mask in (is_confirmed, ~is_confirmed)
        )
        unlabelled = (positive * sizes[True] + unconfirmed * sizes.get(False, 0)) / sum(
            sizes.values()
        )

        features = _features(
            sample["words"].combine_chunks(),
            sample["length"].to_numpy(),
            vocabulary.features,
        )
        penalties = np.append(
            np.full(vocabulary.features + 1, config.penalty / len(sample)), 0
        )
        weights = fit(features, positive, unlabelled, prior, initial_weights, penalties)
    return ToxicityModel(vocabulary, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= THRESHOLD``, else 0) for each row of ``docs``.

    Scores depend only on the text, which is never truncated. Null and empty texts are scored as having no words. Rows
    with a null or duplicate id are scored normally, other columns are ignored, and empty input returns no rows.
    """
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` predicts to be toxic, leaving the rest unchanged."""
    return docs.filter(model.score() < THRESHOLD)


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids whose labels are held out from training for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train on ``documents`` and the ``labels`` that are not held out. Labels of 0 only contribute to the prior."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    prior = labels.agg(avg((col("toxic") == 1).cast("int"))).first()[0] or 0.0
    return train_toxicity(
        read_table(spark, data_dir, "documents"), labels.filter("toxic = 1"), prior
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag whether its label was held out from training."""
    scores = score_toxicity(
        read_table(spark, data_dir, "documents"), corpus_toxicity_model(spark, data_dir)
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def _select_vocabulary(texts: DataFrame, prior: float, max_words: int) -> Vocabulary:
    """Select significant words that at least double the odds of toxicity, hashing all but the top ``max_words``."""
    partial_counts = map_batches(
        texts, _count_words, "word string, documents long, confirmed long"
    )
    counts = partial_counts.groupBy("word").agg(
        F.sum("documents").alias("seen"), F.sum("confirmed").alias("hits")
    )
    with session_settings(texts.sparkSession, SMALL_BATCH_SETTINGS):
        counts = stage(coalesce_small_output(counts))
    base_rate = counts.agg(try_divide(F.sum("hits"), F.sum("seen"))).first()[0]
    if base_rate in (None, 0, 1):
        return Vocabulary(pa.array([], pa.string()), np.empty(0, np.int64))
    hits, total = col("hits"), col("seen")
    misses = total - hits
    g = 2 * (
        hits * ln(hits / (total * base_rate))
        + coalesce(misses * ln(misses / (total * (1 - base_rate))), lit(0))
    )
    predictive_words = counts.filter(
        (hits >= total * base_rate * 2 / (1 + prior)) & (g >= _CHI_SQUARED_THRESHOLD)
    )
    predictive_words = predictive_words.withColumn("hash", xxhash64("word"))
    top_words = predictive_words.orderBy(g.desc(), "word").limit(max_words).collect()
    hashes = predictive_words.select("hash").toArrow()["hash"].to_numpy()
    remaining_hashes = np.setdiff1d(
        hashes, np.array([row.hash for row in top_words], np.int64)
    )
    return Vocabulary(
        pa.array([row.word for row in top_words], pa.string()), remaining_hashes
    )


def _sample_training_set(
    texts: DataFrame,
    vocabulary: Vocabulary,
    weights: np.ndarray,
    sample_fraction: float,
) -> pa.Table:
    """Collect the top windows of confirmed and sampled unlabelled texts, with duplicate counts, in a fixed order."""
    sampled = texts.withColumn("draw", pmod(xxhash64("text"), lit(_SAMPLING_BUCKETS)))
    sampled = sampled.filter(
        col("confirmed") | (col("draw") < sample_fraction * _SAMPLING_BUCKETS)
    )
    schema = "draw long, confirmed boolean, words array<int>, length long"
    examples = map_batches(
        sampled, partial(_build_examples, vocabulary, weights), schema
    )
    with session_settings(texts.sparkSession, SMALL_BATCH_SETTINGS):
        sample = examples.groupBy(*examples.columns).count().toArrow()
    return sample.sort_by([("draw", "ascending"), ("confirmed", "ascending")])


def _count_words(batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        rows, word_ids, words = _words(batch["text"])
        rows, word_ids = _distinct_pairs(rows, word_ids)
        confirmed_word_ids = word_ids[
            batch["confirmed"].to_numpy(zero_copy_only=False)[rows]
        ]
        doc_counts, confirmed_counts = (
            np.bincount(ids, minlength=len(words))
            for ids in (word_ids, confirmed_word_ids)
        )
        yield pa.record_batch(
            {"word": words, "documents": doc_counts, "confirmed": confirmed_counts}
        )


def _build_examples(
    vocabulary: Vocabulary, weights: np.ndarray, batches: Batches
) -> Batches:
    for batch in split_text_batches(batches):
        feature_ids, lengths, _ = _select_top_windows(
            batch["text"], vocabulary, weights
        )
        yield batch.select(["draw", "confirmed"]).append_column(
            "words", feature_ids
        ).append_column("length", lengths)


def _scores(vocabulary: Vocabulary, weights: np.ndarray, texts: pa.Array) -> pa.Array:
    margins = [np.empty(0)]
    for batch in split_text_batches(iter([pa.record_batch({"text": texts})])):
        margins.append(_select_top_windows(batch["text"], vocabulary, weights)[2])
    return pa.array(sigmoid(np.concatenate(margins)))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts into lowercase alphanumeric words, returning row indices, word ids and the word dictionary.

    The slow Unicode operations run only once per distinct whitespace-delimited token.
    """
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten().dictionary_encode()
    parts = pc.split_pattern_regex(
        pc.utf8_lower(tokens.dictionary), r"[^\p{L}\p{M}\p{N}]+"
    )
    words = pc.if_else(
        pc.equal(parts.values, ""), None, parts.values
    ).dictionary_encode()
    word_id_lists = pa.ListArray.from_arrays(
        parts.offsets, words.indices.fill_null(-1)
    ).take(tokens.indices)
    rows = np.repeat(
        pc.list_parent_indices(token_lists).to_numpy(), np.diff(word_id_lists.offsets)
    )
    word_ids = word_id_lists.values.to_numpy()
    return rows[word_ids >= 0], word_ids[word_ids >= 0], words.dictionary


def _distinct_pairs(rows: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(rows << 32 | ids)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs.astype(np.int32)


def _select_top_windows(
    texts: pa.Array, vocabulary: Vocabulary, weights: np.ndarray
) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
    """Return the feature ids, length and margin of each text's highest-scoring window under ``weights``."""
    text_indices, feature_ids, lengths = _extract_window_features(texts, vocabulary)
    margins = _features(feature_ids, lengths, vocabulary.features).times(weights)
    top_windows = np.lexsort((-margins, text_indices))[places(text_indices) == 0]
    return feature_ids.take(top_windows), lengths[top_windows], margins[top_windows]


def _extract_window_features(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, pa.ListArray, np.ndarray]:
    """Return the text index, distinct feature ids and word count of each window.

    Every text has at least one window. The last is aligned to the end of the text, so only short texts have short ones.
    """
    rows, word_ids, words = _words(texts)
    lengths = np.bincount(rows, minlength=len(texts))
    last_start = np.maximum(lengths - _WINDOW_WORDS, 0)
    last_window = -(-last_start // _STRIDE)
    text_indices = np.repeat(np.arange(len(texts)), last_window + 1)
    first_window = offsets(last_window + 1)

    columns = vocabulary.features_of(words)[word_ids]
    hits = np.flatnonzero(columns >= 0)
    rows, columns = rows[hits], columns[hits]
    positions = hits - offsets(lengths)[rows]
    candidates = np.stack([positions // _STRIDE - 1, positions // _STRIDE])
    in_window = np.vstack(
        [
            (candidates >= 0) & (candidates < last_window[rows]),
            positions >= last_start[rows],
        ]
    )
    windows = first_window[rows] + np.vstack([candidates, last_window[rows]])
    windows, feature_ids = _distinct_pairs(
        windows[in_window], np.broadcast_to(columns, in_window.shape)[in_window]
    )
    bounds = offsets(np.bincount(windows, minlength=len(text_indices)))
    return (
        text_indices,
        pa.ListArray.from_arrays(bounds, feature_ids),
        np.minimum(lengths, _WINDOW_WORDS)[text_indices],
    )


def _features(
    feature_ids: pa.ListArray, lengths: np.ndarray, vocab_size: int
) -> SparseMatrix:
    rows = np.repeat(np.arange(len(feature_ids)), np.diff(feature_ids.offsets))
    all_rows = np.arange(len(feature_ids))
    relative_length = (lengths + _SMOOTHING_WORDS) / (_WINDOW_WORDS + _SMOOTHING_WORDS)
    return SparseMatrix(
        rows=np.concatenate([rows, all_rows, all_rows]),
        columns=np.concatenate(
            [
                feature_ids.flatten(),
                np.repeat([vocab_size, vocab_size + 1], len(feature_ids)),
            ]
        ),
        values=np.concatenate(
            [
                relative_length[rows] ** -0.5,
                -np.log(relative_length),
                np.ones(len(feature_ids)),
            ]
        ),
        shape=(len(feature_ids), vocab_size + 2),
    )
