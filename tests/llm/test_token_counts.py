import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from lintel.llm.corpus import get_tokenizer_path
from lintel.llm.token_counts import (
    WORD_START,
    ScoredTrie,
    UnigramModel,
    count_tokens,
    document_token_counts,
)
from lintel.llm.trie_levels import LevelScorer
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    read_table_rows,
)

PIECE_SCORES = {
    "a": -2.31,
    "b": -2.93,
    "ab": -3.17,
    "aab": -6.71,
    "bab": -4.13,
    "abab": -7.97,
    "cab": -5.03,
}
UNKNOWN = min(PIECE_SCORES.values()) - 10


def enumerate_segmentations(word):
    """Yield the score and piece count of every possible segmentation of ``word``."""
    if not word:
        yield 0.0, 0
    for split_at in range(1, len(word) + 1):
        if split_at == 1 or word[:split_at] in PIECE_SCORES:
            for score, num_pieces in enumerate_segmentations(word[split_at:]):
                yield score + PIECE_SCORES.get(word[:split_at], UNKNOWN), num_pieces + 1


@given(st.lists(st.text("abc", min_size=1, max_size=9), max_size=12))
def test_trie_matches_brute_force_segmentation(words):
    trie = ScoredTrie(UnigramModel(PIECE_SCORES))
    for word in words:
        node, segmentations = trie.insert(word), list(enumerate_segmentations(word))
        assert trie.tokens[node] == max(segmentations)[1]
        assert trie.forward[node] == pytest.approx(
            math.log(sum(math.exp(score) for score, _ in segmentations))
        )
    assert len(trie) == len({word[: n + 1] for word in words for n in range(len(word))})


@given(st.lists(st.text("aabbcé€😀", max_size=12), max_size=12), st.booleans())
def test_level_scorer_matches_per_node_scoring(words, byte_fallback):
    trie = ScoredTrie(UnigramModel(PIECE_SCORES, byte_fallback))
    terminals = [trie.insert(word) for word in words]
    token_counts, forward_scores = LevelScorer(
        PIECE_SCORES, UNKNOWN, byte_fallback
    ).score(words)
    assert token_counts.tolist() == [trie.tokens[node] for node in terminals]
    assert forward_scores.tolist() == pytest.approx(
        [trie.forward[node] for node in terminals]
    )


def test_unknown_character_counts_as_one_token_or_falls_back_to_bytes():
    tries = [
        ScoredTrie(UnigramModel(PIECE_SCORES, byte_fallback))
        for byte_fallback in (False, True)
    ]
    assert [trie.tokens[trie.insert("ab😀é")] for trie in tries] == [3, 7]


@pytest.mark.parametrize("length", [255, 256, 257, 258, 50_000])
def test_long_word_is_fully_counted_with_bounded_trie_size(length):
    long_word = "".join(random.Random(length).choices("ab", k=length))
    reference_tokenizer = Tokenizer(models.Unigram(list(PIECE_SCORES.items())))
    trie = ScoredTrie(UnigramModel(PIECE_SCORES))
    words = [long_word, "abab", long_word + "bab", long_word[:-1]]
    terminals = [trie.insert(word) for word in words]
    assert [trie.tokens[node] for node in terminals] == [
        len(reference_tokenizer.encode(word)) for word in words
    ]
    assert len(trie) < 270
    assert trie.forward[trie.insert("b" * length)] == pytest.approx(
        length * PIECE_SCORES["b"]
    )


def test_token_counts_match_reference_tokenizer(spark, data_dir):
    model = UnigramModel.from_sentencepiece(
        get_tokenizer_path("piece_bpe_32k.model"), ranked=True
    )
    fallback_pieces = [
        (piece, min(model.scores.values()))
        for piece in ("<unk>", *(f"<0x{n:02X}>" for n in range(256)))
    ]
    reference_tokenizer = Tokenizer(
        models.Unigram(
            [*fallback_pieces, *model.scores.items()], unk_id=0, byte_fallback=True
        )
    )
    expected = []
    for row in read_table_rows(data_dir, "documents"):
        words = [WORD_START + word for word in row["text"].split()]
        expected.append(
            (
                row["doc_id"],
                len(words),
                len(reference_tokenizer.encode(words, is_pretokenized=True)),
            )
        )
    assert_same_rows(
        document_token_counts(spark, data_dir).drop("log_likelihood").collect(),
        expected,
    )


@pytest.mark.parametrize("trie_nodes", [0, 10**6])
def test_edge_case_token_counts_are_independent_of_trie_size(spark, trie_nodes):
    model = UnigramModel(
        {WORD_START: -1.0, f"{WORD_START}w": -2.0, "xx": -3.0, "1": -4.0, "12": -5.0}
    )
    trie, expected = ScoredTrie(model), []
    for doc_id, text, _ in EDGE_CASE_ROWS:
        nodes = [trie.insert(WORD_START + word) for word in (text or "").split()]
        expected.append(
            (
                doc_id,
                len(nodes),
                sum(trie.tokens[n] for n in nodes),
                sum(trie.forward[n] for n in nodes),
            )
        )
    assert_same_rows(
        count_tokens(make_edge_case_documents(spark), model, trie_nodes).collect(),
        expected,
    )
    assert count_tokens(documents(spark, []), model).collect() == []
