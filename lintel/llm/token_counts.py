"""Count tokens under a unigram model (Kudo, "Subword regularization", 2018) without materializing them.

A word's best (Viterbi) segmentation and the total probability of all its segmentations can be computed from those of
its prefixes. The distinct pre-tokens of each text batch are therefore inserted into a trie, so each prefix is scored
once no matter how many words and documents share it. Typical pre-tokens are scored level by level (see
``trie_levels``) and long ones node by node, with the same result. No text is shuffled.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lintel.llm.batches import split_text_batches
from lintel.llm.corpus import read_table, get_tokenizer_path, text_or_empty
from lintel.llm.trie_levels import CODE_POINT_BITS, LevelScorer
from lintel.operators.group_batches import Batches, map_batches

WORD_START = "▁"

# SentencePiece scores an out-of-vocabulary character this far below the rarest piece.
_UNKNOWN_PENALTY = 10.0
# Deeper trie levels have too few nodes to benefit from vectorization.
_LEVELS = 64
# Longer prefixes are rarely shared, and an encoded image would add millions of them to the trie.
_SHARED_CHARACTERS = 256


@dataclass(frozen=True)
class UnigramModel:
    """Log probabilities by piece. An unknown character is one token, or one per byte with ``byte_fallback``."""

    scores: Mapping[str, float]
    byte_fallback: bool = False

    @property
    def unknown_score(self) -> float:
        """The score of an out-of-vocabulary character."""
        return min(self.scores.values()) - _UNKNOWN_PENALTY

    @classmethod
    def from_sentencepiece(cls, path: str, ranked: bool = False) -> UnigramModel:
        """Load the vocabulary from a SentencePiece model file.

        Unigram models store log probabilities. BPE models only rank their pieces, most frequent merge first; set
        ``ranked`` to derive probabilities from those ranks using Zipf's law.
        """
        sp = sentencepiece.SentencePieceProcessor(model_file=path)
        all_ids = range(sp.vocab_size())
        ids = [
            i
            for i in all_ids
            if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))
        ]
        zipf = 1 / np.arange(1, len(ids) + 1)
        scores = (
            np.log(zipf / zipf.sum()).tolist() if ranked else map(sp.get_score, ids)
        )
        return cls(
            dict(zip(map(sp.id_to_piece, ids), scores)), any(map(sp.is_byte, all_ids))
        )


class ScoredTrie:
    """Character trie of pre-tokens. Each node stores its prefix's Viterbi score, forward score and token count."""

    def __init__(self, model: UnigramModel):
        self._byte_fallback = model.byte_fallback
        self._unknown = model.unknown_score
        # Index every suffix of every piece so the search for longer pieces can stop at the first miss.
        self._endings = {
            piece[i:]: -math.inf for piece in model.scores for i in range(len(piece))
        } | dict(model.scores)
        self.clear()

    def __len__(self) -> int:
        return len(self.tokens) - 1

    def clear(self) -> None:
        """Remove all pre-tokens from the trie."""
        self._children: dict[int, int] = {}
        self._best, self.forward, self.tokens = (
            array("d", [0]),
            array("d", [0]),
            array("q", [0]),
        )

    def insert(self, pre_token: str) -> int:
        """Insert ``pre_token`` and return its terminal node. Only new prefixes are scored."""
        children, node, path = self._children, 0, [0]
        for character in pre_token[:_SHARED_CHARACTERS]:
            edge = node << CODE_POINT_BITS | ord(character)
            if (node := children.get(edge)) is None:
                node = children[edge] = self._add_node(pre_token, path)
            path.append(node)
        return (
            node
            if len(path) > len(pre_token)
            else self._add_tail(pre_token, array("q", path))
        )

    def _add_tail(self, pre_token: str, path: array) -> int:
        """Score the remainder of a very long pre-token, retaining only its terminal node."""
        terminal = len(self.tokens)
        while len(path) <= len(pre_token):
            path.append(self._add_node(pre_token, path))
        for values in (self._best, self.forward, self.tokens):
            del values[terminal:-1]
        return terminal

    def _add_node(self, pre_token: str, path: Sequence[int]) -> int:
        """Add the next node after ``path``, scoring it from its ancestors and the pieces that end at it."""
        end, parent = len(path), path[-1]
        score = self._endings.get(pre_token[end - 1], -math.inf)
        tokens = 1
        if score == -math.inf:
            score = self._unknown
            tokens = len(pre_token[end - 1].encode()) if self._byte_fallback else 1
        best = self._best[parent] + score
        forward = self.forward[parent] + score
        tokens = self.tokens[parent] + tokens

        for start in range(end - 2, -1, -1):
            if (score := self._endings.get(pre_token[start:end])) is None:
                break
            if score > -math.inf:
                ancestor = path[start]
                if self._best[ancestor] + score >= best:
                    best = self._best[ancestor] + score
                    tokens = self.tokens[ancestor] + 1
                log_prob = self.forward[ancestor] + score
                forward = max(forward, log_prob) + math.log1p(
                    math.exp(-abs(forward - log_prob))
                )

        self._best.append(best)
        self.forward.append(forward)
        self.tokens.append(tokens)
        return len(self.tokens) - 1


def count_tokens(
    docs: DataFrame, model: UnigramModel, trie_nodes: int = 600_000
) -> DataFrame:
    """Return ``doc_id``, ``n_pre_tokens``, ``n_tokens`` and ``log_likelihood`` for each row of ``docs``.

    A pre-token is a whitespace-delimited string prefixed with ``WORD_START``. ``n_tokens`` counts the pieces in the
    most probable segmentation, with ties broken in favour of the longer last piece. ``log_likelihood`` marginalizes
    over all segmentations. The trie of long pre-tokens is reset once it exceeds ``trie_nodes`` nodes, which bounds
    memory without affecting results.

    Null, empty and blank texts produce zeros, and word length is unlimited. Rows with a null or duplicate id are
    counted normally. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    schema = "doc_id long, n_pre_tokens long, n_tokens long, log_likelihood double"
    return map_batches(texts, partial(_count_batches, model, trie_nodes), schema)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document using a unigram model with a public 32,000-piece vocabulary."""
    model = UnigramModel.from_sentencepiece(
        get_tokenizer_path("piece_bpe_32k.model"), ranked=True
    )
    return count_tokens(read_table(spark, data_dir, "documents"), model)


def _count_batches(model: UnigramModel, trie_nodes: int, batches: Batches) -> Batches:
    scorer = LevelScorer(model.scores, model.unknown_score, model.byte_fallback)
    trie = ScoredTrie(model)
    for batch in split_text_batches(batches):
        word_lists = pc.utf8_split_whitespace(batch["text"])
        words, rows = (
            word_lists.flatten().dictionary_encode(),
            pc.list_parent_indices(word_lists).to_numpy(),
        )
        unique_words, lengths = (
            words.dictionary.to_pylist(),
            pc.utf8_length(words.dictionary).to_numpy(),
        )
        n_pieces, forward = scorer.score(
            [
                WORD_START + word if 0 < len(word) < _LEVELS else ""
                for word in unique_words
            ]
        )
        for i in np.flatnonzero(lengths >= _LEVELS):
            if len(trie) > trie_nodes:
                trie.clear()
            terminal = trie.insert(WORD_START + unique_words[i])
            n_pieces[i], forward[i] = trie.tokens[terminal], trie.forward[terminal]
        n_pre_tokens, n_tokens, log_likelihood = (
            np.bincount(rows, values[words.indices.to_numpy()], len(batch))
            for values in (lengths > 0, n_pieces, forward)
        )
        counts = {
            "n_pre_tokens": n_pre_tokens.astype(np.int64),
            "n_tokens": n_tokens.astype(np.int64),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], **counts, "log_likelihood": log_likelihood}
        )
