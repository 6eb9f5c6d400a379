"""Vectorized unigram scoring of pre-tokens, using a trie that is built and scored one level at a time.

A prefix depends only on shorter prefixes, so all nodes at one depth can be scored in a single array operation. This
is efficient for levels with many nodes, as with typical words, but not for the tail of a very long word.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

from lintel.llm.batches import offsets

CODE_POINT_BITS = 21

# The first code points that take one, two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = (0, 0x80, 0x800, 0x10000)


class _TrieNodes:
    """Per-node arrays of parent, last character, token count, Viterbi score and forward score. Node 0 is the root."""

    def __init__(self, capacity: int):
        self.parent, self.character, self.tokens = np.zeros((3, capacity), np.int64)
        self.best, self.forward = np.zeros((2, capacity))


class LevelScorer:
    """Scores pre-tokens one trie level at a time. Characters missing from ``scores`` get ``unknown_score``."""

    def __init__(
        self, scores: Mapping[str, float], unknown_score: float, byte_fallback: bool
    ):
        self._unknown = unknown_score
        self._byte_fallback = byte_fallback
        suffixes = sorted({piece[i:] for piece in scores for i in range(len(piece))})
        suffix_to_id = {suffix: i for i, suffix in enumerate(["", *suffixes])}
        transitions = np.array(
            [
                suffix_to_id[suffix[1:]] << CODE_POINT_BITS | ord(suffix[0])
                for suffix in suffixes
            ]
        )
        self._steps = np.sort(transitions)
        self._reached = np.argsort(transitions) + 1
        self._scores = np.array(
            [-np.inf, *(scores.get(suffix, -np.inf) for suffix in suffixes)]
        )

    def score(self, pre_tokens: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count and forward score of each pre-token."""
        lengths = np.fromiter(map(len, pre_tokens), np.int64)
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<i4")
        starts = offsets(lengths)
        nodes = _TrieNodes(len(code_points) + 1)
        n_nodes = 1
        terminal = np.zeros(len(lengths), np.int64)
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > depth)
            edge_keys = (
                terminal[active] << CODE_POINT_BITS
                | code_points[starts[active] + depth]
            )
            edges, child_indices = np.unique(edge_keys, return_inverse=True)
            level = n_nodes + np.arange(len(edges))
            nodes.parent[level], nodes.character[level] = np.divmod(
                edges, 1 << CODE_POINT_BITS
            )
            self._score_level(nodes, level)
            terminal[active], n_nodes = level[child_indices], n_nodes + len(level)
        return nodes.tokens[terminal], nodes.forward[terminal]

    def _score_level(self, nodes: _TrieNodes, level: np.ndarray) -> None:
        """Score one level, extending each last piece while it matches a piece suffix. Ties favour the longer piece."""
        code_point = nodes.character[level]
        ancestor = nodes.parent[level]
        suffix_id = self._extended(np.zeros_like(level), code_point)
        is_unknown = np.isneginf(self._scores[suffix_id])
        score = np.where(is_unknown, self._unknown, self._scores[suffix_id])
        n_tokens = np.where(
            is_unknown & self._byte_fallback,
            np.searchsorted(_UTF8_LENGTH_BOUNDARIES, code_point, "right"),
            1,
        )
        nodes.best[level], nodes.forward[level] = (
            nodes.best[ancestor] + score,
            nodes.forward[ancestor] + score,
        )
        nodes.tokens[level] = nodes.tokens[ancestor] + n_tokens

        while (active := (suffix_id > 0) & (ancestor > 0)).any():
            level, ancestor = level[active], ancestor[active]
            suffix_id = self._extended(suffix_id[active], nodes.character[ancestor])
            ancestor = nodes.parent[ancestor]
            score = self._scores[suffix_id]
            is_best = (candidate := nodes.best[ancestor] + score) >= nodes.best[level]
            nodes.best[level[is_best]], nodes.tokens[level[is_best]] = (
                candidate[is_best],
                nodes.tokens[ancestor[is_best]] + 1,
            )
            nodes.forward[level] = np.logaddexp(
                nodes.forward[level], nodes.forward[ancestor] + score
            )

    def _extended(self, suffix_id: np.ndarray, code_point: np.ndarray) -> np.ndarray:
        """Prepend a character to each suffix and return the new suffix id, or 0 if no piece has that suffix."""
        keys = suffix_id << CODE_POINT_BITS | code_point
        positions = np.minimum(np.searchsorted(self._steps, keys), len(self._steps) - 1)
        return np.where(self._steps[positions] == keys, self._reached[positions], 0)
