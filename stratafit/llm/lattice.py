"""Segmentation lattices that sum over all tokenizations of a word with the forward algorithm.

Sums are computed in log space to avoid underflow on long words, such as a text without spaces.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from stratafit.llm.ragged import Ragged, concat_ranges, run_offsets


class Vocabulary:
    """A trie of byte-level tokens, with nodes numbered in breadth-first order."""

    def __init__(self, tokens: Sequence[bytes]):
        prefixes = {token[:end] for token in tokens for end in range(len(token) + 1)}
        ordered = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node_id for node_id, prefix in enumerate(ordered)}
        self.lengths = np.array([len(token) for token in tokens])
        self.piece_at = np.full(len(ordered), -1)
        self.piece_at[[node_ids[token] for token in tokens]] = np.arange(len(tokens))
        self._steps = np.array(
            [-1, *(node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in ordered[1:])]
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def follow(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for the given byte, or 0 if there is no such transition."""
        transitions = nodes * 256 + next_bytes
        children = np.searchsorted(self._steps, transitions, "right") - 1
        return children * (self._steps[children] == transitions)

    def weights(self, probabilities: np.ndarray) -> np.ndarray:
        """Convert a (tokens, models) probability matrix to the log weights used by a lattice."""
        return np.log(probabilities)


class Lattice:
    """A graph with one state per byte boundary in each word and one arc per matching token.

    Every byte in the words must itself be a token, so that all states are reachable.
    """

    def __init__(self, words: Ragged, vocabulary: Vocabulary):
        self._lengths = words.lengths
        self._lasts = words.offsets[1:] + np.arange(len(words))
        self._places = concat_ranges(0, self._lengths + 1)
        # Traverse the trie from all start positions of all words at once, one byte per iteration.
        word_indices = words.owners()
        starts = np.arange(len(words.values))
        nodes = np.zeros_like(starts)
        length = 0
        arcs = [np.zeros((3, 0), np.int32)]
        while len(starts):
            nodes = vocabulary.follow(nodes, words.values[starts + length])
            length = length + 1
            token_ids = vocabulary.piece_at[nodes]
            sources = (starts + word_indices)[token_ids >= 0]
            arcs.append(
                np.array(
                    [sources, sources + length, token_ids[token_ids >= 0]], np.int32
                )
            )
            is_active = (nodes > 0) & (
                starts + length < words.offsets[word_indices + 1]
            )
            word_indices = word_indices[is_active]
            starts = starts[is_active]
            nodes = nodes[is_active]
        self._starts, self._ends, self._pieces = np.hstack(arcs)

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-likelihood per word and model, marginalised over all segmentations."""
        return self._sums(self._starts, self._ends, self._places, weights)[
            :, self._lasts
        ].T

    def expected_counts(
        self, weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected token counts under one model with the forward-backward algorithm."""
        (forward,) = self._sums(
            self._starts, self._ends, self._places, weights[:, None]
        )
        (backward,) = self._sums(
            self._ends, self._starts, -self._places, weights[:, None]
        )
        log_scales = np.repeat(
            np.log(word_counts) - forward[self._lasts], self._lengths + 1
        )
        log_counts = (
            (forward + log_scales)[self._starts]
            + weights[self._pieces]
            + backward[self._ends]
        )
        return np.bincount(self._pieces, np.exp(log_counts), len(weights))

    def _sums(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        positions: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Return the log-sum-exp of all incoming path scores for each model and state.

        Each iteration processes one position across all words.
        """
        order = np.argsort(positions[targets] << 32 | targets)
        sources = sources[order]
        targets = targets[order]
        token_ids = self._pieces[order]
        arc_offsets = run_offsets(targets)
        log_sums = np.zeros((weights.shape[1], len(positions)))
        states = targets[arc_offsets[:-1]]
        for start, end in pairwise(run_offsets(positions[states]).tolist()):
            arcs = slice(arc_offsets[start], arc_offsets[end])
            path_scores = (
                log_sums.take(sources[arcs], axis=1)
                + weights.take(token_ids[arcs], axis=0).T
            )
            totals = np.logaddexp.reduceat(
                path_scores, arc_offsets[start:end] - arcs.start, axis=1
            )
            log_sums[:, states[start:end]] = totals
        return log_sums
