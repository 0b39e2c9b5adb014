"""Vectorized SGD on one Arrow batch of ratings, equivalent to applying the updates sequentially.

A visit (the update for one rating) depends only on the previous visits of its user and its item.
Any schedule that preserves those dependencies gives the same vectors. Two such schedules vectorize
well in NumPy: *waves* of independent visits that share no vector, and the *chain* of visits of one
hot id that accounts for a large fraction of the batch.
"""

from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from stratafit.functions.arrays import positions_in_runs

# Minimum visit count and minimum fraction of all visits for an id to be processed as a chain.
MIN_CHAIN_VISITS = 256
MIN_CHAIN_SHARE = 0.1
# Maximum number of chain visits combined into one affine map.
MAX_RUN_LENGTH = 12
# Approximate fixed cost of a run, measured in visits.
RUN_OVERHEAD = 6
# Solving a run divides by its decay factors, so a chain with a smaller decay falls back to waves.
MIN_CHAIN_DECAY = 0.5
# Chains are processed in chunks of this many vector elements so that they fit in a core's cache.
VALUES_PER_CHUNK = 1 << 16


class Visits(NamedTuple):
    """Ratings in update order.

    Each visit updates the user and item as ``vector = decay * vector + pull * residual * partner``,
    where ``partner`` is the other vector of the pair.

    Attributes:
        pairs: User and item row indices, which increase with id, of shape ``(visits, 2)``.
        ratings: Rating values, of shape ``(visits,)``.
        pulls: Step size coefficients, of shape ``(visits, variants)``.
        decays: User and item weight decay factors, of shape ``(visits, 2, variants)``.
    """

    pairs: np.ndarray
    ratings: np.ndarray
    pulls: np.ndarray
    decays: np.ndarray

    def take(self, indices: np.ndarray) -> "Visits":
        return Visits(*(column.take(indices, axis=0) for column in self))


def apply_sgd_updates(vectors: np.ndarray, visits: Visits) -> None:
    """Apply the SGD updates in place to ``vectors`` of shape ``(ids, variants, rank)``."""
    counts = np.bincount(visits.pairs.ravel(), minlength=1)
    hot_row = counts.argmax()
    side = int(hot_row in visits.pairs[:, 1])
    rows = visits.pairs[:, side]
    chain_idx = np.flatnonzero(rows == hot_row)
    chunk_size = max(MAX_RUN_LENGTH, VALUES_PER_CHUNK // vectors[0].size)
    is_long_chain = len(chain_idx) >= max(MIN_CHAIN_VISITS, MIN_CHAIN_SHARE * len(rows))
    if not is_long_chain or visits.decays[chain_idx, side].min() < MIN_CHAIN_DECAY:
        _update_in_waves(vectors, visits)
        return
    apply_sgd_updates(vectors, visits.take(np.flatnonzero(rows < hot_row)))
    for start in range(0, len(chain_idx), chunk_size):
        _update_chain(vectors, visits.take(chain_idx[start : start + chunk_size]), side)
    apply_sgd_updates(vectors, visits.take(np.flatnonzero(rows > hot_row)))


def _update_in_waves(vectors: np.ndarray, visits: Visits) -> None:
    waves = _assign_waves(visits.pairs, len(vectors))
    pairs, ratings, step_sizes, decays = visits.take(np.argsort(waves))
    ratings = ratings[:, None, None, None]
    step_sizes = step_sizes[:, None, :, None]
    for start, stop in pairwise(accumulate(np.bincount(waves).tolist())):
        rows = pairs[start:stop]
        pair_vectors = vectors.take(rows, axis=0)
        scaled_residuals = ratings[start:stop] - np.vecdot(
            pair_vectors[:, :1], pair_vectors[:, 1:], keepdims=True
        )
        scaled_residuals *= step_sizes[start:stop]
        deltas = scaled_residuals * pair_vectors[:, ::-1]
        pair_vectors *= decays[start:stop, ..., None]
        pair_vectors += deltas
        vectors[rows] = pair_vectors


def _assign_waves(pairs: np.ndarray, num_ids: int) -> np.ndarray:
    """Assign each visit the earliest wave (1-based) after the previous visits of its user and item."""
    last_wave, waves = [0] * num_ids, []
    for user, item in zip(*pairs.T.tolist()):
        user_wave = last_wave[user]
        item_wave = last_wave[item]
        last_wave[user] = last_wave[item] = wave = (
            user_wave if user_wave > item_wave else item_wave
        ) + 1
        waves.append(wave)
    return np.array(waves, np.int32)


def _update_chain(vectors: np.ndarray, visits: Visits, side: int) -> None:
    """Apply the visits of the hot vector on ``side``, one *segment* of visits at a time.

    A segment is either a run of distinct partners or repeated visits of one user-item pair. With
    its partners fixed, a run is an affine map of the hot vector, and the maps of all runs are
    precomputed together. Only the hot vector is updated sequentially across segments; the partners
    are updated afterwards in bulk.
    """
    hot_row = visits.pairs[0, side]
    partners = visits.pairs[:, 1 - side]
    same_as_next = partners[1:] == partners[:-1]
    is_repeated = np.append(same_as_next, False) | np.append(False, same_as_next)
    unique_idx = np.flatnonzero(~is_repeated)
    repeated_idx = np.flatnonzero(is_repeated)
    positions = _split_runs(positions_in_runs(np.cumsum(is_repeated)[unique_idx]))
    runs = _AffineRuns(vectors, visits.take(unique_idx), side, positions)
    cells = _RepeatedCells(visits.take(repeated_idx), side)
    segment_starts = np.concatenate(
        [unique_idx[positions == 0], repeated_idx[cells.firsts]]
    )
    is_run = np.argsort(segment_starts) < len(runs.maps)

    # State before each segment: a repeated pair's partner, the hot vector, and a constant 1
    # (homogeneous coordinates), so that applying an affine map is a single matrix product.
    num_variants, rank = vectors.shape[1:]
    states = np.ones((len(is_run) + 1, num_variants, 2 * rank + 1))
    bases = states[..., :-1].reshape(-1, num_variants, 2, rank)
    augmented = states[..., rank:, None]
    bases[0, :, 1], bases[:-1][~is_run, :, 0] = vectors[hot_row], vectors[cells.rows]
    affine_maps = iter(runs.maps)
    for segment, (is_run_segment, next_hot) in enumerate(
        zip(is_run.tolist(), augmented[1:, :, :-1])
    ):
        if is_run_segment:
            np.matmul(next(affine_maps), augmented[segment], out=next_hot)
        else:
            cells.step(bases, segment, next_hot)
    vectors[hot_row] = bases[-1, :, 1]
    vectors[cells.rows[cells.is_last]] = cells.moved_partners(bases[:-1][~is_run])
    vectors[runs.rows] = runs.moved_partners(augmented[:-1][is_run])


def _split_runs(positions: np.ndarray) -> np.ndarray:
    """Split runs at the length that minimizes cost, given that shorter runs are padded to it."""
    position_counts = np.bincount(positions)
    lengths = range(1, MAX_RUN_LENGTH + 1)
    return positions % min(
        lengths, key=lambda n: position_counts[::n].sum() * (n + RUN_OVERHEAD)
    )


class _RepeatedCells:
    """User-item pairs with multiple visits, where each visit changes the partner used by the next.

    Both vectors stay within the plane they span, so a segment of up to ``MAX_RUN_LENGTH`` visits
    reduces to one 2 x 2 matrix, computed from three dot products regardless of rank. ``rows`` holds
    each segment's partner row, and ``is_last`` marks the final segment of each pair.
    """

    def __init__(self, visits: Visits, side: int):
        partners = visits.pairs[:, 1 - side]
        self.firsts = np.flatnonzero(positions_in_runs(partners) % MAX_RUN_LENGTH == 0)
        self.rows = partners[self.firsts]
        self.is_last = np.diff(self.rows, append=-1) != 0
        self._turns = zip(
            pairwise([*self.firsts.tolist(), len(partners)]), self.is_last.tolist()
        )
        ratings = np.broadcast_to(visits.ratings[:, None], visits.pulls.shape)
        terms = (
            ratings,
            visits.pulls,
            visits.decays[:, side],
            visits.decays[:, 1 - side],
        )
        self._terms = np.array(terms).T.tolist()
        self._hot_mix = np.empty((len(self._terms), 2, 1))
        self._partner_mixes = []

    def step(self, bases: np.ndarray, segment: int, next_hot: np.ndarray) -> None:
        """Apply the next segment and write the updated hot vector to ``next_hot``.

        ``bases[segment]`` holds the partner and the hot vector for each variant.
        """
        (start, end), is_last = next(self._turns)
        basis = bases[segment]
        hot_coeffs = self._hot_mix
        partner_coeffs = self._partner_mixes
        basis_t = basis.mT
        for variant, ((pp, hp), (_, hh)) in enumerate((basis @ basis_t).tolist()):
            # Invariant: updated hot = a * hot + b * partner, updated partner = c * hot + d * partner.
            a, b, c, d = 1.0, 0.0, 0.0, 1.0
            for rating, step_size, decay, partner_decay in self._terms[variant][
                start:end
            ]:
                scaled_residual = step_size * (
                    rating - a * (c * hh + d * hp) - b * (c * hp + d * pp)
                )
                a, c = (
                    decay * a + scaled_residual * c,
                    partner_decay * c + scaled_residual * a,
                )
                b, d = (
                    decay * b + scaled_residual * d,
                    partner_decay * d + scaled_residual * b,
                )
            hot_coeffs[variant, 0, 0], hot_coeffs[variant, 1, 0] = b, a
            partner_coeffs += d, c
        np.matmul(basis_t, hot_coeffs, out=next_hot)
        if not is_last:
            latest_coeffs = np.reshape(
                partner_coeffs[-hot_coeffs.size :], hot_coeffs.shape
            )
            bases[segment + 1, :, 0] = (basis_t @ latest_coeffs)[..., 0]

    def moved_partners(self, bases: np.ndarray) -> np.ndarray:
        """Return each pair's partner vector after its last visit, given the bases of all segments."""
        coeffs = np.reshape(self._partner_mixes, (*bases.shape[:2], 1, 2))
        return (coeffs @ bases)[self.is_last, :, 0]


class _AffineRuns:
    """Runs of visits expressed as affine functions of the hot vector at the start of each run.

    Divided by its cumulative decay, the hot vector equals its initial value plus a linear
    combination of the earlier partners. The coefficients of that combination (``_pushes``)
    therefore solve a triangular system. Arrays have shape ``(runs, variants, longest run, ...)``,
    and shorter runs are padded with no-op visits.
    """

    def __init__(
        self, vectors: np.ndarray, visits: Visits, side: int, positions: np.ndarray
    ):
        self.rows = visits.pairs[:, 1 - side]
        run_length = positions.max(initial=0) + 1
        self._slots = (np.cumsum(positions == 0) - 1) * run_length + positions

        def pad_runs(values: np.ndarray, fill_value: float) -> np.ndarray:
            padded = np.full(
                (np.count_nonzero(positions == 0) * run_length, *values.shape[1:]),
                fill_value,
            )
            padded[self._slots] = values
            return padded.reshape(-1, run_length, *values.shape[1:])

        def pad_runs_by_variant(values: np.ndarray, fill_value: float) -> np.ndarray:
            return pad_runs(values, fill_value).mT[..., None]

        decays = pad_runs_by_variant(visits.decays[:, side], 1.0)
        self._after = np.cumprod(decays, axis=2)
        self._before = self._after / decays
        self._partners = pad_runs(vectors.take(self.rows, axis=0), 0.0).swapaxes(1, 2)
        self._partner_decays = pad_runs_by_variant(visits.decays[:, 1 - side], 1.0)

        scaled_steps = pad_runs_by_variant(visits.pulls, 0.0) / self._after
        slopes = -scaled_steps * self._before
        coupling = slopes * (self._partners @ self._partners.mT.copy())
        offsets = scaled_steps * pad_runs_by_variant(visits.ratings[:, None], 0.0)
        inverse = _forward_substitution_matrices(coupling)
        self._pushes = np.concatenate(
            [(inverse * slopes.mT) @ self._partners, inverse @ offsets], axis=3
        )
        self.maps = self._partners.mT @ self._pushes
        np.einsum("...ii->...i", self.maps[..., :-1])[:] += 1
        self.maps *= self._after[:, :, -1:]

    def moved_partners(self, initial_hot: np.ndarray) -> np.ndarray:
        """Return each partner vector after its visit, given the hot vector at the start of each run."""
        coeffs = self._pushes @ initial_hot
        hot_weights = coeffs * self._after * self._before
        partner_weights = hot_weights * coeffs.mT * np.tri(coeffs.shape[2], k=-1)
        np.einsum("...ii->...i", partner_weights)[:] = self._partner_decays[..., 0]
        updated = (
            partner_weights @ self._partners + hot_weights * initial_hot[:, :, :-1].mT
        ).swapaxes(1, 2)
        return updated.reshape(-1, *updated.shape[2:]).take(self._slots, axis=0)


def _forward_substitution_matrices(coupling: np.ndarray) -> np.ndarray:
    """Return the matrices that map ``b`` to the solution of ``x = b + tril(coupling, -1) @ x``.

    Uses row-by-row forward substitution, vectorized across all runs.
    """
    rows = np.ascontiguousarray(np.moveaxis(coupling, (2, 3), (0, 1)))
    inverse = np.zeros_like(rows)
    for j in range(len(rows)):
        inverse[j, j] = 1
        np.einsum("i...,ic...->c...", rows[j, :j], inverse[:j, :j], out=inverse[j, :j])
    return np.ascontiguousarray(np.moveaxis(inverse, (0, 1), (2, 3)))
