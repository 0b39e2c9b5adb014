"""Executor-side logic of a training iteration.

Each update depends on the previous update of the same user and of the same item, which cannot be
expressed as a join or aggregation. Each task therefore processes its lane sequentially, in the
format described in :mod:`stratafit.training.stream`.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stratafit.functions.arrays import to_lists, to_matrix, replace_column
from stratafit.operators.ratings import RATING_COLUMNS
from stratafit.training.descent import Visits, apply_sgd_updates
from stratafit.training.stream import (
    collect_item_vectors,
    arrived_vectors,
    bundle_vectors,
    limit_bundles_per_batch,
    split_leading_items,
)

ITEMS_PER_BATCH = 10_000


class IterationConfig(NamedTuple):
    """Parameters that a task needs to run one iteration.

    Several model variants can be trained in one pass. In that case ``features`` holds their
    concatenated vectors, and the four hyperparameter arrays have one entry per variant.
    """

    rank: int
    num_blocks: int
    lanes: np.ndarray
    stratum: int
    visits_before: int
    in_bundles: bool
    beta: np.ndarray
    reg: np.ndarray
    tau0: np.ndarray
    step_scale: np.ndarray

    @property
    def width(self) -> int:
        return len(self.beta) * self.rank


class _LaneItemVectors:
    """The item vectors of a lane during one iteration."""

    def __init__(self, config: IterationConfig, rows: pa.RecordBatch):
        self.rule, self.visits = config, Counter()
        self.ids = rows["item_id"].to_numpy()
        self.counts = rows["n"].to_numpy()
        self.items = _copy_vectors(rows, config)
        self.rows = _with_vectors(rows, self.items[:, :, :0])

    def train(
        self, ratings: pa.RecordBatch, rows: pa.RecordBatch, users: np.ndarray
    ) -> np.ndarray:
        """Run SGD on a batch of ratings and return the updated vectors of the users in ``rows``."""
        config = self.rule
        user_ids = ratings["user_id"].to_numpy()
        user_idx = np.searchsorted(rows["user_id"].to_numpy(), user_ids)
        rated_item_ids, item_idx = np.unique(
            ratings["item_id"].to_numpy(), return_inverse=True
        )
        lane_item_idx = np.searchsorted(self.ids, rated_item_ids)

        vectors = np.concatenate([users, self.items[lane_item_idx]])
        counts = np.concatenate([rows["n"].to_numpy(), self.counts[lane_item_idx]])
        pairs = np.column_stack([user_idx, len(rows) + item_idx])
        gradient_scales = 2 * _steps(config, user_ids % config.num_blocks, self.visits)
        decays = 1 - gradient_scales[:, None] * config.reg / counts[pairs, None]
        with np.errstate(over="ignore", invalid="ignore"):
            apply_sgd_updates(
                vectors,
                Visits(pairs, ratings["rating"].to_numpy(), gradient_scales, decays),
            )
        users, self.items[lane_item_idx] = np.split(vectors, [len(rows)])
        return users

    def leave(self) -> Iterator[pa.RecordBatch]:
        """Yield the item vectors, assigned to their lanes for the next iteration."""
        config = self.rule
        next_blocks = (
            self.ids % config.num_blocks + config.stratum + 1
        ) % config.num_blocks
        next_lanes = config.lanes[next_blocks % len(config.lanes)]
        rows = _with_vectors(replace_column(self.rows, "lane", next_lanes), self.items)
        for lane in np.unique(next_lanes):
            indices = np.flatnonzero(next_lanes == lane)
            for start in range(0, len(indices), ITEMS_PER_BATCH):
                yield _to_output_batch(
                    rows.take(indices[start : start + ITEMS_PER_BATCH]), config
                )


def train_blocks(
    rules: Sequence[IterationConfig],
    batches: Iterator[pa.RecordBatch],
    keeps_users: bool = True,
) -> Iterator[pa.RecordBatch]:
    """Train on one lane's stream and yield the updated vectors, keyed by their next lane.

    Users stay in their block, while items rotate to the next one. If ``rules`` covers several
    iterations, an additional ``turn`` column identifies the iteration of each item and rating.
    Each user is then updated by every iteration, and only the last iteration's items are yielded.
    """

    def filter_by_turn(turn: int, batch: pa.RecordBatch) -> pa.RecordBatch:
        if "turn" not in batch.column_names:
            return batch
        return batch.filter(pc.equal(batch["turn"], turn)).drop_columns("turn")

    item_batches, remaining_batches = split_leading_items(
        limit_bundles_per_batch(batches)
    )
    if not item_batches:
        return
    items_by_turn = [
        _LaneItemVectors(
            config,
            collect_item_vectors(filter_by_turn(turn, batch) for batch in item_batches),
        )
        for turn, config in enumerate(rules)
    ]
    del item_batches
    config = rules[-1]
    user_rows = items_by_turn[0].rows[:0]
    users = items_by_turn[0].items[:0]
    for batch in remaining_batches:
        turn_batches = [
            filter_by_turn(turn, batch) for turn in range(len(items_by_turn))
        ]
        new_user_rows = arrived_vectors(turn_batches[0])
        user_rows = pa.concat_batches([user_rows, new_user_rows])
        users = np.concatenate([users, _copy_vectors(new_user_rows, config)])
        for lane_items, turn_batch in zip(items_by_turn, turn_batches):
            users = lane_items.train(
                turn_batch.select(RATING_COLUMNS).drop_null(), user_rows, users
            )

        # Buffer the batch's last user and any later ones: they may have ratings in the next batch.
        num_finished = np.searchsorted(
            user_rows["user_id"].to_numpy(), batch["user_id"][-1].as_py()
        )
        if keeps_users:
            yield _to_output_batch(
                _with_vectors(user_rows[:num_finished], users[:num_finished]), config
            )
        user_rows = user_rows[num_finished:]
        users = users[num_finished:]
    if keeps_users:
        yield _to_output_batch(_with_vectors(user_rows, users), config)
    yield from items_by_turn[-1].leave()


def _to_output_batch(rows: pa.RecordBatch, config: IterationConfig) -> pa.RecordBatch:
    return bundle_vectors(rows) if config.in_bundles else rows


def _steps(
    config: IterationConfig, blocks: np.ndarray, update_counts: Counter
) -> np.ndarray:
    """Return the step size per rating and variant, incrementing ``update_counts`` per block."""
    n = np.empty(len(blocks))
    for block, count in zip(*np.unique(blocks, return_counts=True)):
        n[blocks == block] = (
            config.visits_before + update_counts[block] + np.arange(count)
        )
        update_counts[block] += count
    return config.step_scale * (config.tau0 + n[:, None]) ** -config.beta


def _copy_vectors(rows: pa.RecordBatch, config: IterationConfig) -> np.ndarray:
    """Return a writable copy of the rows' vectors."""
    return (
        to_matrix(rows["features"], config.width)
        .reshape(-1, len(config.beta), config.rank)
        .copy()
    )


def _with_vectors(rows: pa.RecordBatch, vectors: np.ndarray) -> pa.RecordBatch:
    num_rows, num_variants, rank = vectors.shape
    return replace_column(
        rows, "features", to_lists(vectors.reshape(num_rows, num_variants * rank))
    )
