"""Error evaluation during training, for multiple model variants and states in one pass."""

from collections.abc import Iterator, Sequence
from contextlib import nullcontext
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stratafit.functions.arrays import search_sorted_ids, to_matrix
from stratafit.model import Model
from stratafit.operators.ratings import RATING_COLUMNS
from stratafit.plans.joins import max_broadcast_rows
from stratafit.plans.sizing import ceil_div, parallelism
from stratafit.plans.summaries import aggregate, union_all
from stratafit.training.grid import RatingGrid
from stratafit.training.parking import BucketedModel
from stratafit.training.stream import (
    IS_ITEM,
    IS_USER,
    ROW_BYTES,
    arrived_vectors,
    limit_bundles_per_batch,
    ratings_to_stream,
    limit_batch_rows,
    unbundle_vectors,
    skip_batch_size_checks,
    vectors_to_stream,
)
from stratafit.training.tiles import ERROR_SUMS_SCHEMA, plan_tiling

# Per-task evaluation targets: bytes of item vectors held in memory, and number of ratings to sort.
ITEM_BYTES_PER_TASK = 128 << 20
RATINGS_PER_TASK = 2_500_000

# At this many ratings per lane and item or more, replicating items to every lane is cheaper than
# finding the lanes in which each item is rated.
DENSE_RATINGS_THRESHOLD = 6


def max_states_per_pass(stack: Model | BucketedModel) -> int:
    """Return how many states fit in one task's memory, at least 1. Requires ``stack.sizes``."""
    return max(1, ITEM_BYTES_PER_TASK // _estimate_item_bytes(stack))


def state_errors(
    grid: RatingGrid,
    stack: Model | BucketedModel,
    rank: int,
    earlier: Sequence[DataFrame | BucketedModel] = (),
) -> list[float]:
    """Return the mean squared error of each variant in a stacked model.

    ``stack`` must have ``sizes`` populated and cover all rated ids. ``earlier`` holds previous
    states of the same model, as bucketed models or streams. Their errors come first in the result.
    """
    return compute_matched_errors(grid, stack, rank, earlier)[1]


def compute_matched_errors(
    grid: RatingGrid,
    stack: Model | BucketedModel,
    rank: int,
    earlier: Sequence[DataFrame | BucketedModel] = (),
) -> tuple[int, list[float | None]]:
    """Return the count of ratings with both a user and an item vector, and their errors.

    The errors are those of :func:`state_errors`, and each is None if no ratings match.

    Bucketed states are read without a shuffle when :mod:`stratafit.training.tiles` applies. A
    tile's users and items then share the memory budget that a task otherwise has for its items.
    """
    tiling = plan_tiling(grid, [*earlier, stack], ITEM_BYTES_PER_TASK, RATINGS_PER_TASK)
    partial_sums = (
        tiling.squared_errors(rank)
        if tiling
        else squared_errors(grid, stack, rank, earlier)
    )
    with skip_batch_size_checks(stack), (
        limit_batch_rows(partial_sums.sparkSession) if tiling else nullcontext()
    ):
        totals = sorted(
            aggregate(partial_sums, ["member"], "sum(n) AS n", "sum(squares)").collect()
        )
    if not totals:
        return 0, [None] * ((len(earlier) + 1) * stack.rank // rank)
    return totals[0].n, [error_sum / n for _, n, error_sum in totals]


def squared_errors(
    grid: RatingGrid,
    stack: Model | BucketedModel,
    rank: int,
    earlier: Sequence[DataFrame | BucketedModel],
) -> DataFrame:
    """Return per-task sums ``(member, n, squares)``, scoring each rating once for all states.

    As in training, a task holds item vectors in memory and streams users and their ratings. Stored
    ratings and bucketed users are not shuffled. If the items of all states together fit within the
    broadcast threshold, they are replicated to every lane. Otherwise each lane runs one task per
    slice of the items, and an item is sent only to the lanes in which it is rated, unless the
    ratings far outnumber the replicas.
    """
    latest = (
        stack
        if isinstance(stack, BucketedModel)
        else vectors_to_stream(stack.vectors, grid, iteration=0)
    )
    states = [*earlier, latest]
    bucketed_dfs = []
    unbucketed_dfs = []
    for state_idx, state in enumerate(states):
        target_dfs, df = (
            (bucketed_dfs, state.vectors)
            if isinstance(state, BucketedModel)
            else (unbucketed_dfs, state)
        )
        target_dfs.append(df.selectExpr("*", f"{state_idx} AS state"))
    user_dfs = [df.filter(IS_USER) for df in bucketed_dfs]
    spark = grid.table.sparkSession
    vectors_to_shuffle = union_all(
        [*unbucketed_dfs, *(df.filter(IS_ITEM) for df in bucketed_dfs)]
    )
    vectors_to_shuffle = vectors_to_shuffle.coalesce(parallelism(spark))
    ratings = ratings_to_stream(grid.table).selectExpr("*", "int(NULL) AS state")
    kernel = partial(_sum_squared_errors, len(states), stack.rank // rank, rank)
    num_slices = _slices(grid, stack, len(states))
    is_dense = (
        grid.total >= DENSE_RATINGS_THRESHOLD * len(grid.lanes) * stack.sizes["item"]
    )
    can_broadcast = len(states) * stack.sizes["item"] <= max_broadcast_rows(
        spark, stack.rank
    )
    if can_broadcast or (is_dense and num_slices == 1):
        lane_expr = f"explode(IF({IS_ITEM}, {grid.lanes.every}, array(lane))) AS lane"
        routed_df = vectors_to_shuffle.selectExpr(lane_expr, "* EXCEPT (lane)")
        return grid.lanes.meet(
            union_all([ratings, *user_dfs]),
            routed_df,
            RATING_COLUMNS,
            kernel,
            ERROR_SUMS_SCHEMA,
        )

    if unbucketed_dfs:
        user_dfs.append(grid.lanes.deal(union_all(unbucketed_dfs).filter(IS_USER)))
    items = unbundle_vectors(vectors_to_shuffle.filter(IS_ITEM)).drop("lane")

    def evaluate_slice(slice_idx: int) -> DataFrame:
        in_slice = f"pmod(xxhash64(item_id), {num_slices}) = {slice_idx}"
        slice_ratings = ratings.filter(in_slice)
        slice_items = items.filter(in_slice)
        if is_dense:
            replicas = slice_items.selectExpr(
                "*", f"explode({grid.lanes.every}) AS lane"
            )
        else:
            replicas = (
                slice_ratings.select("lane", "item_id")
                .distinct()
                .join(slice_items.hint("merge"), "item_id")
            )
        routed_df = replicas.select(slice_ratings.columns)
        return grid.lanes.meet(
            union_all([slice_ratings, *user_dfs]),
            routed_df,
            RATING_COLUMNS,
            kernel,
            ERROR_SUMS_SCHEMA,
        )

    return union_all(map(evaluate_slice, range(num_slices)))


def _estimate_item_bytes(stack: Model | BucketedModel) -> int:
    return max(1, 8 * (stack.rank + 1) * stack.sizes["item"])


def _slices(grid: RatingGrid, stack: Model | BucketedModel, states: int) -> int:
    """Return enough slices for the items to fit in a task, or more if a lane has many ratings.

    Extra slices reduce the ratings that each task sorts. Every slice reads all users, so the extra
    slices are capped at the point where the user bytes read would exceed the rating bytes.
    """
    user_bytes = max(1, states * stack.sizes["user"] * (ROW_BYTES + 8 * stack.rank))
    slices_for_sorting = ceil_div(grid.total, len(grid.lanes) * RATINGS_PER_TASK)
    slices_for_memory = ceil_div(
        states * _estimate_item_bytes(stack), ITEM_BYTES_PER_TASK
    )
    return max(
        slices_for_memory, min(slices_for_sorting, grid.total * ROW_BYTES // user_bytes)
    )


def _sum_squared_errors(
    states: int, variants: int, rank: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shape = (-1, variants, rank)
    item_ids, items, remaining_batches = _read_items(
        limit_bundles_per_batch(batches), states, variants * rank
    )
    buffered_users, num_matched, error_sums = (
        [[]] * states,
        0,
        np.zeros((states, variants)),
    )
    for batch in remaining_batches:
        rating_rows = batch.select(RATING_COLUMNS).drop_null()
        new_users = _split_by_state(batch.filter(batch["rating"].is_null()), states)
        # All states have the same ids, so the same row indices apply to each.
        active_users = [
            pa.concat_batches([*old, new])
            for old, new in zip(buffered_users, new_users)
        ]
        user_ids = active_users[0]["user_id"].to_numpy()
        user_idx, has_user = search_sorted_ids(
            user_ids, rating_rows["user_id"].to_numpy()
        )
        item_idx, has_item = search_sorted_ids(
            item_ids, rating_rows["item_id"].to_numpy()
        )
        is_matched = has_user & has_item
        user_idx = user_idx[is_matched]
        item_idx = item_idx[is_matched]
        ratings = rating_rows["rating"].to_numpy()[is_matched]
        num_matched += len(ratings)
        with np.errstate(over="ignore", invalid="ignore"):
            for state_sums, user_rows, item_vectors in zip(
                error_sums, active_users, items
            ):
                w = to_matrix(user_rows["features"], variants * rank).take(
                    user_idx, axis=0
                )
                h = item_vectors.take(item_idx, axis=0)
                predictions = np.einsum(
                    "rvk,rvk->vr", w.reshape(shape), h.reshape(shape)
                )
                state_sums += np.square(ratings - predictions).sum(axis=1)
        num_finished = np.searchsorted(user_ids, batch["user_id"][-1].as_py())
        buffered_users = [[user_rows[num_finished:]] for user_rows in active_users]
    if num_matched:
        members = np.arange(error_sums.size)
        counts = np.full(error_sums.size, num_matched)
        yield pa.record_batch(
            {"member": members, "n": counts, "squares": error_sums.ravel()}
        )


def _split_by_state(rows: pa.RecordBatch, states: int) -> Iterator[pa.RecordBatch]:
    """Return one batch of vector rows per state, in state order."""
    stream = rows.drop_columns("state")
    return (
        arrived_vectors(stream.filter(pc.equal(rows["state"], state)))
        for state in range(states)
    )


def _read_items(
    batches: Iterator[pa.RecordBatch], states: int, width: int
) -> tuple[np.ndarray, list[np.ndarray], Iterator[pa.RecordBatch]]:
    """Read the leading items; return sorted ids, vectors per state and the remaining batches.

    Only the raw ids and values of each batch are retained, which keeps memory overhead low.
    """
    ids, values = ([bytearray() for _ in range(states)] for _ in range(2))
    remaining_batches = iter(())
    for batch in batches:
        num_item_rows = batch["user_id"].null_count
        for state, rows in enumerate(_split_by_state(batch[:num_item_rows], states)):
            ids[state] += rows["item_id"].to_numpy().tobytes()
            values[state] += to_matrix(rows["features"], width).tobytes()
        if num_item_rows < len(batch):
            remaining_batches = chain([batch[num_item_rows:]], batches)
            break
    for state in range(states):
        ids[state] = np.frombuffer(ids[state], np.int64)
        values[state] = np.frombuffer(values[state]).reshape(-1, width)
        # Bundles from different lanes have overlapping id ranges, so the ids may be out of order.
        if (ids[state][1:] < ids[state][:-1]).any():
            order = np.argsort(ids[state])
            ids[state], values[state] = ids[state][order], values[state][order]
    return ids[0], values, remaining_batches
