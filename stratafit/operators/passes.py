"""Item-to-user-to-item passes that avoid reshuffling the ratings.

Ratings are shuffled once into one lane (bucket) per task and stored as compressed chunks that never
split a user. A pass sends each item's vector to the lanes in which it is rated. Each task computes
its users' vectors and immediately accumulates their contributions to the items they rated, emitting
one row of partial sums per lane and item. If an item has so few ratings in a lane that they are
smaller than its partial sums, the ratings are emitted instead, each with its user's vector.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stratafit.functions.arrays import to_lists, to_matrix
from stratafit.operators.ratings import CELL_KEY, RATING_COLUMNS
from stratafit.plans.buckets import Batches, Lanes
from stratafit.plans.lineage import materialize
from stratafit.plans.sizing import ceil_div, cores
from stratafit.plans.summaries import aggregate, union_all
from stratafit.session import BATCH_BYTES, SMALL_BATCH_BYTES, override_conf
from stratafit.storage.filesystem import temporary_folder
from stratafit.storage.versions import NO_DICTIONARY_OPTIONS

# Per-task memory limits for item vectors, partial sums and compressed ratings.
ITEM_BYTES_PER_TASK = 384 << 20
SUM_BYTES_PER_TASK = 128 << 20
RATINGS_PER_LANE = 32_000_000
RATINGS_PER_PIECE = 4096

# Approximate overhead of a shuffled row, measured in numeric values.
ROW_OVERHEAD = 2

# Approximate per-user rating limit for one chunk, and such a user's expected count in the sample.
MAX_USER_RATINGS, SAMPLED_RATINGS = 2_000_000, 200

USER_CHUNK_SCHEMA = "lane int, run int, ratings binary"
CHUNK_WRITE_OPTIONS = NO_DICTIONARY_OPTIONS | {
    "parquet.block.size": 8 << 20,
    "compression": "none",
}


class UpdateRule(NamedTuple):
    """Rule for computing a user or item vector of length ``rank`` from its ratings.

    ``terms`` maps ratings and the opposite side's vectors to rows of ``width`` values. These are
    summed per id, and ``finish`` converts the sums to vectors.
    """

    rank: int
    width: int
    terms: Callable[[np.ndarray, np.ndarray], np.ndarray]
    finish: Callable[[np.ndarray], np.ndarray]

    @property
    def most_unsummed(self) -> int:
        """Maximum number of (rating, vector) rows that are cheaper to shuffle than their sums."""
        return self.width // (1 + self.rank + ROW_OVERHEAD)


@dataclass(frozen=True)
class UserChunks:
    """Ratings bucketed by user and stored as compressed chunks.

    ``runs`` holds the chunks, ``wanted`` holds the rating counts as ``(lane, item_id, n)``, and
    ``n_items`` is the approximate number of distinct items.
    """

    runs: DataFrame
    wanted: DataFrame
    n_items: int
    lanes: Lanes

    def user_vectors(self, items: DataFrame, step: UpdateRule) -> DataFrame:
        """Compute ``(id, n, features)`` per user from ``(id, features)`` of all rated items."""
        schema = "id bigint, n bigint, features array<double>"
        return _computed(
            self._meet(items, partial(_compute_user_vectors, step), schema)
        )

    def item_sums(self, items: DataFrame, step: UpdateRule) -> DataFrame:
        """Sum each item's terms into ``(id, sums)``, using the :meth:`user_vectors`."""
        slices = self._slices(step)
        kernels = (
            partial(_compute_partial_item_sums, step, slice_idx, slices)
            for slice_idx in range(slices)
        )
        partial_sums = union_all(
            self._meet(items, k, "id bigint, sums array<double>") for k in kernels
        )
        if step.most_unsummed:
            partitions_per_lane = max(
                1, ceil_div(8 * step.width * self.n_items, SUM_BYTES_PER_TASK)
            )
            sorted_df = partial_sums.repartition(
                len(self.lanes) * partitions_per_lane, "id"
            ).sortWithinPartitions("id")
            return _computed(
                sorted_df.mapInArrow(
                    partial(_merge_partial_sums, step), partial_sums.schema
                )
            )
        sum_exprs = ", ".join(f"sum(sums[{i}])" for i in range(step.width))
        return _computed(
            aggregate(
                partial_sums.repartition("id"), ["id"], f"array({sum_exprs}) AS sums"
            )
        )

    def _slices(self, step: UpdateRule) -> int:
        """Return the number of tasks per lane needed to fit the partial sums in memory.

        Each of these tasks recomputes the vectors of all users in the lane.
        """
        if 8 * step.width * self.n_items <= SUM_BYTES_PER_TASK:
            return 1
        summed_per_lane = (
            self.wanted.filter(f"n > {step.most_unsummed}").groupBy("lane").count()
        )
        max_summed = summed_per_lane.selectExpr("coalesce(max(count), 1)").first()[0]
        return ceil_div(8 * step.width * max_summed, SUM_BYTES_PER_TASK)

    def _meet(
        self, items: DataFrame, func: Callable[[Batches], Batches], schema: str
    ) -> DataFrame:
        vectors = items.selectExpr("id AS item_id", "features").hint("merge")
        lane_vectors = self.wanted.join(vectors, "item_id").selectExpr(
            "lane", "-1 AS run", "binary(NULL) AS ratings", "item_id", "n", "features"
        )
        chunks = self.runs.selectExpr(
            "*", "0L AS item_id", "0L AS n", "array(0D) AS features"
        )
        return self.lanes.meet(chunks, lane_vectors, ["run", "item_id"], func, schema)


@contextmanager
def stage_user_chunks(ratings: DataFrame, rank: int) -> Iterator[UserChunks | None]:
    """Stage valid ratings in temporary storage, sized for vectors of length up to ``rank``.

    Yields None if any user has too many ratings for one task. Such skew requires salted joins.
    """
    spark = ratings.sparkSession
    fraction = min(1.0, SAMPLED_RATINGS / MAX_USER_RATINGS)
    sampled_counts = ratings.sample(fraction, seed=0).groupBy("user_id").count()
    if not sampled_counts.filter(f"count > {fraction * MAX_USER_RATINGS}").isEmpty():
        yield None
        return
    n_ratings, n_items = ratings.selectExpr(
        "count(*)", "approx_count_distinct(item_id, 0.02)"
    ).first()
    max_items = ITEM_BYTES_PER_TASK // (8 * rank)
    ratings_per_lane = (
        RATINGS_PER_LANE if n_items <= max_items else min(RATINGS_PER_LANE, max_items)
    )
    lanes = Lanes.of(spark, max(cores(spark), ceil_div(n_ratings, ratings_per_lane)))
    keyed_df = ratings.selectExpr(
        f"{lanes.holding(f'pmod(xxhash64(user_id), {len(lanes)})')} AS lane",
        *(f"bigint({name}) AS {name}" for name in CELL_KEY),
        "double(rating) AS rating",
    )
    with (
        temporary_folder(spark, "runs") as folder,
        lanes.keep(
            lanes.each(keyed_df, RATING_COLUMNS, _serialize_chunks, USER_CHUNK_SCHEMA),
            f"{folder}/all",
            CHUNK_WRITE_OPTIONS,
        ) as chunks,
    ):
        chunk_counts = chunks.mapInArrow(
            _count_item_ratings, "lane int, item_id bigint, n bigint"
        )
        item_counts = aggregate(chunk_counts, ["lane", "item_id"], "sum(n) AS n")
        yield UserChunks(chunks, _computed(item_counts), n_items, lanes)


def _computed(rows: DataFrame) -> DataFrame:
    """Run :func:`materialize` with a byte limit on Arrow batches, since chunk rows are large."""
    with override_conf(rows.sparkSession, BATCH_BYTES, SMALL_BATCH_BYTES):
        return materialize(rows)


def _align_batches_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by ``key`` so that no key spans two batches."""
    pending = []
    for batch in batches:
        ids = batch[key].to_numpy()
        if split_idx := np.searchsorted(ids, ids[-1]):
            yield pa.concat_batches([*pending, batch[:split_idx]])
            pending = []
        pending.append(batch[split_idx:])
    if pending:
        yield pa.concat_batches(pending)


def _serialize_chunks(batches: Batches) -> Batches:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for chunk_idx, chunk in enumerate(_align_batches_by_key(batches, "user_id")):
        ratings = chunk.select(RATING_COLUMNS)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, ratings.schema, options=options) as stream:
            stream.write_batch(ratings)
        columns = {
            "run": np.int32([chunk_idx]),
            "ratings": [sink.getvalue().to_pybytes()],
        }
        yield pa.record_batch({"lane": chunk["lane"][:1]} | columns)


def _deserialize_chunk(payload: pa.BinaryScalar) -> list[np.ndarray]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    chunk = pa.ipc.open_stream(payload.as_buffer(), options=options).read_next_batch()
    return [column.to_numpy() for column in chunk.columns]


def _count_item_ratings(batches: Batches) -> Batches:
    for batch in batches:
        for lane, payload in zip(batch["lane"], batch["ratings"]):
            item_ids, counts = (
                pa.array(_deserialize_chunk(payload)[1]).value_counts().flatten()
            )
            yield pa.record_batch(
                {
                    "lane": pa.repeat(lane, len(item_ids)),
                    "item_id": item_ids,
                    "n": counts,
                }
            )


class _FittedChunk(NamedTuple):
    """A chunk's user ids and fitted vectors, plus each rating with its user and item indices."""

    users: np.ndarray
    vectors: np.ndarray
    ratings: np.ndarray
    user_at: np.ndarray
    item_at: np.ndarray


def _fit_chunks(
    step: UpdateRule, batches: Batches
) -> tuple[np.ndarray, np.ndarray, Iterator[_FittedChunk]]:
    """Read the item rows at the start of a lane, then lazily fit the chunks that follow.

    Returns the sorted item ids, their rating counts and an iterator of fitted chunks.
    """
    id_buffer, count_buffer, vector_buffer, chunk_batches = (
        bytearray(),
        bytearray(),
        bytearray(),
        iter(()),
    )
    for batch in batches:
        n_item_rows = batch["ratings"].null_count
        id_buffer += batch["item_id"][:n_item_rows].to_numpy().tobytes()
        count_buffer += batch["n"][:n_item_rows].to_numpy().tobytes()
        vector_buffer += to_matrix(batch["features"][:n_item_rows], step.rank).tobytes()
        if n_item_rows < len(batch):
            chunk_batches = chain([batch[n_item_rows:]], batches)
            break
    item_ids = np.frombuffer(id_buffer, np.int64)
    item_vectors = np.frombuffer(vector_buffer).reshape(-1, step.rank)

    def fit_chunk(payload: pa.BinaryScalar) -> _FittedChunk:
        rating_user_ids, rating_item_ids, ratings = _deserialize_chunk(payload)
        user_ids, user_idx = np.unique(rating_user_ids, return_inverse=True)
        unique_item_ids, inverse_idx = np.unique(rating_item_ids, return_inverse=True)
        item_idx = np.searchsorted(item_ids, unique_item_ids)[inverse_idx]
        sums = np.zeros((len(user_ids), step.width))
        _accumulate_terms(step, sums, user_idx, ratings, item_vectors, item_idx)
        return _FittedChunk(user_ids, step.finish(sums), ratings, user_idx, item_idx)

    chunks = (
        fit_chunk(payload) for batch in chunk_batches for payload in batch["ratings"]
    )
    return item_ids, np.frombuffer(count_buffer, np.int64), chunks


def _accumulate_terms(
    step: UpdateRule,
    sums: np.ndarray,
    sum_idx: np.ndarray,
    ratings: np.ndarray,
    vectors: np.ndarray,
    vector_idx: np.ndarray,
) -> None:
    """Add each rating's terms to its row of ``sums``. NumPy is much faster with flat indices."""
    with np.errstate(over="ignore", invalid="ignore"):
        for start in range(0, len(ratings), RATINGS_PER_PIECE):
            block = slice(start, start + RATINGS_PER_PIECE)
            terms = step.terms(ratings[block], vectors.take(vector_idx[block], axis=0))
            flat_idx = sum_idx[block, None] * step.width + np.arange(step.width)
            np.add.at(sums.reshape(-1), flat_idx.ravel(), terms.ravel())


def _compute_user_vectors(step: UpdateRule, batches: Batches) -> Batches:
    for chunk in _fit_chunks(step, batches)[-1]:
        counts = np.bincount(chunk.user_at)
        yield pa.record_batch(
            {"id": chunk.users, "n": counts, "features": to_lists(chunk.vectors)}
        )


def _compute_partial_item_sums(
    step: UpdateRule, number: int, slices: int, batches: Batches
) -> Batches:
    """Yield partial sums for the ``[number::slices]`` slice of a lane's pre-aggregated items.

    Slice 0 also yields the raw ratings of items with too few ratings to pre-aggregate, each
    followed by its user's vector.
    """
    item_ids, counts, chunks = _fit_chunks(step, batches)
    is_summed = counts > step.most_unsummed
    slice_item_idx = np.flatnonzero(is_summed)[number::slices]
    slice_ids = item_ids[slice_item_idx]
    item_to_sum_idx = np.full(len(item_ids), -1)
    item_to_sum_idx[slice_item_idx] = np.arange(len(slice_item_idx))
    sums = np.zeros((len(slice_ids), step.width))
    for chunk in chunks:
        sum_idx = item_to_sum_idx[chunk.item_at]
        rating_idx = np.flatnonzero(sum_idx >= 0)
        _accumulate_terms(
            step,
            sums,
            sum_idx[rating_idx],
            chunk.ratings[rating_idx],
            chunk.vectors,
            chunk.user_at[rating_idx],
        )
        if not number and len(raw_idx := np.flatnonzero(~is_summed[chunk.item_at])):
            raw_rows = np.column_stack(
                [chunk.ratings[raw_idx], chunk.vectors[chunk.user_at[raw_idx]]]
            )
            yield pa.record_batch(
                {"id": item_ids[chunk.item_at[raw_idx]], "sums": to_lists(raw_rows)}
            )
    for start in range(0, len(slice_ids), RATINGS_PER_PIECE):
        block = slice(start, start + RATINGS_PER_PIECE)
        yield pa.record_batch({"id": slice_ids[block], "sums": to_lists(sums[block])})


def _merge_partial_sums(step: UpdateRule, batches: Batches) -> Batches:
    """Merge the partial sums and raw ratings from :func:`_compute_partial_item_sums` per id.

    The input must be sorted by id.
    """
    for batch in _align_batches_by_key(batches, "id"):
        rows, (ids, sum_idx) = batch["sums"], np.unique(
            batch["id"].to_numpy(), return_inverse=True
        )
        is_summed = pc.list_value_length(rows).to_numpy() == step.width
        sums = np.zeros((len(ids), step.width))
        with np.errstate(over="ignore", invalid="ignore"):
            np.add.at(
                sums, sum_idx[is_summed], to_matrix(rows.filter(is_summed), step.width)
            )
        raw_rows = to_matrix(rows.filter(~is_summed), 1 + step.rank)
        _accumulate_terms(
            step,
            sums,
            sum_idx[~is_summed],
            raw_rows[:, 0],
            raw_rows[:, 1:],
            np.arange(len(raw_rows)),
        )
        yield pa.record_batch({"id": ids, "sums": to_lists(sums)})
