"""Error evaluation for bucketed states, without shuffling or sorting vectors or ratings.

If every block has its own lane, its vectors are in a single bucket of each bucketed state. A *tile*
is one user block and a few item blocks. Its task loads their vectors from those buckets into
memory, then streams the corresponding ratings in storage order.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stratafit.functions.arrays import search_sorted_ids, to_matrix
from stratafit.functions.grid import block_expr
from stratafit.model import SIDES, Model
from stratafit.plans.sizing import ceil_div
from stratafit.plans.summaries import aggregate, union_all
from stratafit.training.grid import RatingGrid
from stratafit.training.parking import BucketedModel
from stratafit.training.stream import (
    IS_ITEM,
    IS_USER,
    arrived_vectors,
    limit_bundles_per_batch,
    ratings_to_stream,
    max_vectors_per_bundle,
)

ERROR_SUMS_SCHEMA = "member bigint, n bigint, squares double"

# Each tile scans the grid and every state. This caps the query plan size and read amplification.
MAX_SCANS = 400

# Blocks are split by a multiplicative hash of their ids, which is identical in Spark and NumPy.
PRIME, MULTIPLIER = 2**31 - 1, 1_327_217_885


class Tile(NamedTuple):
    """One of the ``parts`` hash partitions of a user block, paired with a range of item blocks."""

    user_block: int
    part: int
    parts: int
    item_blocks: range


@dataclass(frozen=True)
class Tiling:
    """Disjoint tiles that cover a grid; ``lanes`` maps ``(state, side, block)`` to its lane."""

    grid: RatingGrid
    states: Sequence[BucketedModel]
    lanes: Mapping[tuple[int, str, int], int]
    tiles: Sequence[Tile]

    def squared_errors(self, rank: int) -> DataFrame:
        """Return partial sums ``(member, n, squares)`` for each variant of each state."""
        kernel = partial(
            _sum_squared_errors, len(self.states), self.states[0].rank // rank, rank
        )
        tile_sums = (
            self._stream(tile).mapInArrow(partial(kernel, tile), ERROR_SUMS_SCHEMA)
            for tile in self.tiles
        )
        # Without this empty DataFrame, Spark would run the union of single partitions as one task.
        empty_df = self.grid.table.sparkSession.range(0)
        return union_all(
            [
                empty_df.selectExpr("id AS member", "id AS n", "0D AS squares"),
                *tile_sums,
            ]
        )

    def _stream(self, tile: Tile) -> DataFrame:
        """Return one partition with the tile's vectors from all states, followed by its ratings."""

        def lane_predicate(state_idx: int, side: str, blocks: Sequence[int]) -> str:
            lanes = (self.lanes.get((state_idx, side, block)) for block in blocks)
            return f"lane IN ({', '.join(str(lane) for lane in lanes if lane is not None)})"

        vectors = union_all(
            state.vectors.filter(
                f"({IS_USER} AND {lane_predicate(state_idx, 'user', [tile.user_block])})"
                f" OR ({IS_ITEM} AND {lane_predicate(state_idx, 'item', tile.item_blocks)})"
            ).selectExpr("*", f"{state_idx} AS state")
            for state_idx, state in enumerate(self.states)
        )
        tile_ratings = self.grid.visited_in(
            tile.user_block - block for block in tile.item_blocks
        )
        tile_ratings = tile_ratings.filter(
            f"lane = {self.grid.lanes.keys[tile.user_block]}"
        )
        if tile.parts > 1:
            hash_expr = f"pmod(user_id, {PRIME}) * {MULTIPLIER} % {PRIME}"
            tile_ratings = tile_ratings.filter(
                f"{hash_expr} * {tile.parts} DIV {PRIME} = {tile.part}"
            )
        ratings = ratings_to_stream(tile_ratings).selectExpr("*", "int(NULL) AS state")
        return vectors.coalesce(1).union(ratings.coalesce(1)).coalesce(1)


def plan_tiling(
    grid: RatingGrid,
    states: Sequence[Model | BucketedModel | DataFrame],
    bytes_per_task: int,
    ratings_per_task: int,
) -> Tiling | None:
    """Plan tiles that each hold at most about ``bytes_per_task`` of vectors.

    Tiles are also limited to about ``ratings_per_task`` ratings where the block size allows.

    Return None unless the grid and all states are stored with one bucket per block. Also return
    None if shuffling the items is cheaper, which is the case when a lane has fewer ratings than
    there are items, or when there would be too many tiles.
    """
    num_blocks = grid.num_blocks
    max_tiles = MAX_SCANS // (len(states) + 1)
    is_stored = grid.is_stored and all(
        isinstance(state, BucketedModel) for state in states
    )
    if not is_stored or not num_blocks == len(grid.lanes) <= max_tiles:
        return None
    if grid.total < num_blocks * states[0].sizes["item"]:
        return None
    lanes, block_bytes = _get_block_stats(states, num_blocks)
    max_item_bytes = max(block_bytes["item", block] for block in range(num_blocks))
    if not 0 < max_item_bytes < bytes_per_task:
        return None
    tiles = []
    min_groups = min(num_blocks, ceil_div(grid.total, num_blocks * ratings_per_task))
    for block in (block for block in range(num_blocks) if block_bytes["user", block]):
        num_parts = ceil_div(
            block_bytes["user", block], bytes_per_task - max_item_bytes
        )
        available_bytes = bytes_per_task - ceil_div(
            block_bytes["user", block], num_parts
        )
        num_groups = max(
            min_groups, ceil_div(num_blocks, available_bytes // max_item_bytes)
        )
        if len(tiles) + num_parts * num_groups > max_tiles:
            return None
        groups = (range(start, num_blocks, num_groups) for start in range(num_groups))
        groups = [
            group
            for group in groups
            if any(block_bytes["item", item_block] for item_block in group)
        ]
        tiles += [
            Tile(block, part, num_parts, group)
            for part, group in product(range(num_parts), groups)
        ]
    return Tiling(grid, states, lanes, tiles)


def _get_block_stats(
    states: Sequence[BucketedModel], num_blocks: int
) -> tuple[dict[tuple[int, str, int], int], Counter]:
    """Return each block's lane per state, and an upper bound on its bytes across all states.

    This reads no vector data, and collects one row per state, side and block to the driver.
    """
    width = states[0].rank
    metadata_df = union_all(
        state.vectors.selectExpr(
            f"{state_idx} AS state",
            f"IF({IS_USER}, 'user', 'item') AS side",
            f"{block_expr('coalesce(user_id, item_id)', num_blocks)} AS block",
            "lane",
            f"IF(n IS NULL, {max_vectors_per_bundle(width)}, 1) AS vectors",
        )
        for state_idx, state in enumerate(states)
    )
    lanes, block_bytes = {}, Counter()
    counts_df = aggregate(
        metadata_df, ["state", "side", "block", "lane"], "sum(vectors)"
    )
    for state, side, block, lane, num_vectors in counts_df.collect():
        lanes[state, side, block] = lane
        block_bytes[side, block] += 8 * (width + 1) * num_vectors
    return lanes, block_bytes


class _SideVectors:
    """A tile's user or item vectors. Only the raw ids and values of each batch are retained."""

    def __init__(
        self, side: str, states: int, width: int, part: int = 0, num_parts: int = 1
    ):
        self.key = f"{side}_id"
        self.width = width
        self.part = part
        self.parts = num_parts
        self.arrived, self.values = (
            [bytearray() for _ in range(states)] for _ in range(2)
        )

    def add(self, state: int, rows: pa.RecordBatch) -> None:
        ids = rows[self.key].drop_null().to_numpy()
        in_partition = (
            ids % PRIME * MULTIPLIER % PRIME * self.parts // PRIME == self.part
        )
        indices = np.flatnonzero(rows[self.key].is_valid())[in_partition]
        self.arrived[state] += ids[in_partition].tobytes()
        self.values[state] += (
            to_matrix(rows["features"], self.width).take(indices, 0).tobytes()
        )

    def index(self) -> None:
        """Build a sort index per state, as states share ids but may order blocks differently."""
        ids_by_state = [np.frombuffer(ids, np.int64) for ids in self.arrived]
        self.orders = [np.argsort(ids, kind="stable") for ids in ids_by_state]
        self.ids, self.arrived = ids_by_state[0][self.orders[0]], None

    def places(self, ratings: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return search_sorted_ids(self.ids, ratings[self.key].to_numpy())

    def take(self, state: int, indices: np.ndarray) -> np.ndarray:
        vectors = np.frombuffer(self.values[state]).reshape(-1, self.width)
        return vectors.take(self.orders[state][indices], axis=0)


def _sum_squared_errors(
    states: int, variants: int, rank: int, tile: Tile, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    users = _SideVectors("user", states, variants * rank, tile.part, tile.parts)
    items = _SideVectors("item", states, variants * rank)
    shape = (-1, variants, rank)
    num_matched = 0
    error_sums = np.zeros((states, variants))
    for batch in _read_vectors(batches, users, items):
        if batch["rating"].null_count:
            raise RuntimeError("the vectors of a tile must come ahead of its ratings")
        (user_idx, has_user), (item_idx, has_item) = users.places(batch), items.places(
            batch
        )
        is_matched = has_user & has_item
        user_idx = user_idx[is_matched]
        item_idx = item_idx[is_matched]
        ratings = batch["rating"].to_numpy()[is_matched]
        num_matched += len(ratings)
        with np.errstate(over="ignore", invalid="ignore"):
            for state, state_sums in enumerate(error_sums):
                w, h = users.take(state, user_idx), items.take(state, item_idx)
                predictions = np.einsum(
                    "rvk,rvk->vr", w.reshape(shape), h.reshape(shape)
                )
                state_sums += np.square(ratings - predictions).sum(axis=1)
    if num_matched:
        members = np.arange(error_sums.size)
        counts = np.full(error_sums.size, num_matched)
        yield pa.record_batch(
            {"member": members, "n": counts, "squares": error_sums.ravel()}
        )


def _read_vectors(
    batches: Iterator[pa.RecordBatch], *sides: _SideVectors
) -> Iterator[pa.RecordBatch]:
    """Load a tile's leading vectors into ``sides`` and return the remaining batches."""
    remaining_batches = iter(())
    for batch in batches:
        num_vector_rows = batch["rating"].null_count
        for chunk in limit_bundles_per_batch([batch[:num_vector_rows]]):
            states = chunk["state"].to_numpy()
            stream = chunk.drop_columns("state")
            for state in np.unique(states):
                rows = arrived_vectors(stream.filter(states == state))
                for side in sides:
                    side.add(state, rows)
        if num_vector_rows < len(batch):
            remaining_batches = chain([batch[num_vector_rows:]], batches)
            break
    for side in sides:
        side.index()
    return remaining_batches
