"""Compare document sketches in bounded-size tiles, without materializing a table of pairs.

Each row of ``seats`` is a tile member: it assigns a ``node`` to a ``tile`` and a ``side``.
Left-side members are compared with right-side members, and members marked ``BOTH`` are compared
with each other. Each row also carries the node's current connected ``component`` and the LSH
``band`` whose bucket produced the tile.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stratafit.llm.minhash import MinHash
from stratafit.llm.ragged import (
    concat_ranges,
    lengths_to_offsets,
    iter_row_slices,
    run_offsets,
)
from stratafit.plans.sizing import parallelism

TILE_MEMBER_COLUMNS = ["tile", "side", "band", "node", "component"]
LEFT, BOTH, RIGHT = 0, 1, 2

PAIR_BATCH_SIZE = 1 << 15
SHINGLE_BATCH_SIZE = 1 << 19


def screen(seats: DataFrame, sketches: DataFrame, method: MinHash) -> DataFrame:
    """Keep the tile members whose signatures indicate a possible new edge within their tile."""

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in _rebatch_by_tile(batches):
            is_candidate = np.zeros(len(tiles), dtype=bool)
            for left_rows, right_rows in _iter_candidate_pairs(tiles, method):
                is_candidate[left_rows] = is_candidate[right_rows] = True
            yield tiles.select(TILE_MEMBER_COLUMNS).filter(is_candidate)

    return _join_sketches(seats, sketches.drop("text")).mapInArrow(
        filter_candidates, seats.select(TILE_MEMBER_COLUMNS).schema
    )


def verify_candidate_pairs(
    seats: DataFrame, sketches: DataFrame, method: MinHash
) -> DataFrame:
    """Return edges ``(a, b)`` verified on exact shingle sets, only enough for a spanning forest."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in _rebatch_by_tile(batches):
            edges = np.array(
                list(_find_spanning_edges(tiles, method)), np.int64
            ).reshape(-1, 2)
            nodes = tiles["node"]
            yield pa.record_batch(
                {"a": nodes.take(edges[:, 0]), "b": nodes.take(edges[:, 1])}
            )

    return _join_sketches(seats, sketches).mapInArrow(find_edges, "a bigint, b bigint")


def _join_sketches(seats: DataFrame, sketches: DataFrame) -> DataFrame:
    joined_df = seats.select(TILE_MEMBER_COLUMNS).join(sketches, "node")
    num_partitions = parallelism(seats.sparkSession)
    return joined_df.repartition(num_partitions, "tile").sortWithinPartitions(
        "tile", "side"
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted tile members into moderately sized batches without splitting a tile."""
    last_tile = None
    for batch in filter(len, batches):
        batch = batch if last_tile is None else pa.concat_batches([last_tile, batch])
        tile_starts = run_offsets(batch["tile"].to_numpy())[:-1]
        shingle_offsets = lengths_to_offsets(batch["n_shingles"].to_numpy())[
            tile_starts
        ]
        for tile_slice in iter_row_slices(shingle_offsets, SHINGLE_BATCH_SIZE):
            yield batch[tile_starts[tile_slice.start] : tile_starts[tile_slice.stop]]
        last_tile = batch[tile_starts[-1] :]
    if last_tile is not None:
        yield last_tile


def _iter_tile_pairs(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs to compare, in bounded batches ordered by the first index."""
    side = tiles["side"].to_numpy()
    tile_offsets = run_offsets(tiles["tile"].to_numpy())
    rows = np.arange(len(side))
    tile_sizes = np.diff(tile_offsets)
    left_ends = tile_offsets[:-1] + np.add.reduceat(side == LEFT, tile_offsets[:-1])
    partner_starts = np.maximum(rows + 1, np.repeat(left_ends, tile_sizes))
    pair_counts = np.where(
        side == RIGHT, 0, np.repeat(tile_offsets[1:], tile_sizes) - partner_starts
    )
    for chunk in iter_row_slices(lengths_to_offsets(pair_counts), PAIR_BATCH_SIZE):
        yield np.repeat(rows[chunk], pair_counts[chunk]), concat_ranges(
            partner_starts[chunk], pair_counts[chunk]
        )


def _iter_candidate_pairs(
    tiles: pa.RecordBatch, method: MinHash
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs from different components that pass the set size and signature filters.

    A pair that collides in several bands is only emitted for the first one.
    """
    size, component, band = (
        tiles[name].to_numpy() for name in ("n_shingles", "component", "band")
    )
    bands, signature = (
        tiles[name].flatten().to_numpy().reshape(len(tiles), -1)
        for name in ("bands", "signature")
    )
    predicates = (
        lambda a, b: component[a] != component[b],
        lambda a, b: method.is_linked(size[a], size[b])
        & method.is_linked(size[b], size[a]),
        lambda a, b: method.estimate(signature[a], signature[b])
        >= method.least_estimate,
        lambda a, b: (bands[a] == bands[b]).argmax(axis=1) >= band[a],
    )
    for left_rows, right_rows in _iter_tile_pairs(tiles):
        for predicate in predicates:
            mask = predicate(left_rows, right_rows)
            left_rows = left_rows[mask]
            right_rows = right_rows[mask]
        yield left_rows, right_rows


def _find_spanning_edges(
    tiles: pa.RecordBatch, method: MinHash
) -> Iterator[tuple[int, int]]:
    """Verify candidates on exact shingle sets, using union-find to skip already connected pairs."""
    shingle_sets = method.exact_sets(tiles["text"])
    component = tiles["component"].to_pylist()
    in_left_set = np.zeros(sum(map(len, shingle_sets)) + 1, dtype=bool)
    parent = {node: node for node in component}

    def find_root(row: int) -> int:
        node = component[row]
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for left_rows, right_rows in _iter_candidate_pairs(tiles, method):
        for start, end in pairwise(run_offsets(left_rows).tolist()):
            left = left_rows[start]
            in_left_set[shingle_sets[left]] = True
            for right in right_rows[start:end].tolist():
                if find_root(left) != find_root(right):
                    overlap = np.count_nonzero(in_left_set[shingle_sets[right]])
                    if method.is_linked(
                        overlap,
                        len(shingle_sets[left]) + len(shingle_sets[right]) - overlap,
                    ):
                        parent[find_root(right)] = find_root(left)
                        yield left, right
            in_left_set[shingle_sets[left]] = False
