"""A per-task M-tree (Ciaccia, Patella and Zezula, VLDB 1997): bulk loading and best-first search.

A tree is a list of pages, root first. A leaf entry holds a point and its id. An internal entry
holds a routing point, a child page and a radius that covers all points in that subtree.
Every entry stores its distance to the routing point of its own page, so it can be pruned by the
triangle inequality before its distance to the query is computed.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stratafit.llm.ragged import run_offsets
from stratafit.plans.sizing import ceil_div

PAGE_SCHEMA = pa.schema(
    {
        "page": pa.int32(),
        "is_leaf": pa.bool_(),
        "targets": pa.list_(pa.int64()),
        "points": pa.list_(pa.float64()),
        "radii": pa.list_(pa.float64()),
        "parent_distances": pa.list_(pa.float64()),
    }
)

# Bounds are relaxed by this fraction of the vector norms to allow for floating-point error.
DISTANCE_TOLERANCE = 1e-6
# One standalone dot product costs about as much as this many within a matrix multiplication.
SINGLE_PRODUCT_COST = 8


@dataclass(frozen=True)
class MetricSpace:
    """A Euclidean space in which a higher score means a shorter distance.

    ``peak`` is the maximum squared norm of the indexed vectors. For inner product search, each
    vector is augmented with a coordinate that brings it to that norm, and each query with a 0
    (Bachrach et al., 2014). Otherwise the score is the negative squared distance.
    """

    inner_product: bool
    dimensions: int
    peak: float

    def points(self, vectors: np.ndarray, are_queries: bool = False) -> np.ndarray:
        residual = np.maximum(self.peak - squares(vectors), 0)
        return np.column_stack(
            [vectors, np.sqrt(residual) * (self.inner_product and not are_queries)]
        )

    def reach(self, query_sq_norms: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the search radius that covers all points with at least the given scores."""
        sq_distances = (
            query_sq_norms + self.peak - 2 * scores if self.inner_product else -scores
        )
        return np.sqrt(np.maximum(sq_distances, 0)) + DISTANCE_TOLERANCE * np.sqrt(
            query_sq_norms + self.peak
        )


class SearchResults(NamedTuple):
    """Top scores (padded with ``-inf``) and ids per query, and the number of distances computed."""

    scores: np.ndarray
    ids: np.ndarray
    distances_computed: int


def squares(points: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", points, points)


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from every left point to every right point."""
    return np.sqrt(
        np.maximum(squares(left)[:, None] + squares(right) - 2 * left @ right.T, 0)
    )


def bulk_load(
    ids: np.ndarray, points: np.ndarray, pivot: np.ndarray, page_size: int
) -> pa.Table:
    """Build the pages of a balanced tree over the points, with ``pivot`` as the root's parent.

    The root has a single entry, the bounding ball of all points, used to route queries to the tree.
    """
    pages, queue = [], [(np.arange(len(ids)), pivot)]
    for page_id, (rows, parent) in enumerate(queue):
        is_leaf = page_id > 0 and len(rows) <= page_size
        if is_leaf:
            targets = ids[rows]
            entries = points[rows]
            radii = np.zeros(len(rows))
        else:
            subtree_size = page_size
            while subtree_size * page_size < len(rows):
                subtree_size *= page_size
            groups = _partition_points(
                points, rows, ceil_div(len(rows), subtree_size) if page_id else 1
            )
            entries, radii = map(
                np.array, zip(*(_bounding_ball(points[group]) for group in groups))
            )
            targets = len(queue) + np.arange(len(groups))
            queue += zip(groups, entries)
        page = (
            page_id,
            is_leaf,
            targets,
            entries.ravel(),
            radii,
            np.sqrt(squares(entries - parent)),
        )
        pages.append(dict(zip(PAGE_SCHEMA.names, page)))
    return pa.Table.from_pylist(pages, PAGE_SCHEMA)


class MTree:
    """A searchable M-tree, stored as padded arrays with one row per page."""

    def __init__(self, pages: pa.Table, pivot: np.ndarray, space: MetricSpace):
        pages = pages.sort_by("page").combine_chunks().to_batches()[0]
        sizes = pages["targets"].value_lengths().to_numpy()
        self._is_entry = np.arange(sizes.max()) < sizes[:, None]

        def pad_column(name: str, *shape: int) -> np.ndarray:
            values = pages[name].flatten().to_numpy()
            padded = np.zeros((*self._is_entry.shape, *shape), values.dtype)
            padded[self._is_entry] = values.reshape(-1, *shape)
            return padded

        self._pivot, self._space = pivot, space
        self._is_leaf = pages["is_leaf"].to_numpy(zero_copy_only=False)
        self._targets = pad_column("targets")
        self._radii = pad_column("radii")
        self._parent_distances = pad_column("parent_distances")
        self._points = pad_column("points", len(pivot))
        self._squares = squares(self._points)

    def search(
        self,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray,
        excluded_ids: np.ndarray | None = None,
    ) -> SearchResults:
        """Return each query's top ``k`` points that meet its minimum score; ties go to the smaller id.

        Every query has its own priority queue of pages, ordered by a lower bound on the distance to
        their points, and stops when that bound exceeds its search radius. Queries run in lockstep.
        """
        top_k = SearchResults(
            np.full((len(queries), k), -np.inf), np.zeros((len(queries), k), int), 0
        )
        query_sq_norms = squares(queries)
        total_computed = 0
        queue = np.full((len(queries), len(self._is_leaf)), np.inf)
        routing_distances = np.zeros_like(queue)
        queue[:, 0], routing_distances[:, 0] = 0, np.sqrt(
            squares(queries - self._pivot)
        )

        while True:
            thresholds = np.maximum(min_scores, top_k.scores[:, -1])
            search_radii = self._space.reach(query_sq_norms, thresholds)
            min_bounds = queue.min(axis=1)
            rows = np.flatnonzero((min_bounds <= search_radii) & (min_bounds < np.inf))
            if not len(rows):
                return top_k._replace(distances_computed=total_computed)
            pages = queue[rows].argmin(axis=1)
            queue[rows, pages] = np.inf

            lower_bounds = np.abs(
                routing_distances[rows, pages, None] - self._parent_distances[pages]
            )
            is_candidate = self._is_entry[pages] & (
                lower_bounds - self._radii[pages] <= search_radii[rows, None]
            )
            products, num_computed = self._products(queries[rows], pages, is_candidate)
            sq_distances = (
                query_sq_norms[rows, None] + self._squares[pages] - 2 * products
            )
            total_computed += num_computed

            row_idx, entry_idx = np.nonzero(is_candidate & ~self._is_leaf[pages, None])
            children = rows[row_idx], self._targets[pages[row_idx], entry_idx]
            routing_distances[children] = np.sqrt(
                np.maximum(sq_distances[row_idx, entry_idx], 0)
            )
            queue[children] = (
                routing_distances[children] - self._radii[pages[row_idx], entry_idx]
            )

            scores = products if self._space.inner_product else -sq_distances
            ids = self._targets[pages]
            is_candidate &= self._is_leaf[pages, None] & (
                scores >= thresholds[rows, None]
            )
            if excluded_ids is not None:
                is_candidate &= ids != excluded_ids[rows, None]
            row_idx = np.flatnonzero(is_candidate.any(axis=1))
            _update_top_k(
                top_k,
                rows[row_idx],
                np.where(is_candidate[row_idx], scores[row_idx], -np.inf),
                ids[row_idx],
            )

    def _products(
        self, queries: np.ndarray, pages: np.ndarray, is_candidate: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Compute candidate dot products per page: individually if sparse, otherwise as a matmul."""
        products = np.zeros(is_candidate.shape)
        num_computed = 0
        active_rows = np.flatnonzero(is_candidate.any(axis=1))
        active_rows = active_rows[np.argsort(pages[active_rows])]
        for start, end in pairwise(run_offsets(pages[active_rows]).tolist()):
            rows = active_rows[start:end]
            entries = np.flatnonzero(is_candidate[rows].any(axis=0))
            points = self._points[pages[rows[0]]]
            if SINGLE_PRODUCT_COST * np.count_nonzero(is_candidate[rows]) < len(
                rows
            ) * len(entries):
                row_idx, entry_idx = np.nonzero(is_candidate[rows])
                products[rows[row_idx], entry_idx] = np.vecdot(
                    queries[rows[row_idx]], points[entry_idx]
                )
                num_computed += len(row_idx)
            else:
                products[rows[:, None], entries] = queries[rows] @ points[entries].T
                num_computed += len(rows) * len(entries)
        return products, num_computed


def _update_top_k(
    top_k: SearchResults, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray
) -> None:
    scores = np.hstack([top_k.scores[rows], scores])
    ids = np.hstack([top_k.ids[rows], ids])
    order = np.lexsort((ids, -scores))[:, : top_k.ids.shape[1]]
    top_k.scores[rows] = np.take_along_axis(scores, order, axis=1)
    top_k.ids[rows] = np.take_along_axis(ids, order, axis=1)


def _partition_points(
    points: np.ndarray, rows: np.ndarray, num_parts: int
) -> list[np.ndarray]:
    """Form balanced groups of nearby points by recursively bisecting between two distant points."""
    if num_parts == 1:
        return [rows]
    subset = points[rows]
    sq_dist_a = squares(subset - subset[squares(subset - subset[0]).argmax()])
    sq_dist_b = squares(subset - subset[sq_dist_a.argmax()])
    rows = rows[np.argsort(sq_dist_a - sq_dist_b, kind="stable")]
    half = num_parts // 2
    split = len(rows) * half // num_parts
    return _partition_points(points, rows[:split], half) + _partition_points(
        points, rows[split:], num_parts - half
    )


def _bounding_ball(points: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the point closest to the centroid and its covering radius."""
    centre = points[squares(points - points.mean(axis=0)).argmin()]
    return centre, np.sqrt(squares(points - centre).max())
