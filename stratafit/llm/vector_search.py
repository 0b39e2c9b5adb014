"""Exact top-k vector search over a distributed M-tree.

The top page stores one pivot and covering radius per *region*, and is small enough to send to every
task. Each region is split into subtrees of nearby points, as many as its size requires (see
:mod:`stratafit.llm.subtrees`). The subtrees' own pivots and radii are stored in the *roots* table.

A query first searches its *home* subtree, the nearest one in its nearest region. The k-th best
score there determines a search radius, and the query is then routed only to the regions and
subtrees whose bounding ball intersects that radius. Tasks process one subtree and one block of
queries at a time. Pruning is effective on clustered or low-dimensional data. On uniformly
distributed high-dimensional vectors no bound helps, and the cost approaches that of a blocked scan.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratafit.functions.arrays import to_lists, to_matrix, to_ragged_lists
from stratafit.llm.mtree import MTree, MetricSpace, pairwise_distances, squares
from stratafit.llm.ragged import Ragged, concat_ranges
from stratafit.llm.subtrees import (
    ROW_BATCH_SIZE,
    assign_subtrees,
    bulk_load_subtrees,
    meet,
    shares,
)
from stratafit.plans.joins import lookup
from stratafit.plans.lineage import materialize
from stratafit.plans.numbering import top_k_per_group
from stratafit.plans.sizing import ceil_div
from stratafit.plans.summaries import aggregate, create_local_dataframe
from stratafit.validation import require_choice, require_int

SCORE_METRICS = ("inner_product", "negative_squared_distance")
ROUTED_QUERY_COLUMNS = ("query_id", "vector", "floor", "home")
ROUTES_SCHEMA = (
    "query_id bigint, vector array<double>, floor double, home bigint,"
    " trees array<bigint>, distance double"
)
MATCHES_SCHEMA = "query_id bigint, id bigint, score double"
SQUARED_NORM_EXPR = "aggregate(vector, 0D, (sum, x) -> sum + x * x)"

# A region's roots are hashed into buckets (the ``shelf`` column), one per this many full subtrees.
SHELF_TREES = 256

# Maps (roots, query-to-root distances, search radii) to a mask of the subtrees each query searches.
SubtreeSelector = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TopPage:
    """The pivot, covering radius and number of subtrees needed for each region."""

    space: MetricSpace
    pivots: np.ndarray
    radii: np.ndarray
    trees: np.ndarray

    def regions_to_visit(
        self, vectors: pa.Array, min_scores: np.ndarray | None
    ) -> pa.ListArray:
        """Return each query's nearest region or, given ``min_scores``, all that may reach them."""
        regions = []
        for start in range(0, len(vectors), ROW_BATCH_SIZE):
            row_slice = slice(start, start + ROW_BATCH_SIZE)
            queries = _points(vectors[row_slice], self.space, are_queries=True)
            distances = np.where(
                self.trees > 0, pairwise_distances(queries, self.pivots), np.inf
            )
            if min_scores is None:
                selected = (
                    np.arange(len(self.trees)) == distances.argmin(axis=1)[:, None]
                )
            else:
                search_radii = self.space.reach(squares(queries), min_scores[row_slice])
                selected = (distances - self.radii <= search_radii[:, None]) & (
                    self.trees > 0
                )
            regions.append(
                to_ragged_lists(np.nonzero(selected)[1], selected.sum(axis=1))
            )
        return pa.concat_arrays(regions)


@dataclass(frozen=True)
class VectorIndex:
    """The top page, each subtree's bounding ball in ``roots``, and ``pages`` keyed by ``tree``."""

    top: TopPage
    roots: DataFrame
    pages: DataFrame

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own_id: bool = False,
        block_queries: int = 4096,
    ) -> DataFrame:
        """Return the top ``k`` matches of each ``(id, vector)`` as ``(query_id, rank, id, score)``.

        Ranks start at 1 and ties go to the smaller id. An index with fewer than ``k`` rows returns
        all of them. Invalid queries are dropped by the same rules as in :func:`build_index`.
        Queries are deduplicated by id, keeping the smallest vector. With ``skip_own_id``, a query
        does not match rows that have its own id.
        """
        require_int("k", k, low=1)
        require_int("block_queries", block_queries, low=1)
        top = self.top

        def keep_top_k(matches: DataFrame) -> DataFrame:
            return top_k_per_group(matches, ["query_id"], [F.desc("score"), "id"], k)

        @F.arrow_udf("array<bigint>")
        def find_nearest_region(vectors: pa.Array) -> pa.Array:
            return top.regions_to_visit(vectors, None)

        @F.arrow_udf("array<bigint>")
        def find_candidate_regions(vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
            return top.regions_to_visit(vectors, min_scores.to_numpy())

        def select_nearest_tree(
            roots: pa.Table, distances: np.ndarray, search_radii: np.ndarray
        ) -> np.ndarray:
            # A subtree with too few rows has no k-th score to bound the search radius.
            nearest = np.where(roots["size"].to_numpy() > k, distances, np.inf).argmin(
                axis=1
            )
            return np.arange(len(roots)) == nearest[:, None]

        def select_candidate_trees(
            roots: pa.Table, distances: np.ndarray, search_radii: np.ndarray
        ) -> np.ndarray:
            return distances - roots["radius"].to_numpy() <= search_radii[:, None]

        neg_inf = F.lit(-np.inf)
        queries = aggregate(
            _filter_valid_vectors(queries), ["id AS query_id"], "min(vector) AS vector"
        )
        queries = queries.withColumns(
            {"floor": neg_inf, "home": F.lit(None).cast("bigint")}
        )
        home_routes = self._route(
            queries, find_nearest_region("vector"), select_nearest_tree, block_queries
        )
        home_exprs = "first(vector) AS vector", "min_by(trees[0], distance) AS home"
        queries = materialize(
            aggregate(home_routes.filter("size(trees) > 0"), ["query_id"], *home_exprs)
        )
        home_probes = queries.withColumns({"floor": neg_inf, "tree": F.col("home")})
        home_matches = materialize(
            keep_top_k(self._visit(home_probes, k, skip_own_id, block_queries))
        )

        kth_scores = home_matches.filter(f"place = {k}").select("query_id", "score")
        queries = queries.join(kth_scores, "query_id", "left")
        queries = queries.withColumn("floor", F.coalesce("score", neg_inf))
        regions = find_candidate_regions("vector", "floor")
        routes = materialize(
            self._route(queries, regions, select_candidate_trees, block_queries)
        )
        other_probes = routes.selectExpr(
            *ROUTED_QUERY_COLUMNS, "explode(trees) AS tree"
        ).filter("tree != home")
        other_matches = self._visit(other_probes, k, skip_own_id, block_queries)
        matches = keep_top_k(home_matches.drop("place").union(other_matches))
        return matches.selectExpr("query_id", "place AS rank", "id", "score")

    def _route(
        self, queries: DataFrame, regions: Column, selector: SubtreeSelector, block: int
    ) -> DataFrame:
        """Select ``trees`` and their minimum distance per query and bucket of its ``regions``."""
        spark, top = queries.sparkSession, self.top
        queries = materialize(
            queries.select(*ROUTED_QUERY_COLUMNS, regions.alias("regions"))
        )
        probes = queries.selectExpr(*ROUTED_QUERY_COLUMNS, "explode(regions) AS region")
        bucket_counts = [
            (
                region,
                ceil_div(int(top.trees[region]), SHELF_TREES),
                ceil_div(n_queries, block),
            )
            for region, n_queries in probes.groupBy("region").count().collect()
            if top.trees[region]
        ]
        # Safe to broadcast: there is at most one row per region of the top page.
        bucket_counts = F.broadcast(
            create_local_dataframe(
                spark, bucket_counts, "region long, shelves long, blocks long"
            )
        )
        probes = probes.join(bucket_counts, "region").selectExpr(
            *probes.columns,
            "explode(sequence(0, shelves - 1)) AS shelf",
            "pmod(xxhash64(query_id), blocks) AS block",
        )
        roots = self.roots.join(bucket_counts, "region").selectExpr(
            *self.roots.columns,
            "pmod(xxhash64(tree), shelves) AS shelf",
            "explode(sequence(0, blocks - 1)) AS block",
        )

        def route_block(roots: pa.Table, query_block: pa.Table) -> pa.Table:
            query_block = query_block.select(ROUTED_QUERY_COLUMNS)
            points = _points(
                query_block["vector"].combine_chunks(), top.space, are_queries=True
            )
            distances = pairwise_distances(
                points, to_matrix(roots["centre"], points.shape[1])
            )
            search_radii = top.space.reach(
                squares(points), query_block["floor"].to_numpy()
            )
            selected = (
                selector(roots, distances, search_radii)
                if distances.size
                else np.zeros(distances.shape, bool)
            )
            trees = roots["tree"].to_numpy()[np.nonzero(selected)[1]]
            routes = query_block.append_column(
                "trees", to_ragged_lists(trees, selected.sum(axis=1))
            )
            min_distances = distances.min(axis=1, where=selected, initial=np.inf)
            return routes.append_column("distance", pa.array(min_distances))

        return meet(
            roots, probes, ["region", "shelf", "block"], route_block, ROUTES_SCHEMA
        )

    def _visit(
        self, probes: DataFrame, k: int, skip_own_id: bool, block: int
    ) -> DataFrame:
        """Find each query's top matches in its ``tree``, shuffling only the probed subtrees."""
        top = self.top
        block_counts = shares(probes, "tree", block)
        probes = lookup(probes, block_counts).selectExpr(
            *ROUTED_QUERY_COLUMNS, "tree", "pmod(xxhash64(query_id), shares) AS block"
        )
        pages = lookup(self.pages, block_counts).filter("shares IS NOT NULL")
        pages = pages.selectExpr(
            *self.pages.columns, "explode(sequence(0, shares - 1)) AS block"
        )

        def search_tree(pages: pa.Table, query_block: pa.Table) -> pa.Table:
            query_ids = query_block["query_id"].to_numpy()
            scores = np.zeros((0, k))
            ids = np.zeros((0, k), np.int64)
            if len(pages) and len(query_block):
                tree = MTree(pages, top.pivots[pages["region"][0].as_py()], top.space)
                points = _points(
                    query_block["vector"].combine_chunks(), top.space, are_queries=True
                )
                excluded_ids = query_ids if skip_own_id else None
                scores, ids, _ = tree.search(
                    points, k, query_block["floor"].to_numpy(), excluded_ids
                )
            hits = np.nonzero(scores > -np.inf)
            columns = {
                "query_id": query_ids[hits[0]],
                "id": ids[hits],
                "score": scores[hits],
            }
            return pa.table(columns)

        return meet(pages, probes, ["tree", "block"], search_tree, MATCHES_SCHEMA)


def build_index(
    vectors: DataFrame,
    score: str = "inner_product",
    page_size: int = 64,
    tree_size: int = 8192,
    max_regions: int = 2048,
) -> VectorIndex:
    """Index every valid ``(id, vector)`` row, ignoring other columns.

    A row is valid if its id is not null and its vector has a finite norm, which rules out null and
    non-finite components. Shorter vectors are zero-padded. Duplicate rows match separately, and an
    empty index returns no matches. Scores of integer vectors are exact below 2 ** 53.

    A subtree holds at most about ``tree_size`` vectors. The pivots of the top page are a sample of
    at most ``max_regions`` rows. These sizes affect performance only, never the results.
    """
    require_choice("score", score, SCORE_METRICS)
    require_int("page_size", page_size, low=2)
    require_int("tree_size", tree_size, low=2)
    require_int("max_regions", max_regions, low=1)
    vectors = _filter_valid_vectors(vectors)
    n_vectors, dimensions, max_squared_norm = vectors.selectExpr(
        "count(*)", "max(size(vector))", f"max({SQUARED_NORM_EXPR})"
    ).first()
    space = MetricSpace(
        score == "inner_product", dimensions or 0, max_squared_norm or 0.0
    )
    n_regions = min(max_regions, ceil_div(n_vectors, tree_size // 2))
    sample = [row.vector for row in vectors.orderBy(F.xxhash64("id")).take(n_regions)]
    pivots = _points(pa.array(sample or [[]], pa.list_(pa.float64())), space)

    assigned = materialize(_assign_regions(vectors, space, pivots))
    radii = np.zeros(len(pivots))
    sizes = np.zeros(len(pivots), np.int64)
    for region, radius, n in aggregate(
        assigned, ["region"], "max(distance)", "count(*)"
    ).collect():
        radii[region], sizes[region] = radius, n

    with_subtrees = assign_subtrees(assigned, pivots, sizes.tolist(), tree_size)
    pages = materialize(bulk_load_subtrees(with_subtrees, pivots, page_size))
    roots = pages.filter("page = 0").selectExpr(
        "region", "tree", "size", "points AS centre", "radii[0] AS radius"
    )
    top = TopPage(space, pivots, radii, ceil_div(sizes, tree_size))
    return VectorIndex(top, materialize(roots), pages)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("id").cast("bigint"), F.col("vector").cast("array<double>")
    )
    return typed.filter(f"id IS NOT NULL AND 8 * {SQUARED_NORM_EXPR} < double('inf')")


def _points(
    vectors: pa.ListArray, space: MetricSpace, are_queries: bool = False
) -> np.ndarray:
    """Convert vectors to points in ``space``, zero-padding or truncating to its dimensions."""
    rows = Ragged.from_lists(vectors)
    matrix = np.zeros((len(vectors), space.dimensions))
    columns = concat_ranges(0, rows.lengths)
    in_bounds = columns < space.dimensions
    matrix[rows.owners()[in_bounds], columns[in_bounds]] = rows.values[in_bounds]
    return space.points(matrix, are_queries)


def _assign_regions(
    vectors: DataFrame, space: MetricSpace, pivots: np.ndarray
) -> DataFrame:
    """Convert each vector to a point, and add its nearest region and a unique ``serial``."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROW_BATCH_SIZE):
                rows = batch.slice(start, ROW_BATCH_SIZE)
                points = _points(rows["vector"], space)
                distances = pairwise_distances(points, pivots)
                columns = [
                    rows["id"],
                    to_lists(points),
                    distances.argmin(axis=1),
                    distances.min(axis=1),
                ]
                yield pa.record_batch(columns, ["id", "point", "region", "distance"])

    assigned = vectors.mapInArrow(
        assign_batches, "id long, point array<double>, region long, distance double"
    )
    return assigned.withColumn("serial", F.monotonically_increasing_id())
