import duckdb
import numpy as np
import pytest

from stratafit.errors import InvalidArgumentError
from stratafit.llm import mtree, vector_search
from stratafit.llm.mtree import MTree, MetricSpace, bulk_load, squares
from stratafit.llm.queries import TOP_INNER_PRODUCTS_SQL, top_inner_products
from stratafit.llm.vector_search import SCORE_METRICS, VectorIndex, build_index
from stratafit.plans.summaries import create_local_dataframe
from tests.support import collect_rows


def table(spark, rows):
    rows = [(*row, "mine", "mine") for row in rows]
    return create_local_dataframe(
        spark, rows, "id bigint, vector array<double>, region string, floor string"
    )


def clustered(size: int, spread: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centroids = rng.integers(-300, 300, (20, 4))
    return (
        centroids[rng.integers(20, size=size)] + rng.integers(spread, size=(size, 4))
    ) * 1.0


def scan(query: np.ndarray, vectors: np.ndarray, inner_product: bool) -> list[tuple]:
    scores = vectors @ query if inner_product else -squares(vectors - query)
    return sorted(enumerate(scores.tolist()), key=lambda match: (-match[1], match[0]))


@pytest.mark.parametrize("inner_product", [True, False])
@pytest.mark.parametrize("cost", [0, mtree.SINGLE_PRODUCT_COST])
def test_tree_search_is_exact_and_prunes_most_distance_computations(
    monkeypatch, inner_product, cost
):
    monkeypatch.setattr(mtree, "SINGLE_PRODUCT_COST", cost)
    vectors = clustered(3000, spread=30)
    space = MetricSpace(inner_product, 4, squares(vectors).max())
    points = space.points(vectors)
    queries = vectors[:40] + 1
    tree = MTree(bulk_load(np.arange(3000), points, points[0], 8), points[0], space)
    result = tree.search(
        space.points(queries, are_queries=True), 5, np.full(40, -np.inf)
    )
    for query, ids, scores in zip(queries, result.ids, result.scores):
        assert list(zip(ids, scores)) == scan(query, vectors, inner_product)[:5]
    assert result.distances_computed < 0.15 * 40 * 3000


def test_bulk_load_stores_covering_radii_and_parent_distances():
    points = clustered(200, spread=30)
    pages = bulk_load(np.arange(200), points, points[0], 4).to_pylist()

    def validate_and_collect_ids(page: dict, parent: np.ndarray) -> list[int]:
        entries = np.reshape(page["points"], (-1, 4))
        assert len(entries) <= 4
        assert page["parent_distances"] == pytest.approx(
            np.sqrt(squares(entries - parent))
        )
        if page["is_leaf"]:
            return page["targets"]
        subtree_ids = [
            validate_and_collect_ids(pages[child], entry)
            for child, entry in zip(page["targets"], entries)
        ]
        squared_radii = [
            squares(points[ids] - entry).max()
            for ids, entry in zip(subtree_ids, entries)
        ]
        assert page["radii"] == pytest.approx(np.sqrt(squared_radii))
        return [id_ for ids in subtree_ids for id_ in ids]

    assert sorted(validate_and_collect_ids(pages[0], points[0])) == list(range(200))


@pytest.mark.parametrize("score", SCORE_METRICS)
def test_search_across_regions_trees_and_blocks_matches_brute_force(
    spark, score, nothing_is_small
):
    vectors = clustered(600, spread=3)
    vectors[::3], vectors[1] = vectors[0], 0
    vectors_df = table(spark, enumerate(vectors.tolist()))
    index = build_index(vectors_df, score, page_size=4, tree_size=40, max_regions=12)
    assert index.top.trees.max() >= 5
    expected = []
    for query_id in range(0, 600, 7):
        matches = scan(vectors[query_id], vectors, score == "inner_product")
        neighbours = [match for match in matches if match[0] != query_id]
        expected += [
            (query_id, rank, *match) for rank, match in enumerate(neighbours[:30], 1)
        ]
    result_df = index.search(
        vectors_df.filter("id % 7 = 0"), 30, skip_own_id=True, block_queries=16
    )
    assert sorted(collect_rows(result_df)) == expected


def test_search_prunes_most_subtrees_of_oversized_region(spark, monkeypatch):
    visit_counts = []
    original_visit = VectorIndex._visit

    def visit_spy(index, df, *args):
        visit_counts.append(df.count())
        return original_visit(index, df, *args)

    monkeypatch.setattr(VectorIndex, "_visit", visit_spy)
    monkeypatch.setattr(vector_search, "SHELF_TREES", 1)
    vectors = clustered(2000, spread=30)
    vectors_df = table(spark, enumerate(vectors.tolist()))
    index = build_index(
        vectors_df,
        "negative_squared_distance",
        page_size=8,
        tree_size=50,
        max_regions=1,
    )
    assert sorted(collect_rows(index.search(vectors_df.filter("id % 50 = 0"), 5))) == [
        (query_id, rank, *match)
        for query_id in range(0, 2000, 50)
        for rank, match in enumerate(scan(vectors[query_id], vectors, False)[:5], 1)
    ]
    assert sum(visit_counts) < 0.15 * 40 * index.roots.count()


def test_rejects_inner_products_that_would_lose_precision(spark, tmp_path):
    embeddings_df = create_local_dataframe(
        spark, [(0, [4e6]), (1, [1.0])], "vec_id bigint, embedding array<float>"
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    with pytest.raises(InvalidArgumentError, match="rounded"):
        top_inner_products(spark, str(tmp_path))


def test_handles_invalid_short_and_duplicate_vectors(spark):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [np.nan]),
        (4, [np.inf, 1.0]),
        (None, [9.0]),
    ]
    vectors_df = table(
        spark, [*invalid_rows, (5, []), (6, [2.0]), (7, [1.0, 3.0]), (7, [1.0, 3.0])]
    )
    queries_df = table(spark, [*invalid_rows, (9, [1.0, 1.0, 5.0]), (9, [2.0])])
    assert sorted(collect_rows(build_index(vectors_df).search(queries_df, 10))) == [
        (9, 1, 7, 4.0),
        (9, 2, 7, 4.0),
        (9, 3, 6, 2.0),
        (9, 4, 5, 0.0),
    ]


def test_empty_index_returns_no_matches(spark):
    assert (
        collect_rows(
            build_index(table(spark, [])).search(table(spark, [(1, [1.0])]), 3)
        )
        == []
    )


def test_top_inner_products_match_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
    )
    expected = connection.execute(TOP_INNER_PRODUCTS_SQL).fetchall()
    assert sorted(collect_rows(top_inner_products(spark, data_dir))) == sorted(expected)
