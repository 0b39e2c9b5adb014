"""Tests that ratings are shuffled once and each iteration reads only its stratum, in place."""

from dataclasses import replace

import pyarrow as pa
import pytest

from stratafit.model import Model
from stratafit.operators.factors import init_factors
from stratafit.plans.buckets import Lanes
from stratafit.plans.summaries import create_local_dataframe
from stratafit.session import BATCH_BYTES, SMALL_BATCH_BYTES, override_conf
from stratafit.training import fitting
from stratafit.training.grid import PAGE_ROWS, lay_out
from stratafit.training.settings import Settings
from stratafit.training.stream import ARROW_BATCH_ROWS_KEY, skip_batch_size_checks
from stratafit.training.trainer import Trainer, settle
from tests import brute_force as slow
from tests.support import (
    assert_same_vectors,
    collect_executed_nodes,
    get_metric_values,
    get_physical_plan,
    collect_rows,
    collect_vectors,
)

SETTINGS = Settings(rank=2, num_blocks=5, iterations=3, beta=0.9)
USERS, ITEMS = 500, 200


@pytest.fixture(scope="module")
def full_matrix(spark):
    columns = (
        f"id DIV {ITEMS} AS user_id",
        f"id % {ITEMS} AS item_id",
        "id % 7 / 2 AS rating",
    )
    return spark.range(USERS * ITEMS).selectExpr(*columns)


@pytest.fixture(scope="module")
def start(full_matrix):
    return settle(init_factors(full_matrix, SETTINGS.rank, SETTINGS.seed))


@pytest.mark.parametrize("count", [1, 7, 40])
def test_each_bucket_maps_to_its_own_partition(spark, count):
    buckets = Lanes.of(spark, count)
    partitioned_df = buckets.deal(
        create_local_dataframe(spark, zip(buckets.keys), "lane int")
    )
    assert collect_rows(
        partitioned_df.selectExpr("spark_partition_id()", "lane")
    ) == list(enumerate(buckets.keys))


def test_bucket_rows_arrive_sorted_in_bounded_batches(spark, configure):
    def take_first_rows(batches):
        return (pa.record_batch({"id": batch["id"][:1]}) for batch in batches)

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    buckets = Lanes.of(spark, 2)
    even_df, odd_df = (
        spark.range(n, 1000, 2).selectExpr(f"{buckets.keys[0]} lane", "id")
        for n in (0, 1)
    )
    result_df = buckets.meet(
        buckets.deal(even_df), odd_df, ["id"], take_first_rows, "id bigint"
    )
    assert collect_rows(result_df) == list(zip(range(0, 1000, 100)))


def test_iteration_shuffles_only_vectors_and_reads_only_its_stratum(full_matrix, start):
    with lay_out(full_matrix, SETTINGS.num_blocks) as grid:
        assert len(grid.table.inputFiles()) == len(grid.lanes) == 4
        trained_df = Trainer(grid, SETTINGS).plan(start, range(3)).vectors
        assert get_physical_plan(trained_df).count("Exchange") == 3
        nodes = collect_executed_nodes(trained_df)
    shuffle_counts = get_metric_values(nodes, "Exchange", "shuffleRecordsWritten")
    scan_counts = get_metric_values(nodes, "Scan parquet", "numOutputRows")
    assert (
        len(shuffle_counts) == len(scan_counts) == 3
        and max(shuffle_counts) <= USERS + ITEMS
    )
    assert (
        max(scan_counts)
        <= max(grid.sizes) + 2 * PAGE_ROWS * len(grid.lanes)
        < grid.total / 2
    )


def test_user_rating_counts_need_no_shuffle(full_matrix, start):
    with lay_out(full_matrix, SETTINGS.num_blocks) as grid:
        assert sorted(collect_rows(grid.counts)) == sorted(
            collect_rows(start.vectors.drop("features"))
        )
        shuffle_counts = get_metric_values(
            collect_executed_nodes(grid.counts), "Exchange", "shuffleRecordsWritten"
        )
    assert shuffle_counts == [ITEMS * len(grid.lanes)]


def test_vector_bundles_need_not_align_with_arrow_batches(
    full_matrix, configure, monkeypatch
):
    monkeypatch.setattr("stratafit.training.stream.BUNDLE_BYTES", 200)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    ratings_df = full_matrix.filter("user_id < 50 AND item_id < 30 AND rating != 1")
    rows = collect_rows(ratings_df)
    initial_model = settle(init_factors(ratings_df, SETTINGS.rank, SETTINGS.seed))
    with lay_out(ratings_df, SETTINGS.num_blocks) as grid:
        model, errors = Trainer(grid, SETTINGS).train_tracked(
            initial_model, range(SETTINGS.iterations)
        )
    expected_states = list(slow.states(rows, collect_vectors(initial_model), SETTINGS))
    assert_same_vectors(collect_vectors(model), expected_states[-1])
    assert errors[:, 0] == pytest.approx(
        [slow.mse(rows, state) for state in expected_states]
    )


@pytest.mark.parametrize(
    ("own", "rank", "is_lifted"),
    [
        ({}, 8, True),
        ({BATCH_BYTES: SMALL_BATCH_BYTES}, 8, True),
        ({}, 10**5, False),
        ({ARROW_BATCH_ROWS_KEY: 0}, 8, False),
        ({BATCH_BYTES: 99}, 8, False),
    ],
)
def test_batch_byte_limit_is_lifted_temporarily_only_if_row_limit_suffices(
    spark, own, rank, is_lifted
):
    with override_conf(spark, ARROW_BATCH_ROWS_KEY, 10_000), override_conf(
        spark, BATCH_BYTES, 1
    ):
        spark.conf.unset(BATCH_BYTES)
        for key, value in own.items():
            spark.conf.set(key, value)
        original_limit = spark.conf.get(BATCH_BYTES, None)
        with skip_batch_size_checks(Model(spark.range(0), rank)):
            assert (spark.conf.get(BATCH_BYTES, None) != original_limit) == is_lifted
        assert spark.conf.get(BATCH_BYTES, None) == original_limit


def test_grid_table_is_dropped_on_error(spark, full_matrix):
    with pytest.raises(InterruptedError), lay_out(full_matrix.limit(9), 2):
        assert len(spark.catalog.listTables(pattern="stratafit*")) == 1
        raise InterruptedError
    assert not spark.catalog.listTables(pattern="stratafit*")


@pytest.mark.parametrize(
    "feature",
    ["sources.bucketing.enabled", "unionOutputPartitioning", "adaptive.enabled"],
)
def test_model_is_correct_with_spark_optimization_disabled(
    full_matrix, configure, feature
):
    configure(f"spark.sql.{feature}", False)
    ratings_df = full_matrix.filter("user_id < 30 AND item_id < 20")
    initial_vectors = collect_vectors(
        fitting.fit(ratings_df, replace(SETTINGS, iterations=0))
    )
    expected = slow.train(collect_rows(ratings_df), initial_vectors, SETTINGS)
    assert_same_vectors(collect_vectors(fitting.fit(ratings_df, SETTINGS)), expected)


def test_single_iteration_shuffles_only_its_stratum(full_matrix, start, monkeypatch):
    monkeypatch.setattr(fitting, "settle", lambda model: model)
    monkeypatch.delattr(fitting, "lay_out")
    nodes = collect_executed_nodes(
        fitting.train_stratum(full_matrix, SETTINGS, start, 8).vectors
    )
    shuffle_counts = get_metric_values(nodes, "Exchange", "shuffleRecordsWritten")
    assert max(shuffle_counts) == USERS * ITEMS // SETTINGS.num_blocks
    assert sum(shuffle_counts) < USERS * ITEMS / 3
