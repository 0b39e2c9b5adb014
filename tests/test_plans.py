"""Tests that the shared query plan helpers return exact results and mitigate key skew."""

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stratafit.errors import InvalidArgumentError
from stratafit.plans import filters
from stratafit.plans.joins import LookupJoiner, VectorTable, lookup
from stratafit.plans.lineage import (
    materialize,
    new_temp_path,
    rewrite,
    get_checkpoint_dir,
)
from stratafit.plans.numbering import (
    fill_missing_ids,
    top_k_per_group,
    add_row_number,
    add_group_row_number,
    add_running_total,
)
from stratafit.plans.sizing import estimate_size_bytes
from tests.support import get_physical_plan, collect_rows


def max_partition_share(df) -> float:
    sizes = [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def many_tasks(configure, nothing_is_small, monkeypatch):
    monkeypatch.setattr("stratafit.plans.sizing.BYTES_PER_TASK", 1)
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.mark.parametrize(
    ("key", "other"),
    [("17L", "id"), ("NULL", "id"), ("17L", "0L")],
    ids=["key", "null", "copies"],
)
def test_lookup_spreads_skewed_join_key_across_partitions(
    spark, many_tasks, key, other
):
    df = spark.range(60_000, numPartitions=32).selectExpr(
        f"IF(id % 3 = 0, {key}, id % 5000) AS key",
        f"IF(id % 3 = 0, {other}, id) AS other",
    )
    lookup_df = spark.range(4000).selectExpr("id AS key", "-id AS value")
    joined_df = lookup(df, lookup_df).select("key", "other", "value")
    assert Counter(collect_rows(joined_df)) == Counter(
        collect_rows(df.join(lookup_df, "key", "left"))
    )
    assert max_partition_share(materialize(joined_df)) < 0.2


def test_uniform_keys_are_not_salted(spark, many_tasks):
    assert (
        LookupJoiner(spark.range(60_000).selectExpr("id % 5000 AS key")).hot_keys("key")
        == []
    )


def test_vectors_are_broadcast_only_within_threshold(spark, configure):
    vectors_df = spark.range(10).selectExpr("id AS key", "array(1D) AS vector")
    assert VectorTable(vectors_df, count=100_000, width=8).fits_broadcast()
    assert not VectorTable(vectors_df, count=10_000_000, width=8).fits_broadcast()
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = lookup(
        spark.range(10).toDF("key"), VectorTable(vectors_df, count=10, width=1)
    )
    assert "Broadcast" not in get_physical_plan(joined_df)


def test_row_numbering_is_ordered_and_balanced_with_many_duplicates(spark, many_tasks):
    df = spark.range(9000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, hash(id)) AS value"
    )
    numbered_df = add_row_number(df, ["value"], "position")
    expected = list(enumerate(sorted(value for (value,) in collect_rows(df)), start=1))
    assert sorted(collect_rows(numbered_df.select("position", "value"))) == expected
    assert max_partition_share(numbered_df) < 0.15


@pytest.mark.parametrize("max_window_rows", [10, 10_000], ids=["ranges", "window"])
def test_group_row_numbers_match_on_range_and_window_paths(spark, max_window_rows):
    df = spark.range(600).selectExpr(
        "IF(id % 3 = 0, 0, id % 50) AS a", "id % 2 AS b", "id"
    )
    numbered_df = add_group_row_number(
        df, ["a", "b"], [F.desc("id")], "place", max_window_rows
    )
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY a, b ORDER BY id DESC)"
    )
    assert sorted(collect_rows(numbered_df)) == sorted(collect_rows(expected_df))


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_k_df = top_k_per_group(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], 2
    )
    assert sorted(collect_rows(top_k_df)) == [
        (0, 0, 1),
        (0, 2, 2),
        (1, 1, 1),
        (1, 3, 2),
    ]
    assert "row_number(), 2, Partial" in get_physical_plan(top_k_df)


def test_missing_ids_are_filled_with_nulls(spark):
    df = spark.range(2, 5, 2).selectExpr("id", "'x' AS text")
    assert sorted(collect_rows(fill_missing_ids(df, 4))) == [
        (1, None),
        (2, "x"),
        (3, None),
        (4, "x"),
    ]


def test_size_estimates_do_not_compound_across_iterative_joins(spark, tmp_path):
    df = spark.range(10)
    for _ in range(3):
        df = rewrite(df.join(df.distinct(), "id"), tmp_path)
    assert df.count() == 10 and estimate_size_bytes(df) < 10_000


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_temp_path(spark, "a")
    second_path = new_temp_path(spark, "a")
    assert first_path != second_path and first_path.startswith(
        get_checkpoint_dir(spark)
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InvalidArgumentError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_row_numbering_handles_unexpected_range_partition_count(spark, monkeypatch):
    input_df = spark.range(100)
    original_repartition = type(input_df).repartitionByRange
    monkeypatch.setattr(
        type(input_df),
        "repartitionByRange",
        lambda df, n, *cols: original_repartition(df, 9, *cols),
    )
    assert sorted(collect_rows(add_row_number(input_df, ["id"], "n"))) == [
        (n, n + 1) for n in range(100)
    ]


def test_running_totals_accumulate_across_partitions_and_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    totals_df = add_running_total(spark.range(200), [F.desc("id")], "id", "above")
    assert sorted(collect_rows(totals_df)) == [
        (n, sum(range(n + 1, 200))) for n in range(200)
    ]


@pytest.mark.parametrize(("blocks", "most_possible"), [(1, 3001), (125, 320)])
def test_key_filter_is_exact_regardless_of_bloom_saturation(
    spark, monkeypatch, blocks, most_possible
):
    monkeypatch.setattr(filters, "filter_blocks", lambda spark, keys: blocks)
    df = spark.range(-1, 3000).selectExpr("int(nullif(id, -1)) AS id")
    key_filter = filters.BloomKeyFilter(spark.range(0, 3000, 10))
    assert sorted(collect_rows(key_filter.matching(df))) == [
        (n,) for n in range(0, 3000, 10)
    ]
    unmatched_counts = Counter(n for (n,) in collect_rows(key_filter.others(df)))
    assert unmatched_counts == Counter([None, *(n for n in range(3000) if n % 10)])
    assert key_filter.possible(df).count() <= most_possible


@pytest.mark.parametrize("keys", [0, 1, 1000, 5_000_000])
def test_bloom_filter_scales_with_key_count(spark, keys):
    key_filter = filters.BloomKeyFilter(spark.range(keys))
    assert key_filter.possible(spark.range(-100_000, 0)).count() <= 10
    assert key_filter.ruled_out(spark.range(0, keys, 97)).count() == 0


def test_bloom_filter_size_cap_follows_broadcast_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert filters.filter_blocks(spark, 10**12) == filters.MIN_BLOCK_LIMIT
    configure("spark.sql.autoBroadcastJoinThreshold", 100 << 20)
    assert 200 << 20 < 64 * filters.filter_blocks(spark, 10**12) < 600 << 20
