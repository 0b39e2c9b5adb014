"""Partition vector index regions into subtrees of nearby points, each small enough for one task.

A region that is too large for one subtree samples some of its own rows as *seeds*, and every row
is assigned to the *branch* of its nearest seed. Only branches that are still too large, for example
due to duplicates, are hash-partitioned. Seeds are cogrouped with each chunk of their region's rows
and are never collected to the driver.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stratafit.functions.arrays import to_matrix
from stratafit.llm.mtree import PAGE_SCHEMA, bulk_load, pairwise_distances
from stratafit.plans.joins import VectorTable, lookup
from stratafit.plans.lineage import materialize, materialize_with_count
from stratafit.plans.sizing import ceil_div, parallelism
from stratafit.plans.summaries import aggregate, create_local_dataframe

ROW_BATCH_SIZE = 1024
# Approximate upper bound on the number of seeds sampled per region.
MAX_SEEDS = 2048

PLACED_COLUMNS = ("region", "serial", "id", "point")
BRANCHED_SCHEMA = (
    "region bigint, serial bigint, id bigint, point array<double>, branch bigint"
)


def assign_subtrees(
    placed_df: DataFrame,
    pivots: np.ndarray,
    region_sizes: Sequence[int],
    tree_size: int,
) -> DataFrame:
    """Add the ``branch`` and ``part`` columns that identify each row's subtree within its region.

    ``placed_df`` must be materialized and contain ``PLACED_COLUMNS``. ``pivots`` and
    ``region_sizes`` hold each region's routing point and row count.
    """
    oversized_regions = [
        (region, n, min(MAX_SEEDS, ceil_div(2 * n, tree_size)), ceil_div(n, tree_size))
        for region, n in enumerate(region_sizes)
        if n > tree_size
    ]
    single_subtree_exprs = *PLACED_COLUMNS, "0L AS branch", "0L AS part"
    if not oversized_regions:
        return placed_df.selectExpr(*single_subtree_exprs)

    def assign_to_nearest_seed(members: pa.Table, seeds: pa.Table) -> pa.Table:
        region = members["region"].to_numpy()[:1]
        seeds = seeds.sort_by("serial")
        branch_ids = np.append(-1 - region, seeds["serial"].to_numpy())
        centers = np.vstack(
            [pivots[region], to_matrix(seeds["point"], pivots.shape[1])]
        )
        points = to_matrix(members["point"], pivots.shape[1])
        batches = np.array_split(points, len(points) // ROW_BATCH_SIZE + 1)
        nearest = np.concatenate(
            [pairwise_distances(batch, centers).argmin(axis=1) for batch in batches]
        )
        return members.select(PLACED_COLUMNS).append_column(
            "branch", pa.array(branch_ids[nearest])
        )

    schema = "region bigint, n bigint, seeds bigint, chunks bigint"
    region_stats_df = create_local_dataframe(
        placed_df.sparkSession, oversized_regions, schema
    )
    # The broadcast size is bounded by the number of regions in the root page.
    joined_df = placed_df.join(F.broadcast(region_stats_df), "region", "left")
    oversized_df = joined_df.where("n IS NOT NULL")
    members_df = oversized_df.selectExpr(
        *PLACED_COLUMNS, "pmod(xxhash64(serial, 'chunk'), chunks) AS chunk"
    )
    seeds_df = oversized_df.where(
        "pmod(xxhash64(serial, 'seed'), n) < seeds"
    ).selectExpr(*PLACED_COLUMNS, "explode(sequence(0, chunks - 1)) AS chunk")
    branched_df = meet(
        members_df,
        materialize(seeds_df),
        ["region", "chunk"],
        assign_to_nearest_seed,
        BRANCHED_SCHEMA,
    )
    branched_df = materialize(branched_df)
    parts_df = lookup(branched_df, shares(branched_df, "branch", tree_size)).selectExpr(
        *PLACED_COLUMNS, "branch", "pmod(xxhash64(serial, 'part'), shares) AS part"
    )
    return (
        joined_df.where("n IS NULL").selectExpr(*single_subtree_exprs).union(parts_df)
    )


def bulk_load_subtrees(
    assigned_df: DataFrame, pivots: np.ndarray, page_size: int
) -> DataFrame:
    """Build the pages of every subtree, tagged with its ``region``, ``tree`` id and ``size``."""

    def load_subtree(rows: pa.Table) -> pa.Table:
        region = rows["region"][0].as_py()
        points = to_matrix(rows["point"], pivots.shape[1])
        pages = bulk_load(rows["id"].to_numpy(), points, pivots[region], page_size)
        metadata = {
            "region": region,
            "tree": rows["serial"].to_numpy().min(),
            "size": len(rows),
        }
        for name, value in metadata.items():
            pages = pages.append_column(
                name, pa.array(np.full(len(pages), value, np.int64))
            )
        return pages

    keys = ["region", "branch", "part"]
    schema = (
        from_arrow_schema(PAGE_SCHEMA)
        .add("region", "long")
        .add("tree", "long")
        .add("size", "long")
    )
    grouped = assigned_df.repartition(
        parallelism(assigned_df.sparkSession), *keys
    ).groupBy(keys)
    return grouped.applyInArrow(load_subtree, schema)


def shares(df: DataFrame, key: str, max_rows: int) -> VectorTable:
    """Count the hash buckets (``shares``) each key needs to stay within about ``max_rows`` each."""
    bucket_counts_df = aggregate(df, [key], f"ceil(count(*) / {max_rows}) AS shares")
    return VectorTable(*materialize_with_count(bucket_counts_df), width=1)


def meet(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``keys`` and apply ``func`` to each group, at full parallelism."""
    # Re-alias the right side: Spark cannot disambiguate columns that share the same lineage.
    num_partitions, right = parallelism(left.sparkSession), right.toDF(*right.columns)
    left, right = (
        df.repartition(num_partitions, *keys).groupBy(keys) for df in (left, right)
    )
    return left.cogroup(right).applyInArrow(func, schema)
