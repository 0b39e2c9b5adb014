"""Distributed row numbering that avoids sorting a whole table or large group in a single task."""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stratafit.plans.joins import lookup
from stratafit.plans.lineage import materialize
from stratafit.plans.sizing import choose_num_partitions
from stratafit.plans.summaries import aggregate, create_local_dataframe

ColumnList = Sequence[str | Column]

MAX_WINDOW_ROWS = 20_000

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"


def add_row_number(df: DataFrame, order_by: ColumnList, output_col: str) -> DataFrame:
    """Add ``output_col`` with the global 1-based row number in ``order_by`` order.

    Range partitions are sorted and numbered in parallel, then offset by the sizes of the preceding
    partitions. Range boundaries are resampled on every evaluation, so the sorted rows are
    materialized before counting. Ties from different input partitions may straddle a boundary.
    """
    sorted_df = materialize(
        df.selectExpr("*", "spark_partition_id() AS _split")
        .repartitionByRange(choose_num_partitions(df), *order_by, "_split")
        .sortWithinPartitions(*order_by)
        .selectExpr(
            *df.columns,
            "spark_partition_id() AS _range",
            f"{ROW_INDEX_IN_PARTITION} AS _row",
        )
    )
    partition_sizes = dict(sorted_df.groupBy("_range").count().collect())
    partition_ids = range(max(partition_sizes, default=0))
    offsets = accumulate((partition_sizes.get(i, 0) for i in partition_ids), initial=1)
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return sorted_df.selectExpr(*df.columns, f"{offset_expr} + _row AS {output_col}")


def add_running_total(
    df: DataFrame, order_by: ColumnList, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the sum of the integer column ``value_col`` over all preceding rows.

    As in :func:`add_row_number`, range partitions are summed in parallel and then offset by the
    totals of the preceding partitions.
    """

    def add_prefix_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            values = batch[value_col].fill_null(0).to_numpy()
            yield batch.append_column(
                "_before", pa.array(total + np.cumsum(values) - values)
            )
            total += values.sum()

    sorted_df = df.repartitionByRange(
        choose_num_partitions(df), *order_by
    ).sortWithinPartitions(*order_by)
    sorted_df = sorted_df.withColumn("_range", F.spark_partition_id())
    schema = StructType([*sorted_df.schema, StructField("_before", LongType())])
    prefix_sums = materialize(sorted_df.mapInArrow(add_prefix_sums, schema))
    partition_totals = dict(
        sorted(
            aggregate(
                prefix_sums, ["_range"], f"coalesce(sum({value_col}), 0)"
            ).collect()
        )
    )
    offsets = zip(partition_totals, accumulate(partition_totals.values(), initial=0))
    # Safe to broadcast: there is one row per partition.
    offsets = F.broadcast(
        create_local_dataframe(df.sparkSession, offsets, "_range int, _start bigint")
    )
    return prefix_sums.join(offsets, "_range").selectExpr(
        *df.columns, f"_start + _before AS {output_col}"
    )


def add_group_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: ColumnList,
    output_col: str,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each group, for groups of any size.

    Uses a window function if no group exceeds ``max_window_rows``. Otherwise rows are numbered
    globally with :func:`add_row_number`, and each group is offset by its first row number.
    """
    if df.groupBy(*group_by).count().filter(f"count > {max_window_rows}").isEmpty():
        return df.withColumn(
            output_col, window_row_number(group_by, order_by).cast("bigint")
        )
    numbered = add_row_number(df, [*group_by, *order_by], "_position")
    numbered = numbered.withColumn("_group", F.struct(*group_by))
    group_offsets = aggregate(numbered, ["_group"], "min(_position) AS _first")
    return lookup(numbered, group_offsets).selectExpr(
        *df.columns, f"_position - _first + 1 AS {output_col}"
    )


def window_row_number(group_by: ColumnList, order_by: ColumnList) -> Column:
    """Return a ``row_number`` window expression; each group is sorted in a single task."""
    return F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))


def top_k_per_group(
    df: DataFrame, group_by: ColumnList, order_by: ColumnList, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark pushes the limit below the shuffle, so each input partition contributes at most ``k``
    rows to a skewed group.
    """
    return df.withColumn("place", window_row_number(group_by, order_by)).filter(
        f"place <= {k}"
    )


def max_row_per_group(
    df: DataFrame, group_by: ColumnList, order_by: Sequence[str]
) -> DataFrame:
    """Return the one row per group with the greatest ``order_by`` values; nulls rank lowest."""
    return top_k_per_group(
        df, group_by, [F.desc_nulls_last(name) for name in order_by], 1
    ).drop("place")


def fill_missing_ids(df: DataFrame, last_id: int) -> DataFrame:
    """Add a null-filled row for every ``id`` from 1 to ``last_id`` that is missing from ``df``."""
    all_ids = df.sparkSession.range(1, last_id + 1)
    missing_ids = all_ids.join(df.select("id"), "id", "left_anti")
    return df.unionByName(missing_ids, allowMissingColumns=True)
