"""Helpers for small DataFrames: local constants and aggregates of large tables."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from Python rows; it has exact size statistics and needs no tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def aggregate(df: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates``, both given as SQL expressions."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, aggregates))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row, without a join."""
    unioned = union_all(dfs)
    return unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))
