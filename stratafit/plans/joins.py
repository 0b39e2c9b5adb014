"""Lookup joins that stay parallel when the join key is skewed."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafit.plans.sizing import (
    get_broadcast_threshold,
    ceil_div,
    cores,
    estimate_size_bytes,
    is_auto_broadcastable,
    parallelism,
    choose_num_partitions,
)
from stratafit.plans.summaries import create_local_dataframe

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10

# Spark's broadcast threshold assumes compressed files, which expand by about this factor in memory.
MEMORY_EXPANSION_FACTOR = 6
VECTOR_ROW_OVERHEAD = 48

# A hash join cannot spill, so the build side is capped per task. If a size estimate requires more
# than MAX_UNCHECKED_WAVES waves of tasks, it is considered unreliable and Spark plans the join.
HASHED_BYTES_PER_TASK = 128 << 20
MAX_UNCHECKED_WAVES = 8


class VectorTable(NamedTuple):
    """A lookup table of vectors with a known row count, and therefore a known in-memory size."""

    table: DataFrame
    count: int
    width: int

    def fits_broadcast(self, copies: int = 1) -> bool:
        """Return whether ``copies`` tables of this size can be broadcast at the same time."""
        return copies * self.count <= max_broadcast_rows(
            self.table.sparkSession, self.width
        )


def max_broadcast_rows(spark: SparkSession, width: int) -> int:
    """Return the broadcast limit in rows of ``width`` numbers; negative if broadcasts are disabled."""
    return (
        MEMORY_EXPANSION_FACTOR
        * get_broadcast_threshold(spark)
        // (8 * width + VECTOR_ROW_OVERHEAD)
    )


def _is_broadcastable(table: DataFrame | VectorTable) -> bool:
    return (
        table.fits_broadcast()
        if isinstance(table, VectorTable)
        else is_auto_broadcastable(table)
    )


def _estimate_memory_bytes(table: DataFrame | VectorTable) -> int:
    if isinstance(table, VectorTable):
        return table.count * (8 * table.width + VECTOR_ROW_OVERHEAD)
    return MEMORY_EXPANSION_FACTOR * estimate_size_bytes(table)


def _repartition_for_join(
    table: DataFrame, num_partitions: int, join_keys: list[str]
) -> DataFrame:
    """Repartition the table by ``join_keys`` so the join runs in exactly ``num_partitions`` tasks.

    Spark raises a shuffle directly below a join to the session's shuffle partition count. Renaming
    the columns in between prevents that. Each extra task would need another copy of every vector
    added to the rows by an earlier join.
    """
    renamed = table.toDF(*(f"_{name}" for name in table.columns))
    return renamed.repartition(num_partitions, *(f"_{key}" for key in join_keys)).toDF(
        *table.columns
    )


class LookupJoiner:
    """Left-joins ``rows`` to lookup tables whose first column is a unique join key.

    Tables within the session's broadcast threshold are left to Spark, which joins them without
    shuffling the rows. For larger tables, each hot key is salted across a number of tasks
    proportional to its share of the rows, and its lookup row is replicated for each salt value.

    Hot keys are detected from a sample of ``rows``, or of ``keys_like`` if that has the same hot
    keys and is cheaper to compute. They affect only partitioning, never the join result, and are
    cached so that an iterative job detects them only once.
    """

    def __init__(self, rows: DataFrame, keys_like: DataFrame | None = None):
        self.rows = rows
        self._keys_like = rows if keys_like is None else keys_like
        self._hot_keys: dict[str, list[tuple]] = {}

    def join(self, *tables: DataFrame | VectorTable) -> DataFrame:
        """Left-join each table, adding its non-key columns (null for unmatched keys)."""
        joined = self.rows
        for table in tables:
            joined = self._join_one(joined, table)
        return joined

    def join_wide(
        self, *tables: DataFrame | VectorTable, min_tasks: int = 0
    ) -> DataFrame:
        """Like :meth:`join`, for tables (such as vectors) with much wider rows than ``rows``.

        Broadcast tables are joined last, so their columns are never shuffled. The others are joined
        smallest first. The first join leaves rows with the same key adjacent, so the repeated values
        compress well in the next shuffle. Later joins use a hash join to avoid sorting wide rows.

        ``min_tasks`` sets the minimum parallelism of the last shuffle join, for callers that fan
        out its rows.
        """
        large_tables = sorted(
            (table for table in tables if not _is_broadcastable(table)),
            key=_estimate_memory_bytes,
        )
        joined, spark = self.rows, self.rows.sparkSession
        for table in large_tables:
            required_tasks = min_tasks if table is large_tables[-1] else 0
            num_tasks = max(
                required_tasks,
                cores(spark),
                ceil_div(_estimate_memory_bytes(table), HASHED_BYTES_PER_TASK),
            )
            has_reliable_size = isinstance(
                table, VectorTable
            ) or num_tasks <= MAX_UNCHECKED_WAVES * parallelism(spark)
            use_hash_join = has_reliable_size and (
                required_tasks or table is not large_tables[0]
            )
            joined = self._join_one(joined, table, num_tasks if use_hash_join else None)
        for table in filter(_is_broadcastable, tables):
            joined = self._join_one(joined, table)
        return joined

    def clustered(self, key: str, *tables: DataFrame | VectorTable) -> DataFrame:
        """Run :meth:`join`, then repartition by ``key``, salting hot keys across partitions."""
        joined = self.join(*tables)
        num_partitions = choose_num_partitions(self.rows)
        if not self.hot_keys(key):
            return joined.repartition(num_partitions, key)
        return (
            self._with_salt(joined, key)
            .repartition(num_partitions, key, "_salt")
            .drop("_salt")
        )

    def hot_keys(self, key: str) -> list[tuple]:
        """Return ``(value, salt bucket count)`` for keys with over half an average task's rows."""
        if key not in self._hot_keys:
            num_buckets = 2 * parallelism(self.rows.sparkSession)
            sample = self._keys_like.select(key).sample(SAMPLE_FRACTION, seed=0)
            counts = sample.rollup(key).agg(
                F.expr("count(*) AS n"), F.grouping(key).alias("total")
            )
            top_counts = counts.orderBy(F.desc("n")).limit(num_buckets + 1).collect()
            self._hot_keys[key] = [
                (value, ceil_div(n * num_buckets, top_counts[0].n))
                for value, n, is_total in top_counts
                if not is_total
                and n >= MIN_SAMPLED_ROWS
                and n * num_buckets > top_counts[0].n
            ]
        return self._hot_keys[key]

    def _join_one(
        self,
        rows: DataFrame,
        table: DataFrame | VectorTable,
        hash_tasks: int | None = None,
    ) -> DataFrame:
        has_known_size = isinstance(table, VectorTable)
        if has_known_size and table.fits_broadcast():
            return rows.join(F.broadcast(table.table), table.table.columns[0], "left")
        table = table.table if has_known_size else table
        join_keys = [key := table.columns[0]]
        if (
            (has_known_size or not is_auto_broadcastable(table))
            and not is_auto_broadcastable(self.rows)
            and self.hot_keys(key)
        ):
            explode_salt_expr = "explode(sequence(0L, coalesce(_ways, 1) - 1)) AS _salt"
            table = self._with_ways(table, key).selectExpr(
                *table.columns, explode_salt_expr
            )
            rows = self._with_salt(rows, key)
            join_keys = [key, "_salt"]
        if hash_tasks:
            rows = rows.repartition(hash_tasks, *join_keys)
            table = _repartition_for_join(table, hash_tasks, join_keys)
            return rows.join(table.hint("shuffle_hash"), join_keys, "left").drop(
                "_salt"
            )
        # A VectorTable is known to be too large to broadcast here, whatever the optimizer estimates.
        return rows.join(
            table.hint("merge") if has_known_size else table, join_keys, "left"
        ).drop("_salt")

    def _with_ways(self, rows: DataFrame, key: str) -> DataFrame:
        schema = f"_hot {dict(rows.dtypes)[key]}, _ways bigint"
        # Safe to broadcast: there are at most two hot keys per task.
        salt_counts = F.broadcast(
            create_local_dataframe(rows.sparkSession, self.hot_keys(key), schema)
        )
        return rows.join(salt_counts, F.expr(f"{key} <=> _hot"), "left")

    def _with_salt(self, rows: DataFrame, key: str) -> DataFrame:
        # Hashing the input partition id spreads out exact duplicate rows. Unlike a random salt,
        # this one is deterministic across task retries.
        hash_expr = f"xxhash64(spark_partition_id(), {', '.join(self.rows.columns)})"
        salt_expr = f"coalesce(pmod({hash_expr}, _ways), 0) AS _salt"
        return self._with_ways(rows, key).selectExpr(*rows.columns, salt_expr)


def lookup(
    rows: DataFrame,
    *tables: DataFrame | VectorTable,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``rows`` to the lookup tables with a one-off :class:`LookupJoiner`."""
    return LookupJoiner(rows, keys_like).join(*tables)
