"""Bucketed tables that are shuffled once on write and then reused without reshuffling."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratafit.plans.summaries import create_local_dataframe

Batches = Iterator[pa.RecordBatch]

# Candidate keys per bucket. The probability that a given bucket gets no key is about e^-32.
CANDIDATE_KEYS = 32


def write_buckets(df: DataFrame, uri: str, buckets: int, key: Sequence[str]) -> None:
    """Write sorted Parquet buckets to a new folder; one file each if already partitioned by key."""
    with _temporary_table_name(df.sparkSession, "buckets") as name:
        writer = df.write.bucketBy(buckets, *key).sortBy(*key)
        writer.saveAsTable(name, format="parquet", path=uri)


@contextmanager
def open_bucketed_table(
    spark: SparkSession, uri: str, schema: StructType, buckets: int, key: Sequence[str]
) -> Iterator[DataFrame]:
    """Open :func:`write_buckets` output as a table that joins on its key without a shuffle."""
    location = uri.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark, "buckets") as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet"
            f" CLUSTERED BY ({', '.join(key)}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        yield spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, keeping its files."""
    name = f"stratafit_{label}_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@dataclass(frozen=True)
class Lanes:
    """Partition keys for the int column ``lane``, each hashing to its own bucket and task.

    Consecutive integers would cause skew: hash collisions leave a third of the buckets empty and
    put three or four lanes in others.
    """

    keys: tuple[int, ...]

    @classmethod
    def of(cls, spark: SparkSession, count: int) -> "Lanes":
        candidates = create_local_dataframe(
            spark, [(CANDIDATE_KEYS * count,)], "last int"
        )
        hashed = candidates.selectExpr(
            f"transform(sequence(0, last), k -> pmod(hash(k), {count}))"
        )
        key_by_bucket = {bucket: key for key, bucket in enumerate(hashed.first()[0])}
        return cls(tuple(key_by_bucket[bucket] for bucket in range(count)))

    def __len__(self) -> int:
        return len(self.keys)

    @property
    def every(self) -> str:
        """SQL expression for the array of all lane keys."""
        return f"array({', '.join(map(str, self.keys))})"

    def holding(self, index_expr: str) -> str:
        """Return a SQL expression that assigns a 0-based index to a lane, round-robin."""
        return f"{self.every}[int({index_expr} % {len(self)})]"

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per lane. Spark skips the shuffle if it is redundant."""
        return df.repartition(len(self), "lane")

    @contextmanager
    def store(
        self,
        df: DataFrame,
        sort_columns: Sequence[str],
        folder: str,
        options: Mapping[str, object],
    ) -> Iterator[DataFrame]:
        """Write ``df`` to ``folder`` as a bucketed table with one sorted file per lane.

        Spark only reads bucketing metadata from the catalog, so the table is registered there until
        the context exits. The owner of the folder is responsible for deleting the files.
        """
        with _temporary_table_name(df.sparkSession, "lanes") as name:
            writer = (
                self.deal(df).write.bucketBy(len(self), "lane").sortBy(*sort_columns)
            )
            writer.options(**options).saveAsTable(name, format="parquet", path=folder)
            yield df.sparkSession.table(name)

    @contextmanager
    def keep(
        self, df: DataFrame, folder: str, options: Mapping[str, object]
    ) -> Iterator[DataFrame]:
        """Like :meth:`store`, but without a shuffle: each task writes one file per lane it has."""
        with _temporary_table_name(df.sparkSession, "lanes") as name:
            writer = df.write.bucketBy(len(self), "lane").options(**options)
            writer.saveAsTable(name, format="parquet", path=folder)
            yield df.sparkSession.table(name)

    def meet(
        self,
        bucketed_df: DataFrame,
        incoming_df: DataFrame,
        sort_columns: Sequence[str],
        func: Callable[[Batches], Batches],
        schema: StructType | str,
    ) -> DataFrame:
        """Union both tables and apply ``func`` to each lane's rows, ordered by ``sort_columns``.

        A union of co-partitioned tables preserves their partitioning, so ``bucketed_df`` is not
        shuffled. If bucketing is disabled in the session it is shuffled, with the same result.
        """
        return self.each(
            self.deal(incoming_df).union(bucketed_df), sort_columns, func, schema
        )

    def each(
        self,
        df: DataFrame,
        sort_columns: Sequence[str],
        func: Callable[[Batches], Batches],
        schema: StructType | str,
    ) -> DataFrame:
        """Stream each lane's rows through ``func``, ordered by ``sort_columns``."""

        def process_lane(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return func(batches)

        sorted_df = self.deal(df).sortWithinPartitions(
            *map(F.col, ("lane", *sort_columns))
        )
        return sorted_df.groupBy("lane").applyInArrow(process_lane, schema)
