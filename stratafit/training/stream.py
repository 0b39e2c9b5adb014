"""The input format of a task: one sorted stream of vectors and ratings per lane::

    lane  user_id  item_id  rating  n     features
    3     null     17       null    90    [...]      all item vectors first,
    3     43       null     null    2     [...]      then user vectors,
    3     43       17       4.0     null  []         each followed by that user's ratings

Only the item vectors have to stay in memory, so a lane may hold any number of users and ratings.

Users never change lanes, and all items of a block move to the same lane. Between iterations,
consecutive vectors are therefore serialized into the ``bundle`` column of a single row, so that
Spark shuffles and stores them as binary data instead of sorting them again.
"""

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, nullcontext
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from stratafit.functions.arrays import replace_column
from stratafit.functions.grid import block_expr
from stratafit.functions.vectors import EMPTY_VECTOR
from stratafit.model import Model
from stratafit.operators.ratings import RATING_COLUMNS
from stratafit.session import BATCH_BYTES, SMALL_BATCH_BYTES, override_conf
from stratafit.training.grid import RatingGrid

STREAM_SCHEMA = (
    "lane int, user_id bigint, item_id bigint, rating double, n bigint, features array<double>,"
    " bundle binary"
)
IS_USER = "user_id IS NOT NULL"
IS_ITEM = "user_id IS NULL"

BUNDLE_BYTES = 1 << 14
BUNDLES_PER_BATCH = 256
# Per-row overhead in a bundle, excluding the vector.
ROW_BYTES = 48

ARROW_BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
MAX_UNCHECKED_BATCH_BYTES = 160 << 20
# A batch of this many bundles is about 16 MB.
SMALL_BATCH_ROWS = 960


def skip_batch_size_checks(model: Model) -> AbstractContextManager:
    """Return a context manager that disables Spark's per-row Arrow batch size check.

    The check is slower than the row's gradient step, and is unnecessary as long as no row is larger
    than a bundle, since the row limit then bounds the batch size. A user-set byte limit is kept.
    """
    spark = model.vectors.sparkSession
    max_batch_bytes = int(spark.conf.get(ARROW_BATCH_ROWS_KEY)) * max(
        BUNDLE_BYTES, 8 * model.rank
    )
    is_default = spark.conf.get(BATCH_BYTES, None) in (None, SMALL_BATCH_BYTES)
    if is_default and 0 < max_batch_bytes <= MAX_UNCHECKED_BATCH_BYTES:
        return override_conf(spark, BATCH_BYTES, 2**31 - 1)
    return nullcontext()


def limit_batch_rows(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that keeps Arrow batches small even if every row is a bundle."""
    if 0 < int(spark.conf.get(ARROW_BATCH_ROWS_KEY)) <= SMALL_BATCH_ROWS:
        return nullcontext()
    return override_conf(spark, ARROW_BATCH_ROWS_KEY, SMALL_BATCH_ROWS)


def ratings_to_stream(ratings: DataFrame) -> DataFrame:
    """Convert rows of a grid's ratings table to the stream schema."""
    placeholder_cols = (
        "bigint(NULL) AS n",
        f"{EMPTY_VECTOR} AS features",
        "binary(NULL) AS bundle",
    )
    return ratings.selectExpr("lane", *RATING_COLUMNS, *placeholder_cols)


def vectors_to_stream(
    vectors: DataFrame, grid: RatingGrid, iteration: int
) -> DataFrame:
    """Convert ``(side, id, n, features)`` to the stream schema, with lanes for ``iteration``."""
    shifted_block = (
        f"{block_expr('id', grid.num_blocks)} + IF(side = 'item', {iteration}, 0)"
    )
    return vectors.selectExpr(
        f"{grid.lanes.holding(block_expr(shifted_block, grid.num_blocks))} AS lane",
        "IF(side = 'user', id, NULL) AS user_id",
        "IF(side = 'item', id, NULL) AS item_id",
        "double(NULL) AS rating",
        "n",
        "features",
        "binary(NULL) AS bundle",
    )


def stream_to_vectors(df: DataFrame) -> DataFrame:
    """Invert :func:`vectors_to_stream`. The input must not contain bundles."""
    side_expr = "IF(user_id IS NULL, 'item', 'user') AS side"
    return df.selectExpr(side_expr, "coalesce(user_id, item_id) AS id", "n", "features")


def limit_bundles_per_batch(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches into zero-copy slices of at most ``BUNDLES_PER_BATCH`` bundles.

    This limits peak memory, since deserializing takes several times the size of its input.
    """
    for batch in batches:
        split_points = np.flatnonzero(batch["bundle"].is_valid())[
            BUNDLES_PER_BATCH::BUNDLES_PER_BATCH
        ]
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch[start:end]


def unbundle_vectors(df: DataFrame) -> DataFrame:
    """Expand bundled vectors to one row per id. The stream must have an extra ``state`` column."""

    def unbundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_bundles_per_batch(batches):
            yield batch.filter(batch["bundle"].is_null())
            bundles = batch.filter(batch["bundle"].is_valid())
            for state in bundles["state"].unique():
                state_bundles = bundles.filter(
                    pc.equal(bundles["state"], state)
                ).drop_columns("state")
                vectors = arrived_vectors(state_bundles)
                yield vectors.append_column(
                    batch.field("state"), pa.repeat(state, len(vectors))
                )

    return df.mapInArrow(unbundle_batches, df.schema)


def split_leading_items(
    batches: Iterator[pa.RecordBatch],
) -> tuple[list[pa.RecordBatch], Iterator[pa.RecordBatch]]:
    """Split a sorted stream into its leading item batches and an iterator over the rest."""
    item_batches = []
    for batch in batches:
        num_item_rows = batch["user_id"].null_count
        item_batches.append(batch[:num_item_rows])
        if num_item_rows < len(batch):
            return item_batches, chain([batch[num_item_rows:]], batches)
    return item_batches, iter(())


def arrived_vectors(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return all vector rows in the batch, deserializing any bundles."""
    bundles = batch["bundle"].drop_null().to_pylist()
    unbundled = [pa.ipc.read_record_batch(bundle, batch.schema) for bundle in bundles]
    return pa.concat_batches([batch.filter(batch["n"].is_valid()), *unbundled])


def collect_item_vectors(batches: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
    """Return the item vector rows sorted by id, even if their bundles come from several lanes."""
    return pa.concat_batches(list(map(arrived_vectors, batches))).sort_by("item_id")


def max_vectors_per_bundle(width: int) -> int:
    """Return the maximum number of vectors of length ``width`` in one bundle."""
    return max(1, BUNDLE_BYTES // (ROW_BYTES + 8 * width))


def bundle_vectors(vectors: pa.RecordBatch) -> pa.RecordBatch:
    """Serialize sorted rows of one side and lane into bundles, each keyed by its first row."""
    if not len(vectors):
        return vectors
    bundle_size = max_vectors_per_bundle(len(vectors["features"][0]))
    offsets = np.arange(0, len(vectors), bundle_size)
    bundles = [
        vectors[offset : offset + bundle_size].serialize().to_pybytes()
        for offset in offsets
    ]
    bundle_rows = replace_column(vectors.take(offsets), "bundle", bundles)
    return replace_column(bundle_rows, "n", [None] * len(offsets))
