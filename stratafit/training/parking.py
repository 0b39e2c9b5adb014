"""Temporary storage, bucketed by lane, for training states that are read more than once.

Each task writes its vectors directly to the buckets of a table, so neither further training nor
evaluation has to shuffle user vectors. A state's files are deleted once it is no longer needed.
"""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stratafit.model import Model
from stratafit.storage.filesystem import temporary_folder
from stratafit.storage.versions import NO_DICTIONARY_OPTIONS
from stratafit.training.grid import RatingGrid
from stratafit.training.stream import (
    stream_to_vectors,
    unbundle_vectors,
    skip_batch_size_checks,
)

# Keep row groups small: readers and writers buffer a whole row group of bundles in memory.
ROW_GROUP_BYTES = 8 << 20

MIN_PARKED_BYTES = 48 << 20


@dataclass(frozen=True)
class BucketedModel:
    """A model whose ``vectors`` are stored in stream format, in a table bucketed by lane."""

    vectors: DataFrame
    rank: int
    sizes: Mapping[str, int]


def should_write_bucketed(state: Model | BucketedModel) -> bool:
    """Return whether the state is large enough to justify the fixed cost of writing a table.

    Requires ``state.sizes`` to be populated.
    """
    return 8 * state.rank * sum(state.sizes.values()) >= MIN_PARKED_BYTES


def to_unbundled_model(state: Model | BucketedModel) -> Model:
    """Return the state as a model with one row per id.

    For a bucketed state, the result is only readable while the underlying table exists.
    """
    if isinstance(state, Model):
        return state
    unbundled_df = unbundle_vectors(state.vectors.selectExpr("*", "0 AS state"))
    return Model(stream_to_vectors(unbundled_df), state.rank, state.sizes)


@contextmanager
def write_bucketed_state(
    rows: DataFrame, grid: RatingGrid, like: Model | BucketedModel
) -> Iterator[BucketedModel]:
    """Write a stream with the same ids and rank as ``like`` to a table that is deleted on exit."""
    options = NO_DICTIONARY_OPTIONS | {"parquet.block.size": ROW_GROUP_BYTES}
    with temporary_folder(
        rows.sparkSession, "state"
    ) as temp_dir, ExitStack() as exit_stack:
        with skip_batch_size_checks(like):
            table = exit_stack.enter_context(
                grid.lanes.keep(rows, f"{temp_dir}/vectors", options)
            )
        yield BucketedModel(table, like.rank, like.sizes)
