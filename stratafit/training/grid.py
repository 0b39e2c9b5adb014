"""Bucketed storage for ratings, so that a training iteration only shuffles vectors.

User blocks are assigned to *lanes*, one per task. Each lane is one bucket of a table, sorted by
stratum and then in training order. An iteration selects its stratum using Parquet page statistics,
so the grid needs one file per lane rather than one per block, of which there may be millions.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stratafit.errors import EmptyInputError
from stratafit.functions.grid import block_expr, stratum_expr
from stratafit.operators.ratings import CELL_KEY, RATING_COLUMNS, filter_valid_ratings
from stratafit.plans.buckets import Lanes
from stratafit.plans.lineage import materialize
from stratafit.plans.sizing import parallelism
from stratafit.plans.summaries import aggregate
from stratafit.storage.filesystem import temporary_folder
from stratafit.storage.versions import NO_DICTIONARY_OPTIONS

# Rows per Parquet page. Scanning a stratum reads less than two pages of other strata per lane.
PAGE_ROWS = 2048


@dataclass(frozen=True)
class RatingGrid:
    """Ratings with ``lane`` and ``stratum`` columns, and the row count of each stratum.

    If ``is_stored`` is true, one stratum of a lane can be read without scanning the others.
    """

    table: DataFrame
    sizes: tuple[int, ...]
    lanes: Lanes
    is_stored: bool = False

    @property
    def num_blocks(self) -> int:
        return len(self.sizes)

    @property
    def total(self) -> int:
        return sum(self.sizes)

    @property
    def ratings(self) -> DataFrame:
        return self.table.select(*RATING_COLUMNS)

    @property
    def counts(self) -> DataFrame:
        """Rating counts as ``(side, id, n)``.

        A user's ratings are all in one lane, so only the item counts need a shuffle.
        """
        user_counts, item_counts = (
            aggregate(self.table, keys, "count(*) AS n").selectExpr(
                f"'{side}' AS side", "id", "n"
            )
            for side, keys in (
                ("user", ["lane", "user_id AS id"]),
                ("item", ["item_id AS id"]),
            )
        )
        return user_counts.union(item_counts)

    def visited_in(self, iterations: Iterable[int]) -> DataFrame:
        """Return the ratings used by the given zero-based iterations, including their lane."""
        strata = ", ".join(str(iteration % self.num_blocks) for iteration in iterations)
        return self.table.filter(f"stratum IN ({strata})")

    def visits_before(self, iteration: int) -> int:
        """Return the total number of ratings processed by all earlier iterations."""
        epochs, stratum = divmod(iteration, self.num_blocks)
        return epochs * self.total + sum(self.sizes[:stratum])


@contextmanager
def lay_out(ratings: DataFrame, num_blocks: int) -> Iterator[RatingGrid]:
    """Shuffle valid ratings once into a bucketed table in shared storage, deleted on exit."""
    df, lanes = _assign_lanes(ratings, num_blocks)
    options = NO_DICTIONARY_OPTIONS | {"parquet.page.row.count.limit": PAGE_ROWS}
    with (
        temporary_folder(ratings.sparkSession, "grid") as temp_dir,
        lanes.store(
            df, ["stratum", *RATING_COLUMNS], f"{temp_dir}/ratings", options
        ) as table,
    ):
        yield RatingGrid(
            table, _count_rows_per_stratum(table, num_blocks), lanes, is_stored=True
        )


def build_unstored_grid(ratings: DataFrame, num_blocks: int) -> RatingGrid:
    """Build a grid for a single iteration, which filters the input to a stratum and shuffles it."""
    df, lanes = _assign_lanes(ratings, num_blocks)
    return RatingGrid(lanes.deal(df), _count_rows_per_stratum(df, num_blocks), lanes)


def build_holdout_grid(ratings: DataFrame, num_blocks: int) -> RatingGrid:
    """Build a grid of evaluation ratings, partitioned by user lane. The input may be empty."""
    df, lanes = _assign_lanes(ratings, num_blocks)
    df = materialize(df)
    return RatingGrid(
        lanes.deal(df),
        _count_rows_per_stratum(df, num_blocks, may_be_empty=True),
        lanes,
    )


def _assign_lanes(ratings: DataFrame, num_blocks: int) -> tuple[DataFrame, Lanes]:
    spark = ratings.sparkSession
    lanes = Lanes.of(spark, min(num_blocks, parallelism(spark)))
    df = filter_valid_ratings(ratings).selectExpr(
        f"{lanes.holding(block_expr('user_id', num_blocks))} AS lane",
        f"int({stratum_expr(num_blocks)}) AS stratum",
        *(f"bigint({name}) AS {name}" for name in CELL_KEY),
        "double(rating) AS rating",
    )
    return df, lanes


def _count_rows_per_stratum(
    df: DataFrame, num_blocks: int, may_be_empty: bool = False
) -> tuple[int, ...]:
    row_counts = dict(df.groupBy("stratum").count().collect())
    if not row_counts and not may_be_empty:
        raise EmptyInputError
    return tuple(row_counts.get(stratum, 0) for stratum in range(num_blocks))
