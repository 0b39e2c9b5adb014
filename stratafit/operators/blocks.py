"""Partition ratings into the block grid and inspect the partitioning before training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stratafit.functions.grid import block_expr, stratum_expr
from stratafit.functions.vectors import double_literal
from stratafit.operators.ratings import RATING_COLUMNS
from stratafit.plans.joins import lookup
from stratafit.plans.numbering import add_row_number
from stratafit.plans.summaries import aggregate, create_local_dataframe, union_all
from stratafit.validation import require_int, require_non_negative, require_positive

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def assign_blocks(ratings: DataFrame, num_blocks: int) -> DataFrame:
    """Add each rating's ``user_block``, ``item_block`` and ``stratum``."""
    require_int("num_blocks", num_blocks, low=1)
    return ratings.selectExpr(
        *RATING_COLUMNS,
        f"{block_expr('user_id', num_blocks)} AS user_block",
        f"{block_expr('item_id', num_blocks)} AS item_block",
        f"{stratum_expr(num_blocks)} AS stratum",
    )


def select_stratum(ratings: DataFrame, num_blocks: int, stratum: int) -> DataFrame:
    """Return the ratings in one stratum (one training iteration), with their block columns."""
    with_blocks = assign_blocks(ratings, num_blocks)
    require_int("stratum", stratum, low=0, high=num_blocks - 1)
    return with_blocks.filter(f"stratum = {stratum}")


def add_step_sizes(
    ratings: DataFrame,
    num_blocks: int,
    beta: float,
    tau0: float = 100.0,
    epoch: int = 0,
) -> DataFrame:
    """Add each rating's ``update_index`` and ``step`` for the given training epoch.

    The index is the number of ratings in all previous iterations plus the rating's offset within
    its block, so all blocks in a stratum start from the same index.
    """
    require_non_negative("beta", beta)
    require_positive("tau0", tau0)
    require_int("epoch", epoch, low=0)
    keyed = assign_blocks(ratings, num_blocks).selectExpr(
        f"stratum * {num_blocks} + user_block AS block", *RATING_COLUMNS
    )
    numbered = add_row_number(keyed, ["block", *RATING_COLUMNS], "position")
    block_starts = aggregate(numbered, ["block"], "min(position) AS first")
    block_offsets = block_starts.selectExpr(
        "block",
        f"min(first) OVER (PARTITION BY block DIV {num_blocks}) - first - 1 AS shift",
    )
    epoch_offset = epoch and epoch * numbered.count()
    index_expr = f"({epoch_offset} + position + shift)"
    return lookup(numbered, block_offsets).selectExpr(
        f"block DIV {num_blocks} AS stratum",
        f"block % {num_blocks} AS user_block",
        f"{index_expr} AS update_index",
        *RATING_COLUMNS,
        f"pow({double_literal(tau0)} + {index_expr}, {double_literal(-beta)}) AS step",
    )


def block_load_report(ratings: DataFrame, grid_sizes: Sequence[int]) -> DataFrame:
    """Return block load statistics for each grid size and stratum.

    An iteration takes as long as its largest block, so ``imbalance`` is the slowdown factor
    relative to evenly loaded blocks.
    """
    for size in grid_sizes:
        require_int("num_blocks", size, low=1)
    sizes = sorted(set(grid_sizes))
    block_counts = aggregate(
        ratings.selectExpr(
            "*", f"explode(array({', '.join(f'{s}L' for s in sizes)})) AS size"
        ),
        [
            "size AS num_blocks",
            f"{stratum_expr('size')} AS stratum",
            block_expr("user_id", "size"),
        ],
        "count(*) AS n",
    )
    all_strata = create_local_dataframe(
        ratings.sparkSession,
        [(size, stratum, 0) for size in sizes for stratum in range(size)],
        "num_blocks bigint, stratum bigint, n bigint",
    )
    return aggregate(
        union_all([block_counts.select(all_strata.columns), all_strata]),
        ["num_blocks", "stratum"],
        "sum(n) AS n_ratings",
        "count_if(n > 0) AS n_filled_blocks",
        "max(n) AS max_block_ratings",
        "try_divide(max(n) * num_blocks, sum(n)) AS imbalance",
    )


def approx_distinct_ids_per_block(ratings: DataFrame, num_blocks: int) -> DataFrame:
    """Return each block's rating count and HyperLogLog estimates of distinct users and items."""
    return aggregate(
        assign_blocks(ratings, num_blocks),
        ["user_block", "item_block"],
        "count(*) AS n_ratings",
        f"hll_sketch_estimate(hll_sketch_agg(user_id, {SKETCH_BITS})) AS n_users",
        f"hll_sketch_estimate(hll_sketch_agg(item_id, {SKETCH_BITS})) AS n_items",
    )
