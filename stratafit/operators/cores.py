"""The k-core of the rating matrix, where each id has enough cells to determine its vector."""

from itertools import cycle, permutations
from typing import NamedTuple

from pyspark.sql import DataFrame

from stratafit.model import SIDES, join_by_id
from stratafit.operators.ratings import (
    CELL_KEY,
    count_ratings_by_id,
    count_ratings_for_side,
)
from stratafit.plans.joins import VectorTable, lookup
from stratafit.plans.lineage import materialize, observe_metrics, rewrite
from stratafit.plans.summaries import union_all
from stratafit.storage.filesystem import temporary_folder
from stratafit.validation import require_int


class _Degrees(NamedTuple):
    """Degrees of one side's remaining ids: ``strong`` ids meet the minimum, ``weak`` ids do not."""

    strong: VectorTable
    weak: VectorTable
    strong_cells: int


def compute_k_core(ratings: DataFrame, least_cells: int) -> DataFrame:
    """Return ``(side, id, n_cells, in_core, n_core_cells)`` for every rated id.

    The k-core is the largest set of users and items in which each has at least ``least_cells``
    distinct cells with other members. Ids below that degree are pruned, alternating between users
    and items, until neither side changes. Each iteration subtracts the pruned ids' cells from
    their neighbours' degrees. The cells are rewritten only once half of them have been pruned, so
    all rewrites combined are no larger than the initial copy, regardless of the iteration count.
    """
    require_int("least_cells", least_cells, low=1)
    with temporary_folder(ratings.sparkSession, "core") as temp_dir:
        cells = rewrite(ratings.select(*CELL_KEY).distinct(), temp_dir)
        core_degrees = union_all(
            degrees.selectExpr(
                f"'{side}' AS side", f"{side}_id AS id", f"n_{side} AS n_inside"
            )
            for side, degrees in _peel_to_core(cells, least_cells, temp_dir).items()
        )
        return materialize(
            join_by_id(count_ratings_by_id(cells), core_degrees, "left").selectExpr(
                "side",
                "id",
                "n AS n_cells",
                "n_inside IS NOT NULL AS in_core",
                "coalesce(n_inside, 0) AS n_core_cells",
            )
        )


def _peel_to_core(
    cells: DataFrame, least_cells: int, temp_dir: str
) -> dict[str, DataFrame]:
    """Return the ids in the k-core and their degrees within it, keyed by side."""
    stored_cell_count = cells.count()
    by_side = {
        side: _materialize_degrees(
            count_ratings_for_side(cells, side), least_cells, temp_dir
        )
        for side in SIDES
    }
    for iteration, (side, other_side) in enumerate(cycle(permutations(SIDES))):
        side_degrees = by_side[side]
        join_key = f"{other_side}_id"
        degree_col = f"n_{other_side}"
        if not side_degrees.weak.count:
            if iteration:
                break
            continue
        # Except on the first iteration, the other side's low-degree ids have already been pruned.
        remaining, low_degree, _ = by_side[other_side]
        if not iteration:
            remaining = VectorTable(
                remaining.table.union(low_degree.table),
                remaining.count + low_degree.count,
                width=1,
            )
        if 2 * side_degrees.strong_cells <= stored_cell_count:
            remaining_cells = lookup(cells, side_degrees.strong, remaining).filter(
                f"n_{side} + {degree_col} IS NOT NULL"
            )
            cells, stored_cell_count = (
                rewrite(remaining_cells.select(*CELL_KEY), temp_dir),
                side_degrees.strong_cells,
            )
            degrees = count_ratings_for_side(cells, other_side)
        else:
            pruned_cells = lookup(cells, side_degrees.weak).filter(
                f"n_{side} IS NOT NULL"
            )
            pruned_counts = count_ratings_for_side(
                pruned_cells, other_side
            ).withColumnRenamed(degree_col, "lost")
            degrees = remaining.table.join(pruned_counts, join_key, "left")
            degrees = degrees.selectExpr(
                join_key, f"{degree_col} - coalesce(lost, 0) AS {degree_col}"
            )
        by_side[other_side] = _materialize_degrees(degrees, least_cells, temp_dir)
    return {side: degrees.strong.table for side, degrees in by_side.items()}


def _materialize_degrees(
    degrees: DataFrame, least_cells: int, temp_dir: str
) -> _Degrees:
    degree_col = degrees.columns[1]
    meets_min_degree = f"{degree_col} >= {least_cells}"
    degrees, observation = observe_metrics(
        degrees,
        strong=f"count_if({meets_min_degree})",
        weak=f"count_if(NOT {meets_min_degree})",
        cells=f"coalesce(sum(if({meets_min_degree}, {degree_col}, 0)), 0)",
    )
    degrees = rewrite(degrees, temp_dir)
    metrics = observation.get
    return _Degrees(
        VectorTable(degrees.filter(meets_min_degree), metrics["strong"], width=1),
        VectorTable(
            degrees.filter(f"NOT {meets_min_degree}"), metrics["weak"], width=1
        ),
        metrics["cells"],
    )
