"""Predict cells of the rating matrix.

A cell is *known* if both its user and its item have a vector. Any other cell is predicted as 0,
consistent with the zero-filled dense matrices.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.functions.vectors import dot
from stratafit.model import OTHER_SIDE, SIDES, Model
from stratafit.operators.ratings import CELL_KEY, aggregate_cells
from stratafit.plans.joins import LookupJoiner, VectorTable, lookup
from stratafit.plans.lineage import materialize
from stratafit.plans.numbering import add_group_row_number
from stratafit.plans.sizing import parallelism
from stratafit.plans.summaries import aggregate

IDS_PER_BAND = 1_000


def get_vector_lookup(model: Model, side: str) -> DataFrame | VectorTable:
    """Return one side of the model as a vector lookup table."""
    table = model.users() if side == "user" else model.items()
    return VectorTable(table, model.sizes[side], model.rank) if model.sizes else table


def join_vectors(
    df: DataFrame, model: Model, keys_like: DataFrame | None = None
) -> DataFrame:
    """Add the vectors ``w`` and ``h`` to rows with ``user_id`` and ``item_id``; null if absent."""
    tables = (get_vector_lookup(model, side) for side in ("item", "user"))
    return LookupJoiner(df, keys_like).join_wide(*tables)


def score(df: DataFrame, model: Model, keys_like: DataFrame | None = None) -> DataFrame:
    """Add ``known`` and ``prediction`` to rows with ``user_id`` and ``item_id``."""
    return join_vectors(df, model, keys_like).selectExpr(
        *df.columns,
        "w IS NOT NULL AND h IS NOT NULL AS known",
        f"coalesce({dot('w', 'h', model.rank)}, 0) AS prediction",
    )


def predict(ratings: DataFrame, model: Model) -> DataFrame:
    """Apply :func:`score` and add each rating's ``residual``."""
    return score(ratings, model).selectExpr("*", "rating - prediction AS residual")


def rank_candidates(requests: DataFrame, model: Model) -> DataFrame:
    """Rank candidate items per request and user: known cells first, then by descending score."""
    candidates = requests.select("request_id", *CELL_KEY).dropna().distinct()
    scored = score(candidates, model).withColumnRenamed("prediction", "score")
    order_by = [F.desc("known"), F.desc("score"), "item_id"]
    return add_group_row_number(scored, ["request_id", "user_id"], order_by, "place")


def reconstruct(
    requests: DataFrame,
    ratings: DataFrame,
    model: Model,
    ids_per_band: int = IDS_PER_BAND,
) -> DataFrame:
    """Compare the dense submatrix of ``W @ H`` for each request's users and items to the ratings.

    ``observed`` is the sum of a cell's ratings, or 0 if it has none. Each submatrix is split into
    tiles of about ``ids_per_band`` ids per side, so a full-matrix request uses the whole cluster.
    """
    unpivoted_df = requests.selectExpr(
        "request_id", "stack(2, 'user', user_id, 'item', item_id)"
    )
    ids = materialize(unpivoted_df.toDF("request_id", "side", "id").dropna().distinct())
    count_exprs = (
        f"count_if(side = '{side}') DIV {ids_per_band} + 1 AS {side}_bands"
        for side in SIDES
    )
    band_counts = aggregate(ids, ["request_id"], *count_exprs).filter(
        "user_bands > 1 OR item_bands > 1"
    )

    def assign_tiles(side: str) -> DataFrame:
        side_ids = ids.filter(f"side = '{side}'").selectExpr(
            "request_id", f"id AS {side}_id"
        )
        other_side = OTHER_SIDE[side]
        return lookup(side_ids, band_counts, get_vector_lookup(model, side)).selectExpr(
            "* EXCEPT (user_bands, item_bands)",
            f"pmod(xxhash64({side}_id), coalesce({side}_bands, 1)) AS {side}_band",
            f"explode(sequence(0L, coalesce({other_side}_bands, 1) - 1)) AS {other_side}_band",
        )

    # The join expands few rows into many cells, so don't let input size set the partition count.
    tile_key = ["request_id", "user_band", "item_band"]
    n_partitions = parallelism(requests.sparkSession)
    users, items = (
        assign_tiles(side).repartition(n_partitions, *tile_key) for side in SIDES
    )
    cell_expr = "struct(user_id, item_id) AS cell"
    predictions = users.join(items, tile_key).selectExpr(
        "request_id",
        cell_expr,
        f"coalesce({dot('w', 'h', model.rank)}, 0) AS prediction",
    )
    observed = aggregate_cells(ratings).selectExpr(cell_expr, "value")
    return lookup(
        predictions, observed, keys_like=requests.selectExpr(cell_expr)
    ).selectExpr(
        "request_id",
        *(f"cell.{name}" for name in CELL_KEY),
        "coalesce(value, 0) AS observed",
        "prediction",
        "coalesce(value, 0) - prediction AS diff",
    )
