"""Measure the impact on each user and item of replacing one model with another."""

from pyspark.sql import DataFrame

from stratafit.functions.vectors import dot
from stratafit.model import OTHER_SIDE, SIDES, Model, join_by_id
from stratafit.operators.linalg import multiply, triangular_factor
from stratafit.operators.ratings import CELL_KEY
from stratafit.operators.recommend import recommend
from stratafit.plans.concurrency import parallel_map
from stratafit.plans.lineage import observe_counts, materialize
from stratafit.plans.summaries import aggregate, union_all

EXPOSURE_COLUMNS = ("n_previous", "n_current", "n_both")


def compute_release_impact(
    previous: Model, current: Model, ratings: DataFrame, k: int = 10
) -> DataFrame:
    """Join :func:`compute_exposure` and :func:`compute_prediction_shifts` for all ids in either model."""
    shifts = compute_prediction_shifts(previous, current)
    exposure = compute_exposure(previous, current, ratings, k)
    joined = shifts.join(exposure, ["side", "id"], "left").fillna(0, EXPOSURE_COLUMNS)
    return joined.select("side", "id", "status", *EXPOSURE_COLUMNS, "rms_change")


def compute_exposure(
    previous: Model, current: Model, ratings: DataFrame, k: int
) -> DataFrame:
    """Count the top-``k`` recommendations involving each ``(side, id)``, per model and in both."""

    def get_recommendations(is_current: bool) -> DataFrame:
        top_k = recommend(current if is_current else previous, ratings, "user", k)
        return top_k.selectExpr(*CELL_KEY, f"{is_current} AS is_current")

    recommendations = union_all(
        parallel_map(ratings.sparkSession, get_recommendations, [False, True])
    )
    # A user's recommendations are co-located, so partial aggregation shuffles one row per model.
    items_by_user = aggregate(
        recommendations,
        ["user_id"],
        "collect_list(IF(is_current, NULL, item_id)) AS old",
        "collect_list(IF(is_current, item_id, NULL)) AS new",
    )
    pairs = items_by_user.selectExpr(
        "*", "explode(array_union(old, new)) AS item_id"
    ).selectExpr(
        *CELL_KEY,
        "array_contains(old, item_id) AS was_made",
        "array_contains(new, item_id) AS is_made",
    )
    return aggregate(
        pairs.selectExpr(
            "*", "stack(2, 'user', user_id, 'item', item_id) AS (side, id)"
        ),
        ["side", "id"],
        "count_if(was_made) AS n_previous",
        "count_if(is_made) AS n_current",
        "count_if(was_made AND is_made) AS n_both",
    )


def compute_prediction_shifts(previous: Model, current: Model) -> DataFrame:
    """Return ``(side, id, status, rms_change)``, with status ``added``, ``dropped`` or ``kept``.

    For a kept id, ``rms_change`` is the root mean square change in its predictions over all kept
    ids of the other side, or null if there are none. The models may differ in rank, and their
    latent factors need not be aligned.

    No user-item cross join is needed. A prediction changes by
    ``dot([w, -w_previous], [h, h_previous])``, so with the second matrix decomposed as ``QR``, an
    id's squared changes sum to ``|R [w, -w_previous]|^2``.
    """
    previous_vectors, current_vectors = (
        model.vectors.selectExpr("side", "id", f"features AS {alias}")
        for model, alias in ((previous, "old"), (current, "new"))
    )
    status_expr = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'dropped' ELSE 'kept' END"
    joined = join_by_id(previous_vectors, current_vectors, "full").selectExpr(
        "side", "id", f"{status_expr} AS status", "concat(new, old) AS features"
    )
    is_kept = {side: f"(side = '{side}' AND status = 'kept')" for side in SIDES}
    joined, kept_counts = observe_counts(joined, **is_kept)
    joined, combined_rank = materialize(joined), current.rank + previous.rank

    def compute_rms_change(side: str) -> DataFrame:
        other_side = OTHER_SIDE[side]
        r_factor = triangular_factor(
            joined.filter(is_kept[other_side]), "features", combined_rank
        )
        signed_factor = r_factor * ([1] * current.rank + [-1] * previous.rank)
        projected = joined.filter(is_kept[side]).withColumn(
            "features", multiply("features", signed_factor.T)
        )
        mean_square_expr = f"try_divide({dot('features', 'features', combined_rank)}, {kept_counts.get[other_side]})"
        return projected.selectExpr(
            "side", "id", "status", f"sqrt({mean_square_expr}) AS rms_change"
        )

    return union_all(
        [
            *map(compute_rms_change, SIDES),
            joined.filter("status != 'kept'").drop("features"),
        ]
    )
