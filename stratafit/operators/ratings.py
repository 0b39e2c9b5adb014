"""Operators on a table of ``(user_id, item_id, rating)``.

A rating is *valid* if it has both ids and a finite value. Everything downstream of
:func:`filter_valid_ratings` expects valid rows. Duplicates are separate observations, and a rating
of 0 is an observed value like any other.
"""

from pyspark.sql import DataFrame

from stratafit.functions.vectors import is_finite, double_literal
from stratafit.model import SIDES
from stratafit.plans.concurrency import parallel_map
from stratafit.plans.joins import lookup
from stratafit.plans.lineage import materialize
from stratafit.plans.numbering import add_row_number
from stratafit.plans.summaries import aggregate, combine_single_rows, union_all
from stratafit.storage.quarantine import Quarantine
from stratafit.storage.versions import publish_table

CELL_KEY = ("user_id", "item_id")
RATING_COLUMNS = (*CELL_KEY, "rating")
IS_VALID_RATING = (
    f"(user_id IS NOT NULL AND item_id IS NOT NULL AND {is_finite('rating')})"
)
HAS_NON_POSITIVE_ID = "(user_id < 1 OR item_id < 1)"


def find_invalid_ratings(df: DataFrame) -> DataFrame:
    """Return the invalid rows with an added ``reason`` column."""
    reason = (
        "IF(user_id IS NULL OR item_id IS NULL, 'missing_id', 'bad_rating') AS reason"
    )
    return df.filter(f"{IS_VALID_RATING} IS NOT TRUE").selectExpr("*", reason)


def filter_valid_ratings(
    df: DataFrame, quarantine: Quarantine | None = None
) -> DataFrame:
    """Return rows with both ids and a finite rating, optionally quarantining the rest."""
    if quarantine:
        quarantine.take("ratings", find_invalid_ratings(df))
    return df.filter(IS_VALID_RATING)


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Return the valid rows of a feed, dropping duplicate deliveries of the same message."""
    return filter_valid_ratings(feed).select("feed_id", *RATING_COLUMNS).distinct()


def count_ratings_for_side(ratings: DataFrame, side: str) -> DataFrame:
    """Count ratings per id as ``(<side>_id, n_<side>)``, named for joining back to ratings."""
    return aggregate(ratings, [f"{side}_id"], f"count(*) AS n_{side}")


def count_ratings_by_id(ratings: DataFrame) -> DataFrame:
    """Count the ratings of every user and item as ``(side, id, n)``."""
    return union_all(
        aggregate(ratings, [f"{side}_id AS id"], "count(*) AS n").selectExpr(
            f"'{side}' AS side", "id", "n"
        )
        for side in SIDES
    )


def get_distinct_ids(ratings: DataFrame) -> DataFrame:
    """Return ``(side, id)`` for every user and item that needs a vector."""
    return count_ratings_by_id(ratings).drop("n")


def aggregate_cells(ratings: DataFrame) -> DataFrame:
    """Sum and count each cell's ratings as ``(user_id, item_id, value, n_obs)``."""
    return aggregate(ratings, CELL_KEY, "sum(rating) AS value", "count(*) AS n_obs")


def to_sparse_matrix(
    ratings: DataFrame, quarantine: Quarantine | None = None
) -> DataFrame:
    """Return :func:`aggregate_cells` with 0-based coordinates, excluding ids below 1."""
    if quarantine:
        low_id_df = ratings.filter(HAS_NON_POSITIVE_ID).selectExpr(
            "*", "'low_id' AS reason"
        )
        quarantine.take("ratings_with_low_ids", low_id_df)
    return aggregate_cells(ratings.filter(f"NOT {HAS_NON_POSITIVE_ID}")).selectExpr(
        "user_id - 1 AS row_idx", "item_id - 1 AS col_idx", "value", "n_obs"
    )


def sort_ratings(ratings: DataFrame) -> DataFrame:
    """Assign each rating a 1-based ``position``, ordered by user, item and rating."""
    return add_row_number(
        ratings.select(*RATING_COLUMNS), RATING_COLUMNS, "position"
    ).select("position", *RATING_COLUMNS)


def compact_ids(ratings: DataFrame, maps_path: str) -> DataFrame:
    """Add ``user_no`` and ``item_no``, contiguous 1-based indices assigned in id order.

    The two mapping tables are published under ``maps_path`` as ``users`` and ``items``, so results
    can be mapped back to the original ids.
    """

    def publish_id_map(side: str) -> DataFrame:
        ids = ratings.select(f"{side}_id").distinct()
        return publish_table(
            add_row_number(ids, ids.columns, f"{side}_no"), f"{maps_path}/{side}s"
        )

    id_maps = parallel_map(ratings.sparkSession, publish_id_map, SIDES)
    return lookup(ratings.select(*RATING_COLUMNS), *id_maps).select(
        *RATING_COLUMNS, "user_no", "item_no"
    )


def profile_ratings(df: DataFrame) -> DataFrame:
    """Compute one row of summary statistics in a single scan. The input may have invalid rows."""
    cell_stats = aggregate(
        df,
        [*CELL_KEY, f"{IS_VALID_RATING} AS is_usable"],
        "count(*) AS n",
        "sum(rating) AS total",
        "var_pop(rating) AS spread",
        "min(rating) < max(rating) AS conflicts",
    )
    cell_stats = materialize(cell_stats)
    valid_cells = cell_stats.filter("is_usable")
    mean = double_literal(valid_cells.selectExpr("sum(total) / sum(n)").first()[0] or 0)
    totals = combine_single_rows(
        cell_stats.selectExpr("coalesce(sum(n), 0) AS n_rows"),
        valid_cells.selectExpr("count(DISTINCT user_id) AS n_users"),
        valid_cells.selectExpr("count(DISTINCT item_id) AS n_items"),
        valid_cells.selectExpr(
            "coalesce(sum(n), 0) AS n_ratings",
            f"coalesce(sum(n) FILTER (WHERE {HAS_NON_POSITIVE_ID}), 0) AS n_low_id",
            "max(user_id) AS max_user_id",
            "max(item_id) AS max_item_id",
            "sum(total) / sum(n) AS mean_rating",
            f"sum(n * (spread + pow(total / n - {mean}, 2))) / sum(n) AS rating_variance",
            "count(*) AS n_cells",
            "count_if(n > 1) AS n_repeated_cells",
            "count_if(conflicts) AS n_conflicting_cells",
        ),
    )
    return totals.selectExpr(
        "n_rows",
        "n_ratings",
        "n_users",
        "n_items",
        "n_cells",
        "n_repeated_cells",
        "n_conflicting_cells",
        "n_low_id",
        "max_user_id",
        "max_item_id",
        "try_divide(n_cells, double(n_users) * n_items) AS density",
        "mean_rating",
        "rating_variance",
    )
