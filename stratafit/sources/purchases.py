"""Derive implicit ratings from order history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.functions.vectors import is_finite
from stratafit.plans.joins import lookup
from stratafit.plans.summaries import aggregate

UNITS_PER_STAR = 10
MAX_STARS = 5


def derive_purchase_ratings(orders_df: DataFrame, lineitem_df: DataFrame) -> DataFrame:
    """Derive one rating per customer and part from the largest quantity purchased.

    The rating is one star per ten units, rounded up and clamped to 1-5. Source keys are 0-based,
    so they are incremented to give valid 1-based matrix indices.
    """
    valid_lineitem_df = lineitem_df.filter(
        f"l_partkey IS NOT NULL AND {is_finite('l_quantity')}"
    )
    order_customers_df = orders_df.select(
        F.col("o_orderkey").alias("l_orderkey"), "o_custkey"
    )
    stars_expr = (
        f"least(greatest(max(l_quantity) / {UNITS_PER_STAR}, 1D), {MAX_STARS}D)"
    )
    return aggregate(
        lookup(valid_lineitem_df, order_customers_df).filter("o_custkey IS NOT NULL"),
        ["o_custkey + 1 AS user_id", "l_partkey + 1 AS item_id"],
        f"double(ceil({stars_expr})) AS rating",
    )
