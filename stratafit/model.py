"""The matrix factorization model: one factor vector per user and per item."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

SIDES = ("user", "item")
OTHER_SIDE = {"user": "item", "item": "user"}


@dataclass(frozen=True)
class Model:
    """User vectors ``w`` and item vectors ``h`` whose dot product predicts a rating.

    ``vectors`` has one row per ``side`` and ``id`` with ``features``, an array of ``rank``
    doubles. It may have additional columns, such as ``n``, the id's rating count.
    ``sizes`` is the number of vectors on each side, if they have been counted.
    """

    vectors: DataFrame
    rank: int
    sizes: Mapping[str, int] | None = None

    def side(self, side: str) -> DataFrame:
        """Return the rows of one side, without the ``side`` column."""
        return self.vectors.filter(f"side = '{side}'").drop("side")

    def users(self) -> DataFrame:
        """Return the user vectors as ``(user_id, w)``, ready to join to ratings."""
        return self.side("user").selectExpr("id AS user_id", "features AS w")

    def items(self) -> DataFrame:
        """Return the item vectors as ``(item_id, h)``, ready to join to ratings."""
        return self.side("item").selectExpr("id AS item_id", "features AS h")

    def elements(self, *extra_columns: str) -> DataFrame:
        """Return one row per vector element: ``(side, id, factor, *extra_columns, value)``."""
        return explode_factors(
            self.vectors, "features", "side", "id", "factor", *extra_columns, "value"
        )


def explode_factors(df: DataFrame, vector_col: str, *columns: str) -> DataFrame:
    """Explode a vector to one row per element; ``columns`` may use ``factor`` and ``value``."""
    # Without "outer", Spark would evaluate each vector a second time to check whether it is empty.
    elements = df.selectExpr(
        "*", f"posexplode_outer({vector_col}) AS (position, value)"
    )
    return elements.selectExpr("*", "bigint(position) AS factor").selectExpr(*columns)


def join_by_id(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on ``side`` and ``id``, one side at a time to reuse any existing partitioning by id."""
    users, items = (
        left.filter(f"side = '{side}'")
        .drop("side")
        .join(right.filter(f"side = '{side}'").drop("side"), "id", how)
        .selectExpr(f"'{side}' AS side", "*")
        for side in SIDES
    )
    return users.union(items)
