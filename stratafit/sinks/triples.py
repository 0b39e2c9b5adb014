"""Write ratings as headerless ``user,item,rating`` text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.functions.numbers import format_shortest
from stratafit.sources.text import scan_lines
from stratafit.storage.releases import draft, commit_release


def write_triples(ratings_df: DataFrame, path: str) -> DataFrame:
    """Publish valid ratings as triples that round-trip exactly, and return the written lines."""
    line_col = F.concat_ws(",", "user_id", "item_id", format_shortest("rating"))
    return _publish_lines(ratings_df.select(line_col), path)


def write_item_lines(accepted_df: DataFrame, path: str) -> DataFrame:
    """Publish accepted lines of per-item files as triples, preserving source number formatting."""
    field_exprs = (
        rf"btrim({field}_text, ' \t\r')" for field in ("user", "item", "rating")
    )
    return _publish_lines(
        accepted_df.selectExpr(f"concat_ws(',', {', '.join(field_exprs)})"), path
    )


def _publish_lines(lines_df: DataFrame, path: str) -> DataFrame:
    spark = lines_df.sparkSession
    commit_release(draft(spark, path, lines_df.write.option("lineSep", "\n").text))
    return scan_lines(spark, path)
