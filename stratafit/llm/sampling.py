"""Deterministic, size-bounded document sampling for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.errors import InvalidArgumentError
from stratafit.plans.summaries import aggregate, create_local_dataframe

# One row per class is collected to the driver and broadcast, so the number of classes is capped.
MAX_CLASSES = 1000

# Log-scale histogram bins for the hashes. Each bin is about 1% wider than the previous one.
HASH_BIN_EXPR = "floor(100 * ln(shiftrightunsigned(draw, 11) + 1))"


def sample_per_class(docs: DataFrame, label_col: str, max_per_class: int) -> DataFrame:
    """Sample at most ``max_per_class`` documents per non-null label, returning label and ``text``.

    The documents with the lowest id hashes are selected, so the sample does not depend on row order
    or partitioning. The cutoff is computed from a histogram of the hashes, so only the sampled texts
    are shuffled. Rows are deduplicated by id within each class, treating null ids as equal.
    """
    labeled = docs.filter(F.col(label_col).isNotNull())
    labeled = labeled.select(
        label_col, "text", F.xxhash64(F.col("doc_id").cast("bigint")).alias("draw")
    )
    bins = aggregate(
        labeled.drop("text").distinct(),
        [label_col, f"{HASH_BIN_EXPR} AS bin"],
        "count(*) AS n",
    )
    bins = bins.selectExpr(
        "*", f"sum(n) OVER (PARTITION BY {label_col} ORDER BY bin) AS taken"
    )
    cutoffs = aggregate(
        bins.filter(f"taken <= {max_per_class}"), [label_col], "max(bin)"
    ).take(MAX_CLASSES + 1)
    if len(cutoffs) > MAX_CLASSES:
        raise InvalidArgumentError(
            f"{label_col} has more than {MAX_CLASSES} different values"
        )
    schema = f"{label_col} {dict(labeled.dtypes)[label_col]}, cutoff bigint"
    cutoffs = F.broadcast(create_local_dataframe(docs.sparkSession, cutoffs, schema))
    sampled = labeled.join(cutoffs, label_col).filter(f"{HASH_BIN_EXPR} <= cutoff")
    return aggregate(sampled, [label_col, "draw"], "max(text) AS text").drop("draw")
