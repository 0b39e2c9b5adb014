"""Cluster vectors into segments with k-means.

Initial centroids come from the best of several k-means++ runs on a sample selected by hashing the
seed and the id. Lloyd iterations then run over all vectors until almost none would change segment.
The result is therefore independent of row order and partitioning.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.errors import NotConvergedError
from stratafit.functions.arrays import to_matrix
from stratafit.functions.vectors import sum_terms
from stratafit.plans.lineage import materialize
from stratafit.plans.sizing import ensure_parallelism
from stratafit.plans.summaries import aggregate, create_local_dataframe
from stratafit.search.index import label_vectors
from stratafit.validation import require_int, require_non_negative

SAMPLES_PER_SEGMENT = 256
SAMPLE_RUNS, SAMPLE_ROUNDS = 4, 30


def segment(
    vectors: DataFrame,
    rank: int,
    count: int,
    seed: int,
    tolerance: float = 0.02,
    max_rounds: int = 200,
) -> DataFrame:
    """Cluster ``(id, features)`` into ``count`` segments, or one per distinct vector if fewer.

    Returns ``(id, segment, sq_distance)``, where ``sq_distance`` is the squared distance to the
    segment's centroid. Equal vectors always share a segment. At most a ``tolerance`` fraction of
    the vectors is closer to another segment's centroid; ``NotConvergedError`` is raised if this is
    not reached within ``max_rounds`` iterations.
    """
    require_int("count", count, low=2)
    require_int("seed", seed)
    require_non_negative("tolerance", tolerance)
    points = materialize(ensure_parallelism(vectors.select("id", "features"), "id"))
    sample = points.orderBy(F.xxhash64(F.lit(seed), "id")).limit(
        SAMPLES_PER_SEGMENT * count
    )
    sample = to_matrix(sample.toArrow()["features"], rank)
    assignments = points.withColumn("segment", F.lit(0))
    if len(sample):
        rng = np.random.default_rng(seed % 2**64)
        candidates = [_cluster_sample(sample, count, rng) for _ in range(SAMPLE_RUNS)]
        initial_centres = min(
            candidates,
            key=lambda centres: _squared_distances(sample, centres).min(axis=1).sum(),
        )
        assignments = materialize(
            _run_lloyd_iterations(points, initial_centres, tolerance, max_rounds)
        )

    # k-means can leave segments empty. Fill each with the vector farthest from its centroid,
    # considering only segments that contain more than one distinct vector.
    distances_df, is_mixed = _with_distances(assignments, rank)
    while len(is_mixed) < count and any(is_mixed.values()):
        outlier = (
            distances_df.filter("is_mixed").orderBy(F.desc("sq_distance"), "id").first()
        )
        empty_segment = min(set(range(count)) - set(is_mixed))
        new_segment = F.when(
            F.col("features") == F.lit(outlier.features), empty_segment
        )
        assignments = assignments.withColumn(
            "segment", new_segment.otherwise(F.col("segment"))
        )
        distances_df, is_mixed = _with_distances(assignments, rank)
    return distances_df.selectExpr("id", "bigint(segment) AS segment", "sq_distance")


def _run_lloyd_iterations(
    points: DataFrame, centres: np.ndarray, tolerance: float, max_rounds: int
) -> DataFrame:
    """Run Lloyd's algorithm. Each iteration also counts the points the previous one misassigned."""
    rank = centres.shape[1]
    mean_expr = f"array({', '.join(f'avg(features[{f}])' for f in range(rank))})"
    assignments = points.withColumn("segment", F.lit(-1))
    for _ in range(max_rounds):
        nearest_df = assignments.withColumn(
            "nearest", label_vectors(partial(_find_nearest_centroids, centres), rank)
        )
        summary = aggregate(
            nearest_df,
            ["nearest"],
            mean_expr,
            "count(*)",
            "count_if(nearest != segment)",
        )
        labels, means, sizes, misassigned = zip(*summary.collect())
        if sum(misassigned) <= tolerance * sum(sizes) and sum(misassigned) < sum(sizes):
            return assignments
        assignments = nearest_df.drop("segment").withColumnRenamed("nearest", "segment")
        centres = centres.copy()
        centres[list(labels)] = means
    raise NotConvergedError(
        f"{sum(misassigned)} vectors still move after {max_rounds} rounds"
    )


def _cluster_sample(
    sample: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Return centroids for the sample, using k-means++ initialization and Lloyd iterations."""
    centres = sample[rng.integers(len(sample), size=1)]
    while (
        len(centres) < count
        and (sq_distances := _squared_distances(sample, centres).min(axis=1)).any()
    ):
        centres = np.vstack(
            [
                centres,
                sample[
                    np.argmax(sq_distances / rng.exponential(size=len(sq_distances)))
                ],
            ]
        )
    for _ in range(SAMPLE_ROUNDS):
        labels = _find_nearest_centroids(centres, sample)
        for label in np.unique(labels):
            centres[label] = sample[labels == label].mean(axis=0)
    return centres


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum(
        (point_col[:, None] - centre_col) ** 2
        for point_col, centre_col in zip(points.T, centres.T)
    )


def _find_nearest_centroids(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    return _squared_distances(points, centres).argmin(axis=1)


def _with_distances(
    assignments: DataFrame, rank: int
) -> tuple[DataFrame, dict[int, bool]]:
    """Add ``sq_distance``, and report whether each non-empty segment has differing vectors."""
    is_mixed_expr = " OR ".join(
        f"min(features[{f}]) < max(features[{f}])" for f in range(rank)
    )
    mean_exprs = ", ".join(f"avg(features[{f}])" for f in range(rank))
    segment_stats = aggregate(
        assignments, ["segment"], is_mixed_expr, f"array({mean_exprs})"
    ).collect()
    schema = "segment int, is_mixed boolean, mean array<double>"
    means = F.broadcast(
        create_local_dataframe(assignments.sparkSession, segment_stats, schema)
    )
    distance_expr = sum_terms(rank, lambda f: f"pow(features[{f}] - mean[{f}], 2)")
    distances_df = assignments.join(means, "segment").selectExpr(
        "*", f"{distance_expr} AS sq_distance"
    )
    return distances_df, {label: is_mixed for label, is_mixed, _ in segment_stats}
