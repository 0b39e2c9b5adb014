"""Load-balanced assignment of ids to blocks, so that skewed ids do not cause stragglers."""

import heapq
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stratafit.model import SIDES
from stratafit.operators.ratings import count_ratings_by_id
from stratafit.plans.lineage import materialize, observe_metrics
from stratafit.plans.sizing import ceil_div, parallelism
from stratafit.plans.summaries import aggregate, create_local_dataframe, union_all
from stratafit.validation import require_int

# An id is heavy if its rating count exceeds this fraction of the mean block load. This also
# bounds how far a block can exceed its target load.
HEAVY_SHARE = 0.01


def balance_blocks(ratings: DataFrame, num_blocks: int) -> DataFrame:
    """Return a deterministic, load-balanced block assignment as ``(side, id, n, block)``.

    Heavy ids (at most 100 per block) are assigned greedily to the least-loaded block. The other
    ids are sorted by hash and fill each block's remaining capacity based on their cumulative load.
    """
    require_int("num_blocks", num_blocks, low=1)
    counts, observation = observe_metrics(
        count_ratings_by_id(ratings), total="coalesce(sum(n), 0) DIV 2"
    )
    counts = materialize(counts)
    total_ratings = observation.get["total"]
    is_heavy = f"n > {int(HEAVY_SHARE * total_ratings / num_blocks)}"

    # Bucket by the leading bits of the hash so the sort order is independent of the bucket count.
    bucket_bits = (4 * parallelism(ratings.sparkSession)).bit_length()
    light_ids = counts.filter(f"NOT {is_heavy}").selectExpr(
        "*", f"shiftright(xxhash64(id), {64 - bucket_bits}) AS bucket"
    )
    heavy_rows = counts.filter(is_heavy).collect()
    buckets = sorted(aggregate(light_ids, ["side", "bucket"], "sum(n) AS n").collect())

    heavy_assignments = []
    offset_rows = []
    boundaries = {}
    for side in SIDES:
        assignments, loads = _assign_heavy_ids(
            [row for row in heavy_rows if row.side == side], num_blocks
        )
        heavy_assignments += assignments
        boundaries[side] = ", ".join(
            f"{bound}L"
            for bound in accumulate(_remaining_capacity(loads, total_ratings))
        )
        side_buckets = [row for row in buckets if row.side == side]
        offsets = accumulate((row.n for row in side_buckets), initial=0)
        offset_rows += [
            (side, row.bucket, offset) for row, offset in zip(side_buckets, offsets)
        ]

    spark = ratings.sparkSession
    bucket_offsets = create_local_dataframe(
        spark, offset_rows, "side string, bucket bigint, start bigint"
    )
    cumulative_loads = light_ids.join(
        F.broadcast(bucket_offsets), ["side", "bucket"]
    ).selectExpr(
        "*",
        "start - n + sum(n) OVER (PARTITION BY side, bucket ORDER BY xxhash64(id), id) AS before",
        f"IF(side = 'user', array({boundaries['user']}), array({boundaries['item']})) AS borders",
    )
    block_id_expr = "bigint(size(filter(borders, border -> border <= before))) AS block"
    return union_all(
        [
            cumulative_loads.selectExpr("side", "id", "n", block_id_expr),
            create_local_dataframe(
                spark,
                heavy_assignments,
                "side string, id bigint, n bigint, block bigint",
            ),
        ]
    )


def _assign_heavy_ids(
    heavy_rows: Sequence[Row], num_blocks: int
) -> tuple[list[tuple], list[int]]:
    """Assign ids to the least-loaded block, heaviest first; return assignments and block loads."""
    heap = [(0, block) for block in range(num_blocks)]
    assignments = []
    for row in sorted(heavy_rows, key=lambda row: (-row.n, row.id)):
        load, block = heap[0]
        heapq.heapreplace(heap, (load + row.n, block))
        assignments.append((*row, block))
    return assignments, [load for load, _ in sorted(heap, key=lambda entry: entry[1])]


def _remaining_capacity(loads: Sequence[int], total_load: int) -> list[int]:
    """Return the load each block needs to reach a common target, or 0 if already above it."""
    num_open_blocks = len(loads)
    for load in sorted(loads, reverse=True):
        if load * num_open_blocks <= total_load:
            break
        total_load = total_load - load
        num_open_blocks = num_open_blocks - 1
    target_load = ceil_div(total_load, num_open_blocks)
    return [max(0, target_load - load) for load in loads]
