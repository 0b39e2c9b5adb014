"""Write ordered text as part files that preserve line order when sorted by name."""

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratafit.plans.sizing import ceil_div, cores
from stratafit.storage.filesystem import TaskFolder

# Part numbers are padded to five digits; beyond that, name order no longer matches line order.
MAX_PART_FILES = 100_000


def partition_by_id_range(df: DataFrame, max_id: int, ids_per_range: int) -> DataFrame:
    """Range-partition rows with ids from 1 to ``max_id`` and sort each partition by id.

    Range boundaries are fixed, so no sampling pass is needed. There is at least one range per core.
    """
    target_partitions = max(cores(df.sparkSession), ceil_div(max_id, ids_per_range))
    num_partitions = max(1, min(target_partitions, max_id, MAX_PART_FILES))
    partition_id = F.expr(
        f"int((id - 1) DIV {max(1, ceil_div(max_id, num_partitions))})"
    )
    return df.repartitionById(num_partitions, partition_id).sortWithinPartitions("id")


def write_ordered_lines(
    df: DataFrame,
    num_lines: int,
    line_col: Column,
    output_dir: str,
    lines_per_part: int,
) -> None:
    """Write ``num_lines`` lines ordered by ``id``, evaluating ``line_col`` after the shuffle."""
    partition_by_id_range(df, num_lines, lines_per_part).select(line_col).write.text(
        output_dir, lineSep="\n"
    )


def write_fragments(fragments_df: DataFrame, num_parts: int, output_dir: str) -> None:
    """Concatenate ``(part, place, bytes)`` rows into 0-indexed part files, ordered by ``place``.

    Use this for lines too large for a row. Each task only copies preformatted bytes, batch by batch.
    """

    def write_partition(
        task_folder: TaskFolder, batches: Iterator[pa.RecordBatch]
    ) -> None:
        if (first_batch := next(batches, None)) is not None:
            with task_folder.create(
                f"part-{first_batch['part'][0].as_py():09d}.txt"
            ) as file:
                for batch in chain([first_batch], batches):
                    file.writelines(fragment.as_buffer() for fragment in batch["bytes"])

    sorted_df = fragments_df.repartitionById(num_parts, "part").sortWithinPartitions(
        "place"
    )
    TaskFolder.fill(output_dir, sorted_df, write_partition)
