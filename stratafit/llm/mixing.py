"""Mix sources by target weight into shuffled, equal-sized shards.

1. Each source's documents are concatenated in a seeded random order, repeated for each epoch. The
   words up to the source's target are split into blocks, giving it an exact block quota. Documents
   are never split; each is assigned to the block that contains its midpoint.
2. A binary tree divides the quotas among the shards. At each node, one multivariate hypergeometric
   sample decides which blocks go left, equivalent to a global shuffle of the blocks. Samples are
   seeded per node, so each shard can traverse the tree independently with consistent results.
3. A shard's allocation from a source is an index range in a permutation of that source's blocks.
   The ranges are disjoint and exhaustive, so each block is sampled exactly once.
4. Documents are shuffled within each shard.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafit.errors import InvalidArgumentError
from stratafit.llm.ragged import concat_ranges, splitmix64_mix
from stratafit.llm.texts import word_count
from stratafit.plans.lineage import materialize
from stratafit.plans.numbering import add_running_total, window_row_number
from stratafit.plans.sizing import ceil_div, parallelism
from stratafit.plans.summaries import create_local_dataframe
from stratafit.validation import require_int, require_non_negative, require_positive

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# One row per source is collected and broadcast, so inputs with more sources are rejected.
MAX_SOURCES = 100_000
# NumPy's hypergeometric sampler requires a population below one billion.
MAX_BLOCKS = 900_000_000
FEISTEL_ROUNDS = 6

SOURCES_SCHEMA = (
    "source string, number int, source_start bigint, source_size bigint, target double"
)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for the number of words sampled per source and the shard layout.

    ``weights`` maps sources to weights, or is a function that builds that mapping from the sources
    sorted by code point, nulls last. Sources without a weight are excluded. The total target is
    ``volume`` times the corpus size. Each source is capped at ``max_epochs`` times its own size,
    and any shortfall is redistributed by weight. A mix of more than ``MAX_BLOCKS`` blocks raises an
    error that reports the required ``block_words``; that setting affects sharding but not which
    documents are sampled.
    """

    weights: Weights
    volume: float = 1.0
    max_epochs: float = 4.0
    block_words: int = 2048
    shard_blocks: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        require_non_negative("volume", self.volume)
        require_positive("max_epochs", self.max_epochs)
        require_int("block_words", self.block_words, low=1)
        require_int("shard_blocks", self.shard_blocks, low=1)
        require_int("seed", self.seed, 0, 2**31 - 1)

    def targets(self, sizes: Mapping[Source, int]) -> list[float]:
        """Return the target word count for each source, in the order of ``sizes``."""
        raw_weights = (
            self.weights(list(sizes)) if callable(self.weights) else self.weights
        )
        for weight in raw_weights.values():
            require_non_negative("a weight", weight)
        weights = {
            source: Fraction(raw_weights[source])
            for source in sizes
            if raw_weights.get(source)
        }
        budget = Fraction(self.volume) * sum(sizes.values())
        weight = sum(weights.values())
        targets = dict.fromkeys(sizes, 0)
        for source in sorted(
            weights, key=lambda source: sizes[source] / weights[source]
        ):
            max_words = Fraction(self.max_epochs) * sizes[source]
            targets[source] = min(max_words, budget * weights[source] / weight)
            budget = budget - targets[source]
            weight = weight - weights[source]
        return [float(target) for target in targets.values()]


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix. Both tables identify documents by ``doc_id`` and ``draw_key``.

    ``documents`` has one row per document, with its ``size``, ``source``, ``source_size`` and the
    source's ``target``. ``draws`` has one row per sampled occurrence, with its zero-based
    ``epoch``, ``shard`` and ``position`` within the shard.
    """

    documents: DataFrame
    draws: DataFrame


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Sample documents and assign them to shards, without shuffling any text.

    Each source ends up within half a document of its target, and the sample counts of its documents
    differ by at most one. The plan is deterministic for the same rows and seed on any cluster.

    Null is treated as a regular source. Documents without words, such as null texts, are never
    sampled. Rows are deduplicated on ``doc_id``, ``source`` and ``text``, so rows that only share
    an id remain distinct documents. An empty table produces an empty mix.
    """
    spark = docs.sparkSession
    size = word_count("text").alias("size")
    doc_sizes = docs.select(
        *_document_key_columns(config), F.col("source").cast("string"), size
    )
    doc_sizes = materialize(doc_sizes.distinct())
    source_sizes = _collect_source_sizes(doc_sizes)
    targets = config.targets(source_sizes)
    included_sizes = (
        size if target else 0 for size, target in zip(source_sizes.values(), targets)
    )
    rows = zip(
        source_sizes,
        count(),
        accumulate(included_sizes, initial=0),
        source_sizes.values(),
        targets,
    )
    sources = F.broadcast(create_local_dataframe(spark, rows, SOURCES_SCHEMA))
    documents = doc_sizes.withColumnRenamed("source", "own").join(
        sources, F.expr("own <=> source")
    )

    block_words = config.block_words
    min_block_words = math.ceil(sum(targets) / MAX_BLOCKS)
    if block_words < min_block_words:
        raise InvalidArgumentError(
            f"a mix of this size needs block_words of at least {min_block_words}"
        )
    quotas = np.array([math.ceil(target / block_words) for target in targets], np.int64)
    eligible = documents.drop("own", "source").filter("size > 0 AND target > 0")
    sampled = (
        add_running_total(eligible, ["number", "draw_key", "doc_id"], "size", "start")
        .selectExpr(
            "*", "explode(sequence(0L, ceil(target / source_size) - 1)) AS epoch"
        )
        .selectExpr(
            "*", "epoch * source_size + start - source_start + size / 2 AS middle"
        )
        .filter("middle < target")
        .withColumn("block", F.expr(f"floor(middle) DIV {block_words}"))
        .join(_assign_blocks_to_shards(spark, quotas, config), ["number", "block"])
    )
    position = (
        window_row_number(["shard"], [F.xxhash64("draw_key", "epoch"), "doc_id"]) - 1
    )
    return MixPlan(
        documents.select(
            "doc_id", "draw_key", "size", "source", "source_size", "target"
        ),
        sampled.select(
            "doc_id", "draw_key", "epoch", "shard", position.alias("position")
        ),
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, with the columns of ``docs`` and one row per sampled occurrence.

    Each partition holds complete shards in shuffled order. See :func:`plan_mix` for how nulls and
    duplicates are handled.
    """
    # Wrapping the id in a struct makes the join null-safe.
    join_key = F.struct("draw_key", "doc_id").alias("key")
    draws = plan_mix(docs, config).draws.select(join_key, "shard", "position")
    keyed_docs = docs.select(*_document_key_columns(config), F.struct("*").alias("row"))
    num_partitions = parallelism(docs.sparkSession)
    return (
        keyed_docs.select(join_key, "row")
        .dropDuplicates(["key"])
        .join(draws, "key")
        .repartitionById(num_partitions, F.expr(f"int(shard % {num_partitions})"))
        .sortWithinPartitions("shard", "position")
        .select("row.*")
    )


def compute_shard_allocation(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts allocated to earlier shards and to this shard."""
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low, high = 0, num_shards
    while high - low > 1:
        mid = (low + high) // 2
        left_capacity = total * mid // num_shards - total * low // num_shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_capacity)
        if shard < mid:
            quotas, high = left_quotas, mid
        else:
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
            low = mid
    return offsets, quotas


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` given by its key.

    A Feistel network permutes a domain rounded up to the next power of four, with cycle walking
    until the result is in range. The permutation is never materialized.
    """
    half_bits = (np.frexp(sizes)[1].astype(np.uint64) + 1) // 2
    indices, pending = indices.astype(np.uint64), np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = indices[pending] >> bits
        right = indices[pending] & mask
        for round_index in range(FEISTEL_ROUNDS):
            left, right = (
                right,
                left
                ^ splitmix64_mix(right + splitmix64_mix(keys[pending] + round_index))
                & mask,
            )
        indices[pending] = left << bits | right
        pending = pending[indices[pending] >= sizes[pending]]
    return indices.astype(np.int64)


def _document_key_columns(config: MixConfig) -> list[Column]:
    doc_id = F.col("doc_id").cast("bigint")
    content_cols = [F.col(name).cast("string") for name in ("source", "text")]
    return [
        doc_id,
        F.xxhash64(F.lit(config.seed), doc_id, *content_cols).alias("draw_key"),
    ]


def _collect_source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    totals = doc_sizes.groupBy("source").sum("size").orderBy(F.asc_nulls_last("source"))
    sizes = dict(totals.take(MAX_SOURCES + 1))
    if len(sizes) > MAX_SOURCES:
        raise InvalidArgumentError(
            f"there are more than {MAX_SOURCES} sources; group them first"
        )
    return sizes


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, config: MixConfig
) -> DataFrame:
    """Return ``(number, block, shard)`` for every block, where ``number`` is the source index."""
    num_shards = ceil_div(int(quotas.sum()), config.shard_blocks)
    seed = config.seed

    def sample_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = np.random.default_rng(seed).integers(
            2**64, size=len(quotas), dtype=np.uint64
        )
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            offsets, counts = compute_shard_allocation(quotas, num_shards, shard, seed)
            source_ids = np.repeat(np.arange(len(quotas), dtype=np.int32), counts)
            block_ids = permute(
                concat_ranges(offsets, counts), quotas[source_ids], keys[source_ids]
            )
            columns = {
                "number": source_ids,
                "block": block_ids,
                "shard": np.full(len(block_ids), shard),
            }
            yield pa.record_batch(columns)

    shard_ids = spark.range(
        num_shards, numPartitions=max(1, min(num_shards, parallelism(spark)))
    )
    # Avoid a broadcast: the output grows with the corpus, but the optimizer only sees shard ids.
    return shard_ids.mapInArrow(
        sample_blocks, "number int, block bigint, shard bigint"
    ).hint("merge")
