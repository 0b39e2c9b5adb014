"""Bloom filter joins that filter wide rows by key without shuffling rows that cannot match."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafit.plans.joins import max_broadcast_rows
from stratafit.plans.sizing import ceil_div

# Each key sets one bit in every word of its block.
BLOOM_WORD_COLUMNS = tuple(f"_filter_word_{i}" for i in range(8))
# At this load factor the false positive rate is below 1 in 10,000.
KEYS_PER_BLOCK = 16
# Always allow this many blocks (16 MiB of bits), however low the broadcast threshold is.
MIN_BLOCK_LIMIT = 1 << 18


def filter_blocks(spark: SparkSession, keys: int) -> int:
    """Return the number of Bloom filter blocks for ``keys`` keys, capped by the broadcast limit."""
    max_blocks = max(
        MIN_BLOCK_LIMIT, max_broadcast_rows(spark, len(BLOOM_WORD_COLUMNS))
    )
    return min(max_blocks, max(1, ceil_div(keys, KEYS_PER_BLOCK)))


class BloomKeyFilter:
    """Semi and anti joins against ``keys``, using all of its columns as the join key.

    A split-block Bloom filter is sized from the key count and broadcast, and only rows that pass
    it reach the exact join. Hitting the size cap increases false positives but never changes the
    result. Rows with a null in the join key never match. ``keys`` is read more than once, so it
    should be materialized.
    """

    def __init__(self, keys: DataFrame):
        self._key = [F.col(field.name).cast(field.dataType) for field in keys.schema]
        self._keys = keys.toDF(*(f"_filter_key_{i}" for i in range(len(self._key))))
        self._size = filter_blocks(keys.sparkSession, keys.count())
        (block, bit_positions), one = self._slot(), F.lit(1).cast("bigint")
        words = (
            F.bit_or(F.call_function("shiftleft", one, position))
            for position in bit_positions
        )
        self._blocks = F.broadcast(
            keys.groupBy(block).agg(*words).toDF("_filter_block", *BLOOM_WORD_COLUMNS)
        )

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``keys`` (semi join)."""
        return self._join(self.possible(rows), "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in ``keys`` (anti join)."""
        return self.ruled_out(rows).union(self._join(self.possible(rows), "left_anti"))

    def possible(self, rows: DataFrame) -> DataFrame:
        """Return all matching rows plus any false positives, without a shuffle."""
        return self._probe(rows, "left_semi")

    def ruled_out(self, rows: DataFrame) -> DataFrame:
        """Return the rows rejected by the Bloom filter, the complement of :meth:`possible`."""
        return self._probe(rows, "left_anti")

    def _slot(self) -> tuple[Column, list[Column]]:
        """Return a key's block index and its bit position in each word of that block."""
        key_hash = F.xxhash64(*self._key)
        shifted_hashes = (
            F.shiftright(F.xxhash64(key_hash), 6 * i)
            for i in range(len(BLOOM_WORD_COLUMNS))
        )
        return F.pmod(key_hash, F.lit(self._size)), [
            bits.bitwiseAND(63).cast("int") for bits in shifted_hashes
        ]

    def _probe(self, rows: DataFrame, how: str) -> DataFrame:
        block, bit_positions = self._slot()
        bit_checks = (
            F.getbit(word, position) == 1
            for word, position in zip(BLOOM_WORD_COLUMNS, bit_positions)
        )
        return rows.join(
            self._blocks, reduce(and_, bit_checks, F.col("_filter_block") == block), how
        )

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        join_conditions = [
            key_col == self._keys[i] for i, key_col in enumerate(self._key)
        ]
        return rows.join(self._keys, join_conditions, how)
