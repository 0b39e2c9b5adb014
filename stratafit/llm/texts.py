"""Utilities for processing text columns in Arrow batches: slicing, word splitting and caching."""

import inspect
import pickle
import string
import weakref
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from stratafit.llm.ragged import Ragged, iter_row_slices
from stratafit.session import BATCH_BYTES, SMALL_BATCH_BYTES

State = TypeVar("State")

# Maximum amount of text a task processes at once, unless a single document is larger.
MAX_SLICE_BYTES = 2 << 20

# Cache capacity in words, and the byte budget per word. Longer words count as multiple entries.
MEMO_WORDS, MEMO_WORD_BYTES = 400_000, 20


def byte_class(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is True for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


NOT_SPACE = ~byte_class(string.whitespace.encode())
LETTER_OR_NON_ASCII = byte_class(string.ascii_letters.encode() + bytes(range(128, 256)))


def sanitize_text(text: Column | str) -> Column:
    """Normalize text for all operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Apply the Arrow batch size limit from ``session.DEFAULT_SPARK_CONF`` if none is set.

    Spark defaults to 10,000 rows per batch. For documents, that means hundreds of megabytes of
    off-heap buffers per executor.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, SMALL_BATCH_BYTES)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized ``text``, so other columns cannot conflict."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Release unused Arrow memory from earlier batches and return size-bounded row slices."""
    pa.default_memory_pool().release_unused()
    return iter_row_slices(Ragged.from_strings(texts).offsets, MAX_SLICE_BYTES)


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to slices of sanitized text, giving a column of SQL type ``return_type``."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_in_slices, return_type)(sanitize_text(text))


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> pa.ListArray:
    """Split each text into words (maximal runs of ``word_bytes``), returned as binary values."""
    content = Ragged.from_strings(texts)
    in_word = word_bytes[content.values]
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[content.offsets] = False
    is_word_start = in_word & ~prev_in_word[:-1]
    word_data = content.values[in_word]
    words = Ragged(
        word_data, np.append(np.flatnonzero(is_word_start[in_word]), len(word_data))
    )
    list_offsets = np.searchsorted(np.flatnonzero(is_word_start), content.offsets)
    return pa.ListArray.from_arrays(
        pa.array(list_offsets, pa.int32()), words.to_binary()
    )


def split_lowercase_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase words, dropping digits and ASCII punctuation."""
    return split_words(pc.utf8_lower(texts), LETTER_OR_NON_ASCII)


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return map_texts(
        text, lambda texts: split_words(texts).value_lengths().cast("int64"), "bigint"
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each binary value."""
    return np.fromiter(
        map(xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)), np.uint64
    )


class WordCache:
    """Bounded LFU cache that applies an expensive function once per distinct word.

    Most words in a text have been seen before. Lookups binary-search the sorted hashes and then
    compare the words, so hash collisions cannot affect results. The cache size does not grow with
    the input.
    """

    def __init__(
        self, func: Callable[[pa.Array], pa.Array], capacity: int = MEMO_WORDS
    ):
        # A reference cycle with the cache's owner would keep both in the worker long after the job.
        is_method = inspect.ismethod(func)
        self._compute = weakref.WeakMethod(func) if is_method else lambda: func
        self._capacity = capacity
        # The sentinel word is never evicted, so every lookup has a row to compare against.
        self._words = pa.array([b"a"])
        self._results = func(self._words)
        self._uses = np.zeros(1, np.int64)
        self._hashes = hash_words(self._words)
        self._rows = np.zeros(1, np.int32)

    def look_up(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the results for the distinct words, and each input word's index into them."""
        if max(len(self._words), self._words.nbytes / MEMO_WORD_BYTES) > self._capacity:
            self._forget_rare_words()
        encoded = words.dictionary_encode()
        hashes = hash_words(encoded.dictionary)
        order = np.argsort(hashes)
        rows = np.empty(len(order), np.int32)
        rows[order] = self._find_or_add(encoded.dictionary.take(order), hashes[order])
        codes = encoded.indices.to_numpy()
        self._uses[rows] += np.bincount(codes)
        return self._results.take(rows), codes

    def _find_or_add(self, words: pa.Array, sorted_hashes: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(self._hashes, sorted_hashes)
        rows = self._rows.take(positions, mode="clip")
        is_new = pc.not_equal(self._words.take(rows), words).to_numpy(
            zero_copy_only=False
        )
        new_words = words.filter(is_new)
        rows[is_new] = len(self._words) + np.arange(len(new_words))
        self._results = pa.concat_arrays([self._results, self._compute()(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        self._uses = np.pad(self._uses, (0, len(new_words)))
        self._hashes = np.insert(self._hashes, positions[is_new], sorted_hashes[is_new])
        self._rows = np.insert(self._rows, positions[is_new], rows[is_new])
        return rows

    def _forget_rare_words(self) -> None:
        order = np.argsort(-self._uses, kind="stable")
        weights = np.maximum(
            1, (Ragged.from_strings(self._words).lengths + 4) / MEMO_WORD_BYTES
        )
        keep_mask = np.arange(len(order)) == 0
        keep_mask[order[np.cumsum(weights[order]) <= 0.75 * self._capacity]] = True
        index_mask = keep_mask[self._rows]
        new_rows = np.cumsum(keep_mask, dtype=np.int32) - 1
        self._hashes, self._rows = (
            self._hashes[index_mask],
            new_rows[self._rows[index_mask]],
        )
        self._words, self._results = self._words.filter(
            keep_mask
        ), self._results.filter(keep_mask)
        self._uses = self._uses[keep_mask]


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], State]
) -> Callable[[], State]:
    """Return a getter for use in tasks that calls ``factory`` once per Python worker, not per task.

    ``factory`` is broadcast along with any vocabulary or model it references.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_state() -> State:
        if "state" not in broadcast.value:
            broadcast.value["state"] = pickle.loads(broadcast.value["build"])()
        return broadcast.value["state"]

    return get_state
