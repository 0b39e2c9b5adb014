"""Word shingles and their b-bit MinHash sketches (Li and König, WWW 2010)."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from stratafit.errors import InvalidArgumentError
from stratafit.functions.arrays import to_lists
from stratafit.llm.ragged import (
    Ragged,
    concat_ranges,
    distinct,
    lengths_to_offsets,
    splitmix64_mix,
)
from stratafit.llm.texts import hash_words, split_words
from stratafit.validation import require_int, require_positive

SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, bands array<bigint>, signature array<bigint>"
)

# Number of shingles passed through all hash functions at once, sized to fit the CPU cache.
SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and sketching for near-duplicate detection.

    A text is represented as its set of ``shingle_words``-word shingles, after splitting on ASCII
    whitespace and lowercasing A to Z. A shorter text forms a single shingle. Two texts are near
    duplicates if the Jaccard similarity of their sets is at least ``threshold``.

    The signature keeps the low ``bits`` bits of each of the ``hashes`` MinHash values. The LSH
    banding and the similarity cutoff are derived from ``miss_rate``, which bounds each filter's
    false negative rate for a pair exactly at the threshold. The rate is far lower for more similar
    pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 256
    bits: int = 2
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        require_int("shingle_words", self.shingle_words, low=1)
        require_positive("threshold", self.threshold, high=1)
        require_int("hashes", self.hashes, 64, 1024)
        require_int("bits", self.bits, 1, 32)
        require_positive("miss_rate", self.miss_rate, high=0.5)
        if self.hashes % 64:
            raise InvalidArgumentError(
                f"hashes must be a multiple of 64, not {self.hashes}"
            )
        if (1 - self.threshold) ** self.hashes > self.miss_rate:
            raise InvalidArgumentError("this threshold and miss_rate need more hashes")

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The LSH ``(bands, rows)``, with the most rows per band that satisfy ``miss_rate``."""
        return next(
            (bands, rows)
            for rows in range(self.hashes, 0, -1)
            for bands in range(1, self.hashes // rows + 1)
            if (1 - self.threshold**rows) ** bands <= self.miss_rate
        )

    @cached_property
    def least_estimate(self) -> float:
        """The estimated-similarity cutoff, with a false negative rate of at most ``miss_rate``."""
        p_match = self.threshold + (1 - self.threshold) / 2**self.bits
        n = self.hashes
        pmf = (
            math.comb(n, k) * p_match**k * (1 - p_match) ** (n - k)
            for k in range(n + 1)
        )
        return self._corrected(sum(tail <= self.miss_rate for tail in accumulate(pmf)))

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def is_linked(
        self, intersection: np.ndarray | int, union: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check whether ``intersection / union`` meets the threshold, using integer arithmetic."""
        return self.ratio[1] * intersection >= self.ratio[0] * union

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of signature pairs by counting mismatched values."""
        bit_planes = (
            (left ^ right)
            .view(np.uint64)
            .reshape(len(left), self.bits, self.hashes // 64)
        )
        mismatches = np.bitwise_count(np.bitwise_or.reduce(bit_planes, axis=1)).sum(
            axis=1, dtype=int
        )
        return self._corrected(self.hashes - mismatches)

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's shingle count, shingle set digest, LSH band keys and signature.

        The signature is packed by bit plane: bit 0 of all MinHash values, then bit 1, and so on.
        """
        shingle_sets = self._hashed(texts)
        min_hashes = self._minima(shingle_sets)
        bands, rows = self.banding
        band_keys = min_hashes[:, : bands * rows].reshape(-1, bands, rows).sum(axis=2)
        bit_planes = np.hstack(
            [(min_hashes >> bit & 1).astype(bool) for bit in range(self.bits)]
        )
        columns = {
            "n_shingles": pa.array(
                [len(shingles) for shingles in shingle_sets], pa.int64()
            ),
            "digest": pa.array(
                [xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()
            ),
            "bands": to_lists(band_keys.view(np.int64)),
            "signature": to_lists(np.packbits(bit_planes, axis=1).view(np.int64)),
        }
        return pa.record_batch(columns).to_struct_array()

    def hashed_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the shingle sets as 64-bit hashes, which are comparable across tasks."""
        return pa.array(
            [shingles.view(np.int64) for shingles in self._hashed(texts)],
            pa.list_(pa.int64()),
        )

    def exact_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the shingle sets as collision-free integer ids, comparable within this call."""

        def encode_pairs(keys: np.ndarray, word_codes: np.ndarray) -> np.ndarray:
            return (
                pc.dictionary_encode(keys << 32 | word_codes)
                .indices.to_numpy()
                .astype(np.int64)
            )

        return self._sets(
            texts, lambda words: np.arange(1, len(words) + 1), encode_pairs
        )

    def _corrected(self, matches: np.ndarray | int) -> np.ndarray | float:
        """Convert a match count to a similarity, correcting for random b-bit collisions."""
        p_collision = 2.0**-self.bits
        return (matches / self.hashes - p_collision) / (1 - p_collision)

    def _hashed(self, texts: pa.Array) -> list[np.ndarray]:
        return self._sets(
            texts,
            hash_words,
            lambda keys, word_codes: splitmix64_mix(keys) + word_codes,
        )

    def _sets(
        self,
        texts: pa.Array,
        encode_words: Callable[[pa.Array], np.ndarray],
        combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> list[np.ndarray]:
        """Build shingle sets, combining each shingle's word codes into one key (0 is padding)."""
        words = split_words(pc.ascii_lower(texts))
        encoded = words.values.dictionary_encode()
        offsets = words.offsets.to_numpy()
        codes = encode_words(encoded.dictionary)[encoded.indices.to_numpy()]
        lengths = np.diff(offsets)
        counts = np.maximum(lengths - self.shingle_words + 1, lengths > 0)
        starts = concat_ranges(offsets[:-1], counts)
        text_ends = np.repeat(offsets[1:], counts)
        keys = codes[starts]
        for positions in (starts + step for step in range(1, self.shingle_words)):
            keys = combine(
                keys, codes.take(positions, mode="clip") * (positions < text_ends)
            )
        return [
            distinct(shingles) for shingles in Ragged(keys, lengths_to_offsets(counts))
        ]

    def _minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash values, rehashed so that all bits are uniform."""
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(2**32, size=self.hashes, dtype=np.uint32) | 1
        salts = rng.integers(2**64, size=self.hashes, dtype=np.uint64)
        min_hashes = np.full((len(shingle_sets), self.hashes), 2**32 - 1, np.uint32)
        for running_min, shingles in zip(min_hashes, shingle_sets):
            base_hashes = (shingles >> 32).astype(np.uint32)[:, None] | 1
            for start in range(0, len(base_hashes), SHINGLE_BATCH_SIZE):
                hashed = base_hashes[start : start + SHINGLE_BATCH_SIZE] * multipliers
                np.minimum(running_min, hashed.min(axis=0), out=running_min)
        return splitmix64_mix(min_hashes + salts)
