"""Document fingerprinting with content-defined chunking.

A rolling gear hash is computed over the UTF-8 bytes of a text, and a chunk ends where the hash
falls below a threshold. As in FastCDC (Xia et al., 2016), chunk sizes are normalised: the threshold
is strict below the normal size and lenient above it. A boundary depends only on the bytes just
before it, so an edit changes only the surrounding chunks, however far it shifts the rest.

A fingerprint is the sorted set of a text's chunks. Each chunk is encoded as one ``bigint``: 48 bits
of its digest followed by its 16-bit length, which is used as its weight.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from stratafit.llm.ragged import Ragged, splitmix64_mix
from stratafit.llm.texts import map_texts
from stratafit.validation import require_int

# The window size equals the hash width in bits: a byte is shifted out after this many steps.
WINDOW_BYTES = 16
GEAR_TABLE = (splitmix64_mix(np.arange(1, 257, dtype=np.uint64)) >> 48).astype(
    np.uint16
)
NORMALISATION_LEVEL = 4
LENGTH_MASK = 0xFFFF


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker with chunk sizes in bytes.

    Fingerprints are comparable only if they were computed with the same sizes.
    """

    smallest: int = 16
    normal: int = 40
    largest: int = 160

    def __post_init__(self) -> None:
        require_int("smallest", self.smallest, low=WINDOW_BYTES)
        require_int("normal", self.normal, low=self.smallest)
        require_int("largest", self.largest, self.normal, LENGTH_MASK)

    def fingerprint(self, text: Column | str) -> Column:
        """Return the full text's ``array<bigint>`` fingerprint; empty for a null or empty text."""

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            fingerprints = [
                sorted(set(map(_encode_chunk, chunks))) for chunks in self.split(texts)
            ]
            return pa.array(fingerprints, pa.list_(pa.int64()))

        return map_texts(text, compute_fingerprints, "array<bigint>")

    def split(self, texts: pa.Array) -> Iterator[list[bytes]]:
        """Yield the chunks of each text. Only the last chunk may be shorter than ``smallest``."""
        text_bytes = Ragged.from_strings(texts)
        hashes = _compute_gear_hashes(text_bytes.values)
        data = text_bytes.values.tobytes()
        strict_matches = (
            hashes < (1 << WINDOW_BYTES) // (self.normal * NORMALISATION_LEVEL)
        ).tobytes()
        lenient_matches = (
            hashes < (1 << WINDOW_BYTES) * NORMALISATION_LEVEL // self.normal
        ).tobytes()
        for start, end in pairwise(text_bytes.offsets.tolist()):
            chunks = []
            while start < end:
                base = start - 1
                boundary = (
                    strict_matches.find(1, base + self.smallest, base + self.normal) + 1
                    or lenient_matches.find(1, base + self.normal, base + self.largest)
                    + 1
                    or start + self.largest
                )
                chunks.append(data[start : min(boundary, end)])
                start = boundary
            yield chunks


def fingerprint_documents(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Add a ``fingerprint`` column to the documents, replacing any existing column of that name.

    Each row is processed independently using only ``text``, so identical texts get identical
    fingerprints, duplicate rows are preserved, and no shuffle is needed.
    """
    return docs.withColumn("fingerprint", chunker.fingerprint("text"))


def containment_score(query: Column, reference: Column) -> Column:
    """Return the fraction (0 to 1) of ``query``'s chunk bytes in chunks shared with ``reference``.

    An empty fingerprint scores 1 against an empty one and 0 against any other.
    """
    ratio = F.try_divide(
        _total_chunk_bytes(F.array_intersect(query, reference)),
        _total_chunk_bytes(query),
    )
    return F.coalesce(ratio, (query == reference).cast("double"))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Serialize a fingerprint as comma-separated hexadecimal values, for storage outside Spark."""
    return F.array_join(F.transform(fingerprint, F.hex), ",")


def _total_chunk_bytes(fingerprint: Column) -> Column:
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        fingerprint, zero, lambda acc, chunk: acc + chunk.bitwiseAND(LENGTH_MASK)
    )


def _encode_chunk(chunk: bytes) -> int:
    return (xxh3_64_intdigest(chunk) & ~LENGTH_MASK | len(chunk)) - (1 << 63)


def _compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every byte, doubling the window each pass."""
    hashes, window_size = GEAR_TABLE[data], 1
    while window_size < WINDOW_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes
