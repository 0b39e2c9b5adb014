"""Static range asymmetric numeral systems (Duda, 2013) with interleaved states (Giesen, 2014).

Token ids are split into blocks that share one frequency table but are otherwise independent. Within
a block, id ``i`` belongs to lane ``i mod NUM_LANES``, and all lanes write to one stream of 32-bit
words. Each step is vectorized with NumPy across all lanes of all blocks.
"""

import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stratafit.errors import StratafitError
from stratafit.llm.ragged import concat_ranges, lengths_to_offsets
from stratafit.llm.tokens import ID_TYPE
from stratafit.plans.sizing import ceil_div

NUM_LANES = 16
STATE_TYPE = np.dtype("<u8")
WORD_TYPE = np.dtype("<u4")

# Between steps, each state stays in the interval [STATE_LOWER_BOUND, 2 ** 63).
STATE_LOWER_BOUND = 1 << 31
# The table has about 2 ** SPARE_BITS slots per id, which keeps frequency quantization loss small.
SPARE_BITS = 6


class CorruptTokensError(StratafitError):
    """Raised when stored token ids do not decode to what was written."""


class FrequencyTable(NamedTuple):
    """Distinct ids in ascending order, with positive frequencies that sum to a power of two."""

    ids: np.ndarray
    frequencies: np.ndarray

    @staticmethod
    def of(ids: np.ndarray) -> "FrequencyTable":
        unique_ids, counts = np.unique(ids, return_counts=True)
        num_slots = 1 << min(len(unique_ids).bit_length() + SPARE_BITS, 30)
        frequencies = 1 + counts * (num_slots - len(unique_ids)) // len(ids)
        frequencies[counts.argmax()] += num_slots - frequencies.sum()
        return FrequencyTable(unique_ids, frequencies)

    def ranges(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each id's start slot and slot count, and the bit width of a slot index."""
        bounds = lengths_to_offsets(self.frequencies).astype(np.uint64)
        return bounds[:-1], np.diff(bounds), int(bounds[-1]).bit_length() - 1


class EncodedBlock(NamedTuple):
    """An encoded block. ``checkpoint`` holds each lane's initial state for decoding ``words``."""

    n_tokens: int
    checkpoint: bytes
    words: bytes
    crc32: int


def encode_blocks(
    ids: np.ndarray, table: FrequencyTable, block_tokens: int
) -> list[EncodedBlock]:
    """Encode ids in equal-sized blocks of about ``block_tokens``. Only the last may be shorter."""
    num_steps = ceil_div(len(ids), ceil_div(len(ids), block_tokens) * NUM_LANES)
    block_size = num_steps * NUM_LANES
    # Pad the last block with the most frequent id, the cheapest to encode. Decoding drops the padding.
    symbols = np.full(
        ceil_div(len(ids), block_size) * block_size,
        table.frequencies.argmax(),
        np.int32,
    )
    symbols[: len(ids)] = pc.index_in(pa.array(ids), pa.array(table.ids)).to_numpy()
    symbols = symbols.reshape(-1, num_steps, NUM_LANES)

    cum_freqs, freqs, scale_bits = table.ranges()
    states = np.full((len(symbols), NUM_LANES), STATE_LOWER_BOUND, STATE_TYPE)
    words = np.empty(symbols.shape, WORD_TYPE)
    is_written = np.empty(symbols.shape, bool)
    for step in reversed(range(num_steps)):
        symbol = symbols[:, step]
        freq = freqs.take(symbol)
        needs_renorm = states >= freq << (63 - scale_bits)
        words[:, step], is_written[:, step] = states, needs_renorm
        quotient, remainder = np.divmod(
            np.where(needs_renorm, states >> 32, states), freq
        )
        states = (quotient << scale_bits) + remainder + cum_freqs.take(symbol)

    id_chunks = np.split(
        ids.astype(ID_TYPE, copy=False), range(block_size, len(ids), block_size)
    )
    return [
        EncodedBlock(
            len(chunk), state.tobytes(), stream[write_mask].tobytes(), zlib.crc32(chunk)
        )
        for chunk, state, stream, write_mask in zip(
            id_chunks, states, words, is_written, strict=True
        )
    ]


def decode_blocks(blocks: Sequence[EncodedBlock], table: FrequencyTable) -> np.ndarray:
    """Decode any blocks that share ``table``, verify their checksums and concatenate their ids."""
    cum_freqs, freqs, scale_bits = table.ranges()
    slot_to_symbol = np.repeat(np.arange(len(freqs), dtype=np.int32), table.frequencies)
    if len(slot_to_symbol) != 1 << scale_bits or any(map(_is_malformed, blocks)):
        raise CorruptTokensError("a block or its frequency table has the wrong size")
    states = np.stack([np.frombuffer(block.checkpoint, STATE_TYPE) for block in blocks])
    streams = [np.frombuffer(block.words, WORD_TYPE) for block in blocks]
    words = np.concatenate([*streams, np.zeros(1, WORD_TYPE)])
    cursors = lengths_to_offsets([len(stream) for stream in streams])[:-1]

    num_steps = ceil_div(max(block.n_tokens for block in blocks), NUM_LANES)
    ids = np.empty((len(blocks), num_steps, NUM_LANES), ID_TYPE)
    for step in range(num_steps):
        slot = states & ((1 << scale_bits) - 1)
        symbol = slot_to_symbol.take(slot.view(np.int64))
        ids[:, step] = table.ids.take(symbol)
        states = (
            freqs.take(symbol) * (states >> scale_bits) + slot - cum_freqs.take(symbol)
        )
        renorm_lanes = np.flatnonzero(states < STATE_LOWER_BOUND)
        read_counts = np.bincount(renorm_lanes // NUM_LANES, minlength=len(blocks))
        refill_words = words.take(concat_ranges(cursors, read_counts), mode="clip")
        states.put(renorm_lanes, (states.take(renorm_lanes) << 32) | refill_words)
        cursors += read_counts

    id_chunks = [chunk.ravel()[: block.n_tokens] for chunk, block in zip(ids, blocks)]
    if any(zlib.crc32(chunk) != block.crc32 for chunk, block in zip(id_chunks, blocks)):
        raise CorruptTokensError("a block does not match its checksum")
    return np.concatenate(id_chunks)


def _is_malformed(block: EncodedBlock) -> bool:
    is_word_aligned = len(block.words) % WORD_TYPE.itemsize == 0
    return (
        len(block.checkpoint) != NUM_LANES * STATE_TYPE.itemsize or not is_word_aligned
    )
