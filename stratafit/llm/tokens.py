"""Encode full texts as token ids using a Hugging Face ``tokenizers`` file."""

import os
import string
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from stratafit.errors import InvalidArgumentError, MissingInputError
from stratafit.llm.ragged import Ragged, lengths_to_offsets, iter_row_slices
from stratafit.llm.texts import WordCache, byte_class, cache_per_worker

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
MAX_ID = 2**32 - 1

# The token ids of a document or chunk are stored as one binary value of packed integers.
ID_TYPE = np.dtype("<u4")

# ``tokenizers`` uses about 100 bytes of memory per token, so limit the text passed per call.
MAX_BYTES_PER_CALL = 1 << 17
WORDS_PER_LINE = 64

WHITESPACE_BYTES = byte_class(b" \n")
PUNCTUATION_BYTES = byte_class(b".,;:!?")
LETTER_BYTES = byte_class(string.ascii_letters.encode())
# UTF-8 lead bytes of one-, two- and three-byte characters that cannot be whitespace.
VISIBLE_LEAD_BYTES = (
    byte_class(bytes(range(0x21, 0x7F))),
    byte_class(bytes(range(0xC3, 0xE0))),
    byte_class(bytes([0xE0, *range(0xE4, 0xF0)])),
)


def resolve_vocabulary_path(path: str | None, default_name: str) -> Path:
    """Resolve the vocabulary file at ``path``, defaulting to ``default_name`` in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise InvalidArgumentError(
            "pass the path of a vocabulary file or set TOKENIZER_DIR"
        )
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    if not file.is_file():
        raise MissingInputError(f"vocabulary file {file} does not exist")
    return file


def read_vocabulary(path: str | None, default_name: str) -> str:
    return resolve_vocabulary_path(path, default_name).read_text(encoding="utf-8")


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str | None
) -> Callable[[], "Encoder"]:
    """Return an encoder getter for use in tasks. Executors do not need the tokenizer file."""
    return cache_per_worker(
        spark, partial(Encoder, read_vocabulary(tokenizer_path, DEFAULT_TOKENIZER))
    )


class Encoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` several times faster.

    Byte-level BPE never merges across word boundaries, so texts are split into words and each
    distinct word is encoded once and cached. Other tokenizers fall back to encoding the full text.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._memo = None
        if _splits_at_word_boundaries(self._tokenizer):
            vocabulary = self._tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._token_bytes[list(vocabulary.values())] = [
                len(token) for token in vocabulary
            ]
            self._memo = WordCache(self._encode_words)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Ragged:
        """Return the token ids of each text, with ``end_id`` appended if given."""
        ids = (
            self._encode_plainly(texts)
            if self._memo is None
            else self._encode_by_words(texts)
        )
        if end_id is None:
            return ids
        return Ragged(
            np.insert(ids.values, ids.offsets[1:], end_id),
            lengths_to_offsets(ids.lengths + 1),
        )

    def _encode_by_words(self, texts: pa.Array) -> Ragged:
        content = Ragged.from_strings(texts)
        is_boundary = _find_word_boundaries(content.values)
        is_boundary[content.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        encoded_words, indices = self._memo.look_up(
            Ragged(content.values, word_offsets).to_binary()
        )
        ids = Ragged.from_lists(encoded_words.take(indices))
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(word_offsets, content.offsets)]
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Batch words into lines to reduce tokenizer calls, then split the ids by byte offset."""
        content = Ragged.from_strings(words)
        is_line_boundary = ~_find_word_boundaries(content.values)[content.offsets]
        is_line_boundary[::WORDS_PER_LINE] = is_line_boundary[-1] = True
        lines = (
            Ragged(content.values, content.offsets[is_line_boundary])
            .to_binary()
            .cast(pa.string())
        )
        ids = self._encode_plainly(lines).values
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), content.offsets
        )
        return Ragged(ids, token_offsets).to_lists()

    def _encode_plainly(self, texts: pa.Array) -> Ragged:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        row_slices = iter_row_slices(
            Ragged.from_strings(texts).offsets, MAX_BYTES_PER_CALL
        )
        ids = [
            encoding.ids
            for row_slice in row_slices
            for encoding in encode(texts[row_slice].to_pylist())
        ]
        values = np.fromiter(chain.from_iterable(ids), ID_TYPE)
        return Ragged(values, lengths_to_offsets([len(text_ids) for text_ids in ids]))


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets where the byte-level pre-tokenizer splits in any context.

    It splits before a space or newline that follows a visible character, and before punctuation
    that follows a letter.
    """
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    positions = np.flatnonzero((WHITESPACE_BYTES | PUNCTUATION_BYTES)[data[1:]]) + 1
    prev_bytes = [data.take(positions - lag, mode="clip") for lag in (1, 2, 3)]
    after_visible = (
        VISIBLE_LEAD_BYTES[0][prev_bytes[0]]
        | VISIBLE_LEAD_BYTES[1][prev_bytes[1]]
        | VISIBLE_LEAD_BYTES[2][prev_bytes[2]]
    )
    is_boundary[positions] = np.where(
        WHITESPACE_BYTES[data[positions]], after_visible, LETTER_BYTES[prev_bytes[0]]
    )
    return is_boundary


def _splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            token.content.isascii()
            and not (token.lstrip or token.rstrip or token.single_word)
            and not (WHITESPACE_BYTES | PUNCTUATION_BYTES)[
                list(token.content.encode())
            ].any()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
