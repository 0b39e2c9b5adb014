"""Encoding and decoding whole texts exactly as a SentencePiece model of the merge type does.

Texts are cut into words, which no piece spans, and :mod:`stratafit.llm.prefix_table` encodes each
different word once. Both directions work row by row where the texts are read, without a shuffle.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.errors import InvalidArgumentError
from stratafit.llm.piece_models import SPACE_SYMBOL, SentencePieceModel
from stratafit.llm.prefix_table import WordEncoder
from stratafit.llm.ragged import Ragged, lengths_to_offsets
from stratafit.llm.texts import (
    WordCache,
    select_id_and_text,
    limit_arrow_batch_size,
    cache_per_worker,
    iter_text_slices,
)
from stratafit.llm.tokens import ID_TYPE

ENCODED_SCHEMA = "doc_id bigint, n_tokens bigint, ids binary"


def encode_pieces(
    docs: DataFrame, model: SentencePieceModel, begin_and_end: bool = True
) -> DataFrame:
    """``(doc_id, n_tokens, ids)``: the ids of each whole text, as little-endian 32-bit integers.

    A null or empty text has no ids but those for begin and end. Every row is encoded on its own,
    also if it is repeated or has no id, and other columns are left out.
    """
    if begin_and_end and min(model.begin_id, model.end_id) < 0:
        raise InvalidArgumentError(
            "the model has no ids for the begin and the end of a text"
        )
    encoder = cache_per_worker(docs.sparkSession, partial(SentencePieceEncoder, model))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                ids = encoder().encode(batch["text"][rows], begin_and_end)
                columns = [batch["doc_id"][rows], ids.lengths, ids.to_binary()]
                yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids"])

    return select_id_and_text(docs).mapInArrow(encode, ENCODED_SCHEMA)


def decode_pieces(encoded: DataFrame, model: SentencePieceModel) -> DataFrame:
    """The rows with the ``text`` of their ``ids``, which replaces a column of that name.

    Any ids of the model can be decoded, not only an encoding. Begin and end have no text, a byte
    that is no part of a character becomes U+FFFD, and null or no ids give an empty text. An id
    outside the vocabulary is an error.
    """
    limit_arrow_batch_size(encoded.sparkSession)
    decoder = cache_per_worker(
        encoded.sparkSession, partial(SentencePieceDecoder, model)
    )

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [decoder().decode(ids[rows]) for rows in iter_text_slices(ids)]
        )

    return encoded.withColumn("text", decode(F.coalesce("ids", F.lit(b""))))


class SentencePieceEncoder:
    """Encodes texts inside a task."""

    def __init__(self, model: SentencePieceModel):
        self._model = model
        self._words = WordEncoder(model)
        self._memo = WordCache(self._encode_words)

    def encode(self, texts: pa.Array, begin_and_end: bool) -> Ragged:
        texts = pc.replace_substring(texts, SPACE_SYMBOL, " ")
        if self._model.adds_blank:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        content = Ragged.from_strings(texts)
        is_blank = content.values == ord(" ")
        is_cut = np.zeros(len(content.values) + 1, bool)
        is_cut[1:-1] = is_blank[1:] & ~is_blank[:-1]
        is_cut[content.offsets] = True
        cuts = np.flatnonzero(is_cut)
        table, rows = self._memo.look_up(Ragged(content.values, cuts).to_binary())
        by_word = Ragged.from_lists(table.take(rows))
        ids = Ragged(
            by_word.values, by_word.offsets[np.searchsorted(cuts, content.offsets)]
        )
        if not begin_and_end:
            return ids
        marks = np.tile([self._model.begin_id, self._model.end_id], len(ids))
        places = np.repeat(ids.offsets, 2)[1:-1]
        return Ragged(
            np.insert(ids.values, places, marks), lengths_to_offsets(ids.lengths + 2)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ids = [self._words.ids(word) for word in words.cast(pa.string()).to_pylist()]
        values = np.fromiter(chain.from_iterable(ids), ID_TYPE)
        return Ragged(
            values, lengths_to_offsets([len(each) for each in ids])
        ).to_lists()


class SentencePieceDecoder:
    """Decodes ids inside a task."""

    def __init__(self, model: SentencePieceModel):
        self._surfaces = pa.array(model.surfaces)
        self._is_byte = np.isin(np.arange(len(model.surfaces)), model.byte_ids)
        has_blank = np.array([surface.startswith(b" ") for surface in model.surfaces])
        self._may_be_padded = model.adds_blank & has_blank & ~self._is_byte
        self._may_be_padded[model.unknown_id] = False

    def decode(self, packed: pa.Array) -> pa.Array:
        content = Ragged.from_strings(packed)
        if (content.offsets % ID_TYPE.itemsize).any():
            raise InvalidArgumentError("ids must be whole 32-bit integers")
        ids = Ragged(content.values.view(ID_TYPE), content.offsets // ID_TYPE.itemsize)
        if ids.values.max(initial=0) >= len(self._surfaces):
            raise InvalidArgumentError(
                f"id {ids.values.max()} is outside the vocabulary"
            )

        # Bytes make up characters only within an unbroken run of them, so those are mended alone.
        spelled = Ragged.from_strings(self._surfaces.take(ids.values))
        is_byte = self._is_byte[ids.values]
        starts_part = np.ones(len(ids.values) + 1, bool)
        starts_part[1:-1] = is_byte[1:] != is_byte[:-1]
        starts_part[ids.offsets] = True
        starts = np.flatnonzero(starts_part)
        parts = Ragged(spelled.values, spelled.offsets[starts]).to_binary()
        is_run = pa.array(is_byte[starts[:-1]])
        runs = parts.filter(is_run).dictionary_encode()
        mended = pa.array(
            map(_replace_invalid_utf8, runs.dictionary.to_pylist()), pa.binary()
        )
        parts = Ragged.from_strings(
            pc.replace_with_mask(parts, is_run, mended.take(runs.indices))
        )
        texts = Ragged(
            parts.values, parts.offsets[np.searchsorted(starts, ids.offsets)]
        )
        texts = texts.to_binary().cast(pa.string())

        # The blank that encoding adds is in the first id that has any text.
        firsts = (
            np.searchsorted(spelled.offsets, spelled.offsets[ids.offsets[:-1]], "right")
            - 1
        )
        is_padded = np.append(self._may_be_padded[ids.values], False)[firsts]
        return pc.if_else(is_padded, pc.utf8_slice_codeunits(texts, 1), texts)


def _replace_invalid_utf8(data: bytes) -> bytes:
    """The bytes with U+FFFD for every single one that is no part of a character."""
    return re.sub(
        "[\udc80-\udcff]", "\ufffd", data.decode(errors="surrogateescape")
    ).encode()
