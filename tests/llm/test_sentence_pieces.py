import hashlib
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from stratafit.errors import InvalidArgumentError, MissingInputError
from stratafit.llm import prefix_table
from stratafit.llm.piece_models import (
    SPACE_SYMBOL,
    DEFAULT_MODEL,
    load_sentencepiece_model,
)
from stratafit.llm.queries import load, piece_round_trips
from stratafit.llm.sentence_pieces import (
    SentencePieceDecoder,
    SentencePieceEncoder,
    decode_pieces,
    encode_pieces,
)
from stratafit.plans.summaries import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, tokenizer_path
from tests.support import collect_rows

TEXT_FRAGMENTS = [
    *" \n\t\x00-=.*_/1é日😀𝔘�",
    SPACE_SYMBOL,
    "  ",
    " " * 15,
    "the",
    "in",
    "a",
    "<s>",
    "<0x41>",
]
# BOS, EOS, UNK, byte tokens (a space, partial and complete UTF-8 characters), spaces and words.
TOKEN_IDS = [
    0,
    1,
    2,
    35,
    198,
    172,
    229,
    153,
    132,
    240,
    243,
    163,
    259,
    264,
    272,
    28705,
    28717,
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(DEFAULT_MODEL))


@pytest.fixture(scope="module")
def model():
    return load_sentencepiece_model()


@pytest.fixture(scope="module")
def encoder(model):
    return SentencePieceEncoder(model)


@pytest.fixture(scope="module")
def decoder(model):
    return SentencePieceDecoder(model)


def encode_texts(encoder, texts, add_bos_eos=False) -> list[list[int]]:
    return [
        ids.tolist()
        for ids in encoder.encode(pa.array(texts, pa.string()), add_bos_eos)
    ]


def pack_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def altered(output_dir, modify_model) -> str:
    model = ModelProto.FromString(Path(tokenizer_path(DEFAULT_MODEL)).read_bytes())
    modify_model(model)
    (output_dir / "altered.model").write_bytes(model.SerializeToString())
    return str(output_dir / "altered.model")


@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_encode_matches_sentencepiece_for_arbitrary_text(encoder, library, texts):
    assert encode_texts(encoder, texts, True) == library.encode(
        texts, add_bos=True, add_eos=True
    )


def test_encode_matches_sentencepiece_for_tied_merges_and_long_words(
    encoder, library, monkeypatch
):
    monkeypatch.setattr(prefix_table, "KNOWN_PAIRS", 500)
    texts = [
        unit * n + suffix
        for unit in (*" -=x.*", "ab")
        for n in range(90)
        for suffix in ("", "a")
    ]
    texts += [
        generate_text(3, 20_000).replace(" ", ""),
        " " * 20_001,
        "日本語の" * 5000,
    ]
    assert encode_texts(encoder, texts) == library.encode(texts)


def test_encode_matches_sentencepiece_for_concatenated_vocabulary_pieces(
    encoder, library, model
):
    pieces = random.Random(0).sample(list(model.ids) * 2, 2 * len(model.ids))
    texts = [
        "".join(map(str.lstrip, pieces[n : n + 4])) for n in range(0, len(pieces), 4)
    ]
    texts += model.ids
    assert encode_texts(encoder, texts) == library.encode(texts)


def test_prefix_table_stores_last_token_of_each_prefix(model, library):
    word = "internationalizationally"
    last_pieces = [
        library.encode(word[:n], out_type=str)[-1] for n in range(1, len(word) + 1)
    ]
    table = prefix_table.WordEncoder(model).last_tokens(f" {word}")
    assert table[1:] == [piece.replace(SPACE_SYMBOL, " ") for piece in last_pieces]


def test_matches_sentencepiece_with_random_tied_scores_and_no_dummy_prefix(tmp_path):
    def modify_model(model):
        model.normalizer_spec.add_dummy_prefix = False
        for piece_id, piece in enumerate(model.pieces):
            piece.score = -random.Random(piece_id).randrange(5)

    path = altered(tmp_path, modify_model)
    texts = [" " * seed + generate_text(seed, 200) for seed in range(40)]
    model = load_sentencepiece_model(path)
    library = SentencePieceProcessor(model_file=path)
    assert (ids := encode_texts(SentencePieceEncoder(model), texts)) == library.encode(
        texts
    )
    assert (
        SentencePieceDecoder(model).decode(pa.array(map(pack_ids, ids))).to_pylist()
        == texts
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    rows=st.lists(
        st.lists(st.sampled_from(TOKEN_IDS) | st.integers(0, 31_999)), min_size=1
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(decoder, library, rows):
    texts = decoder.decode(pa.array(map(pack_ids, rows), pa.binary())).to_pylist()
    assert texts == [library.decode(ids) for ids in rows]


@pytest.mark.parametrize("ids", [pack_ids([32_000]), b"abc"])
def test_decode_rejects_invalid_token_ids(decoder, ids):
    with pytest.raises(InvalidArgumentError):
        decoder.decode(pa.array([ids]))


@pytest.mark.parametrize(
    ("spec", "name", "value"),
    [
        ("trainer_spec", "model_type", TrainerSpec.UNIGRAM),
        ("trainer_spec", "byte_fallback", False),
        ("normalizer_spec", "remove_extra_whitespaces", True),
        ("normalizer_spec", "precompiled_charsmap", b"rules"),
    ],
)
def test_rejects_unsupported_or_missing_model(tmp_path, spec, name, value):
    path = altered(tmp_path, lambda model: setattr(getattr(model, spec), name, value))
    with pytest.raises(InvalidArgumentError, match="not supported"):
        load_sentencepiece_model(path)
    with pytest.raises(MissingInputError):
        load_sentencepiece_model(tmp_path / "absent.model")


def test_edge_case_rows_round_trip(spark, odd_docs, no_docs, model, library):
    rows = collect_rows(decode_pieces(encode_pieces(odd_docs, model), model))
    ids = [
        library.encode(text or "", add_bos=True, add_eos=True)
        for _, text in EDGE_CASE_ROWS
    ]
    expected = [
        (id_, len(tokens), pack_ids(tokens), text or "")
        for (id_, text), tokens in zip(EDGE_CASE_ROWS, ids)
    ]
    assert Counter(rows) == Counter(expected)
    assert collect_rows(decode_pieces(encode_pieces(no_docs, model), model)) == []
    empty_ids_df = create_local_dataframe(
        spark, [("old", None), ("old", b"")], "text string, ids binary"
    )
    assert collect_rows(decode_pieces(empty_ids_df, model)) == [("", None), ("", b"")]


def test_piece_round_trips_query_matches_sentencepiece(spark, larger_data_dir, library):
    expected = []
    for doc_id, text, *_ in collect_rows(load(spark, larger_data_dir, "documents")):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        contents = pack_ids(ids), library.decode(ids).encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(c).hexdigest() for c in contents))
        )
    assert sorted(collect_rows(piece_round_trips(spark, larger_data_dir))) == sorted(
        expected
    )
