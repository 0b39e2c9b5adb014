import weakref

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stratafit.errors import MissingInputError
from stratafit.llm.sampling import sample_per_class
from stratafit.llm.texts import WordCache, split_words, word_count
from stratafit.llm.tokens import Encoder, read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_text,
    load_tokenizer,
    words_of,
)
from tests.support import collect_rows

EDGE_CASE_FRAGMENTS = [
    *"aZ1 \n\t\r.,'!é日ก😀\x85\xa0 　 \x1c",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(), min_size=1
)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(load_tokenizer().to_str())


@settings(max_examples=300, deadline=None)
@given(TEXTS_STRATEGY)
def test_word_level_encoding_matches_reference_tokenizer(encoder, texts):
    ids = encoder.encode(pa.array(texts), end_id=0)
    assert [token_ids.tolist() for token_ids in ids] == [
        [*reference_token_ids(text), 0] for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer = load_tokenizer("word_bpe_49k.json")
    texts = EDGE_CASE_TEXTS[1:-1]
    ids = Encoder(tokenizer.to_str()).encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [token_ids.tolist() for token_ids in ids] == expected


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_split_words_splits_on_ascii_whitespace(texts):
    words = split_words(pa.array(["left out", *texts])[1:]).to_pylist()
    assert words == [[word.encode() for word in words_of(text)] for text in texts]


def test_full_cache_evicts_rare_words_and_returns_correct_values():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pc.binary_length(words)

    cache = WordCache(compute_lengths, capacity=8)
    for seed in range(5):
        words = [b"often"] * 9 + generate_text(seed, 30).encode().split()
        values, indices = cache.look_up(pa.array(words))
        assert values.take(indices).to_pylist() == [len(word) for word in words]
    assert cache_misses.count(b"often") == 1


def test_cache_memory_is_bounded_for_long_words():
    cache = WordCache(pc.binary_length, capacity=100)
    for i in range(50):
        cache.look_up(pa.array([b"%1000d" % i]))
    assert cache._words.nbytes < 4000


def test_encoder_is_freed_without_garbage_collection():
    encoder_ref = weakref.ref(Encoder(load_tokenizer().to_str()))
    assert encoder_ref() is None


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    text_df = spark.sql("SELECT string(X'61FF20C3') AS text")
    assert collect_rows(text_df.select(word_count("text"))) == [(2,)]


def test_missing_vocabulary_raises(tmp_path):
    with pytest.raises(MissingInputError):
        read_vocabulary(str(tmp_path / "absent.json"), "unused")


def test_sample_is_capped_per_class_and_independent_of_partitioning(spark):
    rows = [
        (i, str(i), "big" if i < 50 else "small" if i < 52 else None) for i in range(60)
    ]
    docs = documents(spark, rows * 2, "lang string")
    sample = sorted(collect_rows(sample_per_class(docs, "lang", 5)))
    assert [lang for lang, _ in sample] == ["big"] * 5 + ["small"] * 2
    assert (
        sorted(collect_rows(sample_per_class(docs.repartition(3), "lang", 5))) == sample
    )
