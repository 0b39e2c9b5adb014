"""All keys, tokens and passwords in this file are fake test data."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stratafit.llm.queries import load, secret_spans
from stratafit.llm.secret_scan import (
    SecretScanner,
    find_secrets,
    mask_secrets,
    window_entropies,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_rows

RANDOM_KEY = "q7ZxT2mW9cLk4RbV8nYd3HsF6uJg"
TEXT_FRAGMENTS = [
    "Token",
    "api_KEY",
    "paſſwd",
    "secret",
    "AKIA",
    "A1B2C3",
    "0a1b2c3d" * 2,
    *" :=\"'é😀\n",
]


def scan(text: str, scanner: SecretScanner = SecretScanner()) -> list[tuple]:
    return scanner.scan(pa.array([text])).get(0, [])


def find_known_secret_spans(text: str) -> list[tuple]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assign_pattern, text, re.I | re.A)
        if len(m[2]) > 7
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) > 15
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) > 31
    ]
    return sorted(spans, key=lambda span: span[1])


@given(st.text("abcdef01", max_size=60), st.integers(1, 20))
def test_incremental_entropy_matches_per_window_computation(text, window):
    window_counts = (
        Counter(text[end - window : end]) for end in range(window, len(text) + 1)
    )
    expected = [
        sum(n / window * math.log2(window / n) for n in counts.values())
        for counts in window_counts
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_detects_known_patterns_regardless_of_allow_list(text):
    assert scan(text, SecretScanner(allow_list=(".*",))) == find_known_secret_spans(
        text
    )


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + "0123456789+/",
    ],
)
def test_detects_random_keys_in_each_alphabet(alphabet):
    rng = random.Random(0)
    keys = ["".join(rng.choices(alphabet, k=40)) for _ in range(200)]
    assert sum(bool(scan(f"é {key}.")) for key in keys) >= 196


def test_sliding_window_detects_key_inside_low_entropy_string():
    ((kind, start, end),) = scan("😀" + "z1" * 200 + RANDOM_KEY + "z1" * 200)
    assert kind == "entropy_base64" and 390 < start <= 401 and 429 <= end < 440


@pytest.mark.parametrize(
    "text",
    [
        "the_quick_brown_fox_jumps_over_lazy_dogs",
        "AbstractQuickFoxJumpingWaltzBeanFactory",
        "https://site.test/2024/05/why-big-foxes-jump-v2/Quartz",
        "123e4567-e89b-12d3-a456-426614174000",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        "4111111111111111 98765432109876543210987654321",
        "-" * 20_000 + "a1b",
        generate_text(0, 2000),
    ],
    ids=lambda text: text[:20],
)
def test_benign_strings_are_not_flagged(text):
    assert scan(text) == []


@pytest.mark.parametrize(
    "around", ["/hooks/{}", "/example/hooks/{}", "{}/example", "example_{}"]
)
def test_benign_segment_does_not_suppress_adjacent_key(around):
    text = f"see {around.format(RANDOM_KEY)} now"
    ((_, start, end),) = scan(text)
    assert RANDOM_KEY in text[start:end]
    assert scan(text.replace(RANDOM_KEY, f"{RANDOM_KEY}EXAMPLE")) == []


def test_incremental_entropy_does_not_drift_on_long_input():
    noise = "".join(
        random.Random(0).choices(string.ascii_letters + "0123456789+/", k=10**6)
    )
    entropies = window_entropies(RANDOM_KEY + noise + RANDOM_KEY, len(RANDOM_KEY))
    assert entropies[0] == entropies[-1] == pytest.approx(math.log2(len(RANDOM_KEY)))


def test_custom_allow_list_suppresses_finding():
    assert scan(RANDOM_KEY) and not scan(
        RANDOM_KEY, SecretScanner(allow_list=("q7Zx.*",))
    )


def test_masks_secrets_and_preserves_other_content(spark):
    secret_text = f"😀 token={'0f' * 20} and {RANDOM_KEY}, after {generate_text(0, 20_000)} AKIA{'Q' * 16}"
    rows = [(*row, -1) for row in [*EDGE_CASE_ROWS, (30, secret_text)]]
    docs = documents(spark, rows, "n_chars bigint")
    masked_df, expected_text = (
        mask_secrets(docs, mask="#"),
        f"😀 # and #, after {generate_text(0, 20_000)} #",
    )
    assert masked_df.dtypes == docs.dtypes
    assert [row[:3] for row in collect_rows(masked_df)] == [
        *rows[:-1],
        (30, expected_text, len(expected_text)),
    ]
    kinds = [
        kinds for (kinds,) in collect_rows(find_secrets(docs).select("secrets.kind"))
    ]
    assert kinds == [[]] * len(EDGE_CASE_ROWS) + [
        ["assign", "hex", "entropy_base64", "access"]
    ]


def test_empty_input_returns_no_findings(no_docs):
    assert (
        collect_rows(find_secrets(no_docs)) == collect_rows(mask_secrets(no_docs)) == []
    )


def test_secret_spans_query_matches_reference(spark, larger_data_dir):
    texts = dict(
        collect_rows(load(spark, larger_data_dir, "documents").select("doc_id", "text"))
    )
    rows = collect_rows(secret_spans(spark, larger_data_dir))
    assert len(rows) == len(texts) and any(row[-1] for row in rows)
    for doc_id, *counts, digest, spans in rows:
        known_spans = find_known_secret_spans(texts[doc_id] or "")
        formatted_spans, kinds = [":".join(map(str, span)) for span in known_spans], [
            span[0] for span in known_spans
        ]
        assert counts == [kinds.count(kind) for kind in ("assign", "access", "hex")]
        assert digest == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        assert set(formatted_spans) <= set(spans.split(","))
