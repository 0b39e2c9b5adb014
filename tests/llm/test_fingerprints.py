import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratafit.llm.fingerprints import (
    GEAR_TABLE,
    Chunker,
    fingerprint_to_hex,
    containment_score,
    fingerprint_documents,
)
from stratafit.plans.summaries import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.support import get_physical_plan, collect_rows


def reference_chunks(text: str, chunker: Chunker) -> list[bytes]:
    chunks, chunk, rolling_hash = [], b"", 0
    for byte in text.encode():
        chunk = chunk + bytes([byte])
        rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**16
        threshold = (2**14 if len(chunk) < chunker.normal else 2**18) // chunker.normal
        if (
            len(chunk) >= chunker.smallest
            and rolling_hash < threshold
            or len(chunk) == chunker.largest
        ):
            chunks.append(chunk)
            chunk, rolling_hash = b"", 0
    return chunks + [chunk] * bool(chunk)


@settings(deadline=None)
@given(
    st.lists(
        st.text(max_size=300)
        | st.builds(generate_text, st.integers(), st.integers(0, 200))
    )
)
def test_chunks_match_rolling_hash_reference(texts):
    texts, chunker = [*texts, "x" * 500], Chunker()
    expected = [reference_chunks(text, chunker) for text in texts]
    assert list(chunker.split(pa.array(texts))) == expected


def test_most_chunk_sizes_are_near_target_size():
    (chunks,) = Chunker().split(pa.array([generate_text(0, 20_000)]))
    sizes = np.array([len(chunk) for chunk in chunks])
    assert np.mean((sizes >= 30) & (sizes <= 70)) > 0.8


def test_containment_is_shift_resistant_and_asymmetric(spark):
    text = generate_text(1, 600)
    other_text = generate_text(2, 600)
    cases = [
        (text, text, 1.0, 1.0),
        (text, "é" + text, 0.95, 1.0),
        (text, f"{other_text} {text} {other_text}", 0.9, 1.0),
        (f"{text} {other_text}", text, 0.4, 0.6),
        (text, other_text, 0.0, 0.0),
        (None, "", 1.0, 1.0),
        ("", text, 0.0, 0.0),
        (text, None, 0.0, 0.0),
    ]
    pairs_df = create_local_dataframe(
        spark, cases, "part string, whole string, low double, high double"
    )
    score_col = containment_score(
        Chunker().fingerprint("part"), Chunker().fingerprint("whole")
    )
    for low, actual, high in collect_rows(pairs_df.select("low", score_col, "high")):
        assert low <= actual <= high


def test_fingerprints_edge_case_rows_without_shuffle(odd_docs, no_docs):
    result_df = fingerprint_documents(odd_docs)
    assert (
        result_df.columns == odd_docs.columns
        and "Exchange" not in get_physical_plan(result_df)
    )
    rows = collect_rows(
        result_df.select("text", fingerprint_to_hex(F.col("fingerprint")))
    )
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        bool(text) == bool(fingerprint) for text, fingerprint in rows
    )
    assert len({fingerprint for _, fingerprint in rows}) == len(
        {text or "" for text, _ in rows}
    )
    assert collect_rows(fingerprint_documents(no_docs)) == []
