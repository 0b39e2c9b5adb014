from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stratafit.llm.packing import assemble_sequences
from stratafit.llm.queries import load
from stratafit.plans.lineage import rewrite
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    reference_token_ids,
    generate_text,
    words_of,
)
from tests.support import collect_rows

DOCUMENT_SCHEMA = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}
DOCUMENT_SCHEMA |= {"n_chars": pa.int64()} | dict.fromkeys(
    CONFLICTING_COLUMNS, pa.string()
)
LABEL_SCHEMA = {"doc_id": pa.int64(), "toxic": pa.int32()}

# The toxic terms and the password are synthetic test data.
CLEAN_DOCS = [(n, generate_text(n, 100)) for n in range(100, 220)]
TOXIC_DOCS = [(n, f"{generate_text(n, 60)} grumbler snarfle") for n in range(300, 330)]
DUPLICATE_DOCS = [
    (400, CLEAN_DOCS[0][1]),
    (401, CLEAN_DOCS[1][1] + " and more"),
    (402, CLEAN_DOCS[1][1].upper()),
]
LEAKED_SECRET_DOC = (500, "log in with password=correct-horse please")


def write_corpus(output_dir, rows: list[tuple], labels: list[tuple]) -> str:
    docs = [
        (id_, text, None, (None, "a", "b")[len(text or "") % 3]) for id_, text in rows
    ]
    for name, schema, table_rows in (
        ("documents", DOCUMENT_SCHEMA, docs),
        ("labels", LABEL_SCHEMA, labels),
    ):
        records = [dict(zip(schema, row)) for row in table_rows]
        table = pa.Table.from_pylist(records, pa.schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    labels = [(id_, 0) for id_, _ in CLEAN_DOCS[::2]] + [
        (id_, 1) for id_, _ in TOXIC_DOCS[::2]
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        *DUPLICATE_DOCS,
        LEAKED_SECRET_DOC,
    ]
    corpus_dir = write_corpus(tmp_path_factory.mktemp("corpus"), rows, labels)
    docs = load(spark, corpus_dir, "documents")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == list(DOCUMENT_SCHEMA)
        docs = rewrite(stage(spark, docs, corpus_dir), corpus_dir)
        stage_outputs[name] = collect_rows(docs)
    return stage_outputs | {"sequences": collect_rows(assemble_sequences(docs))}


def test_filters_drop_only_toxic_and_duplicate_documents(results):
    non_toxic = Counter(
        [*EDGE_CASE_ROWS, *CLEAN_DOCS, *DUPLICATE_DOCS, LEAKED_SECRET_DOC]
    )
    assert Counter(row[:2] for row in results["toxicity"]) == non_toxic
    deduplicated = set(non_toxic) - {*DUPLICATE_DOCS, (21, "the other one")}
    assert Counter(row[:2] for row in results["near_duplicates"]) == Counter(
        deduplicated
    )


def test_redaction_changes_only_the_secret(results):
    before, after = (
        {row[:2] for row in results[name]} for name in ("near_duplicates", "secrets")
    )
    assert (before - after, after - before) == (
        {LEAKED_SECRET_DOC},
        {(500, "log in with <secret> please")},
    )


def test_mixing_upsamples_rows_and_packing_keeps_all_tokens(results):
    row_counts = Counter(results["mixing"])
    assert set(row_counts) <= {row for row in results["secrets"] if words_of(row[1])}
    assert max(row_counts.values()) == 2
    expected_tokens = Counter()
    packed_tokens = Counter()
    for doc_id, text, *_ in results["mixing"]:
        expected_tokens[doc_id] += len(reference_token_ids(text)) + 1
    for doc_id, _, _, length, *_ in results["packing"]:
        packed_tokens[doc_id] += length
    assert packed_tokens == expected_tokens


def test_sequences_can_be_rebuilt_from_persisted_output_alone(results):
    texts = {row[0]: row[1] for row in results["mixing"]}
    total_tokens = 0
    for _, ids, pieces in results["sequences"]:
        token_slices = (
            [*reference_token_ids(texts[p["doc_id"]]), 0][p["start"] :][: p["length"]]
            for p in pieces
        )
        assert (
            np.frombuffer(ids, "<u4").tolist() == sum(token_slices, [])
            and len(ids) <= 4 * 2048
        )
        total_tokens += len(ids) // 4
    assert total_tokens == sum(
        len(reference_token_ids(row[1])) + 1 for row in results["mixing"]
    )


def test_sequences_contain_no_duplicate_pieces(results):
    for *_, pieces in results["sequences"]:
        piece_keys = [(piece["doc_id"], piece["piece"]) for piece in pieces]
        assert len(set(piece_keys)) == len(piece_keys)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))) == []
    )
