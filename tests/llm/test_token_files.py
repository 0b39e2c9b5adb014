import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stratafit.llm.queries import load, token_file_index
from stratafit.llm.rans import (
    CorruptTokensError,
    FrequencyTable,
    decode_blocks,
    encode_blocks,
)
from stratafit.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_ROWS, reference_token_ids
from tests.support import collect_rows

SKEWED_TOKEN_IDS = (np.random.default_rng(0).zipf(1.3, 200_000) % 5000).astype(
    np.uint32
)


def expected_token_bytes(text: str | None) -> bytes:
    return np.array([*reference_token_ids(text), 0], "<u4").tobytes()


@pytest.fixture(scope="module")
def odd_files(odd_docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens"))
    write_token_files(odd_docs, path, segment_tokens=10, block_tokens=64)
    return path


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 2**32 - 1), min_size=1, max_size=400),
    st.integers(1, 100),
)
def test_ids_round_trip_and_blocks_decode_independently(values, block_tokens):
    ids = np.array(values, np.uint32)
    table = FrequencyTable.of(ids)
    blocks = encode_blocks(ids, table, block_tokens)
    assert decode_blocks(blocks, table).tolist() == values
    assert [id_ for block in blocks for id_ in decode_blocks([block], table)] == values


def test_encoded_size_is_close_to_entropy():
    table = FrequencyTable.of(SKEWED_TOKEN_IDS)
    blocks = encode_blocks(SKEWED_TOKEN_IDS, table, 1 << 14)
    counts = np.unique_counts(SKEWED_TOKEN_IDS).counts
    entropy_bytes = -(counts * np.log2(counts / len(SKEWED_TOKEN_IDS))).sum() / 8
    assert (
        sum(len(block.words + block.checkpoint) for block in blocks)
        < 1.02 * entropy_bytes
    )
    assert np.array_equal(decode_blocks(blocks, table), SKEWED_TOKEN_IDS)


@pytest.mark.parametrize("field", ["words", "checkpoint"])
@pytest.mark.parametrize("damage", [lambda data: data[::-1], lambda data: data[:-1]])
def test_detects_corrupt_block(field, damage):
    table = FrequencyTable.of(SKEWED_TOKEN_IDS)
    block = encode_blocks(SKEWED_TOKEN_IDS, table, 1024)[0]
    # The block is deliberately corrupted for this test.
    with pytest.raises(CorruptTokensError):
        decode_blocks([block._replace(**{field: damage(getattr(block, field))})], table)


def test_edge_case_rows_round_trip_in_doc_id_order(spark, odd_files):
    rows = sorted(
        collect_rows(read_token_files(spark, odd_files)), key=lambda row: row[1]
    )
    doc_ids, starts, lengths, ids = zip(*rows)
    assert Counter(zip(doc_ids, ids)) == Counter(
        (id_, expected_token_bytes(text)) for id_, text in EDGE_CASE_ROWS
    )
    assert doc_ids[0] is None and list(doc_ids[1:]) == sorted(doc_ids[1:])
    assert list(starts) == list(accumulate(lengths[:-1], initial=0))


@pytest.mark.parametrize("doc_range", [(3, 7), (8, 20), (9, 19)])
def test_reads_only_requested_doc_id_range(spark, odd_files, doc_range):
    all_rows = collect_rows(read_token_files(spark, odd_files))
    requested_ids = range(doc_range[0], doc_range[1] + 1)
    expected = sorted(row for row in all_rows if row[0] in requested_ids)
    assert (
        sorted(collect_rows(read_token_files(spark, odd_files, doc_range))) == expected
    )


def test_supports_multiple_segments_per_shard(
    spark, odd_docs, odd_files, tmp_path, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    version = write_token_files(odd_docs, str(tmp_path), segment_tokens=1)
    assert spark.read.parquet(version.folder).count() == len(EDGE_CASE_ROWS)
    results = (
        Counter(collect_rows(read_token_files(spark, str(path))))
        for path in (tmp_path, odd_files)
    )
    assert next(results) == next(results)


def test_empty_input_writes_empty_token_files(spark, no_docs, tmp_path):
    assert write_token_files(no_docs, str(tmp_path)).notes["n_tokens"] == 0
    assert collect_rows(read_token_files(spark, str(tmp_path))) == []


def test_token_file_index_query_matches_reference(spark, data_dir):
    docs = sorted(
        collect_rows(load(spark, data_dir, "documents").select("doc_id", "text"))
    )
    ids = [expected_token_bytes(text) for _, text in docs]
    starts = accumulate((len(token_bytes) // 4 for token_bytes in ids), initial=0)
    assert sorted(collect_rows(token_file_index(spark, data_dir))) == [
        (doc_id, start, len(token_bytes) // 4, zlib.crc32(token_bytes))
        for (doc_id, _), start, token_bytes in zip(docs, starts, ids)
    ]
