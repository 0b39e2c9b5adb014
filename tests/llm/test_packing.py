import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stratafit.errors import InvalidArgumentError
from stratafit.llm.packing import (
    pack_sequences,
    assign_pieces_to_sequences,
    plan_packing,
)
from stratafit.llm.queries import load, packed_pieces
from stratafit.plans.summaries import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, reference_token_ids
from tests.support import collect_rows


def reference_bin_packing(lengths: list[int], capacity: int) -> list[list[int]]:
    lengths, bins = sorted(lengths, reverse=True), []
    large = [length for length in lengths if 3 * length > capacity]
    small = lengths[len(large) :]
    while large:
        bins.append([large.pop(0)])
        if fitting := [length for length in large if length + bins[-1][0] <= capacity]:
            large.remove(fitting[0])
            bins[-1].append(fitting[0])
    for length in small:
        if candidate_bins := [bin_ for bin_ in bins if sum(bin_) + length <= capacity]:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return bins


def split_into_pieces(text: str | None, capacity: int) -> list[tuple[int, int, bytes]]:
    ids = np.array([*reference_token_ids(text), 0], "<u4")
    ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
    spans = [(max(end - capacity, 0), end) for end in ends]
    return [
        (n, start, ids[start:end].tobytes()) for n, (start, end) in enumerate(spans)
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_plan_matches_reference_bin_packing(lengths):
    sequence_lengths, length_by_rank = Counter(), {}
    for placement in plan_packing(Counter(lengths), 30):
        for index in range(placement.sequences * placement.per_sequence):
            sequence_id, slot = divmod(index, placement.per_sequence)
            sequence_id += placement.first_sequence
            assert (
                sequence_lengths[sequence_id]
                == placement.first_offset + slot * placement.length
            )
            sequence_lengths[sequence_id] += placement.length
            length_by_rank[placement.first_rank + index] = placement.length
    assert length_by_rank == dict(enumerate(sorted(lengths), 1))
    assert sorted(sequence_lengths.values()) == sorted(
        map(sum, reference_bin_packing(lengths, 30))
    )


def test_plan_size_does_not_grow_with_corpus_size():
    counts = np.random.default_rng(0).integers(1, 10**9, 2048).tolist()
    assert len(plan_packing(dict(enumerate(counts, 1)), 2048)) < 10 * 2048


def test_each_piece_of_edge_case_rows_is_packed_exactly_once(odd_docs):
    actual = Counter()
    for _, ids, pieces in collect_rows(pack_sequences(odd_docs, capacity=64)):
        assert len(ids) == 4 * sum(piece["length"] for piece in pieces) <= 4 * 64
        for piece in pieces:
            piece_bytes = ids[4 * piece["offset"] :][: 4 * piece["length"]]
            actual[piece["doc_id"], piece["piece"], piece["start"], piece_bytes] += 1
    expected = [
        (id_, *piece)
        for id_, text in EDGE_CASE_ROWS
        for piece in split_into_pieces(text, 64)
    ]
    assert actual == Counter(expected)


def test_duplicates_share_a_sequence_no_more_often_than_by_chance(spark):
    duplicates_df = spark.range(4000).selectExpr(
        "id DIV 2 AS doc_id", "0 AS piece", "10L AS length"
    )
    rows = collect_rows(
        assign_pieces_to_sequences(duplicates_df, capacity=100).select(
            "doc_id", "copy", "sequence_id"
        )
    )
    sequence_ids = {(doc_id, copy): sequence_id for doc_id, copy, sequence_id in rows}
    # A piece has 9 neighbours, so by chance about 4.5 of the 2,000 pairs share a sequence.
    assert (
        sum(
            sequence_ids[doc_id, 1] == sequence_ids[doc_id, 2] for doc_id in range(2000)
        )
        <= 12
    )


def test_epochs_separate_duplicates_of_pieces_with_unique_lengths(spark):
    duplicates_df = spark.range(2, 181).selectExpr(
        "id DIV 2 AS doc_id", "0 AS piece", "id DIV 2 AS length"
    )
    assigned_df = assign_pieces_to_sequences(duplicates_df, capacity=200, epochs=2)
    rows = collect_rows(assigned_df.select("offset", "sequence_id", "doc_id", "length"))
    sequence_lengths = Counter()
    for offset, sequence_id, _, length in sorted(rows):
        assert offset == sequence_lengths[sequence_id] and offset + length <= 200
        sequence_lengths[sequence_id] += length
    assert (
        len({(sequence_id, doc_id) for _, sequence_id, doc_id, _ in rows})
        == len(rows)
        == 179
    )
    bins_per_epoch = [
        reference_bin_packing(list(range(1, end)), 200) for end in (91, 90)
    ]
    assert sorted(sequence_lengths) == list(range(sum(map(len, bins_per_epoch))))


def test_empty_input_returns_no_sequences(no_docs):
    assert collect_rows(pack_sequences(no_docs)) == []


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces = create_local_dataframe(
        spark, [(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length long"
    )
    with pytest.raises(InvalidArgumentError, match="2 pieces"):
        assign_pieces_to_sequences(pieces, capacity=8)


def test_packed_pieces_query_packs_tightly_without_gaps(spark, data_dir):
    rows = collect_rows(packed_pieces(spark, data_dir))
    sequence_lengths = defaultdict(int)
    assert sorted(row[:5] for row in rows) == sorted(
        (doc_id, piece, start, len(ids) // 4, zlib.crc32(ids))
        for doc_id, text, *_ in collect_rows(load(spark, data_dir, "documents"))
        for piece, start, ids in split_into_pieces(text, 2048)
    )
    for *_, length, _, sequence_id, offset in sorted(rows, key=lambda row: row[-1]):
        assert offset == sequence_lengths[sequence_id] and offset + length <= 2048
        sequence_lengths[sequence_id] += length
    assert len(sequence_lengths) <= 1.02 * sum(sequence_lengths.values()) / 2048 + 1
