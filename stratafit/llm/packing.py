"""Bin packing of documents into training sequences by large-item matching and best-fit decreasing.

A sequence holds at most two pieces longer than a third of its capacity, so those are paired first:
the longest with the longest that still fits. Smaller pieces are then placed, longest first, in the
smallest gap that fits them.

Pieces of equal length are interchangeable, so the plan is computed on the length histogram, which
has at most ``capacity`` rows for any corpus. The packing is therefore global, and as tight as a
single-machine packing of all pieces. Each piece's position is derived from its global rank.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.errors import InvalidArgumentError
from stratafit.llm.ragged import Ragged, concat_ranges, lengths_to_offsets
from stratafit.llm.texts import select_id_and_text, iter_text_slices
from stratafit.llm.tokens import END_ID, MAX_ID, broadcast_encoder
from stratafit.plans.lineage import observe_counts, materialize, new_temp_path
from stratafit.plans.numbering import add_row_number, add_group_row_number
from stratafit.plans.sizing import ceil_div
from stratafit.plans.summaries import aggregate, create_local_dataframe
from stratafit.storage.versions import NO_DICTIONARY_OPTIONS
from stratafit.validation import require_int

SEQUENCE_CAPACITY = 2048
MAX_EPOCHS = 16

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
PLAN_SCHEMA = (
    "epoch bigint, length bigint, first_rank bigint, first_sequence bigint, sequences bigint,"
    " per_sequence bigint, first_offset bigint"
)


class Placement(NamedTuple):
    """Consecutive sequences that each hold ``per_sequence`` equal-length pieces at the same offset."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    per_sequence: int
    first_offset: int


def split_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` and split into ``(doc_id, piece, start, length, ids)``.

    Only documents longer than ``capacity`` are split, and only their first piece may be shorter than
    that. ``ids`` holds little-endian 32-bit integers. A null or empty text yields one piece with just
    the end id. Every row is a document, including duplicates and null ids. Other columns are dropped.
    """
    require_int("capacity", capacity, low=1)
    require_int("end_id", end_id, 0, MAX_ID)
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                token_ids = encoder().encode(batch["text"][row_slice], end_id)
                yield _pieces(batch["doc_id"][row_slice], token_ids, capacity)

    return select_id_and_text(docs).mapInArrow(tokenize_and_split, PIECES_SCHEMA)


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY, epochs: int = 1
) -> DataFrame:
    """Add ``copy``, ``sequence_id`` and ``offset`` to rows of ``doc_id``, ``piece``, ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. ``copy`` is the 1-based row
    number within each id and piece. Pieces of equal length are ordered by a hash of all three, so
    copies are no more likely to be adjacent than any two such pieces. Other columns are passed
    through, so they should be narrow.

    Copies are assigned round-robin to the ``epochs``, which are packed in order into separate
    sequences. Up to ``epochs`` copies thus never share a sequence, even if their length is unique.
    """
    require_int("capacity", capacity, low=1)
    require_int("epochs", epochs, 1, MAX_EPOCHS)
    pieces = pieces.drop("copy", "sequence_id", "offset")
    df = pieces.selectExpr("length", "doc_id", "piece", "struct(*) AS row")
    df, observation = observe_counts(
        df, unfit=f"(length BETWEEN 1 AND {capacity}) IS NOT TRUE"
    )
    df = materialize(df)
    if num_invalid := observation.get["unfit"]:
        raise InvalidArgumentError(
            f"{num_invalid} pieces do not have a length from 1 to {capacity}"
        )

    df = add_group_row_number(df, ["doc_id", "piece"], ["length"], "copy")
    df = df.withColumn(
        "epoch", F.expr(f"(copy - 1) % {epochs}" if epochs > 1 else "0L")
    )
    plan = _plan_epochs(df.groupBy("epoch", "length").count().collect(), capacity)
    # The plan has a few rows per length and epoch, so the capacity bounds the broadcast size.
    plan = F.broadcast(create_local_dataframe(pieces.sparkSession, plan, PLAN_SCHEMA))
    key_columns = ["doc_id", "piece", "copy"]
    return (
        add_row_number(
            df, ["epoch", "length", F.xxhash64(*key_columns), *key_columns], "rank"
        )
        .join(plan, ["epoch", "length"])
        .withColumn("turn", F.expr("rank - first_rank"))
        .filter("turn >= 0 AND turn < sequences * per_sequence")
        .selectExpr(
            "row.*",
            "copy",
            "first_sequence + turn DIV per_sequence AS sequence_id",
            "first_offset + turn % per_sequence * length AS offset",
        )
    )


def pack_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    epochs: int = 1,
) -> DataFrame:
    """Run :func:`split_into_pieces` and :func:`assign_pieces_to_sequences`, keeping the token ids.

    The ids are staged in compressed Parquet while assignments are computed, and are shuffled once.
    """
    pieces = split_into_pieces(docs, capacity, tokenizer_path, end_id)
    pieces = pieces.withColumn("key", F.monotonically_increasing_id())
    path = new_temp_path(docs.sparkSession, "pieces")
    pieces.write.options(**NO_DICTIONARY_OPTIONS).parquet(path, compression="zstd")
    pieces = docs.sparkSession.read.schema(pieces.schema).parquet(path)
    # The assignments grow with the corpus, so hint a sort-merge join to prevent a broadcast.
    assignments = assign_pieces_to_sequences(pieces.drop("ids"), capacity, epochs).hint(
        "merge"
    )
    return assignments.join(pieces.select("key", "ids"), "key").drop("key")


def pack_sequences(
    docs: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    epochs: int = 1,
) -> DataFrame:
    """Pack the documents' pieces and combine them with :func:`assemble_sequences`.

    Nulls and duplicates are handled as in :func:`split_into_pieces`. Empty input returns no rows.
    """
    return assemble_sequences(
        pack_pieces(docs, capacity, tokenizer_path, end_id, epochs)
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return ``(sequence_id, ids, pieces)``: each full sequence and the source of its pieces."""
    return aggregate(
        assigned_pieces,
        ["sequence_id"],
        "listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids",
        "array_sort(collect_list(struct(offset, doc_id, piece, start, length))) AS pieces",
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Plan placements for ``histogram[length]`` pieces of each length, ranked by length from 1."""
    packer = _Packer(histogram, capacity)
    packer.match_large_pieces()
    for length in sorted(histogram, reverse=True):
        packer.fit_best(length)
    return packer.placements


def _plan_epochs(
    counts: Iterable[tuple[int, int, int]], capacity: int
) -> Iterator[tuple]:
    """Yield ``PLAN_SCHEMA`` rows from ``(epoch, length, count)``, numbered continuously across epochs."""
    rank_offset = sequence_offset = 0
    for epoch, rows in groupby(sorted(counts), itemgetter(0)):
        histogram = {length: num_pieces for _, length, num_pieces in rows}
        plan = plan_packing(histogram, capacity)
        for length, first_rank, first_sequence, *layout in plan:
            yield epoch, length, rank_offset + first_rank, sequence_offset + first_sequence, *layout
        rank_offset += sum(histogram.values())
        sequence_offset += max(
            placement.first_sequence + placement.sequences for placement in plan
        )


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    size: int


class _Packer:
    """Reproduces piece-by-piece packing, but processes a run of identical sequences at once."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        lengths = sorted(histogram)
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._left = dict(histogram)
        self._next_rank = dict(
            zip(lengths, accumulate(map(histogram.get, lengths), initial=1))
        )
        self._runs: list[_SequenceRun] = []
        self._opened = 0

    def match_large_pieces(self) -> None:
        large_lengths = sorted(
            length for length in self._left if 3 * length > self._capacity
        )
        while large_lengths:
            longest = large_lengths[-1]
            num_available = len(large_lengths) - (self._left[longest] == 1)
            num_fitting = bisect_right(
                large_lengths, self._capacity - longest, hi=num_available
            )
            pair = (
                [longest, large_lengths[num_fitting - 1]] if num_fitting else [longest]
            )
            run = self._open(
                min(self._left[length] // pair.count(length) for length in pair)
            )
            for length in pair:
                run = self._fill(run, length, 1)
                if not self._left[length]:
                    del large_lengths[bisect_left(large_lengths, length)]
            self._keep(run)

    def fit_best(self, length: int) -> None:
        """Place pieces of this length in bulk, since a sequence stays the best fit until none fit."""
        while remaining := self._left[length]:
            best_fit_idx = bisect_left(self._runs, (length,))
            if best_fit_idx < len(self._runs):
                run = self._runs.pop(best_fit_idx)
            else:
                run = self._open(ceil_div(remaining, self._capacity // length))
            per_sequence = min(run.gap // length, remaining)
            num_used = min(run.size, remaining // per_sequence)
            self._keep(self._fill(run._replace(size=num_used), length, per_sequence))
            self._keep(_SequenceRun(run.gap, run.first + num_used, run.size - num_used))

    def _open(self, num_sequences: int) -> _SequenceRun:
        self._opened += num_sequences
        return _SequenceRun(self._capacity, self._opened - num_sequences, num_sequences)

    def _fill(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        rank = self._next_rank[length]
        offset = self._capacity - run.gap
        self.placements.append(
            Placement(length, rank, run.first, run.size, per_sequence, offset)
        )
        self._next_rank[length] += run.size * per_sequence
        self._left[length] -= run.size * per_sequence
        return run._replace(gap=run.gap - length * per_sequence)

    def _keep(self, run: _SequenceRun) -> None:
        if run.gap and run.size:
            insort(self._runs, run)


def _pieces(doc_ids: pa.Array, token_ids: Ragged, capacity: int) -> pa.RecordBatch:
    piece_counts = ceil_div(token_ids.lengths, capacity)
    doc_idx = np.repeat(np.arange(len(token_ids)), piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    end = (
        token_ids.lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    )
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": Ragged(
                token_ids.values, lengths_to_offsets(end - start)
            ).to_binary(),
        }
    )
