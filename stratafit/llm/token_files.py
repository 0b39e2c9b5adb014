"""Read and write entropy-coded token id files, sorted by ascending ``doc_id``.

Each task writes one shard (a range of documents) as a series of *segments* of whole documents. A
segment holds its document index, one static frequency table, and the independent rANS blocks that
share this table, each with a checkpoint and a checksum (see :mod:`stratafit.llm.rans`). Per-segment
tables allow tokenizing and encoding in a single pass, and adapt to language changes in the corpus.

Segments are stored as Parquet rows, so Spark can commit them on any file system, read them in
parallel regardless of shard size, and prune them by id range. The commit marker records each
shard's start offset in the global token stream.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stratafit.llm.ragged import Ragged, lengths_to_offsets
from stratafit.llm.rans import (
    EncodedBlock,
    CorruptTokensError,
    FrequencyTable,
    decode_blocks,
    encode_blocks,
)
from stratafit.llm.texts import select_id_and_text, iter_text_slices
from stratafit.llm.tokens import END_ID, MAX_ID, broadcast_encoder
from stratafit.plans.sizing import choose_num_partitions
from stratafit.plans.summaries import create_local_dataframe
from stratafit.storage.versions import (
    NO_DICTIONARY_OPTIONS,
    Version,
    VersionStore,
    commit,
)
from stratafit.validation import require_int

BLOCK_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "checkpoint": pa.binary(),
        "words": pa.binary(),
        "crc32": pa.int64(),
    }
)
SEGMENT_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "start_in_shard": pa.int64(),
        "n_tokens": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "table_ids": pa.list_(pa.int64()),
        "table_frequencies": pa.list_(pa.int64()),
        "blocks": pa.list_(BLOCK_TYPE),
    }
)
DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

# Rows are megabytes in size, so the writer must check the row group size after every row.
PARQUET_WRITE_OPTIONS = NO_DICTIONARY_OPTIONS | {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}

EncodedDocs = tuple[pa.Array, Ragged]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    segment_tokens: int = 1 << 21,
    block_tokens: int = 1 << 14,
) -> Version:
    """Tokenize each text, append ``end_id``, and commit the token ids to ``path``.

    Null or empty text is stored as just ``end_id``. Every row is written: null ids sort first, and
    rows with the same id are ordered deterministically by text hash. Other columns are ignored.
    A segment is flushed once it reaches ``segment_tokens``; a long document spans multiple blocks.
    """
    require_int("end_id", end_id, 0, MAX_ID)
    require_int("segment_tokens", segment_tokens, low=1)
    require_int("block_tokens", block_tokens, low=1)
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            (
                batch["doc_id"][row_slice],
                get_encoder().encode(batch["text"][row_slice], end_id),
            )
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        )
        start_in_shard = 0
        for doc_ids, token_ids in _coalesce_parts(parts, segment_tokens):
            yield _encode_segment(doc_ids, token_ids, start_in_shard, block_tokens)
            start_in_shard += len(token_ids.values)

    # Salt the range key with the input partition id so heavily duplicated rows can span shards.
    texts_df = select_id_and_text(docs).selectExpr(
        "*", "xxhash64(text) AS tie", "spark_partition_id() AS split"
    )
    segments_df = (
        texts_df.repartitionByRange(
            choose_num_partitions(docs), "doc_id", "tie", "split"
        )
        .sortWithinPartitions("doc_id", "tie")
        .mapInArrow(encode_shard, from_arrow_schema(SEGMENT_SCHEMA))
    )
    version = VersionStore(spark, path).prepare(
        segments_df.write.options(**PARQUET_WRITE_OPTIONS).parquet
    )
    shard_sizes = dict(
        sorted(
            _read_segments(spark, version).groupBy("shard").sum("n_tokens").collect()
        )
    )
    shard_starts = list(zip(shard_sizes, accumulate(shard_sizes.values(), initial=0)))
    return commit(
        spark,
        version,
        n_tokens=sum(shard_sizes.values()),
        end_id=end_id,
        shard_starts=shard_starts,
    )


def read_token_files(
    spark: SparkSession, path: str, doc_range: tuple[int, int] | None = None
) -> DataFrame:
    """Decode the files at ``path`` into one ``(doc_id, start, n_tokens, ids)`` row per document.

    ``start`` is the document's offset in the global token stream, and ``ids`` holds little-endian
    32-bit integers. If ``doc_range`` (first and last id, inclusive) is given, only the blocks of
    those documents are decoded. A corrupt block fails the job. Files written from an empty table
    produce no rows.
    """
    version = VersionStore(spark, path).current()
    segments_df = _read_segments(spark, version)
    if doc_range:
        first_id, last_id = doc_range
        segments_df = segments_df.where(
            (F.col("last_doc_id") >= first_id) & (F.col("first_doc_id") <= last_id)
        )
    # Safe to broadcast: there is at most one row per writer task.
    shard_starts_df = create_local_dataframe(
        spark, version.notes["shard_starts"], "shard int, shard_start bigint"
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_struct_array():
                yield from _decode_segment(segment, doc_range)

    return segments_df.join(F.broadcast(shard_starts_df), "shard").mapInArrow(
        decode_batches, DOCUMENTS_SCHEMA
    )


def _read_segments(spark: SparkSession, version: Version) -> DataFrame:
    return spark.read.schema(from_arrow_schema(SEGMENT_SCHEMA)).parquet(version.folder)


def _coalesce_parts(
    parts: Iterable[EncodedDocs], min_tokens: int
) -> Iterator[EncodedDocs]:
    """Concatenate consecutive parts until they reach ``min_tokens`` or the input is exhausted."""

    def concat_buffer() -> EncodedDocs:
        doc_ids, token_ids = zip(*buffer)
        offsets = lengths_to_offsets(
            np.concatenate([chunk.lengths for chunk in token_ids])
        )
        values = np.concatenate([chunk.values for chunk in token_ids])
        return pa.concat_arrays(doc_ids), Ragged(values, offsets)

    buffer: list[EncodedDocs] = []
    for part in parts:
        buffer.append(part)
        if sum(len(token_ids.values) for _, token_ids in buffer) >= min_tokens:
            yield concat_buffer()
            buffer.clear()
    if buffer:
        yield concat_buffer()


def _encode_segment(
    doc_ids: pa.Array, token_ids: Ragged, start_in_shard: int, block_tokens: int
) -> pa.RecordBatch:
    freq_table = FrequencyTable.of(token_ids.values)
    segment = {
        "shard": TaskContext.get().partitionId(),
        "start_in_shard": start_in_shard,
        "n_tokens": len(token_ids.values),
        "first_doc_id": pc.min(doc_ids).as_py(),
        "last_doc_id": pc.max(doc_ids).as_py(),
        "doc_ids": doc_ids.to_pylist(),
        "doc_lengths": token_ids.lengths,
        "table_ids": freq_table.ids.astype(np.int64),
        "table_frequencies": freq_table.frequencies,
        "blocks": [
            block._asdict()
            for block in encode_blocks(token_ids.values, freq_table, block_tokens)
        ],
    }
    return pa.RecordBatch.from_pylist([segment], SEGMENT_SCHEMA)


def _decode_segment(
    segment: pa.StructScalar, doc_range: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    def get_array(name: str) -> np.ndarray:
        return segment[name].values.to_numpy()

    doc_ids = segment["doc_ids"].values
    doc_offsets = lengths_to_offsets(get_array("doc_lengths"))
    blocks = [EncodedBlock(**block) for block in segment["blocks"].as_py()]
    block_offsets = lengths_to_offsets([block.n_tokens for block in blocks])
    if doc_offsets[-1] != block_offsets[-1]:
        raise CorruptTokensError(
            "the documents of a segment do not add up to its blocks"
        )
    if doc_range:
        start = len(doc_ids) - pc.sum(pc.greater_equal(doc_ids, doc_range[0])).as_py()
        end = len(doc_ids) - pc.sum(pc.greater(doc_ids, doc_range[1])).as_py()
        doc_ids = doc_ids[start:end]
        doc_offsets = doc_offsets[start : end + 1]
    if not len(doc_ids):
        return

    first_block = np.searchsorted(block_offsets, doc_offsets[0], "right") - 1
    selected_blocks = blocks[
        first_block : np.searchsorted(block_offsets, doc_offsets[-1])
    ]
    token_ids = decode_blocks(
        selected_blocks,
        FrequencyTable(get_array("table_ids"), get_array("table_frequencies")),
    )
    token_ids = Ragged(
        token_ids[doc_offsets[0] - block_offsets[first_block] :],
        doc_offsets - doc_offsets[0],
    )
    doc_starts = (
        segment["shard_start"].as_py()
        + segment["start_in_shard"].as_py()
        + doc_offsets[:-1]
    )
    yield pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": doc_starts,
            "n_tokens": token_ids.lengths,
            "ids": token_ids.to_binary(),
        }
    )
