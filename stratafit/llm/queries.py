"""Queries that run the corpus operators with default settings on a directory of Parquet tables.

The directory contains ``documents(doc_id, text, lang, source, n_chars)``, ``labels(doc_id, toxic)``
and ``embeddings(vec_id, embedding)``. Each query processes its entire table and reports large
outputs, such as token ids, as checksums.
"""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafit.errors import InvalidArgumentError
from stratafit.llm.language import fit_language_model, identify_languages
from stratafit.llm.minhash import MinHash
from stratafit.llm.mixing import MixConfig, Source, plan_mix
from stratafit.llm.near_duplicates import near_duplicates
from stratafit.llm.packing import split_into_pieces, assign_pieces_to_sequences
from stratafit.llm.piece_models import load_sentencepiece_model
from stratafit.llm.secret_scan import SECRET_PATTERNS, find_secrets
from stratafit.llm.sentence_pieces import decode_pieces, encode_pieces
from stratafit.llm.token_counts import compute_length_histogram
from stratafit.llm.token_files import read_token_files, write_token_files
from stratafit.llm.toxicity import TOXICITY_THRESHOLD, fit_from_labels, score_toxicity
from stratafit.llm.vector_search import build_index
from stratafit.plans.lineage import new_temp_path
from stratafit.plans.summaries import aggregate

# Hold out a third of the documents from training so that classifier accuracy can be measured.
HELD_OUT_CONDITION = "crc32(string(doc_id)) % 3 <=> 1"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def cycling_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the repeating weights 5, 2, 1 to the sources in order."""
    return dict(zip(sources, cycle((5, 2, 1))))


DEFAULT_MIX_CONFIG = MixConfig(cycling_weights, volume=1.5, max_epochs=2)


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for every twentieth embedding, excluding itself.

    Components are quantized to integers as ``floor(64 * x)``, so scores and ties are exact.
    A vector whose norm is too large for exact scores (1.48 million or more) raises an error.
    """
    quantize_expr = "if(abs(x) < double('inf'), floor(64 * double(x)), NULL)"
    vectors = load(spark, data_dir, "embeddings").selectExpr(
        "vec_id AS id", f"transform(embedding, x -> {quantize_expr}) AS vector"
    )
    index = build_index(vectors)
    # ``peak`` bounds the inner product of any two indexed vectors, including its partial sums.
    if index.top.space.peak >= 2**53:
        raise InvalidArgumentError(
            "an embedding is so long that its inner products would be rounded"
        )
    matches = index.search(vectors.filter("id % 20 = 0"), k=20, skip_own_id=True)
    score = F.col("score").try_cast("bigint")
    return matches.withColumnRenamed("id", "vec_id").withColumn("score", score)


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT
    AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs that share at least 85% of three-word shingles."""
    minhash = MinHash(shingle_words=3, threshold=0.85)
    return near_duplicates(load(spark, data_dir, "documents"), minhash)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2,048 tokens and return each piece's position."""
    pieces = split_into_pieces(load(spark, data_dir, "documents"))
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    ).drop("copy")


def token_file_index(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write all token ids to ``path``, then read the files back and list the decoded documents."""
    path = path or new_temp_path(spark, "tokens")
    write_token_files(load(spark, data_dir, "documents"), path)
    return (
        read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the text decoded from them."""
    model = load_sentencepiece_model()
    encoded = encode_pieces(load(spark, data_dir, "documents"), model)
    return decode_pieces(encoded, model).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` documents."""
    docs = load(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(f"NOT {HELD_OUT_CONDITION}"))
    )
    return predictions.selectExpr(
        "doc_id",
        f"{HELD_OUT_CONDITION} AS held_out",
        "lang_pred",
        "lang_score AS score",
    )


def tokens_by_context_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each context limit, count the documents that fit and the tokens kept after truncation."""
    return compute_length_histogram(
        load(spark, data_dir, "documents")
    ).by_context_limit()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` documents."""
    docs, labels = (load(spark, data_dir, table) for table in ("documents", "labels"))
    model = fit_from_labels(
        docs.filter(f"NOT {HELD_OUT_CONDITION}"),
        labels.filter(f"NOT {HELD_OUT_CONDITION}"),
    )
    return score_toxicity(docs, model).selectExpr(
        "doc_id",
        f"{HELD_OUT_CONDITION} AS held_out",
        "toxicity AS score",
        f"int(toxicity >= {TOXICITY_THRESHOLD}D) AS predicted",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's findings as ``kind:start:end``, with counts and a digest of pattern matches."""
    spans_template = (
        "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    pattern_spans_expr = f"filter(secrets, span -> span.kind IN {tuple(kinds)})"
    return find_secrets(
        load(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets.kind, k -> k = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({spans_template.format(pattern_spans_expr)}, 256) AS base_sha256",
        f"{spans_template.format('secrets')} AS spans",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and ``shard:position`` list under ``DEFAULT_MIX_CONFIG``."""
    mix = plan_mix(load(spark, data_dir, "documents"), DEFAULT_MIX_CONFIG)
    draws_per_doc = aggregate(
        mix.draws,
        ["doc_id AS drawn_id", "draw_key AS drawn_key"],
        "count(*) AS times",
        "listagg(concat(shard, ':', position), ',') WITHIN GROUP (ORDER BY epoch) AS places",
    )
    join_condition = F.expr("draw_key = drawn_key AND doc_id <=> drawn_id")
    return mix.documents.join(draws_per_doc, join_condition, "left").selectExpr(
        *("doc_id", "size", "source_size", "target"),
        "size * coalesce(times, 0) AS taken",
        "coalesce(places, '') AS places",
    )
