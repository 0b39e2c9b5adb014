"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve the columns of ``docs``,
whatever their names. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafit.llm.minhash import MinHash
from stratafit.llm.mixing import mix_documents
from stratafit.llm.near_duplicates import drop_near_duplicates
from stratafit.llm.packing import pack_pieces
from stratafit.llm.queries import DEFAULT_MIX_CONFIG, load
from stratafit.llm.secret_scan import mask_secrets
from stratafit.llm.toxicity import drop_toxic, fit_from_labels
from stratafit.plans.lineage import new_temp_path, rewrite


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the confirmed toxic documents in ``labels`` and drop the rows it flags.

    Each row is scored independently, using only its text. Null and empty texts are kept. If there
    is no training data, all rows are kept.
    """
    return drop_toxic(docs, fit_from_labels(docs, load(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by 80% five-word shingle similarity.

    The smallest id is kept, once even if its row is duplicated. Rows with no words or no id are
    all kept.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in every document, preserving null texts and duplicate rows."""
    return mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice so that the sources reach their target weights.

    Null is treated as a separate source, duplicate rows count as one document, and documents with
    no words are excluded.
    """
    return mix_documents(docs, DEFAULT_MIX_CONFIG)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including duplicates, into sequences of at most 2,048 tokens.

    Each piece keeps its ``ids``, so :func:`stratafit.llm.packing.assemble_sequences` can build the
    sequences from the result alone. A null or empty text yields a piece with only the end token id.
    Other columns are dropped. Second copies from the mixing stage are packed after all first
    copies, never alongside them.
    """
    pieces = pack_pieces(docs, epochs=DEFAULT_MIX_CONFIG.max_epochs)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet and reading it back.

    Outputs are retained in a new directory on the cluster's shared storage, one subdirectory per
    stage.
    """
    output_dir = new_temp_path(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = rewrite(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
