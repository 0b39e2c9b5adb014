"""Small synthetic test corpora and reference helpers for computing expected results."""

import os
import random
import re
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stratafit.plans.summaries import create_local_dataframe

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "size length piece start offset rank row key node bucket draw epoch shard position sketch"
    " score toxicity secrets fingerprint n_tokens lang_pred is_toxic component_id ids tie split"
).split()

SYLLABLES = "ka lo mi ren tus va pe dor in shu ab ef".split()


def generate_text(seed: int, words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12345 67.8",
    "It's  two  spaces, \n\n a tab\there\N{NO-BREAK SPACE} and <|endoftext|> too.  ",
    "Größe été 日本語のテキスト 😀 e\N{COMBINING ACUTE ACCENT}\N{IDEOGRAPHIC SPACE} \x00 end",
    "x" * 5000,
    generate_text(0, 30_000),
]
# Includes a duplicate row, one id with two texts, a null id, and the min and max bigint ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, "said twice over"),
    (20, "said twice over"),
    (21, "one of two"),
    (21, "the other one"),
    (None, "nameless text here"),
    (-(2**63), "the very first"),
    (2**63 - 1, "the very last"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with a dummy column for each conflicting column name."""
    df = create_local_dataframe(
        spark, rows, ", ".join(["doc_id bigint, text string", *extra_columns])
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def load_tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def reference_token_ids(text: str | None) -> list[int]:
    return load_tokenizer().encode(text or "", add_special_tokens=False).ids
