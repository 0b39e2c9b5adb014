"""Token count statistics based on an exact histogram of document lengths.

The corpus is tokenized once and aggregated by length. Suffix sums over the histogram then give
exact totals, quantiles and post-truncation token counts for any context limit.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.llm.texts import map_texts
from stratafit.llm.tokens import broadcast_encoder
from stratafit.plans.lineage import materialize, observe_metrics
from stratafit.plans.numbering import add_row_number, add_running_total
from stratafit.validation import require_int, require_positive


@dataclass(frozen=True)
class LengthHistogram:
    """Corpus totals and a histogram ``table`` with one row per distinct document length.

    The columns are ``length``, ``n_docs``, and the suffix sums ``docs_from`` and ``tokens_from``
    over documents of at least that length. A corpus of ``t`` tokens produces at most
    ``sqrt(2 t) + 1`` rows.
    """

    table: DataFrame
    total_docs: int
    total_tokens: int

    def quantiles(self, shares: Sequence[float]) -> list[int | None]:
        """Return the smallest length covering each share of documents, or None if there are none."""
        for share in shares:
            require_positive("share", share, high=1)
        ranks = (math.ceil(Fraction(str(share)) * self.total_docs) for share in shares)
        return self._answers(
            [
                f"max(length) FILTER (WHERE docs_from > {self.total_docs - rank})"
                for rank in ranks
            ]
        )

    def truncated_totals(self, limits: Sequence[int]) -> list[int]:
        """For each limit, return the total token count after truncating every document to it."""
        for limit in limits:
            require_int("limit", limit, low=0)
        excess_template = (
            "min_by(tokens_from - {0} * docs_from, length) FILTER (WHERE length > {0})"
        )
        dropped_counts = self._answers(
            [excess_template.format(limit) for limit in limits]
        )
        return [self.total_tokens - (dropped or 0) for dropped in dropped_counts]

    def by_context_limit(self) -> DataFrame:
        """Return one row per ``context_limit`` from 0 to the maximum document length.

        ``n_docs`` counts documents of exactly that length, ``docs_cut`` counts longer ones,
        ``share_fitting`` is the fraction that fit, and ``tokens_kept`` is the total after
        truncation. The limits between two consecutive lengths are generated in a single task at
        eight bytes each, a few times the memory used by the longest document's token ids.
        """
        ranked_df = add_row_number(self.table, ["length"], "rank")
        previous_df = ranked_df.selectExpr(
            "rank + 1 AS rank", "length + 1 AS first_limit"
        )
        limits_df = ranked_df.join(previous_df, "rank", "left").selectExpr(
            "*", "explode(sequence(coalesce(first_limit, 0), length)) AS context_limit"
        )
        limits_df = limits_df.withColumn(
            "n_docs", F.expr("if(context_limit = length, n_docs, 0)")
        )
        return limits_df.selectExpr(
            "context_limit",
            "n_docs",
            "docs_from - n_docs AS docs_cut",
            f"({self.total_docs} - docs_from + n_docs) / {self.total_docs} AS share_fitting",
            f"{self.total_tokens} - tokens_from + context_limit * docs_from AS tokens_kept",
            f"{self.total_docs}L AS total_docs",
            f"{self.total_tokens}L AS total_tokens",
        )

    def _answers(self, agg_exprs: Sequence[str]) -> list[int | None]:
        return self.table.selectExpr(
            "count(*)", f"array({', '.join(agg_exprs)})"
        ).first()[1]


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add an ``n_tokens`` column, replacing any existing column of that name.

    Texts are encoded in full, without special tokens. Null or empty text has 0 tokens.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    token_count = map_texts(
        "text", lambda texts: pa.array(get_encoder().encode(texts).lengths), "bigint"
    )
    return docs.withColumn("n_tokens", token_count)


def compute_length_histogram(
    docs: DataFrame, tokenizer_path: str | None = None
) -> LengthHistogram:
    """Compute the token length histogram. Only ``text`` is read, and rows are not deduplicated.

    Map-side aggregation means each task shuffles one row per length. Empty input produces an
    empty histogram with totals of 0.
    """
    lengths_df = count_tokens(docs.select("text"), tokenizer_path)
    counts_df = lengths_df.groupBy(F.col("n_tokens").alias("length")).agg(
        F.expr("count(*) AS n_docs")
    )
    counts_df = counts_df.withColumn("tokens", F.expr("length * n_docs"))
    counts_df, totals = observe_metrics(
        counts_df, docs="sum(n_docs)", tokens="sum(tokens)"
    )
    histogram_df = add_running_total(
        materialize(counts_df), [F.desc("length")], "n_docs", "docs_above"
    )
    histogram_df = add_running_total(
        histogram_df, [F.desc("length")], "tokens", "tokens_above"
    ).selectExpr(
        "length",
        "n_docs",
        "docs_above + n_docs AS docs_from",
        "tokens_above + tokens AS tokens_from",
    )
    return LengthHistogram(
        histogram_df, totals.get["docs"] or 0, totals.get["tokens"] or 0
    )
