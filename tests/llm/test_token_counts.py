import math

import pytest

from stratafit.llm.queries import load, tokens_by_context_limit
from stratafit.llm.token_counts import count_tokens, compute_length_histogram
from tests.llm.corpus import EDGE_CASE_ROWS, reference_token_ids
from tests.support import collect_rows


@pytest.fixture(scope="module")
def lengths():
    return sorted(len(reference_token_ids(text)) for _, text in EDGE_CASE_ROWS)


@pytest.fixture(scope="module")
def histogram(odd_docs):
    return compute_length_histogram(odd_docs)


def test_counts_tokens_per_row_and_preserves_columns(odd_docs, lengths):
    counts_df = count_tokens(odd_docs)
    assert counts_df.columns == odd_docs.columns
    assert sorted(n for (n,) in collect_rows(counts_df.select("n_tokens"))) == lengths


def test_totals_quantiles_and_truncation_are_exact(histogram, lengths):
    assert (histogram.total_docs, histogram.total_tokens) == (
        len(lengths),
        sum(lengths),
    )
    probabilities = [0.01, 0.125, 0.25, 0.5, 0.9, 1]
    limits = [0, 1, 3, 2048, 10**12]
    ranks = [math.ceil(probability * len(lengths)) for probability in probabilities]
    assert histogram.quantiles(probabilities) == [lengths[rank - 1] for rank in ranks]
    expected_totals = [
        sum(min(length, limit) for length in lengths) for limit in limits
    ]
    assert histogram.truncated_totals(limits) == expected_totals


def test_returns_one_row_per_context_limit(histogram, lengths):
    expected = [
        (
            limit,
            lengths.count(limit),
            sum(length > limit for length in lengths),
            sum(length <= limit for length in lengths) / len(lengths),
            sum(min(length, limit) for length in lengths),
            len(lengths),
            sum(lengths),
        )
        for limit in range(lengths[-1] + 1)
    ]
    assert sorted(collect_rows(histogram.by_context_limit())) == expected


def test_empty_input_returns_empty_histogram(no_docs):
    empty_histogram = compute_length_histogram(no_docs)
    assert (empty_histogram.total_docs, empty_histogram.total_tokens) == (0, 0)
    assert (
        empty_histogram.quantiles([0.5]),
        empty_histogram.truncated_totals([9]),
    ) == ([None], [0])
    assert collect_rows(empty_histogram.by_context_limit()) == []


def test_tokens_by_context_limit_query_matches_reference(spark, data_dir):
    texts = collect_rows(load(spark, data_dir, "documents").select("text"))
    lengths = [len(reference_token_ids(text)) for (text,) in texts]
    report = tokens_by_context_limit(spark, data_dir)
    assert sorted(
        collect_rows(report.select("context_limit", "docs_cut", "tokens_kept"))
    ) == [
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in range(max(lengths) + 1)
    ]
