import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stratafit.errors import InvalidArgumentError
from stratafit.llm.mixing import (
    MixConfig,
    mix_documents,
    permute,
    plan_mix,
    compute_shard_allocation,
)
from stratafit.llm.queries import DEFAULT_MIX_CONFIG, load, source_mix
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, words_of
from tests.support import collect_rows


@settings(deadline=None)
@given(st.lists(st.integers(0, 50), min_size=1, max_size=6), st.integers(1, 13))
def test_allocation_splits_quotas_exactly_across_balanced_shards(quotas, num_shards):
    allocated = np.zeros(len(quotas), int)
    for shard in range(num_shards):
        offsets, counts = compute_shard_allocation(
            np.array(quotas), num_shards, shard, seed=1
        )
        assert (
            offsets.tolist() == allocated.tolist()
            and abs(counts.sum() - sum(quotas) / num_shards) < 1
        )
        allocated += counts
    assert allocated.tolist() == quotas


def test_shard_allocation_has_hypergeometric_mean_and_variance():
    first_source_counts = [
        compute_shard_allocation(np.array([30, 70]), 5, 3, seed)[1][0]
        for seed in range(2000)
    ]
    assert np.mean(first_source_counts) == pytest.approx(6, abs=0.15)
    assert np.var(first_source_counts) == pytest.approx(
        20 * 0.3 * 0.7 * 80 / 99, rel=0.1
    )


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_returns_key_dependent_permutation(size):
    indices = np.arange(size)
    sizes = np.full(size, size)
    first, second = (
        permute(indices, sizes, np.full(size, key, np.uint64)).tolist()
        for key in (1, 99)
    )
    assert sorted(first) == sorted(second) == indices.tolist() and (
        first != second or size < 4
    )


def test_shortfall_of_capped_sources_is_redistributed():
    # "a" and null should each supply 5/13 of the 1,500 words, but are capped at twice their size.
    assert DEFAULT_MIX_CONFIG.targets(
        {"a": 50, "b": 400, "c": 250, None: 300}
    ) == pytest.approx([100, 1600 / 3, 800 / 3, 600])
    assert MixConfig({"a": 1, "b": 0, "absent": 5}, volume=9).targets(
        {"a": 3, "b": 4}
    ) == [12, 0]


def test_skewed_sources_meet_targets_in_shuffled_shards_for_any_partitioning(
    spark, configure
):
    sources = random.Random(0).choices(
        ["hot", "b", "c", None, "unwanted"], [9, 2, 1, 1, 1], k=500
    )
    rows = [(n, generate_text(n, n % 30), source) for n, source in enumerate(sources)]
    docs = documents(spark, rows, "source string")
    weights = {"hot": 1, "b": 1, "c": 3, None: 0.5}
    config = MixConfig(
        weights, volume=1.2, max_epochs=2.5, block_words=20, shard_blocks=32
    )
    mix = plan_mix(docs, config)
    draws = sorted(collect_rows(mix.draws.select("shard", "position", "doc_id")))
    draw_counts = Counter(doc_id for *_, doc_id in draws)
    by_source = defaultdict(list)
    for doc_id, _, size, source, _, target in collect_rows(
        mix.documents.filter("size > 0")
    ):
        by_source[source, target].append((size, draw_counts.pop(doc_id, 0)))
    assert len(by_source) == 5 and not draw_counts
    for (_, target), source_docs in by_source.items():
        sizes, counts = np.array(source_docs).T
        assert abs(sizes @ counts - target) <= sizes.max() / 2 and np.ptp(counts) <= 1

    shard_sizes = Counter(shard for shard, *_ in draws)
    assert len(shard_sizes) > 10
    expected_positions = [
        (shard, pos)
        for shard in range(len(shard_sizes))
        for pos in range(shard_sizes[shard])
    ]
    assert [draw[:2] for draw in draws] == expected_positions
    assert all(
        len({sources[d] for s, _, d in draws if s == shard}) > 1
        for shard in shard_sizes
    )

    configure("spark.sql.shuffle.partitions", 7)
    repartitioned_draws = plan_mix(docs.repartition(3), config).draws
    assert (
        sorted(collect_rows(repartitioned_draws.select("shard", "position", "doc_id")))
        == draws
    )


def test_mix_preserves_edge_case_rows_and_schema(odd_docs):
    mixed_df = mix_documents(odd_docs, MixConfig({None: 1}, volume=2))
    assert mixed_df.dtypes == odd_docs.dtypes
    expected = {row: 2 for row in EDGE_CASE_ROWS if words_of(row[1])}
    assert Counter(collect_rows(mixed_df.select("doc_id", "text"))) == expected


def test_empty_input_returns_empty_mix(no_docs):
    assert collect_rows(mix_documents(no_docs, DEFAULT_MIX_CONFIG)) == []


def test_too_many_blocks_raises_with_minimum_block_size(odd_docs, monkeypatch):
    monkeypatch.setattr("stratafit.llm.mixing.MAX_BLOCKS", 10)
    with pytest.raises(InvalidArgumentError, match="block_words of at least 300"):
        plan_mix(odd_docs, MixConfig({None: 1}))


def reference_capped_shares(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            over_cap := [
                source for source in shares if shares[source] > 2 * sizes[source]
            ]
        ):
            return capped | shares
        capped |= {source: 2 * sizes[source] for source in over_cap}
        weights = {
            source: weights[source] for source in weights if source not in over_cap
        }


def test_source_mix_query_matches_reference(spark, data_dir):
    docs = load(spark, data_dir, "documents").select("doc_id", "text", "source")
    docs = {
        doc_id: (len(words_of(text)), source)
        for doc_id, text, source in collect_rows(docs)
    }
    by_source = defaultdict(list)
    for doc_id, size, source_size, target, sampled_words, _ in collect_rows(
        source_mix(spark, data_dir)
    ):
        assert size == docs[doc_id][0] and sampled_words in (0, size, 2 * size)
        by_source[docs.pop(doc_id)[1], source_size, target].append(
            (size, sampled_words)
        )
    assert not docs
    sources, source_sizes, targets = zip(*by_source)
    expected = reference_capped_shares(dict(zip(sources, source_sizes)))
    assert dict(zip(sources, targets)) == pytest.approx(expected)
    assert sum(targets) == pytest.approx(1.5 * sum(source_sizes))
    for (_, source_size, target), source_docs in by_source.items():
        sizes, sampled_words = np.array(source_docs).T
        assert (
            source_size == sizes.sum()
            and abs(sampled_words.sum() - target) <= sizes.max() / 2
        )
