import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stratafit.llm import near_duplicates as linking
from stratafit.llm.minhash import MinHash
from stratafit.llm.near_duplicates import drop_near_duplicates, near_duplicates
from stratafit.llm.queries import load, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    words_of,
)
from tests.support import collect_rows


def shingles(text: str | None, width: int) -> set[tuple]:
    words = [word.encode().lower() for word in words_of(text)]
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_clusters(rows: list[tuple], width: int, threshold: str) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and overlap >= Fraction(threshold) * (
            len(left) + len(right) - overlap
        ):
            merged = clusters[left_id] | clusters[right_id]
            clusters |= dict.fromkeys(merged, merged)
    return sorted(
        (id_, len(shingle_sets[id_]), min(clusters[id_]), id_ == min(clusters[id_]))
        for id_ in shingle_sets
    )


def mutate_text(text: str, num_changes: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 100, 300, 380])
def test_corrected_jaccard_estimate_is_unbiased(bits, shared):
    minhash = MinHash(shingle_words=1, bits=bits)
    estimates = []
    for trial in range(30):
        words = [f"{trial}-{n}" for n in range(800 - shared)]
        sketch = minhash.sketch(
            pa.array([" ".join(words[:400]), " ".join(words[-400:])])
        )
        left, right = np.array(sketch.field("signature").to_pylist())[:, None]
        assert left.nbytes * 8 == minhash.hashes * bits
        estimates.append(minhash.estimate(left, right))
    assert np.mean(estimates) == pytest.approx(shared / (800 - shared), abs=0.035)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1])
def test_lsh_banding_and_estimate_cutoff_respect_miss_rate(threshold):
    minhash = MinHash(threshold=threshold)
    bands, rows = minhash.banding
    assert (
        bands * rows <= minhash.hashes
        and (1 - threshold**rows) ** bands <= minhash.miss_rate
    )
    assert threshold - 0.25 < minhash.least_estimate <= threshold


def test_hashed_and_exact_shingle_counts_match_reference():
    minhash = MinHash(shingle_words=3)
    texts = ["a b", "A b a B a b", "É é", *EDGE_CASE_TEXTS[1:]]
    sizes = [len(shingles(text, 3)) for text in texts]
    assert minhash.sketch(pa.array(texts)).field("n_shingles").to_pylist() == sizes
    assert [
        len(shingle_set) for shingle_set in minhash.exact_sets(pa.array(texts))
    ] == sizes


def test_clusters_near_threshold_match_brute_force_with_small_chunks(
    spark, nothing_is_small
):
    base = generate_text(1, 120)
    chain = [generate_text(2, 120)]
    for step in range(25):
        chain.append(mutate_text(chain[-1], 2, step))
    variants = [mutate_text(base, seed % 6, seed) for seed in range(150)]
    second_order_variants = [
        mutate_text(text, 3, seed) for seed, text in enumerate(variants[:40])
    ]
    extended_texts = [f"{base} {generate_text(seed, 25)}" for seed in range(100, 130)]
    # These two share exactly 17 of 20 shingles.
    at_threshold = [
        " ".join(f"w{n}" for n in range(num_words)) for num_words in (19, 22)
    ]
    texts = [*chain, *variants, *second_order_variants, *extended_texts, *at_threshold]
    texts += [base.upper(), "Hi there", "hi THERE"]
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    clusters_df = near_duplicates(
        documents(spark, rows), MinHash(3, 0.85), chunk_docs=7
    )
    assert sorted(collect_rows(clusters_df)) == brute_force_clusters(rows, 3, "0.85")


@pytest.mark.parametrize("vocabulary", [3, 8, 10**6])
def test_templated_page_clusters_match_brute_force(spark, monkeypatch, vocabulary):
    template = generate_text(1, 100)
    rng = random.Random(vocabulary)
    suffixes = [
        [f"w{rng.randrange(vocabulary)}" for _ in range(11)] for _ in range(200)
    ]
    # Near-duplicate pairs match only through a few rare shingles, short pages only by common ones.
    suffixes += [
        [*words[:4], *(f"twin{n}-{k}" for k in range(7))]
        for n, words in enumerate(suffixes[:30])
    ]
    suffixes += [
        ["short", "page", str(n), "of", "seven", "more", "words"] for n in range(3)
    ]
    rows = [(n, " ".join([template, *words])) for n, words in enumerate(suffixes)]
    row_counts, original_screen = [], linking.screen
    monkeypatch.setattr(
        linking,
        "screen",
        lambda *args: row_counts.append(args[0].count()) or original_screen(*args),
    )
    clusters_df = near_duplicates(
        documents(spark, rows), MinHash(3, 0.85), chunk_docs=7
    )
    assert sorted(collect_rows(clusters_df)) == brute_force_clusters(rows, 3, "0.85")
    # Comparing all pairs would replicate a page about 270 times: 15 tiles for half of its 36 bands.
    assert vocabulary < 10**6 or sum(row_counts) < 30 * len(rows)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    extra_rows = [
        (30, EDGE_CASE_TEXTS[-1] + " more"),
        (31, "THE other one"),
        (32, None),
        (None, "one"),
    ]
    docs = documents(spark, [*EDGE_CASE_ROWS, *extra_rows])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = {*EDGE_CASE_ROWS, (32, None), (None, "one")} - {(21, "the other one")}
    assert sorted(
        collect_rows(deduped_df.select("doc_id", "text")), key=repr
    ) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(no_docs):
    assert collect_rows(drop_near_duplicates(no_docs)) == []


def test_near_duplicate_groups_query_matches_brute_force(spark, data_dir):
    rows = collect_rows(load(spark, data_dir, "documents").select("doc_id", "text"))
    assert sorted(
        collect_rows(near_duplicate_groups(spark, data_dir))
    ) == brute_force_clusters(rows, 3, "0.85")
