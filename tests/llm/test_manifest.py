from collections import Counter

import pytest
from pyspark.sql import functions as F

from stratafit.errors import InvalidArgumentError
from stratafit.llm.manifest import NODE_COLUMNS, Manifest, fold, write_manifest
from stratafit.plans.summaries import create_local_dataframe
from tests.llm import plain_trees as plain
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import get_physical_plan, collect_rows

CONFLICTING_COLUMNS = (
    *NODE_COLUMNS,
    "key",
    "copy",
    "found",
    "proof",
    "children",
    "leaf",
    "verified",
)
# The sizes cover a single leaf, exactly `fanout` leaves, `fanout` + 1 leaves and a multi-level
# tree. The last two names are in UTF-8 byte order, which differs from their UTF-16 order.
SOURCE_SIZES = {"": 1, "b": 3, "a": 4, "B": 28, "～": 9, "\U0001f600": 1}
ROWS = [(id_, None, None, None, text) for id_, text in EDGE_CASE_ROWS] + [
    (1000 * source_number - 7 * n, source, "xa", n, f"text {n}")
    for source_number, (source, size) in enumerate(SOURCE_SIZES.items(), start=1)
    for n in range(size)
]


def table(spark, rows):
    schema = "doc_id bigint, source string, lang string, n_chars int, text string"
    return create_local_dataframe(spark, rows, schema).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )


def assert_matches_reference(manifest: Manifest, rows: list[tuple]) -> None:
    root, reference_proofs = plain.manifest(rows, manifest.fanout)
    actual = collect_rows(manifest.proofs().withColumn("root", fold("leaf", "proof")))
    assert {row[-1] for row in actual} == {manifest.root} == {root}
    expected = Counter(
        (*row[:2], plain.hash_leaf(row), subroot, *proof)
        for row, subroot, proof in reference_proofs
    )
    assert (
        Counter((*r[:4], *(tuple(step.values()) for step in r[4])) for r in actual)
        == expected
    )


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("manifest")
    write_manifest(table(spark, ROWS[::-1]), path, fanout=3)
    return Manifest.load(spark, path)


def test_proofs_match_reference_merkle_tree(manifest):
    assert_matches_reference(manifest, ROWS)
    sizes = {source: size for source, size, _ in collect_rows(manifest.subroots())}
    assert sizes == SOURCE_SIZES | {None: len(EDGE_CASE_ROWS)}


@pytest.mark.parametrize(
    "rows", [ROWS[-1:], ROWS[-2:], ROWS[:3]], ids=["leaf", "crown", "source"]
)
def test_single_node_is_not_rehashed(spark, tmp_path, nothing_is_small, rows):
    assert_matches_reference(write_manifest(table(spark, rows), tmp_path), rows)


def test_unchanged_corpus_verifies_without_cross_join(spark, manifest):
    report = manifest.verify(table(spark, ROWS))
    assert collect_rows(report.select("folded_root", "verified")) == [
        (manifest.root, True)
    ] * len(ROWS)
    assert "NestedLoop" not in get_physical_plan(
        report
    ) and "Cartesian" not in get_physical_plan(report)


def test_only_changed_missing_and_added_rows_fail_verification(spark, manifest):
    changes = {0: (0, None, None, None, ""), 4000: (4000, "a", "xa", 0, "text 0")}
    changes[77] = (77, "a", "xa", 3, "new")
    modified_rows = [row for row in ROWS if row[0] not in (*changes, 1000)] + list(
        changes.values()
    )
    report = manifest.verify(table(spark, modified_rows))
    failed = collect_rows(
        report.filter("NOT verified").select("doc_id", "leaf", "folded_root")
    )
    recorded = {row[0]: (row, proof) for row, _, proof in plain.manifest(ROWS, 3)[1]}
    expected = {(77, None, None), (1000, plain.hash_leaf(recorded[1000][0]), None)}
    for id_ in (0, 4000):
        row, proof = recorded[id_]
        expected.add(
            (
                id_,
                plain.hash_leaf(row),
                plain.compute_root_from_proof(plain.hash_leaf(changes[id_]), proof),
            )
        )
    assert set(failed) == expected and len(failed) == 4


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark, tmp_path):
    empty_manifest = write_manifest(table(spark, []), tmp_path)
    assert empty_manifest.root is None and collect_rows(empty_manifest.proofs()) == []
    assert collect_rows(
        empty_manifest.verify(table(spark, ROWS[:1])).select("verified")
    ) == [(False,)]
    with pytest.raises(InvalidArgumentError):
        write_manifest(table(spark, []), tmp_path, fanout=1)
