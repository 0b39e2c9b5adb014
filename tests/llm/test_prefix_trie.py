"""All conversations in this file are synthetic test data."""

import random
from collections import Counter
from itertools import product
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from stratafit.errors import InvalidArgumentError
from stratafit.llm import prefix_trie, trie_tails
from stratafit.llm.prefix_trie import build_trie
from stratafit.llm.trie_sweep import NODE_COLUMNS, TURN_BYTES
from stratafit.plans.summaries import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.llm.plain_trees import sha256, build_trie_nodes
from tests.support import collect_rows

CONFLICTING_COLUMNS = (
    *NODE_COLUMNS[1:],
    "path",
    "head",
    "level",
    "turn_id",
    "container",
    "length",
    "tail",
    "node",
)
REPLIES = [
    ("user", "hello there"),
    ("assistant", "hello there"),
    ("user", "a b\tc"),
    ("use", "r"),
]


def table(spark, rows):
    turns = create_local_dataframe(
        spark, rows, "conv_id bigint, turn int, role string, text string"
    )
    return turns.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def make_turns_df(spark, conversations):
    rows = [
        (id_, n, *turn)
        for id_, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return table(spark, random.Random(0).sample(rows, len(rows)))


def collect_trie_nodes(trie) -> list[tuple]:
    return sorted(collect_rows(trie.with_ending_digests().drop("n_words", "ending")))


@pytest.mark.parametrize("container_paths", [1, 6, 1000])
def test_trie_is_independent_of_container_burst_threshold(
    spark, configure, container_paths
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(1)
    ids = rng.sample(range(-50, 2000), 300) + [-(2**63), 2**63 - 1]
    conversations = {
        id_: rng.choices(REPLIES, [8, 2, 1, 1], k=rng.randrange(8)) for id_ in ids
    }
    conv_ids_df = create_local_dataframe(spark, zip(ids), "conv_id bigint")
    trie = build_trie(make_turns_df(spark, conversations), conv_ids_df, container_paths)
    assert collect_trie_nodes(trie) == build_trie_nodes(conversations)


def test_long_shared_prefix_splits_into_small_containers_in_few_passes(
    spark, monkeypatch, nothing_is_small
):
    prefix = [("system", f"rule {number}") for number in range(25)]
    conversations = {
        id_: [*prefix[: 5 + id_], ("user", f"q {id_ // 2}")] for id_ in range(60)
    }
    results = []
    original_fn = prefix_trie.deepest_heads
    monkeypatch.setattr(
        prefix_trie,
        "deepest_heads",
        lambda *args: results.append(original_fn(*args)) or results[0],
    )
    monkeypatch.setattr(
        prefix_trie, "lookup", lookup_spy := Mock(wraps=prefix_trie.lookup)
    )
    trie = build_trie(make_turns_df(spark, conversations), container_paths=4)
    assert (
        collect_trie_nodes(trie) == build_trie_nodes(conversations)
        and lookup_spy.call_count == 4
    )
    container_sizes = Counter(
        tuple(conversations[id_][: level + 1])
        for id_, _, level in collect_rows(results[0])
    )
    assert max(map(len, container_sizes)) == 26 and max(container_sizes.values()) <= 4


@pytest.mark.parametrize(("container_paths", "path_turns"), [(1000, 1), (2, 5)])
def test_trie_is_independent_of_max_path_length(
    spark, monkeypatch, container_paths, path_turns
):
    monkeypatch.setattr(trie_tails, "BLOCK_TURNS", 3)
    rng = random.Random(2)
    base_turns = rng.choices(REPLIES, k=30)
    turn_lists = [base_turns[:length] for length in (0, 1, 4, 5, 5, 9, 27, 30, 30)]
    turn_lists += [
        [("user", "alone")] * 5,
        [("user", "twice")] * 6,
        [("user", "twice")] * 6,
    ]
    for _ in range(60):
        turn_lists.append(
            rng.choice(turn_lists)[: rng.randrange(32)] + rng.choices(REPLIES, k=3)
        )
    conversations = dict(zip(rng.sample(range(-50, 2000), len(turn_lists)), turn_lists))
    conv_ids_df = create_local_dataframe(spark, zip(conversations), "conv_id bigint")
    trie = build_trie(
        make_turns_df(spark, conversations), conv_ids_df, container_paths, path_turns
    )
    assert collect_trie_nodes(trie) == build_trie_nodes(conversations)


def test_row_size_is_bounded_for_very_long_conversations(
    spark, monkeypatch, nothing_is_small
):
    prefix_length, length = 21_000, 22_000
    turns = spark.range(2 * length).selectExpr(
        *("id % 2 AS conv_id", "id DIV 2 AS turn", "'user' AS role"),
        f"concat('made up ', if(id < {2 * prefix_length}, id DIV 2 % 7, id)) AS text",
    )
    deepest_heads_spy = Mock(wraps=prefix_trie.deepest_heads)
    monkeypatch.setattr(prefix_trie, "deepest_heads", deepest_heads_spy)
    actual = collect_trie_nodes(build_trie(turns))
    max_path_bytes = (
        deepest_heads_spy.call_args.args[0].selectExpr("max(length(path))").first()[0]
    )
    assert max_path_bytes == prefix_trie.MAX_PATH_TURNS * TURN_BYTES

    expected = [(0, 0, None, 2, 1, 2, 3 * prefix_length, sha256(""))] + [
        (
            0,
            depth,
            0,
            2,
            1 + (depth == prefix_length),
            2,
            3 * (prefix_length - depth + 1),
            sha256(""),
        )
        for depth in range(1, prefix_length + 1)
    ]
    for id_, depth in product((0, 1), range(prefix_length + 1, length + 1)):
        parent = id_ if depth > prefix_length + 1 else 0
        has_child = int(depth < length)
        expected.append(
            (
                id_,
                depth,
                parent,
                1,
                has_child,
                1,
                0,
                sha256("" if has_child else str(id_)),
            )
        )
    assert actual == sorted(expected)


@pytest.mark.parametrize("path_turns", [2, prefix_trie.MAX_PATH_TURNS])
def test_handles_null_empty_and_duplicate_turns(spark, path_turns):
    rows = [(1, n, "user", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2, 9, "user", ""),
        (2, None, "user", None),
        (2, 70, "user", EDGE_CASE_TEXTS[-1]),
    ]
    rows += [
        (3, 0, None, EDGE_CASE_TEXTS[-1]),
        (4, 0, "", EDGE_CASE_TEXTS[-1]),
        (4, 0, "", EDGE_CASE_TEXTS[-1]),
    ]
    expected = {
        1: [("user", text or "") for text in EDGE_CASE_TEXTS],
        2: [("user", ""), ("user", ""), ("user", EDGE_CASE_TEXTS[-1])],
        3: [("", EDGE_CASE_TEXTS[-1])],
        4: [("", EDGE_CASE_TEXTS[-1])] * 2,
    }
    turns = table(spark, [*rows, (None, 0, "user", "of no conversation")])
    trie = build_trie(turns, path_turns=path_turns)
    assert collect_trie_nodes(trie) == build_trie_nodes(expected)
    joined_rows = collect_rows(
        trie.with_turns(turns).select("conv_id", "depth", "role", "text")
    )
    assert len(joined_rows) == len(build_trie_nodes(expected))
    assert all(
        row[2:] == [(None, None), *expected[row[0]]][row[1]] for row in joined_rows
    )


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [
        (id_, 0, *turn)
        for id_ in range(6)
        for turn in random.Random(id_).sample(REPLIES, 4)
    ]
    nodes = collect_rows(
        build_trie(table(spark, rows)).nodes.select("depth", "n_convs")
    )
    assert sorted(nodes) == [(depth, 6) for depth in range(5)]


def test_empty_input_returns_no_nodes(spark):
    assert collect_trie_nodes(build_trie(table(spark, []))) == []
    with pytest.raises(InvalidArgumentError):
        build_trie(table(spark, []), container_paths=0)
