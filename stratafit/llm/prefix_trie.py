"""Prefix trie of conversations, built as a burst trie (Heinz, Zobel and Williams, TOIS 2002).

A *node* is a prefix of turns, and its *members* are the conversations that start with that prefix.
Training or serving on the trie computes each node once instead of once per member.

1. Hash each turn to a short id before any shuffle, so no text is shuffled. Represent each
   conversation as the *path* of its turn ids, and deduplicate identical paths.
2. Start with all paths in one container. *Burst* any oversized container: it becomes a *head* node,
   and its path suffixes are split into one container per next turn id.
3. Partition the remaining containers into shards, sort them, and build nodes in a stack-based sweep.
4. Emit per-shard totals for the ancestor heads, and aggregate them up to the root.

This avoids data skew: a prefix shared by a third of the corpus becomes a head rather than a single
task's group. A conversation holding a third of all turns does not overload a task either: paths
have a bounded length, at 20 bytes per turn, and deeper nodes are built by
:mod:`stratafit.llm.trie_tails`.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratafit.llm.texts import sanitize_text
from stratafit.llm.trie_heads import build_head_nodes, path_prefix, prefix_digest
from stratafit.llm.trie_sweep import (
    ID_BYTES,
    NODE_COLUMNS,
    SWEEP_SCHEMA,
    TURN_BYTES,
    to_record_batches,
    as_rows,
    sweep_containers,
)
from stratafit.llm.trie_tails import TrieTails, build_tail_nodes
from stratafit.plans.joins import lookup
from stratafit.plans.lineage import new_temp_path, rewrite
from stratafit.plans.numbering import add_group_row_number
from stratafit.plans.sizing import choose_num_partitions
from stratafit.plans.summaries import aggregate, create_local_dataframe, union_all
from stratafit.validation import require_int

MAX_CONTAINER_PATHS = 1000
MAX_PATH_TURNS = 1024


@dataclass(frozen=True)
class PrefixTrie:
    """A trie as two materialized tables. Nodes are keyed by minimum member ``conv_id`` and ``depth``.

    Attributes:
        nodes: The key columns, plus ``parent_conv_id`` (null for the root), ``n_convs`` (member
            count), ``n_children`` and ``n_words`` (word count of the last turn). ``n_leaves`` and
            ``saved_tokens`` are totals over the subtree, including the node itself; each node saves
            ``n_words * (n_convs - 1)`` tokens. ``ending`` is null unless a conversation ends there.
        endings: ``(ending, conv_id)`` for every conversation.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_turns(self, turns: DataFrame) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn (null for the root)."""
        turns_with_ids = _select_turn_ids(turns).withColumn("turn_id", _turn_id())
        numbered_turns = add_group_row_number(
            turns_with_ids, ["conv_id"], ["turn", "turn_id"], "depth"
        )
        return self.nodes.join(
            numbered_turns.drop("turn", "turn_id"), ["conv_id", "depth"], "left"
        )

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a hash of the conversation ids that end at each.

        The hash input is the ids in ascending order, comma-separated. Sorting and formatting run in
        parallel over range partitions. Hashing is inherently sequential, so each ending's text is
        then streamed through a single hasher in bounded chunks.
        """
        num_partitions = choose_num_partitions(self.endings)
        sort_cols = ["ending", "conv_id"]
        sorted_endings = self.endings.repartitionByRange(
            num_partitions, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        chunks = sorted_endings.mapInArrow(
            _format_conv_ids, "ending binary, conv_id bigint, ids string"
        )
        sorted_chunks = chunks.repartition(
            num_partitions, "ending"
        ).sortWithinPartitions(*sort_cols)
        digests = sorted_chunks.mapInArrow(
            _hash_pieces, "ending binary, ends_sha256 string"
        )
        # Most nodes have no ending. Keep them out of the join to avoid skew on the null key.
        non_terminal_nodes = self.nodes.filter("ending IS NULL").selectExpr(
            "*", "sha2('', 256) AS ends_sha256"
        )
        return non_terminal_nodes.unionByName(self.nodes.join(digests, "ending"))


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    container_paths: int = MAX_CONTAINER_PATHS,
    path_turns: int = MAX_PATH_TURNS,
) -> PrefixTrie:
    """Build the prefix trie from ``(conv_id, turn, role, text)`` rows, ignoring other columns.

    Each conversation is ordered by ``turn``, nulls first, with ties broken by a content hash.
    Duplicate rows count as separate turns. A null role or text is treated as empty, and texts are
    never truncated. Rows with a null ``conv_id`` are dropped. An id in ``conv_ids`` that has no
    turns ends at the root. If there are no conversations, the trie has no nodes, not even a root.

    ``container_paths`` is the size above which a container bursts, and ``path_turns`` is the depth
    from which all containers burst. Neither affects the resulting trie.
    """
    require_int("container_paths", container_paths, low=1)
    require_int("path_turns", path_turns, low=1)
    folder = new_temp_path(turns.sparkSession, "trie")
    ids = _select_turn_ids(turns).select("conv_id", "turn", _turn_id().alias("turn_id"))
    prefix_turns, tails = _split_off_tails(rewrite(ids, folder), path_turns, folder)
    if conv_ids is not None:
        prefix_turns = union_all(
            [prefix_turns, conv_ids.select(F.col("conv_id").cast("bigint")).dropna()]
        )
    path_expr = (
        "coalesce(listagg(turn_id) WITHIN GROUP (ORDER BY turn, turn_id), X'') AS path"
    )
    conversations = rewrite(aggregate(prefix_turns, ["conv_id"], path_expr), folder)
    paths = aggregate(
        conversations, ["path"], "min(conv_id) AS conv_id", "count(*) AS n_convs"
    )
    # Exclude the last turn of a truncated path here, because the sweep adds its words itself.
    tail_fields = "ending, n_children, n_leaves, saved_tokens - (n_convs - 1) * n_words AS saved_tokens"
    tail_roots = tails.nodes.filter(f"depth = {path_turns}").selectExpr(
        "conv_id", f"({tail_fields}) AS tail"
    )
    paths = rewrite(
        paths.join(tail_roots, "conv_id", "left").select(*paths.columns, "tail"), folder
    )
    root_conv_id = paths.selectExpr("coalesce(min(conv_id), 0)").first()[0]

    paths_with_heads = paths.join(
        deepest_heads(paths, container_paths, folder), "conv_id", "left"
    )
    paths_with_heads = paths_with_heads.selectExpr(
        f"coalesce(head, {root_conv_id}L) AS head",
        "coalesce(level, 0) AS level",
        *paths.columns,
    )
    container_key = F.expr(path_prefix("level + 1"))
    shards = paths_with_heads.repartition(choose_num_partitions(paths), container_key)
    shards = shards.sortWithinPartitions("head", "level", "path")
    sweep_output = rewrite(shards.mapInArrow(sweep_containers, SWEEP_SCHEMA), folder)

    heads = build_head_nodes(sweep_output.filter("path IS NOT NULL"), folder)
    nodes = (
        sweep_output.filter("path IS NULL")
        .select(*NODE_COLUMNS)
        .union(rewrite(heads, folder))
    )
    short_convs = conversations.filter(f"length(path) < {path_turns * TURN_BYTES}")
    endings = short_convs.selectExpr(
        "unhex(sha2(path, 256)) AS ending", "conv_id"
    ).union(tails.endings)
    return PrefixTrie(nodes.union(tails.nodes.filter(f"depth > {path_turns}")), endings)


def _split_off_tails(
    ids: DataFrame, path_turns: int, folder: str
) -> tuple[DataFrame, TrieTails]:
    """Return each conversation's first ``path_turns`` turns, and the trie from that depth down."""
    lengths = aggregate(ids, ["conv_id"], "count(*) AS length").filter(
        f"length >= {path_turns}"
    )
    max_length = lengths.selectExpr("max(length)").first()[0]
    if max_length is None:
        empty_df = create_local_dataframe(ids.sparkSession, [], SWEEP_SCHEMA)
        return ids, TrieTails(
            empty_df.select(*NODE_COLUMNS), empty_df.select("ending", "conv_id")
        )
    ids_with_length = rewrite(lookup(ids, rewrite(lengths, folder)), folder)
    short_convs = ids_with_length.filter("length IS NULL")
    long_convs = ids_with_length.filter("length IS NOT NULL")
    long_convs = rewrite(
        add_group_row_number(long_convs, ["conv_id"], ["turn", "turn_id"], "depth"),
        folder,
    )
    prefix_turns = union_all(
        [short_convs, long_convs.filter(f"depth <= {path_turns}")]
    ).select(ids.columns)
    return prefix_turns, build_tail_nodes(long_convs, path_turns, max_length, folder)


def deepest_heads(paths: DataFrame, container_paths: int, folder: str) -> DataFrame:
    """Return ``(conv_id, head, level)`` for the head above each path's container, unless it is the root.

    Each pass bursts the oversized containers of several levels at once, covering twice as many
    levels as the previous pass. Only paths that were in an oversized container at every level
    continue to the next pass, so a shared prefix of ``n`` turns takes about ``log n`` passes.
    """
    pending_paths, start_level = paths, 1
    head_dfs = [paths.limit(0).selectExpr("conv_id", "conv_id AS head", "0 AS level")]
    while True:
        end_level = 2 * start_level
        max_level_expr = f"least({end_level}, int(length(path) DIV {TURN_BYTES}))"
        prefixes = (
            pending_paths.filter(f"{max_level_expr} >= {start_level}")
            .selectExpr(
                "conv_id",
                "path",
                f"explode(sequence({start_level}, {max_level_expr})) AS level",
            )
            .selectExpr("conv_id", "level", f"{prefix_digest('level')} AS container")
        )
        container_sizes = aggregate(
            prefixes, ["container"], "min(conv_id) AS head", "count(*) AS n_paths"
        )
        oversized = rewrite(
            container_sizes.filter(f"n_paths > {container_paths}").drop("n_paths"),
            folder,
        )
        if oversized.isEmpty():
            return _select_deepest_heads(union_all(head_dfs))
        head_dfs.append(
            rewrite(
                _select_deepest_heads(
                    lookup(prefixes, oversized).filter("head IS NOT NULL")
                ),
                folder,
            )
        )
        pending_paths = paths.join(
            head_dfs[-1].filter(f"level = {end_level}"), "conv_id", "left_semi"
        )
        start_level = end_level + 1


def _select_deepest_heads(heads: DataFrame) -> DataFrame:
    return aggregate(
        heads, ["conv_id"], "max_by(head, level) AS head", "max(level) AS level"
    )


def _select_turn_ids(turns: DataFrame) -> DataFrame:
    content_cols = (sanitize_text(name).alias(name) for name in ("role", "text"))
    sanitized_turns = turns.select(
        F.col("conv_id").cast("bigint"), "turn", *content_cols
    )
    return sanitized_turns.filter("conv_id IS NOT NULL")


def _turn_id() -> Column:
    """Build the turn id: 128 bits of the SHA-256 of role and text, followed by the word count."""
    digest_expr = "sha2(concat(octet_length(role), ':', role, text), 256)"
    word_count_expr = r"hex(regexp_count(text, r'[^\x20\x09-\x0D]++'))"
    count_digits = 2 * (TURN_BYTES - ID_BYTES)
    return F.expr(
        f"unhex(concat(left({digest_expr}, {2 * ID_BYTES}), lpad({word_count_expr}, {count_digits}, '0')))"
    )


def _format_conv_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_chunks() -> Iterable[tuple]:
        for batch in batches:
            for ending, rows in groupby(as_rows([batch]), itemgetter(0)):
                ids = [conv_id for _, conv_id in rows]
                yield ending, ids[0], ",".join(map(str, ids))

    return to_record_batches(
        iter_chunks(),
        {"ending": pa.binary(), "conv_id": pa.int64(), "ids": pa.string()},
    )


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterable[tuple]:
        for ending, chunks in groupby(as_rows(batches), itemgetter(0)):
            hasher = hashlib.sha256()
            for chunk_index, (_, _, ids) in enumerate(chunks):
                hasher.update((f",{ids}" if chunk_index else ids).encode())
            yield ending, hasher.hexdigest()

    return to_record_batches(
        iter_digests(), {"ending": pa.binary(), "ends_sha256": pa.string()}
    )
