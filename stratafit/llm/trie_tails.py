"""Build the tail (deep) nodes of a burst trie, for conversations too long to fit in one path row.

From a fixed depth on, every container is treated as burst. Each row is then a single turn of a
conversation, and running aggregates are computed in small blocks of turns. This avoids skew: even
a conversation with a third of all turns is spread over all tasks, including when other
conversations share its entire path.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stratafit.llm.trie_heads import turn_word_count
from stratafit.llm.trie_sweep import NODE_COLUMNS
from stratafit.plans.joins import lookup
from stratafit.plans.lineage import rewrite
from stratafit.plans.summaries import aggregate

BLOCK_TURNS = 32


class TrieTails(NamedTuple):
    """The tail nodes, and ``(ending, conv_id)`` for each conversation that passes through them."""

    nodes: DataFrame
    endings: DataFrame


class RunningAggregate(NamedTuple):
    """A blockwise running aggregate.

    ``within`` accumulates values inside a block. ``behind`` merges the total of the preceding
    blocks with that result.
    """

    within: Callable[[str, WindowSpec], Column]
    behind: Callable[[Column, Column], Column]


def build_tail_nodes(
    turns: DataFrame, first_depth: int, max_length: int, staging_dir: str
) -> TrieTails:
    """Build the trie from ``first_depth`` on, given all ``(conv_id, depth, length, turn_id)`` rows.

    Subtree totals are sums over conversations. Each node's own contribution is assigned only to
    its lowest ``conv_id``, so that each ancestor counts it exactly once.
    """
    tail_turns = rewrite(
        _with_node_keys(turns, max_length).filter(f"depth >= {first_depth}"),
        staging_dir,
    )
    node_stats = aggregate(
        tail_turns,
        ["node"],
        "min(conv_id) AS name",
        "(count(*) - 1) * max(n_words) AS own_tokens",
        "bigint(every(depth = length)) AS own_leaves",
    )
    contributions = lookup(tail_turns, rewrite(node_stats, staging_dir)).selectExpr(
        *("conv_id", "name", "depth", "n_words", "length - depth AS place"),
        "if(depth = length, unhex(node), NULL) AS ending",
        "if(name = conv_id, own_leaves, 0) AS n_leaves",
        "if(name = conv_id, own_tokens, 0) AS saved_tokens",
    )
    contributions = rewrite(contributions, staging_dir)
    running_sum = RunningAggregate(
        lambda column, window: F.sum(column).over(window), lambda acc, x: acc + x
    )
    nodes = aggregate(
        _compute_running_aggregate(
            contributions,
            ["n_leaves", "saved_tokens"],
            running_sum,
            max_length - first_depth + 1,
        ),
        ["name AS conv_id", "depth", "n_words"],
        *(
            "count(*) AS n_convs",
            "sum(n_leaves) AS n_leaves",
            "sum(saved_tokens) AS saved_tokens",
        ),
        "max(ending) AS ending",
    )
    join_keys = ["conv_id", "depth"]
    parents = contributions.selectExpr(
        "conv_id", "depth + 1 AS depth", "name AS parent_conv_id"
    )
    nodes = rewrite(nodes.join(parents, join_keys, "left"), staging_dir)
    parent_keys = ["parent_conv_id AS conv_id", "depth - 1 AS depth"]
    nodes = nodes.join(
        aggregate(nodes, parent_keys, "count(*) AS n_children"), join_keys, "left"
    )
    endings = contributions.filter("ending IS NOT NULL").select("ending", "conv_id")
    return TrieTails(
        rewrite(nodes.fillna(0, "n_children").select(*NODE_COLUMNS), staging_dir),
        endings,
    )


def _with_node_keys(turns: DataFrame, max_length: int) -> DataFrame:
    """Add each turn's ``n_words`` and ``node``, a hash of the conversation up to that turn."""
    running_hash = RunningAggregate(
        lambda column, window: F.sha2(
            F.concat_ws("", F.collect_list(column).over(window)), 256
        ),
        lambda acc, x: F.sha2(F.concat(acc, F.lit("/"), x), 256),
    )
    rows = turns.selectExpr(
        *("conv_id", "depth", "length", "depth - 1 AS place", "hex(turn_id) AS node"),
        f"{turn_word_count('turn_id', '1')} AS n_words",
    )
    return _compute_running_aggregate(rows, ["node"], running_hash, max_length).drop(
        "place"
    )


def _compute_running_aggregate(
    rows: DataFrame, columns: list[str], fold: RunningAggregate, max_length: int
) -> DataFrame:
    """Replace ``columns`` with running aggregates per conversation, ordered by 0-based ``place``.

    The totals of the full blocks form a shorter sequence, which is aggregated recursively.
    """
    rows = rows.withColumn("block", F.expr(f"place DIV {BLOCK_TURNS}"))
    window = Window.partitionBy("conv_id", "block").orderBy("place")
    rows = rows.withColumns({column: fold.within(column, window) for column in columns})
    if max_length <= BLOCK_TURNS:
        return rows.drop("block")
    block_totals = rows.filter(f"(place + 1) % {BLOCK_TURNS} = 0")
    block_totals = block_totals.selectExpr("conv_id", "block AS place", *columns)
    prefix_totals = _compute_running_aggregate(
        block_totals, columns, fold, max_length // BLOCK_TURNS
    )
    prefix_struct = f"struct({', '.join(columns)}) AS upto"
    prefix_totals = prefix_totals.selectExpr(
        "conv_id", "place + 1 AS block", prefix_struct
    )
    joined = rows.join(prefix_totals.hint("merge"), ["conv_id", "block"], "left")
    totals = {
        c: F.coalesce(fold.behind(F.col(f"upto.{c}"), F.col(c)), c) for c in columns
    }
    return joined.withColumns(totals).drop("block", "upto")
