"""Build the head (upper) nodes of a burst trie, whose conversations span many shards.

Totals are computed with aggregations and with windows bounded by the length of one conversation,
so no single task has to process all head nodes or the entire subtree of one.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratafit.llm.trie_sweep import ID_BYTES, NODE_COLUMNS, TOTAL_COLUMNS, TURN_BYTES
from stratafit.plans.joins import lookup
from stratafit.plans.lineage import rewrite
from stratafit.plans.summaries import aggregate


def path_prefix(n_turns: str) -> str:
    """Return SQL for the first ``n_turns`` turns of the ``path`` column."""
    return f"substr(path, 1, ({n_turns}) * {TURN_BYTES})"


def prefix_digest(n_turns: str) -> str:
    """Return SQL for the SHA-256 digest of :func:`path_prefix`, used as a fixed-length key."""
    return f"unhex(sha2({path_prefix(n_turns)}, 256))"


def turn_word_count(path: str, turn_number: str) -> str:
    """Return SQL for the word count stored in ``path`` for the 1-based ``turn_number``."""
    start = f"({turn_number} - 1) * {TURN_BYTES} + {ID_BYTES + 1}"
    return (
        f"bigint(conv(hex(substr({path}, {start}, {TURN_BYTES - ID_BYTES})), 16, 10))"
    )


def build_head_nodes(partials: DataFrame, staging_dir: str) -> DataFrame:
    """Build all head nodes from the per-shard partial totals of the heads that have containers.

    The partials are merged by path and exploded to every head on the way to the root, and each head
    sums the rows it receives. One path per head, its ``carrier``, also propagates the head's own
    contribution, so that each ancestor counts it exactly once.
    """
    ending_expr = "unhex(max(hex(ending))) AS ending"
    sum_exprs = [f"sum({name}) AS {name}" for name in TOTAL_COLUMNS]
    partials = aggregate(
        partials, ["path"], "min(conv_id) AS conv_id", *sum_exprs, ending_expr
    )
    prefixes = (
        partials.selectExpr(
            "*",
            "unhex(sha2(path, 256)) AS report",
            f"length(path) DIV {TURN_BYTES} AS level",
        )
        .selectExpr("*", "explode(sequence(0, level)) AS depth")
        .selectExpr(
            "* EXCEPT (path, ending)",
            f"{prefix_digest('depth')} AS head",
            f"if(depth = 0, 0, {turn_word_count('path', 'depth')}) AS n_words",
            "if(depth = level, ending, NULL) AS ending",
        )
    )
    prefixes = rewrite(prefixes, staging_dir)
    heads = aggregate(
        prefixes,
        ["head"],
        "min(conv_id) AS name",
        "min(report) AS carrier",
        "(sum(n_convs) - 1) * max(n_words) AS own_tokens",
        "int(every(depth = level AND n_children = 0)) AS own_leaves",
    )
    bottom_up = Window.partitionBy("report").orderBy(F.desc("depth"))
    is_carrier = F.expr("bigint(carrier = report)")
    propagated = lookup(prefixes, rewrite(heads, staging_dir)).withColumns(
        {
            "conv_id": F.col("name"),
            "parent_conv_id": F.lead("name").over(bottom_up),
            "n_children": F.coalesce(F.lag(is_carrier).over(bottom_up), "n_children"),
            "n_leaves": F.sum(is_carrier * F.col("own_leaves")).over(bottom_up)
            + F.col("n_leaves"),
            "saved_tokens": F.sum(is_carrier * F.col("own_tokens")).over(bottom_up)
            + F.col("saved_tokens"),
        }
    )
    group_keys = ["conv_id", "depth", "parent_conv_id", "n_words"]
    return aggregate(propagated, group_keys, *sum_exprs, ending_expr).select(
        *NODE_COLUMNS
    )
