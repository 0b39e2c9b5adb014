"""An exact prefix filter for buckets skewed by texts that do not match, such as templated pages.

Shingles are ordered by document frequency, rarest first (Xiao et al., WWW 2008). A text is
*distinctive* if its common shingles alone cannot make it match any text at least as long. Two
distinctive texts therefore match only if they share a rare shingle, and their rarest shared shingle
is then in a short *prefix* of both. They only need comparing in the small buckets of those shingles.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.llm.minhash import MinHash
from stratafit.llm.texts import map_texts
from stratafit.plans.joins import lookup
from stratafit.plans.lineage import rewrite
from stratafit.plans.summaries import aggregate


class PrefixFilterResult(NamedTuple):
    """The nodes whose texts are all distinctive, and ``(node, bucket)`` rows for rare shingles."""

    distinctive: DataFrame
    rare_buckets: DataFrame


def compute_prefix_filter(
    texts: DataFrame, minhash: MinHash, max_doc_freq: int, temp_dir: str
) -> PrefixFilterResult:
    """Prefix-filter ``(node, text)`` rows. A shingle is rare if it is in at most ``max_doc_freq`` rows."""
    shingle_sets = map_texts("text", minhash.hashed_sets, "array<bigint>").alias(
        "shingles"
    )
    shingle_sets = rewrite(
        texts.select("node", F.xxhash64("text").alias("version"), shingle_sets),
        temp_dir,
    )
    postings = shingle_sets.selectExpr(
        "node", "version", "size(shingles) AS n", "explode(shingles) AS shingle"
    )
    shared_shingles = aggregate(postings, ["shingle"], "count(*) AS holders").filter(
        "holders > 1"
    )
    is_rare_expr = f"holders <= {max_doc_freq}"
    ranked = aggregate(
        lookup(postings, rewrite(shared_shingles, temp_dir)),
        ["node", "version", "bigint(n) AS n"],
        "count_if(holders IS NULL) AS n_own",
        f"count_if(NOT {is_rare_expr}) AS n_common",
        f"sort_array(collect_list(struct(holders, shingle)) FILTER (WHERE {is_rare_expr})) AS rare",
    )
    numerator, denominator = minhash.ratio
    # A match leaves at most (1 - threshold) of a set unshared, so a prefix one shingle longer must overlap.
    prefix_length_expr = f"n * {denominator - numerator} DIV {denominator} + 1"
    prefixes = ranked.selectExpr(
        "node",
        f"n_common * {numerator + denominator} < n * {2 * numerator} AS is_distinctive",
        f"slice(rare.shingle, 1, int(greatest({prefix_length_expr} - n_own, 0))) AS prefix",
    )
    prefixes = rewrite(prefixes, temp_dir)
    nodes = aggregate(prefixes, ["node"], "every(is_distinctive) AS is_distinctive")
    buckets = prefixes.filter("is_distinctive").selectExpr(
        "node", "explode(prefix) AS bucket"
    )
    return PrefixFilterResult(nodes.filter("is_distinctive"), buckets)
