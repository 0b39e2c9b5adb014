"""Near-duplicate detection with b-bit MinHash, verifying every edge on the full shingle sets.

1. All texts are sketched in one pass. Documents with identical sets are merged into one *node*.
2. Nodes with the same LSH band hash share a bucket. Only the texts of those nodes are read again.
3. Each node is compared with one *hub*, the most frequent representative of its buckets. This
   connects a cluster of near-duplicates with one comparison per member, regardless of its size.
4. In skewed buckets that still hold many unconnected nodes, :mod:`stratafit.llm.prefix_filter`
   finds the nodes that can only match through a rare shingle, and buckets them by that instead.
5. Buckets that still span several connected components are split into tiles that cover every
   remaining pair. No bucket is truncated, and pairs within a bucket's main component are skipped.

In both comparison stages, the packed signatures prune most pairs before any sets are compared.
"""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.llm.minhash import SKETCH_SCHEMA, MinHash
from stratafit.llm.prefix_filter import compute_prefix_filter
from stratafit.llm.texts import select_id_and_text, map_texts
from stratafit.llm.tiles import BOTH, LEFT, RIGHT, verify_candidate_pairs, screen
from stratafit.plans.filters import BloomKeyFilter
from stratafit.plans.graphs import component_roots
from stratafit.plans.joins import lookup
from stratafit.plans.lineage import materialize, rewrite
from stratafit.plans.sizing import ensure_parallelism
from stratafit.plans.summaries import aggregate, union_all
from stratafit.storage.filesystem import temporary_folder
from stratafit.validation import require_int

DOCS_PER_CHUNK = 400
# When sizing chunks, a document counts as one unit of load per this many shingles.
SHINGLES_PER_DOC = 1000
# An extra hub tile only costs one replica of the hub, so each chunk is split over this many tiles.
HUB_TILES_PER_CHUNK = 16

MEMBER_COLUMNS = ["bucket", "band", "node", "load", "is_distinctive"]


def near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), chunk_docs: int = DOCS_PER_CHUNK
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every input row.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    A tile holds two chunks of about ``chunk_docs`` documents; this affects only performance.

    Null texts and texts without words have no shingles and match nothing. Rows with a null id also
    match nothing, and are kept. Rows that share an id count as one document, which can match through
    any of its texts. Other columns are ignored, and empty input returns no rows.
    """
    require_int("chunk_docs", chunk_docs, low=1)
    texts = select_id_and_text(docs)
    with temporary_folder(docs.sparkSession, "near-duplicates") as temp_dir:
        sketches = texts.select(
            "doc_id", map_texts("text", minhash.sketch, SKETCH_SCHEMA).alias("sketch")
        )
        sketches = rewrite(sketches.select("doc_id", "sketch.*"), temp_dir)
        nodes = aggregate(
            sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL"),
            ["digest", "n_shingles", "bands", "signature"],
            "min(doc_id) AS node",
            "count(*) AS copies",
        )
        nodes = rewrite(nodes, temp_dir)
        components = _ComponentFinder(minhash, chunk_docs, temp_dir).components(
            nodes, texts
        )

        doc_nodes = sketches.select("doc_id", "n_shingles", "digest")
        doc_nodes = lookup(
            doc_nodes, nodes.filter("copies > 1").select("digest", "node")
        ).selectExpr("doc_id", "n_shingles", "if(node < doc_id, node, doc_id) AS node")
        component_expr = "coalesce(component, node)"
        return materialize(
            lookup(rewrite(doc_nodes, temp_dir), components).selectExpr(
                "doc_id",
                "n_shingles",
                f"{component_expr} AS component_id",
                f"doc_id <=> {component_expr} AS kept",
            )
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, with all its columns.

    If several rows share that id, the one whose text sorts first is kept. Rows without matches,
    such as empty texts, are all kept; see :func:`near_duplicates`.
    """
    labelled = near_duplicates(docs, minhash).filter("doc_id IS NOT NULL")
    by_id = aggregate(labelled, ["doc_id"], "bool_and(kept) AS kept", "count(*) AS n")
    affected = materialize(by_id.filter("NOT kept OR n > 1"))
    unaffected = BloomKeyFilter(affected.select("doc_id")).others(docs)
    if affected.filter("kept").isEmpty():
        return unaffected
    duplicate_id_rows = BloomKeyFilter(
        affected.filter("kept").select("doc_id")
    ).matching(docs)
    deduplicated = aggregate(
        duplicate_id_rows, ["doc_id"], "min_by(struct(*), coalesce(text, '')) AS row"
    )
    return unaffected.union(deduplicated.select("row.*"))


class _ComponentFinder:
    """Finds the connected components of the nodes, writing intermediate tables to ``temp_dir``."""

    def __init__(self, minhash: MinHash, chunk_docs: int, temp_dir: str):
        self._method = minhash
        self._chunk_docs = chunk_docs
        self._folder = temp_dir

    def components(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """Return ``(node, component)`` for the nodes that have at least one edge."""
        members = self._shared_buckets(nodes)
        candidates = self._suspects(members, nodes, texts)

        def verify_edges(assignments: DataFrame) -> DataFrame:
            return rewrite(
                verify_candidate_pairs(assignments, candidates, self._method),
                self._folder,
            )

        edges = []
        pending = members
        prev_num_assignments = math.inf
        for iteration in count(1):
            edges.append(verify_edges(self._seats_at_hubs(pending)))
            components = self._label(union_all(edges))
            members = self._open_buckets(members, components, iteration)
            agg_exprs = "count(*)", "coalesce(sum(tiles), 0)", "any(is_crowded)"
            num_members, num_assignments, has_skew = members.selectExpr(
                *agg_exprs
            ).first()
            # Retry with new hubs while tiling would be expensive and each round still halves its cost.
            if (
                num_assignments <= 2 * num_members
                or 2 * num_assignments > prev_num_assignments
            ):
                break
            pending = members.filter("NOT in_main")
            prev_num_assignments = num_assignments
        if not num_members:
            return components
        if has_skew:
            members = self._open_buckets(
                self._with_prefixes(members, candidates), components, iteration
            )
        edges.append(
            verify_edges(
                screen(self._seats_in_tiles(members), candidates, self._method)
            )
        )
        return self._label(union_all(edges))

    def _shared_buckets(self, nodes: DataFrame) -> DataFrame:
        """Return the members of buckets with more than one node, each with its bucket's ``hub``."""
        members = nodes.selectExpr(
            "posexplode(bands) AS (band, bucket)",
            "node",
            f"least(ceil(n_shingles / {SHINGLES_PER_DOC}), {self._chunk_docs}) AS load",
            "false AS is_distinctive",
        )
        buckets = aggregate(
            members, ["bucket"], "min(node) AS hub", "max(node) AS last"
        )
        buckets = rewrite(buckets.filter("hub < last").drop("last"), self._folder)
        members = lookup(
            BloomKeyFilter(buckets.select("bucket")).possible(members), buckets
        )
        return rewrite(members.filter("hub IS NOT NULL"), self._folder)

    def _suspects(
        self, members: DataFrame, nodes: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Return the sketch and text of every candidate, i.e. every node that shares a bucket."""
        ids = rewrite(members.select("node").distinct(), self._folder)
        node_filter = BloomKeyFilter(ids)
        sketches = node_filter.matching(
            nodes.select("node", "n_shingles", "bands", "signature")
        )
        texts = node_filter.possible(texts.withColumnRenamed("doc_id", "node"))
        return rewrite(sketches.join(texts, "node").distinct(), self._folder)

    def _with_prefixes(self, members: DataFrame, candidates: DataFrame) -> DataFrame:
        """Flag the distinctive nodes of skewed buckets and add them to rare-shingle buckets."""
        skewed_nodes = aggregate(
            members.filter("is_crowded"), ["node"], "max(load) AS load"
        )
        skewed_nodes = rewrite(skewed_nodes, self._folder)
        texts = ensure_parallelism(
            candidates.join(skewed_nodes, "node", "left_semi"), "node"
        )
        distinctive, rare_buckets = compute_prefix_filter(
            texts, self._method, self._chunk_docs, self._folder
        )
        flagged = members.drop("is_distinctive").join(distinctive, "node", "left")
        rare_members = lookup(rare_buckets, skewed_nodes).selectExpr("*", "0 AS band")
        return union_all([flagged, rare_members]).fillna(False, "is_distinctive")

    def _seats_at_hubs(self, members: DataFrame) -> DataFrame:
        """Assign each node to a tile with its most frequent hub, salting hot hubs across tiles."""
        node_hubs = aggregate(
            members.filter("node != hub"),
            ["node"],
            "mode(hub, true) AS hub",
            "max(load) AS load",
        )
        node_hubs = rewrite(node_hubs, self._folder)
        num_tiles_expr = f"ceil({HUB_TILES_PER_CHUNK} * sum(load) / {self._chunk_docs})"
        hubs = aggregate(
            node_hubs, ["hub"], f"least(count(*), {num_tiles_expr}) AS chunks"
        )
        assignments = union_all(
            [
                hubs.selectExpr(
                    "hub", "explode(sequence(0, chunks - 1)) AS chunk", "hub AS node"
                ),
                lookup(node_hubs, hubs).selectExpr(
                    "hub", "pmod(xxhash64(node), chunks) AS chunk", "node"
                ),
            ]
        )
        return assignments.selectExpr(
            "xxhash64(hub, chunk) AS tile",
            f"if(node = hub, {LEFT}, {RIGHT}) AS side",
            "0 AS band",
            "node",
            "node AS component",
        )

    def _open_buckets(
        self, members: DataFrame, components: DataFrame, iteration: int
    ) -> DataFrame:
        """Return the members of buckets that span several components, hash-partitioned into chunks.

        A bucket's *main* part is its largest component, or its distinctive members if their load is
        greater. The chunks of that part come last and need not be compared with each other. ``tiles``
        is the number of chunks, starting from the first, that a member must be compared with.
        """
        members = lookup(members.select(MEMBER_COLUMNS), components)
        members = members.withColumn("component", F.coalesce("component", "node"))
        members = rewrite(members, self._folder)
        hub_expr = f"min_by(node, xxhash64({iteration}, node))"
        load_exprs = (
            "sum(load) AS load",
            "sum(if(is_distinctive, load, 0)) AS distinctive",
        )
        component_loads = aggregate(
            members, ["bucket", "component"], *load_exprs, f"{hub_expr} AS node"
        )
        main_load_expr = "greatest(max(load), sum(distinctive))"
        buckets = aggregate(
            component_loads,
            ["bucket"],
            f"{hub_expr} AS hub",
            f"if(max(load) = {main_load_expr}, max(struct(load, component)).component, NULL) AS main",
            f"ceil({main_load_expr} / {self._chunk_docs}) AS main_chunks",
            f"ceil((sum(load) - {main_load_expr}) / {self._chunk_docs}) AS other_chunks",
        )
        members = (
            lookup(members, buckets.filter("other_chunks > 0"))
            .filter("hub IS NOT NULL")
            .selectExpr("*", "coalesce(component = main, is_distinctive) AS in_main")
            .selectExpr("*", "xxhash64(node) AS draw")
            .selectExpr(
                *MEMBER_COLUMNS,
                *("component", "hub", "in_main", "other_chunks > 1 AS is_crowded"),
                "if(in_main, other_chunks + pmod(draw, main_chunks), pmod(draw, other_chunks))"
                " AS chunk",
                "other_chunks + if(in_main, 0, main_chunks) AS tiles",
            )
        )
        return rewrite(members, self._folder)

    @staticmethod
    def _seats_in_tiles(members: DataFrame) -> DataFrame:
        return members.selectExpr(
            "*", "explode(sequence(0, tiles - 1)) AS other"
        ).selectExpr(
            "xxhash64(bucket, least(chunk, other), greatest(chunk, other)) AS tile",
            f"if(chunk = other, {BOTH}, if(chunk < other, {LEFT}, {RIGHT})) AS side",
            "band",
            "node",
            "component",
        )

    def _label(self, edges: DataFrame) -> DataFrame:
        roots = rewrite(component_roots(edges, self._folder), self._folder)
        component_ids = aggregate(roots, ["root"], "min(node) AS component")
        return rewrite(lookup(roots, component_ids).drop("root"), self._folder)
