"""A Merkle tree manifest of a corpus, with nodes labelled by nested intervals.

Each document is a leaf. A source's leaves are sorted by ``doc_id`` and hashed in groups of
``fanout``, level by level, up to a single node: the source's *subroot*. The subroots, sorted by
source, are the leaves of a top-level tree (stored as ``crown``) that ends in the corpus *root*.
Digests are hex-encoded SHA-256.

Leaves have consecutive ranks, and each node stores the interval ``[lo, hi)`` of the ranks in its
subtree. Its parent is the node one level up whose interval contains its own, and its siblings cover
the rest of that interval. The containment join is an equi-join on the bucket of positions that a
parent covers, so no join key has more than ``fanout`` rows, regardless of source size.

Inclusion proofs are built top-down from the root. They are much larger than a digest, but are only
shuffled for internal nodes and are never stored in the manifest.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafit.plans.joins import VectorTable, lookup
from stratafit.plans.lineage import materialize, rewrite
from stratafit.plans.numbering import add_row_number, add_group_row_number
from stratafit.plans.sizing import ceil_div, choose_num_partitions
from stratafit.plans.summaries import aggregate, union_all
from stratafit.storage.filesystem import temporary_folder
from stratafit.storage.versions import VersionStore, commit
from stratafit.validation import require_int

DEFAULT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 16
# A source's metadata row uses about as much memory as a vector of this length.
TREE_WIDTH = 16

CHILDREN_TYPE = "array<struct<lo: bigint, digest: string>>"
PROOF_TYPE = "array<struct<before: string, after: string>>"
# ``tree`` is the tree's first rank. ``place`` is a node's index in a level of ``width`` nodes.
NODE_COLUMNS = ("tree", "width", "place", "lo", "hi", "digest")
LEVEL_SCHEMA = (
    "tree bigint, width bigint, place bigint, lo bigint, hi bigint, digest string,"
    f" children {CHILDREN_TYPE}, doc_id bigint, source string, height int"
)


@dataclass(frozen=True)
class Manifest:
    """A persisted manifest, with one table per level of the source trees and the top-level tree."""

    spark: SparkSession
    folder: str
    root: str | None
    fields: Sequence[str]
    fanout: int
    source_height: int
    crown_height: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load the latest version of the manifest at ``path``."""
        version = VersionStore(spark, path).current()
        return cls(spark, version.folder, **version.notes)

    def subroots(self) -> DataFrame:
        """Return ``(source, n_documents, subroot)``, for comparing two corpora by source."""
        source_roots = _read_level(self.spark, self.folder, "crown", 0)
        return source_roots.selectExpr(
            "source", "hi - lo AS n_documents", "digest AS subroot"
        )

    def proofs(self) -> DataFrame:
        """Return ``(doc_id, source, leaf, subroot, proof)`` for every document.

        Proof steps are ordered from leaf to root, and each holds the sibling digests ``before`` and
        ``after`` the node. :func:`fold` recomputes the root from a leaf and its proof.
        """
        with_proofs = self._with_proofs(self._leaves())
        return with_proofs.selectExpr(
            "doc_id", "source", "digest AS leaf", "subroot", "proof"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return :meth:`proofs` plus ``folded_root`` and ``verified`` (whether it equals the root).

        Each row is rehashed and combined with the stored sibling digests for its id, so a modified
        document fails without affecting its siblings. Missing documents have a null
        ``folded_root``, and added documents also have a null ``leaf``. Rows with duplicate or null
        ids are matched in digest order.
        """

        def add_join_key(df: DataFrame, digest_col: str) -> DataFrame:
            numbered = add_group_row_number(df, ["doc_id"], [digest_col], "copy")
            # Wrapping the id in a struct makes the join null-safe.
            return numbered.selectExpr(
                "struct(doc_id, copy) AS key", "* EXCEPT (doc_id, copy)"
            )

        actual = docs.select(
            F.col("doc_id").cast("bigint"), leaf_digest(self.fields).alias("found")
        )
        joined = add_join_key(self._leaves(), "digest").join(
            add_join_key(actual, "found"), "key", "full"
        )
        # Added rows have no tree position, so salt them to avoid skew on the null join key.
        joined = joined.withColumn("place", F.coalesce("place", F.xxhash64("key")))
        with_roots = self._with_proofs(joined).withColumn(
            "folded_root", fold("found", "proof")
        )
        return with_roots.select(
            *(
                "key.doc_id",
                "source",
                F.col("digest").alias("leaf"),
                "subroot",
                "proof",
            ),
            "folded_root",
            F.coalesce(F.col("folded_root") == self.root, F.lit(False)).alias(
                "verified"
            ),
        )

    def _leaves(self) -> DataFrame:
        return _read_level(self.spark, self.folder, "sources", 0).select(
            *NODE_COLUMNS, "doc_id", "source"
        )

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        parents = _read_level(self.spark, self.folder, "crown", self.crown_height)
        parents = parents.withColumn("proof", F.array().cast(PROOF_TYPE))
        for level in reversed(range(self.crown_height)):
            parents = self._attach(
                _read_level(self.spark, self.folder, "crown", level), parents
            )
        # Each leaf of the top-level tree is also the root of a source tree, at that tree's height.
        root_columns = {
            "tree": F.col("lo"),
            "place": F.lit(0).cast("bigint"),
            "subroot": F.col("digest"),
        }
        source_roots = materialize(parents.withColumns(root_columns))
        parents = source_roots.filter(f"height = {self.source_height} AND height > 0")
        for level in reversed(range(1, self.source_height)):
            internal_nodes = _read_level(
                self.spark, self.folder, "sources", level
            ).filter("width > 1")
            parents = union_all(
                [
                    self._attach(internal_nodes, parents),
                    source_roots.filter(f"height = {level}"),
                ]
            )
        # Leaves are small but costly to process, so don't let shuffle size set the partition count.
        leaf_parents = union_all([parents, source_roots.filter("height = 0")])
        return self._attach(leaves, leaf_parents, choose_num_partitions(self._leaves()))

    def _attach(
        self, nodes: DataFrame, parents: DataFrame, num_partitions: int | None = None
    ) -> DataFrame:
        """Join nodes to their parents, inheriting ``subroot`` and prepending a step to ``proof``.

        For a single-leaf source, the subroot acts as the parent. It has no children, so no step is
        added.
        """
        inherited_cols = [
            name for name in ("proof", "subroot") if name in parents.columns
        ]
        parents = parents.selectExpr(
            "tree AS up_tree",
            "place AS up_place",
            "struct(lo, hi, children) AS up",
            *inherited_cols,
        )
        nodes = nodes.withColumn("bucket", F.expr(f"place DIV {self.fanout}"))
        if num_partitions:
            nodes = nodes.repartition(num_partitions, "tree", "bucket")
        join_condition = (
            "tree = up_tree AND bucket = up_place AND up.lo <= lo AND hi <= up.hi"
        )
        step_expr = """struct(
            array_join(filter(up.children, sibling -> sibling.lo < lo).digest, '') AS before,
            array_join(filter(up.children, sibling -> sibling.lo >= hi).digest, '') AS after)"""
        proof_expr = f"IF(up.children IS NULL, proof, array_prepend(proof, {step_expr})) AS proof"
        # Force a sort-merge join: proofs compress well, so disk size understates broadcast size.
        joined = nodes.join(parents.hint("merge"), F.expr(join_condition), "left")
        return joined.selectExpr(
            "* EXCEPT (bucket, up_tree, up_place, up, proof)", proof_expr
        )


def write_manifest(
    docs: DataFrame,
    path: str,
    fields: Sequence[str] = DEFAULT_FIELDS,
    fanout: int = FANOUT,
) -> Manifest:
    """Hash each document's ``fields`` and commit the tree to ``path``, without shuffling any text.

    Sources are sorted in byte order, and null sources and ids sort first. Every row becomes a leaf,
    including duplicates, and rows with the same id are sorted by digest. The root is therefore
    independent of row order and of other columns. The root of an empty table is ``None``.
    """
    require_int("fanout", fanout, low=2)
    spark = docs.sparkSession
    metadata = {"fields": list(fields), "fanout": fanout}
    key_columns = F.col("doc_id").cast("bigint"), F.col("source").cast("string")

    def write_levels(folder: str) -> None:
        with temporary_folder(spark, "leaves") as temp_dir:
            hashed = rewrite(
                docs.select(*key_columns, leaf_digest(fields).alias("digest")), temp_dir
            )
            ranked = add_row_number(hashed, ["source", "doc_id", "digest"], "hi")
        ranked = ranked.selectExpr("struct(source) AS key", "hi - 1 AS lo", "*")
        trees = materialize(
            aggregate(ranked, ["key"], "min(lo) AS tree", "count(*) AS width")
        )
        num_sources, max_width = trees.selectExpr(
            "count(*)", "coalesce(max(width), 0)"
        ).first()
        leaves = lookup(ranked, VectorTable(trees, num_sources, TREE_WIDTH))
        leaves = leaves.selectExpr("* EXCEPT (key)", "lo - tree AS place")
        source_levels = _build_tree_levels(leaves, max_width, fanout, folder, "sources")

        source_roots = union_all(
            level.filter("width = 1").withColumn("height", F.lit(height))
            for height, level in enumerate(source_levels)
        )
        source_roots = add_row_number(
            source_roots.drop("tree", "width", "place"), ["lo"], "number"
        ).selectExpr(
            "* EXCEPT (number)",
            "0L AS tree",
            f"{num_sources}L AS width",
            "number - 1 AS place",
        )
        top_levels = _build_tree_levels(
            source_roots, num_sources, fanout, folder, "crown"
        )
        root = top_levels[-1].select("digest").first().digest if num_sources else None
        metadata.update(
            root=root,
            source_height=len(source_levels) - 1,
            crown_height=len(top_levels) - 1,
        )

    commit(spark, VersionStore(spark, path).prepare(write_levels), **metadata)
    return Manifest.load(spark, path)


def leaf_digest(fields: Sequence[str] = DEFAULT_FIELDS) -> Column:
    """Hash a row's fields, each encoded as ``<byte length>:<value>``, or ``-`` if null."""
    values = (F.col(name).cast("string") for name in fields)
    encoded = (
        F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-"))
        for v in values
    )
    return F.sha2(F.concat(*encoded), 256)


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the Merkle root from a leaf and its proof. Returns null if either is null."""

    def hash_parent(node: Column, step: Column) -> Column:
        return F.sha2(F.concat(step["before"], node, step["after"]), 256)

    return F.aggregate(proof, leaf, hash_parent)


def _build_tree_levels(
    leaves: DataFrame, max_width: int, fanout: int, folder: str, prefix: str
) -> list[DataFrame]:
    """Build and write tree levels bottom-up until the widest tree is reduced to one node."""
    levels, nodes = [], leaves
    while True:
        nodes.write.parquet(f"{folder}/{prefix}-{len(levels)}")
        levels.append(_read_level(leaves.sparkSession, folder, prefix, len(levels)))
        if max_width <= 1:
            return levels
        parent_keys = [
            f"place DIV {fanout} AS place",
            f"(width - 1) DIV {fanout} + 1 AS width",
        ]
        parents = aggregate(
            levels[-1].filter("width > 1"),
            ["tree", *parent_keys],
            *("min(lo) AS lo", "max(hi) AS hi", "min_by(source, lo) AS source"),
            "sort_array(collect_list(struct(lo, digest))) AS children",
        )
        nodes = parents.selectExpr(
            "*", "sha2(array_join(children.digest, ''), 256) AS digest"
        )
        max_width = ceil_div(max_width, fanout)


def _read_level(spark: SparkSession, folder: str, prefix: str, level: int) -> DataFrame:
    return spark.read.schema(LEVEL_SCHEMA).parquet(f"{folder}/{prefix}-{level}")
