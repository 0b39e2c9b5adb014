"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stratafit.plans.joins import lookup
from stratafit.plans.lineage import materialize, observe_metrics, rewrite
from stratafit.plans.summaries import aggregate

MAX_LOCAL_EDGES = 500_000


def component_roots(
    edges: DataFrame,
    temp_dir: str,
    max_local_edges: int = MAX_LOCAL_EDGES,
    level: int = 0,
) -> DataFrame:
    """Return ``(node, root)`` for every node connected to another by an edge ``(a, b)``.

    Uses randomized contraction (Bögeholz, Brand and Todor, ICDE 2020): each node merges into the
    node with the lowest hash in its neighbourhood. Each round removes a constant fraction of the
    nodes, even on long chains, and needs only aggregations and lookup joins, so high-degree nodes
    do not cause skew. The last ``max_local_edges`` edges are resolved in a single task. The root
    is an arbitrary node of its component. The result reads from tables written to ``temp_dir``.
    """
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    edges, observation = observe_metrics(canonical_edges.distinct(), n="count(*)")
    edges = rewrite(edges, temp_dir)
    if observation.get["n"] <= max_local_edges:
        return edges.coalesce(1).mapInArrow(
            _find_local_components, "node bigint, root bigint"
        )

    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, choice)")
    parent_expr = f"min(struct(xxhash64({level}, choice), choice)).choice AS parent"
    parents = materialize(aggregate(candidates, ["node"], parent_expr))
    contracted_edges = lookup(
        edges, parents.toDF("a", "new_a"), parents.toDF("b", "new_b")
    )
    contracted_edges = contracted_edges.selectExpr("new_a AS a", "new_b AS b")
    parent_roots = component_roots(
        contracted_edges, temp_dir, max_local_edges, level + 1
    )
    return materialize(
        lookup(parents, parent_roots.toDF("parent", "root")).selectExpr(
            "node", "coalesce(root, parent) AS root"
        )
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find components in memory using union-find with path compression; the smallest id is the root."""
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "root": nodes[root]})
