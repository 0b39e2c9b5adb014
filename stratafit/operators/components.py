"""Connected components of the bipartite user-item graph, where each rating is an edge."""

from pyspark.sql import DataFrame

from stratafit.plans.graphs import MAX_LOCAL_EDGES, component_roots
from stratafit.plans.joins import lookup
from stratafit.plans.lineage import materialize
from stratafit.plans.summaries import aggregate, union_all
from stratafit.storage.filesystem import temporary_folder


def find_connected_components(
    ratings: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return ``(side, id, component, n_users, n_items)`` for every rated id.

    Each component is labelled with its minimum user id. Users are first contracted into their
    minimum item id, which reduces the graph to item nodes only.
    """
    user_items = ratings.select("user_id", "item_id")
    min_item_by_user = materialize(
        aggregate(user_items, ["user_id"], "min(item_id) AS node")
    )
    edges = lookup(user_items, min_item_by_user).selectExpr("node AS a", "item_id AS b")
    node_mapping = union_all(
        [
            min_item_by_user.selectExpr("'user' AS side", "user_id AS id", "node"),
            ratings.selectExpr(
                "'item' AS side", "item_id AS id", "item_id AS node"
            ).distinct(),
        ]
    )
    with temporary_folder(ratings.sparkSession, "components") as temp_dir:
        with_roots = lookup(
            node_mapping, component_roots(edges, temp_dir, max_local_edges)
        )
        labelled = materialize(
            with_roots.selectExpr("side", "id", "coalesce(root, node) AS root")
        )
    component_stats = aggregate(
        labelled,
        ["root"],
        "min(id) FILTER (WHERE side = 'user') AS component",
        "count_if(side = 'user') AS n_users",
        "count_if(side = 'item') AS n_items",
    )
    return lookup(labelled, component_stats).select(
        "side", "id", "component", "n_users", "n_items"
    )
