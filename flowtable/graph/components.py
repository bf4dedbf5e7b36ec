"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al.

The edge count never grows, and neighbours of high-degree nodes are only aggregated or joined with skew handling.
The iteration count is logarithmic in the component size. Every step is materialized to shared storage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtable.graph.property_graph import PropertyGraph
from flowtable.operators.joins import lookup_join
from flowtable.plans.workspace import materialize, temporary_folder


def connected_components(graph: PropertyGraph) -> DataFrame:
    """Return each vertex with its ``component_id`` (lowest reachable ID, ignoring direction) and ``component_size``."""
    with temporary_folder(graph.edges.sparkSession, "components") as work_dir:
        roots = materialize(
            find_roots(graph.edges.select("src_id", "dst_id"), work_dir).toDF(
                "vertex_id", "root"
            )
        )
    non_root_counts = materialize(
        roots.groupBy(F.col("root").alias("component_id")).agg(
            F.count("*").alias("others")
        )
    )
    assignments = graph.vertex_ids().join(roots, "vertex_id", "left")
    assignments = assignments.select(
        "vertex_id", F.coalesce("root", "vertex_id").alias("component_id")
    )
    joined_df = lookup_join(
        assignments,
        non_root_counts,
        ["component_id"],
        keys_from=roots.withColumnRenamed("root", "component_id"),
    )
    return joined_df.select(
        "vertex_id",
        "component_id",
        (F.zeroifnull("others") + 1).alias("component_size"),
    )


def find_roots(edges: DataFrame, work_dir: str) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node reachable from it.

    Roots have no row of their own. Intermediate tables and the result are materialized under ``work_dir``.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    ).filter("node != root")
    edges = materialize(edges.distinct(), f"{work_dir}/links")
    iteration = 0
    while not _is_star_forest(edges):
        iteration += 1
        large_star_edges = materialize(
            _large_star(edges), f"{work_dir}/large-{iteration}"
        )
        edges = materialize(
            _small_star(large_star_edges), f"{work_dir}/small-{iteration}"
        )
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    return lookup_join(edges, min_neighbours, ["root"]).select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = lookup_join(
        edges, edges.groupBy("node").agg(F.min("root").alias("least")), ["node"]
    )
    return joined_df.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(is_leaf) AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )
