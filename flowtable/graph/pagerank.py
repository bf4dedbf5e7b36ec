"""PageRank: ``score = (1 - damping) + damping * sum(source score / source out-degree)`` over incoming edges.

Parallel edges and self-loops each count. Dangling vertices (no outgoing edges) contribute nothing, and scores are not
normalised.

The edges are shuffled once and cached. In each iteration, map-side aggregation emits one value per destination and
task, so high in-degree vertices cause no skew; the edges of high out-degree vertices are salted across many tasks.
Scores are checkpointed to shared storage every few iterations, which bounds recomputation after an executor failure.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtable.graph.property_graph import PropertyGraph
from flowtable.operators.grouping import count_by
from flowtable.plans.reuse import cached
from flowtable.plans.settings import bind_to_session, clone_session
from flowtable.plans.sizing import task_count
from flowtable.plans.skew import HotKeys
from flowtable.plans.workspace import materialize, temporary_folder

logger = logging.getLogger(__name__)

_ITERATIONS_PER_BLOCK = 5


def pagerank(
    graph: PropertyGraph, num_iterations: int, damping: float = 0.85
) -> DataFrame:
    """Return the ``score`` of every ``vertex_id`` after exactly ``num_iterations`` iterations, starting from 1."""
    if num_iterations < 1:
        raise ValueError("PageRank needs at least one round")
    with _cached_weighted_edges(graph, damping) as edges, temporary_folder(
        graph.edges.sparkSession, "pagerank"
    ) as tmp_dir:
        inflow = edges.first_round(start=1.0)
        for iteration in range(1, num_iterations):
            if iteration % _ITERATIONS_PER_BLOCK == 0:
                inflow = materialize(inflow, f"{tmp_dir}/{iteration}")
            inflow = edges.next_rounds(inflow, 1)
        return _scores(graph, materialize(inflow), damping)


def pagerank_until_converged(
    graph: PropertyGraph,
    tolerance: float,
    damping: float = 0.85,
    max_iterations: int = 1_000,
) -> DataFrame:
    """Iterate until every ``score`` is provably within the relative ``tolerance`` of the exact solution.

    Iterations run in blocks. Let b be the scores after one block starting from zero. If a later block changes no
    score by more than ``tolerance`` times its b, then every score has a relative error of at most ``tolerance``,
    because the same linear operator maps that change to the remaining error and b to the exact scores. Unlike an
    absolute threshold, this convergence criterion does not get stricter as hub scores grow with the graph.

    The deltas of successive blocks shrink by an almost constant ratio. Whenever two blocks give an estimate of that
    ratio, the rest of the geometric series is extrapolated, which saves about half of the iterations.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be positive")
    inflow = F.col("inflow")
    delta = F.col("inflow") - F.col("before")
    exceeds_tolerance = damping * F.abs(delta) > F.col("allowed")
    with _cached_weighted_edges(graph, damping) as edges, temporary_folder(
        graph.edges.sparkSession, "pagerank"
    ) as tmp_dir:
        # Skip the first iteration: starting from zero, it sets every score to 1 - damping.
        first_block = edges.next_rounds(
            edges.first_round(start=1 - damping), _ITERATIONS_PER_BLOCK - 2
        )
        state = materialize(
            first_block.withColumn(
                "allowed", tolerance * _apply_damping(inflow, damping)
            ),
            f"{tmp_dir}/0",
        )
        prev_total_delta = None
        for iteration in range(
            2 * _ITERATIONS_PER_BLOCK, max_iterations + 1, _ITERATIONS_PER_BLOCK
        ):
            prev_state = state.select("vertex_id", "allowed", inflow.alias("before"))
            next_state = edges.next_rounds(state, _ITERATIONS_PER_BLOCK).join(
                prev_state.hint("merge"), "vertex_id"
            )
            state = materialize(next_state, f"{tmp_dir}/{iteration}")
            num_unconverged, total_delta = state.agg(
                F.count_if(exceeds_tolerance), F.sum(delta)
            ).first()
            if not num_unconverged:
                logger.info("PageRank settled after %d rounds", iteration)
                return materialize(_scores(graph, state, damping))
            if prev_total_delta:
                state = state.withColumn(
                    "inflow",
                    inflow
                    + delta
                    * _geometric_tail_sum(total_delta / prev_total_delta, damping),
                )
            prev_total_delta = None if prev_total_delta else total_delta
    raise RuntimeError(f"PageRank did not settle within {max_iterations} rounds")


def _geometric_tail_sum(ratio: float, damping: float) -> float:
    """Return ``ratio + ratio^2 + ...``, clamping the ratio so that the iteration converges on any graph."""
    worst_case_ratio = damping**_ITERATIONS_PER_BLOCK
    ratio = max(0.0, min(ratio, worst_case_ratio, 0.8 * (1 - worst_case_ratio)))
    return ratio / (1 - ratio)


@dataclass(frozen=True)
class _WeightedEdges:
    """Distinct edges, each weighted by the ``share`` of its source's score that it contributes.

    Iterations operate on a vertex's ``inflow``, the sum of its incoming contributions. Vertices without incoming
    edges have no row, which avoids joining the full vertex list in every iteration.
    """

    shares: DataFrame
    hot_sources: HotKeys
    damping: float

    def first_round(self, start: float) -> DataFrame:
        return _sum_contributions(self.shares, F.lit(start))

    def next_rounds(self, inflow: DataFrame, num_iterations: int) -> DataFrame:
        for _ in range(num_iterations):
            sources = self.hot_sources.replicate(
                inflow.select(F.col("vertex_id").alias("src_id"), "inflow")
            )
            # The edges are already sorted, so a sort-merge join is cheaper than broadcasting scores every iteration.
            joined = self.shares.join(
                sources.hint("merge"),
                ["src_id", *self.hot_sources.salt_columns],
                "left",
            )
            inflow = _sum_contributions(
                joined, _apply_damping(F.col("inflow"), self.damping)
            )
        return inflow


@contextmanager
def _cached_weighted_edges(
    graph: PropertyGraph, damping: float
) -> Iterator[_WeightedEdges]:
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    num_partitions = task_count(graph.edges)
    # Scores must stay co-partitioned with the edges after each iteration, or Spark would reshuffle the edges.
    static_plan_conf = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.codegen.useIdInClassName": "false",
    }
    edges = bind_to_session(
        graph.edges, clone_session(graph.edges.sparkSession, static_plan_conf)
    )
    hot_sources = HotKeys.find(edges, ["src_id"])
    with cached(
        _compute_edge_weights(edges, hot_sources, num_partitions)
    ) as edge_weights:
        yield _WeightedEdges(edge_weights, hot_sources, damping)


def _compute_edge_weights(
    edges: DataFrame, hot_sources: HotKeys, num_partitions: int
) -> DataFrame:
    join_keys = ["src_id", *hot_sources.salt_columns]
    out_degrees = count_by(edges, "src_id").withColumnRenamed("n", "out_degree")
    return (
        hot_sources.scatter(count_by(edges, "src_id", "dst_id"))
        .repartition(num_partitions, *join_keys)
        .join(hot_sources.replicate(out_degrees).hint("merge"), join_keys, "left")
        .select(*join_keys, "dst_id", (F.col("n") / F.col("out_degree")).alias("share"))
        .sortWithinPartitions(*join_keys)
    )


def _sum_contributions(edges: DataFrame, source_score: Column) -> DataFrame:
    return edges.groupBy(F.col("dst_id").alias("vertex_id")).agg(
        F.sum(F.col("share") * source_score).alias("inflow")
    )


def _apply_damping(inflow: Column, damping: float) -> Column:
    # Round to remove the floating-point error of the subtraction: 1 - 0.85 is 0.15000000000000002.
    return round(1 - damping, 15) + damping * F.coalesce(inflow, F.lit(0.0))


def _scores(graph: PropertyGraph, inflow: DataFrame, damping: float) -> DataFrame:
    inflow = bind_to_session(inflow, graph.edges.sparkSession)
    vertex_ids = graph.declared.select("vertex_id").union(graph.edges.select("src_id"))
    all_vertices = inflow.select("vertex_id", "inflow").unionByName(
        vertex_ids, allowMissingColumns=True
    )
    return all_vertices.groupBy("vertex_id").agg(
        _apply_damping(F.max("inflow"), damping).alias("score")
    )
