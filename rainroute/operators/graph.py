"""Graph algorithms on edge lists with ``source`` and ``target`` columns.

PageRank and shortest paths propagate values along edges with a join and an aggregation. They run several steps per job
and checkpoint their state to the shared folder between jobs. Both raise ``ConvergenceError`` if they do not converge.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainroute.functions.columns import alias_expressions, explode_records
from rainroute.operators.relational import null_safe_join, latest_per_key
from rainroute.runtime.scratch import (
    ConvergenceError,
    checkpoint,
    land,
    loop_state,
    temporary_folder,
)
from rainroute.runtime.shipping import ship_package

EDGES_PER_BLOCK = 1_000_000
STEPS_PER_ITERATION = 6


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_passes: int | None = None,
) -> DataFrame:
    """Compute each ``node``'s ``outflow`` and PageRank ``score`` from distinct edges with a positive ``weight``.

    Scores sum to 1, with a total error of about ``tolerance``. Dangling nodes (no outgoing edges) always teleport.
    The teleport contribution is uniform across nodes and is updated once per pass.
    """
    spark = edges.sparkSession
    max_passes = max_passes or 2 * math.ceil(
        math.log(tolerance / 100, damping) / STEPS_PER_ITERATION
    )
    metric_exprs = {
        "nodes": "count(*)",
        "mass": "sum(score)",
        "stranded": "sum(if(outflow = 0, score, 0))",
        "change": "sum(abs(score - previous))",
    }
    with (
        temporary_folder(spark, "links") as temp_dir,
        loop_state(spark, "ranks") as save_state,
    ):
        edges = land(edges, f"{temp_dir}/links")
        endpoints = explode_records(
            {"node": F.col("source"), "weight": F.col("weight")},
            {"node": F.col("target"), "weight": 0},
        )
        nodes = (
            edges.select(endpoints)
            .groupBy("node")
            .agg(F.sum("weight").alias("outflow"))
        )
        state, metrics = save_state(
            nodes.withColumns({"previous": F.lit(0.0), "score": F.lit(1.0)}),
            *alias_expressions(metric_exprs),
        )
        transitions = _outgoing_edges(edges, state).selectExpr(
            "source", "target", "weight / outflow AS share"
        )
        # Zero-weight self-loops keep nodes without incoming edges in the aggregation.
        transitions = land(
            transitions.union(state.selectExpr("node", "node", "0D")),
            f"{temp_dir}/shares",
        )
        for _ in range(max_passes):
            if (
                not metrics["nodes"]
                or metrics["change"]
                <= tolerance * (1 - damping**STEPS_PER_ITERATION) * metrics["mass"]
            ):
                return checkpoint(
                    state.select(
                        "node",
                        "outflow",
                        (F.col("score") / metrics["mass"]).alias("score"),
                    )
                )
            teleport_score = (
                (1 - damping) * metrics["mass"] + damping * metrics["stranded"]
            ) / metrics["nodes"]
            scores = state
            for _ in range(STEPS_PER_ITERATION):
                incoming = _outgoing_edges(transitions, scores).groupBy(
                    F.col("target").alias("node")
                )
                scores = incoming.agg(
                    (teleport_score + damping * F.expr("sum(score * share)")).alias(
                        "score"
                    )
                )
            previous_state = state.selectExpr("node", "outflow", "score AS previous")
            state, metrics = save_state(
                previous_state.join(scores, "node"), *alias_expressions(metric_exprs)
            )
    raise ConvergenceError(f"PageRank has not settled after {max_passes} passes")


def shortest_paths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Compute the minimum ``hops`` and ``distance`` to each ``node`` reachable from any of ``start_nodes``.

    Edges must have a positive ``length``. The two minima may come from different paths. Each node also has one incoming
    shortcut, built by following the shortest incoming edges. Shortcuts double in every pass (pointer jumping), which
    speeds up convergence on long chains.
    """
    spark = edges.sparkSession
    min_exprs = {"hops": "min(hops + legs)", "distance": "min(distance + length)"}
    with (
        temporary_folder(spark, "edges") as temp_dir,
        loop_state(spark, "paths") as save_state,
        loop_state(spark, "shortcuts") as save_shortcuts,
    ):
        edges = edges.selectExpr(
            "source", "target", "1 AS legs", "double(length) AS length"
        )
        nodes = edges.select("target").union(start_nodes.select("node")).distinct()
        edges = land(
            edges.union(nodes.selectExpr("target", "target", "0", "0D")),
            f"{temp_dir}/edges",
        )
        num_nodes = edges.filter("legs = 0").count()
        shortcuts = latest_per_key(
            edges.filter("source != target"), ["target"], [-F.col("length"), "source"]
        )
        state = start_nodes.selectExpr("node", "0 AS hops", "0D AS distance").distinct()
        # A new shortcut sums lengths in a different order, so floating-point rounding can still reduce a distance.
        for _ in range(num_nodes.bit_length() + num_nodes // STEPS_PER_ITERATION + 2):
            shortcuts, reached = (
                save_shortcuts(shortcuts.filter(F.col("legs") < num_nodes))[0],
                state,
            )
            for _ in range(STEPS_PER_ITERATION):
                incoming = _outgoing_edges(edges.union(shortcuts), reached).groupBy(
                    F.col("target").alias("node")
                )
                reached = incoming.agg(*alias_expressions(min_exprs))
            comparison = reached.join(
                state.selectExpr("node", "struct(hops, distance) AS before"),
                "node",
                "left",
            )
            saved_state, metrics = save_state(
                comparison,
                F.expr("count_if(NOT before <=> struct(hops, distance)) AS improved"),
            )
            state = saved_state.drop("before")
            if not metrics["improved"]:
                return checkpoint(state)
            doubled = _outgoing_edges(
                shortcuts,
                shortcuts.toDF("origin", "node", "first_legs", "first_length"),
            )
            shortcuts = doubled.selectExpr(
                "origin", "target", "first_legs + legs", "first_length + length"
            )
            shortcuts = shortcuts.toDF(*edges.columns)
    raise ConvergenceError("Paths keep getting shorter, so some lengths are negative")


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by the component's lowest node id.

    Node ids are longs. Blocks of sorted edges are contracted to local components. Components that share a node become
    adjacent in a smaller graph, which is processed recursively. Recursion is shallow, especially when neighbors have
    similar ids, and neither a large component nor a high-degree node has to fit in one task.
    """
    undirected_edges = edges.select(
        F.least("source", "target").alias("low"),
        F.greatest("source", "target").alias("high"),
    )
    sorted_edges = (
        undirected_edges.filter(F.col("low") != F.col("high"))
        .distinct()
        .sort("low", "high")
    )
    local_roots = checkpoint(_contract_blocks(sorted_edges, edges_per_block))
    labels = local_roots.groupBy("node").agg(
        F.min("root").alias("component"), F.max("root").alias("highest")
    )
    if labels.filter(F.col("component") != F.col("highest")).isEmpty():
        return labels.drop("highest")
    contracted_edges = null_safe_join(local_roots, labels, ["node"]).selectExpr(
        "root AS source", "component AS target"
    )
    merged_labels = connected_components(contracted_edges, edges_per_block).toDF(
        "component", "merged"
    )
    return null_safe_join(labels, merged_labels, ["component"], "left").select(
        "node", F.coalesce("merged", "component").alias("component")
    )


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``node``. An isolated node forms its own component."""
    labelled = null_safe_join(nodes, connected_components(edges), ["node"], "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def merge_roots(roots: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Merge components with a vectorized union-find and return the updated roots.

    ``roots`` maps each node index to the lowest index in its component. ``endpoints`` is a two-row array of node
    indices, with one column per edge.
    """
    roots = roots.copy()
    while (endpoints := roots[endpoints]).size:
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _outgoing_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the outgoing edges of ``nodes``, joined with the attributes of their source node."""
    return null_safe_join(edges, nodes.withColumnRenamed("node", "source"), ["source"])


def _contract_blocks(edges: DataFrame, edges_per_block: int) -> DataFrame:
    """Map each node in each block of edges to its ``root``, the lowest node id in its block-local component."""

    def contract_block(block: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.stack(
            [col.to_numpy() for col in pa.Table.from_batches(block).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = merge_roots(
            np.arange(len(nodes)), node_indices.reshape(endpoints.shape)
        )
        return pa.record_batch({"node": nodes, "root": nodes[roots]})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block, num_edges = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, edges_per_block):
                block.append(batch.slice(start, edges_per_block))
                num_edges += block[-1].num_rows
                if num_edges >= edges_per_block:
                    yield contract_block(block)
                    block, num_edges = [], 0
        if block:
            yield contract_block(block)

    ship_package(edges.sparkSession)
    return edges.mapInArrow(contract_partition, "node bigint, root bigint")
