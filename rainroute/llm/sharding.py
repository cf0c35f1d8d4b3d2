"""Sharding on a consistent-hash ring with virtual nodes and bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

A row is assigned to the first virtual node clockwise from the hash of its key. If that node's shard is full, the row
overflows clockwise to the first node whose shard has capacity. Rows on the same arc probe the same nodes, so assignment
needs only the row count per arc. The rows themselves are ranked along the ring once and joined to their shard by rank.
"""

import hashlib
import math
from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainroute.functions.columns import column, row_hash
from rainroute.llm.tables import (
    count_below,
    literal_table,
    materialise,
    with_prefix_sums,
    workspace,
)
from rainroute.operators.relational import unique_column_name


def assign_shards(
    df: DataFrame,
    shards: int,
    key: Sequence[str] = ("doc_id",),
    id_column: str = "doc_id",
    virtual_nodes: int = 128,
    slack: float = 0.0,
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, the row's contiguous zero-based index within its shard.

    No shard gets more than ``1 + slack`` times the average row count, rounded up. Without slack, shard sizes differ by
    at most one; with more slack, fewer rows move when shards or rows are added. Rows with the same key stay adjacent,
    ordered by id, unless a shard fills up partway through them, so even a heavily skewed key is spread across shards.

    Null is treated as a regular key. Duplicate rows each get a slot, and rows that tie on key and id get adjacent slots
    in nondeterministic order. Empty input gives empty output. Entire rows are sorted, so drop unneeded columns first.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "There must be at least one shard and one virtual node, and slack cannot be negative"
        )
    spark = df.sparkSession
    node_positions, node_shards = zip(*ring(shards, virtual_nodes))
    position_col, arc_col, rank_col, run_col = (
        unique_column_name(df, stem) for stem in ("position", "arc", "rank", "run")
    )
    with workspace(spark, "ring") as store:
        hashed = df.withColumn(position_col, row_hash(key))
        with_arc = store(
            hashed.withColumn(arc_col, count_below(node_positions, F.col(position_col)))
        )
        arc_counts = dict(with_arc.groupBy(arc_col).count().collect())
        sort_keys = [F.col(position_col), column(id_column)]
        ranked = with_prefix_sums(
            with_arc,
            sort_keys,
            lambda partitioned: materialise(partitioned, "shards"),
            **{rank_col: F.lit(1)},
        )
    capacities = shard_capacities(sum(arc_counts.values()), shards, slack)
    runs = literal_table(
        spark,
        _walk_hash_ring(arc_counts, node_shards, capacities),
        "arc int, first long, stop long, shard int, slot long",
    )
    join_condition = F.expr(
        f"{arc_col} = {run_col}.arc AND {rank_col} >= {run_col}.first AND {rank_col} < {run_col}.stop"
    )
    return (
        ranked.join(
            F.broadcast(runs.select(F.struct("*").alias(run_col))), join_condition
        )
        .withColumns(
            {
                "shard": F.col(run_col)["shard"],
                "slot": F.expr(f"{run_col}.slot + {rank_col} - {run_col}.first"),
            }
        )
        .drop(position_col, arc_col, rank_col, run_col)
    )


def ring(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return the position and shard of each virtual node, clockwise. Adding shards does not move existing nodes."""
    return sorted(
        (
            int.from_bytes(
                hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8], signed=True
            ),
            shard,
        )
        for shard in range(shards)
        for node in range(virtual_nodes)
    )


def shard_capacities(row_count: int, shards: int, slack: float) -> list[int]:
    base_capacity, remainder = divmod(row_count + math.ceil(row_count * slack), shards)
    return [base_capacity + (shard < remainder) for shard in range(shards)]


def _walk_hash_ring(
    arc_counts: Mapping[int, int], node_shards: Sequence[int], capacities: Sequence[int]
) -> Iterator[dict]:
    """Yield runs of ranks with their shard and first slot: at most one per arc, plus one per shard that fills up.

    Every arc tries its own node before any overflow is assigned, so overflow never displaces a row from its own shard.
    """
    arcs = sorted(arc_counts)
    stops = accumulate(arc_counts[arc] for arc in arcs)
    pending = deque(
        (arc, arc, stop - arc_counts[arc], stop) for arc, stop in zip(arcs, stops)
    )
    loads = [0] * len(capacities)
    while pending:
        arc, node, start, stop = pending.popleft()
        shard = node_shards[node % len(node_shards)]
        num_assigned = min(stop - start, capacities[shard] - loads[shard])
        if num_assigned:
            yield {
                "arc": arc,
                "first": start,
                "stop": start + num_assigned,
                "shard": shard,
                "slot": loads[shard],
            }
            loads[shard] += num_assigned
        if start + num_assigned < stop:
            pending.append((arc, node + 1, start + num_assigned, stop))
