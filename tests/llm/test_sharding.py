"""Test shard balance, hash ring placement and data movement when a shard is added."""

from bisect import bisect_left
from collections import Counter

from rainroute.functions.columns import row_hash
from rainroute.llm import queries
from rainroute.llm.sharding import assign_shards, shard_capacities, ring
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    read_rows,
    collect_and_check_extra_columns,
)


def assert_shards_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    expected = [
        (shard, slot)
        for shard, capacity in enumerate(shard_capacities(len(rows), num_shards, 0))
        for slot in range(capacity)
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected


def test_balanced_shards_assigns_every_document_without_python_udfs(
    spark, sample_folder
):
    sharded_df = queries.balanced_shards(spark, sample_folder)
    rows = sharded_df.collect()
    assert_shards_balanced_and_contiguous(rows, 16)
    sizes = {
        row["doc_id"]: len((row["text"] or "").encode()) + 1
        for row in read_rows(sample_folder)
    }
    assert {row.doc_id: row.size for row in rows} == sizes
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Arrow", "ExistingRDD", "NestedLoop")
    )


def test_clockwise_probing_skips_only_full_shards(spark):
    rows = (
        assign_shards(spark.range(3000), 7, ["id"], "id", 8, slack=0.05)
        .withColumn("at", row_hash(["id"]))
        .collect()
    )
    ring_positions, owners = zip(*ring(7, 8))
    loads = Counter(row.shard for row in rows)
    capacities = shard_capacities(3000, 7, 0.05)
    assert all(loads[shard] <= capacities[shard] for shard in range(7))
    primary_counts, num_displaced = Counter(), 0
    for row in rows:
        probe_order = (owners * 2)[bisect_left(ring_positions, row.at) :]
        assert all(
            loads[shard] == capacities[shard]
            for shard in probe_order[: probe_order.index(row.shard)]
        )
        primary_counts[probe_order[0]] += 1
        num_displaced += row.shard != probe_order[0]
    assert (
        num_displaced
        == sum(max(primary_counts[shard] - capacities[shard], 0) for shard in range(7))
        > 0
    )


def test_adding_a_shard_reassigns_few_rows(spark):
    before, after = (
        dict(
            assign_shards(spark.range(8000), num_shards, ["id"], "id", slack=0.1)
            .select("id", "shard")
            .collect()
        )
        for num_shards in (16, 17)
    )
    assert sum(before[key] != after[key] for key in before) < 2 * 8000 / 17


def test_distributes_hot_key_and_edge_case_rows_evenly(spark):
    documents_df = make_documents_df(
        spark, [*((doc_id, "copy") for doc_id in range(100)), *make_edge_case_rows()]
    )
    rows = collect_and_check_extra_columns(assign_shards(documents_df, 5, key=["text"]))
    assert len(rows) == 100 + len(make_edge_case_rows())
    assert_shards_balanced_and_contiguous(rows, 5)


def test_fewer_rows_than_shards(spark):
    assert assign_shards(make_documents_df(spark, []), 4).isEmpty()
    assert_shards_balanced_and_contiguous(
        assign_shards(make_documents_df(spark, [(1, "a"), (2, "b")]), 4).collect(), 4
    )
