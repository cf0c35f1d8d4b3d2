"""Test source mixing against a sequential weighted fair queue."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from rainroute.llm import queries
from rainroute.llm.mixing import (
    cyclic_weights,
    mix_documents,
    named_weights,
    plan_mix,
    word_count,
)
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    random_text,
    collect_and_check_extra_columns,
)


def reference_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: index % 3 + 1 for index, name in enumerate(names)}, {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        allocations = {
            name: Fraction(remaining_budget * weight, sum(weights.values()))
            for name, weight in weights.items()
        }
        capped = {
            name: 3 * sizes[name]
            for name in allocations
            if allocations[name] > 3 * sizes[name]
        }
        if not capped:
            return targets | allocations
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def test_source_mix_matches_reference_fair_queue(spark, sample_folder):
    documents = (
        queries.read_table(spark, sample_folder, "documents")
        .orderBy(F.xxhash64(F.lit(0), "doc_id"))
        .collect()
    )
    sizes = {}
    source_sizes = Counter()
    cumulative_sizes = Counter()
    schedule = []
    for row in documents:
        sizes[row.doc_id] = len((row.text or "").encode().split())
        source_sizes[row.source] += sizes[row.doc_id]
    targets = reference_targets(source_sizes)
    for row in documents * 3:
        cumulative_sizes[row.source] += sizes[row.doc_id]
        schedule.append(
            (
                cumulative_sizes[row.source] / Fraction(targets[row.source]),
                row.source,
                row.doc_id,
            )
        )
    sampled_sizes, used_budget = Counter(), 0
    for _, _, doc_id in sorted(schedule):
        sampled_sizes[doc_id] += sizes[doc_id] * (
            used_budget + sizes[doc_id] / 2 <= source_sizes.total()
        )
        used_budget += sizes[doc_id]
    actual = {
        row.doc_id: row[1:5]
        for row in queries.source_mix(spark, sample_folder).collect()
    }
    assert actual == {
        row.doc_id: (
            sizes[row.doc_id],
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
            sampled_sizes[row.doc_id],
        )
        for row in documents
    }


def test_mix_keeps_every_prefix_proportional_with_one_shuffle_per_side(spark):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    sources = ["hot"] * 600 + ["small"] * 20 + [None] * 100 + ["unwanted"] * 30
    documents_df = make_documents_df(
        spark,
        [
            (doc_id, random_text(doc_id, 5), None, name)
            for doc_id, name in enumerate(sources)
        ],
    )
    weighting = named_weights({"hot": 1, "small": 5, None: 2, "absent": 9})
    mixed_df = mix_documents(
        documents_df, weighting, word_count(F.col("text")), budget=1800
    )
    assert (
        mixed_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 2
    )
    rows = sorted(
        collect_and_check_extra_columns(mixed_df), key=lambda row: row["position"]
    )
    assert [row["position"] for row in rows] == list(range(360))
    assert max(Counter(row["doc_id"] for row in rows).values()) == 3
    targets = {"hot": 100, "small": 60, None: 200}
    for prefix_length in range(1, 361):
        source_counts = Counter(row["source"] for row in rows[:prefix_length])
        assert all(
            abs(source_counts[name] - prefix_length * target / 360) < 2
            for name, target in targets.items()
        )


def test_mix_plan_accounts_for_every_edge_case_row(spark):
    args = (
        make_documents_df(spark, make_edge_case_rows()),
        cyclic_weights((1, 2, 3)),
        word_count(F.col("text")),
    )
    plan = plan_mix(*args).collect()
    sizes = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, _, source in make_edge_case_rows()
    ]
    assert Counter(row[:3] for row in plan) == Counter(sizes)
    source_sizes = defaultdict(int)
    for _, source, size in sizes:
        source_sizes[source] += size
    assert {row.source: row.target for row in plan} == pytest.approx(
        reference_targets(source_sizes)
    )
    assert all(
        row.taken == row.size * len(row.positions) <= 3 * row.size for row in plan
    )
    mixed_rows = mix_documents(*args).select("position", "doc_id").collect()
    assert sorted(map(tuple, mixed_rows)) == sorted(
        (position, row.doc_id) for row in plan for position in row.positions
    )


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(
        make_documents_df(spark, []), cyclic_weights((1,)), word_count(F.col("text"))
    ).isEmpty()
