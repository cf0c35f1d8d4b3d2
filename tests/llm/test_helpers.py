"""Test hashing, edit distances and shared DataFrame helpers against reference implementations."""

from bisect import bisect_left
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rainroute.llm import tables
from rainroute.llm.edit_distance import are_similar, running_distances
from rainroute.llm.hashing import code_points, majority_bits, rolling_hashes
from rainroute.runtime import files, scratch
from tests.llm.corpus import edit_distance, levenshtein, random_text

short_texts = st.text("abc", max_size=12)


@settings(deadline=None)
@given(st.text("ab", max_size=40), st.integers(1, 9))
def test_rolling_hashes_are_equal_iff_windows_are_equal(text, size):
    windows = [text[start : start + size] for start in range(len(text) - size + 1)]
    hashes = rolling_hashes(code_points(text), size).tolist()
    assert len(hashes) == len(windows)
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))


def test_majority_bits_requires_strict_majority():
    hashes = np.random.default_rng(1).integers(0, 2**64, 3000, np.uint64)
    hashes[2000:] |= np.uint64(0xFF00FF)
    lengths = np.array([0, 1, 2, 15, 16, 0, 255, 256, 1455, 1000, 0])
    starts = np.cumsum(lengths) - lengths
    expected = [
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(int(h) >> bit & 1 for h in hashes[start:][:length]) > length
        )
        for start, length in zip(starts, lengths)
    ]
    assert majority_bits(hashes, lengths).tolist() == expected


@settings(deadline=None)
@given(short_texts, short_texts)
def test_edit_distances_match_reference_levenshtein(first, second):
    assert edit_distance(first, second) == levenshtein(first, second)
    if first:
        stops = range(1, len(second) + 1)
        expected = [
            min(levenshtein(first, second[start:stop]) for start in range(stop + 1))
            for stop in stops
        ]
        assert list(running_distances(first, second, any_start=True)) == expected


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.tuples(st.integers(0, 200), st.integers(0, 15), short_texts), max_size=8
    )
)
def test_similarity_fast_paths_match_full_levenshtein(edits):
    original = edited = random_text(1, 35)
    for position, num_deleted, inserted in edits:
        edited = edited[:position] + inserted + edited[position + num_deleted :]
    assert are_similar(original, edited, 0.8) == (
        5 * levenshtein(original, edited) <= max(len(original), len(edited))
    )


def test_count_below_matches_bisect_left(spark):
    sorted_lists = [[], [3], [1, 3, 5, 7], [0, 2, 4, 6, 8, 2**40]]
    counts_df = spark.range(-1, 10).select(
        "id", *(tables.count_below(numbers, F.col("id")) for numbers in sorted_lists)
    )
    for value, *counts in counts_df.collect():
        assert counts == [bisect_left(numbers, value) for numbers in sorted_lists]


def test_prefix_sums_span_partitions_and_clean_up_scratch_files(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with tables.workspace(session, "totals") as store:
        rows = tables.with_prefix_sums(
            session.range(500), [F.desc("id")], store, before=F.col("id") % 7
        ).collect()
    expected = zip(
        range(499, -1, -1),
        accumulate((number % 7 for number in range(499, -1, -1)), initial=0),
    )
    assert dict(rows) == dict(expected)
    assert not any(
        name.startswith("totals")
        for name in files.list_names(spark, scratch.get_scratch_root(spark))
    )


def test_bloom_left_join_is_exact_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(tables, "_FILTER_WORDS", 2)
    left_df = spark.range(300).selectExpr("nullif(id, 0) AS id")
    lookup_df = left_df.filter("id IS NULL OR id % 5 = 0").selectExpr(
        "id AS key", "coalesce(-id, 1) AS value"
    )
    expected = {key: None if key % 5 else -key for key in range(1, 300)} | {None: 1}
    assert (
        dict(tables.bloom_left_join(left_df, F.col("id"), lookup_df, "found").collect())
        == expected
    )
