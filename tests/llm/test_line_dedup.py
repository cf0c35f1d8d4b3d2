"""Test line deduplication against brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rainroute.llm.line_dedup import dedupe_lines
from rainroute.llm.line_likeness import LineSimilarity, normalise_lines
from rainroute.llm.line_links import _cluster_close_lines, find_candidate_clusters
from tests.llm.corpus import (
    make_documents_df,
    edit_distance,
    components_by_node,
    make_edge_case_rows,
    random_text,
    collect_and_check_extra_columns,
)


def brute_force_dedup(rows: list[tuple], similarity: LineSimilarity) -> dict[int, str]:
    distinct_lines = sorted(
        {line for _, text in rows for line in normalise_lines(text) if line}
    )
    hashes = {
        line: int(high) << 64 | int(low)
        for line, high, low in zip(
            distinct_lines, *similarity.simhashes(distinct_lines)
        )
    }

    def is_near_duplicate(first: str, second: str) -> bool:
        differing_bits = hashes[first] ^ hashes[second]
        return (
            differing_bits.bit_count() <= similarity.max_bits
            and 1 - edit_distance(first, second) / max(len(first), len(second))
            >= similarity.min_similarity - 1e-12
        )

    groups = components_by_node(
        distinct_lines,
        (pair for pair in combinations(distinct_lines, 2) if is_near_duplicate(*pair)),
    )
    seen = set()
    retained_lines = {}
    for doc_id, text in sorted(rows):
        retained_lines[doc_id] = []
        for line, normalised in zip(text.split("\n"), normalise_lines(text)):
            if normalised not in seen:
                retained_lines[doc_id].append(line)
                seen |= groups.get(normalised, set())
    return {doc_id: "\n".join(lines) for doc_id, lines in retained_lines.items()}


def make_near_duplicate_lines() -> list[tuple]:
    """Build documents from line clusters, one oversized, each grown by mutating its earlier lines."""
    rng, lines = random.Random(3), []
    for seed in range(25):
        variants = [random_text(seed, rng.randint(3, 60))]
        for _ in range(120 if seed == 0 else 30):
            words = rng.choice(variants).split()
            words[rng.randrange(len(words))] = random_text(rng.randrange(999), 1)
            rotation = rng.choice([0, 0, 0, len(words) // 2])
            variants.append(" ".join(words[rotation:] + words[:rotation]))
        lines += variants
    rng.shuffle(lines)
    return [(doc_id, "\n".join(lines[doc_id::60])) for doc_id in range(60)]


@pytest.mark.parametrize(
    ("likeness", "limits"),
    [
        (LineSimilarity(), {}),
        (
            LineSimilarity(min_similarity=0.95, blocks=14, max_bits=18),
            {"tile_lines": 6, "task_lines": 11},
        ),
    ],
)
def test_matches_brute_force_regardless_of_bucket_splits(spark, likeness, limits):
    rows = make_near_duplicate_lines()
    deduped = dedupe_lines(make_documents_df(spark, rows), likeness, **limits).collect()
    assert {row.doc_id: row.text for row in deduped} == brute_force_dedup(
        rows, likeness
    )
    assert sum(row.lines_removed for row in deduped) > 100


def test_deduplicates_short_lines_with_one_typo_regardless_of_which_bits_differ(spark):
    # Generate synthetic lines and copies with a single-character typo.
    lines = [random_text(seed, 10) for seed in range(150)]
    rows = [
        (1, "\n".join(lines)),
        (2, "\n".join(f"{line[:20]}x{line[21:]}" for line in lines)),
    ]
    deduped = dedupe_lines(make_documents_df(spark, rows)).collect()
    assert {row.doc_id: row.text for row in deduped} == brute_force_dedup(
        rows, LineSimilarity()
    )


@pytest.mark.parametrize("task_lines", [1_000_000, 3000])
def test_clusters_pairs_at_hamming_and_length_thresholds_under_skew(spark, task_lines):
    rng, signatures, clusters_by_node = random.Random(5), [], defaultdict(frozenset)
    for pair in range(2000):
        spread_bits = [
            start + bit
            for start in range(0, 128, 32)
            for bit in rng.sample(range(32), 6)
        ]
        flipped_bits, simhash = (
            spread_bits if pair % 2 else rng.sample(range(128), 24)
        ), rng.getrandbits(128)
        signatures += [
            (simhash, 4 * (pair + 1)),
            (simhash ^ sum(1 << bit for bit in flipped_bits), 5 * (pair + 1)),
        ]
    signatures += [
        (sum(1 << bit for bit in rng.sample(range(128), 3)), 5000) for _ in range(3000)
    ]
    high, low = (
        np.array([divmod(simhash, 2**64) for simhash, _ in signatures], np.uint64)
        .view(np.int64)
        .T
    )
    table = pa.table(
        {
            "node": range(len(signatures)),
            "high": high,
            "low": low,
            "length": [size for _, size in signatures],
        }
    )
    for cluster_id, node in find_candidate_clusters(
        spark.createDataFrame(table), LineSimilarity(), task_lines
    ).collect():
        clusters_by_node[node] |= {cluster_id}
    assert all(clusters_by_node[node] == {node - node % 2} for node in range(4000))
    skewed_memberships = {
        clusters_by_node[node] for node in range(4000, len(signatures))
    }
    assert all(
        left & right for left in skewed_memberships for right in skewed_memberships
    )


@pytest.mark.parametrize("likeness", [LineSimilarity(), LineSimilarity(blocks=6)])
def test_large_task_finds_all_close_pairs_with_few_full_comparisons(
    likeness, monkeypatch
):
    def spy_close_places(self, high, low):
        comparison_counts.append(len(high))
        return original_close_places(self, high, low)

    def cluster_hashes(hashes: list[int]) -> dict[int, int]:
        high, low = (
            np.array([divmod(simhash, 2**64) for simhash in hashes], np.uint64)
            .view(np.int64)
            .T
        )
        clusters = _cluster_close_lines(
            pa.table({"node": range(len(hashes)), "high": high, "low": low}), likeness
        )
        return dict(zip(clusters["node"].to_pylist(), clusters["circle"].to_pylist()))

    rng = random.Random(7)
    paired_hashes = []
    comparison_counts = []
    original_close_places = LineSimilarity.close_places
    for pair in range(1000):
        flipped_bits = rng.sample(range(64), pair % 25) + rng.sample(
            range(64, 128), 24 - pair % 25
        )
        paired_hashes += [
            simhash := rng.getrandbits(128),
            simhash ^ sum(1 << bit for bit in flipped_bits),
        ]
    expected = {node: node - node % 2 for node in range(2000)}
    monkeypatch.setattr(LineSimilarity, "close_places", spy_close_places)
    assert (
        cluster_hashes(paired_hashes + [rng.getrandbits(128) for _ in range(30_000)])
        == expected
    )
    assert sum(comparison_counts) < 100_000
    skewed_hashes = [
        sum(1 << bit for bit in rng.sample(range(128), 3)) for _ in range(5000)
    ]
    assert cluster_hashes(paired_hashes + skewed_hashes) == expected | dict.fromkeys(
        range(2000, 7000), 2000
    )


def test_keeps_first_occurrences_and_preserves_edge_case_rows(spark):
    long_line = random_text(1, 300)
    first_text = f"Accept all cookies!\n\n---\n{long_line}"
    cases = [
        ((1, f"{first_text}\naccept ALL  cookies"), first_text),
        (
            (2, f"---\nAccept all cookies.\r\n\n{long_line[:-1]}x\nown words\n"),
            "---\n\nown words\n",
        ),
        ((3, long_line), ""),
        ((3, long_line), ""),
        ((None, "Own words\nnew"), "new"),
    ]
    documents_df = make_documents_df(
        spark, [*(row for row, _ in cases), *make_edge_case_rows()]
    )
    actual = Counter(
        (row["doc_id"], row["text"])
        for row in collect_and_check_extra_columns(dedupe_lines(documents_df))
    )
    assert actual == Counter(
        [
            *((row[0], text) for row, text in cases),
            *(row[:2] for row in make_edge_case_rows()),
        ]
    )


def test_simhash_is_batch_independent_and_separates_long_unrelated_lines():
    lines = [
        "",
        "a",
        random_text(1, 5),
        random_text(2, 100_000),
        random_text(3, 100_000),
    ]
    batch_hashes = list(zip(*LineSimilarity().simhashes(lines)))
    assert batch_hashes == [
        next(zip(*LineSimilarity().simhashes([line]))) for line in lines
    ]
    assert (
        sum(int(left ^ right).bit_count() for left, right in zip(*batch_hashes[-2:]))
        > 2 * LineSimilarity().max_bits
    )


def test_empty_input_returns_no_rows(spark):
    assert dedupe_lines(make_documents_df(spark, [])).isEmpty()
