"""Test SimHash grouping and the Gray-order index against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from rainroute.llm import queries
from rainroute.llm.gray_index import link_fingerprints
from rainroute.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from rainroute.llm.tables import workspace
from tests.llm.corpus import (
    make_documents_df,
    components_by_node,
    make_edge_case_rows,
    random_text,
    read_rows,
    collect_and_check_extra_columns,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def group_by_hamming_distance(hashes: dict, max_bits: int) -> dict:
    edges = (
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= max_bits
    )
    return components_by_node(hashes, edges)


def test_simhash_groups_match_brute_force(spark, sample_folder):
    hashes = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_rows(sample_folder)
    }
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", min(group))
        for doc_id, group in group_by_hamming_distance(hashes, 2).items()
    ]
    assert sorted(
        map(tuple, queries.simhash_groups(spark, sample_folder).collect())
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("max_bits", "page_size"), [(1, 50), (2, 3), (2, 4096), (3, 37)]
)
def test_index_finds_all_connected_components_at_any_depth(spark, max_bits, page_size):
    rng = random.Random(max_bits)
    hashes = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(300))]
    for _ in range(900):
        hashes.append(
            rng.choice(hashes)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    hashes = dict(enumerate(set(hashes)))
    table = pa.table(
        {
            "node": list(hashes),
            "fingerprint": np.array(list(hashes.values()), np.uint64).view(np.int64),
        }
    )
    with workspace(spark, "index") as store:
        edges = link_fingerprints(
            spark.createDataFrame(table), max_bits, store, page_size
        ).collect()
    assert components_by_node(hashes, edges) == group_by_hamming_distance(
        hashes, max_bits
    )


def test_groups_edge_case_rows_by_fingerprint(spark):
    hashes = [reference_simhash(row[1]) for row in make_edge_case_rows()]
    expected = Counter()
    for row, simhash in zip(make_edge_case_rows(), hashes):
        ids = [
            other[0]
            for other, other_hash in zip(make_edge_case_rows(), hashes)
            if other_hash == simhash and other[0] is not None
        ]
        expected[row[0], simhash, min(ids, default=None)] += 1
    actual = find_near_duplicate_groups(
        make_documents_df(spark, make_edge_case_rows())
    ).collect()
    assert (
        Counter((doc_id, simhash % 2**64, group) for doc_id, simhash, group in actual)
        == expected
    )


def test_keeps_one_row_per_duplicate_group(spark):
    text = random_text(1, 20_000)
    duplicates = [(5, text), (3, text.upper() + " more"), (None, text)]
    deduped = collect_and_check_extra_columns(
        drop_near_duplicates(
            make_documents_df(spark, [*duplicates, *make_edge_case_rows()])
        )
    )
    assert Counter(row["doc_id"] for row in deduped) == Counter(
        [3, 901, 904, 905, 906, 907, 908, 908, None]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
