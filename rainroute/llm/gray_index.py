"""Hamming distance self-join of 64-bit fingerprints using a Gray-order hierarchical index (Tang et al., 2015).

When sorted by Gray code rank, adjacent fingerprints share most of their leading bits. Each index node covers a
contiguous range and stores two bitmasks: ``ones``, the bits set in every fingerprint, and ``zeros``, the bits clear in
every fingerprint. A child's masks include its parent's, so the lower bound on the distance between two nodes never
decreases with depth. The index is self-joined from the root, pruning subtree pairs whose bound exceeds the threshold.

Spark joins traverse the upper levels down to pages of bounded size. Each page pair is then searched within a task.

Two fingerprints within the threshold differ by at most half of it in their upper 32 bits, or by less than the remainder
in their lower 32. Two indexes are therefore built, one with each half as the prefix, and each prunes on its prefix
using that tighter threshold.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainroute.functions.columns import explode_records
from rainroute.llm.batches import map_batches
from rainroute.llm.tables import Store, with_prefix_sums
from rainroute.operators.graph import merge_roots

_UPPER_FAN_OUT, _LOWER_FAN_OUT = 16, 4
_PAIRS_PER_BATCH = 2**13


def link_fingerprints(
    fingerprints: DataFrame, max_bits: int, store: Store, page_size: int = 4096
) -> DataFrame:
    """Return ``source``/``target`` edges with the same connected components as all pairs within ``max_bits``.

    ``fingerprints`` must be a materialised table of distinct ``fingerprint`` longs, each with a unique long ``node``.
    """
    fingerprint = F.col("fingerprint")
    swapped = F.shiftleft(fingerprint, 32).bitwiseOR(
        F.shiftrightunsigned(fingerprint, 32)
    )
    index_variants = explode_records(
        {"tree": 0, "code": fingerprint, "lead_bits": max_bits // 2},
        {"tree": 1, "code": swapped, "lead_bits": max_bits - max_bits // 2 - 1},
    )
    num_rows = fingerprints.count()
    codes = _with_gray_rank(
        fingerprints.select("node", index_variants).filter("lead_bits >= 0")
    )
    indexed = with_prefix_sums(codes, ["tree", "gray_rank"], store, place=F.lit(1))
    pages = store(
        indexed.groupBy(
            "tree",
            "lead_bits",
            F.expr(f"(place - tree * {num_rows}L) DIV {page_size:d}").alias("number"),
        )
        .agg(
            F.bit_and("code").alias("ones"),
            F.bit_and(F.bitwise_not("code")).alias("zeros"),
            F.sort_array(F.collect_list(F.struct("place", "code", "node"))).alias(
                "entries"
            ),
        )
        .select(
            "tree",
            "lead_bits",
            "number",
            "ones",
            "zeros",
            "entries.code",
            "entries.node",
        )
    )
    pairs = _find_candidate_pairs(
        pages.drop("code", "node"), -(-num_rows // page_size), max_bits
    )
    for side in ("left", "right"):
        page_data = pages.selectExpr(
            "tree",
            f"number AS {side}",
            f"code AS {side}_codes",
            f"node AS {side}_nodes",
        )
        pairs = pairs.join(page_data, ["tree", side])
    return map_batches(
        pairs, partial(_link_pages, max_bits=max_bits), "source long, target long"
    )


def _with_gray_rank(codes: DataFrame) -> DataFrame:
    """Add ``gray_rank``, the prefix XOR of the code's bits, with the sign bit flipped so it sorts as a signed long."""
    ranked = codes.withColumn("gray_rank", F.col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "gray_rank",
            F.col("gray_rank").bitwiseXOR(F.shiftrightunsigned("gray_rank", shift)),
        )
    return ranked.withColumn("gray_rank", F.col("gray_rank").bitwiseXOR(-(2**63)))


def _find_candidate_pairs(
    level: DataFrame, nodes_per_tree: int, max_bits: int
) -> DataFrame:
    """Return the node pairs ``left <= right`` at this level that may contain fingerprints within ``max_bits``."""
    if nodes_per_tree <= 1:
        return level.selectExpr(
            "tree", "lead_bits", "number AS left", "number AS right"
        )
    children = level.withColumn("parent", F.expr(f"number DIV {_UPPER_FAN_OUT}"))
    by_parent = children.groupBy(
        "tree", "lead_bits", F.col("parent").alias("family")
    ).agg(
        F.bit_and("ones").alias("ones"),
        F.bit_and("zeros").alias("zeros"),
        F.collect_list(F.struct("number", "ones", "zeros")).alias("children"),
    )
    parents = by_parent.drop("children").withColumnRenamed("family", "number")
    pairs = _find_candidate_pairs(
        parents, -(-nodes_per_tree // _UPPER_FAN_OUT), max_bits
    )
    for side in ("left", "right"):
        pairs = pairs.join(
            by_parent.selectExpr("tree", f"family AS {side}", f"children AS {side}s"),
            ["tree", side],
        )
    child_pairs = pairs.withColumn("a", F.explode("lefts")).withColumn(
        "b", F.explode("rights")
    )
    is_candidate = _within(
        F.expr("(a.ones & b.zeros) | (a.zeros & b.ones)"), max_bits
    ) & F.expr("a.number <= b.number")
    return child_pairs.filter(is_candidate).selectExpr(
        "tree", "lead_bits", "a.number AS left", "b.number AS right"
    )


def _within(diff_mask: Column, max_bits: int) -> Column:
    prefix_distance = F.bit_count(F.shiftrightunsigned(diff_mask, 32))
    return (F.bit_count(diff_mask) <= max_bits) & (
        prefix_distance <= F.col("lead_bits")
    )


def _link_pages(
    batches: Iterator[pa.RecordBatch], max_bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges for each page pair, with at most one per fingerprint regardless of the number of matches."""
    for batch in batches:
        for row, lead_bits in enumerate(batch["lead_bits"].to_pylist()):
            left, right = (
                batch[f"{side}_codes"][row].values.to_numpy().view(np.uint64)
                for side in ("left", "right")
            )
            nodes = np.concatenate(
                [
                    batch[f"{side}_nodes"][row].values.to_numpy()
                    for side in ("left", "right")
                ]
            )
            nodes, inverse = np.unique(nodes, return_inverse=True)
            roots = np.arange(len(nodes))
            for left_idx, right_idx in _search_trees(
                *_build_tree_levels(left, right), max_bits, lead_bits
            ):
                roots = merge_roots(
                    roots, np.stack([inverse[left_idx], inverse[len(left) + right_idx]])
                )
            non_root = nodes[roots] != nodes
            yield pa.record_batch(
                {"source": nodes[roots][non_root], "target": nodes[non_root]}
            )


def _build_tree_levels(*pages: np.ndarray) -> list[list[np.ndarray]]:
    """Build an equal-depth tree for each page, as top-down levels indexed by mask (ones or zeros), parent and child.

    Padding children have all bits set in both masks, so they do not affect their parent and never match.
    """
    trees = [[] for _ in pages]
    nodes = [np.stack([codes, ~codes]) for codes in pages]
    while not trees[0] or any(level.shape[1] > 1 for level in nodes):
        for side, level in enumerate(nodes):
            padding = np.full(
                (2, -level.shape[1] % _LOWER_FAN_OUT),
                np.iinfo(np.uint64).max,
                np.uint64,
            )
            by_parent = np.hstack([level, padding]).reshape(2, -1, _LOWER_FAN_OUT)
            trees[side].insert(0, by_parent)
            nodes[side] = np.bitwise_and.reduce(by_parent, axis=2)
    return trees


def _search_trees(
    left: list[np.ndarray], right: list[np.ndarray], max_bits: int, lead_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of matching fingerprints in two pages, using depth-first search in bounded batches."""
    stack = [(0, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        depth, l_idx, r_idx = stack.pop()
        if depth == len(left):
            yield l_idx, r_idx
            continue
        in_bounds = (l_idx < left[depth].shape[1]) & (r_idx < right[depth].shape[1])
        l_idx, r_idx = l_idx[in_bounds], r_idx[in_bounds]
        (l_ones, l_zeros), (r_ones, r_zeros) = (
            left[depth][:, l_idx, :, None],
            right[depth][:, r_idx, None, :],
        )
        diff_mask = (l_ones & r_zeros) | (l_zeros & r_ones)
        is_candidate = (np.bitwise_count(diff_mask) <= max_bits) & (
            np.bitwise_count(diff_mask >> 32) <= lead_bits
        )
        pair_idx, l_child, r_child = np.nonzero(is_candidate)
        l_idx = l_idx[pair_idx] * _LOWER_FAN_OUT + l_child
        r_idx = r_idx[pair_idx] * _LOWER_FAN_OUT + r_child
        for start in range(0, len(pair_idx), _PAIRS_PER_BATCH):
            stack.append(
                (
                    depth + 1,
                    l_idx[start : start + _PAIRS_PER_BATCH],
                    r_idx[start : start + _PAIRS_PER_BATCH],
                )
            )
