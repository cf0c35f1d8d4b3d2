"""Candidate generation and verification for near-duplicate lines. The blocking join shuffles only hashes.

Similar lines have similar lengths, so lines are partitioned by length band. Each task self-joins its lines under every
block mask, which is guaranteed to find all close pairs. Lines with a close match form candidate clusters, identified by
their lowest node (the ``circle`` column), so every pair that could be linked shares at least one cluster.

Text is needed only for cluster members. Each is verified against the cluster's leader, its lowest node, which resolves
a large group of near duplicates in linear time. Members that do not match the leader are verified against the rest of
the cluster, in tiles of bounded size.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainroute.llm.batches import with_computed_columns
from rainroute.llm.edit_distance import are_similar
from rainroute.llm.line_likeness import LineSimilarity
from rainroute.llm.tables import Store, replicate_to_tiles
from rainroute.operators.graph import merge_roots
from rainroute.operators.relational import null_safe_join

_LOW_32_BITS_MASK = 2**32 - 1
# Number of pairs compared at a time, chosen to keep the working arrays in the CPU cache.
_PAIRS_PER_SLICE = 2**15
# NumPy sorts keys of up to this many bits in linear time.
_KEY_BITS = 16
# Below this many lines, building a table of all buckets is not worth the overhead.
_SMALL_INPUT_LINES = 2**12


def find_candidate_clusters(
    distinct_lines: DataFrame, similarity: LineSimilarity, task_lines: int
) -> DataFrame:
    """Return cluster memberships as ``circle`` (the cluster id) and ``node``.

    ``distinct_lines`` must be a materialised table of ``node``, ``high``, ``low`` and ``length``. Each length band also
    includes the lines of the next. A band with more than ``task_lines`` lines is split into parts of about half that
    size, with one task per pair of parts.
    """

    def cluster_lines(lines: pa.Table) -> pa.Table:
        return _cluster_close_lines(lines, similarity)

    band = similarity.length_band(F.col("length"))
    banded = distinct_lines.select(
        F.explode(F.array(band - 1, band)).alias("band"), "node", "high", "low"
    )
    num_parts = F.when(
        F.count("*") > task_lines, F.ceil(2 * F.count("*") / task_lines)
    ).otherwise(1)
    part_counts = banded.groupBy("band").agg(
        num_parts.alias("parts"), num_parts.alias("partners")
    )
    replicated = replicate_to_tiles(
        banded.join(F.broadcast(part_counts), "band"), "node", "part", "partner"
    )
    tasks = replicated.filter("part != partner OR parts = 1").selectExpr(
        "band",
        "least(part, partner) * parts + greatest(part, partner) AS task",
        "node",
        "high",
        "low",
    )
    return (
        tasks.groupBy("band", "task")
        .applyInArrow(cluster_lines, "circle long, node long")
        .distinct()
    )


def find_verified_links(
    clusters: DataFrame,
    line_texts: DataFrame,
    similarity: LineSimilarity,
    tile_lines: int,
    store: Store,
) -> DataFrame:
    """Return enough verified links to give the same connected components as checking all pairs in each cluster.

    ``line_texts`` provides the SimHash and normalised text of each node.
    """

    def verify_against_leader(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        pairs = zip(batch["text"].to_pylist(), batch["other"].to_pylist())
        matches = [
            other is not None and are_similar(text, other, similarity.min_similarity)
            for text, other in pairs
        ]
        return {"settled": pa.array(matches)}

    def link_tile(unmatched_lines: pa.Table, all_lines: pa.Table) -> pa.Table:
        return _link_tile(unmatched_lines, all_lines, similarity)

    def group_by_tile(lines: DataFrame, own_axis: str, other_axis: str):
        names = ["circle", "row", "column", "node", "high", "low", "text", "settled"]
        return (
            replicate_to_tiles(lines, "node", own_axis, other_axis)
            .select(*names)
            .toDF(*names)
            .groupBy(*names[:3])
        )

    leaders = line_texts.selectExpr(
        "node AS circle", "struct(high, low, text) AS leader"
    )
    with_leader = null_safe_join(clusters.join(line_texts, "node"), leaders, ["circle"])
    leader_text = F.when(
        similarity.is_close(F.expr("high ^ leader.high"), F.expr("low ^ leader.low")),
        F.col("leader.text"),
    )
    compared = store(
        with_computed_columns(
            with_leader,
            verify_against_leader,
            {"settled": "boolean"},
            text=F.col("text"),
            other=leader_text,
        ).drop("leader")
    )
    non_leaders = compared.filter("node != circle")
    tile_counts = non_leaders.groupBy("circle").agg(
        F.count("*").alias("followers"),
        F.ceil(F.count_if(~F.col("settled")) / tile_lines).alias("rows"),
        F.ceil(F.count("*") / tile_lines).alias("columns"),
    )
    pending = null_safe_join(
        non_leaders, tile_counts.filter("rows > 0 AND followers > 1"), ["circle"]
    )
    tiles = group_by_tile(pending.filter("NOT settled"), "row", "column").cogroup(
        group_by_tile(pending, "column", "row")
    )
    leader_links = compared.filter("settled AND node != circle").selectExpr(
        "circle AS source", "node AS target"
    )
    return leader_links.union(tiles.applyInArrow(link_tile, "source long, target long"))


def _cluster_close_lines(lines: pa.Table, similarity: LineSimilarity) -> pa.Table:
    """Return the connected components of lines within the Hamming threshold.

    Whenever the pairs found outnumber the lines, they are merged into components and the current mask is restarted.
    Pairs within a component are skipped, which avoids quadratic cost on large groups of near duplicates.
    """
    lines = lines.sort_by("node")
    nodes = lines["node"].to_numpy()
    halves = [lines[name].to_numpy().view(np.uint64) for name in ("high", "low")]
    roots = np.arange(len(nodes))
    masks = list(similarity.masks)
    while masks and roots.any():
        links = [np.empty((2, 0), np.int64)]
        pair_count = 0
        while masks and pair_count <= len(nodes):
            for pairs in _find_close_pairs(halves, roots, *masks[-1], similarity):
                links.append(pairs)
                if (pair_count := pair_count + pairs.shape[1]) > len(nodes):
                    break
            else:
                masks.pop()
        roots = merge_roots(roots, np.hstack(links))
        order = np.argsort(roots, kind="stable")
        nodes, halves, roots = (
            nodes[order],
            [half[order] for half in halves],
            roots[order],
        )
        roots = np.searchsorted(roots, roots)
    return pa.table({"circle": nodes[roots], "node": nodes}).filter(
        np.bincount(roots)[roots] > 1
    )


def _find_close_pairs(
    halves: list[np.ndarray],
    groups: np.ndarray,
    half: int,
    shift: int,
    mask: int,
    similarity: LineSimilarity,
) -> Iterator[np.ndarray]:
    """Yield the index pairs of close lines in different groups that this mask covers. Lines must be sorted by group.

    In a normal-sized bucket nearly all collisions are false positives, and one half of the hash is enough to reject
    them. An oversized bucket holds many near duplicates, so it is cheaper to skip pairs within the same group.
    """
    if len(groups) < _SMALL_INPUT_LINES:
        yield from _find_cross_group_pairs(
            halves, groups, half, shift, mask, similarity
        )
        return
    keys = _bucket_keys(halves[half], mask << shift)
    order = np.argsort(keys, kind="stable")
    sizes = np.bincount(keys)
    hashes = halves[half].take(order)
    threshold = similarity.half_share(half)
    max_size = min(
        24 + (4 * len(keys) >> min(mask.bit_count(), _KEY_BITS)), _SMALL_INPUT_LINES
    )
    for table in _bucket_tables(sizes, max_size):
        left, right = order.take(
            table.take(_find_close_pairs_in_columns(hashes.take(table), threshold))
        )
        close = similarity.close_places(
            *(bits.take(left) ^ bits.take(right) for bits in halves)
        )
        if len(close := close[groups[left[close]] != groups[right[close]]]):
            yield np.stack([left[close], right[close]])
    if sizes.max() > max_size:
        skewed_rows = np.flatnonzero((sizes > max_size).take(keys))
        pairs = _find_cross_group_pairs(
            [bits[skewed_rows] for bits in halves],
            groups[skewed_rows],
            half,
            shift,
            mask,
            similarity,
        )
        yield from map(skewed_rows.take, pairs)


def _bucket_keys(hashes: np.ndarray, mask: int) -> np.ndarray:
    """Pack the masked bits into bucket keys. Bits that do not fit are dropped, which can only merge buckets."""
    keys = np.zeros(len(hashes), np.uint16)
    chunks = hashes.astype("<u8", copy=False).view("<u2").reshape(-1, 4)
    selected_bits = [bit for bit in range(64) if mask >> bit & 1][:_KEY_BITS]
    weights = np.zeros(64, np.uint16)
    weights[selected_bits] = 1 << np.arange(len(selected_bits))
    for chunk in {bit // 16 for bit in selected_bits}:
        lookup = np.zeros(2**16, np.uint16)
        for bit in range(16):
            lookup[2**bit : 2 ** (bit + 1)] = (
                lookup[: 2**bit] | weights[16 * chunk + bit]
            )
        keys |= lookup.take(chunks[:, chunk])
    return keys


def _bucket_tables(sizes: np.ndarray, max_size: int) -> Iterator[np.ndarray]:
    """Yield index matrices with one column per bucket of two to ``max_size`` lines.

    Buckets are stored consecutively, and short columns are padded with indices from neighbouring buckets.
    """
    buckets = np.flatnonzero((sizes > 1) & (sizes <= max_size))
    buckets = buckets.take(
        np.argsort(sizes.take(buckets).astype(np.uint16), kind="stable")
    )
    ends = np.cumsum(sizes).take(buckets)
    sizes = sizes.take(buckets)
    stop = len(buckets)
    while stop:
        height = int(sizes[stop - 1])
        start = max(
            stop - 1 - _PAIRS_PER_SLICE // height,
            np.searchsorted(sizes, height - height // 5),
        )
        yield np.maximum(ends[start:stop] - height, 0) + np.arange(height)[:, None]
        stop = start


def _find_close_pairs_in_columns(hashes: np.ndarray, threshold: int) -> np.ndarray:
    """Return the flat indices of all pairs of hashes in the same column with a Hamming distance below ``threshold``."""
    flat = hashes.ravel()
    offsets = range(hashes.shape[1], hashes.size, hashes.shape[1])
    matches = [
        (np.bitwise_count(flat[:-offset] ^ flat[offset:]) < threshold).nonzero()[0]
        for offset in offsets
    ]
    left = np.concatenate(matches)
    return np.array(
        [left, left + np.array(offsets).repeat([len(indices) for indices in matches])]
    )


def _find_cross_group_pairs(
    halves: list[np.ndarray],
    groups: np.ndarray,
    half: int,
    shift: int,
    mask: int,
    similarity: LineSimilarity,
) -> Iterator[np.ndarray]:
    """Yield index pairs of close lines in different groups that match under the mask. Lines must be sorted by group."""
    keys = (halves[half] >> shift & mask) << 32 | np.arange(
        len(groups), dtype=np.uint64
    )
    keys.sort()
    order = (keys & _LOW_32_BITS_MASK).view(np.int64)
    high, low, groups = (values.take(order) for values in (*halves, groups))
    is_new_bucket = keys[1:] ^ keys[:-1] > _LOW_32_BITS_MASK
    # A line's candidates range from the end of its group within the bucket to the end of the bucket.
    bucket_ends = _run_ends(is_new_bucket)
    pair_counts = bucket_ends - _run_ends(is_new_bucket | (groups[1:] != groups[:-1]))
    pair_ends = np.cumsum(pair_counts)
    slice_starts = np.unique(
        np.searchsorted(
            pair_ends, np.arange(0, pair_ends[-1], _PAIRS_PER_SLICE), "right"
        )
    )
    for start, stop in pairwise([*slice_starts, len(keys)]):
        row_slice = slice(start, stop)
        pair_indices = np.arange(
            pair_ends[start] - pair_counts[start], pair_ends[stop - 1]
        )
        left = np.repeat(np.arange(stop - start), pair_counts[row_slice])
        right = (bucket_ends[row_slice] - pair_ends[row_slice]).take(
            left
        ) + pair_indices
        close = similarity.close_places(
            *(bits[row_slice].take(left) ^ bits.take(right) for bits in (high, low))
        )
        if len(close):
            yield order[np.stack([left[close] + start, right[close]])]


def _run_ends(is_run_start: np.ndarray) -> np.ndarray:
    """Return the exclusive end index of each row's run. ``is_run_start`` has a flag for every row but the first."""
    ends = np.flatnonzero(np.append(is_run_start, True)) + 1
    return ends.take(np.cumsum(np.append(False, is_run_start)))


def _link_tile(
    unmatched_lines: pa.Table, all_lines: pa.Table, similarity: LineSimilarity
) -> pa.Table:
    """Return a spanning forest of the links between two sets of lines, skipping pairs that are already connected.

    A pair of unmatched lines appears twice, once in each direction, and is verified only from the lower node.
    """
    combined = pa.concat_tables([unmatched_lines, all_lines], promote_options="default")
    nodes, high, low, matches_leader = (
        combined[name].to_numpy() for name in ("node", "high", "low", "settled")
    )
    groups = nodes.copy()
    texts = combined["text"].to_pylist()
    split = unmatched_lines.num_rows
    for i in range(split):
        candidates = (
            similarity.close_places(high[split:] ^ high[i], low[split:] ^ low[i])
            + split
        )
        candidates = candidates[
            matches_leader[candidates] | (nodes[candidates] > nodes[i])
        ]
        while len(candidates := candidates[groups[candidates] != groups[i]]):
            if are_similar(texts[i], texts[candidates[0]], similarity.min_similarity):
                groups[groups == groups[i]] = groups[candidates[0]]
            candidates = candidates[1:]
    return pa.table({"source": groups, "target": nodes}).filter(groups != nodes)
