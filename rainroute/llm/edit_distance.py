"""Levenshtein distance: the minimum number of insertions, deletions and substitutions between two sequences."""

from collections import deque
from collections.abc import Hashable, Iterator, Sequence
from os.path import commonprefix


def allowed_edits(length: int, min_similarity: float) -> int:
    """Return the maximum number of edits for which ``1 - edits / length >= min_similarity``."""
    return int(length * (1 - min_similarity) + 1e-9)


def are_similar(first: str, second: str, min_similarity: float) -> bool:
    """Check whether the normalised similarity, ``1 - distance / max_length``, is at least ``min_similarity``."""
    max_edits = allowed_edits(max(len(first), len(second)), min_similarity)
    if abs(len(first) - len(second)) > max_edits:
        return False
    return _has_anchored_alignment(first, second, max_edits) or _is_within_distance(
        *_strip_common_affixes(first, second), max_edits
    )


def running_distances(
    pattern: Sequence[Hashable], text: Sequence[Hashable], any_start: bool = False
) -> Iterator[int]:
    """Yield the pattern's edit distance to each text prefix, or with ``any_start`` to that prefix's closest suffix."""
    return (distance for distance, _, _ in _columns(pattern, text, any_start))


def _is_within_distance(first: str, second: str, max_edits: int) -> bool:
    """Check whether the edit distance is at most ``max_edits``.

    Values never decrease along the DP diagonal ending in the final cell, so most dissimilar pairs exit early.
    """
    if max(len(first), len(second)) <= max_edits or not first or not second:
        return max(len(first), len(second)) <= max_edits
    for col, (distance, v_pos, v_neg) in enumerate(
        _columns(first, second, any_start=False), 1
    ):
        if col % 16 == 0 and (row := col + len(first) - len(second)) > 0:
            row_mask = (1 << row) - 1
            if (
                col + (v_pos & row_mask).bit_count() - (v_neg & row_mask).bit_count()
                > max_edits
            ):
                return False
    return distance <= max_edits


def _columns(
    pattern: Sequence[Hashable], text: Sequence[Hashable], any_start: bool
) -> Iterator[tuple[int, int, int]]:
    """Yield the columns of the dynamic programming matrix using the bit-parallel algorithm of Myers (1999).

    Each column is represented by its last value and bitmasks of its positive and negative vertical deltas.
    """
    symbol_masks = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    distance = len(pattern)
    v_pos, v_neg = full_mask, 0
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | (full_mask & ~(diag_zero | v_pos))
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        h_pos = h_pos << 1 | (not any_start)
        v_pos = full_mask & (h_neg << 1 | ~(diag_zero | h_pos))
        v_neg = full_mask & h_pos & diag_zero
        yield distance, v_pos, v_neg


def _has_anchored_alignment(first: str, second: str, max_edits: int) -> bool:
    """Check whether a heuristic alignment needs at most ``max_edits``. This fast path accepts most similar pairs.

    Both strings are split at common substrings until the cost of replacing all mismatched segments is within the limit.
    """
    queue = deque([(first, second)])
    cost = max(len(first), len(second))
    while queue and cost > max_edits:
        first, second = queue.popleft()
        cost -= max(len(first), len(second))
        if offsets := _find_anchor(first, second):
            halves = (first[: offsets[0]], second[: offsets[1]]), (
                first[offsets[0] :],
                second[offsets[1] :],
            )
            queue += (mismatches := [pair for pair in halves if pair[0] != pair[1]])
        else:
            mismatches = [_strip_common_affixes(first, second)]
        cost += sum(max(len(left), len(right)) for left, right in mismatches)
    return cost <= max_edits


def _find_anchor(first: str, second: str) -> tuple[int, int] | None:
    """Return the start offsets of a common substring near the middle of both strings, or None if none is found.

    Longer strings need a longer anchor to avoid chance matches. If the anchor repeats, use the occurrence that
    minimises the length differences between corresponding halves.
    """
    anchor_length = 2 * len(first).bit_length()
    length_diff = len(second) - len(first)
    if min(len(first), len(second)) > 3 * anchor_length:
        max_shift = abs(length_diff) + len(first) // 16 + anchor_length
        for start in (len(first) // 2, len(first) // 3, 2 * len(first) // 3):
            anchor = first[start : start + anchor_length]
            left_match = second.rfind(
                anchor, max(start - max_shift, 0), start + anchor_length
            )
            right_match = second.find(anchor, start, start + max_shift + anchor_length)
            if shifts := [
                position - start
                for position in (left_match, right_match)
                if position >= 0
            ]:
                return start, start + min(
                    shifts, key=lambda shift: abs(shift) + abs(length_diff - shift)
                )
    return None


def _strip_common_affixes(first: str, second: str) -> tuple[str, str]:
    for _ in range(2):
        prefix_length = len(commonprefix([first, second]))
        first = first[prefix_length:][::-1]
        second = second[prefix_length:][::-1]
    return first, second
