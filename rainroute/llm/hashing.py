"""Vectorised rolling hashes and SimHash bit voting. Integer arithmetic wraps on overflow."""

import unicodedata
from functools import cache

import numpy as np

SPACE = ord(" ")

_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
# Masks that select alternating bits, bit pairs and nibbles.
_BITS = 0x5555555555555555
_PAIRS = 0x3333333333333333
_NIBBLES = 0x0F0F0F0F0F0F0F0F
# Unicode has no letters or digits beyond its first four planes.
_LETTER_PLANES_END = 0x40000


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def normalise_code_points(text: str, categories: str) -> np.ndarray:
    """Return lowercased code points, collapsing each run of characters outside ``categories`` to a single space.

    ``categories`` holds the initials of Unicode general categories, such as L for letters. Line feeds are preserved.
    """
    points = _normalisation_table(categories).take(code_points(text), mode="clip")
    non_space = points != SPACE
    keep_mask = non_space.copy()
    keep_mask[1:] |= non_space[:-1]
    return points[keep_mask]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer in which every output bit depends on all input bits."""
    result = values * _MIX_MULTIPLIER
    result ^= result >> 32
    result *= _MIX_MULTIPLIER
    result ^= result >> 32
    return result


def rolling_hashes(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Return the 64-bit hash of each sliding window of ``window_size`` symbols, indexed by start offset."""
    return mix_bits(
        polynomial_hashes(symbols.astype(np.uint64, copy=False), window_size)
    )


def polynomial_hashes(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Compute unmixed rolling hashes in the input's unsigned dtype by recursively combining half-size windows."""
    half_size = window_size // 2
    num_windows = max(len(symbols) - window_size + 1, 0)
    if not half_size or not num_windows:
        return symbols[:num_windows]
    half_hashes = polynomial_hashes(symbols, half_size)
    modulus = 2 ** (8 * symbols.itemsize)
    result = half_hashes[:num_windows] * pow(_BASE, half_size, modulus)
    result += half_hashes[half_size : half_size + num_windows]
    if window_size % 2:
        result *= _BASE % modulus
        result += symbols[window_size - 1 :]
    return result


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based offset within its run, given the lengths of consecutive runs."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


class BitVoteCounter:
    """Count the set bits at each position within consecutive runs of hashes of the given lengths.

    Uses SWAR (SIMD within a register) to count many bit positions at once: three hashes are summed in 2-bit fields,
    five such sums in nibbles, and up to 17 of those in bytes. Runs are therefore arranged in columns of 15 hashes.
    """

    def __init__(self, lengths: np.ndarray):
        self._filled = lengths > 0
        self._lengths = lengths[self._filled]
        self._columns, counts = _split_runs(self._lengths, 15)
        self._bundles, counts = _split_runs(counts, 17)
        self._runs = np.cumsum(counts) - counts

    def laid_out(self, hashes: np.ndarray) -> np.ndarray:
        """Arrange the hashes in zero-padded columns. Padding contributes no votes, even after bit mixing."""
        indices = self._columns + np.arange(15)[:, None]
        matrix = hashes.take(indices, mode="clip")
        column_sizes = np.diff(self._columns, append=len(hashes))
        partial_columns = np.flatnonzero(column_sizes < 15)
        matrix[:, partial_columns] *= (
            np.arange(15)[:, None] < column_sizes[partial_columns]
        )
        return matrix

    def majorities(self, matrix: np.ndarray) -> np.ndarray:
        """Return the SimHash of each run: the bits set in more than half of its hashes, or 0 for an empty run."""
        sums = np.empty((len(self._bundles), 8), "<u8")
        for bit in (0, 1):
            pair_sums = _fields(matrix, bit, _BITS).reshape(3, 5, -1).sum(axis=0)
            for pair in (0, 2):
                nibble_sums = _fields(pair_sums, pair, _PAIRS).sum(axis=0)
                for nibble in (0, 4):
                    sums[:, bit + pair + nibble] = np.add.reduceat(
                        _fields(nibble_sums, nibble, _NIBBLES), self._bundles
                    )
        votes = np.add.reduceat(
            sums.view(np.uint8).astype("<u4").view("<u8"), self._runs
        ).view("<u4")
        has_majority = (
            (votes > self._lengths[:, None] // 2).reshape(-1, 8, 8).transpose(0, 2, 1)
        )
        result = np.zeros(len(self._filled), np.uint64)
        result[self._filled] = np.packbits(
            has_majority.ravel(), bitorder="little"
        ).view("<u8")
        return result


def majority_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    counter = BitVoteCounter(lengths)
    return counter.majorities(counter.laid_out(hashes))


def _fields(words: np.ndarray, shift: int, mask: int) -> np.ndarray:
    return (words >> shift if shift else words) & mask


def _split_runs(lengths: np.ndarray, chunk_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split consecutive runs into chunks of at most ``chunk_size``; return the start offsets and chunks per run."""
    counts = -(-lengths // chunk_size)
    return (
        np.repeat(np.cumsum(lengths) - lengths, counts)
        + positions_in_runs(counts) * chunk_size,
        counts,
    )


@cache
def _normalisation_table(categories: str) -> np.ndarray:
    characters = map(chr, range(_LETTER_PLANES_END))
    points = [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in categories else SPACE
        for char in characters
    ]
    points[ord("\n")] = ord("\n")
    return np.array(points, "<u4")
