"""Near-duplicate criteria for lines: normalisation, SimHash and the LSH masks used to find candidate pairs."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from rainroute.llm.hashing import (
    BitVoteCounter,
    code_points,
    normalise_code_points,
    polynomial_hashes,
    mix_bits,
)


@dataclass(frozen=True)
class LineSimilarity:
    """Near-duplicate thresholds. Two distinct normalised lines are linked if they are both close and similar.

    They are *close* if the Hamming distance between their 128-bit SimHashes, built from n-grams of ``gram_size``
    characters, is at most ``max_bits``. They are *similar* if ``1 - edit_distance / longer_length`` is at least
    ``min_similarity``.

    The number of ``blocks`` does not affect which lines are linked. Fewer blocks require more ``masks``, but each mask
    produces fewer false positives.
    """

    min_similarity: float = 0.8
    gram_size: int = 5
    blocks: int = 4
    max_bits: int = 24

    def __post_init__(self):
        if self.blocks not in range(4, 65, 2):
            raise ValueError("There must be an even number of 4 to 64 blocks")
        if self.max_bits >= 11 * self.blocks:
            raise ValueError(
                f"{self.max_bits} bits would take too many masks with {self.blocks} blocks; use more"
            )

    def simhashes(self, lines: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the high and low 64 bits of each line's SimHash. One n-gram starts at each character.

        Each n-gram counts once per line; otherwise frequent ones would give all long lines in a language similar
        hashes. Very long lines contain nearly every n-gram, so a sample of longer n-grams is included as well.
        """
        padding = "\n" * (self.gram_size - 1)
        points = code_points(padding.join(lines) + padding)
        hashes = polynomial_hashes(points, self.gram_size)
        ngrams = hashes[points[: len(hashes)] != ord("\n")]
        ends = np.fromiter(map(len, lines), int).cumsum()
        distinct_ngrams, ends = _dedupe_ngrams(
            *_add_long_ngrams(ngrams, ends, self.gram_size)
        )
        vote_counter = BitVoteCounter(np.diff(ends, prepend=0))
        low = mix_bits(vote_counter.laid_out(distinct_ngrams))
        return vote_counter.majorities(mix_bits(low)), vote_counter.majorities(low)

    @cached_property
    def masks(self) -> list[tuple[int, int, int]]:
        """Bit masks such that any two close SimHashes are equal under at least one.

        Each entry is a hash half (0 for high), a shift and a mask of up to 32 bits. ``max_bits + 1`` is split into
        per-block thresholds, so by the pigeonhole principle a close pair is below the threshold in at least one block.
        """
        boundaries = [128 * block // self.blocks for block in range(self.blocks + 1)]
        return [
            (*divmod(start, 64), mask)
            for threshold, (start, stop) in zip(self._shares, pairwise(boundaries))
            if threshold
            for mask in _covering_masks(stop - start, threshold)
        ]

    def half_share(self, half: int) -> int:
        """Return the exclusive Hamming distance threshold for one half of the hash.

        Every close pair has a half that is below its threshold and matches under one of that half's masks.
        """
        return sum(
            self._shares[half * self.blocks // 2 : (half + 1) * self.blocks // 2]
        )

    @property
    def _shares(self) -> list[int]:
        return [
            (self.max_bits + 1 + block) // self.blocks for block in range(self.blocks)
        ]

    def length_band(self, length: Column) -> Column:
        """Return a length band that differs by at most one between similar lines. The margin absorbs rounding error."""
        width = 1e-6 - math.log(min(max(self.min_similarity, 1e-12), 1))
        return F.floor(F.log(length) / width)

    def close_places(self, high_xor: np.ndarray, low_xor: np.ndarray) -> np.ndarray:
        """Given XORed SimHash pairs, return the indices of those within ``max_bits``, by ascending Hamming distance."""
        distances = np.bitwise_count(high_xor.view(np.uint64)) + np.bitwise_count(
            low_xor.view(np.uint64)
        )
        indices = np.flatnonzero(distances <= self.max_bits)
        return indices[np.argsort(distances[indices], kind="stable")]

    def is_close(self, high_xor: Column, low_xor: Column) -> Column:
        """Return a predicate for whether an XORed SimHash pair has a Hamming distance of at most ``max_bits``."""
        return F.bit_count(high_xor) + F.bit_count(low_xor) <= self.max_bits


def normalise_lines(text: str) -> list[str]:
    """Split text into lowercase lines, keeping only runs of letters and digits separated by single spaces."""
    return [
        line.strip()
        for line in normalise_code_points(text, "LMN")
        .tobytes()
        .decode("utf-32-le")
        .split("\n")
    ]


def _covering_masks(width: int, threshold: int) -> list[int]:
    """Build ``width``-bit masks such that any set of fewer than ``threshold`` bits is disjoint from at least one.

    Uses covering LSH (Pagh, 2016). Each bit and each mask is assigned a non-zero binary vector of length ``threshold``,
    and a mask includes the bits whose dot product with it is odd. Fewer than ``threshold`` vectors cannot span the
    space, so some mask is orthogonal to all of them. This holds for any assignment, so each bit's vector is chosen
    greedily to minimise the collision probability of unrelated hashes.
    """
    vectors = np.arange(1, 2**threshold)
    dot_products = (np.bitwise_count(vectors[:, None] & vectors) & 1).astype(np.int64)
    masks = np.zeros_like(vectors)
    for bit in range(width):
        collision_weights = 2**width >> np.bitwise_count(masks).astype(np.int64)
        masks |= dot_products[np.argmax(dot_products @ collision_weights)] << bit
    return masks.tolist()


def _add_long_ngrams(
    ngrams: np.ndarray, ends: np.ndarray, gram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Add hashes of four back-to-back n-grams, sampling one start position in 16 by hash.

    ``ends`` holds the end offset of each line's hashes.
    """
    starts = np.flatnonzero(ngrams[: -3 * gram_size] < 2**28)
    starts = starts[
        starts + 3 * gram_size
        < np.repeat(ends, np.diff(np.searchsorted(starts, ends), prepend=0))
    ]
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(4):
        hashes = mix_bits(hashes + ngrams[starts + step * gram_size])
    long_ngrams = ngrams[starts] ^ (hashes >> 32).astype(np.uint32)
    return np.insert(ngrams, starts, long_ngrams), ends + np.searchsorted(starts, ends)


def _dedupe_ngrams(
    ngrams: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's distinct hashes and the new end offsets. Sorts ``ngrams`` in place within each line."""
    for start, stop in pairwise([0, *ends.tolist()]):
        ngrams[start:stop].sort()
    is_new = np.ones(len(ngrams) + 1, bool)
    is_new[1:-1] = ngrams[1:] != ngrams[:-1]
    is_new[ends] = True
    return ngrams[is_new[:-1]], ends - np.searchsorted(np.flatnonzero(~is_new), ends)
