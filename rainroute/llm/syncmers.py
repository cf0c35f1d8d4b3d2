"""Document fingerprinting with closed syncmers (Edgar, 2021).

A k-mer (a substring of k characters) is an anchor if its minimum-hash s-mer is at its start or end. Selection depends
only on the k-mer itself, so a passage has the same anchors in every document that contains it, and any passage of
2k - s - 1 characters has at least one. Anchor positions are stored, so matching two fingerprints also locates the
overlap between the texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_hexdigest

from rainroute.functions.columns import column
from rainroute.llm.batches import list_array, text_strings, with_computed_columns
from rainroute.llm.hashing import code_points, rolling_hashes

_COMPARISON_TYPE = pa.struct(
    {
        "fingerprint": pa.string(),
        "likeness": pa.float64(),
        "start": pa.int32(),
        "stop": pa.int32(),
        "shift": pa.int32(),
    }
)


class Fingerprint(NamedTuple):
    """A text's anchors in order: their code point offsets, hashes and common length."""

    places: np.ndarray
    hashes: np.ndarray
    length: int

    def digest(self) -> str:
        return xxh3_128_hexdigest(
            self.hashes.astype("<u8").tobytes() + self.places.astype("<i4").tobytes()
        )

    def match(
        self, other: "Fingerprint"
    ) -> tuple[float, int | None, int | None, int | None]:
        """Return the Dice similarity of the anchors, and the start, stop and shift of the best-aligned overlap.

        The n-th occurrence of a hash matches its n-th occurrence in the other text, so repeats add no extra cost.
        """
        left_order = np.argsort(self.hashes, kind="stable")
        right_order = np.argsort(other.hashes, kind="stable")
        left = self.hashes[left_order]
        right = other.hashes[right_order]
        match_indices = (
            np.searchsorted(right, left)
            + np.arange(len(left))
            - np.searchsorted(left, left)
        )
        is_matched = (match_indices < len(right)) & (
            right.take(match_indices, mode="clip") == left
        )
        if not is_matched.any():
            return 0.0, None, None, None
        positions = self.places[left_order[is_matched]]
        shifts = other.places[right_order[match_indices[is_matched]]] - positions
        unique_shifts, counts = np.unique(shifts, return_counts=True)
        shift = int(unique_shifts[counts.argmax()])
        aligned = positions[shifts == shift]
        return (
            2 * len(positions) / (len(left) + len(right)),
            int(aligned.min()),
            int(aligned.max()) + self.length,
            shift,
        )


@dataclass(frozen=True)
class Syncmers:
    """Closed syncmer selector with an anchor density of about ``2 / (k - s + 1)``."""

    k: int = 24
    s: int = 8

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("s must be at least 1 and less than k")

    def fingerprint(self, text: str) -> Fingerprint:
        """Fingerprint a text. If it has no syncmers (e.g. it is shorter than k), the whole text is the only anchor."""
        codepoints = code_points(text)
        smers_per_kmer = self.k - self.s + 1
        num_kmers = max(len(codepoints) - self.k + 1, 0)
        min_hashes = hashes = rolling_hashes(
            codepoints if num_kmers else codepoints[:0], self.s
        )
        window_size = 1
        while window_size < smers_per_kmer:
            step = min(window_size, smers_per_kmer - window_size)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            window_size = window_size + step
        positions = np.flatnonzero(
            (hashes[:num_kmers] == min_hashes)
            | (hashes[smers_per_kmer - 1 :] == min_hashes)
        )
        if len(positions):
            return Fingerprint(
                positions, rolling_hashes(codepoints, self.k)[positions], self.k
            )
        return Fingerprint(
            np.zeros(1, int),
            rolling_hashes(np.append(1, codepoints), len(codepoints) + 1),
            len(codepoints),
        )


def with_anchors(
    documents: DataFrame, syncmers: Syncmers = Syncmers(), text_column: str = "text"
) -> DataFrame:
    """Add ``anchors`` (the ``place`` and ``hash`` of every anchor in the text) and their digest, ``fingerprint``.

    Both depend only on the text, so identical texts and duplicate rows get the same values. Null is treated as empty,
    and every text has at least one anchor. Empty input produces empty output. Does not shuffle.
    """

    def compute_anchors(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        fingerprints = [syncmers.fingerprint(text) for text in text_strings(batch)]
        positions = np.concatenate([fp.places for fp in fingerprints]).astype(np.int32)
        hashes = np.concatenate([fp.hashes for fp in fingerprints]).view(np.int64)
        anchors = pa.StructArray.from_arrays([positions, hashes], ["place", "hash"])
        return {
            "anchors": list_array(anchors, (len(fp.places) for fp in fingerprints)),
            "fingerprint": pa.array([fp.digest() for fp in fingerprints]),
        }

    output_types = {
        "anchors": "array<struct<place int, hash long>>",
        "fingerprint": "string",
    }
    return with_computed_columns(
        documents, compute_anchors, output_types, text=column(text_column)
    )


def compare_texts(
    df: DataFrame,
    other_columns: Sequence[str],
    syncmers: Syncmers = Syncmers(),
    text_column: str = "text",
) -> DataFrame:
    """Add the text's ``fingerprint`` (see ``with_anchors``) and its ``comparisons`` against ``other_columns``.

    Each comparison holds the other text's ``fingerprint`` and ``likeness``, a similarity from 0 to 1 (1 for identical
    fingerprints). ``shift`` is the most common code point offset from a shared anchor to its match in the other text,
    with ties going to the lowest. The anchors with that shift span ``[start, stop)`` in ``text_column``. All three
    are null if no anchors are shared.
    """
    other_inputs = {f"other_{i}": column(name) for i, name in enumerate(other_columns)}

    def compute_comparisons(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        digests, comparisons = [], []
        for texts in zip(*(text_strings(batch, name) for name in batch.column_names)):
            fingerprint, *other_fingerprints = map(syncmers.fingerprint, texts)
            digests.append(fingerprint.digest())
            comparisons.append(
                [
                    (other.digest(), *fingerprint.match(other))
                    for other in other_fingerprints
                ]
            )
        return {
            "fingerprint": pa.array(digests),
            "comparisons": pa.array(comparisons, pa.list_(_COMPARISON_TYPE)),
        }

    output_types = {
        "fingerprint": "string",
        "comparisons": "array<struct<fingerprint string, likeness double, start int, stop int, shift int>>",
    }
    return with_computed_columns(
        df, compute_comparisons, output_types, text=column(text_column), **other_inputs
    )
