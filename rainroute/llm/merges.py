"""Byte-pair encoding merges (Sennrich, Haddow and Birch, 2016), vectorised over a batch of words."""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from rainroute.llm.hashing import positions_in_runs

_NO_MERGE_RANK = np.iinfo(np.uint32).max


class Merges:
    """The merge rules of a BPE model, stored as token id pairs in rank order."""

    def __init__(self, vocab: Mapping[str, int], rules: Sequence[str | Sequence[str]]):
        pairs = [rule.split(" ") if isinstance(rule, str) else rule for rule in rules]
        keys = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], np.int64
        )
        is_last_occurrence = ~keys.duplicated(keep="last")
        self._pairs = keys[is_last_occurrence]
        self._results = np.array(
            [vocab[left + right] for left, right in pairs], np.int32
        )[is_last_occurrence]

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, given as concatenated symbols and lengths, and return their tokens and per-word token counts.

        Words of the same length are processed as one matrix. Each word merges its leftmost lowest-ranked pair and moves
        to the matrix of words one symbol shorter, or is emitted if no rule applies.
        """
        starts = np.cumsum(lengths) - lengths
        max_length = lengths.max(initial=0)
        tokens = np.empty_like(symbols)
        counts = np.zeros_like(lengths)
        word_ids, words, ranks = (
            np.empty(0, int),
            np.empty((0, max_length), np.int32),
            np.empty((0, max_length), np.uint32),
        )
        for length in range(max_length, 0, -1):
            columns = np.arange(length)
            new_ids = np.flatnonzero(lengths == length)
            new_words = symbols[starts[new_ids, None] + columns]
            new_ranks = np.full(new_words.shape, _NO_MERGE_RANK, np.uint32)
            new_ranks[:, :-1] = self._ranks(new_words[:, :-1], new_words[:, 1:])
            word_ids, words, ranks = map(
                np.concatenate,
                ([word_ids, new_ids], [words, new_words], [ranks, new_ranks]),
            )

            merge_pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(merge_pos)), merge_pos]
            done = min_rank == _NO_MERGE_RANK
            active = min_rank != _NO_MERGE_RANK
            tokens[starts[word_ids[done], None] + columns], counts[word_ids[done]] = (
                words[done],
                length,
            )

            keep_mask = (columns != merge_pos[:, None] + 1) & active[:, None]
            word_ids, merge_pos, rows = (
                word_ids[active],
                merge_pos[active],
                np.arange(active.sum()),
            )
            words, ranks = (
                matrix[keep_mask].reshape(len(rows), length - 1)
                for matrix in (words, ranks)
            )
            words[rows, merge_pos], ranks[rows, merge_pos] = (
                self._results[min_rank[active]],
                _NO_MERGE_RANK,
            )
            for left in (merge_pos - 1, merge_pos):
                row = np.flatnonzero((left >= 0) & (left < length - 2))
                ranks[row, left[row]] = self._ranks(
                    words[row, left[row]], words[row, left[row] + 1]
                )
        return tokens[np.repeat(starts, counts) + positions_in_runs(counts)], counts

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. Pairs without a rule get -1, which wraps around to ``_NO_MERGE_RANK``."""
        indices = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return indices.astype(np.uint32).reshape(left.shape)
