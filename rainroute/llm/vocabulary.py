"""Batch BPE tokenization from a ``tokenizers`` file, loaded once per Python worker.

Texts are split into pieces at boundaries that no token spans, and each distinct piece is encoded once per batch. Plain
Latin words use vectorised merges. Other pieces fall back to the library, whose normalisation is several times slower.
"""

import json
import re
from collections.abc import Sequence
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from rainroute.llm.batches import list_array
from rainroute.llm.hashing import SPACE, code_points
from rainroute.llm.merges import Merges

# Matches a space after non-whitespace. No token spans the boundary before it, and both sides tokenize independently.
WORD_START = re.compile(r" (?<=\S )")

# It is also safe to split between a Latin letter and one of these, and between a single newline and a Latin letter.
_PUNCTUATION = '\n!"#$%&()*,-./:;?@'
_LATIN = "".join(filter(str.isalpha, map(chr, range(0x100))))
_LETTER, _MARK, _BLANK = 1, 2, 4

_MAX_WORD_LENGTH = 24
_PROBE_TEXT = (
    "It's  a Probe,\n 12 cafés \t and é ΣΑΣ !? one.\nTwo\n\nthree"
    + "x".join(_PUNCTUATION)
    + " "
)


class Vocabulary:
    """Batch BPE tokenizer. Token ids are packed as 32-bit integers into bytes, which are cheap to join and compare."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        model = json.loads(definition)["model"]
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("Only plain BPE models are supported")
        self._merges = Merges(model["vocab"], model["merges"])
        self._spelling = self._spelling_table(
            model["vocab"], model["end_of_word_suffix"] or ""
        )
        self._remembered = lru_cache(maxsize=2**16)(self._by_library)
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        if any(map(_is_unsafe_added_token, added_tokens)) or self._ids(
            [_PROBE_TEXT]
        ).to_pylist() != [self._by_library(_PROBE_TEXT)]:
            raise ValueError(
                "The tokens of a word depend on text beyond the next space or punctuation mark"
            )

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        id_lists = self._ids(texts)
        ids = id_lists.values.to_numpy()
        return [
            ids[start:stop].tobytes()
            for start, stop in pairwise(id_lists.offsets.to_numpy().tolist())
        ]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode ids to text. Without a decoder the library just joins tokens with spaces, which Arrow vectorises."""
        ids = id_lists.flatten()
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        if (
            self.tokenizer.decoder is None
            and pc.all(in_vocab, skip_nulls=False).as_py()
            and not self._tokens.null_count
        ):
            offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
            return pc.binary_join(
                pa.ListArray.from_arrays(offsets, self._tokens.take(ids)), " "
            )
        valid_id_lists = (
            [
                token_id
                for token_id in ids or ()
                if token_id is not None and token_id >= 0
            ]
            for ids in id_lists.to_pylist()
        )
        return pa.array(
            [
                self.tokenizer.decode(ids, skip_special_tokens=False)
                for ids in valid_id_lists
            ],
            pa.string(),
        )

    def _ids(self, texts: Sequence[str]) -> pa.ListArray:
        codepoints = code_points("".join(texts))
        text_offsets = np.cumsum([0, *map(len, texts)])
        split_offsets = _find_split_offsets(codepoints, text_offsets)
        buffers = [
            None,
            pa.py_buffer(split_offsets * codepoints.itemsize),
            pa.py_buffer(codepoints),
        ]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(split_offsets) - 1, buffers
        ).dictionary_encode()
        id_lists = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            id_lists.offsets.take(np.searchsorted(split_offsets, text_offsets)),
            id_lists.values,
        )

    def _encode_pieces(self, pieces: pa.LargeBinaryArray) -> pa.ListArray:
        """Encode UTF-32 pieces. Short plain words (Latin letters with an optional leading space) take the fast path."""
        offsets = np.frombuffer(pieces.buffers()[1], np.int64, len(pieces) + 1) // 4
        codepoints = np.frombuffer(pieces.buffers()[2], "<u4", offsets[-1])
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        letter_counts = np.add.reduceat(
            _classify_chars(codepoints) == _LETTER, starts, dtype=int
        )
        is_plain = (
            (letter_counts > 0)
            & (letter_counts <= _MAX_WORD_LENGTH)
            & (letter_counts + (codepoints[starts] == SPACE) == lengths)
        )

        characters = codepoints[np.repeat(is_plain, lengths)]
        ends = np.cumsum(lengths[is_plain])
        characters[ends - 1] += 0x100
        symbol_ids = self._spelling.take(characters, axis=0)
        symbol_counts = np.add.reduceat(
            symbol_ids.ravel() >= 0,
            (ends - lengths[is_plain]) * symbol_ids.shape[1],
            dtype=int,
        )
        merged_ids = list_array(
            *self._merges.apply(symbol_ids[symbol_ids >= 0], symbol_counts)
        )

        fallback_texts = (
            piece.decode("utf-32-le") for piece in pieces.filter(~is_plain).to_pylist()
        )
        fallback_ids = [
            (
                self._by_library(text)
                if len(text) > _MAX_WORD_LENGTH
                else self._remembered(text)
            )
            for text in fallback_texts
        ]
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(merged_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(
            [merged_ids, pa.array(fallback_ids, merged_ids.type)]
        ).take(indices)

    def _by_library(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _spelling_table(
        self, vocab: dict[str, int], end_of_word_suffix: str
    ) -> np.ndarray:
        """Build a lookup table of initial BPE symbol ids for each Latin letter and the leading space, padded with -1.

        Rows are indexed by code point, offset by 0x100 for the last letter of a word.
        """

        def preprocess(text: str) -> str:
            normalizer = self.tokenizer.normalizer
            pre_tokenizer = self.tokenizer.pre_tokenizer
            text = normalizer.normalize_str(text) if normalizer else text
            return (
                "\n".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
                if pre_tokenizer
                else text
            )

        symbol_map = {ord(letter): preprocess(letter) for letter in _LATIN}
        symbol_map[SPACE] = preprocess(" a").removesuffix(preprocess("a"))
        if preprocess(f" {_LATIN}") != f" {_LATIN}".translate(symbol_map):
            raise ValueError(
                "The tokens of a word depend on more than its letters, or on text beyond the next space"
            )
        table = np.full((0x200, max(map(len, symbol_map.values()))), -1, np.int32)
        for codepoint, symbols in symbol_map.items():
            table[[codepoint, 0x100 + codepoint], : len(symbols)] = [
                vocab[symbol] for symbol in symbols
            ]
            if symbols:
                table[0x100 + codepoint, len(symbols) - 1] = vocab[
                    symbols[-1] + end_of_word_suffix
                ]
        return table

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size())),
            pa.string(),
        )


def broadcast_vocabulary(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast a tokenizer file to the executors, rejecting tokenizers that cannot encode pieces independently."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    load_vocabulary(definition)
    return spark.sparkContext.broadcast(definition)


@lru_cache(maxsize=1)
def load_vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def _find_split_offsets(codepoints: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the piece boundaries in concatenated texts, including the text boundaries in ``text_offsets``."""
    char_classes = _classify_chars(codepoints)
    is_boundary = np.zeros(len(codepoints) + 1, bool)
    is_boundary[text_offsets] = True
    follows_non_space = (char_classes[:-1] < _BLANK) & ~is_boundary[1:-1]
    is_boundary[1:-1] |= follows_non_space & (codepoints[1:] == SPACE)
    is_boundary[1:-1] |= (char_classes[:-1] == _LETTER) & (char_classes[1:] & _MARK > 0)
    is_boundary[2:-1] |= (
        follows_non_space[:-1]
        & (codepoints[1:-1] == ord("\n"))
        & (char_classes[2:] == _LETTER)
    )
    return np.flatnonzero(is_boundary)


def _classify_chars(codepoints: np.ndarray) -> np.ndarray:
    return _char_class_table().take(codepoints, mode="clip")


@lru_cache(maxsize=1)
def _char_class_table() -> np.ndarray:
    """Build the character class lookup table, ending one code point past the last Unicode whitespace character."""
    characters = map(chr, range(0x3002))
    char_classes = (
        _LETTER * (char in _LATIN)
        + _MARK * (char in _PUNCTUATION)
        + _BLANK * char.isspace()
        for char in characters
    )
    return np.fromiter(char_classes, np.uint8)


def _is_unsafe_added_token(token: AddedToken) -> bool:
    """Return whether an added token, including any whitespace it consumes, might not reach the library intact."""
    codepoints = code_points(token.content)
    may_be_split = len(
        _find_split_offsets(codepoints, np.array([0, len(codepoints)]))
    ) > 2 or any(map(str.isspace, token.content))
    return (
        may_be_split
        or token.lstrip
        or token.rstrip
        or token.single_word
        or bool((_classify_chars(codepoints) == _LETTER).all())
    )
