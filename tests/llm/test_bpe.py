"""Tests comparing BPE encoding and decoding with the tokenizers library's output on unchunked texts."""

import os
import random
import string
from array import array
from functools import cache
from hashlib import sha256
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from rainroute.llm import bpe, queries
from rainroute.llm.tables import workspace
from rainroute.llm.vocabulary import Vocabulary, broadcast_vocabulary
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    random_text,
    read_rows,
    collect_and_check_extra_columns,
)

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
TEXT_FRAGMENTS = [
    *"  \n\t'ΣéÜßµª.,!7\u0301\xa0\x1c\x85😀\u1100\u1161",
    "the",
    "Ing",
    "'ll",
    "<|endoftext|>",
    "<|",
]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def vocabulary_of(name: str) -> Vocabulary:
    return Vocabulary(Path(tokenizer_path(name)).read_text(encoding="utf-8"))


def round_trip(name: str, text: str | None) -> tuple[list[int], str]:
    tokenizer = vocabulary_of(name).tokenizer
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_token_digests_match_reference_tokenizer(spark, sample_folder):
    expected = []
    for row in read_rows(sample_folder):
        ids, decoded = round_trip(TOKENIZER_FILES[0], row["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), decoded)
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(
        map(tuple, queries.token_digests(spark, sample_folder).collect())
    ) == sorted(expected)


@settings(deadline=None, max_examples=1500)
@given(
    st.sampled_from(TOKENIZER_FILES),
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    st.integers(1, 25),
)
def test_merged_encoding_is_independent_of_chunk_boundaries(name, text, chunk_size):
    vocabulary = vocabulary_of(name)
    chunks = [
        text[start : start + chunk_size] for start in range(0, len(text), chunk_size)
    ]
    (ids,) = bpe.merge_chunk_encodings(
        vocabulary, [chunks], dict(zip(chunks, vocabulary.encode(chunks)))
    )
    assert array("i", ids).tolist() == round_trip(name, text)[0]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_random_text_batch_matches_reference_tokenizer(name):
    rng = random.Random(1)
    alphabets = [
        TEXT_FRAGMENTS,
        "aeinrst  ",
        "aa ",
        "".join(map(chr, range(0x180))),
        string.printable,
        "éàüßñÿ .",
    ]
    texts = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(40)))
        for _ in range(20_000)
    ]
    actual = [array("i", ids).tolist() for ids in vocabulary_of(name).encode(texts)]
    assert actual == [round_trip(name, text)[0] for text in texts]


def test_shared_passage_is_encoded_once_regardless_of_offset(spark):
    passage = random_text(1, 1000)
    texts = [
        (1, f"{random_text(2, 33)} {passage}"),
        (2, f"{random_text(3, 71)} {passage} end"),
        (3, random_text(4, 1000)),
    ]
    vocabulary = broadcast_vocabulary(spark, tokenizer_path(TOKENIZER_FILES[0]))
    with workspace(spark, "chunks") as store:
        keyed_df = spark.createDataFrame(texts, "key long, text string")
        chunks_by_key = dict(
            bpe.shared_chunks(keyed_df, vocabulary, 128, store).collect()
        )
    assert chunks_by_key.keys() == {1, 2}
    assert sum(len(chunk.ids) // 4 for chunk in chunks_by_key[1]) > 0.8 * len(
        round_trip(TOKENIZER_FILES[0], passage)[0]
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_rows_match_reference_tokenizer(spark, name):
    encoded_df = bpe.encode_texts(
        make_documents_df(spark, make_edge_case_rows()),
        tokenizer_path(name),
        chunk_size=40,
    )
    rows = collect_and_check_extra_columns(
        bpe.decode_tokens(encoded_df, tokenizer_path(name))
    )
    assert len(rows) == len(make_edge_case_rows())
    assert all(
        (row["token_ids"], row["decoded"]) == round_trip(name, row["text"])
        for row in rows
    )


def test_decoding_skips_null_and_unknown_ids(spark):
    token_ids_df = spark.createDataFrame(
        [(None,), ([],), ([320, None, -1, 10**6, 49407],)], "token_ids array<int>"
    )
    decoded = bpe.decode_tokens(
        token_ids_df.coalesce(1), tokenizer_path(TOKENIZER_FILES[0])
    ).collect()
    assert [row.decoded for row in decoded] == ["", "", "a</w> <|endoftext|>"]


def test_rejects_tokenizer_that_uses_context_across_spaces(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILES[1]))
    tokenizer.normalizer = normalizers.Prepend("_")
    tokenizer.save(path := str(tmp_path / "prefixing.json"))
    with pytest.raises(ValueError, match="beyond the next space"):
        broadcast_vocabulary(spark, path)


def test_empty_input_returns_no_rows(spark):
    assert bpe.encode_texts(
        make_documents_df(spark, []), tokenizer_path(TOKENIZER_FILES[0])
    ).isEmpty()
