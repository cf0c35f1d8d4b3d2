"""Test syncmer anchor selection against its definition, and positional fingerprint matching."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rainroute.llm.hashing import code_points, rolling_hashes
from rainroute.llm.syncmers import Syncmers, compare_texts, with_anchors
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    random_text,
    collect_and_check_extra_columns,
)

texts = st.text("abé😀", max_size=60)


@settings(deadline=None)
@given(texts, st.integers(1, 4), st.integers(1, 9))
def test_anchors_are_kmers_with_minimal_smer_at_either_end(text, s, k_minus_s):
    expected = []
    for position in range(len(text) - s - k_minus_s + 1):
        smer_hashes = rolling_hashes(
            code_points(text[position : position + s + k_minus_s]), s
        )
        if smer_hashes.min() in (smer_hashes[0], smer_hashes[-1]):
            expected.append(position)
    assert Syncmers(s + k_minus_s, s).fingerprint(text).places.tolist() == (
        expected or [0]
    )
    assert expected or len(text) < s + 2 * k_minus_s - 1


@settings(deadline=None)
@given(texts, texts)
def test_similarity_is_dice_coefficient_of_anchors(first, second):
    left, right = map(Syncmers(4, 2).fingerprint, (first, second))
    num_shared = (
        Counter(left.hashes.tolist()) & Counter(right.hashes.tolist())
    ).total()
    assert (
        left.match(right)[0]
        == right.match(left)[0]
        == 2 * num_shared / (len(left.hashes) + len(right.hashes))
    )


def test_locates_shared_passage_in_both_texts(spark):
    passage = random_text(1, 200)
    prefix = random_text(2, 100)
    other_prefix = random_text(3, 30)
    documents_df = make_documents_df(spark, [(1, f"{prefix}#{passage}")]).withColumns(
        {
            "moved": F.lit(f"{other_prefix}!{passage}?{random_text(4, 70)}"),
            "unrelated": F.lit(random_text(5, 300)),
        }
    )
    moved, unrelated = (
        compare_texts(documents_df, ["moved", "unrelated"]).first().comparisons
    )
    assert 0.55 < moved.likeness < 0.75 and moved.shift == len(other_prefix) - len(
        prefix
    )
    assert (
        len(prefix) < moved.start < len(prefix) + 17
        and moved.stop > len(prefix) + len(passage) - 16
    )
    assert (unrelated.likeness, unrelated.shift) == (0, None)


def test_edge_case_fingerprints_are_equal_iff_texts_are_equal(spark):
    anchored_df = with_anchors(
        make_documents_df(spark, make_edge_case_rows())
    ).withColumnRenamed("fingerprint", "own")
    rows = collect_and_check_extra_columns(compare_texts(anchored_df, ["text"]))
    assert len(rows) == len(make_edge_case_rows())
    assert all(row["anchors"] and row["own"] == row["fingerprint"] for row in rows)
    assert all(row["comparisons"][0]["likeness"] == 1 for row in rows)
    pairs = {(row["text"] or "", row["own"]) for row in rows}
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))


def test_empty_input_returns_no_rows(spark):
    assert with_anchors(make_documents_df(spark, [])).isEmpty()
