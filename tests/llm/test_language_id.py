"""Test language identification on held-out documents and Bloom filters against exact sets."""

from dataclasses import replace

import numpy as np
import pytest

from rainroute.llm import queries
from rainroute.llm.language_id import fit_language_filters, identify_languages
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    random_text,
    read_rows,
    collect_and_check_extra_columns,
)

# Use ten synthetic languages so that the bitmasks need more than one byte.
SYLLABLES = {
    f"l{letter}": " ".join(letter + vowel for vowel in "aeiou")
    for letter in "bcdfgжλשkm"
}


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (0, random_text(1, 300, syllables), language)
        for language, syllables in SYLLABLES.items()
    ]
    return fit_language_filters(make_documents_df(spark, rows), min_ratio=0)


def exact_ngram_match_rates(text: str, languages: tuple[str, ...]) -> list[float]:
    def extract_ngrams(words: str) -> list[str]:
        return [
            f" {words} "[start : start + size]
            for size in (2, 4)
            for start in range(len(words) + 3 - size)
        ]

    vocabularies = [
        set(extract_ngrams(random_text(1, 300, SYLLABLES[language])))
        for language in languages
    ]
    return [
        np.mean([ngram in vocabulary for ngram in extract_ngrams(text)])
        for vocabulary in vocabularies
    ]


def test_identifies_language_of_held_out_documents(spark, sample_folder):
    documents = {row["doc_id"]: row for row in read_rows(sample_folder)}
    predictions = queries.predicted_languages(spark, sample_folder).collect()
    assert len(predictions) == len(documents)
    for row in predictions:
        assert 0 <= row.score <= 1
        assert (row.lang_pred == "und") != any(
            map(str.isalpha, documents[row.doc_id]["text"] or "")
        )
    held_out = [row for row in predictions if row.held_out and row.lang_pred != "und"]
    assert (
        np.mean([row.lang_pred == documents[row.doc_id]["lang"] for row in held_out])
        > 0.98
    )


def test_bloom_filters_match_exact_sets(filters):
    text = (
        f"{random_text(2, 50, SYLLABLES['lb'])} {random_text(3, 100, SYLLABLES['lλ'])}"
    )
    assert filters.shares([text.upper()])[0] == pytest.approx(
        exact_ngram_match_rates(text, filters.languages), abs=1e-6
    )


def test_match_rates_are_corrected_for_false_positives(filters):
    noise = np.random.default_rng(0).random(filters.masks.shape) < 0.8
    noisy_filters = replace(filters, masks=filters.masks | noise.astype(np.uint8))
    text = " ".join(random_text(4, 200, syllables) for syllables in SYLLABLES.values())
    assert noisy_filters.false_positive_rates[0] > 0.5
    assert noisy_filters.shares([text])[0] == pytest.approx(
        exact_ngram_match_rates(text, filters.languages), abs=0.1
    )


def test_handles_edge_case_rows(spark):
    documents_df = make_documents_df(spark, make_edge_case_rows())
    rows = collect_and_check_extra_columns(
        identify_languages(documents_df, fit_language_filters(documents_df))
    )
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        has_letters = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"], row["score"] > 0.9) == (
            ("aa", True) if has_letters else ("und", False)
        )


def test_ties_prefer_language_with_more_training_text(spark):
    fitted_filters = fit_language_filters(
        make_documents_df(
            spark, [(1, "same", "aa"), (2, "same", "bb"), (3, "same", "bb")]
        )
    )
    predictions_df = identify_languages(
        make_documents_df(spark, [(1, "same"), (2, "q")]), fitted_filters
    )
    assert sorted(predictions_df.select("doc_id", "lang_pred", "score").collect()) == [
        (1, "bb", 1.0),
        (2, "bb", 0.0),
    ]


def test_predicts_undetermined_without_training_data(spark):
    fitted_filters = fit_language_filters(make_documents_df(spark, []))
    assert identify_languages(make_documents_df(spark, []), fitted_filters).isEmpty()
    assert (
        identify_languages(make_documents_df(spark, [(1, "word")]), fitted_filters)
        .first()
        .lang_pred
        == "und"
    )
