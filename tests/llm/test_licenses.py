"""Test license scanning against brute-force matching of every template at every position."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pytest

from rainroute.llm import queries
from rainroute.llm.edit_distance import running_distances
from rainroute.llm.licenses import NOTICES, PHRASES, Template, scan_licenses
from tests.llm.corpus import (
    make_documents_df,
    levenshtein,
    make_edge_case_rows,
    random_text,
    read_rows,
    collect_and_check_extra_columns,
)


def reference_tokenize(text: str | None) -> list[str]:
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def find_phrase_positions(text: str | None) -> list[tuple[int, str]]:
    tokens = reference_tokenize(text)
    phrases = {phrase.label: reference_tokenize(phrase.text) for phrase in PHRASES}
    return [
        (start, label)
        for start in range(len(tokens))
        for label, phrase in phrases.items()
        if tokens[start : start + len(phrase)] == phrase
    ]


def test_license_findings_counts_every_phrase(spark, sample_folder):
    findings = {
        row.doc_id: row
        for row in queries.license_findings(spark, sample_folder).collect()
    }
    for document in read_rows(sample_folder):
        row, matches = findings[document["doc_id"]], find_phrase_positions(
            document["text"]
        )
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        expected = (
            len(reference_tokenize(document["text"])),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == expected
        assert row.base_labels == ",".join(labels) and set(labels) <= set(
            row.labels.split(",")
        )
    assert {"mit", "apache"} <= {row.labels for row in findings.values()}


def test_edited_notices_match_iff_within_max_edits(spark):
    rng, rows = random.Random(5), []
    for doc_id in range(200):
        # Corrupt a notice with random token edits.
        tokens = reference_tokenize(rng.choice(NOTICES).text)
        for _ in range(rng.randint(0, 6)):
            position = rng.randrange(len(tokens) + 1)
            tokens[position : position + rng.randint(0, 1)] = ["typo"] * rng.randint(
                0, 1
            )
        prefix, suffix = (
            random_text(seed, rng.randint(0, 4)) for seed in (doc_id, -doc_id)
        )
        rows.append((doc_id, " ".join([prefix, *tokens, suffix])))
    num_fuzzy_matches = 0
    for row in scan_licenses(make_documents_df(spark, rows), NOTICES).collect():
        tokens, patterns = reference_tokenize(row.text), [
            reference_tokenize(notice.text) for notice in NOTICES
        ]
        distances = [
            min(running_distances(pattern, tokens, any_start=True), default=99)
            for pattern in patterns
        ]
        expected_templates = {
            index
            for index, notice in enumerate(NOTICES)
            if distances[index] <= notice.max_edits
        }
        assert {match.template for match in row.matches} == expected_templates
        for match in row.matches:
            pattern = patterns[match.template]
            assert match.similarity == 1 - levenshtein(
                pattern, tokens[match.start : match.stop]
            ) / len(pattern)
            num_fuzzy_matches += match.similarity < 1
    assert num_fuzzy_matches > 30


def test_reports_repeated_and_overlapping_matches(spark):
    templates = [
        Template("echo", "no no", 1.0),
        Template("one", "yes", 1.0),
        NOTICES[-1],
    ]
    row = scan_licenses(
        make_documents_df(
            spark, [(1, "No no NO, yes. " + f"{NOTICES[-1].text}. " * 3)]
        ),
        templates,
    ).first()
    expected = [
        ("echo", 0),
        ("echo", 1),
        ("one", 3),
        ("unlicense", 4),
        ("unlicense", 15),
        ("unlicense", 26),
    ]
    assert [(match.label, match.start) for match in row.matches] == expected


def test_scans_full_text_of_edge_case_rows(spark):
    extra_rows = [
        (1, random_text(1, 30_000) + " ALL\nrights-reserved"),
        (1, "cc"),
        (None, "by cc by"),
        (None, "by cc by"),
    ]
    rows = collect_and_check_extra_columns(
        scan_licenses(
            make_documents_df(spark, [*extra_rows, *make_edge_case_rows()]), PHRASES
        )
    )
    assert len(rows) == len(extra_rows) + len(make_edge_case_rows())
    for row in rows:
        assert row["n_words"] == len(reference_tokenize(row["text"]))
        assert [
            (match["start"], match["label"]) for match in row["matches"]
        ] == find_phrase_positions(row["text"])


def test_rejects_template_that_candidate_voting_could_miss():
    with pytest.raises(ValueError, match="no vote"):
        Template("loose", "five words are too few", 0.8)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
