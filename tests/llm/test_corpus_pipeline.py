"""Tests for the corpus pipeline, using synthetic documents designed to exercise each stage."""

from collections import Counter

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rainroute.llm.queries import word_tokenizer_file
from rainroute.runtime.scratch import land
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    random_text,
    collect_and_check_extra_columns,
)

BANNER = "Lomi tari vope kasu"


def make_corpus_df(spark, rows):
    conflicting_output_columns = dict.fromkeys(
        ["score", "lang_pred", "lines_removed", "position"], F.lit("mine")
    )
    return make_documents_df(spark, rows).withColumns(
        {"n_chars": F.length("text").cast("long"), **conflicting_output_columns}
    )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    base_rows = [
        (doc_id, f"{BANNER}\n{random_text(doc_id, 200)}", "aa", f"s{doc_id % 4}")
        for doc_id in range(40)
    ]
    words = random_text(77, 600).split()
    injected_rows = [
        (50, base_rows[7][1], "aa", "s0"),
        (51, " ".join(words), "aa", "s1"),
        (
            52,
            "\n".join(
                " ".join(words[start : start + 50]) for start in range(0, 600, 50)
            ),
            "aa",
            "s1",
        ),
        (53, "ξψζ ωφχ ξζψ", None, "s2"),
    ]
    docs_df = input_df = make_corpus_df(
        spark, [*base_rows, *injected_rows, *make_edge_case_rows()]
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = land(stage(spark, docs_df, str(tmp_path)), str(tmp_path / name))
        assert docs_df.dtypes == input_df.dtypes
        outputs[name] = collect_and_check_extra_columns(docs_df)
    id_counts = {
        name: Counter(row["doc_id"] for row in rows) for name, rows in outputs.items()
    }
    assert id_counts["language_id"].keys() == {
        *range(40),
        50,
        51,
        52,
        905,
        906,
        907,
        908,
        None,
    }
    assert id_counts["language_id"] - id_counts["line_dedup"] == {50: 1}
    assert [
        row["doc_id"] for row in outputs["line_dedup"] if BANNER in row["text"]
    ] == [0]
    assert all(
        row["n_chars"] == len(row["text"]) and row["score"] == "mine"
        for row in outputs["line_dedup"]
    )
    assert id_counts["line_dedup"] - id_counts["simhash_near_dedup"] == {52: 1, 908: 1}
    assert (
        id_counts["source_mixing"].keys() <= id_counts["simhash_near_dedup"].keys()
        and max(id_counts["source_mixing"].values()) == 3
    )

    tokenizer = Tokenizer.from_file(word_tokenizer_file())
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).collect()
    expected = [
        tokenizer.encode(row["text"], add_special_tokens=False).ids
        for row in outputs["source_mixing"]
    ]
    assert sorted(row.token_ids for row in encoded) == sorted(expected)


def test_downstream_stages_handle_unfiltered_null_and_blank_text(spark):
    docs_df = make_corpus_df(spark, [(1, None), (1, None), (2, ""), (None, " ")])
    outputs = [
        stage(spark, docs_df, "").collect() for _, stage in corpus_pipeline.STAGES[1:]
    ]
    assert list(map(len, outputs)) == [4, 1, 0, 4]
    assert {row.n_tokens for row in outputs[-1]} == {0}


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_corpus_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
