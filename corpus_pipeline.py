"""From raw documents to token ids for training: language filter, line dedup, near dedup, mixing and encoding.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except the
last preserve the input columns, including any extra ones.

Edge cases follow the underlying operators. The first stage drops null and empty texts; if passed to a later stage, they
are kept (line dedup), reduced to one row (near dedup), never sampled (mixing) or encoded as no tokens. Duplicate rows
remain until near dedup. Ties are broken by the smallest id, nulls last. A null source is treated as its own source.
Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainroute.functions.columns import column
from rainroute.llm import bpe, language_id, line_dedup, mixing, simhash
from rainroute.llm.queries import SOURCE_WEIGHTS, read_table, word_tokenizer_file
from rainroute.llm.tables import materialise, workspace
from rainroute.runtime.session import open_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages learned from the labelled documents.

    Missing labels are filled with the predicted language. If no documents are labelled, the result is empty.
    """
    scored_df = language_id.identify_languages(
        _prefix_extra_columns(docs), language_id.fit_language_filters(docs)
    )
    filtered_df = scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return _restore_columns(
        docs, filtered_df.withColumn("lang", F.coalesce("lang", "lang_pred"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first occurrence, and drop documents that become blank."""
    deduped_df = line_dedup.dedupe_lines(_prefix_extra_columns(docs))
    is_modified = F.col("lines_removed") > 0
    filtered_df = deduped_df.filter(~is_modified | F.col("text").rlike(r"\S"))
    return _restore_columns(
        docs,
        filtered_df.withColumn(
            "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of similar SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, using the corpus word count as the budget.

    Each document appears at most three times.
    """
    weighting = mixing.cyclic_weights(SOURCE_WEIGHTS)
    return _restore_columns(
        docs,
        mixing.mix_documents(
            _prefix_extra_columns(docs), weighting, mixing.word_count(F.col("text"))
        ),
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids and include a SHA-256 digest of the decoded text."""
    texts_df = docs.select("doc_id", "lang", "source", "text")
    return bpe.encode_texts(
        texts_df, word_tokenizer_file(), round_trip=True
    ).selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (final_stage_name, final_stage) = STAGES
    with workspace(spark, "corpus") as store:
        for _, stage in intermediate_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialise(final_stage(spark, docs, sf_dir), final_stage_name)


def _prefix_extra_columns(docs: DataFrame) -> DataFrame:
    """Prefix extra columns to avoid name collisions with the columns that the operators add."""
    return docs.select(
        *(column(name).alias(_prefixed_name(name)) for name in docs.columns)
    )


def _restore_columns(docs: DataFrame, prefixed_df: DataFrame) -> DataFrame:
    """Select the columns of ``docs`` from ``prefixed_df``, restoring their original names."""
    return prefixed_df.select(
        *(column(_prefixed_name(name)).alias(name) for name in docs.columns)
    )


def _prefixed_name(name: str) -> str:
    return name if name in DOCUMENT_COLUMNS else f"kept_{name}"


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder of documents.parquet")
    parser.add_argument("--output", required=True, help="new folder for the token ids")
    options = parser.parse_args()
    run(open_session("corpus"), options.data).write.parquet(options.output)
