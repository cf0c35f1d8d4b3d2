"""Queries that run the corpus operators on the full ``documents`` and ``embeddings`` tables in a folder."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainroute.llm import (
    bpe,
    knn_join,
    language_id,
    licenses,
    line_dedup,
    mixing,
    sharding,
    simhash,
)

SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer_file(tokenizer_folder: str | None = None) -> str:
    """Return the path of the BPE vocabulary with end-of-word markers. The folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """For each vector whose id is a multiple of 50, find the top five other vectors by quantised inner product."""
    vectors = read_table(spark, folder, "embeddings").withColumn(
        "embedding", knn_join.quantise(F.col("embedding"))
    )
    return knn_join.top_k_join(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines in the corpus removed."""
    return line_dedup.dedupe_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, using filters fitted with one of four folds held out."""
    documents = read_table(spark, folder, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    filters = language_id.fit_language_filters(documents.filter(fold != 2))
    predictions = language_id.identify_languages(documents, filters)
    return predictions.select(
        "doc_id", fold.eqNullSafe(2).alias("held_out"), "lang_pred", "score"
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards balanced by row count. Identical texts hash to the same ring position."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.xxhash64("text").alias("content"),
    )
    return sharding.assign_shards(documents, shards=16, key=["content"]).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=3, max_bits=2
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count, with SHA-256 digests of the token ids and the decoded text."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode_texts(documents, word_tokenizer_file(), round_trip=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document's exact license phrase matches, all its license labels and its top similarity score."""
    scanned = licenses.scan_licenses(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    phrases = F.filter(
        "matches", lambda match: match["template"] < len(licenses.PHRASES)
    )
    return scanned.withColumn("phrases", phrases).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.start) AS first_word",
        "array_max(phrases.start) AS last_word",
        "array_join(array_sort(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.similarity), 0D) AS score",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count sampled per document for a corpus-sized mix with round-robin source weights 1, 2 and 3."""
    documents = read_table(spark, folder, "documents")
    plan = mixing.plan_mix(
        documents,
        mixing.cyclic_weights(SOURCE_WEIGHTS),
        mixing.word_count(F.col("text")),
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "get(positions, 0) AS first_position",
    )
