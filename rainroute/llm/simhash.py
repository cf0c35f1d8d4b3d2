"""Near-duplicate document detection using SimHash over word shingles (Charikar, 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rainroute.functions.columns import column
from rainroute.llm.batches import text_bytes, with_computed_columns
from rainroute.llm.gray_index import link_fingerprints
from rainroute.llm.hashing import majority_bits
from rainroute.llm.tables import (
    Store,
    document_key,
    materialise,
    bloom_left_join,
    workspace,
)
from rainroute.operators.graph import connected_components
from rainroute.operators.relational import null_safe_join, unique_column_name

_SEED = 42


def with_simhash(
    documents: DataFrame, text_column: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Add a long ``fingerprint`` column with the bits set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle counts. A text with
    fewer than ``shingle_words`` words forms a single shingle. Null or blank text gets a fingerprint of 0.
    """
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_computed_columns(
        documents, compute, {"fingerprint": "long"}, text=column(text_column)
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    page_size: int = 4096,
) -> DataFrame:
    """Return each document's id, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Fingerprints are deduplicated before the search and linked if their Hamming distance is at most ``max_bits``.
    Null and empty texts are linked like any others, and duplicate rows are preserved. ``component_id`` is null only
    if every id in the component is null. Other columns are ignored, and empty input produces empty output.
    """
    rows = documents.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    with workspace(documents.sparkSession, "simhash") as store:
        grouped = _with_group_representative(
            rows, shingle_words, max_bits, page_size, store
        )
        result = grouped.select(
            F.col("id").alias(id_column),
            "fingerprint",
            F.col("first").alias("component_id"),
        )
        return materialise(result, "near-duplicates")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    page_size: int = 4096,
) -> DataFrame:
    """Keep the full row with the minimum id per ``find_near_duplicate_groups`` group, breaking ties arbitrarily."""
    doc_key = document_key(id_column, text_column)
    rows = documents.select(doc_key.alias("id"), column(text_column).alias("text"))
    with workspace(documents.sparkSession, "simhash") as store:
        grouped = _with_group_representative(
            rows, shingle_words, max_bits, page_size, store
        )
        keep_flags = grouped.groupBy(
            F.col("id").alias("key"), F.expr("id <=> first").alias("value")
        ).count()
        duplicate_keys = materialise(
            keep_flags.filter("NOT value OR count > 1").drop("count"), "near-duplicates"
        )
    keep_column, key_column = (
        unique_column_name(documents, base_name) for base_name in ("stays", "key")
    )
    flagged = bloom_left_join(documents, doc_key, duplicate_keys, keep_column)
    deduplicated = (
        flagged.filter(F.col(keep_column))
        .withColumn(key_column, doc_key)
        .dropDuplicates([key_column])
        .drop(key_column)
    )
    return (
        flagged.filter(F.col(keep_column).isNull())
        .unionByName(deduplicated)
        .drop(keep_column)
    )


def _with_group_representative(
    rows: DataFrame, shingle_words: int, max_bits: int, page_size: int, store: Store
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_bits < 64:
        raise ValueError(
            "Shingles need at least one word, and max_bits must be from 0 to 63"
        )
    hashed = store(with_simhash(rows, "text", shingle_words).drop("text"))
    min_ids = hashed.groupBy("fingerprint").agg(F.min("id").alias("first"))
    nodes = store(min_ids.withColumn("node", F.monotonically_increasing_id()))
    edges = store(link_fingerprints(nodes, max_bits, store, page_size))
    linked_nodes = store(nodes.join(connected_components(edges), "node"))
    representatives = linked_nodes.groupBy("component").agg(
        F.min("first").alias("head")
    )
    component_labels = null_safe_join(
        linked_nodes, representatives, ["component"]
    ).select("fingerprint", "head")
    labels = nodes.join(component_labels, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(head, first) AS first"
    )
    return null_safe_join(hashed, labels, ["fingerprint"])


def _compute_fingerprints(
    rows: pa.RecordBatch, shingle_words: int
) -> dict[str, pa.Array]:
    hashes = []
    for text in text_bytes(rows):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes.append(
            np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        )
    bits = majority_bits(
        np.concatenate(hashes), np.array([len(doc_hashes) for doc_hashes in hashes])
    )
    return {"fingerprint": pa.array(bits.view(np.int64))}
