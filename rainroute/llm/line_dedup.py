"""Exact and near-duplicate line removal across a corpus.

1. Normalise each line and compute its 128-bit SimHash. Deduplicate identical lines by hash, without shuffling text.
2. Join distinct lines of similar length on masked SimHash blocks to find all pairs within the Hamming threshold.
3. Fetch the text of the candidate lines and verify the pairs by edit distance.
4. Compute the connected components of the verified links and keep only the first occurrence in each.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rainroute.functions.columns import column
from rainroute.llm.batches import map_slices, text_strings
from rainroute.llm.hashing import positions_in_runs
from rainroute.llm.line_likeness import LineSimilarity, normalise_lines
from rainroute.llm.line_links import find_candidate_clusters, find_verified_links
from rainroute.llm.tables import (
    Store,
    dedupe_and_join,
    document_key,
    materialise,
    bloom_left_join,
    workspace,
)
from rainroute.operators.graph import connected_components
from rainroute.operators.relational import (
    with_columns_evaluated_once,
    null_safe_join,
    unique_column_name,
)

_LINE_KEY_COLUMNS = ["digest", "high", "low"]


def dedupe_lines(
    documents: DataFrame,
    likeness: LineSimilarity = LineSimilarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_lines: int = 2000,
    task_lines: int = 1_000_000,
) -> DataFrame:
    """Keep one occurrence per connected component of exact or near-duplicate lines, and add a ``lines_removed`` count.

    Lines are split on line feeds. The first occurrence in the document with the smallest id is kept; null ids sort
    last, and a hash of the text breaks ties. Retained lines are unchanged. Lines without a letter or digit are always
    kept, so null and empty texts pass through. A text with all its lines removed becomes empty.

    All rows and other columns are preserved. Rows with the same id and text count as one document and get the same
    result. Empty input gives empty output. A task holds the text of about ``2 * tile_lines`` lines at a time, or the
    hashes of ``task_lines`` lines; neither setting affects the result.
    """
    doc_key = document_key(id_column, text_column)
    texts = documents.select(
        doc_key.alias("document"), column(text_column).alias("text")
    )
    with workspace(documents.sparkSession, "lines") as store:
        occurrences = store(_extract_line_occurrences(texts, likeness))
        location = F.struct("document", "line")
        by_line_key = occurrences.groupBy(*_LINE_KEY_COLUMNS, "length")
        line_stats = by_line_key.agg(
            F.min(location).alias("first"), (F.count("*") > 1).alias("repeats")
        )
        distinct_lines = store(
            line_stats.withColumn("node", F.monotonically_increasing_id())
        )
        clusters = store(find_candidate_clusters(distinct_lines, likeness, task_lines))
        candidate_keys = clusters.selectExpr("node AS key").distinct()
        candidates = store(
            dedupe_and_join(
                distinct_lines.withColumn("key", F.col("node")), candidate_keys
            ).drop("key")
        )
        line_texts = store(_fetch_normalised_texts(texts, candidates, store))
        components = connected_components(
            store(
                find_verified_links(clusters, line_texts, likeness, tile_lines, store)
            )
        )
        canonical = _select_canonical_occurrences(
            distinct_lines, store(candidates.join(components, "node"))
        )
        duplicates = occurrences.join(canonical, _LINE_KEY_COLUMNS).filter(
            ~location.eqNullSafe(F.col("first"))
        )
        by_document = duplicates.groupBy(F.col("document").alias("key")).agg(
            F.collect_set("line").alias("value")
        )
        removals = materialise(by_document, "repeated-lines")
    removed_col, lines_col, deduped_col = (
        unique_column_name(documents, stem) for stem in ("removed", "lines", "rest")
    )
    with_removals = bloom_left_join(documents, doc_key, removals, removed_col)
    with_lines = with_columns_evaluated_once(
        with_removals,
        **{
            lines_col: F.when(
                F.col(removed_col).isNotNull(), F.split(column(text_column), "\n")
            )
        },
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines_col) - 1), removed_col
    )
    deduped = with_columns_evaluated_once(
        with_lines,
        **{
            deduped_col: F.array_join(
                F.transform(retained_indices, lambda i: F.col(lines_col)[i]), "\n"
            )
        },
    )
    output_columns = {
        text_column: F.coalesce(deduped_col, column(text_column)),
        "lines_removed": F.coalesce(F.array_size(removed_col), F.lit(0)),
    }
    return deduped.withColumns(output_columns).drop(removed_col, lines_col, deduped_col)


def _extract_line_occurrences(texts: DataFrame, likeness: LineSimilarity) -> DataFrame:
    """Return ``document``, ``line`` number, normalised ``length`` and hashes for each line with a letter or digit."""

    def hash_lines(batch: pa.RecordBatch) -> pa.RecordBatch:
        strings = text_strings(batch)
        line_counts = np.array([text.count("\n") + 1 for text in strings])
        lines = normalise_lines("\n".join(strings))
        digests = np.array(
            [xxh3_64_intdigest(line.encode()) for line in lines], np.uint64
        )
        hashes = (
            values.view(np.int64) for values in (digests, *likeness.simhashes(lines))
        )
        doc_keys = batch["document"].take(
            np.repeat(np.arange(len(line_counts)), line_counts)
        )
        line_numbers = positions_in_runs(line_counts).astype(np.int32)
        lengths = np.fromiter(map(len, lines), np.int32)
        occurrences = pa.record_batch(
            [doc_keys, line_numbers, lengths, *hashes],
            ["document", "line", "length", *_LINE_KEY_COLUMNS],
        )
        return occurrences.filter(np.fromiter(map(bool, lines), bool))

    schema = f"document {texts.dtypes[0][1]}, line int, length int, digest long, high long, low long"
    return map_slices(texts, hash_lines, schema)


def _fetch_normalised_texts(
    texts: DataFrame, candidates: DataFrame, store: Store
) -> DataFrame:
    """Return each candidate line's ``node``, SimHash and normalised ``text``, read from its first occurrence."""

    def normalise(batch: pa.RecordBatch) -> pa.RecordBatch:
        normalised = pa.array(normalise_lines("\n".join(text_strings(batch))))
        return batch.drop_columns("text").append_column("text", normalised)

    requested_lines = F.collect_list(
        F.struct("first.line", "node", "high", "low")
    ).alias("value")
    requests = store(
        candidates.groupBy(F.col("first.document").alias("key")).agg(requested_lines)
    )
    matched_docs = dedupe_and_join(texts.withColumnRenamed("document", "key"), requests)
    lines = with_columns_evaluated_once(
        matched_docs, lines=F.split("text", "\n")
    ).selectExpr(
        "inline(transform(value, form -> struct(form.node, form.high, form.low, lines[form.line] AS text)))"
    )
    return map_slices(lines, normalise, "node long, high long, low long, text string")


def _select_canonical_occurrences(
    distinct_lines: DataFrame, linked_lines: DataFrame
) -> DataFrame:
    """Return the canonical occurrence, as ``first``, for lines that have exact or near duplicates."""
    first_per_component = linked_lines.groupBy("component").agg(
        F.min("first").alias("first")
    )
    near_duplicates = null_safe_join(
        linked_lines.drop("first"), first_per_component, ["component"]
    )
    return near_duplicates.select(*_LINE_KEY_COLUMNS, "first").union(
        distinct_lines.filter("repeats").select(*_LINE_KEY_COLUMNS, "first")
    )
