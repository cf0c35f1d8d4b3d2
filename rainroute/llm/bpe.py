"""BPE encoding and decoding, using content-defined chunking to avoid re-encoding duplicate text.

Chunk boundaries are chosen by a rolling hash of the last few characters, so a passage shared by several documents
produces the same chunks in each. Chunk digests are counted across the corpus. Each duplicate chunk is encoded once,
by the task that reads one of its documents, and its tokens are joined to the other documents. Unique chunks are
encoded locally, and documents with no duplicate chunks are not shuffled.

A boundary may fall inside a word, so the tokens at a chunk's edges may be wrong. The text is re-encoded inwards from
each boundary until it exactly matches the chunk's own tokens at a word start. Beyond that point the tokens are
independent of the boundary, so the result is identical to encoding the whole text.
"""

from collections.abc import Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rainroute.functions.columns import column, row_hash
from rainroute.llm.batches import (
    list_array,
    map_slices,
    text_strings,
    with_computed_columns,
)
from rainroute.llm.hashing import code_points, polynomial_hashes
from rainroute.llm.tables import (
    Store,
    dedupe_and_join,
    materialise,
    bloom_left_join,
    workspace,
)
from rainroute.llm.vocabulary import (
    WORD_START,
    Vocabulary,
    load_vocabulary,
    broadcast_vocabulary,
)
from rainroute.operators.relational import null_safe_join, unique_column_name

_WINDOW = 16
# Batches of this size contain enough repeated words to make deduplicating before encoding worthwhile.
_BATCH_BYTES = 2**21


def encode_texts(
    df: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_size: int = 512,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids``, matching the ``tokenizers`` library's output for the full text without added special tokens.

    The tokenizer file's truncation and padding settings are ignored. Null and empty texts produce empty arrays. All
    rows are preserved; the id only distributes duplicate texts across tasks and may be null or non-unique.
    ``chunk_size`` is the mean chunk length in characters and does not affect the result. Empty input returns no rows.

    ``round_trip`` also adds ``decoded`` as ``decode_tokens`` would, but without a second Python worker in each task.
    """
    vocabulary = broadcast_vocabulary(df.sparkSession, tokenizer_file)
    join_key = row_hash([id_column, text_column])
    cache_column = unique_column_name(df, "known")
    with workspace(df.sparkSession, "chunks") as store:
        texts_df = df.select(join_key.alias("key"), column(text_column).alias("text"))
        shared_chunks_df = materialise(
            shared_chunks(texts_df, vocabulary, chunk_size, store), "shared-chunks"
        )
    joined_df = bloom_left_join(df, join_key, shared_chunks_df, cache_column)

    def encode(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        local_vocabulary = load_vocabulary(vocabulary.value)
        ids = _encode_documents(batch, local_vocabulary, chunk_size)
        return {
            "token_ids": ids,
            "decoded": local_vocabulary.decode(ids) if round_trip else None,
        }

    output_types = {"token_ids": "array<int>"} | (
        {"decoded": "string"} if round_trip else {}
    )
    encoded_df = with_computed_columns(
        joined_df,
        encode,
        output_types,
        _BATCH_BYTES,
        text=column(text_column),
        known=F.col(cache_column),
    )
    return encoded_df.drop(cache_column)


def decode_tokens(
    df: DataFrame, tokenizer_file: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, matching the ``tokenizers`` library's decoding of the ids, including special tokens.

    Null and empty arrays decode to an empty string. Null and unknown ids are skipped.
    """
    vocabulary = broadcast_vocabulary(df.sparkSession, tokenizer_file)

    def decode(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"decoded": load_vocabulary(vocabulary.value).decode(batch["text"])}

    return with_computed_columns(
        df, decode, {"decoded": "string"}, text=column(ids_column).cast("array<int>")
    )


def content_defined_chunks(text: str, chunk_size: int) -> list[str]:
    """Split text by rolling hash, skipping boundaries too close to the previous candidate (as in repeated letters)."""
    candidates = (
        np.flatnonzero(
            polynomial_hashes(code_points(text), _WINDOW) <= (2**32 - 1) // chunk_size
        )
        + _WINDOW
    )
    boundaries = candidates[np.diff(candidates, prepend=0) >= _WINDOW].tolist()
    return [
        text[start:stop]
        for start, stop in pairwise([0, *boundaries, len(text)])
        if start < stop
    ]


def shared_chunks(
    texts_df: DataFrame, vocabulary: Broadcast, chunk_size: int, store: Store
) -> DataFrame:
    """Encode chunks that repeat in the corpus, collecting their digests and ids into ``value`` per document ``key``."""

    def compute_digests(batch: pa.RecordBatch) -> pa.RecordBatch:
        digests = [
            list(map(_digest, content_defined_chunks(text, chunk_size)))
            for text in text_strings(batch)
        ]
        return pa.record_batch(
            {"key": batch["key"], "digests": pa.array(digests, pa.list_(pa.binary()))}
        )

    def encode_assigned_chunks(batch: pa.RecordBatch) -> pa.RecordBatch:
        chunks = {}
        for text, assigned_digests in zip(
            text_strings(batch), batch["value"].to_pylist()
        ):
            chunks_by_digest = {
                _digest(chunk): chunk
                for chunk in content_defined_chunks(text, chunk_size)
            }
            chunks |= {
                digest: chunks_by_digest[digest]
                for digest in chunks_by_digest.keys() & assigned_digests
            }
        columns = list(chunks), load_vocabulary(vocabulary.value).encode(
            list(chunks.values())
        )
        return pa.record_batch(
            [pa.array(values, pa.binary()) for values in columns], ["digest", "ids"]
        )

    digests_df = store(
        map_slices(texts_df, compute_digests, "key long, digests array<binary>")
    )
    occurrences_df = digests_df.select("key", F.explode("digests").alias("digest"))
    duplicates_df = (
        occurrences_df.groupBy("digest")
        .agg(F.min("key").alias("key"), F.count("*").alias("uses"))
        .filter("uses > 1")
    )
    assignments_df = store(
        duplicates_df.groupBy("key").agg(F.collect_list("digest").alias("value"))
    )
    assigned_texts_df = dedupe_and_join(texts_df, assignments_df)
    tokens_df = store(
        map_slices(
            assigned_texts_df,
            encode_assigned_chunks,
            "digest binary, ids binary",
            _BATCH_BYTES,
        )
    )
    document_chunks_df = digests_df.distinct().select(
        "key", F.explode(F.array_distinct("digests")).alias("digest")
    )
    joined_df = null_safe_join(document_chunks_df, tokens_df, ["digest"])
    return joined_df.groupBy("key").agg(
        F.collect_list(F.struct("digest", "ids")).alias("value")
    )


def merge_chunk_encodings(
    vocabulary: Vocabulary,
    documents: Sequence[Sequence[str]],
    encodings: dict[str, bytes],
) -> list[bytes]:
    """Merge per-chunk encodings into token ids for each document, re-encoding the text around chunk boundaries.

    A chunk with no stable core, such as one in the middle of a very long word, is re-encoded with its neighbours.
    """
    cores = _find_stable_cores(vocabulary, encodings)
    document_segments = []
    for chunks in documents:
        document_segments.append(segments := [])
        pending_text = []
        for chunk in chunks:
            prefix, core_ids, suffix = cores.get(chunk, (chunk, None, None))
            pending_text.append(prefix)
            if core_ids is not None:
                segments.append(("".join(pending_text), core_ids))
                pending_text = [suffix]
        segments.append(("".join(pending_text), b""))
    boundary_ids = iter(
        vocabulary.encode(
            [text for segments in document_segments for text, _ in segments]
        )
    )
    return [
        b"".join(next(boundary_ids) + core_ids for _, core_ids in segments)
        for segments in document_segments
    ]


def _find_stable_cores(
    vocabulary: Vocabulary, encodings: dict[str, bytes]
) -> dict[str, tuple[str, bytes, str]]:
    """Split chunks into (prefix, core ids, suffix), using the shortest affixes that re-encode to the same ids."""
    cores, pending = {}, {chunk: (0, len(chunk)) for chunk in encodings}
    while pending := {
        chunk: span
        for chunk, bounds in pending.items()
        if (span := _outermost_word_starts(chunk, *bounds))
    }:
        affixes = (
            (chunk[:start], chunk[stop:]) for chunk, (start, stop) in pending.items()
        )
        affix_ids = vocabulary.encode(list(chain.from_iterable(affixes)))
        for chunk, prefix_ids, suffix_ids in zip(
            list(pending), affix_ids[::2], affix_ids[1::2]
        ):
            if (ids := encodings[chunk]).startswith(prefix_ids) and ids.endswith(
                suffix_ids
            ):
                start, stop = pending.pop(chunk)
                cores[chunk] = (
                    chunk[:start],
                    ids[len(prefix_ids) : len(ids) - len(suffix_ids)],
                    chunk[stop:],
                )
    return cores


def _outermost_word_starts(
    chunk: str, after: int, before: int
) -> tuple[int, int] | None:
    if not (first_match := WORD_START.search(chunk, after + 1, before)):
        return None
    last_start = chunk.rfind(" ", 0, before)
    while not WORD_START.match(chunk, last_start):
        last_start = chunk.rfind(" ", 0, last_start)
    return first_match.start(), last_start


def _encode_documents(
    batch: pa.RecordBatch, vocabulary: Vocabulary, chunk_size: int
) -> pa.ListArray:
    documents = [
        content_defined_chunks(text, chunk_size) for text in text_strings(batch)
    ]
    cache = dict(
        zip(*(values.to_pylist() for values in batch["known"].flatten().flatten()))
    )
    encodings = {
        chunk: cache.get(_digest(chunk)) if cache else None
        for chunk in chain.from_iterable(documents)
    }
    uncached = [chunk for chunk, ids in encodings.items() if ids is None]
    id_buffers = merge_chunk_encodings(
        vocabulary,
        documents,
        encodings | dict(zip(uncached, vocabulary.encode(uncached))),
    )
    ids = np.frombuffer(b"".join(id_buffers), np.int32)
    return list_array(ids, [len(buffer) // ids.itemsize for buffer in id_buffers])


def _digest(chunk: str) -> bytes:
    return xxh3_128_digest(chunk.encode())
