"""License notice detection using diagonal voting.

Rolling hashes of word n-grams are joined to an index of their offsets in the templates. Each hit votes for a diagonal,
the text offset minus the template offset. An exact match puts all its votes on one diagonal; each inserted or deleted
word shifts the remaining votes to an adjacent one. Nearby diagonals are therefore merged into bands, and bands with
enough votes are verified by word-level edit distance. The vote threshold is a lower bound for any match within the
allowed edit distance, so there are no false negatives.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rainroute.functions.columns import column, alias_expressions, row_hash
from rainroute.llm.batches import (
    list_array,
    map_slices,
    text_bytes,
    with_computed_columns,
)
from rainroute.llm.edit_distance import allowed_edits, running_distances
from rainroute.llm.hashing import rolling_hashes
from rainroute.llm.tables import literal_table, materialise, bloom_left_join
from rainroute.operators.relational import unique_column_name

NGRAM_WORDS = 3

# Words are runs of ASCII alphanumerics and non-ASCII bytes. Only A to Z are lowercased.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_MATCH_TYPE = pa.struct(
    {
        "template": pa.int32(),
        "label": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "similarity": pa.float64(),
    }
)
_OUTPUTS = {
    "n_words": "long",
    "matches": "array<struct<template int, label string, start long, stop long, similarity double>>",
}


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_TRANSLATION_TABLE).split()


@dataclass(frozen=True)
class Template:
    """Reference text that identifies a license. A match requires ``1 - word_edits / len(words) >= min_similarity``."""

    label: str
    text: str
    min_similarity: float = 0.8

    def __post_init__(self):
        if not self.words or self.min_votes < 1:
            raise ValueError(
                f"A template of {self.label} is empty, or allows so many edits that no vote need be left"
            )

    @cached_property
    def words(self) -> list[bytes]:
        return split_words(self.text.encode())

    @property
    def gram_words(self) -> int:
        return min(NGRAM_WORDS, len(self.words))

    @property
    def max_edits(self) -> int:
        return allowed_edits(len(self.words), self.min_similarity)

    @property
    def min_votes(self) -> int:
        """Lower bound on the n-gram hits of any match, since each edit invalidates at most ``gram_words`` n-grams."""
        return len(self.words) - self.gram_words + 1 - self.gram_words * self.max_edits


# Phrases that require an exact word-for-word match.
PHRASES = (
    Template("cc-by", "CC BY", 1.0),
    Template("gpl", "General Public License", 1.0),
    Template("reserved", "All rights reserved", 1.0),
)

# Sentences from the notices and texts of common public licenses.
NOTICES = (
    Template("apache", "Licensed under the Apache License, Version 2.0"),
    Template(
        "apache",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    Template("cc-by", "This work is licensed under a Creative Commons Attribution"),
    Template("cc-nc", "CC BY-NC", 1.0),
    Template("cc-nc", "Creative Commons Attribution-NonCommercial", 1.0),
    Template(
        "cc0", "has waived all copyright and related or neighboring rights to this work"
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template("mit", "under the MIT License", 1.0),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = PHRASES + NOTICES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan each full text and add ``n_words`` and the verified ``matches``, sorted by start offset.

    Each match has the ``template`` index, its ``label``, the zero-based word span ``[start, stop)`` and the
    ``similarity``. Every exact occurrence is reported. Among fuzzy matches that end on consecutive words, only the best
    is kept.

    Null and empty texts have no words and no matches. Every row is returned; the id is only used to distribute
    duplicate texts across tasks, and may be null or non-unique. Empty input gives empty output. The templates are
    broadcast.
    """
    key = row_hash([id_column, text_column])
    bands_col = unique_column_name(documents, "bands")
    ranges = _find_candidate_ranges(
        documents.select(key.alias("key"), column(text_column).alias("text")), templates
    )
    candidates = bloom_left_join(
        documents, key, materialise(ranges, "license-bands"), bands_col
    )
    verify = partial(_verify_candidates, templates=tuple(templates))
    return with_computed_columns(
        candidates, verify, _OUTPUTS, text=column(text_column), bands=F.col(bands_col)
    ).drop(bands_col)


def _find_candidate_ranges(
    texts: DataFrame, templates: Sequence[Template]
) -> DataFrame:
    """Return the word ranges that may match a template, collected into ``value`` for each ``key``."""
    records = (
        {
            "template": i,
            "drift": template.max_edits,
            "needed": template.min_votes,
            "offset": offset,
            "gram": ngram,
        }
        for i, template in enumerate(templates)
        for offset, ngram in enumerate(
            _hash_ngrams(_hash_words(template.words), template.gram_words).tolist()
        )
    )
    index = literal_table(
        texts.sparkSession,
        records,
        "template int, drift int, needed int, offset int, gram long",
    )
    sizes = sorted({template.gram_words for template in templates}) or [NGRAM_WORDS]
    hashed = map_slices(
        texts, partial(_hash_texts, sizes=sizes), "key long, grams array<long>"
    )
    hits = hashed.select(
        "key", F.posexplode_outer("grams").alias("place", "gram")
    ).join(F.broadcast(index), "gram")
    votes = hits.groupBy(
        "key", "template", "drift", "needed", F.expr("place - offset AS diagonal")
    ).count()
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col("drift")
    bands = (
        votes.withColumn("apart", is_new_band)
        .withColumn("band", F.count_if("apart").over(window))
        .groupBy("key", "template", "needed", "band")
        .agg(
            *alias_expressions(
                {
                    "votes": "sum(count)",
                    "low": "min(diagonal - drift)",
                    "high": "max(diagonal + drift)",
                }
            )
        )
        .filter("votes >= needed")
    )
    return bands.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("low", "high", "template"))).alias("value")
    )


def _hash_texts(rows: pa.RecordBatch, sizes: Sequence[int]) -> pa.RecordBatch:
    """Return one row per text and n-gram size, with the hash of the word n-gram starting at each offset."""
    texts = [_hash_words(split_words(text)) for text in text_bytes(rows)]
    word_hashes = np.concatenate(texts)
    offsets = np.cumsum([0, *map(len, texts)]).tolist()
    ngram_lists = []
    for size in sizes:
        ngrams = _hash_ngrams(word_hashes, size)
        ngram_lists += [
            ngrams[start : start + max(len(text) - size + 1, 0)]
            for start, text in zip(offsets, texts)
        ]
    keys = pa.concat_arrays([rows["key"]] * len(sizes))
    return pa.record_batch(
        {
            "key": keys,
            "grams": list_array(np.concatenate(ngram_lists), map(len, ngram_lists)),
        }
    )


def _verify_candidates(
    rows: pa.RecordBatch, templates: Sequence[Template]
) -> dict[str, pa.Array]:
    word_counts, matches = [], []
    for text, bands in zip(text_bytes(rows), rows["bands"].to_pylist()):
        words, ranges_by_template = split_words(text), defaultdict(list)
        for band in bands or ():
            ranges = ranges_by_template[band["template"]]
            start = (
                ranges.pop()[0]
                if ranges and ranges[-1][1] >= band["low"]
                else max(band["low"], 0)
            )
            ranges.append(
                (start, band["high"] + len(templates[band["template"]].words))
            )
        text_matches = [
            (
                template_idx,
                templates[template_idx].label,
                start + match_start,
                start + match_stop,
                similarity,
            )
            for template_idx, ranges in ranges_by_template.items()
            for start, stop in ranges
            for match_start, match_stop, similarity in _find_match_spans(
                templates[template_idx], words[start:stop]
            )
        ]
        word_counts.append(len(words))
        matches.append(sorted(text_matches, key=lambda match: (match[2], match[0])))
    return {
        "n_words": pa.array(word_counts, pa.int64()),
        "matches": pa.array(matches, pa.list_(_MATCH_TYPE)),
    }


def _find_match_spans(
    template: Template, words: Sequence[bytes]
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(start, stop, similarity)`` by finding each match's end, then scanning backwards for its start."""
    length = len(template.words)
    max_edits = template.max_edits
    ends = enumerate(running_distances(template.words, words, any_start=True), 1)
    for is_match, run in groupby(ends, key=lambda end: end[1] <= max_edits):
        if not is_match:
            continue
        run = list(run)
        for stop, edits in [end for end in run if end[1] == 0] or [
            min(run, key=lambda end: (end[1], -end[0]))
        ]:
            distances = running_distances(
                template.words[::-1], words[max(stop - length - edits, 0) : stop][::-1]
            )
            span_length = next(
                size for size, distance in enumerate(distances, 1) if distance == edits
            )
            yield stop - span_length, stop, 1 - edits / length


def _hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _hash_ngrams(word_hashes: np.ndarray, size: int) -> np.ndarray:
    return rolling_hashes(word_hashes, size).view(np.int64)
