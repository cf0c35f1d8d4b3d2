"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its frequent n-grams. The filters share hash functions and are interleaved, with one
bit per language in each slot, so a few lookups return a bitmask of all languages that contain an n-gram. A text's hits
are counted per language. Denser filters produce more false positives, so each count is corrected for its filter's false
positive rate before the highest-scoring language is selected.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainroute.functions.columns import column
from rainroute.llm.batches import (
    map_batches,
    slice_batch,
    text_strings,
    with_computed_columns,
)
from rainroute.llm.hashing import SPACE, normalise_code_points, rolling_hashes
from rainroute.llm.tables import literal_table, workspace

UNDETERMINED = "und"
# Each 64-bit hash is split into three slot indices. The filters take 2 MiB per eight languages, so 64 MiB at most.
SLOT_BITS, PROBES, MAX_LANGUAGES = 21, 3, 256

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)
_NGRAMS_PER_SORT = 2**21
_COUNTS_PER_TASK = 2**21


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language, in descending order of training text size.

    Bit b of ``masks[plane, slot]`` belongs to language ``8 * plane + b``.
    """

    languages: tuple[str, ...]
    gram_sizes: tuple[int, ...]
    masks: np.ndarray

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        set_bit_counts = [
            np.count_nonzero(self.masks[i // 8] & (1 << i % 8))
            for i in range(len(self.languages))
        ]
        return (np.array(set_bit_counts) / 2**SLOT_BITS) ** PROBES

    def shares(self, texts: Sequence[str]) -> np.ndarray:
        """Estimate the fraction of each text's n-grams found in each language, corrected for false positives."""
        hits = np.zeros((len(texts), len(self.masks), 8))
        ngram_counts = np.zeros((len(texts), 1))
        for hashes, spans in _hash_ngrams(texts, self.gram_sizes):
            slots = [
                ((hashes >> probe * SLOT_BITS) & (2**SLOT_BITS - 1)).view(np.int64)
                for probe in range(PROBES)
            ]
            for plane, masks in enumerate(self.masks):
                matches = np.bitwise_and.reduce([masks.take(slot) for slot in slots])
                hits[:, plane] += (
                    np.array(
                        [np.bincount(matches[span], minlength=256) for span in spans]
                    )
                    @ _BITS_OF_BYTE
                )
            ngram_counts[:, 0] += [span.stop - span.start for span in spans]
        hit_rates = hits.reshape(len(texts), -1)[:, : len(self.languages)] / np.maximum(
            ngram_counts, 1
        )
        fp_rates = self.false_positive_rates
        return np.clip(
            (hit_rates - fp_rates) / np.maximum(1 - fp_rates, np.finfo(float).eps), 0, 1
        )


def fit_language_filters(
    labelled: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    gram_sizes: Sequence[int] = (2, 4),
    min_rate: float = 1e-6,
    min_ratio: float = 0.1,
) -> LanguageFilters:
    """Build the filters from the n-gram counts of all labelled texts.

    An n-gram is added to a language's filter if its relative frequency there is at least ``min_rate``, and at least
    ``min_ratio`` times that in any other language. The first threshold keeps the filters sparse at any corpus size; the
    second excludes foreign-language quotations and boilerplate.

    Rows without a label or without letters are ignored, and duplicate rows count each time. If no rows remain, the
    result has no languages. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    spark = labelled.sparkSession
    gram_sizes = tuple(gram_sizes)
    df = (
        labelled.select(column(text_column), column(label_column).cast("string"))
        .toDF("text", "lang")
        .dropna()
    )
    partial_counts = map_batches(
        df,
        partial(_count_ngrams, sizes=gram_sizes),
        "lang string, gram long, uses long",
    )
    with workspace(spark, "languages") as store:
        counts = store(
            partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
        )
        totals = counts.groupBy("lang").agg(F.sum("uses").alias("total"))
        top_languages = (
            totals.orderBy(F.desc("total"), "lang").limit(MAX_LANGUAGES + 1).collect()
        )
        if len(top_languages) > MAX_LANGUAGES:
            raise ValueError(
                f"{label_column} holds more than {MAX_LANGUAGES} languages"
            )
        records = ({"place": i, **row.asDict()} for i, row in enumerate(top_languages))
        languages = literal_table(spark, records, "place int, lang string, total long")
        rates = counts.join(F.broadcast(languages), "lang").withColumn(
            "rate", F.col("uses") / F.col("total")
        )
        frequent = rates.filter(F.col("rate") >= min_rate).withColumn(
            "top", F.max("rate").over(Window.partitionBy("gram"))
        )
        slots = F.array(
            *(
                F.pmod(F.shiftright("gram", probe * SLOT_BITS), 2**SLOT_BITS)
                for probe in range(PROBES)
            )
        )
        entries = frequent.filter(F.col("rate") >= F.col("top") * min_ratio).select(
            "place", F.explode(slots).alias("slot")
        )
        # Pack eight slots into each 64-bit word, so the driver collects at most twice the size of the filters.
        words = entries.groupBy(
            F.expr(f"(place DIV 8 * {2**SLOT_BITS} + slot) DIV 8").alias("word")
        )
        packed = words.agg(
            F.expr("bit_or(shiftleft(1L, int(slot % 8 * 8 + place % 8))) AS bits")
        ).toArrow()
    masks = np.zeros((-(-len(top_languages) // 8), 2**SLOT_BITS), np.uint8)
    masks.reshape(-1).view("<i8")[packed["word"].to_numpy()] = packed["bits"].to_numpy()
    return LanguageFilters(tuple(row.lang for row in top_languages), gram_sizes, masks)


def identify_languages(
    documents: DataFrame, filters: LanguageFilters, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score``, the corrected n-gram hit rate over the full text.

    Predictions depend only on the text, so duplicate rows get the same result. Ties go to the language with more
    training text, then to the smaller label. Texts that are null or have no letters are labelled ``und`` with score 0,
    as is every text if ``filters`` has no languages.
    """
    filters_bc = documents.sparkSession.sparkContext.broadcast(filters)

    def predict(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = text_strings(batch)
        languages = filters_bc.value.languages
        labels = [UNDETERMINED] * len(texts)
        scores = np.zeros(len(texts))
        for i, hit_rates in enumerate(
            filters_bc.value.shares(texts) if languages else ()
        ):
            if any(map(str.isalpha, texts[i])):
                labels[i], scores[i] = languages[hit_rates.argmax()], hit_rates.max()
        return {"lang_pred": pa.array(labels), "score": pa.array(scores)}

    return with_computed_columns(
        documents,
        predict,
        {"lang_pred": "string", "score": "double"},
        text=column(text_column),
    )


def _hash_ngrams(
    texts: Sequence[str], sizes: Sequence[int]
) -> Iterator[tuple[np.ndarray, list[slice]]]:
    """For each size, yield the n-gram hashes of the concatenated texts and the slice fully contained in each text.

    Each text is normalised to lowercase words, with a single space before, between and after them.
    """
    points = normalise_code_points(
        "".join("\n " + text.replace("\n", " ") + " " for text in texts) + "\n", "LM"
    )
    boundaries = np.flatnonzero(points < SPACE).tolist()
    for size in sizes:
        spans = [
            slice(start + 1, max(start, end - size) + 1)
            for start, end in zip(boundaries, boundaries[1:])
        ]
        yield rolling_hashes(points, size), spans


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], sizes: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts by language and n-gram within a task, flushing whenever the buffer exceeds a fixed size."""
    buffer = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while buffer:
            lang, (ngrams, counts) = buffer.popitem()
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "gram": ngrams.view(np.int64),
                    "uses": counts,
                }
            )

    for lang, hashes in _hash_ngrams_by_language(batches, sizes):
        ngrams, counts = np.unique(hashes, return_counts=True)
        if lang in buffer:
            ngrams, inverse = np.unique(
                np.concatenate([ngrams, buffer[lang][0]]), return_inverse=True
            )
            counts = np.bincount(
                inverse, np.concatenate([counts, buffer[lang][1]])
            ).astype(np.int64)
        buffer[lang] = ngrams, counts
        if sum(len(ngrams) for ngrams, _ in buffer.values()) > _COUNTS_PER_TASK:
            yield from flush()
    yield from flush()


def _hash_ngrams_by_language(
    batches: Iterator[pa.RecordBatch], sizes: Sequence[int]
) -> Iterator[tuple[str, np.ndarray]]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            for chunk in slice_batch(
                batch.filter(pc.equal(batch["lang"], lang)),
                _NGRAMS_PER_SORT // len(sizes),
            ):
                hashed = (
                    pair
                    for part in slice_batch(chunk)
                    for pair in _hash_ngrams(text_strings(part), sizes)
                )
                yield lang.as_py(), np.concatenate(
                    [hashes[span] for hashes, spans in hashed for span in spans]
                )
