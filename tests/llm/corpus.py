"""Small synthetic test corpora and naive reference implementations of the operators."""

import random
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainroute.llm.edit_distance import running_distances

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that the operators use for their internal helper columns.
CONFLICTING_COLUMNS = (
    "key",
    "value",
    "id",
    "node",
    "count",
    "size",
    "first",
    "_result_0",
    "_word_0",
    "_range_0",
    "a.b c",
)


def random_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri vo pe du an el"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, blank, unusual and very long texts, and duplicate rows and IDs."""
    return [
        (901, None, "aa", "x"),
        (902, "", None, None),
        (903, " \t\n\r\n", "aa", None),
        (904, "7", None, "x"),
        (905, "İSTANBUL ΣΑΣ é ́x 漢字 😀\x00\x1c a b c K", "aa", "é"),
        (906, random_text(906, 40_000), "aa", "x"),
        (907, "z" * 5000, "aa", "x"),
        (908, random_text(908, 30), "aa", "x"),
        (908, random_text(908, 30), "aa", "x"),
        (908, random_text(909, 30), "aa", "x"),
        (None, random_text(910, 30), "aa", "x"),
        (None, None, None, None),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from (doc_id, text[, lang[, source]]) rows, with conflicting extra columns."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))
    )


def collect_and_check_extra_columns(result_df: DataFrame) -> list[dict]:
    rows = result_df.toArrow().to_pylist()
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def read_rows(folder: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def components_by_node(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for source, target in edges:
        if components[source] is not components[target]:
            merged = components[source] | components[target]
            components |= dict.fromkeys(merged, merged)
    return components


def levenshtein(left: Sequence, right: Sequence) -> int:
    row = list(range(len(right) + 1))
    for i, left_symbol in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_symbol in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_symbol != right_symbol),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def edit_distance(left: str, right: str) -> int:
    """Compute the same distance as ``levenshtein``, fast enough for many pairs but without pruning or early exit."""
    return (
        [*running_distances(left, right)][-1] if left and right else len(left + right)
    )
