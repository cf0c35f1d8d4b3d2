"""Relational helpers shared by the corpus operators. None of them run Python on the executors."""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainroute.functions.columns import column, row_hash
from rainroute.operators.relational import (
    BLOOM_FILTER_WORDS,
    split_by_bloom_filter,
    unique_column_name,
)
from rainroute.runtime.scratch import land, new_scratch_path, temporary_folder
from rainroute.runtime.session import overridden

Store = Callable[[DataFrame], DataFrame]

# Size of the Bloom filters used to avoid shuffling document text.
_FILTER_WORDS = BLOOM_FILTER_WORDS
# Shuffle files are never read once a table is written, but would otherwise use disk space until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to shared storage and reads it back. Its tables are deleted on exit."""
    table_ids = count()
    with temporary_folder(spark, label) as folder:
        yield lambda rows: _write(rows, f"{folder}/{next(table_ids)}")


def materialise(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to shared storage and retain the files, so a returned DataFrame can depend on them."""
    return _write(rows, new_scratch_path(rows.sparkSession, label))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a composite key that distinguishes documents with duplicate ids and sorts by id, nulls last."""
    doc_id = column(id_column)
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        row_hash([text_column]).alias("text"),
    )


def replicate_to_tiles(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
    """Replicate one side of a tiled join. The columns ``<own>s`` and ``<other>s`` hold each row's grid dimensions.

    Each row is assigned to one ``own`` bucket by hashing its ``key``, then replicated to every ``other`` bucket.
    """
    bucketed = rows.withColumn(own, F.pmod(F.xxhash64(key), F.col(f"{own}s")))
    return bucketed.withColumn(
        other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))
    )


def literal_table(
    spark: SparkSession, records: Iterable[dict], fields: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan as a literal."""
    rows = F.from_json(F.lit(json.dumps(list(records))), f"array<struct<{fields}>>")
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def count_below(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the elements less than ``value`` using binary search. ``sorted_values`` must be in ascending order."""
    sorted_array = F.from_json(F.lit(json.dumps(list(sorted_values))), "array<bigint>")
    steps = F.lit(
        [2**power for power in range(len(sorted_values).bit_length(), -1, -1)]
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda low, step: F.when(
            F.get(sorted_array, low + step - 1) < value, low + step
        ).otherwise(low),
    )


def with_prefix_sums(
    rows: DataFrame, order_by: Sequence[Column | str], store: Store, **amounts: Column
) -> DataFrame:
    """Add an exclusive prefix sum of each named amount over a global sort order.

    Rows are range-partitioned and materialised to fix the partition boundaries. Each partition is summed separately,
    then offset by the totals of earlier partitions (a table with one row per shuffle partition). Reads ``rows`` twice.
    """
    partition_column = unique_column_name(rows, "range")
    partitioned = store(
        rows.repartitionByRange(*order_by).withColumn(
            partition_column, F.spark_partition_id()
        )
    )
    offset_columns = {name: unique_column_name(rows, name) for name in amounts}

    def sum_preceding(amount: Column, window) -> Column:
        return (
            F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - amount
        )

    totals = partitioned.groupBy(partition_column).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = totals.select(
        partition_column,
        *(
            sum_preceding(F.col(name), Window.orderBy(partition_column)).alias(
                offset_columns[name]
            )
            for name in amounts
        ),
    )
    partition_window = Window.partitionBy(partition_column).orderBy(*order_by)
    prefix_sums = {
        name: F.col(offset_columns[name]) + sum_preceding(amount, partition_window)
        for name, amount in amounts.items()
    }
    return (
        partitioned.join(F.broadcast(offsets), partition_column)
        .withColumns(prefix_sums)
        .drop(partition_column, *offset_columns.values())
    )


def bloom_left_join(
    rows: DataFrame, key: Column, matches: DataFrame, name: str
) -> DataFrame:
    """Left join wide rows to a materialised ``key``/``value`` table, adding the value as column ``name``.

    A fixed-size Bloom filter on the join keys lets unmatched rows skip the shuffle. With very many keys the filter
    saturates and this degrades to a regular join. The join is null-safe. Reads ``rows`` twice.
    """
    join_key_column = unique_column_name(rows, "partner")
    candidates, unmatched = split_by_bloom_filter(rows, key, matches, _FILTER_WORDS)
    lookup = matches.select(
        F.col("key").alias(join_key_column), F.col("value").alias(name)
    )
    joined = candidates.join(
        lookup, key.eqNullSafe(F.col(join_key_column)), "left"
    ).drop(join_key_column)
    return joined.union(unmatched.withColumn(name, F.lit(None)))


def dedupe_and_join(rows: DataFrame, matches: DataFrame) -> DataFrame:
    """Deduplicate on ``key`` and inner join to a materialised table. A Bloom filter prunes rows before the shuffle."""
    return (
        split_by_bloom_filter(rows, F.col("key"), matches, _FILTER_WORDS)[0]
        .dropDuplicates(["key"])
        .join(matches, "key")
    )


def _write(rows: DataFrame, folder: str) -> DataFrame:
    with overridden(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return land(rows, folder)
