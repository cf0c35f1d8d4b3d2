"""Exact ranks and percentiles of groups that are too large to sort in one task.

Rows are first aggregated to a count per value. The values are then split into narrow range buckets that are ranked
independently, and each bucket's ranks are offset by the number of rows in the preceding buckets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainroute.functions.columns import alias_columns
from rainroute.operators.relational import null_safe_join

# Buckets are log-scaled, each about 1.6% wider than the last. Fewer than 100,000 cover the full range of doubles.
_BUCKETS_PER_LOG_UNIT = 64


def with_rows_below(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``group_rows``, the group size, and ``rows_below``, the number of rows in the group with a smaller value.

    ``counts`` must have one row per key and non-null value, with its frequency in ``rows``.
    """
    signed_log = F.signum(value_col) * F.log1p(F.abs(value_col))
    bucketed = counts.withColumn("_range", F.rint(signed_log * _BUCKETS_PER_LOG_UNIT))
    bucket_sizes = bucketed.groupBy(*keys, "_range").agg(F.sum("rows").alias("rows"))
    offsets = bucket_sizes.select(
        *keys,
        "_range",
        _count_preceding_rows(keys, "_range").alias("_offset"),
        F.sum("rows").over(Window.partitionBy(*keys)).alias("group_rows"),
    )
    local_ranks = bucketed.withColumn(
        "_within", _count_preceding_rows([*keys, "_range"], value_col)
    )
    return null_safe_join(local_ranks, offsets, [*keys, "_range"]).select(
        *counts.columns,
        "group_rows",
        (F.col("_offset") + F.col("_within")).alias("rows_below"),
    )


def with_centred_rank(
    counts: DataFrame, keys: Sequence[str], rank_cols: Mapping[str, str]
) -> DataFrame:
    """Add within-group ranks, centred by subtracting the group's mean rank. Ties receive their average rank.

    The ``rows`` column of ``counts`` is each row's frequency. ``rank_cols`` maps value columns to output rank columns.
    """
    centred_rank = F.col("rows_below") + (F.col("rows") - F.col("group_rows")) / 2
    ranked = counts
    for value_col, rank_col in rank_cols.items():
        frequencies = counts.groupBy(*keys, value_col).agg(F.sum("rows").alias("rows"))
        ranks = with_rows_below(frequencies, keys, value_col).select(
            *keys, value_col, centred_rank.alias(rank_col)
        )
        ranked = null_safe_join(ranked, ranks, [*keys, value_col])
    return ranked


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each group's non-null count, as ``rows``, and the named percentiles, using linear interpolation."""
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("rows"))
    )
    percentiles = {
        name: _percentile(F.col(value_col), quantile)
        for name, quantile in quantiles.items()
    }
    return (
        with_rows_below(counts, keys, value_col)
        .groupBy(*keys)
        .agg(F.sum("rows").alias("rows"), *alias_columns(percentiles))
    )


def _count_preceding_rows(keys: Sequence[str], order_by: str) -> Column:
    return F.sum("rows").over(Window.partitionBy(*keys).orderBy(order_by)) - F.col(
        "rows"
    )


def _percentile(value: Column, quantile: float) -> Column:
    position = (F.col("group_rows") - 1) * quantile
    lower = F.max(F.when(F.col("rows_below") <= F.floor(position), value))
    upper = F.max(F.when(F.col("rows_below") <= F.ceil(position), value))
    return F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position - F.floor(position))
    )
