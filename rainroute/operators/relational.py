"""General-purpose relational operators, designed so that a skewed key does not overload a single task."""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainroute.functions.columns import column, alias_columns, quoted, explode_records
from rainroute.schemas import Schema

# Maximum number of rows (two longs each) in a broadcast Bloom filter, regardless of data size.
BLOOM_FILTER_WORDS = 2**20


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    null_exprs = (
        f"cast(NULL AS {sql_type}) AS {quoted(name)}"
        for name, sql_type in schema.items()
    )
    return spark.range(1).selectExpr(*null_exprs).filter("false")


def unique_column_name(rows: DataFrame, prefix: str) -> str:
    """Generate a temporary column name that does not collide with any column in ``rows``."""
    used_names = {name.lower() for name in rows.columns}
    return next(
        name
        for suffix in itertools.count()
        if (name := f"_{prefix}_{suffix}") not in used_names
    )


def distinct_projection(rows: DataFrame, column_names: Sequence[str]) -> DataFrame:
    return rows.select(*column_names).distinct()


def first_last_seen(
    rows: DataFrame, keys: Sequence[str], date_col: str, first: str, last: str
) -> DataFrame:
    """Return the earliest and latest ``date_col`` per key, in the columns named by ``first`` and ``last``."""
    return rows.groupBy(*keys).agg(
        F.min(date_col).alias(first), F.max(date_col).alias(last)
    )


def repartition_for_write(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count, so that Spark does not coalesce small partitions.

    Intended for writes to many partition directories, where task time depends on file count rather than data size.
    """
    spark = rows.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return rows.repartition(num_partitions, *keys)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed text, without re-evaluating them at each downstream reference.

    After a plain ``withColumn``, filter pushdown inlines the whole expression into every predicate that references the
    column. The output of a generator cannot be inlined that way.
    """
    return rows.select("*", explode_records(columns))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Each join key appears once, in the same position as in ``left``.

    Spark broadcasts a side that is small enough. Otherwise the null-safe comparison forces a shuffle of both sides,
    even one just grouped by ``keys``, which adaptive query execution needs in order to split a skewed key across tasks.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(right_key)}"
        for key, right_key in right_keys.items()
    )
    joined = left.join(
        right.withColumnsRenamed(right_keys), F.expr(join_condition), how
    )
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def with_bloom_filter_flags(
    rows: DataFrame, matches: DataFrame, size: int = BLOOM_FILTER_WORDS, **keys: Column
) -> DataFrame:
    """Add a flag per named key indicating whether it may be in the ``key`` column of the stored table ``matches``.

    Uses a broadcast Bloom filter of ``size`` words, so ``rows`` is not shuffled. Each key sets two bits in one word.
    False positives are possible, false negatives are not, and equal keys get the same result. Key types must be
    identical on both sides.
    """

    def get_word_index(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(size))

    def get_bitmask(value: Column) -> Column:
        first_bit, second_bit = (
            F.call_function("shiftleft", F.expr("1L"), F.hash(value, F.lit(seed)))
            for seed in (1, 2)
        )
        return first_bit.bitwiseOR(second_bit)

    word_col, bits_col = (
        unique_column_name(rows, prefix) for prefix in ("word", "bits")
    )
    bloom_filter = matches.groupBy(get_word_index(F.col("key")).alias(word_col)).agg(
        F.bit_or(get_bitmask(F.col("key"))).alias(bits_col)
    )
    for flag_col, key in keys.items():
        joined = rows.join(
            F.broadcast(bloom_filter), get_word_index(key) == F.col(word_col), "left"
        )
        rows = joined.withColumn(
            flag_col,
            F.col(bits_col).bitwiseAND(get_bitmask(key)).eqNullSafe(get_bitmask(key)),
        ).drop(word_col, bits_col)
    return rows


def split_by_bloom_filter(
    rows: DataFrame, key: Column, matches: DataFrame, size: int = BLOOM_FILTER_WORDS
) -> list[DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches using ``with_bloom_filter_flags``."""
    flag_col = unique_column_name(rows, "may_match")
    flagged = with_bloom_filter_flags(rows, matches, size, **{flag_col: key})
    return [
        flagged.filter(condition).drop(flag_col)
        for condition in (F.col(flag_col), ~F.col(flag_col))
    ]


def split_by_bloom_filter_on_columns(
    rows: DataFrame, matches: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Apply ``split_by_bloom_filter`` on key columns present in both tables. Matching is null-safe."""
    match_key = F.struct(*(column(key).cast(rows.schema[key].dataType) for key in keys))
    return split_by_bloom_filter(
        rows, F.struct(*map(column, keys)), matches.select(match_key.alias("key"))
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row that sorts last by ``order_by`` for each key, using partial aggregation before the shuffle."""
    value_cols = [column(name) for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_winner")
    )
    return latest.select(*keys, "_winner.*").select(*map(column, rows.columns))


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``position``.

    Spark applies the limit within each task before the shuffle, so a large group is never sent to one task in full.
    """
    ranked = rows.withColumn(
        "position", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col("position") <= n)


def with_run_start(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Add ``run_start``, the first date in each row's run of consecutive dates (gaps and islands).

    ``df`` must have one row per key and date, so that window partition size is bounded by the number of dates.
    """
    window_spec = Window.partitionBy(*keys).orderBy(date_col)
    is_consecutive = F.datediff(date_col, F.lag(date_col).over(window_spec)).eqNullSafe(
        1
    )
    marked = df.withColumn("run_start", F.when(~is_consecutive, F.col(date_col)))
    return marked.withColumn("run_start", F.max("run_start").over(window_spec))


def subtotals(
    rows: DataFrame,
    grouping_sets: Mapping[str, Sequence[str]],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Sum ``measures`` for each grouping set, named in ``level``. Keys outside a grouping set are null.

    Unlike ``rollup`` and ``cube``, this expands the finest-grained totals to each level rather than the input rows.
    An empty grouping set produces its grand total row even if the input is empty.
    """
    keys = list(
        dict.fromkeys(
            key for level_keys in grouping_sets.values() for key in level_keys
        )
    )
    base_totals = rows.groupBy(*keys).agg(
        *alias_columns({name: F.sum(value) for name, value in measures.items()})
    )
    level_records = (
        {
            "level": level,
            **{key: F.when(F.lit(key in level_keys), F.col(key)) for key in keys},
        }
        for level, level_keys in grouping_sets.items()
    )
    expanded = base_totals.select(explode_records(*level_records), *measures)
    for level in (
        level for level, level_keys in grouping_sets.items() if not level_keys
    ):
        grand_total_row = rows.sparkSession.range(1, numPartitions=1).select(
            F.lit(level).alias("level")
        )
        expanded = expanded.unionByName(grand_total_row, allowMissingColumns=True)
    return expanded.groupBy("level", *keys).agg(
        *alias_columns({name: F.sum(name) for name in measures})
    )
