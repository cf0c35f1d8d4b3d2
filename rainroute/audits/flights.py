"""Data quality checks for duplicate, missing, invalid and inconsistent flight data."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rainroute.date_window import DateWindow
from rainroute.functions.columns import (
    all_of,
    any_of,
    column,
    first_matching_label,
    alias_columns,
    alias_expressions,
    explode_records,
)
from rainroute.functions.dates import is_clock_time
from rainroute.functions.flights import CANCELLATION_CODES, DELAY_CAUSES, is_cancelled
from rainroute.functions.stats import ratio_of_sums, total, is_non_constant
from rainroute.operators.cleaning import drop_null_keys, deduplicate
from rainroute.operators.facts import route_days_with_coverage
from rainroute.operators.relational import null_safe_join
from rainroute.schemas import FLIGHT_KEY, ROUTE, ROUTE_DAY

# Rounding tolerance, in minutes, between the sum of the delay causes and the arrival delay.
_CAUSE_TOLERANCE = 0.5


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return rows that have exact duplicates, with their occurrence ``count``."""
    return df.groupBy(*map(column, df.columns)).count().filter(F.col("count") > 1)


def count_missing_keys(records: DataFrame) -> DataFrame:
    """Return a single row with counts of records that have a null date, origin or destination."""
    return records.agg(
        F.count("*").alias("total_rows"),
        F.count_if(_has_null_key()).alias("missing_any"),
        F.count_if(F.isnull("fl_date")).alias("missing_date"),
        F.count_if(F.isnull("origin")).alias("missing_origin"),
        F.count_if(F.isnull("dest")).alias("missing_dest"),
        F.count_if(all_of(column(name).isNull() for name in records.columns)).alias(
            "wholly_null"
        ),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null and exact distinct counts for each column, plus min, max and mean for numeric columns.

    Columns of the same type are unpivoted together and counted by value, so only distinct values are shuffled.
    """
    indices_by_type = {}
    for index, field in enumerate(df.schema):
        indices_by_type.setdefault(field.dataType, []).append(index)
    frequency_dfs = [
        df.sparkSession.range(len(df.columns), numPartitions=1).toDF("place")
    ]
    for data_type, indices in indices_by_type.items():
        stack_args = (
            arg
            for index in indices
            for arg in (F.lit(index), column(df.columns[index]))
        )
        counts = df.select(
            F.stack(F.lit(len(indices)), *stack_args).alias("place", "value")
        )
        counts = counts.groupBy("place", "value").count()
        number = F.col("value") if isinstance(data_type, NumericType) else F.lit(None)
        frequency_dfs.append(
            counts.select(
                "place",
                "count",
                F.isnull("value").alias("is_null"),
                number.cast("double").alias("number"),
            )
        )
    non_null_count = F.when(~F.col("is_null"), F.col("count"))
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            frequency_dfs,
        )
        .groupBy(
            F.get(F.lit(df.columns), F.col("place").cast("int")).alias("column_name")
        )
        .agg(
            total(F.when(F.col("is_null"), F.col("count"))).alias("nulls"),
            total(non_null_count).alias("filled"),
            F.count(non_null_count).alias("distinct_values"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            ratio_of_sums(F.col("number") * F.col("count"), non_null_count).alias(
                "mean_value"
            ),
        )
    )


def consistency_rules() -> dict[str, Column]:
    """Map each rule name to a predicate that is true when a flight has invalid or inconsistent values."""
    code = F.col("cancellation_code")
    total_cause_delay = reduce(add, (F.col(f"{cause}_delay") for cause in DELAY_CAUSES))
    return {
        "code_without_cancel": (F.col("cancelled") == 0) & code.isNotNull(),
        "cancel_without_code": is_cancelled() & code.isNull(),
        "unknown_code": ~code.isin(*CANCELLATION_CODES),
        "bad_duration": F.col("crs_elapsed_time") <= 0,
        "bad_clock": any_of(
            ~is_clock_time(F.col(name)) for name in ("crs_dep_time", "crs_arr_time")
        ),
        "bad_airport": any_of(
            ~F.col(airport_col).rlike(r"\A[A-Z0-9]{3}\z") for airport_col in ROUTE
        ),
        "cause_mismatch": F.abs(total_cause_delay - F.col("arr_delay"))
        > _CAUSE_TOLERANCE,
    }


def count_rule_violations(flights: DataFrame) -> DataFrame:
    """Count the distinct flights that violate each rule, per carrier. Only violating rows are deduplicated."""
    rules = consistency_rules()
    violations = deduplicate(flights.filter(any_of(rules.values())))
    counts = violations.groupBy("op_carrier").agg(
        *alias_columns(
            {rule: F.count_if(predicate) for rule, predicate in rules.items()}
        )
    )
    return counts.unpivot("op_carrier", list(rules), "rule", "flights").filter(
        F.col("flights") > 0
    )


def find_conflicting_flights(flights: DataFrame) -> DataFrame:
    """Find numbered flights with multiple distinct ``versions`` and list the columns that differ.

    Duplicate keys are first identified from the six key columns alone, so few full rows are shuffled.
    """
    numbered_flights = drop_null_keys(flights, ["op_carrier", "op_carrier_fl_num"])
    duplicate_keys = find_duplicate_rows(numbered_flights.select(*FLIGHT_KEY))
    versions = deduplicate(
        null_safe_join(numbered_flights, duplicate_keys, FLIGHT_KEY, "left_semi")
    )
    differing_columns = (
        F.when(is_non_constant(name) | F.count(name).between(1, F.count("*") - 1), name)
        for name in sorted(set(flights.columns) - set(FLIGHT_KEY))
    )
    return (
        versions.groupBy(*FLIGHT_KEY)
        .agg(
            F.count("*").alias("versions"),
            F.concat_ws(",", *differing_columns).alias("differing_columns"),
        )
        .filter(F.col("versions") > 1)
    )


def count_parse_outcomes(parsed_lines: DataFrame) -> DataFrame:
    """Count accepted and rejected data lines per flight file, grouping rejections by reason and column."""
    outcome = F.expr("coalesce(fault.reason, 'accepted') AS outcome")
    return parsed_lines.groupBy("file_name", outcome, "fault.column_name").agg(
        F.count("*").alias("lines")
    )


def reconcile_counts(
    records: DataFrame, rain: DataFrame, window: DateWindow
) -> DataFrame:
    """Count source records by outcome: ``counted`` in the fact table, or the first step that drops them."""
    route_days = (
        records.groupBy(*records.columns)
        .count()
        .groupBy(*ROUTE_DAY)
        .agg(
            *alias_expressions(
                {
                    "reports": "sum(count)",
                    "flights": "count(*)",
                    "numbered": "count(op_carrier_fl_num)",
                }
            )
        )
    )
    drop_reason = first_matching_label(
        {"missing_key": _has_null_key(), "outside_window": ~window.contains("fl_date")}
    )
    classified = route_days_with_coverage(route_days, rain).withColumn(
        "fate", F.coalesce(drop_reason, "weather_rows")
    )
    outcomes = {
        "missing_key": "sum(reports) FILTER (WHERE fate = 'missing_key')",
        "outside_window": "sum(reports) FILTER (WHERE fate = 'outside_window')",
        "duplicate": "sum(reports - flights) FILTER (WHERE fate NOT IN ('missing_key', 'outside_window'))",
        "no_origin_weather": "sum(flights) FILTER (WHERE fate IN ('dest_only', 'neither'))",
        "no_dest_weather": "sum(flights) FILTER (WHERE fate = 'origin_only')",
        "no_flight_number": "sum(flights - numbered) FILTER (WHERE fate = 'both')",
        "counted": "sum(numbered) FILTER (WHERE fate = 'both')",
    }
    totals = classified.agg(*alias_expressions(outcomes)).fillna(0)
    return totals.select(
        explode_records(
            *({"outcome": name, "row_count": F.col(name)} for name in outcomes)
        )
    )


def _has_null_key() -> Column:
    return any_of(F.isnull(key) for key in ROUTE_DAY)
