"""Data quality checks for weather responses and precipitation coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainroute.date_window import DateWindow
from rainroute.functions.columns import first_matching_label, alias_columns
from rainroute.functions.rain import MISSING, TRACE, parse_hundredths, to_inches
from rainroute.functions.stations import airport_code
from rainroute.functions.stats import is_non_constant
from rainroute.operators.accumulations import PERIOD, get_accumulation_period_days
from rainroute.operators.cleaning import deduplicate, filter_to_window
from rainroute.operators.dimensions import airport_codes
from rainroute.operators.relational import with_bloom_filter_flags, with_run_start
from rainroute.operators.weather import REVISION_ORDER
from rainroute.runtime.scratch import checkpoint
from rainroute.schemas import ROUTE
from rainroute.sources.station_json import parse_bodies


def check_responses(responses: DataFrame) -> DataFrame:
    """Check that each response parses, has series of the expected length and covers every requested airport."""
    payload = F.col("document.data")
    status = first_matching_label(
        {
            "no_body": F.isnull("body"),
            "unusable": payload.isNull(),
            "empty": F.size(payload) == 0,
            "ok": F.lit(True),
        }
    )
    entries = F.coalesce(payload, F.array())
    num_days = F.datediff("edate", "sdate") + 1
    requested_codes = F.array_remove(F.split("sids", ","), "")
    return (
        parse_bodies(responses)
        .withColumn(
            "codes",
            F.transform(entries, lambda entry: airport_code(entry["meta"]["sids"])),
        )
        .select(
            "request_id",
            status.alias("status"),
            F.size(entries).alias("entries"),
            F.size(F.filter("codes", lambda code: code.isNull())).alias("without_faa"),
            F.size(
                F.filter(
                    entries,
                    lambda entry: _array_size_or_zero(entry["data"]) != num_days,
                )
            ).alias("wrong_length"),
            F.size(F.array_except(requested_codes, "codes")).alias("unanswered"),
        )
    )


def compute_weather_coverage(
    observations: DataFrame, codes: DataFrame, window: DateWindow
) -> DataFrame:
    """Count each airport's days by best available reading type, plus the days summed across multiple stations."""
    readings = filter_to_window(observations, window, "date").withColumnRenamed(
        "faa", "code"
    )
    # The grouping sets produce one row per (airport, day) with reading counts, and one per (airport, station).
    counts = {
        "numbers": F.count(parse_hundredths(F.col("pcpn"))),
        "traces": F.count_if(F.col("pcpn") == TRACE),
    }
    grouped = readings.groupingSets(
        [["code", "date"], ["code", "uid"]], "code", "date", "uid"
    ).agg(*alias_columns(counts))
    numeric_count = F.when(F.isnotnull("date"), F.col("numbers"))
    trace_count = F.col("traces")
    coverage = (
        grouped.unionByName(
            codes.withColumn("flown", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("code")
        .agg(
            F.max("flown").alias("flown"),
            F.count("uid").alias("stations"),
            F.count_if(numeric_count > 0).alias("numeric_days"),
            F.count_if((numeric_count == 0) & (trace_count > 0)).alias("trace_days"),
            F.count_if((numeric_count == 0) & (trace_count == 0)).alias(
                "unusable_days"
            ),
            (window.days - F.count("date")).alias("absent_days"),
            F.count_if(numeric_count > 1).alias("summed_days"),
        )
    )
    return coverage.filter("flown").drop("flown")


def is_covered() -> Column:
    """Return a predicate for observations that cover their day. Every flag except ``MISSING`` counts as coverage."""
    return F.col("pcpn") != MISSING


def find_uncovered_days(
    codes: DataFrame, observations: DataFrame, window: DateWindow
) -> DataFrame:
    """Return each (``code``, ``fl_date``) in the window that has no coverage, with the ``run_start`` of its gap."""
    covered_days = observations.filter(is_covered()).selectExpr(
        "faa AS code", "date AS fl_date"
    )
    date_spine = codes.withColumn("fl_date", F.explode(window.dates()))
    return with_run_start(
        date_spine.join(covered_days, ["code", "fl_date"], "left_anti"),
        ["code"],
        "fl_date",
    )


def find_missing_weather_ranges(
    flights: DataFrame, observations: DataFrame, window: DateWindow
) -> DataFrame:
    """Return the date ranges to refetch for each airport, with the number of distinct flights affected.

    A Bloom filter limits the deduplication shuffle to flights that may fall in a gap. These are aggregated to daily
    counts before being joined to the gaps.
    """
    gaps = checkpoint(find_uncovered_days(airport_codes(flights), observations, window))
    probe_keys = {
        f"_gap_at_{airport_col}": F.expr(f"struct({airport_col} AS code, fl_date)")
        for airport_col in ROUTE
    }
    flagged = with_bloom_filter_flags(
        flights, gaps.selectExpr("struct(code, fl_date) AS key"), **probe_keys
    )
    candidates = deduplicate(flagged.filter(" OR ".join(probe_keys)))
    airport_days = F.array_distinct(
        F.array(*(F.when(F.col(flag), key) for flag, key in probe_keys.items()))
    )
    daily_counts = (
        candidates.select(F.inline(airport_days))
        .groupBy("code", "fl_date")
        .agg(F.count("*").alias("flights"))
    )
    return (
        gaps.join(daily_counts, ["code", "fl_date"], "left")
        .groupBy("code", F.col("run_start").alias("sdate"))
        .agg(
            F.max("fl_date").alias("edate"),
            F.count("*").cast("int").alias("days"),
            F.coalesce(F.sum("flights"), F.lit(0)).alias("flights"),
        )
    )


def find_unmatched_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Find airport codes with no matching station. Their flights are dropped from the fact table.

    ``likely_code`` holds the matching code when the only difference is case or surrounding spaces.
    """
    known_codes = airports.select("faa")
    flight_codes = flights.select(
        F.explode(F.array_distinct(F.array(*ROUTE))).alias("code")
    )
    flight_counts = flight_codes.groupBy("code").agg(F.count("*").alias("flights"))
    unmatched = flight_counts.join(known_codes, F.expr("faa = code"), "left_anti")
    return unmatched.join(
        known_codes.toDF("likely_code"),
        F.expr("likely_code = upper(trim(code))"),
        "left",
    )


def find_multi_day_totals(observations: DataFrame) -> DataFrame:
    """Find multi-day precipitation accumulations, which daily totals exclude because they have no single date."""
    return (
        get_accumulation_period_days(observations)
        .groupBy(*PERIOD)
        .agg(
            F.max_by("faa", "date").alias("faa"),
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").cast("int").alias("days"),
            to_inches(F.max("amount")).alias("total_pcpn"),
        )
        .filter(F.isnotnull("total_pcpn"))
        .drop("run_start", "period")
    )


def count_revisions_by_age(readings: DataFrame) -> DataFrame:
    """Count revised readings by their age at first fetch. Useful for choosing the refetch lookback period."""
    station_days = readings.groupBy("uid", "date").agg(
        F.datediff(F.min("fetched_at").cast("date"), "date").alias("age_days"),
        is_non_constant("request_id").alias("fetched_again"),
        F.min_by("pcpn", F.struct("fetched_at", "request_id", -F.col("entry"))).alias(
            "first"
        ),
        F.max_by("pcpn", F.struct(*REVISION_ORDER)).alias("last"),
    )
    return station_days.groupBy("age_days").agg(
        F.count("*").alias("readings"),
        F.count_if("fetched_again").alias("fetched_again"),
        F.count_if(F.expr("fetched_again AND NOT first <=> last")).alias("revised"),
    )


def _array_size_or_zero(array_col: Column) -> Column:
    return F.coalesce(F.array_size(array_col), F.lit(0))
