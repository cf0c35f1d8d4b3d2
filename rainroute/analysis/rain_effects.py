"""Comparisons of flight performance on wet and dry days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainroute.analysis.airports import join_daily_departures
from rainroute.functions.columns import alias_columns, explode_records
from rainroute.functions.dates import clock_hour
from rainroute.functions.flights import (
    CANCELLATION_CODES,
    DELAY_CAUSES,
    is_cancelled,
    is_late,
)
from rainroute.functions.geo import floor_to_grid
from rainroute.functions.rain import STORM_INCHES, rain_band
from rainroute.functions.stats import ratio_of_sums, total
from rainroute.operators.cleaning import drop_null_keys
from rainroute.operators.ranking import exact_percentiles
from rainroute.operators.relational import subtotals

WET_AND_DRY = ("wet", "dry")

_MAP_CELL_DEGREES = 5
_HIGH_ELEVATION_FEET = 1000


def filter_comparable_flights(departure_weather: DataFrame) -> DataFrame:
    """Keep flights with non-null arrival delay and origin precipitation."""
    return drop_null_keys(departure_weather, ["arr_delay", "pcpn_dep"])


def when_rain_state(state: str, value: Column | int) -> Column:
    """Return ``value`` where ``rain`` equals ``state``, and null otherwise."""
    return F.when(F.col("rain") == state, value)


def wet_and_dry_aggregates() -> list[Column]:
    """Build flight counts (``wet_flights``, ``dry_flights``) and arrival delay sums (``wet_minutes``, ``dry_minutes``)."""
    flight_counts = {
        f"{state}_flights": F.count(when_rain_state(state, 1)) for state in WET_AND_DRY
    }
    delay_sums = {
        f"{state}_minutes": total(when_rain_state(state, F.col("arr_delay")))
        for state in WET_AND_DRY
    }
    return alias_columns(flight_counts | delay_sums)


def aggregate_by_calendar(departure_weather: DataFrame) -> DataFrame:
    """Aggregate wet and dry delays by month and weekday, with subtotals for each and a grand total."""
    flights = filter_comparable_flights(departure_weather).withColumns(
        {"month": F.month("fl_date"), "day_of_week": F.weekday("fl_date")}
    )
    values = {
        "flights": 1,
        "minutes": F.col("arr_delay"),
        "late": is_late().cast("int"),
    }
    measures = {
        f"{state}_{name}": when_rain_state(state, value)
        for state in WET_AND_DRY
        for name, value in values.items()
    }
    grouping_sets = {
        "both": ["month", "day_of_week"],
        "month": ["month"],
        "weekday": ["day_of_week"],
        "all": [],
    }
    return subtotals(flights, grouping_sets, measures).select(
        "month",
        "day_of_week",
        *(
            F.coalesce(f"{state}_flights", F.lit(0)).alias(f"{state}_flights")
            for state in WET_AND_DRY
        ),
        *(
            F.try_divide(f"{state}_minutes", f"{state}_flights").alias(f"{state}_delay")
            for state in WET_AND_DRY
        ),
        *(
            F.try_divide(f"{state}_late", f"{state}_flights").alias(
                f"{state}_late_share"
            )
            for state in WET_AND_DRY
        ),
    )


def aggregate_by_location(facts: DataFrame, airports: DataFrame) -> DataFrame:
    """Aggregate wet and dry departures by grid cell and elevation. ``airports`` must have one row per code."""
    is_wet = F.col("pcpn_dep") > 0
    origin_totals = (
        facts.filter(F.isnotnull("pcpn_dep"))
        .groupBy("origin")
        .agg(
            total(F.when(is_wet, F.col("qty_flights"))).alias("wet_flights"),
            total(F.when(~is_wet, F.col("qty_flights"))).alias("dry_flights"),
            total(F.when(is_wet, F.col("delays_above_30"))).alias("wet_late"),
            total(F.when(~is_wet, F.col("delays_above_30"))).alias("dry_late"),
            total(F.when(is_wet, F.col("count_weather_canc"))).alias("wet_cancelled"),
        )
    )
    elev = F.col("elev")
    locations = airports.select(
        F.col("faa").alias("origin"),
        floor_to_grid(F.col("long"), _MAP_CELL_DEGREES).alias("long_cell"),
        floor_to_grid(F.col("lat"), _MAP_CELL_DEGREES).alias("lat_cell"),
        F.when(elev.isNull(), "unknown")
        .when(elev < _HIGH_ELEVATION_FEET, "low")
        .otherwise("high")
        .alias("elevation"),
    )
    return (
        origin_totals.join(locations, "origin")
        .groupBy("long_cell", "lat_cell", "elevation")
        .agg(
            F.count("*").alias("airports"),
            F.sum("wet_flights").alias("wet_flights"),
            F.sum("dry_flights").alias("dry_flights"),
            ratio_of_sums("wet_late", "wet_flights").alias("wet_late_share"),
            ratio_of_sums("dry_late", "dry_flights").alias("dry_late_share"),
            ratio_of_sums("wet_cancelled", "wet_flights").alias("wet_cancel_share"),
        )
    )


def build_rain_band_matrix(facts: DataFrame) -> DataFrame:
    """Compute per-flight delay and disruption rates by origin and destination rain band."""
    per_flight_measures = {
        "delay_per_flight": "sum_delays_arrival",
        "late_share": "delays_above_30",
        "weather_cancel_share": "count_weather_canc",
        "diverted_share": "sum_diverted",
    }
    bands = {
        "dep_band": rain_band(F.col("pcpn_dep")),
        "arr_band": rain_band(F.col("pcpn_arr")),
    }
    return facts.groupBy(*alias_columns(bands)).agg(
        F.count("*").alias("route_days"),
        F.sum("qty_flights").alias("flights"),
        *(
            ratio_of_sums(measure, "qty_flights").alias(name)
            for name, measure in per_flight_measures.items()
        ),
    )


def count_cancellations_by_band(flight_weather: DataFrame) -> DataFrame:
    """Count each carrier's cancellations by reason code and by the rain band of the wetter endpoint."""
    code = F.col("cancellation_code")
    reason_conditions = {
        f"code_{letter.lower()}": code == letter for letter in CANCELLATION_CODES
    }
    reason_conditions["code_other"] = code.isNull() | ~code.isin(*CANCELLATION_CODES)
    return flight_weather.groupBy(
        "op_carrier", rain_band(F.greatest("pcpn_dep", "pcpn_arr")).alias("band")
    ).agg(
        F.count("*").alias("flights"),
        *(
            F.count_if(is_cancelled() & condition).alias(name)
            for name, condition in reason_conditions.items()
        ),
        (F.count_if(is_cancelled()) / F.count("*")).alias("cancel_share"),
    )


def compare_matched_flights(departure_weather: DataFrame) -> DataFrame:
    """Compare each carrier's wet and dry delays for flights matched on route, weekday and departure time."""
    flights = drop_null_keys(
        filter_comparable_flights(departure_weather), ["op_carrier", "crs_dep_time"]
    )
    strata = flights.groupBy(
        "op_carrier", "origin", "dest", "crs_dep_time", F.weekday("fl_date")
    )
    wet_count = F.col("wet_flights")
    dry_count = F.col("dry_flights")
    wet_delay = ratio_of_sums("wet_minutes", wet_count)
    matched_dry_delay = ratio_of_sums(
        wet_count * F.try_divide("dry_minutes", dry_count), wet_count
    )
    return (
        strata.agg(*wet_and_dry_aggregates())
        .filter((wet_count > 0) & (dry_count > 0))
        .groupBy("op_carrier")
        .agg(
            F.count("*").alias("strata"),
            F.sum(wet_count).alias("wet_flights"),
            F.sum(dry_count).alias("dry_flights"),
            wet_delay.alias("wet_delay"),
            matched_dry_delay.alias("matched_dry_delay"),
            (wet_delay - matched_dry_delay).alias("extra_minutes"),
        )
    )


def compute_storm_recovery(
    flights: DataFrame,
    rain: DataFrame,
    max_offset_days: int = 3,
    min_inches: float = STORM_INCHES,
) -> DataFrame:
    """Aggregate departures within ``max_offset_days`` of a storm at their airport, with one row per day offset."""
    offsets = F.explode(
        F.lit(list(range(-max_offset_days, max_offset_days + 1)))
    ).alias("offset_days")
    storm_window_days = (
        rain.filter(F.col("pcpn") >= min_inches)
        .select("faa", "date", offsets)
        .select(
            F.col("faa").alias("origin"),
            F.date_add("date", "offset_days").alias("fl_date"),
            "offset_days",
        )
    )
    all_offsets = flights.sparkSession.range(1, numPartitions=1).select(offsets)
    return (
        join_daily_departures(flights, storm_window_days)
        .unionByName(all_offsets, allowMissingColumns=True)
        .groupBy("offset_days")
        .agg(
            F.count("flights").alias("events"),
            total("flights").alias("flights"),
            ratio_of_sums("delay_minutes", "known_delays").alias("mean_delay"),
            ratio_of_sums("late_flights", "flights").alias("late_share"),
            ratio_of_sums("cancellations", "flights").alias("cancel_share"),
        )
    )


def compute_delay_percentiles(departure_weather: DataFrame) -> DataFrame:
    """Compute exact arrival delay percentiles per origin and rain state (wet, dry or unknown)."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "max_delay": 1.0}
    percentiles = exact_percentiles(
        departure_weather, ["origin", "rain"], "arr_delay", probabilities
    )
    return percentiles.withColumnRenamed("rows", "flights")


def compute_delay_cause_shares(departure_weather: DataFrame) -> DataFrame:
    """Break down delay minutes across the five causes, per carrier and origin rain state."""
    delay_sums = {f"{cause}_minutes": total(f"{cause}_delay") for cause in DELAY_CAUSES}
    flight_counts = {
        f"{cause}_flights": F.count_if(F.col(f"{cause}_delay") > 0)
        for cause in DELAY_CAUSES
    }
    total_minutes = sum(map(F.col, delay_sums))
    cause_records = (
        {
            "cause": cause,
            "minutes": F.col(f"{cause}_minutes"),
            "flights": F.col(f"{cause}_flights"),
            "share": F.try_divide(f"{cause}_minutes", total_minutes),
        }
        for cause in DELAY_CAUSES
    )
    carrier_totals = departure_weather.groupBy("op_carrier", "rain").agg(
        *alias_columns(delay_sums | flight_counts)
    )
    return carrier_totals.select("op_carrier", "rain", explode_records(*cause_records))


def aggregate_by_departure_hour(departure_weather: DataFrame) -> DataFrame:
    """Aggregate delays by scheduled departure hour and origin rain state."""
    return departure_weather.groupBy(
        clock_hour(F.col("crs_dep_time")).alias("dep_hour"), "rain"
    ).agg(
        F.count("*").alias("flights"),
        F.avg("dep_delay").alias("mean_dep_delay"),
        F.avg("arr_delay").alias("mean_arr_delay"),
        (F.count_if(is_late()) / F.count("*")).alias("late_share"),
    )
