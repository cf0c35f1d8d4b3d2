"""Standalone queries that run each pipeline step on a folder of input tables.

Use them to trace an unexpected value in the star schema back to the step that produced it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainroute.dataset import Dataset
from rainroute.functions import csv_fields, dates, stations
from rainroute.functions.columns import alias_columns
from rainroute.functions.flights import is_late, is_weather_cancellation, overran
from rainroute.functions.rain import parse_hundredths, to_inches
from rainroute.operators import cleaning, dimensions, facts, nested, relational, weather
from rainroute.schemas import FLIGHT_KEY, ROUTE, ROUTE_DAY, SCHEDULE_KEY

# Flights


def filter_date_window(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the flight records within the date window."""
    dataset = Dataset(spark, input_dir)
    return cleaning.filter_to_window(dataset.flight_records, dataset.window)


def drop_null_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop flight records with a null date, origin or destination."""
    return cleaning.drop_null_keys(Dataset(spark, input_dir).flight_records)


def dedupe_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate the flight records."""
    return cleaning.deduplicate(Dataset(spark, input_dir).flight_records)


def project_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the date and schedule key of each usable flight record."""
    return dimensions.with_schedule_key(
        Dataset(spark, input_dir).usable_flights
    ).select("fl_date", *SCHEDULE_KEY)


def distinct_projection(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distinct carrier and route combinations."""
    return relational.distinct_projection(
        Dataset(spark, input_dir).usable_flights, ["op_carrier", *ROUTE]
    )


def first_last_seen(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first and last flight date of each route."""
    flights = Dataset(spark, input_dir).usable_flights
    return relational.first_last_seen(
        flights, ROUTE, "fl_date", "first_seen", "last_seen"
    )


def row_ratio_flag(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return 0/1 late, overrun and weather cancellation flags for each cleaned flight."""
    conditions = {
        "late": is_late(),
        "overran": overran(),
        "weather_cancelled": is_weather_cancellation(),
    }
    flags = {
        name: F.when(condition, 1).otherwise(0)
        for name, condition in conditions.items()
    }
    return Dataset(spark, input_dir).flights.select(*FLIGHT_KEY, *alias_columns(flags))


# Route-days


def sum_measures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum the delays, durations and flags per route-day."""
    sum_columns = [
        "sum_delays_arrival",
        "sum_delays_weather",
        "scheduled_el_time",
        "actual_el_time",
    ]
    return Dataset(spark, input_dir).route_days.select(
        *ROUTE_DAY, *sum_columns, "sum_cancelled", "sum_diverted"
    )


def count_flights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the flights that have a flight number per route-day."""
    return Dataset(spark, input_dir).route_days.select(*ROUTE_DAY, "qty_flights")


def ratio_of_sums(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ratio of actual to scheduled duration per route-day."""
    return Dataset(spark, input_dir).route_days.select(*ROUTE_DAY, "actual_vs_sch_time")


def count_over_threshold(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the flights above the delay and overrun thresholds per route-day."""
    return Dataset(spark, input_dir).route_days.select(
        *ROUTE_DAY, "delays_above_30", "delays_above_15perc"
    )


def count_weather_cancellations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the weather cancellations per route-day."""
    return Dataset(spark, input_dir).route_days.select(*ROUTE_DAY, "count_weather_canc")


def join_departure_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join route-days to the weather at their origin, dropping unmatched rows."""
    dataset = Dataset(spark, input_dir)
    return facts.with_departure_rain(dataset.route_days, dataset.rain_in_window)


def join_arrival_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join route-days to the weather at their destination, dropping unmatched rows."""
    dataset = Dataset(spark, input_dir)
    return facts.with_arrival_rain(dataset.route_days, dataset.rain_in_window)


# Dates


def parse_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each distinct date string in the staged fact lines with its line count and parsed date."""
    lines = Dataset(spark, input_dir).staged_csv_lines.filter(
        F.col("target_table") == "final_dataset"
    )
    grouped = lines.groupBy(
        F.get(F.expr(csv_fields.split_fields("line_text")), 0).alias("date_text")
    )
    return grouped.agg(F.count("*").alias("lines")).withColumn(
        "date", F.expr(csv_fields.parse_date("date_text"))
    )


def date_parts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the year, month and day of each flight date."""
    return dimensions.build_date_dimension(
        Dataset(spark, input_dir).usable_flights
    ).select("fl_date", "year", "month", "day")


def iso_week(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ISO week of each flight date."""
    return dimensions.build_date_dimension(
        Dataset(spark, input_dir).usable_flights
    ).select("fl_date", "week_of_year")


def weekday_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the weekday index (Monday = 0) of each flight date."""
    return dimensions.build_date_dimension(
        Dataset(spark, input_dir).usable_flights
    ).select("fl_date", "day_of_week")


# Stations


def explode_stations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per station entry with its position in the response."""
    return Dataset(spark, input_dir).stations.select(
        "request_id", "entry", "uid", "name"
    )


def flatten_structs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten the station archive to one column per leaf field."""
    return nested.flatten_structs(Dataset(spark, input_dir).station_archive)


def array_elements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the longitude and latitude of each archived station."""
    return Dataset(spark, input_dir).archived_stations.select(
        "uid", *alias_columns(stations.coordinates(F.col("ll")))
    )


def join_identifiers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Concatenate each archived station's identifiers into one string."""
    identifiers = stations.concat_identifiers(F.col("sids")).alias("sids_string")
    return Dataset(spark, input_dir).archived_stations.select("uid", identifiers)


def extract_airport_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each archived station's airport code, if it has one."""
    return weather.with_station_location(
        Dataset(spark, input_dir).archived_stations
    ).select("uid", "faa")


def filter_identified_stations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the station entries that have an ID and an airport code."""
    return weather.filter_airport_stations(Dataset(spark, input_dir).stations).select(
        "request_id", "entry", "uid", "faa"
    )


def restrict_stations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the archived stations at airports that have flights."""
    dataset = Dataset(spark, input_dir)
    station_codes = weather.with_station_location(dataset.archived_stations).select(
        "uid", "name", "faa"
    )
    return weather.restrict_to_airports(station_codes, dataset.airport_codes)


# Readings


def explode_readings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per archived reading with its offset in the series."""
    return weather.explode_series(Dataset(spark, input_dir).archived_stations).select(
        "uid", "offset", "pcpn"
    )


def date_from_offset(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the dated airport readings from all responses, including superseded revisions."""
    readings = weather.airport_readings(Dataset(spark, input_dir).stations)
    return readings.select("request_id", "entry", "uid", "date", "pcpn")


def date_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the calendar labels of each date that has archived readings."""
    days = relational.distinct_projection(
        weather.explode_series(Dataset(spark, input_dir).archived_stations), ["date"]
    )
    return days.withColumns(dates.calendar_labels("date"))


def parse_reading(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each distinct raw reading in the archive with its count and parsed value in inches."""
    grouped = weather.explode_series(
        Dataset(spark, input_dir).archived_stations
    ).groupBy("pcpn")
    return grouped.agg(F.count("*").alias("readings")).withColumn(
        "inches", to_inches(parse_hundredths(F.col("pcpn")))
    )
