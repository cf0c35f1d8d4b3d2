"""Queries that build the star schema tables and their underlying time series from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from rainroute.dataset import Dataset
from rainroute.operators import (
    accumulations,
    cleaning,
    dimensions,
    facts,
    gauges,
    weather,
)
from rainroute.operators.nested import flatten_structs
from rainroute.sources.station_json import parse_bodies


def clean_flights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return deduplicated flights in the date window with a non-null date, origin and destination."""
    return Dataset(spark, input_dir).flights


def preview_flights(spark: SparkSession, input_dir: str, limit: int = 5) -> DataFrame:
    """Return up to ``limit`` clean flights for inspection."""
    dataset = Dataset(spark, input_dir)
    return cleaning.preview_flights(dataset.flight_records, dataset.window, limit)


def airport_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distinct origin and destination airport codes to request weather data for."""
    return Dataset(spark, input_dir).airport_codes


def dim_flights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each recurring flight with the first and last date on which it appears."""
    return dimensions.build_schedule_dimension(Dataset(spark, input_dir).usable_flights)


def dim_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Calendar attributes of the days that have flights."""
    return dimensions.build_date_dimension(Dataset(spark, input_dir).usable_flights)


def dim_airports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return station metadata for the airports that have flights."""
    dataset = Dataset(spark, input_dir)
    return dimensions.build_airport_dimension(
        dataset.observations_in_window, dataset.airport_codes
    )


def station_observations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest reading per airport station and day from the weather responses."""
    return Dataset(spark, input_dir).observations


def daily_precipitation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return precipitation in inches per airport and day."""
    return Dataset(spark, input_dir).rain


def spread_multi_day_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return precipitation per airport and day, with each multi-day total distributed over the days it covers."""
    return accumulations.distribute_multi_day_totals(
        Dataset(spark, input_dir).observations
    )


def route_day_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate delays, durations, cancellations and diversions per route and day."""
    return Dataset(spark, input_dir).route_days


def route_day_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the fact table of delays per route and day, with origin and destination precipitation."""
    return Dataset(spark, input_dir).facts


def route_day_weather_from_origin(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the fact table with both rain columns taken from the origin, for comparison with tables built that way."""
    dataset = Dataset(spark, input_dir)
    return facts.route_day_weather(
        dataset.route_days, dataset.rain_in_window, arrival_key="origin"
    )


def route_day_weather_keep_all(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the fact table with a weather coverage label, keeping route-days that have no matching weather."""
    dataset = Dataset(spark, input_dir)
    return facts.route_days_with_coverage(dataset.route_days, dataset.rain_in_window)


def flight_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every clean flight with its origin and destination precipitation."""
    return Dataset(spark, input_dir).flight_weather


def flatten_nested_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten each weather response to one column per leaf field of its JSON body."""
    parsed = parse_bodies(Dataset(spark, input_dir).station_responses)
    return flatten_structs(
        parsed.select("request_id", "sids", parsed.document.alias("body"))
    )


def station_identifiers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each archived station's identifiers, airport code and location, and whether that airport has flights."""
    dataset = Dataset(spark, input_dir)
    return weather.station_identifiers(dataset.archived_stations, dataset.airport_codes)


def number_readings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the full station archive as daily readings with sequence numbers and dates."""
    return weather.numbered_readings(Dataset(spark, input_dir).archived_stations)


def nearest_gauges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the three nearest weather stations within 100 km of each airport, excluding its own."""
    dataset = Dataset(spark, input_dir)
    return gauges.nearest_gauges(dataset.current_airports, dataset.archived_stations)


def fill_missing_precipitation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return precipitation for every airport and day in the window, imputing missing values from nearby gauges."""
    dataset = Dataset(spark, input_dir)
    return gauges.fill_from_gauges(
        dataset.current_airports,
        dataset.rain_in_window,
        dataset.archived_stations,
        dataset.window,
    )
