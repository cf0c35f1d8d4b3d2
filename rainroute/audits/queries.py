"""Audit queries that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from rainroute.audits import flights, staged, weather
from rainroute.dataset import Dataset
from rainroute.operators.weather import airport_readings
from rainroute.sources.flight_csv import archived_lines_with_headers, parse_lines
from rainroute.sources.staged_lines import validate_lines, rejected_lines


def audit_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicate flight records."""
    return flights.find_duplicate_rows(Dataset(spark, data_dir).flight_records)


def audit_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flight records with a null date, origin or destination."""
    return flights.count_missing_keys(Dataset(spark, data_dir).flight_records)


def profile_flight_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts, distinct counts and value ranges for the raw flight columns."""
    return flights.profile_columns(Dataset(spark, data_dir).flight_records)


def audit_flight_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights with invalid or inconsistent values, per carrier and rule."""
    return flights.count_rule_violations(Dataset(spark, data_dir).usable_flights)


def audit_conflicting_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights with conflicting records, which pass cleaning and are double-counted in the fact table."""
    return flights.find_conflicting_flights(Dataset(spark, data_dir).usable_flights)


def audit_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each raw flight file that would be accepted or rejected, by rejection reason."""
    archived_lines = Dataset(spark, data_dir).spread(
        "flight_csv_lines", "file_name", "line_no"
    )
    return flights.count_parse_outcomes(
        parse_lines(archived_lines_with_headers(archived_lines))
    )


def reconcile_flight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records included in the fact table and those dropped at each step."""
    dataset = Dataset(spark, data_dir)
    return flights.reconcile_counts(
        dataset.flight_records, dataset.rain_in_window, dataset.window
    )


def audit_station_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each weather response against its request."""
    return weather.check_responses(Dataset(spark, data_dir).station_responses)


def audit_weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precipitation coverage per airport, including days summed across multiple stations."""
    dataset = Dataset(spark, data_dir)
    return weather.compute_weather_coverage(
        dataset.observations_in_window, dataset.airport_codes, dataset.window
    )


def audit_unmatched_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flight airport codes with no matching weather station and suggest likely corrections."""
    dataset = Dataset(spark, data_dir)
    return weather.find_unmatched_airports(dataset.flights, dataset.current_airports)


def audit_multi_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find multi-day precipitation accumulations, which are excluded from the daily totals."""
    return weather.find_multi_day_totals(Dataset(spark, data_dir).observations)


def audit_reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings revised by the weather service, grouped by their age at first fetch."""
    return weather.count_revisions_by_age(
        airport_readings(Dataset(spark, data_dir).stations)
    )


def plan_missing_weather_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges to refetch for airports with missing precipitation data."""
    dataset = Dataset(spark, data_dir)
    return weather.find_missing_weather_ranges(
        dataset.usable_flights, dataset.observations_in_window, dataset.window
    )


def audit_staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged lines that the warehouse would reject, with rejection reasons."""
    return rejected_lines(_validate_staged_lines(spark, data_dir)).drop("line_text")


def audit_star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys and orphaned foreign keys in each staged star schema."""
    return staged.check_star_integrity(_validate_staged_lines(spark, data_dir))


def _validate_staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_lines(
        Dataset(spark, data_dir).spread("staged_csv_lines", "file_name", "line_no")
    )
