"""Access to a directory of input tables and the derived DataFrames that most queries share."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rainroute import schemas
from rainroute.date_window import DateWindow
from rainroute.operators import cleaning, dimensions, facts, weather
from rainroute.runtime import files
from rainroute.runtime.session import SMALL_SPLIT_CONFIG, apply_default_settings
from rainroute.sources.station_json import extract_stations, filter_responses_for_window

# Spark config keys for the start and end of the reporting window. The defaults cover four full seasons.
WINDOW_SETTINGS = {
    "spark.rainroute.window.start": "2016-12-01",
    "spark.rainroute.window.end": "2017-11-30",
}

INPUT_TABLES = {
    "flight_records": schemas.FLIGHT,
    "flight_deliveries": schemas.DELIVERY,
    "flight_csv_lines": schemas.FLIGHT_LINE,
    "station_responses": schemas.STATION_RESPONSE,
    "station_archive": schemas.ARCHIVED_STATION,
    "staged_csv_lines": schemas.STAGED_LINE,
}

# Spark's minimum file split size, and the amount of compressed text that justifies a separate task.
_SMALLEST_SPLIT_BYTES = 4 * 2**20
_DENSE_BYTES_PER_TASK = 192 * 2**10


class Dataset:
    """Parquet input tables at ``<folder>/<name>.parquet``. Each property builds its DataFrame on first access.

    If the session has no file split size configured, a small default is applied to limit per-task memory.
    """

    def __init__(
        self, spark: SparkSession, folder: str, window: DateWindow | None = None
    ):
        apply_default_settings(spark, SMALL_SPLIT_CONFIG)
        self.spark = spark
        self.folder = folder
        self.window = window or DateWindow.parse(
            *(spark.conf.get(*setting) for setting in WINDOW_SETTINGS.items())
        )

    @cached_property
    def flight_records(self) -> DataFrame:
        """The bulk extract of flight records, typed but not cleaned."""
        return self._read("flight_records")

    @cached_property
    def flight_deliveries(self) -> DataFrame:
        """Late-arriving and corrected records delivered outside the bulk extract."""
        return self._read("flight_deliveries")

    @cached_property
    def flight_csv_lines(self) -> DataFrame:
        """Raw flight CSV lines, with line numbers."""
        return self._read("flight_csv_lines")

    @cached_property
    def station_responses(self) -> DataFrame:
        """Weather service requests and their raw responses."""
        return self._read("station_responses")

    @cached_property
    def station_archive(self) -> DataFrame:
        """The weather service's full station archive, including non-airport stations."""
        return self._read("station_archive")

    @cached_property
    def staged_csv_lines(self) -> DataFrame:
        """CSV lines staged for loading by previous runs, with line numbers."""
        return self._read("staged_csv_lines")

    @cached_property
    def usable_flights(self) -> DataFrame:
        return cleaning.usable_flights(self.flight_records, self.window)

    @cached_property
    def flights(self) -> DataFrame:
        return cleaning.clean_flights(self.flight_records, self.window)

    @cached_property
    def airport_codes(self) -> DataFrame:
        return dimensions.airport_codes(self.usable_flights)

    @cached_property
    def stations(self) -> DataFrame:
        return extract_stations(self.spread("station_responses", "request_id"))

    @cached_property
    def archived_stations(self) -> DataFrame:
        return weather.archived_stations(self.station_archive)

    @cached_property
    def current_airports(self) -> DataFrame:
        return weather.current_airports(self.stations)

    @cached_property
    def observations(self) -> DataFrame:
        return weather.station_observations(self.stations)

    @cached_property
    def rain(self) -> DataFrame:
        """Daily precipitation per airport, including dates outside the window."""
        return weather.daily_precipitation(self.observations)

    @cached_property
    def observations_in_window(self) -> DataFrame:
        stations = extract_stations(
            filter_responses_for_window(
                self.spread("station_responses", "request_id"), self.window
            )
        )
        return cleaning.filter_to_window(
            weather.station_observations(stations), self.window, "date"
        )

    @cached_property
    def rain_in_window(self) -> DataFrame:
        return weather.daily_precipitation(self.observations_in_window)

    @cached_property
    def route_days(self) -> DataFrame:
        return facts.aggregate_route_day_metrics(self.flights)

    @cached_property
    def facts(self) -> DataFrame:
        return facts.route_day_weather(self.route_days, self.rain_in_window)

    @cached_property
    def departure_weather(self) -> DataFrame:
        return facts.departure_weather(self.flights, self.rain_in_window)

    @cached_property
    def flight_weather(self) -> DataFrame:
        return facts.flight_weather(self.flights, self.rain_in_window)

    def spread(self, table: str, *unique_key: str) -> DataFrame:
        """Read an input table with enough parallelism for processing that is expensive relative to its compressed size.

        Spark reads a small file in one task, so small tables are repartitioned across the available cores. Large
        tables are not shuffled.
        """
        df = self._read(table)
        size_bytes = files.total_bytes(self.spark, self._path(table))
        cores = self.spark.sparkContext.defaultParallelism
        num_tasks = min(cores, size_bytes // _DENSE_BYTES_PER_TASK)
        return (
            df.repartition(num_tasks, *unique_key)
            if num_tasks > 1 and size_bytes < cores * _SMALLEST_SPLIT_BYTES
            else df
        )

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(INPUT_TABLES[table])).parquet(
            self._path(table)
        )

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
