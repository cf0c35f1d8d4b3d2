"""The three dimensions of the star schema.

Duplicate flight records do not affect them, so they can be built from usable flights without deduplicating first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainroute.functions.dates import calendar_parts, week_parts
from rainroute.operators.relational import distinct_projection, first_last_seen
from rainroute.operators.weather import restrict_to_airports
from rainroute.schemas import AIRPORT, ROUTE, SCHEDULE_KEY


def airport_codes(flights: DataFrame) -> DataFrame:
    """Return each distinct origin or destination ``code`` using a single scan."""
    return flights.select(F.explode(F.array(*ROUTE)).alias("code")).distinct()


def with_schedule_key(flights: DataFrame) -> DataFrame:
    """Add the columns that, together with the route and scheduled times, identify a recurring flight."""
    return flights.withColumns(
        {
            "carrier": F.col("op_carrier"),
            "fl_num": F.col("op_carrier_fl_num"),
            "weekday": F.weekday("fl_date"),
        }
    )


def build_schedule_dimension(flights: DataFrame) -> DataFrame:
    """Return each recurring flight with the first and last date on which it appears."""
    return first_last_seen(
        with_schedule_key(flights),
        SCHEDULE_KEY,
        "fl_date",
        first="first_flight_in_ds",
        last="last_flight_in_ds",
    )


def merge_schedules(schedules: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge schedule batches into one row per schedule key, with the overall date range and any ``extra_aggs``."""
    return schedules.groupBy(*SCHEDULE_KEY).agg(
        F.min("first_flight_in_ds").alias("first_flight_in_ds"),
        F.max("last_flight_in_ds").alias("last_flight_in_ds"),
        *extra_aggs,
    )


def build_date_dimension(flights: DataFrame) -> DataFrame:
    """Calendar attributes of the days that have flights."""
    return distinct_projection(flights, ["fl_date"]).withColumns(
        calendar_parts("fl_date") | week_parts("fl_date")
    )


def build_airport_dimension(observations: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the distinct station metadata for the given airports.

    ``faa`` is not unique: stations that share a code, or that were renamed or moved, produce multiple rows.
    """
    return restrict_to_airports(distinct_projection(observations, list(AIRPORT)), codes)
