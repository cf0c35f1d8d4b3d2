"""Transform undated series of station readings into daily precipitation per airport.

Each stage is derived from the previous one:

- *stations*: one row per station entry, with ``sdate`` and its series in ``data``
- *readings*: one row per entry and day, so overlapping responses produce duplicate days
- *observations*: the latest reading per station and day
- *daily rain*: the total per airport and day
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainroute.functions.columns import alias_columns
from rainroute.functions.dates import calendar_labels, calendar_parts
from rainroute.functions.rain import parse_hundredths, to_inches
from rainroute.functions.stations import (
    airport_code,
    coordinates,
    concat_identifiers,
    reading_text,
)
from rainroute.operators.relational import (
    with_columns_evaluated_once,
    null_safe_join,
    latest_per_key,
    top_n_per_group,
)
from rainroute.schemas import AIRPORT

# Sort keys that order revisions from oldest to latest. ``entry`` is the position within the response.
REVISION_ORDER = ("fetched_at", "request_id", "entry")


def archived_stations(archive: DataFrame) -> DataFrame:
    """Reshape the weather service's archive to match the station schema of a response."""
    return archive.select("uid", "sdate", "meta.*", F.col("readings").alias("data"))


def with_station_location(stations: DataFrame) -> DataFrame:
    """Add the ``faa``, ``long`` and ``lat`` columns."""
    return with_columns_evaluated_once(
        stations, faa=airport_code(F.col("sids"))
    ).withColumns(coordinates(F.col("ll")))


def filter_airport_stations(stations: DataFrame) -> DataFrame:
    """Add location columns and keep the stations that have an ID and an airport code."""
    return with_station_location(stations).filter(
        F.col("uid").isNotNull() & F.col("faa").isNotNull()
    )


def restrict_to_airports(df: DataFrame, airport_codes: DataFrame) -> DataFrame:
    """Keep the rows whose ``faa`` matches a ``code`` in ``airport_codes``."""
    return null_safe_join(
        df, airport_codes.select(F.col("code").alias("faa")), ["faa"], "left_semi"
    )


def explode_series(stations: DataFrame) -> DataFrame:
    """Explode each series into one row per reading, with its ``offset``, ``date`` and raw value in ``pcpn``.

    The date is derived from the array index, so no sort or shuffle is needed. A station without a series
    yields one null reading on its start date.
    """
    readings = stations.select(
        "*", F.posexplode_outer("data").alias("offset", "reading")
    ).drop("data")
    offset = F.coalesce("offset", F.lit(0))
    columns = {
        "offset": offset,
        "date": F.date_add("sdate", offset),
        "pcpn": reading_text(F.col("reading")),
    }
    return readings.withColumns(columns).drop("reading")


def numbered_readings(stations: DataFrame) -> DataFrame:
    """Return each station's readings with a 1-based ``row_id``, date and calendar labels."""
    return explode_series(stations).select(
        "uid",
        (F.col("offset") + 1).alias("row_id"),
        "date",
        *alias_columns(calendar_labels("date")),
        "pcpn"
    )


def airport_readings(stations: DataFrame) -> DataFrame:
    """Return the airport station readings from all responses, with their revision columns."""
    return explode_series(filter_airport_stations(stations)).select(
        "uid", *AIRPORT, "date", "pcpn", *REVISION_ORDER
    )


def newest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest revision per station and day, even if it replaces an amount with a missing value."""
    return top_n_per_group(
        readings, ["uid", "date"], [F.desc(name) for name in REVISION_ORDER], 1
    ).drop("position")


def station_observations(stations: DataFrame) -> DataFrame:
    """Return the latest reading per airport station and day, with station metadata from the same response."""
    return build_observations(airport_readings(stations))


def build_observations(readings: DataFrame) -> DataFrame:
    calendar_columns = {**calendar_parts("date"), "day_of_year": F.dayofyear("date")}
    return newest_readings(readings).select(
        "uid", *AIRPORT, "date", *alias_columns(calendar_columns), "pcpn"
    )


def daily_precipitation(observations: DataFrame) -> DataFrame:
    """Sum precipitation in inches across stations per airport and day. The total is null if no reading is numeric."""
    amounts = observations.select(
        "faa", "date", parse_hundredths(F.col("pcpn")).alias("amount")
    )
    return amounts.groupBy("faa", "date").agg(
        to_inches(F.sum("amount")).alias("pcpn"),
        F.count("*").alias("stations"),
        F.count("amount").alias("numeric_readings"),
    )


def newest_descriptions(descriptions: DataFrame) -> DataFrame:
    """Return one row per airport code from its latest response, breaking ties by lowest station ID."""
    order_by = ["fetched_at", "request_id", F.bitwise_not("uid"), "entry"]
    return latest_per_key(
        descriptions.select(*AIRPORT, "uid", *REVISION_ORDER), ["faa"], order_by
    )


def current_airports(stations: DataFrame) -> DataFrame:
    """Return the current metadata for each airport. Unlike the airport dimension, it never causes join fan-out."""
    return newest_descriptions(filter_airport_stations(stations))


def station_identifiers(stations: DataFrame, airport_codes: DataFrame) -> DataFrame:
    """Return each station's identifiers and location, and whether its airport is in ``airport_codes``."""
    served_airports = airport_codes.select(
        F.col("code").alias("faa"), F.lit(True).alias("flown")
    )
    return null_safe_join(
        with_station_location(stations), served_airports, ["faa"], "left"
    ).select(
        "uid",
        concat_identifiers(F.col("sids")).alias("sids_string"),
        "faa",
        "long",
        "lat",
        F.col("flown").isNotNull().alias("has_flights"),
    )
