"""The fact table, and joins that enrich flights or route-days with origin and destination precipitation."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainroute.functions.columns import first_matching_label, alias_expressions
from rainroute.functions.flights import STANDARD_THRESHOLDS, Thresholds, delay_measures
from rainroute.functions.rain import rain_state
from rainroute.operators.relational import null_safe_join
from rainroute.runtime.scratch import BROADCAST_BYTES, broadcast_if_small, checkpoint
from rainroute.schemas import ROUTE_DAY

JoinType = Literal["inner", "left"]
RouteEnd = Literal["origin", "dest"]


def aggregate_route_day_metrics(
    flights: DataFrame, thresholds: Thresholds = STANDARD_THRESHOLDS
) -> DataFrame:
    """Aggregate delays, durations, cancellations and diversions of clean flights per route and day."""
    return flights.groupBy(*ROUTE_DAY).agg(*delay_measures(thresholds))


def with_departure_rain(
    df: DataFrame, rain: DataFrame, how: JoinType = "inner"
) -> DataFrame:
    """Add ``pcpn_dep``, the day's precipitation at the origin."""
    return _join_daily_rain(df, rain, "origin", how, pcpn_dep="pcpn")


def with_arrival_rain(
    df: DataFrame,
    rain: DataFrame,
    how: JoinType = "inner",
    airport_key: RouteEnd = "dest",
) -> DataFrame:
    """Add ``pcpn_arr``, the precipitation at the destination on the day of departure."""
    return _join_daily_rain(df, rain, airport_key, how, pcpn_arr="pcpn")


def route_day_weather(
    route_days: DataFrame,
    rain: DataFrame,
    how: JoinType = "inner",
    arrival_key: RouteEnd = "dest",
) -> DataFrame:
    """Build the fact table by joining route-day metrics to origin and destination precipitation.

    An inner join keeps a route-day only if both airports have a row for that day, even one with a null amount.
    ``arrival_key="origin"`` fills both rain columns from the origin, to match fact tables that were built that way.
    """
    return with_arrival_rain(
        with_departure_rain(route_days, rain, how), rain, how, arrival_key
    )


def route_days_with_coverage(route_days: DataFrame, rain: DataFrame) -> DataFrame:
    """Build the fact table, keeping all route-days. ``weather_rows`` indicates which airports had a weather row."""
    joined = _join_daily_rain(
        route_days, rain, "origin", "left", pcpn_dep="pcpn", origin_day="date"
    )
    joined = _join_daily_rain(
        joined, rain, "dest", "left", pcpn_arr="pcpn", dest_day="date"
    )
    has_origin = F.col("origin_day").isNotNull()
    has_dest = F.col("dest_day").isNotNull()
    coverage = {
        "both": has_origin & has_dest,
        "origin_only": has_origin,
        "dest_only": has_dest,
        "neither": F.lit(True),
    }
    return joined.withColumn("weather_rows", first_matching_label(coverage)).drop(
        "origin_day", "dest_day"
    )


def departure_weather(
    flights: DataFrame, rain: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Add ``pcpn_dep`` and the origin's ``rain`` category (wet, dry or unknown) to every flight.

    The rain lookup is materialized first to determine its size. Unless it exceeds ``broadcast_bytes``, it is broadcast
    to avoid shuffling the flights.
    """
    return _with_rain_category(flights, _prepare_rain_lookup(rain, broadcast_bytes))


def flight_weather(
    flights: DataFrame, rain: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Add the ``departure_weather`` columns and ``pcpn_arr`` to every flight."""
    rain = _prepare_rain_lookup(rain, broadcast_bytes)
    enriched = with_arrival_rain(_with_rain_category(flights, rain), rain, "left")
    return enriched.select(*flights.columns, "pcpn_dep", "pcpn_arr", "rain")


def _prepare_rain_lookup(rain: DataFrame, broadcast_bytes: int) -> DataFrame:
    return broadcast_if_small(
        checkpoint(rain.select("faa", "date", "pcpn")), broadcast_bytes
    )


def _with_rain_category(flights: DataFrame, rain: DataFrame) -> DataFrame:
    return with_departure_rain(flights, rain, "left").withColumn(
        "rain", rain_state(F.col("pcpn_dep"))
    )


def _join_daily_rain(
    df: DataFrame, rain: DataFrame, airport_key: RouteEnd, how: JoinType, **aliases: str
) -> DataFrame:
    """Join daily rain on ``airport_key`` and flight date. ``aliases`` maps output names to ``rain`` columns."""
    renamed = rain.select(
        *alias_expressions({airport_key: "faa", "fl_date": "date", **aliases})
    )
    return null_safe_join(df, renamed, [airport_key, "fl_date"], how)
