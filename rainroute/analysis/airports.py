"""Airport-level reports. Flights are pre-aggregated by day so that hubs do not skew window partitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainroute.functions.columns import explode_records
from rainroute.functions.dates import month_start
from rainroute.functions.flights import is_cancelled, is_late, is_weather_cancellation
from rainroute.functions.rain import to_hundredths, to_inches
from rainroute.functions.stats import ratio_of_sums, total
from rainroute.operators.relational import null_safe_join, subtotals
from rainroute.runtime.scratch import broadcast_if_small, checkpoint
from rainroute.schemas import ROUTE_DAY


def aggregate_daily_departures(flights: DataFrame) -> DataFrame:
    """Aggregate flights into additive measures per origin and day."""
    return flights.groupBy("origin", "fl_date").agg(
        F.count("*").alias("flights"),
        F.sum("arr_delay").alias("delay_minutes"),
        F.count("arr_delay").alias("known_delays"),
        F.count_if(is_late()).alias("late_flights"),
        F.count_if(is_cancelled()).alias("cancellations"),
        F.count_if(is_weather_cancellation()).alias("weather_cancellations"),
    )


def join_daily_departures(flights: DataFrame, airport_days: DataFrame) -> DataFrame:
    """Left join the ``aggregate_daily_departures`` totals on ``origin`` and ``fl_date``; null for days without flights.

    If ``airport_days`` is small enough to broadcast, Spark filters out unmatched flights before the cleaning shuffle.
    """
    join_keys = ["origin", "fl_date"]
    airport_days = checkpoint(airport_days)
    matched_flights = null_safe_join(
        flights,
        broadcast_if_small(airport_days.select(*join_keys)),
        join_keys,
        "left_semi",
    )
    return airport_days.join(
        aggregate_daily_departures(matched_flights), join_keys, "left"
    )


def summarise_airport_days(flights: DataFrame, rain: DataFrame) -> DataFrame:
    """Summarise departures, arrivals, delays, weather cancellations and precipitation per airport and day."""
    route_days = flights.groupBy(*ROUTE_DAY).agg(
        F.count("*").alias("flights"),
        F.sum("dep_delay").alias("dep_minutes"),
        F.count("dep_delay").alias("dep_known"),
        F.sum("arr_delay").alias("arr_minutes"),
        F.count("arr_delay").alias("arr_known"),
        F.count_if(is_weather_cancellation()).alias("cancelled"),
    )
    endpoints = explode_records(
        {"airport": F.col("origin"), "leaves": True},
        {"airport": F.col("dest"), "leaves": False},
    )
    departure_cols = {
        name: F.when(F.col("leaves"), F.col(name)) for name in route_days.columns
    }
    arrival_cols = {
        name: F.when(~F.col("leaves"), F.col(name)) for name in route_days.columns
    }
    airport_days = (
        route_days.select("*", endpoints)
        .groupBy("airport", "fl_date")
        .agg(
            total(departure_cols["flights"]).alias("departures"),
            total(arrival_cols["flights"]).alias("arrivals"),
            ratio_of_sums(
                departure_cols["dep_minutes"], departure_cols["dep_known"]
            ).alias("mean_dep_delay"),
            ratio_of_sums(arrival_cols["arr_minutes"], arrival_cols["arr_known"]).alias(
                "mean_arr_delay"
            ),
            total(departure_cols["cancelled"]).alias("weather_cancellations"),
            F.count(departure_cols["dest"]).alias("destinations"),
        )
    )
    rain = rain.select(
        F.col("faa").alias("airport"), F.col("date").alias("fl_date"), "pcpn"
    )
    return airport_days.join(rain, ["airport", "fl_date"], "left")


def compute_rolling_week_stats(flights: DataFrame, rain: DataFrame) -> DataFrame:
    """Compute trailing seven-day delay and precipitation statistics for each airport-day with departures."""
    daily_rain = rain.select(
        F.col("faa").alias("origin"),
        F.col("date").alias("fl_date"),
        to_hundredths(F.col("pcpn")).alias("hundredths"),
    )
    week_window = (
        Window.partitionBy("origin").orderBy(F.unix_date("fl_date")).rangeBetween(-6, 0)
    )
    daily_stats = aggregate_daily_departures(flights).unionByName(
        daily_rain, allowMissingColumns=True
    )
    sums = {
        name: F.sum(name).over(week_window)
        for name in ("flights", "delay_minutes", "known_delays", "late_flights")
    }
    rolling_stats = daily_stats.select(
        "origin",
        "fl_date",
        sums["flights"].alias("flights_7d"),
        F.try_divide(sums["delay_minutes"], sums["known_delays"]).alias(
            "mean_delay_7d"
        ),
        F.try_divide(sums["late_flights"], sums["flights"]).alias("late_share_7d"),
        to_inches(F.sum("hundredths").over(week_window)).alias("pcpn_7d"),
        F.isnotnull("flights").alias("has_flights"),
    )
    return rolling_stats.filter("has_flights").drop("has_flights")


def build_dashboard_rollup(facts: DataFrame, airports: DataFrame) -> DataFrame:
    """Roll up monthly metrics per origin to state, month and grand totals. ``airports`` must have one row per code."""
    states = airports.select(F.col("faa").alias("origin"), "state")
    enriched_facts = null_safe_join(facts, states, ["origin"], "left").withColumn(
        "month_start", month_start("fl_date")
    )
    grouping_sets = {
        "airport": ["month_start", "state", "origin"],
        "state": ["month_start", "state"],
        "month": ["month_start"],
        "all": [],
    }
    measures = {
        "route_days": F.lit(1),
        "wet_route_days": F.when(F.col("pcpn_dep") > 0, 1),
        "flights": F.col("qty_flights"),
        "late_flights": F.col("delays_above_30"),
        "weather_cancellations": F.col("count_weather_canc"),
        "weather_minutes": F.col("sum_delays_weather"),
        "actual": F.col("actual_el_time"),
        "scheduled": F.col("scheduled_el_time"),
    }
    return (
        subtotals(enriched_facts, grouping_sets, measures)
        .fillna(0, ["route_days", "wet_route_days"])
        .withColumn("actual_vs_sch_time", F.try_divide("actual", "scheduled"))
        .drop("actual", "scheduled")
    )
