"""Precipitation reports: monthly station totals, wet spells and storm detection."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainroute.analysis.airports import join_daily_departures
from rainroute.functions.dates import month_start
from rainroute.functions.geo import floor_to_grid, is_valid_coordinate
from rainroute.functions.rain import (
    STORM_INCHES,
    TRACE,
    parse_hundredths,
    to_hundredths,
    to_inches,
)
from rainroute.functions.stations import coordinates
from rainroute.functions.stats import total
from rainroute.operators.graph import label_components
from rainroute.operators.relational import with_run_start
from rainroute.operators.weather import explode_series
from rainroute.runtime.scratch import checkpoint


def aggregate_monthly_precipitation(stations: DataFrame) -> DataFrame:
    """Compute day counts, total precipitation and the wettest day per station and month."""
    readings = explode_series(stations).withColumn(
        "amount", parse_hundredths(F.col("pcpn"))
    )
    # Order by amount, breaking ties by earliest day. A single numeric key avoids a sort-based aggregation.
    ordering_key = F.col("amount") * 32 - F.dayofmonth("date")
    return readings.groupBy("uid", month_start("date").alias("month_start")).agg(
        F.count("*").alias("days"),
        F.count("amount").alias("numeric_days"),
        F.count_if(F.col("amount") > 0).alias("wet_days"),
        F.count_if(F.col("pcpn") == TRACE).alias("trace_days"),
        to_inches(F.sum("amount")).alias("total_pcpn"),
        to_inches(F.max("amount")).alias("max_pcpn"),
        F.max_by("date", ordering_key).alias("wettest_date"),
    )


def wet_spells(rain: DataFrame, flights: DataFrame) -> DataFrame:
    """Find each airport's runs of consecutive wet days and aggregate its departures over each run."""
    wet_days = with_run_start(rain.filter(F.col("pcpn") > 0), ["faa"], "date")
    return (
        join_daily_departures(
            flights, wet_days.withColumnsRenamed({"faa": "origin", "date": "fl_date"})
        )
        .groupBy(F.col("origin").alias("faa"), F.col("run_start").alias("start_date"))
        .agg(
            F.max("fl_date").alias("end_date"),
            F.count("*").cast("int").alias("days"),
            to_inches(F.sum(to_hundredths(F.col("pcpn")))).alias("total_pcpn"),
            *(
                total(name).alias(name)
                for name in ("flights", "late_flights", "weather_cancellations")
            ),
        )
    )


def detect_storms(stations: DataFrame, min_inches: float = STORM_INCHES) -> DataFrame:
    """Return one row per storm: a connected component of one-degree cell-days where a station recorded heavy rain."""
    valid_stations = stations.withColumns(coordinates(F.col("ll"))).filter(
        is_valid_coordinate(F.col("long"), F.col("lat"))
    )
    gridded_stations = valid_stations.withColumns(
        {"long": floor_to_grid(F.col("long")), "lat": floor_to_grid(F.col("lat"))}
    )
    readings = explode_series(gridded_stations).withColumn(
        "inches", to_inches(parse_hundredths(F.col("pcpn")))
    )
    node_id = _encode_cell_day(
        F.unix_date("date").cast("bigint"), F.col("long"), F.col("lat")
    )
    storm_readings = checkpoint(
        readings.filter(F.col("inches") >= min_inches).select(
            node_id.alias("node"), "date", "long", "lat", "uid", "inches"
        )
    )

    nodes = storm_readings.select("node").distinct()
    forward_offsets = [
        offset
        for shift in product((-1, 0, 1), repeat=3)
        if (offset := _encode_cell_day(*shift)) > 0
    ]
    edges = (
        nodes.select(
            F.col("node").alias("source"),
            F.explode(F.lit(forward_offsets)).alias("step"),
        )
        .select("source", (F.col("source") + F.col("step")).alias("target"))
        .join(nodes.toDF("target"), "target", "left_semi")
    )
    start_aggs = {
        f"start_{name}": F.min_by(name, "node") for name in ("date", "long", "lat")
    }
    return (
        label_components(storm_readings, edges)
        .groupBy("component")
        .agg(
            *(expr.alias(name) for name, expr in start_aggs.items()),
            F.max("date").alias("end_date"),
            F.count_distinct("node").alias("cell_days"),
            F.count_distinct("uid").alias("stations"),
            F.max("inches").alias("max_pcpn"),
        )
        .drop("component")
    )


def _encode_cell_day(
    day: Column | int, long: Column | int, lat: Column | int
) -> Column | int:
    """Pack day, longitude and latitude into one sortable integer. Padding prevents wraparound at the grid edges."""
    return (day * 512 + long) * 256 + lat
