"""Correlations of precipitation with flight delays and cancellations."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainroute.functions.columns import explode_records
from rainroute.functions.stats import correlation, slope, total
from rainroute.operators.ranking import with_centred_rank
from rainroute.runtime.scratch import checkpoint


def correlate_by_airport(facts: DataFrame) -> DataFrame:
    """Correlate rain with per-flight delay and weather cancellations for each airport, as origin and as destination."""
    roles = explode_records(
        {"airport": F.col("origin"), "role": "departure", "pcpn": F.col("pcpn_dep")},
        {"airport": F.col("dest"), "role": "arrival", "pcpn": F.col("pcpn_arr")},
    )
    observations = facts.filter(F.col("qty_flights") > 0).select(
        roles,
        F.try_divide("sum_delays_arrival", "qty_flights").alias("delay"),
        F.try_divide("count_weather_canc", "qty_flights").alias("cancelled"),
    )
    pcpn = F.col("pcpn")
    return (
        observations.filter(pcpn.isNotNull())
        .groupBy("airport", "role")
        .agg(
            F.count("*").alias("route_days"),
            correlation(pcpn, F.col("delay")).alias("corr_delay"),
            correlation(pcpn, F.col("cancelled")).alias("corr_cancel"),
        )
    )


def filter_known_delay_and_rain(flight_weather: DataFrame) -> DataFrame:
    """Keep flights with non-null arrival delay, origin precipitation and destination precipitation."""
    return flight_weather.filter(
        F.isnotnull("arr_delay") & F.isnotnull("pcpn_dep") & F.isnotnull("pcpn_arr")
    )


def correlate_by_carrier(flight_weather: DataFrame) -> DataFrame:
    """Correlate arrival delay with origin and destination precipitation for each carrier."""
    delay = F.col("arr_delay")
    origin_pcpn = F.col("pcpn_dep")
    dest_pcpn = F.col("pcpn_arr")
    return (
        filter_known_delay_and_rain(flight_weather)
        .groupBy("op_carrier")
        .agg(
            F.count("*").alias("flights"),
            F.avg(delay).alias("mean_delay"),
            correlation(origin_pcpn, delay).alias("corr_dep"),
            correlation(dest_pcpn, delay).alias("corr_arr"),
            slope(delay, origin_pcpn).alias("minutes_per_inch"),
        )
    )


def correlate_by_rank(flight_weather: DataFrame) -> DataFrame:
    """Compute the exact Spearman correlation for each pair of precipitation and delay columns.

    Flights are pre-aggregated into counts per value combination, so only the aggregated rows are ranked.
    """
    pair_keys = ["rain_column", "delay_column"]
    pairs = [
        dict(zip(pair_keys, columns))
        for columns in product(("pcpn_dep", "pcpn_arr"), ("dep_delay", "arr_delay"))
    ]
    values = explode_records(
        *(
            {**pair, "x": F.col(pair["rain_column"]), "y": F.col(pair["delay_column"])}
            for pair in pairs
        )
    )
    non_null_df = flight_weather.select(values).filter(
        F.isnotnull("x") & F.isnotnull("y")
    )
    value_counts = checkpoint(
        non_null_df.groupBy(*pair_keys, "x", "y").agg(F.count("*").alias("rows"))
    )
    ranked_df = with_centred_rank(
        value_counts, pair_keys, {"x": "x_rank", "y": "y_rank"}
    )

    row_count = F.col("rows")
    x = F.col("x_rank")
    y = F.col("y_rank")
    rho = F.try_divide(
        F.sum(row_count * x * y),
        F.sqrt(F.sum(row_count * x * x) * F.sum(row_count * y * y)),
    )
    all_pairs = value_counts.sparkSession.range(1, numPartitions=1).select(
        explode_records(*pairs)
    )
    return (
        ranked_df.unionByName(all_pairs, allowMissingColumns=True)
        .groupBy(*pair_keys)
        .agg(total(row_count).alias("flights"), rho.alias("rho"))
    )


def correlate_by_lag(
    flights: DataFrame, rain: DataFrame, max_lag_days: int = 3
) -> DataFrame:
    """Correlate each airport's mean daily delay with precipitation lagged by 0 to ``max_lag_days`` days."""
    delays = (
        flights.filter(F.isnotnull("arr_delay"))
        .groupBy("origin", "fl_date")
        .agg(F.avg("arr_delay").alias("delay"))
    )
    lagged_rain = (
        rain.filter(F.isnotnull("pcpn"))
        .withColumn("lag_days", F.explode(F.lit(list(range(max_lag_days + 1)))))
        .select(
            F.col("faa").alias("origin"),
            F.date_add("date", "lag_days").alias("fl_date"),
            "lag_days",
            "pcpn",
        )
    )
    return (
        delays.join(lagged_rain, ["origin", "fl_date"])
        .groupBy("origin", "lag_days")
        .agg(
            F.count("*").alias("days"),
            correlation(F.col("pcpn"), F.col("delay")).alias("correlation"),
        )
    )
