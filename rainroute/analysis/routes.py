"""Route-level and flight-number-level reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainroute.functions.columns import first_matching_label
from rainroute.functions.dates import clock_diff_minutes, is_clock_time, month_start
from rainroute.functions.stats import total
from rainroute.operators.cleaning import drop_null_keys
from rainroute.operators.relational import top_n_per_group
from rainroute.schemas import ROUTE, ROUTE_DAY

# Median absolute deviation (MAD) of a normal distribution, in standard deviations.
_MAD_SCALE_FACTOR = 0.6745


def rank_worst_routes_by_month(
    flights: DataFrame, top_n: int = 10, min_flights: int = 10
) -> DataFrame:
    """Return each month's top routes by weather delay minutes per numbered flight."""
    monthly_routes = (
        flights.groupBy(month_start("fl_date").alias("month_start"), *ROUTE)
        .agg(
            F.count("op_carrier_fl_num").alias("flights"),
            total("weather_delay").alias("weather_minutes"),
        )
        .filter(F.col("flights") >= min_flights)
        .withColumn("minutes_per_flight", F.try_divide("weather_minutes", "flights"))
    )
    ranked = top_n_per_group(
        monthly_routes,
        ["month_start"],
        [F.desc("minutes_per_flight"), F.desc("flights"), *ROUTE],
        top_n,
    )
    return ranked.select(
        "month_start",
        "position",
        *ROUTE,
        "flights",
        "weather_minutes",
        "minutes_per_flight",
    )


def find_anomalous_days(
    facts: DataFrame, min_days: int = 20, min_score: float = 10.0
) -> DataFrame:
    """Find days with unusually high delays for their route, using a modified z-score that is robust to outliers.

    Each route has one fact row per day, so window partition size is bounded by the number of days, not by traffic.
    """
    route_window = Window.partitionBy(*ROUTE)
    delay = F.col("delay_per_flight")
    scored_days = (
        facts.filter((F.col("qty_flights") > 0) & F.isnotnull("sum_delays_arrival"))
        .withColumn(
            "delay_per_flight", F.try_divide("sum_delays_arrival", "qty_flights")
        )
        .withColumns(
            {
                "days": F.count("*").over(route_window),
                "route_median": F.median(delay).over(route_window),
            }
        )
        .withColumn(
            "spread", F.median(F.abs(delay - F.col("route_median"))).over(route_window)
        )
        .withColumn(
            "score",
            F.try_divide(_MAD_SCALE_FACTOR * (delay - F.col("route_median")), "spread"),
        )
    )
    rain_label = first_matching_label(
        {
            "wet": F.greatest("pcpn_dep", "pcpn_arr") > 0,
            "unknown": F.isnull("pcpn_dep") | F.isnull("pcpn_arr"),
            "dry": F.lit(True),
        }
    )
    return scored_days.filter(
        (F.col("days") >= min_days) & (F.col("score") > min_score)
    ).select(
        *ROUTE_DAY,
        "delay_per_flight",
        "route_median",
        "score",
        rain_label.alias("rain"),
    )


def find_schedule_changes(flights: DataFrame) -> DataFrame:
    """Find dates on which a flight's scheduled departure time differs from that of its previous scheduled date."""
    service_key = ["op_carrier", "op_carrier_fl_num", *ROUTE]
    valid_flights = drop_null_keys(flights, service_key).filter(
        is_clock_time(F.col("crs_dep_time"))
    )
    daily_departures = valid_flights.groupBy(*service_key, "fl_date").agg(
        F.min("crs_dep_time").alias("new_time")
    )
    service_window = Window.partitionBy(*service_key).orderBy("fl_date")
    with_previous = daily_departures.select(
        *service_key,
        "fl_date",
        F.lag("fl_date").over(service_window).alias("previous_date"),
        F.lag("new_time").over(service_window).alias("old_time"),
        "new_time",
    )
    old_time = F.col("old_time")
    new_time = F.col("new_time")
    return with_previous.filter(old_time != new_time).withColumn(
        "shift_minutes", clock_diff_minutes(old_time, new_time)
    )
