"""Entry points that run each report on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from rainroute.analysis import (
    airports,
    correlations,
    estimates,
    network,
    precipitation,
    rain_effects,
    routes,
)
from rainroute.dataset import Dataset
from rainroute.operators.weather import archived_stations
from rainroute.plans.star import build_star, run_sql
from rainroute.runtime.scratch import land, new_scratch_path

WEEKLY_STATE_REPORT = """
WITH states AS (
    SELECT faa, min(state) AS state FROM airports GROUP BY faa
), launches AS (
    SELECT first_flight_in_ds, origin, dest, count(*) AS schedules FROM flights GROUP BY ALL
)
SELECT
    dates.year,
    dates.week_of_year,
    states.state,
    count(*) AS route_days,
    sum(facts.qty_flights) AS qty_flights,
    sum(facts.count_weather_canc) AS count_weather_canc,
    count_if(facts.pcpn_dep > 0) AS wet_route_days,
    coalesce(sum(launches.schedules), 0) AS new_schedules
FROM final_dataset AS facts
LEFT JOIN launches
    ON launches.first_flight_in_ds = facts.fl_date AND launches.origin = facts.origin AND launches.dest = facts.dest
JOIN dates ON dates.fl_date <=> facts.fl_date
LEFT JOIN states ON states.faa <=> facts.origin
GROUP BY ALL
"""


def star_sql_report(
    spark: SparkSession, folder: str, statement: str = WEEKLY_STATE_REPORT
) -> DataFrame:
    """Run SQL that references the four star schema tables by name. Defaults to a weekly report per state."""
    data = Dataset(spark, folder)
    return run_sql(
        build_star(data.flight_records, data.observations_in_window, data.window),
        statement,
    )


# Correlations


def rain_correlation_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate precipitation with delays and weather cancellations per airport, as origin and as destination."""
    return correlations.correlate_by_airport(Dataset(spark, folder).facts)


def rain_correlation_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each carrier's arrival delay with origin and destination precipitation."""
    return correlations.correlate_by_carrier(Dataset(spark, folder).flight_weather)


def rain_rank_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rank correlation of precipitation and delay, which is robust to outliers in either."""
    return correlations.correlate_by_rank(Dataset(spark, folder).flight_weather)


def lagged_rain_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each airport's precipitation with its delays on the same and following days."""
    data = Dataset(spark, folder)
    return correlations.correlate_by_lag(data.flights, data.rain)


# Wet vs. dry days


def rain_effect_by_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Compare delays on wet and dry days by month and weekday, with all subtotals."""
    return rain_effects.aggregate_by_calendar(Dataset(spark, folder).departure_weather)


def rain_effect_by_place(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the impact of rain by location and elevation of the departure airport."""
    data = Dataset(spark, folder)
    return rain_effects.aggregate_by_location(data.facts, data.current_airports)


def rain_band_delay_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate delays and disruptions by origin and destination rain band."""
    return rain_effects.build_rain_band_matrix(Dataset(spark, folder).facts)


def cancellations_by_rain_band(spark: SparkSession, folder: str) -> DataFrame:
    """Count each carrier's cancellations by reason code and by the rain band of the wetter endpoint."""
    return rain_effects.count_cancellations_by_band(
        Dataset(spark, folder).flight_weather
    )


def matched_wet_dry_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the extra delay from rain by comparing matched wet and dry flights."""
    return rain_effects.compare_matched_flights(
        Dataset(spark, folder).departure_weather
    )


def heavy_rain_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise delays and cancellations from three days before to three days after at least an inch of rain."""
    data = Dataset(spark, folder)
    return rain_effects.compute_storm_recovery(data.flights, data.rain)


def delay_percentiles_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact arrival delay percentiles per departure airport, on wet and dry days."""
    return rain_effects.compute_delay_percentiles(
        Dataset(spark, folder).departure_weather
    )


def delay_cause_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each carrier's delay minutes by cause, on wet and dry days."""
    return rain_effects.compute_delay_cause_shares(
        Dataset(spark, folder).departure_weather
    )


def departure_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate delays by scheduled departure hour, on wet and dry days."""
    return rain_effects.aggregate_by_departure_hour(
        Dataset(spark, folder).departure_weather
    )


# Airports and routes


def delay_dashboard_rollup(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Write monthly metrics with state, month and grand totals, overwriting any previous output."""
    data = Dataset(spark, folder)
    output_path = output_path or new_scratch_path(spark, "dashboard")
    rollup = airports.build_dashboard_rollup(data.facts, data.current_airports)
    rollup.write.parquet(output_path, mode="overwrite")
    return spark.read.schema(rollup.schema).parquet(output_path)


def airport_day_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise departures, arrivals, delays, weather cancellations and precipitation per airport and day."""
    data = Dataset(spark, folder)
    return airports.summarise_airport_days(data.flights, data.rain_in_window)


def rolling_airport_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each airport's delays and precipitation over a trailing seven-day window."""
    data = Dataset(spark, folder)
    return airports.compute_rolling_week_stats(data.flights, data.rain)


def worst_routes_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten routes with the highest weather delay per flight in each month."""
    return routes.rank_worst_routes_by_month(Dataset(spark, folder).flights)


def route_day_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find days when a route performed unusually poorly, and report whether it rained."""
    return routes.find_anomalous_days(Dataset(spark, folder).facts)


def schedule_retimings(spark: SparkSession, folder: str) -> DataFrame:
    """Find changes in scheduled departure time for each flight number."""
    return routes.find_schedule_changes(Dataset(spark, folder).usable_flights)


# Precipitation


def monthly_station_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly precipitation for every archived station."""
    return precipitation.aggregate_monthly_precipitation(
        archived_stations(Dataset(spark, folder).spread("station_archive", "uid"))
    )


def wet_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find each airport's runs of consecutive wet days, with their late flights and weather cancellations."""
    data = Dataset(spark, folder)
    return precipitation.wet_spells(data.rain, data.flights)


def storm_footprints(spark: SparkSession, folder: str) -> DataFrame:
    """Detect storms by clustering heavy rain readings from all archived stations in space and time."""
    return precipitation.detect_storms(Dataset(spark, folder).archived_stations)


# Route network


def airport_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each airport's PageRank in the route network."""
    return network.compute_airport_pagerank(Dataset(spark, folder).flights)


def route_reach_from_hub(spark: SparkSession, folder: str) -> DataFrame:
    """Find the shortest distance from the busiest hub to every airport, in legs and in scheduled minutes."""
    return network.find_shortest_paths_from_hub(Dataset(spark, folder).flights)


def weather_disruption_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster airport-days that are connected by weather cancellations."""
    return network.find_disruption_clusters(Dataset(spark, folder).flights)


# Estimates


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate arrival delay quantiles per carrier and month."""
    return estimates.estimate_delay_quantiles(Dataset(spark, folder).flights)


def approx_distinct_schedules(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly and cumulative distinct schedule counts per airport from stored monthly sketches."""
    sketches = land(
        estimates.build_schedule_sketches(Dataset(spark, folder).flights),
        new_scratch_path(spark, "sketches"),
    )
    return estimates.estimate_distinct_schedules(sketches)


def approx_frequent_late_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the routes that account for the most late arrivals."""
    return estimates.find_frequent_late_routes(Dataset(spark, folder).flights)


def sample_flights_by_rain(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a weighted research sample of flights that oversamples the rarer wet days."""
    return estimates.sample_by_rain(Dataset(spark, folder).flight_weather)


def bootstrap_rain_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each carrier's extra delay on wet days, with a bootstrap confidence interval."""
    return estimates.rain_effect_interval(Dataset(spark, folder).departure_weather)
