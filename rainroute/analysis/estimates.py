"""Sketches, samples and confidence intervals. Randomness comes from seeded hashes, so results are reproducible."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainroute.analysis.rain_effects import (
    filter_comparable_flights,
    wet_and_dry_aggregates,
)
from rainroute.functions.columns import deterministic_rand, row_hash
from rainroute.functions.dates import month_start
from rainroute.functions.flights import is_late
from rainroute.functions.stats import ratio_of_sums
from rainroute.operators.dimensions import with_schedule_key
from rainroute.runtime.scratch import checkpoint
from rainroute.schemas import FLIGHT, ROUTE, SCHEDULE_KEY

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 1000

# Log2 of the HyperLogLog bucket count. Each sketch takes about 4 KB, for a standard error near 1%.
_SKETCH_BITS = 13


def estimate_delay_quantiles(flights: DataFrame) -> DataFrame:
    """Estimate arrival delay quantiles per carrier and month. Each estimate is an observed value."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    infinity = F.lit(float("inf"))
    # The sketch cannot order NaN, which sorts above all numbers, so replace it with infinity.
    monthly_stats = (
        flights.filter(F.isnotnull("arr_delay"))
        .groupBy("op_carrier", month_start("fl_date").alias("month_start"))
        .agg(
            F.count("*").alias("flights"),
            F.avg((~F.isnan("arr_delay")).cast("int")).alias("share_of_numbers"),
            F.max(F.nanvl("arr_delay", -infinity)).alias("largest_number"),
            F.percentile_approx(
                F.nanvl("arr_delay", infinity),
                list(probabilities.values()),
                _QUANTILE_ACCURACY,
            ).alias("at"),
        )
    )
    quantiles = (
        F.when(F.col("at")[index] < infinity, F.col("at")[index])
        .when(F.col("share_of_numbers") >= probability, F.col("largest_number"))
        .otherwise(float("nan"))
        .alias(name)
        for index, (name, probability) in enumerate(probabilities.items())
    )
    return monthly_stats.select("op_carrier", "month_start", "flights", *quantiles)


def build_schedule_sketches(flights: DataFrame) -> DataFrame:
    """Count flights and build a mergeable HyperLogLog sketch of distinct schedules per origin and month."""
    monthly_groups = with_schedule_key(flights).groupBy(
        "origin", month_start("fl_date").alias("month_start")
    )
    sketch = F.hll_sketch_agg(row_hash(SCHEDULE_KEY), _SKETCH_BITS)
    return monthly_groups.agg(F.count("*").alias("flights"), sketch.alias("sketch"))


def estimate_distinct_schedules(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct schedule counts using only the sketches."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("origin").orderBy("month_start")
    )
    return sketches.select(
        "origin",
        "month_start",
        "flights",
        F.hll_sketch_estimate("sketch").alias("schedules"),
        F.hll_sketch_estimate(cumulative_sketch).alias("schedules_to_date"),
    )


def find_frequent_late_routes(
    flights: DataFrame, min_share: Fraction = Fraction(2, 1000)
) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all late arrivals.

    The counts are exact: each task shuffles one partial count per route, and a sketch would be no smaller.
    """
    route_counts = (
        flights.filter(is_late())
        .groupBy(*ROUTE)
        .agg(F.count("*").alias("late_flights"))
    )
    counts_with_total = route_counts.withColumn(
        "total_late", route_counts.agg(F.sum("late_flights")).scalar()
    )
    return counts_with_total.filter(
        F.col("late_flights") * min_share.denominator
        >= F.col("total_late") * min_share.numerator
    )


def sample_by_rain(
    flight_weather: DataFrame,
    wet_chance: float = 0.25,
    other_chance: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Draw a stratified sample that oversamples the rarer wet flights. ``weight`` is the inverse sampling rate."""
    rand_value = deterministic_rand(FLIGHT, seed)
    sample_rate = F.when(F.col("rain") == "wet", wet_chance).otherwise(other_chance)
    # The first filter is implied by the second, but uses no weather columns, so Spark pushes it down before any shuffle.
    candidates = flight_weather.filter(rand_value < max(wet_chance, other_chance))
    return candidates.filter(rand_value < sample_rate).withColumn(
        "weight", 1 / sample_rate
    )


def rain_effect_interval(
    departure_weather: DataFrame,
    resamples: int = 1000,
    min_days: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Compute wet minus dry mean delay per carrier, with a 95% bootstrap confidence interval (``low``, ``high``).

    Flights on the same day are correlated, so whole days are resampled. Each day is reduced to four aggregates, so the
    resampling cost is independent of the flight count and each carrier's array is bounded by the number of dates.
    """
    flights = filter_comparable_flights(departure_weather).filter(
        F.isnotnull("op_carrier")
    )
    daily_totals = flights.groupBy("op_carrier", "fl_date").agg(
        *wet_and_dry_aggregates()
    )
    extra_minutes = ratio_of_sums("wet_minutes", "wet_flights") - ratio_of_sums(
        "dry_minutes", "dry_flights"
    )
    carrier_stats = checkpoint(
        daily_totals.groupBy("op_carrier")
        .agg(
            F.count("*").alias("days"),
            extra_minutes.alias("extra_minutes"),
            F.least(
                F.count_if(F.col("wet_flights") > 0),
                F.count_if(F.col("dry_flights") > 0),
            ).alias("rarer_days"),
            F.sort_array(F.collect_list(F.struct(*daily_totals.columns[1:]))).alias(
                "calendar"
            ),
        )
        .filter(F.col("rarer_days") >= min_days)
    )

    # Distribute each carrier's resamples across partitions before exploding them into individual draws.
    num_partitions = min(
        resamples, carrier_stats.sparkSession.sparkContext.defaultParallelism
    )
    day_index = F.pmod(
        F.xxhash64(F.lit(seed), "op_carrier", "resample", "draw"), "days"
    ).cast("int")
    sampled_days = (
        carrier_stats.withColumn(
            "lane", F.explode(F.sequence(F.lit(1), F.lit(num_partitions)))
        )
        .repartition(num_partitions, "op_carrier", "lane")
        .withColumn(
            "resample",
            F.explode(F.sequence("lane", F.lit(resamples), F.lit(num_partitions))),
        )
        .withColumn("draw", F.explode(F.sequence(F.lit(1), "days")))
        .select(
            "op_carrier", "lane", "resample", F.get("calendar", day_index).alias("day")
        )
    )
    bounds = (
        sampled_days.select("op_carrier", "lane", "resample", "day.*")
        .groupBy("op_carrier", "lane", "resample")
        .agg(extra_minutes.alias("resampled"))
        .groupBy("op_carrier")
        .agg(
            F.percentile("resampled", 0.025).alias("low"),
            F.percentile("resampled", 0.975).alias("high"),
        )
    )
    return carrier_stats.select("op_carrier", "days", "extra_minutes").join(
        bounds, "op_carrier"
    )
