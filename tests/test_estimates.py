"""Test sketch-based and sample-based estimates against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rainroute.analysis import estimates, queries
from rainroute.dataset import Dataset
from tests.builders import make_flight, make_flights_df
from tests.comparing import assert_same_rows, expected_records, sort_rows


def test_delay_quantiles_are_within_rank_error_tolerance(spark, folder):
    delays = defaultdict(list)
    for row in expected_records(folder, "clean_flights"):
        if row["arr_delay"] is not None:
            delays[row["op_carrier"], row["fl_date"].replace(day=1)].append(
                row["arr_delay"]
            )
    actual = queries.approx_delay_quantiles(spark, folder).collect()
    assert len(actual) == len(delays)
    for carrier, month, num_flights, *quantiles in actual:
        sorted_delays = sorted(delays[carrier, month])
        assert num_flights == len(sorted_delays)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(sorted_delays, value) + 1,
                bisect_right(sorted_delays, value) + 1,
            )
            assert (
                min(abs(rank - probability * num_flights) for rank in ranks)
                <= 0.005 * num_flights + 1
            )


def test_quantiles_sort_nan_last(spark):
    delays = [math.nan] * 5 + [math.inf] * 10 + [1.0] * 85
    quantiles_df = estimates.estimate_delay_quantiles(
        make_flights_df(spark, *(make_flight(arr_delay=delay) for delay in delays))
    )
    assert_same_rows(
        quantiles_df.select("p50", "p90", "p99"), [(1.0, math.inf, math.nan)]
    )


def test_distinct_schedule_counts_are_within_tolerance(spark, folder):
    schedules = defaultdict(set)
    flight_counts = Counter()
    for row in expected_records(folder, "clean_flights"):
        key = row["origin"], row["fl_date"].replace(day=1)
        schedule_columns = (
            "op_carrier",
            "op_carrier_fl_num",
            "dest",
            "crs_dep_time",
            "crs_arr_time",
        )
        schedules[key].add(
            (*(row[name] for name in schedule_columns), row["fl_date"].weekday())
        )
        flight_counts[key] += 1
    actual = queries.approx_distinct_schedules(spark, folder).collect()
    assert {
        (row.origin, row.month_start): row.flights for row in actual
    } == flight_counts
    for row in actual:
        schedules_to_date = [
            schedules[key]
            for key in flight_counts
            if key[0] == row.origin and key[1] <= row.month_start
        ]
        assert row.schedules == pytest.approx(
            len(schedules[row.origin, row.month_start]), rel=0.05, abs=2
        )
        assert row.schedules_to_date == pytest.approx(
            len(set().union(*schedules_to_date)), rel=0.05, abs=2
        )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    base_df = make_flights_df(
        spark,
        make_flight(1, op_carrier_fl_num=0),
        make_flight(36, op_carrier_fl_num=35_000),
    )
    flight_numbers = F.explode(
        F.sequence("op_carrier_fl_num", F.col("op_carrier_fl_num") + 49_999)
    )
    flights_df = base_df.withColumn("op_carrier_fl_num", flight_numbers)
    sketches_df = estimates.build_schedule_sketches(flights_df)
    assert all(len(row.sketch) < 10_000 for row in sketches_df.collect())
    counts = (
        estimates.estimate_distinct_schedules(sketches_df)
        .orderBy("month_start")
        .collect()
    )
    assert [row.schedules_to_date for row in counts] == pytest.approx(
        [50_000, 85_000], rel=0.05
    )


def test_stratified_sample_matches_sampling_rates(spark, folder):
    flights = {
        repr(tuple(row.values())): row
        for row in expected_records(folder, "flight_weather")
    }
    population_keys = {key.replace("-0.0", "0.0") for key in flights}
    sample = sort_rows(queries.sample_flights_by_rain(spark, folder))
    assert len({repr(row[:-1]) for row in sample} & population_keys) == len(sample)
    assert {row[-2:] for row in sample} <= {("wet", 4), ("dry", 20), ("unknown", 20)}
    sample_counts = Counter((row[1], row[-2]) for row in sample)
    for (carrier, rain), size in Counter(
        (row["op_carrier"], row["rain"]) for row in flights.values()
    ).items():
        expected_count = size * (0.25 if rain == "wet" else 0.05)
        assert (
            abs(sample_counts[carrier, rain] - expected_count)
            <= 5 * math.sqrt(expected_count) + 3
        )


def test_sampling_depends_on_seed_not_row_order(spark, awkward_folder):
    flights_df = Dataset(spark, awkward_folder).flight_weather
    for sampling_fn in (estimates.sample_by_rain, estimates.rain_effect_interval):
        baseline = sort_rows(sampling_fn(flights_df))
        assert_same_rows(sampling_fn(flights_df.repartition(7)), baseline)
        assert repr(sort_rows(sampling_fn(flights_df, seed=1))) != repr(baseline)


def test_bootstrap_intervals_match_reference_with_more_resamples(spark, folder):
    totals = defaultdict(lambda: defaultdict(lambda: np.zeros((2, 2))))
    for row in expected_records(folder, "flight_weather"):
        if row["rain"] != "unknown" and None not in (
            row["op_carrier"],
            row["arr_delay"],
        ):
            totals[row["op_carrier"]][row["fl_date"]][int(row["rain"] == "wet")] += (
                row["arr_delay"],
                1,
            )
    daily_totals = {
        carrier: np.array(list(days.values())) for carrier, days in totals.items()
    }
    daily_totals = {
        carrier: days
        for carrier, days in daily_totals.items()
        if (days[:, :, 1] > 0).sum(axis=0).min() >= 30
    }

    def compute_rain_effect(sums: np.ndarray) -> np.ndarray:
        return sums[..., 1, 0] / sums[..., 1, 1] - sums[..., 0, 0] / sums[..., 0, 1]

    actual = queries.bootstrap_rain_effect(spark, folder).collect()
    assert sorted(row.op_carrier for row in actual) == sorted(daily_totals)
    for row in actual:
        days = daily_totals[row.op_carrier]
        resample_weights = np.random.default_rng(0).multinomial(
            len(days), np.full(len(days), 1 / len(days)), 10_000
        )
        low, high = np.percentile(
            compute_rain_effect(np.tensordot(resample_weights, days, 1)), [2.5, 97.5]
        )
        assert (row.days, row.extra_minutes) == pytest.approx(
            (len(days), compute_rain_effect(days.sum(axis=0)))
        )
        assert (row.low, row.high) == pytest.approx(
            (low, high), abs=0.15 * (high - low)
        )
