"""Tests for the star schema, using a dataset small enough to verify by hand."""

import math

import pytest

from rainroute import schemas
from rainroute.date_window import DateWindow
from rainroute.functions.flights import Thresholds
from rainroute.operators.cleaning import clean_flights, preview_flights
from rainroute.operators.facts import aggregate_route_day_metrics
from rainroute.plans.star import build_star, run_sql
from tests.builders import (
    day,
    make_flight,
    make_flights_df,
    make_observations_df,
    make_rain_df,
    make_response,
    station,
)
from tests.comparing import assert_same_rows

THREE_DAYS = DateWindow(day(1), day(3))
NULL_ARRIVAL_FIELDS = {"arr_delay": None, "actual_elapsed_time": None}


@pytest.fixture(scope="module")
def reports(spark):
    flight_at_thresholds = make_flight(arr_delay=30, actual_elapsed_time=115)
    zero_scheduled_duration = make_flight(
        3, "CCC", "AAA", arr_delay=5, crs_elapsed_time=0, actual_elapsed_time=50
    )
    return make_flights_df(
        spark,
        flight_at_thresholds,
        flight_at_thresholds,
        make_flight(
            op_carrier_fl_num=11,
            arr_delay=31,
            actual_elapsed_time=116,
            weather_delay=12,
        ),
        make_flight(op_carrier_fl_num=None, arr_delay=-11, actual_elapsed_time=90),
        make_flight(
            op_carrier_fl_num=12,
            cancelled=1,
            cancellation_code="B",
            **NULL_ARRIVAL_FIELDS
        ),
        make_flight(
            2, "BBB", "CCC", diverted=1, crs_elapsed_time=120, **NULL_ARRIVAL_FIELDS
        ),
        zero_scheduled_duration,
        {**zero_scheduled_duration, "distance": 2},
        make_flight(3, "AAA", "ZZZ"),
        make_flight(2, None, "CCC"),
        make_flight(4),
    )


@pytest.fixture(scope="module")
def observations(spark):
    stations = [
        station(1, "AAA", "0.10", "T", "0.00"),
        station(2, "BBB", "1.20", "0.40", "M"),
        station(3, "CCC", "M", "0.25", "0.05", sids=["XY 32", "CCC 3"], ll=[]),
        station(4, "ZZZ", "9.99", "9.99", "9.99", sids=["10004 1"]),
        station(5, "NOF", "9.99", "9.99", "9.99"),
    ]
    return make_observations_df(spark, make_response(1, *stations))


@pytest.fixture(scope="module")
def star(reports, observations):
    return build_star(reports, observations, THREE_DAYS)


def test_builds_fact_table(star):
    assert dict(star["final_dataset"].dtypes) == schemas.FACT
    assert_same_rows(
        star["final_dataset"],
        [
            (
                day(1),
                "AAA",
                "BBB",
                50,
                12,
                3,
                400,
                321,
                0.8025,
                1,
                0,
                1,
                1,
                1,
                0.10,
                1.20,
            ),
            (
                day(2),
                "BBB",
                "CCC",
                None,
                None,
                1,
                120,
                None,
                None,
                0,
                1,
                0,
                0,
                0,
                0.40,
                0.25,
            ),
            (
                day(3),
                "CCC",
                "AAA",
                10,
                None,
                2,
                0,
                100,
                None,
                0,
                0,
                0,
                0,
                0,
                0.05,
                0.00,
            ),
        ],
    )


def test_builds_dimension_tables(star):
    expected_dates = [
        (day(1), 2017, 1, 1, 52, 6),
        (day(2), 2017, 1, 2, 1, 0),
        (day(3), 2017, 1, 3, 1, 1),
    ]
    assert_same_rows(star["dates"], expected_dates)
    assert_same_rows(
        star["airports"].select("faa", "long"),
        [("AAA", -90), ("BBB", -90), ("CCC", None)],
    )
    assert star["flights"].count() == 7


def test_arrival_precipitation_can_use_origin_as_join_key(reports, observations):
    facts_df = build_star(reports, observations, THREE_DAYS, arrival_key="origin")[
        "final_dataset"
    ]
    expected = [
        ("BBB", 0.10, 0.10),
        ("CCC", 0.40, 0.40),
        ("AAA", 0.05, 0.05),
        ("ZZZ", 0.0, 0.0),
    ]
    assert_same_rows(facts_df.select("dest", "pcpn_dep", "pcpn_arr"), expected)


def test_thresholds_are_configurable(reports):
    metrics_df = aggregate_route_day_metrics(
        clean_flights(reports, DateWindow(day(1), day(1))), Thresholds(29, 1.1, "'")
    )
    assert_same_rows(
        metrics_df.select(
            "delays_above_30", "delays_above_15perc", "count_weather_canc"
        ),
        [(2, 2, 0)],
    )


def test_cleaning_is_idempotent_and_ignores_duplicates_and_row_order(reports):
    cleaned_df = clean_flights(reports, THREE_DAYS)
    assert cleaned_df.count() == 8
    assert_same_rows(clean_flights(cleaned_df, THREE_DAYS), cleaned_df)
    assert_same_rows(
        clean_flights(reports.union(reports).repartition(5), THREE_DAYS), cleaned_df
    )


def test_preview_finds_distinct_rows_after_many_duplicates(spark):
    reports = make_flights_df(
        spark, *[make_flight()] * 500, make_flight(2), make_flight(3), make_flight(9)
    ).coalesce(1)
    assert_same_rows(
        preview_flights(reports, THREE_DAYS).select("fl_date"),
        [(day(1),), (day(2),), (day(3),)],
    )


def test_nan_delays_are_deduplicated_and_exceed_threshold(spark):
    reports = make_flights_df(
        spark,
        make_flight(arr_delay=math.nan),
        make_flight(arr_delay=-math.nan),
        make_flight(arr_delay=1),
    )
    metrics_df = aggregate_route_day_metrics(clean_flights(reports, THREE_DAYS))
    assert_same_rows(
        metrics_df.select("qty_flights", "delays_above_30", "sum_delays_arrival"),
        [(2, 1, math.nan)],
    )


def test_run_sql_resolves_tables_by_name(star):
    statement = "SELECT name, day_of_week FROM final_dataset JOIN dates USING (fl_date) JOIN airports ON faa = dest"
    assert_same_rows(
        run_sql(star, statement), [("FIELD 2", 6), ("FIELD 3", 0), ("FIELD 1", 1)]
    )


def test_precipitation_is_exact_sum_of_latest_revisions_per_airport(spark):
    rain_df = make_rain_df(
        spark,
        make_response(
            9,
            station(1, "AAA", "5.00", "5.00", "5.00", "5.00"),
            station(2, "AAA", "0.20"),
            fetched_on=50,
        ),
        make_response(1, station(1, "AAA", "0.10", "6.00", "6.00"), fetched_on=60),
        make_response(
            2,
            station(1, "AAA", "7.00", "0.70"),
            station(1, "AAA", None),
            first=2,
            fetched_on=60,
        ),
    )
    actual = {row.date: (row.pcpn, row.stations) for row in rain_df.collect()}
    assert actual == {
        day(1): (0.3, 2),
        day(2): (None, 1),
        day(3): (0.7, 1),
        day(4): (5.0, 1),
    }
