"""Test the physical plan properties required to run at scale."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainroute import catalog
from rainroute.audits.weather import find_missing_weather_ranges
from rainroute.dataset import Dataset
from rainroute.operators.facts import flight_weather
from rainroute.plans import star
from rainroute.runtime.scratch import broadcast_if_small, checkpoint
from rainroute.schemas import FLIGHT
from tests.builders import (
    WINDOW,
    make_flight,
    make_bulk_flights_df,
    make_observations_df,
    make_rain_df,
    make_constant_rain_response,
    write_parquet,
)
from tests.comparing import assert_same_rows, count_shuffled_rows

QUERIES = catalog.queries()
READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("operators", "audits")
]
READ_ONLY_QUERIES += [
    "star_sql_report",
    "delay_percentiles_by_airport",
    "worst_routes_by_month",
    "heavy_rain_recovery",
]


def plan_of(rows: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain(mode)
    return buffer.getvalue().split("== Initial Plan ==")[0]


def get_final_plan(rows: DataFrame) -> str:
    rows.collect()
    return plan_of(rows)


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_python_udf_cross_join_or_global_window(spark, sample_folder, name):
    plan = plan_of(QUERIES[name](spark, sample_folder))
    assert not re.search("Python|InArrow|InPandas|CartesianProduct|NestedLoop", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_date_dimension_prunes_columns_and_pushes_down_filters(spark, sample_folder):
    plan = plan_of(QUERIES["dim_dates"](spark, sample_folder), "formatted")
    assert "ReadSchema: struct<fl_date:date,origin:string,dest:string>" in plan
    assert "GreaterThanOrEqual(fl_date,2016-12-01)" in plan
    assert "IsNotNull(origin)" in plan


def test_origin_and_dest_joins_reuse_parsed_weather(spark, sample_folder):
    # AQE also reuses the exchange, but depending on timing its plan shows only the reused nodes, not the original.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    plan = get_final_plan(QUERIES["route_day_weather"](session, sample_folder))
    assert (
        plan.count("from_json"),
        plan.count("FileScan"),
        plan.count("ReusedExchange"),
    ) == (1, 2, 1)


@pytest.mark.parametrize(
    ("name", "narrowing"),
    [
        ("wet_spells", "LeftSemi"),
        ("heavy_rain_recovery", "LeftSemi"),
        ("sample_flights_by_rain", "xxhash64"),
    ],
)
def test_flights_are_filtered_before_full_row_shuffle(
    spark, sample_folder, name, narrowing
):
    plan = plan_of(QUERIES[name](spark, sample_folder))
    pre_shuffle_plan = re.search(
        r"Exchange [^\n]*security_delay(.*?)FileScan", plan, re.DOTALL
    )[1]
    assert narrowing in pre_shuffle_plan


def test_flight_weather_shuffles_flights_once(spark, sample_folder):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_of(QUERIES["flight_weather"](session, sample_folder))
    assert (
        plan.count("Exchange hashpartitioning"),
        plan.count("BroadcastHashJoin"),
    ) == (1, 2)


@pytest.mark.parametrize(
    "name", ["route_day_weather", "dim_airports", "audit_weather_coverage"]
)
def test_response_start_date_filter_is_pushed_down(spark, sample_folder, name):
    assert "LessThanOrEqual(sdate,2017-11-30)" in plan_of(
        QUERIES[name](spark, sample_folder), "formatted"
    )


def test_build_star_parses_weather_once_and_scans_flights_twice(
    spark, sample_folder, monkeypatch
):
    def checkpoint_spy(rows: DataFrame) -> DataFrame:
        checkpoint_inputs.append(rows)
        return checkpoint(rows)

    checkpoint_inputs = []
    dataset = Dataset(spark, sample_folder)
    monkeypatch.setattr(star, "checkpoint", checkpoint_spy)
    tables = star.build_star(
        dataset.flight_records, dataset.observations, dataset.window
    )
    combined_plans = "".join(map(plan_of, [*checkpoint_inputs, *tables.values()]))
    assert (
        combined_plans.count("from_json"),
        combined_plans.count("FileScan parquet [fl_date"),
    ) == (1, 2)


def test_number_readings_does_not_shuffle(spark, sample_folder):
    assert "Exchange" not in plan_of(QUERIES["number_readings"](spark, sample_folder))


@pytest.mark.parametrize(
    "name", ["station_observations", "worst_routes_by_month", "nearest_gauges"]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_folder, name):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(QUERIES[name](spark, sample_folder))
    )


def test_flight_weather_uses_skew_join_when_rain_is_too_large_to_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    flights = session.range(60_000, numPartitions=8).selectExpr(
        "id",
        "DATE '2017-01-01' AS fl_date",
        "if(id % 3 = 0, 'AAA', string(id)) AS origin",
        "string(id) AS dest",
    )
    joined = flight_weather(
        flights,
        make_rain_df(session, make_constant_rain_response()),
        broadcast_bytes=100,
    )
    assert "skew=true" in get_final_plan(
        joined.agg(F.sum("id"), F.count("pcpn_dep"), F.count("pcpn_arr"))
    )


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_size_threshold(spark, max_bytes, join):
    assert join in plan_of(
        spark.range(10**9).join(broadcast_if_small(spark.range(100), max_bytes), "id")
    )


@pytest.mark.parametrize(
    ("chosen", "tasks"), [({}, 3), ({"spark.sql.files.maxPartitionBytes": "1g"}, 1)]
)
def test_flight_deduplication_input_partition_size_is_bounded(
    spark, tmp_path, chosen, tasks
):
    session = spark.newSession()
    for key, value in {"spark.sql.files.minPartitionNum": "1", **chosen}.items():
        session.conf.set(key, value)
    # Spark counts each file as at least 4 MB.
    for i in range(12):
        write_parquet(
            tmp_path / "flight_records.parquet" / f"{i}.parquet",
            FLIGHT,
            [make_flight(i)],
        )
    assert (
        Dataset(session, str(tmp_path)).usable_flights.rdd.getNumPartitions() == tasks
    )


def test_flights_outside_weather_gaps_are_not_shuffled_when_gaps_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(broadcast_if_small, "__defaults__", (0,))
    flights = make_bulk_flights_df(
        spark,
        20_000,
        make_flight(2, "AAA", "CCC"),
        make_flight(2, "AAA", "CCC"),
        make_flight(3, "CCC", "CCC"),
    )
    missing_ranges = find_missing_weather_ranges(
        flights, make_observations_df(spark, make_constant_rain_response()), WINDOW
    )
    assert count_shuffled_rows(spark, missing_ranges.collect) < 1000
    assert_same_rows(
        missing_ranges, [("CCC", WINDOW.start, WINDOW.end, WINDOW.days, 2)]
    )
