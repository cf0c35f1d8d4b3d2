"""Test that write jobs produce the same tables when rerun, reordered or resumed after an interruption."""

from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from rainroute import schemas
from rainroute.operators.cleaning import clean_flights
from rainroute.operators.dimensions import build_schedule_dimension
from rainroute.operators.facts import aggregate_route_day_metrics, route_day_weather
from rainroute.plans.backfill import Backfill
from rainroute.plans.consolidation import consolidate
from rainroute.plans.daily_etl import DailyEtl
from rainroute.plans.etl import EtlSettings, run_etl
from rainroute.plans.fact_store import FactStore
from rainroute.plans.loading import (
    ResumableLoad,
    load_accepted_lines,
    load_all_or_nothing,
)
from rainroute.plans.star import StagingPaths, build_star, load_folders
from rainroute.sources.staged_lines import validate_lines
from rainroute.sources.weather_service import RetryPolicy, FailedRequestsError
from rainroute.storage.warehouse import Warehouse
from tests import builders
from tests.builders import (
    WINDOW,
    day,
    make_flight,
    make_flights_df,
    make_response,
    station,
    make_constant_rain_response,
)
from tests.comparing import assert_same_rows, count_shuffled_rows, sort_rows

SCHEDULE_LINE = "XA,1,AAA,BBB,900,1040,0,2017-01-02,2017-01-09"
DATE_LINE = "2017-01-02,2017,1,2,1,0"


def staged_lines(spark, *lines: tuple[int, str, str]):
    return builders.table(
        spark,
        schemas.STAGED_LINE,
        [("file", line_number, *line) for line_number, line in enumerate(lines)],
    )


def row_counts(warehouse: Warehouse) -> list[int]:
    return [warehouse.read(table).count() for table in schemas.WAREHOUSE]


@pytest.fixture(scope="module")
def rain(spark):
    return builders.make_rain_df(spark, make_constant_rain_response())


def test_etl_is_idempotent_and_supports_append(spark, tmp_path):
    (tmp_path / "source").mkdir()
    (tmp_path / "source" / "2017.csv").write_text(
        "FL_DATE,OP_CARRIER_FL_NUM,ORIGIN,DEST,TAIL\n"
        "2017-01-01,1,AAA,BBB,N1\n2017-01-01,1,AAA,BBB,N1\n2017-01-01,1,AAA,BBB,N2\n"
        "2017-01-01,2,AAA,LONG,N3\n2017-02-01,1,BBB,AAA,N1\nnot a flight\n"
    )
    staging_paths = StagingPaths(*(str(tmp_path / name) for name in "abcd"))
    january, february, _ = WINDOW.months()
    settings = EtlSettings(
        str(tmp_path / "source"), staging_paths, str(tmp_path / "quarantine"), january
    )
    weather = builders.make_responses_df(spark, make_constant_rain_response())
    warehouse = Warehouse.in_scratch(spark)

    for _ in range(2):
        staged = run_etl(settings, weather, warehouse)
        assert [(table.rows, table.set_aside) for table in staged] == [
            (1, 1),
            (1, 0),
            (2, 0),
            (1, 0),
        ]
        assert row_counts(warehouse) == [1, 1, 2, 1]
    assert list((tmp_path / "d" / "final_dataset.csv").glob("*.csv"))
    assert [
        spark.read.parquet(f"{settings.quarantine}/{kind}").count()
        for kind in ("lines", "flights")
    ] == [1, 1]

    run_etl(replace(settings, window=february, mode="append"), weather, warehouse)
    assert_same_rows(
        warehouse.read("final_dataset").select("fl_date", "qty_flights"),
        [(day(1), 2), (day(32), 1)],
    )


def make_stub_service(body: str):
    return lambda requests: requests.withColumns(
        {"fetched_at": F.localtimestamp(), "body": F.lit(body)}
    )


def test_etl_stores_responses_for_airports_in_window_and_raises_on_failed_requests(
    spark, tmp_path
):
    (tmp_path / "2017.csv").write_text(
        "fl_date,origin,dest\n2017-01-02,AAA,BBB\n2019-01-01,OLD,BBB\n"
    )
    warehouse = Warehouse.in_scratch(spark)
    work_dir = str(tmp_path / "work")
    settings = EtlSettings(
        str(tmp_path),
        StagingPaths.all_in(work_dir),
        f"{work_dir}/aside",
        WINDOW,
        patience=RetryPolicy(2, 0),
    )
    run_etl(
        settings, make_stub_service(make_constant_rain_response()["body"]), warehouse
    )
    (responses_path,) = tmp_path.glob("work/weather/*/answers")
    requested_airports = spark.read.parquet(str(responses_path)).select(
        F.explode(F.split("sids", ","))
    )
    assert_same_rows(requested_airports, [("AAA",), ("BBB",)])
    with pytest.raises(FailedRequestsError, match="2017-01-01 to 2017-03-31, AAA"):
        run_etl(settings, make_stub_service('{"error": "made up"}'), warehouse)
    assert_same_rows(
        warehouse.read("final_dataset").selectExpr("fl_date", "string(pcpn_arr)"),
        [(day(2), "0.2")],
    )


def test_daily_etl_matches_full_run_after_interruption(spark, tmp_path, monkeypatch):
    def write_source_file(name: str, *lines: str) -> None:
        (tmp_path / name).write_text(
            "\n".join(["fl_date,op_carrier_fl_num,origin,dest,arr_delay", *lines])
        )

    def fail_on_fact_insert(self, table, *args):
        if table == "final_dataset":
            raise InterruptedError
        original_insert(self, table, *args)

    daily_warehouse = Warehouse.in_scratch(spark)
    full_warehouse = Warehouse.in_scratch(spark)
    original_insert = Warehouse.insert
    job = DailyEtl(str(tmp_path), str(tmp_path / "staging"), daily_warehouse, WINDOW)
    write_source_file(
        "a[1].csv",
        "2017-01-02,1,AAA,BBB,5",
        "2017-03-01,2,BBB,AAA,0",
        "2017-01-02,3,CCC,LONG,0",
        "corrupted",
    )
    job.run(builders.make_responses_df(spark, make_constant_rain_response()))
    assert [
        spark.read.parquet(f"{job.quarantine(1)}/{kind}").count()
        for kind in ("lines", "flights")
    ] == [1, 1]

    write_source_file(
        "b.csv",
        "2017-01-02,1,AAA,BBB,5",
        "2017-01-02,4,AAA,BBB,40",
        "2017-02-06,1,AAA,BBB,0",
    )
    weather = builders.make_responses_df(
        spark,
        make_constant_rain_response(),
        make_response(2, station(2, "CCC", "0.50"), first=60),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "insert", fail_on_fact_insert)
        job.run(weather)
    assert job.run(weather)
    assert job.run(weather) == []
    work_dir = str(tmp_path / "full")
    run_etl(
        EtlSettings(
            str(tmp_path),
            StagingPaths.all_in(work_dir),
            f"{work_dir}/quarantine",
            WINDOW,
        ),
        weather,
        full_warehouse,
    )
    assert row_counts(daily_warehouse) == [3, 3, 3, 2]
    for table in schemas.WAREHOUSE:
        assert_same_rows(daily_warehouse.read(table), full_warehouse.read(table))


def test_daily_etl_does_not_shuffle_unchanged_rows(spark, tmp_path):
    header = "fl_date,op_carrier_fl_num,origin,dest\n"
    weather = builders.make_responses_df(spark, make_constant_rain_response())
    warehouse = Warehouse.in_scratch(spark)
    job = DailyEtl(str(tmp_path), str(tmp_path / "staging"), warehouse, WINDOW)
    (tmp_path / "a.csv").write_text(
        header + "".join(f"2017-01-02,{number},AAA,BBB\n" for number in range(5000))
    )
    job.run(weather)
    (tmp_path / "b.csv").write_text(header + "2017-03-06,7,AAA,BBB\n")
    assert count_shuffled_rows(spark, lambda: job.run(weather)) < 2000
    assert_same_rows(
        warehouse.read("flights").groupBy("last_flight_in_ds").count(),
        [(day(2), 4999), (day(65), 1)],
    )


def test_consolidate_is_idempotent(spark):
    facts = [
        (run_id, "final_dataset", f"2017-01-02,AAA,,{delay}{',' * 12}")
        for run_id, delay in [(1, 5), (2, 6), (2, 7)]
    ]
    dimensions = [
        (1, "flights", SCHEDULE_LINE),
        (2, "flights", SCHEDULE_LINE[:-10]),
        *[(1, "dates", DATE_LINE)] * 2,
    ]
    warehouse = Warehouse.in_scratch(spark, by_run=True)
    warehouse.create_tables()
    load_accepted_lines(
        validate_lines(staged_lines(spark, *facts, *facts, *dimensions)), warehouse
    )
    for _ in range(2):
        consolidate(warehouse)
        assert row_counts(warehouse) == [1, 1, 0, 2]
        assert_same_rows(
            warehouse.read("flights").select("last_flight_in_ds", "run_id"),
            [(day(9), 2)],
        )
        assert_same_rows(
            warehouse.read("final_dataset").select("sum_delays_arrival", "run_id"),
            [(6, 2), (7, 2)],
        )


# These lines are intentionally malformed.
@pytest.mark.parametrize(
    ("bad_line", "error"), [("B,LONG,,,,", ValueError), ("B,BBB", Py4JJavaError)]
)
def test_invalid_staged_file_leaves_warehouse_unchanged(
    spark, tmp_path, bad_line, error
):
    def write_staged_file(table: str, *lines: str) -> None:
        (tmp_path / f"{table}.csv").mkdir(exist_ok=True)
        (tmp_path / f"{table}.csv" / "part").write_text("\n".join(lines))

    staging_paths = StagingPaths.all_in(str(tmp_path))
    warehouse = Warehouse.in_scratch(spark)
    write_staged_file("airports", "A,AAA,,,,")
    assert load_folders(staging_paths, warehouse) == ["airports"]
    write_staged_file("dates", DATE_LINE)
    write_staged_file("airports", "A,AAA,,,,", bad_line)
    with pytest.raises(error):
        load_folders(staging_paths, warehouse)
    assert row_counts(warehouse) == [0, 0, 1, 0]


def test_invalid_line_fails_table_and_skips_remaining_tables_in_run(spark):
    valid_lines = [
        ("flights", SCHEDULE_LINE),
        ("dates", DATE_LINE),
        ("dates", DATE_LINE),
        ("airports", "A,AAA,,,,"),
    ]
    lines = staged_lines(
        spark,
        *((run_id, *line) for run_id in (1, 2) for line in valid_lines),
        (2, "dates", "corrupted"),
    )
    warehouse = Warehouse.in_scratch(spark)
    warehouse.create_tables()
    statuses = {
        (row.run_id, row.target_table): row.status
        for row in load_all_or_nothing(lines, warehouse).collect()
    }
    assert [statuses[1, table] for table in schemas.WAREHOUSE] == [
        "loaded",
        "loaded",
        "loaded",
        "absent",
    ]
    assert [statuses[2, table] for table in schemas.WAREHOUSE] == [
        "loaded",
        "failed",
        "skipped",
        "skipped",
    ]
    assert row_counts(warehouse) == [2, 2, 1, 0]


def test_resumed_load_reprocesses_only_incomplete_units(spark, tmp_path):
    run_lines = [
        ("flights", SCHEDULE_LINE),
        *[("dates", DATE_LINE)] * 2,
        ("dates", "corrupted"),
        ("other", ""),
    ]
    lines = staged_lines(
        spark, *((run_id, *line) for run_id in (1, 2, 3) for line in run_lines)
    )
    warehouse = Warehouse.in_scratch(spark, by_run=True)

    def inject_failure(unit):
        if (unit.run_id, unit.table) == (2, "dates"):
            raise InterruptedError

    with pytest.raises(InterruptedError):
        ResumableLoad(warehouse, str(tmp_path)).run(lines, inject_failure)
    assert row_counts(warehouse) == [3, 4, 0, 0]
    # Simulate a restart where the data files exist but are not registered in the catalog.
    warehouse = replace(warehouse, database=f"{warehouse.database}_later")
    load = ResumableLoad(warehouse, str(tmp_path))
    assert [(unit.run_id, unit.table) for unit in load.run(lines)] == [
        (2, "dates"),
        (3, "dates"),
    ]
    assert load.run(lines) == []
    assert row_counts(warehouse) == [3, 6, 0, 0]
    expected = [
        (run_id, reason)
        for run_id in (1, 2, 3)
        for reason in ("field_count", "unknown_table")
    ]
    assert_same_rows(
        spark.read.parquet(load.quarantine).select("run_id", "reason"), expected
    )


def test_resumed_backfill_matches_full_build(spark, tmp_path):
    flights = make_flights_df(
        spark,
        make_flight(1),
        make_flight(36),
        make_flight(36),
        make_flight(64),
        make_flight(65, "BBB", "CCC"),
        make_flight(99),
    )
    # CCC has weather observations in January, but its only flight is in March.
    observations = builders.make_observations_df(
        spark,
        make_constant_rain_response(),
        make_response(2, station(3, "CCC", "0.30")),
    )
    _, february, march = WINDOW.months()

    def inject_failure(month, _table):
        if month == february:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        Backfill(spark, str(tmp_path), WINDOW, months_at_once=1).run(
            flights, observations, inject_failure
        )
    backfill = Backfill(spark, str(tmp_path), WINDOW)
    processed_months = set()
    backfill.run(
        flights, observations, lambda month, _table: processed_months.add(month)
    )
    assert (processed_months, backfill.pending()) == ({february, march}, [])
    for table, expected in build_star(flights, observations, WINDOW).items():
        assert_same_rows(backfill.read(table).drop("batches"), expected)
    assert_same_rows(
        backfill.read("flights").select("origin", "batches"), [("AAA", 3), ("BBB", 1)]
    )


def test_backfill_shuffles_each_flight_once(spark, tmp_path):
    flights, observations = builders.make_bulk_flights_df(
        spark, 1
    ), builders.make_observations_df(spark, make_constant_rain_response())
    flights = flights.withColumn(
        "arr_delay",
        F.explode(F.sequence(F.lit(1), F.lit(20_000)).cast("array<double>")),
    )
    backfill = Backfill(spark, str(tmp_path), WINDOW.months()[0])
    assert (
        count_shuffled_rows(spark, lambda: backfill.run(flights, observations)) < 22_000
    )
    assert_same_rows(backfill.read("final_dataset").select("qty_flights"), [(20_000,)])


def test_revised_weather_inserts_updates_and_deletes_facts(spark, tmp_path):
    def apply_revision(*responses):
        changes = store.revise_weather(builders.make_stations_df(spark, *responses))
        return sort_rows(changes.select("dest", "action", "old_pcpn_arr", "pcpn_arr"))

    store = FactStore(spark, str(tmp_path))
    flights = make_flights_df(
        spark, *(make_flight(dest=code) for code in ("AAA", "B", "C", "D"))
    )
    store.route_days.append(aggregate_route_day_metrics(flights))
    apply_revision(
        make_response(
            1,
            station(1, "AAA", "0.10"),
            station(2, "B", "0.20"),
            station(3, "C", "0.30"),
        )
    )
    revision = make_response(2, station(2, "B", "M"), station(3, "D", "0.40"))
    assert apply_revision(revision) == [
        ("B", "updated", 0.2, None),
        ("C", "deleted", 0.3, None),
        ("D", "inserted", None, 0.4),
    ]
    assert apply_revision(revision) == []
    assert_same_rows(
        store.facts.read().select("dest", "pcpn_arr"),
        [("AAA", 0.1), ("B", None), ("D", 0.4)],
    )
