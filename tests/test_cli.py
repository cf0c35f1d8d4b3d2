"""End-to-end tests for the CLI."""

import time
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

import pytest

from rainroute import cli, schemas
from rainroute.runtime.session import RECOMMENDED_CONFIG, open_session
from tests.builders import (
    make_flight,
    make_response,
    station,
    make_constant_rain_response,
    write_parquet,
    write_tables,
)

DATE_ARGS = ["--start", "2017-01-01", "--end", "2017-02-28"]


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in a per-test Spark session and returns its stdout."""
    session = spark.newSession()
    monkeypatch.setattr(cli, "open_session", lambda: session)

    def run_command(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def data(tmp_path) -> str:
    return write_tables(
        tmp_path / "data",
        flight_records=[make_flight(1), make_flight(36)],
        station_responses=[make_constant_rain_response()],
    )


def test_build_query_drop_and_reload(run, tmp_path):
    (tmp_path / "flights.csv").write_text(
        "fl_date,origin,dest,arr_delay\n2017-01-05,AAA,BBB,42\n"
    )
    (tmp_path / "weather.json").write_text(make_constant_rain_response()["body"])
    (tmp_path / "settings").write_text(
        f"# The warehouse\n--location '{tmp_path}/the tables'"
    )

    def make_warehouse_args() -> list[str]:
        """Return arguments with a unique database name so that no command finds existing tables in the catalog."""
        return [f"@{tmp_path}/settings", "--database", f"d{uuid4().hex}"]

    staging_args = ["--staging", tmp_path / "staged", "--staging-dates", tmp_path / "d"]
    statement = "SELECT sum_delays_arrival, pcpn_arr FROM final_dataset JOIN dates USING (fl_date)"

    source_args = [
        "--source",
        tmp_path,
        "--documents",
        tmp_path,
        "--quarantine",
        tmp_path / "quarantine",
    ]
    assert "final_dataset: staged, 1 rows" in run(
        "etl", *source_args, *DATE_ARGS, *staging_args, *make_warehouse_args()
    )
    assert (tmp_path / "d" / "dates.csv").is_dir()
    assert "42.0" in run("sql", statement, *make_warehouse_args())
    run("create-tables", "--drop", *make_warehouse_args())
    assert "42.0" not in run("sql", statement, *make_warehouse_args())
    assert (
        run("load", *staging_args, *make_warehouse_args())
        == "loaded: flights, dates, airports, final_dataset\n"
    )
    assert "42.0" in run("sql", statement, *make_warehouse_args())


def test_daily_etl_reports_added_rows(run, data, tmp_path):
    (tmp_path / "flights.csv").write_text("fl_date,origin,dest\n2017-01-05,AAA,BBB\n")
    input_args = [
        "--source",
        tmp_path,
        "--responses",
        f"{data}/station_responses.parquet",
        *DATE_ARGS,
    ]
    output_args = [
        "--staging",
        tmp_path / "staging",
        "--location",
        tmp_path / "tables",
        "--database",
    ]
    assert "final_dataset: staged, 1 rows" in run(
        "daily-etl", *input_args, *output_args, f"d{uuid4().hex}"
    )
    assert (
        run("daily-etl", *input_args, *output_args, f"d{uuid4().hex}")
        == "nothing to add\n"
    )


def test_query_respects_date_range(spark, run, data, tmp_path):
    run("query", "route_day_weather", "--data", data, "--output", tmp_path / "all")
    run(
        "query",
        "route_day_weather",
        "--data",
        data,
        "--output",
        tmp_path / "january",
        "--end",
        "2017-01-31",
    )
    assert [
        spark.read.parquet(str(tmp_path / name)).count() for name in ("all", "january")
    ] == [2, 1]


def test_stream_in_follow_mode_ingests_new_files(run, tmp_path):
    def wait_for_commit(batch_id: int) -> None:
        deadline = time.monotonic() + 180
        while not (tmp_path / "checkpoint" / "commits" / str(batch_id)).exists():
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    response = make_response(1, station(1, "AAA", "0.10"), station(2, "BBB", "0.20"))
    (tmp_path / "flights").mkdir()
    write_parquet(
        tmp_path / "weather" / "1.parquet", schemas.STATION_RESPONSE, [response]
    )
    write_parquet(tmp_path / "next.parquet", schemas.FLIGHT, [make_flight()])
    input_args = [
        "--flights",
        tmp_path / "flights",
        "--responses",
        tmp_path / "weather",
    ]
    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            run,
            "stream",
            *input_args,
            *DATE_ARGS,
            "--into",
            tmp_path,
            "--period",
            "day",
            "--follow",
        )
        try:
            wait_for_commit(0)
            (tmp_path / "next.parquet").rename(tmp_path / "flights" / "1.parquet")
            wait_for_commit(1)
        finally:
            for query in cli.open_session().streams.active:
                query.stop()
    assert [path.name for path in tmp_path.glob("facts/data/*/part=*")] == [
        "part=20170101"
    ]


def test_daily_and_backfill(spark, run, data, tmp_path):
    for command in ("daily", "backfill") * 2:
        run(command, "--data", data, *DATE_ARGS, "--into", tmp_path / command)
    run("read", tmp_path / "daily", "--output", tmp_path / "exported")
    expected = {"exported": 2, "backfill/final_dataset": 2, "backfill/flights": 1}
    assert {
        table: spark.read.parquet(str(tmp_path / table)).count() for table in expected
    } == expected


def test_list_prints_query_descriptions(run):
    assert "dim_dates: Calendar attributes of the days that have flights.\n" in run(
        "list"
    )


def test_explicit_settings_override_recommended_config(spark):
    overridden_key, *default_keys = RECOMMENDED_CONFIG
    try:
        session = open_session(settings={overridden_key: "1m"})
        assert session.conf.get(overridden_key) == "1m"
        assert all(
            session.conf.get(key) == RECOMMENDED_CONFIG[key] for key in default_keys
        )
    finally:
        for key in RECOMMENDED_CONFIG:
            spark.conf.unset(key)
