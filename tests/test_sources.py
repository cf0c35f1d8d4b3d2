"""Tests for the flight CSV, station JSON and weather service sources."""

import gzip
import io
import json
import zlib
from datetime import date, timedelta
from pathlib import Path
from random import Random
from urllib.parse import parse_qs, urlsplit

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from rainroute import catalog, schemas
from rainroute.date_window import DateWindow
from rainroute.operators.weather import station_observations
from rainroute.sources.flight_csv import (
    infer_column_types,
    ingest_flight_csv,
    read_lines_with_headers,
)
from rainroute.sources.headers import read_file_headers
from rainroute.sources.line_archive import restore_files_with_headers
from rainroute.sources.station_json import extract_stations, read_response_files
from rainroute.sources.weather_service import (
    RetryPolicy,
    fetch_observations,
    http_service,
    plan_requests,
)
from tests.builders import day, make_response, station, table, write_tables
from tests.comparing import assert_same_rows

TEN_DAYS = DateWindow(day(1), day(10))
# Placeholder URL. The tests inject a fake opener, so no network requests are made.
SERVICE_URL = "https://weather.invalid/stations"


def ingest(spark, work_dir: Path):
    return ingest_flight_csv(
        spark,
        str(work_dir / "source"),
        str(work_dir / "landing"),
        str(work_dir / "quarantine"),
    )


def write_source_files(work_dir: Path, contents: dict[str, str]) -> None:
    (work_dir / "source").mkdir()
    for name, text in contents.items():
        (work_dir / "source" / name).write_bytes(text.encode())


def test_parses_each_file_with_its_own_header(spark, tmp_path):
    header = "FL_DATE,ORIGIN,crs_dep_time\r\n"
    write_source_files(
        tmp_path,
        {
            "a b+c.csv": f"\ufeff{header}2017-01-01,AAA,905.0\r\n\r\n{header}",
            "other.csv": 'Tail,origin,Gate,fl_date\nN1," B,B",7,2017-01-02',
            "empty.csv": "",
            "notes.txt": "fl_date\n2017-01-03\n",
            "unreadable.gz": "corrupted on purpose: opening this would fail",
        },
    )
    assert_same_rows(
        ingest(spark, tmp_path).select(
            "file_name", "fl_date", "origin", "crs_dep_time", "other_fields"
        ),
        [
            ("a b+c.csv", day(1), "AAA", 905, None),
            ("other.csv", day(2), " B,B", None, "gate=7;tail=N1"),
        ],
    )


def test_quarantines_malformed_lines_with_reason(spark, tmp_path):
    # These lines are intentionally malformed.
    bad_lines = {
        '2017-01-01,"5': ("broken_quoting", None),
        "2017-01-01": ("field_count", None),
        "2017-02-30,5": ("bad_value", "fl_date"),
        "2017-01-01,late": ("bad_value", "arr_delay"),
    }
    write_source_files(
        tmp_path,
        {
            "a.csv": "\n".join(["fl_date,arr_delay", *bad_lines, "2017-01-01,5"]),
            "b.csv": 'a"b\n1',
        },
    )
    assert ingest(spark, tmp_path).count() == 1
    expected = [("a.csv", *error, line) for line, error in bad_lines.items()] + [
        ("b.csv", "bad_header", None, "1")
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "quarantine")), expected)


def test_splits_large_file_across_partitions(spark, tmp_path):
    write_source_files(
        tmp_path,
        {"large.csv": "\n".join(["op_carrier_fl_num", *map(str, range(5000))])},
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    assert (
        read_lines_with_headers(
            session, str(tmp_path / "source")
        ).rdd.getNumPartitions()
        > 5
    )
    assert_same_rows(
        ingest(session, tmp_path).select("op_carrier_fl_num"),
        [(number,) for number in range(5000)],
    )


@pytest.mark.parametrize(
    ("ending", "compress"), [("gz", gzip.compress), ("deflate", zlib.compress)]
)
def test_treats_directory_of_compressed_parts_as_one_file(
    spark, tmp_path, ending, compress
):
    parts_dir = tmp_path / "source" / "year.csv"
    parts_dir.mkdir(parents=True)
    for code in ("AAA", "BBB"):
        (parts_dir / f"{code}.{ending}").write_bytes(
            compress(f"origin\n{code}\n".encode())
        )
    assert_same_rows(
        ingest(spark, tmp_path).select("file_name", "origin"),
        [("year.csv", "AAA"), ("year.csv", "BBB")],
    )


def test_reads_header_without_full_file_scan(spark, tmp_path):
    (tmp_path / "year.csv").mkdir()
    compressed = gzip.compress(
        ("origin\n" + Random(1).randbytes(500_000).hex("\n", 50)).encode(), 1
    )
    # Truncate the file so that a full scan fails.
    (tmp_path / "year.csv" / "part.gz").write_bytes(compressed[:-1000])
    lines_df = read_lines_with_headers(spark, str(tmp_path))
    assert lines_df.first().header == "origin"
    with pytest.raises(Py4JJavaError):
        lines_df.count()


def test_batches_header_reads_into_few_partitions(spark, tmp_path):
    files = {f"{number}.csv": f"origin,extra{number}" for number in range(40)}
    write_source_files(tmp_path, files)
    source_uri = (tmp_path / "source").as_uri()
    paths_df = spark.range(len(files), numPartitions=len(files)).selectExpr(
        f"'{source_uri}/' || id || '.csv' AS path"
    )
    headers_df = read_file_headers(paths_df, lines=spark.range(0))
    assert_same_rows(
        headers_df, [(f"{source_uri}/{name}", header) for name, header in files.items()]
    )
    assert headers_df.rdd.getNumPartitions() == 1


def test_infers_column_types_from_files(spark, tmp_path):
    write_source_files(tmp_path, {"a.csv": "FL_DATE,Gate\n2017-01-01,7\n,7.5\n"})
    types_df = infer_column_types(read_lines_with_headers(spark, f"{tmp_path}/source/"))
    assert_same_rows(
        types_df,
        [
            ("a.csv", 1, "fl_date", True, "date", 1),
            ("a.csv", 2, "gate", False, "double", 2),
        ],
    )


def test_missing_source_directory_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingest(spark, tmp_path)


def test_restores_large_archived_file_as_part_files(spark, tmp_path):
    lines = [
        ("long.csv", number, str(number) if number else "op_carrier_fl_num")
        for number in range(200)
    ]
    restore_files_with_headers(
        table(spark, schemas.FLIGHT_LINE, lines[::-1]),
        str(tmp_path / "source"),
        lines_per_part=10,
    )
    parts = list((tmp_path / "source").glob("*/part-*"))
    assert len(parts) > 1
    assert all(part.read_text().startswith("op_carrier_fl_num\n") for part in parts)
    assert_same_rows(
        ingest(spark, tmp_path).select("op_carrier_fl_num"),
        [(number,) for number in range(1, 200)],
    )


def test_reads_responses_from_json_files(spark, tmp_path):
    body = make_response(1, station(1, "AAA", "0.10", "T"))["body"]
    write_source_files(
        tmp_path,
        {
            "good.json": body,
            "cut off.json": body[:-5],
            "copy.txt": body.replace("0.10", "9.99"),
        },
    )
    observations_df = station_observations(
        extract_stations(read_response_files(spark, str(tmp_path / "source"), day(5)))
    )
    assert_same_rows(
        observations_df.select("faa", "date", "pcpn"),
        [("AAA", day(5), "0.10"), ("AAA", day(6), "T")],
    )


def test_marks_malformed_response_bodies_as_unusable(spark, tmp_path):
    valid = '{"data": [{"meta": {"uid": 1, "name": "[A]", "elev": 5, "sids": ["AAA 3"]}, "data": [["0.10"]]}]}'
    # These response bodies are intentionally malformed.
    invalid = [
        f'{valid}, "error": "cut"',
        f"{valid}, {valid}",
        f'{valid}], "more": [{valid}',
        f"{valid}, {valid}]}}",
    ]
    invalid += [
        valid.replace("5", "NaN"),
        valid.replace('"[A]"', '{"a": 1}'),
        valid.replace('"0.10"', '["0.10"]'),
    ]
    rows = [
        make_response(request_id) | {"body": body}
        for request_id, body in enumerate([valid, *invalid])
    ]
    data_dir = write_tables(tmp_path, station_responses=rows)
    rejected_ids = range(1, len(rows))

    def run_query(query_name: str, *columns: str):
        return catalog.queries()[query_name](spark, data_dir).select(*columns)

    assert_same_rows(run_query("scan_station_json", "request_id", "name"), [(0, "[A]")])
    assert_same_rows(
        run_query("station_observations", "name", "elev", "pcpn"),
        [("[A]", 5.0, "0.10")],
    )
    assert_same_rows(
        run_query("flatten_nested_fields", "request_id", "uid"),
        [(0, [1]), *((key, None) for key in rejected_ids)],
    )
    expected_statuses = [(0, "ok"), *((key, "unusable") for key in rejected_ids)]
    assert_same_rows(
        run_query("audit_station_responses", "request_id", "status"), expected_statuses
    )


def create_codes_df(spark, count: int):
    return table(
        spark, {"code": "string"}, [(f"A{number}",) for number in range(count)]
    )


def test_requests_cover_every_code_and_day_once(spark):
    requests = plan_requests(
        create_codes_df(spark, 50), TEN_DAYS, codes_per_request=3, days_per_request=4
    ).collect()
    requested_pairs = [
        (code, row.sdate + timedelta(days=offset))
        for row in requests
        for code in row.sids.split(",")
        for offset in range((row.edate - row.sdate).days + 1)
    ]
    assert_same_rows(
        requested_pairs,
        [
            (f"A{number}", day(day_num))
            for number in range(50)
            for day_num in range(1, 11)
        ],
    )
    assert max(row.sids.count(",") for row in requests) == 2
    assert len({row.request_id for row in requests}) == len(requests)


def make_flaky_opener(failures: int):
    """Build a fake opener that times out `failures` times per URL, then returns the day of month as each reading."""
    calls = []

    def opener(url: str, timeout: float):
        calls.append(url)
        if calls.count(url) <= failures:
            raise TimeoutError(f"No answer within {timeout} seconds")
        query = {
            name: value for name, (value,) in parse_qs(urlsplit(url).query).items()
        }
        days = range(
            date.fromisoformat(query["sdate"]).day,
            date.fromisoformat(query["edate"]).day + 1,
        )
        stations = [
            {
                "meta": {"uid": int(code[1:]), "sids": [f"{code} 3"]},
                "data": [[str(day_num)] for day_num in days],
            }
            for code in [*query["sids"].split(","), "Z99"]
        ]
        return io.BytesIO(json.dumps({"data": stations}).encode())

    return opener


@pytest.mark.parametrize(
    ("codes_per_request", "days_per_request"), [(100, 100), (1, 3)]
)
def test_fetch_retries_timeouts_regardless_of_batch_size(
    spark, codes_per_request, days_per_request
):
    service = http_service(
        SERVICE_URL, pause_seconds=0, opener=make_flaky_opener(failures=2)
    )
    batch_sizes = {
        "codes_per_request": codes_per_request,
        "days_per_request": days_per_request,
    }
    observations_df = fetch_observations(
        create_codes_df(spark, 5), TEN_DAYS, service, **batch_sizes
    )
    expected = [
        (f"A{number}", day(day_num), str(day_num))
        for number in range(5)
        for day_num in range(1, 11)
    ]
    assert_same_rows(observations_df.select("faa", "date", "pcpn"), expected)


def test_fetch_retries_unusable_responses(spark):
    # Simulated failures: an error payload, truncated JSON and plain text.
    error_bodies = ['{"error": "server busy"}', '{"data": [{"meta"', "Bad gateway"]
    request_counts = []
    healthy_service = http_service(SERVICE_URL, opener=make_flaky_opener(failures=0))

    def flaky_service(requests_df):
        request_counts.append(requests_df.count())
        error_body = F.when(
            F.col("sdate") > day(1), error_bodies.pop() if error_bodies else None
        )
        return healthy_service(requests_df).withColumn(
            "body", F.coalesce(error_body, "body")
        )

    observations_df = fetch_observations(
        create_codes_df(spark, 1),
        TEN_DAYS,
        flaky_service,
        RetryPolicy(4, 0),
        days_per_request=5,
    )
    assert_same_rows(
        observations_df.select("date", "pcpn"),
        [(day(day_num), str(day_num)) for day_num in range(1, 11)],
    )
    assert request_counts == [2, 1, 1, 1]


def test_fetch_raises_when_retries_are_exhausted(spark):
    service = http_service(
        SERVICE_URL, attempts=2, pause_seconds=0, opener=make_flaky_opener(failures=2)
    )
    with pytest.raises(PythonException, match="No answer"):
        fetch_observations(create_codes_df(spark, 1), TEN_DAYS, service)
