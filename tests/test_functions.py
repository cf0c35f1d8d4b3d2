"""Value-level unit tests for column functions."""

import csv
import io
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rainroute.date_window import DateWindow
from rainroute.functions import csv_fields, dates, rain, stats
from rainroute.functions.columns import row_hash
from rainroute.functions.stations import airport_code
from tests.builders import table
from tests.comparing import assert_same_rows

X = "x"


def assert_maps(spark, sql_type, expression, expected: dict):
    input_df = table(spark, {X: sql_type}, [(value,) for value in expected])
    assert dict(input_df.select(X, expression).collect()) == expected


def test_parse_hundredths_accepts_only_plain_decimals(spark):
    valid_cases = {"0.00": 0, "0.25": 25, " 1 ": 100, "+.5": 50}
    valid_cases |= {"0.005": 1, "-0.005": -1, "0.0049": 0, "9999999.999": 10**9}
    null_cases = dict.fromkeys(
        ["T", "M", "S", "0.45A", "", "1e2", "NaN", "10000000", "1\n", "\t1", ".", None]
    )
    assert_maps(
        spark, "string", rain.parse_hundredths(F.col(X)), valid_cases | null_cases
    )


def test_rain_band_lower_bounds_are_inclusive(spark):
    bands = {
        None: "unknown",
        -1.0: "dry",
        0.0: "dry",
        0.09: "light",
        0.1: "moderate",
        0.49: "moderate",
        0.5: "heavy",
    }
    assert_maps(spark, "double", rain.rain_band(F.col(X)), bands)


def test_airport_code_returns_first_identifier_in_network_three(spark):
    codes = {
        "1 1|abc  3|DEF 3": "abc",
        "XY 32|INL 3": "INL",
        "XY 32": None,
        " 3|3|A-B 3|ABC 3 ": None,
        None: None,
    }
    assert_maps(spark, "string", airport_code(F.split(X, r"\|")), codes)


def test_hhmm_time_conversions(spark):
    hours = {5: 0, 1359: 13, 2400: 0, 2401: None, 960: None, -1: None, None: None}
    assert_maps(spark, "int", dates.clock_hour(F.col(X)), hours)
    assert_maps(
        spark,
        "int",
        dates.clock_diff_minutes(F.lit(2350), F.col(X)),
        {10: 20, 2340: -10, 1150: -720, 1149: 719},
    )
    dst_start_date = F.lit(date(2017, 3, 12))
    timestamps = {230: datetime(2017, 3, 12, 2, 30), 2400: datetime(2017, 3, 13)}
    assert_maps(spark, "int", dates.local_time(dst_start_date, F.col(X)), timestamps)


@pytest.mark.parametrize(
    ("parse", "accepted", "refused"),
    [
        (
            csv_fields.parse_date,
            {"2016-02-29": date(2016, 2, 29)},
            ["2017-02-29", "2017", "2017-1-1", "0000-01-01"],
        ),
        (
            csv_fields.parse_integer,
            {"+7": 7, "-2147483648": -(2**31)},
            ["2.0", "2147483648", " 1", "1\n"],
        ),
        (
            csv_fields.parse_whole_number,
            {"905.0": 905, "905": 905, "-.0": 0},
            ["905.5", "2147483648.0", "9e2"],
        ),
        (
            csv_fields.parse_decimal,
            {"-.5": -0.5, "5.": 5.0},
            ["1e3", "NaN", "Infinity", "5d", "0x1", "."],
        ),
        (
            csv_fields.parse_float,
            {"1e3": 1000.0, "0.5": 0.5},
            ["1e39", "NaN", "1f", "e5"],
        ),
    ],
)
def test_field_parsers_are_strict(spark, parse, accepted, refused):
    assert_maps(
        spark,
        "string",
        F.expr(parse(X)),
        accepted | dict.fromkeys([*refused, "", None]),
    )


def test_split_fields_returns_null_for_malformed_quoting(spark):
    malformed_lines = ['"', 'a"b', '"a"b', '"a""', ' "a"']
    assert_maps(
        spark,
        "string",
        F.expr(csv_fields.split_fields(X)),
        dict.fromkeys(malformed_lines),
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a, "é\\'), min_size=1, max_size=5), min_size=20, max_size=40
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    def to_csv_line(fields, quoting):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        return buffer.getvalue()

    expected = {
        to_csv_line(fields, quoting): fields
        for fields in records
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    }
    assert_maps(spark, "string", F.expr(csv_fields.split_fields(X)), expected)


def test_undefined_statistics_are_null(spark):
    nan = float("nan")
    groups = {
        "line": [(1, 3), (2, 5), (3, 7), (9, None)],
        "single": [(1, 1), (2, None)],
        "constant x": [(0.1, 1), (0.1, 2), (0.1, 4)],
        "constant y": [(1, 0.1), (2, 0.1), (4, 0.1)],
        "not a number": [(1, 1), (2, nan)],
    }
    rows = [(name, *point) for name, points in groups.items() for point in points]
    x, y = F.col("x"), F.col("y")
    grouped = table(
        spark, {"name": "string", "x": "double", "y": "double"}, rows
    ).groupBy("name")
    expected = zip(groups, (1.0, None, None, None, nan), (2.0, None, None, 0.0, nan))
    assert_same_rows(grouped.agg(stats.correlation(x, y), stats.slope(y, x)), expected)


def test_row_hash_distinguishes_null_positions(spark):
    df = table(
        spark, {"a": "int", "b": "int"}, [(1, None), (None, 1), (None, None), (1, 1)]
    )
    assert df.select(row_hash(["a", "b"])).distinct().count() == 4


def test_date_window_splits_into_months():
    window = DateWindow.parse("2015-12-31", "20160301")
    assert [month.days for month in window.months()] == [1, 31, 29, 1]
    assert window.days == 62


def test_date_window_is_empty_when_end_precedes_start(spark):
    window = DateWindow.parse("2017-01-05", "2017-01-01")
    assert (
        window.days,
        window.months(),
        spark.range(1).select(window.dates()).first()[0],
    ) == (0, [], [])
