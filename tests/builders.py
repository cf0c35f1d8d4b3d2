"""Builders for small test inputs. All flights, airports and stations are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rainroute import schemas
from rainroute.dataset import INPUT_TABLES
from rainroute.date_window import DateWindow
from rainroute.operators.weather import daily_precipitation, station_observations
from rainroute.sources.station_json import extract_stations

WINDOW = DateWindow(date(2017, 1, 1), date(2017, 3, 31))

_STRING_LIST = pa.list_(pa.string())
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    schemas.READINGS: pa.list_(_STRING_LIST),
    schemas.STATION_META: pa.struct(
        {
            "name": pa.string(),
            "state": pa.string(),
            "ll": pa.list_(pa.float64()),
            "elev": pa.float64(),
            "sids": _STRING_LIST,
        }
    ),
}


def day(day_number: int) -> date:
    """Convert a day number to a date, where day 1 is 2017-01-01."""
    return WINDOW.start + timedelta(days=day_number - 1)


def make_flight(
    day_number: int = 1,
    origin: str | None = "AAA",
    dest: str | None = "BBB",
    **overrides,
) -> dict:
    defaults = {
        "op_carrier": "XA",
        "op_carrier_fl_num": 10,
        "crs_dep_time": 900,
        "crs_arr_time": 1040,
    }
    outcome = {
        "arr_delay": 0,
        "cancelled": 0,
        "diverted": 0,
        "crs_elapsed_time": 100,
        "actual_elapsed_time": 100,
    }
    return {
        "fl_date": day(day_number),
        "origin": origin,
        "dest": dest,
        **defaults,
        **outcome,
        **overrides,
    }


def make_delivery(delivery_id: int, received_on: int, report: dict) -> dict:
    return {"delivery_id": delivery_id, "received_at": _midnight(received_on), **report}


def station(uid: int, code: str, *readings: str | None, **meta) -> dict:
    defaults = {
        "uid": uid,
        "name": f"FIELD {uid}",
        "state": "XS",
        "ll": [-90.0, 40.0],
        "sids": [f"{code} 3"],
    }
    return {"meta": defaults | meta, "data": [[reading] for reading in readings]}


def make_response(
    request_id: int, *stations: dict, first: int = 1, fetched_on: int = 100
) -> dict:
    return {
        "request_id": request_id,
        "sdate": day(first),
        "edate": day(first),
        "sids": "",
        "fetched_at": _midnight(fetched_on),
        "body": json.dumps({"data": stations}, indent=1),
    }


def table(
    spark: SparkSession, schema: schemas.Schema, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), schemas.to_ddl(schema))


def make_flights_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, schemas.FLIGHT, rows)


def make_bulk_flights_df(
    spark: SparkSession, count: int, *extra_rows: dict
) -> DataFrame:
    """Build ``count`` flights on day 1 that differ only in flight number, plus ``extra_rows``."""
    flight_numbers_df = spark.range(count).selectExpr("int(id) AS op_carrier_fl_num")
    bulk_df = flight_numbers_df.crossJoin(
        make_flights_df(spark, make_flight())
        .drop("op_carrier_fl_num")
        .hint("broadcast")
    )
    return make_flights_df(spark, *extra_rows).unionByName(bulk_df)


def make_deliveries_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, schemas.DELIVERY, rows)


def make_responses_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, schemas.STATION_RESPONSE, rows)


def make_stations_df(spark: SparkSession, *responses: dict) -> DataFrame:
    return extract_stations(make_responses_df(spark, *responses))


def make_observations_df(spark: SparkSession, *responses: dict) -> DataFrame:
    return station_observations(make_stations_df(spark, *responses))


def make_rain_df(spark: SparkSession, *responses: dict) -> DataFrame:
    return daily_precipitation(make_observations_df(spark, *responses))


def make_constant_rain_response() -> dict:
    """Build a response in which AAA and BBB each have constant daily precipitation throughout the window."""
    return make_response(
        1,
        station(1, "AAA", *["0.10"] * WINDOW.days),
        station(2, "BBB", *["0.20"] * WINDOW.days),
    )


def write_parquet(path: Path, schema: schemas.Schema, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def write_tables(folder: Path, **rows: Iterable[Mapping]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        write_parquet(folder / f"{name}.parquet", schema, rows.get(name, []))
    return str(folder)


def _to_arrow_table(
    schema: schemas.Schema, rows: Iterable[Mapping | tuple]
) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def _midnight(day_number: int) -> datetime:
    return datetime.combine(day(day_number), datetime.min.time())
