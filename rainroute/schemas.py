"""Column names and SQL types for the input, derived and warehouse tables.

A schema is a plain ordered mapping from column name to type. Order matters: staged columns are matched by position.
"""

import re
from collections.abc import Mapping

Schema = Mapping[str, str]

# Inputs

FLIGHT = {
    "fl_date": "date",
    "op_carrier": "string",
    "op_carrier_fl_num": "int",
    "origin": "string",
    "dest": "string",
    "crs_dep_time": "int",
    "crs_arr_time": "int",
    "arr_delay": "double",
    "cancelled": "double",
    "cancellation_code": "string",
    "diverted": "double",
    "crs_elapsed_time": "double",
    "actual_elapsed_time": "double",
    "weather_delay": "double",
    "dep_delay": "double",
    "distance": "double",
    "carrier_delay": "double",
    "nas_delay": "double",
    "security_delay": "double",
    "late_aircraft_delay": "double",
}
CSV_FLIGHT = {**FLIGHT, "other_fields": "string"}
DELIVERY = {"delivery_id": "bigint", "received_at": "timestamp_ntz", **FLIGHT}

STATION_META = "struct<name: string, state: string, ll: array<double>, elev: double, sids: array<string>>"
READINGS = "array<array<string>>"
STATION_DOCUMENT = f"""struct<data: array<struct<
    meta: struct<uid: bigint, name: string, state: string, ll: array<double>, elev: double, sids: array<string>>,
    data: {READINGS}>>>"""
STATION_REQUEST = {
    "request_id": "bigint",
    "sdate": "date",
    "edate": "date",
    "sids": "string",
}
STATION_RESPONSE = {**STATION_REQUEST, "fetched_at": "timestamp_ntz", "body": "string"}
ARCHIVED_STATION = {
    "uid": "bigint",
    "sdate": "date",
    "meta": STATION_META,
    "readings": READINGS,
}

FLIGHT_LINE = {"file_name": "string", "line_no": "bigint", "line_text": "string"}
STAGED_LINE = {
    "file_name": "string",
    "line_no": "bigint",
    "run_id": "bigint",
    "target_table": "string",
    "line_text": "string",
}

# Keys

ROUTE = ("origin", "dest")
ROUTE_DAY = ("fl_date", *ROUTE)
FLIGHT_KEY = (
    "fl_date",
    "op_carrier",
    "op_carrier_fl_num",
    "origin",
    "dest",
    "crs_dep_time",
)
SCHEDULE_KEY = (
    "carrier",
    "fl_num",
    "origin",
    "dest",
    "crs_dep_time",
    "crs_arr_time",
    "weekday",
)

# Derived tables

SCHEDULE = {
    "carrier": "string",
    "fl_num": "int",
    "origin": "string",
    "dest": "string",
    "crs_dep_time": "int",
    "crs_arr_time": "int",
    "weekday": "int",
    "first_flight_in_ds": "date",
    "last_flight_in_ds": "date",
}
CALENDAR_DAY = {
    "fl_date": "date",
    "year": "int",
    "month": "int",
    "day": "int",
    "week_of_year": "int",
    "day_of_week": "int",
}
AIRPORT = {
    "name": "string",
    "faa": "string",
    "state": "string",
    "long": "double",
    "lat": "double",
    "elev": "double",
}
ROUTE_DAY_METRICS = {
    "fl_date": "date",
    "origin": "string",
    "dest": "string",
    "sum_delays_arrival": "double",
    "sum_delays_weather": "double",
    "qty_flights": "bigint",
    "scheduled_el_time": "double",
    "actual_el_time": "double",
    "actual_vs_sch_time": "double",
    "sum_cancelled": "double",
    "sum_diverted": "double",
    "delays_above_30": "bigint",
    "delays_above_15perc": "bigint",
    "count_weather_canc": "bigint",
}
FACT = {**ROUTE_DAY_METRICS, "pcpn_dep": "double", "pcpn_arr": "double"}
DAILY_RAIN = {
    "faa": "string",
    "date": "date",
    "pcpn": "double",
    "stations": "bigint",
    "numeric_readings": "bigint",
}

# Warehouse tables: the four star schema tables with narrower types, listed in load order.

WAREHOUSE: Mapping[str, Schema] = {
    "flights": {
        **SCHEDULE,
        "carrier": "varchar(2)",
        "origin": "varchar(3)",
        "dest": "varchar(3)",
    },
    "dates": CALENDAR_DAY,
    "airports": {
        **AIRPORT,
        "faa": "varchar(3)",
        "state": "varchar(2)",
        "long": "float",
        "lat": "float",
        "elev": "float",
    },
    "final_dataset": {
        **dict.fromkeys(FACT, "float"),
        "fl_date": "date",
        "origin": "varchar(3)",
        "dest": "varchar(3)",
        "qty_flights": "int",
    },
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL column list for ``CREATE TABLE`` or a DataFrame reader."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


def max_length(sql_type: str) -> int | None:
    """Return ``n`` for ``varchar(n)``, or None for any other type."""
    match = re.fullmatch(r"varchar\((\d+)\)", sql_type)
    return int(match[1]) if match else None


def varchar_to_string(schema: Schema) -> Schema:
    """Replace ``varchar`` types with ``string`` for use in DataFrames. Only tables support ``varchar``."""
    return {
        name: "string" if max_length(sql_type) else sql_type
        for name, sql_type in schema.items()
    }
