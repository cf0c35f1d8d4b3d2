"""Synthetic input tables with boundary values and deliberately malformed data."""

import json
import math
from datetime import date, datetime, timedelta
from random import Random

from rainroute.schemas import FLIGHT, STAGED_LINE

AIRPORTS = ["AAA", "BBB", "007", "1E5", "aaa", "LONGER"]
ODD_AIRPORTS = [
    " AAA",
    "AA ",
    "AAA ",
    "",
    'A,"',
    "ÅÄÖ",
    "😀😀A",
    "ＡＢＣ",
    "A\nB",
    "\\",
    None,
]
CARRIERS = ["XA", "XB"]
ODD_CARRIERS = ["", " X", '"', "XYZ", "#1", "X\r", "xa", None]
CLOCK_TIMES = [0, 5, 30, 230, 600, 630, 1200, 1201, 1359, 1800, 2350, 2400]
ODD_CLOCK_TIMES = [-5, -170, 60, 975, 2401, 2**31 - 1, -(2**31), None]
AMOUNTS = ["0.00"] * 8 + [
    "0.01",
    "0.09",
    "0.10",
    "0.20",
    "0.49",
    "0.50",
    "0.99",
    "1.00",
    "2.35",
]
ODD_AMOUNTS = [
    "T",
    "M",
    "S",
    "0.45A",
    " 0.25 ",
    "+.5",
    "1.",
    "0.005",
    "0.995",
    "-0.105",
    "1e2",
    "",
    "NaN",
    "t",
    "\t1",
]
ODD_AMOUNTS += ["0.10\n", "00000000001.5", "10000000", "0." + "3" * 60, "٣", None]

# Covers the window boundaries, a year boundary, both DST transitions, and the start of the last season.
DATE_RANGES = [
    (date(2016, 11, 27), 9),
    (date(2016, 12, 29), 7),
    (date(2017, 3, 10), 5),
    (date(2017, 8, 24), 16),
]
DATE_RANGES += [(date(2017, 11, 4), 3), (date(2017, 11, 24), 10)]
DAYS = [
    start_date + timedelta(days=offset)
    for start_date, num_days in DATE_RANGES
    for offset in range(num_days)
]

MALFORMED_BODIES = [
    None,
    "",
    "null",
    "Gateway gave no answer",
    '{"error": "try later"}',
    '{"data": []}',
    '{"data": null}',
    '{"data": {}}',
    '{"data": [null, {}, {"meta": null}, {"meta": {"uid": 1}}]}',
    '[{"data": []}]',
    "{'data': []}",
    '{"data": [{"meta": {"uid": 1, "sids": ["AAA 3"]}, "data": [["7.00"]]}]',
    '{"data": [{"meta": {"uid": 1, "sids": ["AAA 3"]}, "data": [["7.00"]]}]} and more',
    '{"data": [{"meta": {"uid": 1, "sids": ["AAA 3"]}, "data": [["7.00"]]}]}}',
    '{"data": [{"meta": {"uid": 1, "sids": ["AAA 3"]}, "data": ["7.00"]}]}',
    '{"data": [{"meta": {"uid": 1, "sids": ["AAA 3"], "elev": "high"}, "data": [["7.00"]]}]}',
]

FLIGHT_FILES = {
    "plain.csv": [
        "FL_DATE,Origin,dest,OP_CARRIER_FL_NUM,arr_delay,Remark,origin,REMARK,a,a1",
        "2017-01-01,AAA,BBB,905.0,31,,ignored,ignored,,",
        "2017-01-01,AAA,BBB,905.0,31,,ignored,ignored,,",
        '2017-01-01,AAA,BBB,905,31,"said ""no"", twice",x,y,2,1',
        '"2017-01-02","AAA","BBB","+7.","-.5","","","","",""',
        f'2017-01-02,BBB,007,-2147483648,1.,"{"long, " * 20_000}",,,,',
        "2017-01-02,LONGER,AAA,.0,0, spaced ,,,,",
        "2017-01-02,AAA,BBB,2147483648,0,,,,,",
        "2017-01-02,AAA,BBB,1.5,0,,,,,",
        "2017-01-02,AAA,BBB,1.0000000000000000001,0,,,,,",
        "2017-01-02,AAA,BBB,1,1e3,,,,,",
        "2017-01-02,AAA,BBB,1,NaN,,,,,",
        "2017-01-02,AAA,BBB,1, 5,,,,,",
        "2017-01-02,AAA,BBB,1,5d,,,,,",
        "2017-02-29,AAA,BBB,1,0,,,,,",
        "2017-1-2,AAA,BBB,1,0,,,,,",
        "0001-01-01,AAA,BBB,1,0,,,,,",
        "1582-10-10,AAA,BBB,1,0,,,,,",
        "9999-12-31,AAA,BBB,1,0,,,,,",
        "0000-01-01,AAA,BBB,1,0,,,,,",
        '2017-01-02,AA"A,BBB,1,0,,,,,',
        '2017-01-02,"AAA"x,BBB,1,0,,,,,',
        '2017-01-02,"AAA,BBB,1,0,,,,,',
        "2017-01-02,AAA,BBB",
        ",,,,,,,,,",
        ",,,,,,,,,,",
        "",
        "FL_DATE,Origin,dest,OP_CARRIER_FL_NUM,arr_delay,Remark,origin,REMARK,a,a1",
    ],
    "_odd name+100%/é:[1]*.csv": [
        '"dest","FL_DATE",origin,"ÜBRIG, ""x"""',
        "AAA,2017-01-03,BBB,ß",
        "AAA,,BBB,",
    ],
    "types.csv": [
        "whole,wide,decimal,day,mixed,empty",
        "+1,9223372036854775807,1,2016-02-29,1,",
        "-007,9223372036854775808,2.50,2017-12-31,2017-01-01,",
    ],
    "рейсы за январь две тысячи семнадцатого года.csv": ["origin", "AAA"],
    "single.csv": ["origin", "AAA", "", '""'],
    "header only.csv": ["fl_date,origin"],
    "empty header.csv": ["", "x", "x,y"],
    "broken header.csv": ['"fl_date,origin', "2017-01-01,AAA"],
    "upper.CSV": ["fl_date,origin,dest", "2017-01-01,AAA,BBB"],
    "old.csv.bak": ["fl_date,origin,dest", "2017-01-01,AAA,BBB"],
}

_FACT_LINE_TEMPLATE = "{},{},{},1.5,,2,160.0,145.0,0.90625,0,0,0,0,0,{},1.29"
_VALID_RUN = {
    "flights": [
        "XA,1,AAA,BBB,900,1040,0,2016-08-01,2016-08-29",
        '"","+1","",BBB,,,,,',
        ",,,,,,,,",
    ],
    "dates": [
        "2016-08-01,2016,8,1,31,0",
        "2016-08-01,2016,8,1,31,0",
        "2016-02-29,-2147483648,2147483647,,,",
        ",,,,,",
    ],
    "airports": [
        '"FIELD ""ONE"", NORTH",AAA,XS,-90.5,.5,1e3',
        "TWO,AAA,😀😀,,,3.4028235e38",
        ",,,,,",
        ",,,,,",
    ],
    "final_dataset": [
        _FACT_LINE_TEMPLATE.format(*fields)
        for fields in [("2016-08-01", "AAA", "BBB", 0)] * 2
        + [
            ("2016-08-31", "BBB", "AAA", "1E-60"),
            ("", "", "BBB", ""),
            ("", "", "BBB", "-5."),
        ]
        + [("1582-10-10", "A\r", "BBB", "0")]
    ],
}
STAGED_RUNS = {
    1: _VALID_RUN,
    -2: {"final_dataset": _VALID_RUN["final_dataset"]},
    3: {
        **_VALID_RUN,
        "dates": [
            *_VALID_RUN["dates"],
            "2017-02-29,1,1,1,1,x",
            "2016-8-01,1,1,1,1,1",
            "2016-08-01,2.0,1,1,1,1",
            "2016-08-01,1,2147483648,1,1,1",
            "2016-08-01,1,1, 1,1,1",
            "",
        ],
        "airports": [
            "A,AAA ,XS,1,1,1",
            "A,AAA,XS,1e39,1,1",
            "A,AAA,XS,1,NaN,1",
            "A,AAA,XS,1,1,1f",
            'A"B,AAA,XS,1,1,1',
        ],
    },
    4: {
        "Flights": _VALID_RUN["flights"],
        "": ["x"],
        "a/b": [""],
        "täble 😀": ["x"],
        "long" * 100: ["x"],
    },
    2
    ** 40: {
        "flights": ["XYZ,1,LONGER,BBB,,,,,", "XA,1"],
        "final_dataset": [_FACT_LINE_TEMPLATE.format("2016-08-01", "A", "B", "T")],
    },
}


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    flights = [_random_flight(rng) for _ in range(2500)]
    flights += rng.choices(flights, k=100) + [dict.fromkeys(FLIGHT)] * 2
    flights += [{**row, "distance": 1.0} for row in rng.choices(flights, k=30)]
    flights += [{**row, "diverted": -0.0} for row in rng.choices(flights, k=30)]
    rng.shuffle(flights)
    return {
        "flight_records": flights,
        "flight_deliveries": _random_deliveries(rng, flights),
        "station_responses": _random_responses(rng),
        "station_archive": [
            _random_archived_station(rng, uid) for uid in range(-2, 60)
        ],
        "flight_csv_lines": [
            {"file_name": name, "line_no": 3 * index, "line_text": line}
            for name, lines in FLIGHT_FILES.items()
            for index, line in enumerate(lines, start=2)
        ][::-1],
        "staged_csv_lines": [
            dict(
                zip(STAGED_LINE, (f"{run_id}/{target}", line_no, run_id, target, line))
            )
            for run_id, targets in STAGED_RUNS.items()
            for target, lines in targets.items()
            for line_no, line in enumerate(lines, start=1)
        ],
    }


def make_extreme_value_tables() -> dict[str, list[dict]]:
    """Return the edge-case tables with some numbers replaced by very large, infinite or NaN values."""
    tables, rng = make_edge_case_tables(), Random(1)
    extremes = [math.nan, math.inf, -math.inf, 1e308, 1e39]
    tables["flight_records"] = [
        {
            name: _sample_with_edge_cases(
                rng, [row[name]], extremes, 0.003 * (dtype == "double")
            )
            for name, dtype in FLIGHT.items()
        }
        for row in tables["flight_records"]
    ]
    for station in tables["station_archive"][::5]:
        station["meta"] = {
            "sids": ["AAA 3"],
            "elev": math.nan,
            "ll": rng.choices([*extremes, 4.0], k=2),
        }
    for response in tables["station_responses"][:24:3]:
        response["body"] = (
            response["body"]
            .replace('"2.35"', '"9999999.999"')
            .replace("999.5", "1e300")
        )
    return tables


def _sample_with_edge_cases(
    rng: Random, typical_values: list, edge_cases: list, edge_case_rate: float = 0.1
):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else typical_values)


def _random_flight(rng: Random) -> dict:
    delay_columns = [name for name in FLIGHT if name.endswith("_delay")]
    return {
        **{
            name: _sample_with_edge_cases(
                rng, [0.0, 0.0, 10.0, 0.5, None], [-3.0, math.nan], 0.002
            )
            for name in delay_columns
        },
        "fl_date": _sample_with_edge_cases(rng, DAYS, [None, date(1999, 1, 1)], 0.02),
        "op_carrier": _sample_with_edge_cases(rng, CARRIERS, ODD_CARRIERS),
        "op_carrier_fl_num": _sample_with_edge_cases(rng, [1, 2], [0, -1, None]),
        "origin": _sample_with_edge_cases(rng, AIRPORTS + AIRPORTS[:2], ODD_AIRPORTS),
        "dest": _sample_with_edge_cases(rng, AIRPORTS + AIRPORTS[:2], ODD_AIRPORTS),
        "crs_dep_time": _sample_with_edge_cases(rng, CLOCK_TIMES, ODD_CLOCK_TIMES),
        "crs_arr_time": _sample_with_edge_cases(rng, [1040], ODD_CLOCK_TIMES),
        "arr_delay": _sample_with_edge_cases(
            rng,
            [-12.0, -4.0, -0.0, 0.0, 2.5, 7.0, 30.0],
            [30.25, 31.0, 900.0, None],
            0.2,
        ),
        "cancelled": _sample_with_edge_cases(rng, [0.0], [1.0, 1.0, 2.0, None], 0.2),
        "cancellation_code": _sample_with_edge_cases(
            rng, [None], ["A", "B", "B", "B", "C", "D", "b", "B ", ""], 0.2
        ),
        "diverted": _sample_with_edge_cases(rng, [0.0], [1.0, None], 0.05),
        "crs_elapsed_time": _sample_with_edge_cases(
            rng, [100.0, 60.0, 250.0], [0.0, -0.0, -100.0, None]
        ),
        "actual_elapsed_time": _sample_with_edge_cases(
            rng, [100.0, 115.0, 116.0, 69.0], [0.0, -200.0, None]
        ),
        "distance": _sample_with_edge_cases(rng, [500.0], [math.nan, None]),
    }


def _random_deliveries(rng: Random, flights: list[dict]) -> list[dict]:
    existing_flights = rng.choices(flights, k=40)
    reports = existing_flights + [
        {**row, "arr_delay": delay}
        for row in existing_flights[:20]
        for delay in (77.0, None)
    ]
    reports += [_random_flight(rng) for _ in range(80)] + [
        {**row, "diverted": -0.0} for row in existing_flights
    ]
    timestamps = [
        datetime(2017, 3, 12, 2, 30),
        datetime(2017, 9, 8, 23, 59, 59),
        datetime(2018, 1, 1),
    ]
    rows = [
        {"delivery_id": id_, "received_at": rng.choice(timestamps), **row}
        for id_, row in enumerate(reports)
    ]
    return rows + rng.choices(rows, k=20)


def _random_station_metadata(rng: Random, uid: int) -> dict:
    code = (AIRPORTS + ["ZZZ"])[uid % 7]
    typical_sids = [
        [f"{uid} 1", f"{code} 3"],
        [None, "", "XX 32", f"{code}\t 3", "BBB 3"],
    ]
    edge_case_sids = [
        None,
        [],
        [" 3", "3", "A-B 3", "AAA 3\n", "ÅÄÖ 3"],
        [f"{code} 32"],
        ["AAA 3"],
    ]
    typical_coords = [
        [-90.0, 40.0],
        [-90.0, 40.0],
        [-90.3, 40.2],
        [-89.0, 40.5],
        [179.9, 10.0],
        [-179.9, 10.1],
        [20.0, 89.9],
    ]
    edge_case_coords = [
        None,
        [],
        [-90.0],
        [None, 40.0],
        [-190.0, 40.0],
        [-90.0, 40.001, 5.0],
        [-160.0, 89.8],
    ]
    return {
        "name": rng.choice(
            ["FIELD", ' FIELD "TWO", NORTH ', "LINE\r\nBREAK\\", "É", "", None]
        ),
        "state": rng.choice(["XS", "XS", "xs", "", "LONG", None]),
        "ll": _sample_with_edge_cases(rng, typical_coords, edge_case_coords, 0.2),
        "elev": rng.choice([999.5, 1000.0, -10.0, None]),
        "sids": _sample_with_edge_cases(rng, typical_sids, edge_case_sids, 0.15),
    }


def _random_series(rng: Random, length: int) -> list | None:
    edge_cases = [None, [], ["0.30", "9"], ["S"], ["S"], ["1.20A"]]
    readings = [
        _sample_with_edge_cases(
            rng, [[_sample_with_edge_cases(rng, AMOUNTS, ODD_AMOUNTS)]], edge_cases
        )
        for _ in range(length)
    ]
    return _sample_with_edge_cases(rng, [readings], [None, [], readings[:2]])


def _random_responses(rng: Random) -> list[dict]:
    requests = []
    for start_date, num_days in DATE_RANGES * 4:
        uids = rng.choices([*range(10), None], k=7)
        stations = [
            {
                "meta": {"uid": uid, **_random_station_metadata(rng, uid or 0)},
                "data": _random_series(rng, num_days),
            }
            for uid in uids
        ]
        requests.append(
            (
                start_date,
                num_days,
                json.dumps({"closed": 1, "corrupt": "no", "data": stations}, indent=1),
            )
        )
    requests += [(date(2017, 1, 1), 1, body) for body in MALFORMED_BODIES]
    timestamps = [
        datetime(2017, 8, 31, 23, 59, 59),
        datetime(2017, 9, 1),
        datetime(2017, 9, 1, 3),
    ]
    timestamps += [datetime(2017, 3, 12, 2, 30)]
    return [
        {
            "request_id": request_id,
            "sdate": start_date,
            "edate": start_date + timedelta(days=num_days - 1),
            "sids": rng.choice(["AAA,BBB", "AAA,,AAA, BBB,NONE,NONE", ""]),
            "fetched_at": rng.choice(timestamps),
            "body": body,
        }
        for request_id, (start_date, num_days, body) in enumerate(requests)
    ]


def _random_archived_station(rng: Random, uid: int) -> dict:
    meta = _sample_with_edge_cases(
        rng, [_random_station_metadata(rng, uid)], [None], 0.05
    )
    return {
        "uid": uid,
        "sdate": rng.choice(DATE_RANGES[::3])[0],
        "meta": meta,
        "readings": _random_series(rng, 40),
    }
