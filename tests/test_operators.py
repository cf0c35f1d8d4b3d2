"""Test general-purpose operators against plain Python reference results."""

import math
from random import Random

import numpy as np
from pyspark.sql import functions as F

from rainroute import schemas
from rainroute.operators.gauges import nearest_gauges
from rainroute.operators.nested import flatten_structs
from rainroute.operators.ranking import exact_percentiles
from rainroute.operators.relational import null_safe_join, subtotals, with_run_start
from rainroute.operators.weather import archived_stations
from tests.builders import day, table
from tests.comparing import assert_same_rows


def test_null_safe_join_matches_null_keys(spark):
    left = table(
        spark, {"key": "int", "a": "string"}, [(1, "one"), (None, "none"), (2, "two")]
    )
    right = table(
        spark,
        {"key": "int", "b": "string"},
        [(1, "eins"), (None, "nichts"), (0, "null")],
    )
    expected = [
        (1, "one", "eins"),
        (None, "none", "nichts"),
        (2, "two", None),
        (0, None, "null"),
    ]
    assert_same_rows(null_safe_join(left, right, ["key"], "full"), expected)


def test_date_gap_starts_new_run(spark):
    df = table(
        spark,
        {"key": "string", "day": "date"},
        [("a", day(n)) for n in (0, 1, 2, 4)] + [("b", day(3))],
    )
    run_lengths = with_run_start(df, ["key"], "day").groupBy("key", "run_start").count()
    assert_same_rows(
        run_lengths, [("a", day(0), 3), ("a", day(4), 1), ("b", day(3), 1)]
    )


def test_grouping_level_distinguishes_null_key_from_subtotal(spark):
    df = table(spark, {"key": "string", "n": "int"}, [("a", 1), ("a", 2), (None, 4)])
    totals = subtotals(df, {"each": ["key"], "all": []}, {"n": F.col("n")})
    assert_same_rows(totals, [("each", "a", 3), ("each", None, 4), ("all", None, 7)])


def test_flatten_structs_handles_arbitrary_nesting(spark):
    nested = spark.sql("""
        SELECT 1 AS id, 2 AS a_id, named_struct('ID', 3, 'x.y', 4, 'tags', map('k', 'v')) AS a,
            array(named_struct('inner', array(named_struct('leaf', 5), NULL)), NULL) AS `b``c`,
            array(array(named_struct('kept', 6))) AS grid""")
    assert flatten_structs(nested).first().asDict(recursive=True) == {
        "id": 1,
        "a_id": 2,
        "a_ID_2": 3,
        "x.y": 4,
        "tags": {"k": "v"},
        "leaf": [[5, None], None],
        "grid": [[{"kept": 6}]],
    }


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    groups = {
        "continuous": rng.standard_cauchy(5000) * 1e3,
        "ties": rng.integers(-3, 4, 500).astype(float),
        "narrow": 1e6 + rng.random(200) / 1e3,
        None: np.array([7.0]),
    }
    quantiles = {"least": 0.0, "median": 0.5, "p99": 0.99, "most": 1.0}
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    actual = exact_percentiles(
        table(spark, {"name": "string", "x": "double"}, rows), ["name"], "x", quantiles
    )
    expected = [
        (name, len(x), *np.quantile(x, list(quantiles.values())).tolist())
        for name, x in groups.items()
    ]
    assert_same_rows(actual, expected)


def test_exact_percentiles_sort_nan_last(spark):
    df = table(
        spark,
        {"key": "int", "x": "double"},
        [(1, x) for x in (math.nan, math.inf, 1.0, -math.inf, 0.0)],
    )
    actual = exact_percentiles(
        df, ["key"], "x", {"a": 0.0, "b": 0.5, "c": 0.75, "d": 1.0}
    )
    assert_same_rows(actual, [(1, 5, -math.inf, 1.0, math.inf, math.nan)])


def test_nearest_gauges_match_brute_force_search(spark):
    rng = Random(3)
    centres = [(0.0, 0.0), (179.8, -30.0), (45.0, 89.7), (-90.0, 40.0)]

    def sample_point_near(centre):
        long, lat = (degrees + rng.uniform(-1.5, 1.5) for degrees in centre)
        return [(long + 180) % 360 - 180, min(lat, 90)]

    def great_circle_km(*points):
        a, b = (
            [math.cos(y) * math.cos(x), math.cos(y) * math.sin(x), math.sin(y)]
            for x, y in np.radians(points)
        )
        return 6371 * math.atan2(np.linalg.norm(np.cross(a, b)), np.dot(a, b))

    airports = {
        f"A{i}": sample_point_near(centre) for i, centre in enumerate(centres * 10)
    }
    # Place many gauges at A0's exact coordinates; those with the lowest IDs belong to A0 itself.
    gauges = [(code, airports["A0"]) for code in ["A0"] * 8 + ["X"] * 8]
    gauges += [("X", sample_point_near(centre)) for centre in centres * 8]
    # Surround other airports with dense gauge clusters, from tens of metres to tens of kilometres across.
    for i, stddev_degrees in ((3, 0.0003), (4, 0.003), (7, 0.03), (8, 0.3)):
        long, lat = airports[f"A{i}"]
        gauges += [
            (None, [rng.gauss(long, stddev_degrees), rng.gauss(lat, stddev_degrees)])
            for _ in range(150)
        ]
    expected = []
    for faa, airport_coords in airports.items():
        candidates = [
            (great_circle_km(airport_coords, coords), uid)
            for uid, (code, coords) in enumerate(gauges)
            if code != faa
        ]
        nearest = sorted(candidates, key=lambda gauge: (round(gauge[0], 6), gauge[1]))[
            :3
        ]
        expected += [(faa, round(km, 6)) for km, _ in nearest if km <= 100]

    station_rows = [
        (uid, None, {"ll": coords, "sids": [code and f"{code} 3"]})
        for uid, (code, coords) in enumerate(gauges)
    ]
    airport_rows = [(faa, *airport_coords) for faa, airport_coords in airports.items()]
    actual = nearest_gauges(
        table(
            spark, {"faa": "string", "long": "double", "lat": "double"}, airport_rows
        ),
        archived_stations(table(spark, schemas.ARCHIVED_STATION, station_rows)),
    )
    assert_same_rows(actual.select("faa", F.round("distance_km", 6)), expected)
    assert_same_rows(
        actual.filter("faa = 'A0'").select("position", "uid"), [(1, 8), (2, 9), (3, 10)]
    )
