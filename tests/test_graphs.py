"""Test graph operators and graph queries against brute-force reference implementations."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise, product
from random import Random

import pytest

from rainroute.analysis import queries
from rainroute.operators.graph import (
    EDGES_PER_BLOCK,
    connected_components,
    page_rank,
    shortest_paths,
)
from rainroute.runtime.scratch import ConvergenceError
from tests import brute_force
from tests.builders import table
from tests.comparing import assert_same_rows, expected_records


def random_edges(num_nodes: int, num_edges: int) -> list[tuple[str, str, int]]:
    rng = Random(5)
    pairs = rng.sample(list(product(range(num_nodes), repeat=2)), num_edges)
    return [
        (f"n{source}", f"n{target}", rng.randint(1, 50)) for source, target in pairs
    ]


def test_page_rank_converges_or_raises(spark):
    edges = [
        *random_edges(20, 40),
        ("n0", "to", 9),
        ("to", "fro", 1),
        ("fro", "to", 1),
        ("loop", "loop", 3),
    ]
    edges_df = table(
        spark, {"source": "string", "target": "string", "weight": "bigint"}, edges
    )
    actual = {row.node: row.score for row in page_rank(edges_df).collect()}
    expected = brute_force.page_rank(edges, damping=0.85)
    assert actual.keys() == expected.keys()
    assert sum(abs(actual[node] - expected[node]) for node in actual) < 1e-10
    with pytest.raises(ConvergenceError):
        page_rank(edges_df, max_passes=1)


def test_shortest_paths_on_long_chain(spark):
    edges = random_edges(20, 45) + [
        (*pair, 2) for pair in pairwise(["n0", *map(str, range(300))])
    ]
    edges_df = table(
        spark, {"source": "string", "target": "string", "length": "double"}, edges
    )
    actual = shortest_paths(edges_df, table(spark, {"node": "string"}, [("n0",)]))
    hops = brute_force.shortest_distances(
        [(source, target, 1) for source, target, _ in edges], "n0"
    )
    assert_same_rows(
        actual,
        [
            (node, hops[node], length)
            for node, length in brute_force.shortest_distances(edges, "n0").items()
        ],
    )


def test_shortest_paths_does_not_treat_rounding_error_as_negative_cycle(spark):
    edges = [("a", "b", 0.1), ("b", "c", 0.2), ("c", "d", 0.3)]
    edges_df = table(
        spark, {"source": "string", "target": "string", "length": "double"}, edges
    )
    actual = shortest_paths(edges_df, table(spark, {"node": "string"}, [("a",)]))
    assert_same_rows(actual, [("a", 0, 0), ("b", 1, 0.1), ("c", 2, 0.3), ("d", 3, 0.6)])


def test_shortest_paths_raises_on_negative_cycle(spark):
    edges_df = table(
        spark,
        {"source": "string", "target": "string", "length": "double"},
        [("a", "b", 1), ("b", "a", -2)],
    )
    with pytest.raises(ConvergenceError):
        shortest_paths(edges_df, table(spark, {"node": "string"}, [("a",)]))


def test_shortest_paths_treats_nan_length_as_longest(spark):
    edges = [
        ("a", "b", math.nan),
        ("a", "c", math.nan),
        ("a", "d", 1),
        ("d", "c", 1),
        ("b", "e", 1),
    ]
    edges_df = table(
        spark, {"source": "string", "target": "string", "length": "double"}, edges
    )
    actual = shortest_paths(edges_df, table(spark, {"node": "string"}, [("a",)]))
    assert_same_rows(
        actual,
        [("a", 0, 0), ("b", 1, math.nan), ("c", 1, 2), ("d", 1, 1), ("e", 2, math.nan)],
    )


@pytest.mark.parametrize("edges_per_block", [EDGES_PER_BLOCK, 100])
def test_connected_components(spark, edges_per_block):
    rng = Random(2)
    shuffled_chain = pairwise(rng.sample(range(-600, 0), 600))
    ordered_chain = pairwise(range(2**40, 2**40 + 1000))
    hub_edges = [(9999, spoke) for spoke in range(5000, 5500)]
    sparse_edges = [tuple(rng.sample(range(400), 2)) for _ in range(200)]
    edges = [*shuffled_chain, *ordered_chain, *hub_edges, *sparse_edges]
    actual = connected_components(
        table(spark, {"source": "bigint", "target": "bigint"}, edges), edges_per_block
    )
    assert_same_rows(
        actual,
        [
            (node, min(component))
            for component in brute_force.components(edges)
            for node in component
        ],
    )


def test_airport_pagerank(spark, folder):
    route_counts = Counter(
        (row["origin"], row["dest"])
        for row in expected_records(folder, "clean_flights")
    )
    departures = Counter(origin for origin, _ in route_counts.elements())
    scores = brute_force.page_rank(
        [(*route, flight_count) for route, flight_count in route_counts.items()]
    )
    expected = [(code, departures[code], score) for code, score in scores.items()]
    assert_same_rows(queries.airport_pagerank(spark, folder), expected)


def test_route_reach_from_hub(spark, folder):
    rows = expected_records(folder, "clean_flights")
    flights = [(row["origin"], row["dest"], row["crs_elapsed_time"]) for row in rows]
    departures = Counter(origin for origin, _, _ in flights)
    hub = min(departures, key=lambda code: (-departures[code], code), default=None)
    legs = {leg for leg in flights if (leg[2] or 0) > 0}
    minutes = brute_force.shortest_distances(legs, hub)
    hops = brute_force.shortest_distances(
        [(origin, dest, 1) for origin, dest, _ in legs], hub
    )
    codes = {code for leg in flights for code in leg[:2]}
    expected = [(code, hub, hops.get(code), minutes.get(code)) for code in codes]
    assert_same_rows(queries.route_reach_from_hub(spark, folder), expected)


def test_weather_disruption_clusters(spark, folder):
    cancelled = [
        row
        for row in expected_records(folder, "clean_flights")
        if row["cancellation_code"] == "B"
    ]
    flight_edges = [
        ((row["fl_date"], row["origin"]), (row["fl_date"], row["dest"]))
        for row in cancelled
    ]
    nodes = {node for edge in flight_edges for node in edge}
    next_day_edges = [
        (node, next_node)
        for node in nodes
        if (next_node := (node[0] + timedelta(days=1), node[1])) in nodes
    ]
    departures = Counter(origin for origin, _ in flight_edges)
    expected = [
        (
            airport,
            day,
            *min(component),
            len(component),
            sum(departures[node] for node in component),
        )
        for component in brute_force.components(flight_edges + next_day_edges)
        for day, airport in component
    ]
    assert_same_rows(queries.weather_disruption_clusters(spark, folder), expected)


def test_storm_footprints(spark, folder):
    cell_by_uid = {
        row["uid"]: (math.floor(row["long"]), math.floor(row["lat"]))
        for row in expected_records(folder, "array_elements")
        if None not in row.values()
        and abs(row["long"]) <= 180
        and abs(row["lat"]) <= 90
    }
    readings_by_node = defaultdict(list)
    for row in expected_records(folder, "archived_amounts"):
        if row["uid"] in cell_by_uid and (row["inches"] or 0) >= 1:
            readings_by_node[row["date"], *cell_by_uid[row["uid"]]].append(row)
    edges = [
        ((day, long, lat), neighbor)
        for day, long, lat in readings_by_node
        for day_offset, long_offset, lat_offset in product((-1, 0, 1), repeat=3)
        if (
            neighbor := (
                day + timedelta(days=day_offset),
                long + long_offset,
                lat + lat_offset,
            )
        )
        in readings_by_node
    ]
    expected = []
    for storm in brute_force.components(edges):
        readings = [row for node in storm for row in readings_by_node[node]]
        station_count = len({row["uid"] for row in readings})
        max_inches = float(max(row["inches"] for row in readings))
        expected.append(
            (*min(storm), max(storm)[0], len(storm), station_count, max_inches)
        )
    assert_same_rows(queries.storm_footprints(spark, folder), expected)
