"""Estimate minutes of delay per inch of rain with route, carrier and date fixed effects.

Route effects are absorbed exactly by demeaning every variable within its route. The remaining regression terms are
the two rain columns and one indicator per carrier and per date. The indicators' Gram matrix is the sum of:

- for each carrier-date pair, the outer product of its indicator vector, weighted by its flight count
- for each route, the negated outer product of its term totals, divided by its flight count

A single aggregation of the flights provides all of these. The indicators are then partialled out by an iterative
solver that operates on DataFrames.
"""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainroute.functions.columns import alias_expressions, explode_records
from rainroute.models.outer_products import MAX_PASSES, compute_explained_products
from rainroute.operators.cleaning import drop_null_keys
from rainroute.operators.relational import null_safe_join
from rainroute.runtime.scratch import land, temporary_folder
from rainroute.schemas import ROUTE

_RAIN_COLUMNS = ("pcpn_dep", "pcpn_arr")
_MEASURE_COLUMNS = (*_RAIN_COLUMNS, "arr_delay")
_MEASURE_PAIRS = tuple(product(_MEASURE_COLUMNS, repeat=2))

# Rounding error threshold and solver convergence tolerance, both relative to a sum of squares.
_EPSILON = 1e-10
_TOLERANCE = 1e-16


def estimate_controlled_rain_effect(
    flight_weather: DataFrame, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Return ``minutes_per_inch`` for each rain ``term``. Both coefficients are null if they are not identifiable."""
    spark, slopes = flight_weather.sparkSession, [None] * len(_RAIN_COLUMNS)
    with temporary_folder(spark, "regression") as scratch_dir:
        totals = land(
            _compute_sufficient_stats(
                drop_null_keys(flight_weather, ["op_carrier", *_MEASURE_COLUMNS])
            ),
            f"{scratch_dir}/totals",
        )
        route_totals = totals.filter("carrier IS NULL AND date IS NULL")
        scatter = (
            F.expr(f"sum({left}_{right} - {left} * {right} / flights)")
            for left, right in _MEASURE_PAIRS
        )
        global_stats = route_totals.agg(
            F.expr("coalesce(sum(flights), 0) AS flights"),
            F.array(*(F.sum(f"{name}_{name}") for name in _MEASURE_COLUMNS)).alias(
                "squares"
            ),
            F.array(*scatter).alias("scatter"),
        ).first()
        if all(rain_sum_squares := global_stats.squares[: len(_RAIN_COLUMNS)]):
            entries = land(
                _build_vector_entries(totals, route_totals), f"{scratch_dir}/entries"
            )
            sums = {name: f"sum({name})" for name in _MEASURE_COLUMNS} | {
                "scale": "sum(value) FILTER (WHERE weight < 0)"
            }
            terms = entries.groupBy("term").agg(*alias_expressions(sums))
            tolerances = {
                name: _TOLERANCE * sum_squares
                for name, sum_squares in zip(_MEASURE_COLUMNS, global_stats.squares)
            }
            explained = compute_explained_products(
                entries.drop(*_MEASURE_COLUMNS), terms, tolerances, max_passes
            )
            normal_equations = (
                np.reshape(global_stats.scatter, explained.shape) - explained
            )[: len(_RAIN_COLUMNS)]
            slopes = _solve_coefficients(
                normal_equations[:, :-1],
                normal_equations[:, -1],
                np.sqrt(rain_sum_squares),
            )
    records = (
        {
            "term": term,
            "minutes_per_inch": F.lit(slope).cast("double"),
            "flights": F.lit(global_stats.flights).cast("long"),
        }
        for term, slope in zip(_RAIN_COLUMNS, slopes)
    )
    return spark.range(1, numPartitions=1).select(explode_records(*records))


def _compute_sufficient_stats(flights: DataFrame) -> DataFrame:
    """Aggregate counts, sums and cross products by (carrier, date), (route, carrier), (route, date) and route."""
    indicators = {
        "carrier": "'carrier ' || op_carrier",
        "date": "'date ' || unix_date(fl_date)",
    }
    sums = {name: f"sum({name})" for name in _MEASURE_COLUMNS}
    cross_products = {
        f"{left}_{right}": f"sum({left} * {right})" for left, right in _MEASURE_PAIRS
    }
    return (
        flights.select(*ROUTE, *alias_expressions(indicators), *_MEASURE_COLUMNS)
        .groupingSets(
            [[*indicators], [*ROUTE, "carrier"], [*ROUTE, "date"], [*ROUTE]],
            *ROUTE,
            *indicators,
        )
        .agg(*alias_expressions({"flights": "count(*)"} | sums | cross_products))
    )


def _build_vector_entries(totals: DataFrame, route_totals: DataFrame) -> DataFrame:
    """Build the sparse vectors for the outer product sum. Route entries also hold their term's centred measures."""
    carrier_date_entries = totals.filter("origin IS NULL").selectExpr(
        "struct(false AS is_route, carrier AS one, date AS other) AS vector",
        "double(flights) AS weight",
        "explode(array(carrier, date)) AS term",
        "1D AS value",
    )
    route_term_totals = totals.filter(
        "origin IS NOT NULL AND coalesce(carrier, date) IS NOT NULL"
    )
    joined = null_safe_join(
        route_term_totals,
        route_totals.select(
            *ROUTE, F.struct("flights", *_MEASURE_COLUMNS).alias("route")
        ),
        ROUTE,
    )
    route_entries = joined.selectExpr(
        "struct(true AS is_route, origin AS one, dest AS other) AS vector",
        "-1 / route.flights AS weight",
        "coalesce(carrier, date) AS term",
        "double(flights) AS value",
        *(
            f"{name} - flights * route.{name} / route.flights AS {name}"
            for name in _MEASURE_COLUMNS
        ),
    )
    return route_entries.unionByName(carrier_date_entries, allowMissingColumns=True)


def _solve_coefficients(
    gram_matrix: np.ndarray, rhs: np.ndarray, scale: np.ndarray
) -> list[float | None]:
    """Solve for the slopes. Both are None if the fixed effects fully explain any combination of the rain columns."""
    if np.linalg.eigvalsh(gram_matrix / np.outer(scale, scale))[0] < _EPSILON:
        return [None] * len(rhs)
    return np.linalg.solve(gram_matrix, rhs).tolist()
