"""Nearest-gauge search and imputation of missing airport precipitation."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainroute.date_window import DateWindow
from rainroute.functions.columns import first_matching_label, explode_records
from rainroute.functions.geo import cartesian_km, great_circle_km, is_valid_coordinate
from rainroute.functions.rain import parse_hundredths, to_inches
from rainroute.functions.stats import ratio_of_sums
from rainroute.operators.relational import top_n_per_group
from rainroute.operators.weather import with_station_location, explode_series
from rainroute.runtime.scratch import broadcast_if_small, checkpoint

# Each grid level divides the search radius by the scale factor, so 100 km shrinks to about 400 m at the finest level.
_GRID_SCALE_FACTOR = 4
_GRID_LEVELS = 5


def nearest_gauges(
    airports: DataFrame, stations: DataFrame, k: int = 3, radius_km: float = 100.0
) -> DataFrame:
    """Return each airport's ``k`` nearest stations within ``radius_km``, excluding its own. Ties go to the lower id.

    Locations are indexed on a grid of cubes twice the search radius wide. Every point within that radius of an airport
    lies in the eight cubes around the nearest grid vertex, so an equi-join on the cube key finds every candidate.
    Airports in dense areas use a smaller radius, which limits the candidates however many gauges are in range.
    """
    has_valid_coords = is_valid_coordinate(F.col("long"), F.col("lat"))
    airports = airports.filter(has_valid_coords).select("faa", "long", "lat")
    gauges = _prune_colocated_gauges(
        with_station_location(stations)
        .filter(has_valid_coords)
        .select("uid", "faa", "long", "lat"),
        k,
    )
    gauges = _explode_grid_levels(gauges, radius_km)
    neighbor_keys = (_cube_key(*offsets) for offsets in product((-0.5, 0.5), repeat=3))
    airport_cubes = _select_finest_grid_level(
        _explode_grid_levels(airports, radius_km), gauges, k
    ).select("faa", "long", "lat", F.explode(F.array(*neighbor_keys)).alias("cube"))
    gauge_cubes = gauges.withColumn("cube", _cube_key(0, 0, 0)).selectExpr(
        "uid", "faa AS gauge_faa", "long AS gauge_long", "lat AS gauge_lat", "cube"
    )
    distance = great_circle_km(
        F.col("long"), F.col("lat"), F.col("gauge_long"), F.col("gauge_lat")
    )
    candidates = (
        gauge_cubes.join(airport_cubes, "cube")
        .filter("NOT faa <=> gauge_faa")
        .select("faa", "uid", distance.alias("distance_km"))
        .filter(F.col("distance_km") <= radius_km)
    )
    nearest = top_n_per_group(candidates, ["faa"], ["distance_km", "uid"], k)
    return nearest.select("faa", "position", "uid", "distance_km")


def fill_from_gauges(
    airports: DataFrame, rain: DataFrame, stations: DataFrame, window: DateWindow
) -> DataFrame:
    """Return precipitation and its ``source`` for every airport and day in the date window.

    Missing amounts are imputed as the mean of the nearest gauges, weighted by inverse squared distance. Distances are
    clamped to a minimum of 1 km to avoid infinite weights.
    """
    weights = nearest_gauges(airports, stations).select(
        "faa", "uid", F.pow(F.greatest("distance_km", F.lit(1.0)), -2).alias("weight")
    )
    series = stations.select("uid", "sdate", "data").join(
        broadcast_if_small(checkpoint(weights)), "uid"
    )
    gauge_readings = (
        explode_series(series)
        .filter(window.contains("date"))
        .select(
            "faa",
            "date",
            "weight",
            to_inches(parse_hundredths(F.col("pcpn"))).alias("inches"),
        )
        .filter(F.col("inches").isNotNull())
    )
    airport_readings = rain.filter(window.contains("date")).select(
        "faa", "date", F.col("pcpn").alias("own")
    )
    date_spine = airports.select(
        "faa", F.explode(window.dates()).alias("date"), F.lit(True).alias("wanted")
    )
    airport_days = (
        date_spine.unionByName(airport_readings, allowMissingColumns=True)
        .unionByName(gauge_readings, allowMissingColumns=True)
        .groupBy("faa", "date")
        .agg(
            F.max("wanted").alias("wanted"),
            F.max("own").alias("own"),
            ratio_of_sums(F.col("weight") * F.col("inches"), "weight").alias(
                "estimate"
            ),
            F.count("inches").alias("gauges"),
        )
    )
    has_airport_reading = F.col("own").isNotNull()
    return airport_days.filter("wanted").select(
        "faa",
        "date",
        F.coalesce("own", "estimate").alias("pcpn"),
        first_matching_label(
            {
                "own": has_airport_reading,
                "gauges": F.col("gauges") > 0,
                "none": F.lit(True),
            }
        ).alias("source"),
        F.when(has_airport_reading, 0)
        .otherwise(F.col("gauges"))
        .cast("int")
        .alias("gauges"),
    )


def _explode_grid_levels(locations: DataFrame, radius_km: float) -> DataFrame:
    """Return one row per location and grid ``level``, with ``x``, ``y`` and ``z`` in units of its cube width."""
    cartesian = locations.withColumns(
        dict(zip("xyz", cartesian_km(F.col("long"), F.col("lat"))))
    )
    levels = explode_records(
        *(
            {"level": level, "width": 2.0 * radius_km / _GRID_SCALE_FACTOR**level}
            for level in range(_GRID_LEVELS)
        )
    )
    return cartesian.select("*", levels).withColumns(
        {axis: F.expr(f"{axis} / width") for axis in "xyz"}
    )


def _select_finest_grid_level(
    airports: DataFrame, gauges: DataFrame, k: int
) -> DataFrame:
    """Select each airport's finest level with at least ``k`` gauges guaranteed in range, falling back to level 0.

    A cell is a quarter of a cube wide, so that its diagonal is shorter than the radius. Only gauges without an
    airport code are counted, because those are eligible for every airport.
    """
    cell_key = F.expr("struct(level, floor(4 * x), floor(4 * y), floor(4 * z))")
    dense_cells = (
        gauges.filter("faa IS NULL")
        .groupBy(cell_key.alias("cell"))
        .count()
        .filter(F.col("count") >= k)
    )
    eligible_levels = (
        airports.withColumn("cell", cell_key)
        .join(dense_cells, "cell", "left")
        .filter("level = 0 OR count IS NOT NULL")
    )
    return top_n_per_group(eligible_levels, ["faa"], [F.desc("level")], 1)


def _cube_key(*offsets: float) -> Column:
    indices_sql = ", ".join(
        f"floor({axis} + {offset}D) AS {axis}" for axis, offset in zip("xyz", offsets)
    )
    return F.expr(f"struct(level, {indices_sql})")


def _prune_colocated_gauges(gauges: DataFrame, k: int) -> DataFrame:
    """Drop colocated gauges that cannot be among any airport's ``k`` nearest.

    Colocated gauges tie on distance, so the lowest ids rank first. An airport excludes only gauges with its own code,
    so keeping ``k`` per code and then ``2 * k`` per location preserves every airport's result.
    """
    top_per_code = top_n_per_group(gauges, ["long", "lat", "faa"], ["uid"], k).drop(
        "position"
    )
    return top_n_per_group(top_per_code, ["long", "lat"], ["uid"], 2 * k).drop(
        "position"
    )
