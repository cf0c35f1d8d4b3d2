"""Geospatial expressions using a spherical Earth model. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(long: Column, lat: Column) -> Column:
    return long.between(-180, 180) & lat.between(-90, 90)


def great_circle_km(
    long_a: Column, lat_a: Column, long_b: Column, lat_b: Column
) -> Column:
    sin_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_dlong = F.sin(F.radians(long_b - long_a) / 2)
    haversine = (
        sin_dlat * sin_dlat
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_dlong * sin_dlong
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def cartesian_km(long: Column, lat: Column) -> list[Column]:
    """Convert to Earth-centred x, y and z, which avoids grid discontinuities at the antimeridian and poles."""
    xy_radius = EARTH_RADIUS_KM * F.cos(F.radians(lat))
    return [
        xy_radius * F.cos(F.radians(long)),
        xy_radius * F.sin(F.radians(long)),
        EARTH_RADIUS_KM * F.sin(F.radians(lat)),
    ]


def floor_to_grid(degrees: Column, step: int = 1) -> Column:
    """Round a coordinate down to a multiple of ``step``."""
    return (F.floor(degrees / step) * float(step)).try_cast("int")
