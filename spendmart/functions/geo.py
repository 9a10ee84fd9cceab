"""Geospatial expressions for coordinates in degrees with two decimal places."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendmart.functions import ColumnOrName, as_column
from spendmart.schemas import AMOUNT

EARTH_RADIUS_KM = 6371.0
CELLS_PER_DEGREE = 100


def cell_index(degrees: ColumnOrName) -> Column:
    """Convert a coordinate in degrees to an integer grid cell index."""
    return (as_column(degrees) * CELLS_PER_DEGREE).cast("bigint")


def cell_degrees(index: ColumnOrName) -> Column:
    return (as_column(index).cast("decimal(18,0)") / CELLS_PER_DEGREE).cast(AMOUNT)


def position(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Return a struct of `latitude` and `longitude`, or null if either is null or out of range."""
    latitude = as_column(latitude)
    longitude = as_column(longitude)
    is_valid = latitude.between(-90, 90) & longitude.between(-180, 180)
    return F.when(
        is_valid, F.struct(latitude.alias("latitude"), longitude.alias("longitude"))
    )


def great_circle_km(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the distance in kilometres between two positions, using the haversine formula."""
    start, end = as_column(start), as_column(end)
    sin_half_dlat = F.sin(F.radians(end["latitude"] - start["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(end["longitude"] - start["longitude"]) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(start["latitude"]))
        * F.cos(F.radians(end["latitude"]))
        * sin_half_dlon
        * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))
    )
