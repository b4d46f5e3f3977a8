"""Joins by distance on the globe.

Places are put into a grid of cubes around the Earth's centre rather than one
of degrees: it has no poles and no date line, and any pair of coordinates, also
one out of range, falls somewhere on the sphere. Blocks of the grid overlap:
a place has one home block and lies in the reach of eight, so two places no
more than half a block's width apart always share the home block of the first.
That turns a search by distance into a join on equal keys.
"""

from __future__ import annotations

from itertools import product
from math import asin, sin

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def straight_km(way_km: float) -> float:
    """Length of the straight line between places that far apart along the surface."""
    return 2 * EARTH_KM * sin(way_km / (2 * EARTH_KM))


def surface_km(line_km: float) -> float:
    """Way along the surface between places joined by a straight line of that length."""
    return 2 * EARTH_KM * asin(min(1.0, line_km / (2 * EARTH_KM)))


def great_circle_km(latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column) -> Column:
    """Distance on a sphere of radius 6371 km, between coordinates in degrees."""
    across = F.sin(F.radians(to_latitude - latitude) / 2)
    along = F.sin(F.radians(to_longitude - longitude) / 2)
    part = across * across + F.cos(F.radians(latitude)) * F.cos(F.radians(to_latitude)) * along * along
    return F.asin(F.sqrt(F.least(F.greatest(part, F.lit(0.0)), F.lit(1.0)))) * (2 * EARTH_KM)


def position_km(latitude: Column, longitude: Column) -> list[Column]:
    """The place as three coordinates from the Earth's centre. A straight line
    between two places is never longer than the way along the surface."""
    phi, theta = F.radians(latitude), F.radians(longitude)
    return [F.cos(phi) * F.cos(theta) * EARTH_KM, F.cos(phi) * F.sin(theta) * EARTH_KM, F.sin(phi) * EARTH_KM]


def cube(latitude: Column, longitude: Column, width_km: float) -> Column:
    """Key of the cube of this width that a place lies in."""
    return F.xxhash64(*[F.floor(x / width_km) for x in position_km(latitude, longitude)])


def home_block(latitude: Column, longitude: Column, reach_km: float) -> Column:
    """Key of the block that holds every place up to ``reach_km`` away."""
    return F.xxhash64(*[F.floor(x / (2 * reach_km) + 0.5) for x in position_km(latitude, longitude)])


def blocks_in_reach(latitude: Column, longitude: Column, reach_km: float) -> Column:
    """Keys of the blocks a place lies in, as an array of eight."""
    low = [F.floor(x / (2 * reach_km)) for x in position_km(latitude, longitude)]
    return F.array(*[F.xxhash64(*[x + step for x, step in zip(low, steps)]) for steps in product((0, 1), repeat=3)])
