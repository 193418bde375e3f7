"""Great-circle distance and a 3-D grid for neighbour searches.

Points are placed on a sphere of radius ``EARTH_RADIUS_M``.  For neighbour searches the
points are also mapped to Earth-centred x, y, z coordinates and binned into cubes of a
given side: the straight-line (chord) distance never exceeds the great-circle distance,
so two points within ``d`` metres always lie in the same or adjacent cubes of side
``d``.  That turns a distance join into an equi-join on cube ids, with no polar or
date-line special cases.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_008.8


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def ecef(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    p, lam = F.radians(lat), F.radians(lon)
    return (EARTH_RADIUS_M * F.cos(p) * F.cos(lam), EARTH_RADIUS_M * F.cos(p) * F.sin(lam),
            EARTH_RADIUS_M * F.sin(p))


def cube(lat: Column, lon: Column, side_m: float) -> Column:
    """Id of the cube of side ``side_m`` holding the point, as a struct of three longs."""
    x, y, z = ecef(lat, lon)
    return F.struct(F.floor(x / side_m).alias("cx"), F.floor(y / side_m).alias("cy"),
                    F.floor(z / side_m).alias("cz"))


NEIGHBOUR_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def neighbour_cubes(cell: Column) -> Column:
    """Array of the 27 cubes around (and including) ``cell``."""
    return F.array(*[F.struct((cell["cx"] + dx).alias("cx"), (cell["cy"] + dy).alias("cy"),
                              (cell["cz"] + dz).alias("cz"))
                     for dx, dy, dz in NEIGHBOUR_OFFSETS])
