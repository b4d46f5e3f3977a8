"""Location cells: coordinates rounded to two decimals (about 1 km).

A cell groups nearby sensors and is the key of the weather-observation
lookup. Rounding is decimal and takes halves away from zero, so 40.505 falls
in cell 40.51 and -28.505 in -28.51.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CELL_DECIMALS = 2


def cell_coordinate(coordinate: Column | str, decimals: int = CELL_DECIMALS) -> Column:
    """Round a coordinate to its cell, halves away from zero."""
    coordinate = F.col(coordinate) if isinstance(coordinate, str) else coordinate
    return F.round(coordinate, decimals)
