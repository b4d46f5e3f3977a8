"""Rounding doubles by their exact binary value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# From here on the steps between doubles are wider than a hundredth.
_WHOLE_FROM = float(2**46)


def round_hundredths(value: Column) -> Column:
    """The double rounded to 2 decimals as IEEE arithmetic defines it.

    ``F.round`` and ``F.bround`` judge the shortest decimal text, in which many
    values look like halves that are not: 2317.25 / 230 prints as 10.075 but
    lies below it, so it gives 10.07. A value exactly halfway goes to the even digit.
    """
    # 100 * value can round to a half by itself. Split in two, both products are exact.
    high = value.cast("float").cast("double")
    low = value - high
    below = F.floor(value * 100)
    over_half, rest = high * 100 - below - 0.5, low * 100
    up = (over_half > -rest) | ((over_half == -rest) & (below % 2 != 0))
    return F.when(F.abs(value) >= _WHOLE_FROM, value).otherwise((below + F.when(up, 1).otherwise(0)) / F.lit(100.0))
