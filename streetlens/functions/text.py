"""Number formatting for human-readable alert reasons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_text(value: Column | str) -> Column:
    """Shortest decimal text that reads back as the same double.

    Always carries a fraction digit (``24.5``, ``130.0``), as a sensor
    reading is printed, and never an exponent (``10000000.0``, ``0.0005``).
    """
    value = F.col(value) if isinstance(value, str) else value
    text = value.cast("double").cast("string")
    return F.when(text.contains("E"), _without_exponent(text)).otherwise(text)


def _without_exponent(text: Column) -> Column:
    """``-1.25E-4`` as ``-0.000125``, ``1.0E7`` as ``10000000.0``."""
    sign, whole, fraction, power = (F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i) for i in range(1, 5))
    digits = F.concat(whole, F.when(fraction == "0", "").otherwise(fraction))
    power = power.try_cast("int")
    padded = F.rpad(digits, F.greatest(F.length(digits), power + 2), "0")
    large = F.concat(F.substring(padded, F.lit(1), power + 1), F.lit("."), F.substring(padded, power + 2, F.length(padded)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.concat(sign, F.when(power > 0, large).otherwise(small))
