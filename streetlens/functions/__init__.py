"""Column expressions used across the operators."""

from streetlens.functions.cells import cell_coordinate
from streetlens.functions.numbers import round_hundredths
from streetlens.functions.periods import is_daytime, is_rush_hour, local_hour
from streetlens.functions.text import decimal_text
from streetlens.functions.timeparse import event_date, event_time, lag_seconds

__all__ = [
    "cell_coordinate",
    "decimal_text",
    "event_date",
    "event_time",
    "is_daytime",
    "is_rush_hour",
    "lag_seconds",
    "local_hour",
    "round_hundredths",
]
