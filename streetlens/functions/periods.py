"""Time-of-day periods that drive traffic and energy patterns.

Hours are whole clock hours and inclusive: 09:59 is still in the 7-9 rush
hour and 10:00 is not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rush hours: 7-9 in the morning and 17-19 in the evening, inclusive.
RUSH_HOURS = (7, 8, 9, 17, 18, 19)
# Energy daytime: hours 6 to 22, inclusive.
DAYTIME_FIRST_HOUR = 6
DAYTIME_LAST_HOUR = 22


def local_hour(ts: Column | str, tz: str = "UTC") -> Column:
    """Clock hour of an instant in zone ``tz`` (for a UTC session)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    if tz == "UTC":
        return F.hour(ts)
    return F.hour(F.from_utc_timestamp(ts, tz))


def is_rush_hour(ts: Column | str, tz: str = "UTC") -> Column:
    """True in hours 7-9 and 17-19; null when the time is null."""
    return local_hour(ts, tz).isin(*RUSH_HOURS)


def is_daytime(ts: Column | str, tz: str = "UTC") -> Column:
    """True in hours 6-22; null when the time is null."""
    return local_hour(ts, tz).between(DAYTIME_FIRST_HOUR, DAYTIME_LAST_HOUR)
