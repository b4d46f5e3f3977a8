"""Event time: the zone-less ISO-8601 text a sensor puts in its record.

Sensors write their clock as ``yyyy-MM-ddTHH:mm:ss`` with an optional
fraction of one to six digits, in UTC. Anything else (``N/A``, epoch digits,
slashes, impossible dates such as 2026-02-30T25:61:00, spaces, zone suffixes)
reads as null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, 'T', time, optional 1-6 fraction digits.
EVENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"


def event_time(text: Column | str) -> Column:
    """Parse event-time text as a UTC instant (TIMESTAMP), null when invalid.

    A ``Z`` is appended and parsed as the zone, so the result is the same
    instant whatever the session time zone is.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(EVENT_TIME_PATTERN))


def event_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in the session zone (UTC in every job)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(ts)


def lag_seconds(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
