"""Traffic anomaly rules, alerts and alert lines.

A rule is a name, a severity, a condition and a reason, all built from
columns, so rules run inside whole-stage code generation with no Python per
row. The default rules (comparisons are strict; a null metric never fires):

* ``severe_congestion`` (high): congestion level exactly ``high`` and speed
  below 25 km/h - "Speed {speed} km/h with high congestion";
* ``high_volume`` (medium): more than 120 vehicles - "{count} vehicles
  detected";
* ``speed_anomaly`` (medium): speed below 15 or above 120 km/h - "Unusual
  speed: {speed} km/h".

Rules are independent and one reading can break all of them; an alert lists
the broken rules in rule order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streetlens.functions.text import decimal_text

ANOMALY = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

ALERT_METRICS = ["vehicle_count", "average_speed", "congestion_level"]


@dataclass(frozen=True)
class Rule:
    """One anomaly rule: ``condition`` and ``reason`` build columns lazily."""

    type: str
    severity: str
    condition: Callable[[], Column]
    reason: Callable[[], Column]

    def fired(self) -> Column:
        """True when the rule fires; a null comparison counts as false."""
        return F.coalesce(self.condition(), F.lit(False))

    def anomaly(self) -> Column:
        """The ``{type, severity, reason}`` struct, or null if not fired."""
        return F.when(
            self.fired(),
            F.struct(
                F.lit(self.type).alias("type"),
                F.lit(self.severity).alias("severity"),
                self.reason().alias("reason"),
            ),
        )


def traffic_rules(
    severe_speed: float = 25.0,
    high_volume: int = 120,
    slow_speed: float = 15.0,
    fast_speed: float = 120.0,
) -> list[Rule]:
    """The traffic rules, in the order alerts list them."""
    def speed() -> Column:
        return F.col("average_speed")

    return [
        Rule(
            "severe_congestion",
            "high",
            lambda: (F.col("congestion_level") == F.lit("high")) & (speed() < F.lit(severe_speed)),
            lambda: F.concat(F.lit("Speed "), decimal_text(speed()), F.lit(" km/h with high congestion")),
        ),
        Rule(
            "high_volume",
            "medium",
            lambda: F.col("vehicle_count") > F.lit(high_volume),
            lambda: F.concat(F.col("vehicle_count").cast("string"), F.lit(" vehicles detected")),
        ),
        Rule(
            "speed_anomaly",
            "medium",
            lambda: (speed() < F.lit(slow_speed)) | (speed() > F.lit(fast_speed)),
            lambda: F.concat(F.lit("Unusual speed: "), decimal_text(speed()), F.lit(" km/h")),
        ),
    ]


RULE_TYPES = [rule.type for rule in traffic_rules()]


def anomalies_column(rules: list[Rule] | None = None) -> Column:
    """Array of the anomaly structs of the rules a row breaks, in order."""
    rules = rules or traffic_rules()
    return F.array_compact(F.array(*[rule.anomaly() for rule in rules]))


def alerts(readings: DataFrame, rules: list[Rule] | None = None, keep: list[str] | None = None) -> DataFrame:
    """One nested alert per reading that breaks at least one rule.

    Output: the ``keep`` columns (default ``partition, offset``), then
    ``sensor_id, timestamp, location``, ``metrics`` (count, speed,
    congestion) and ``anomalies``. Readings breaking no rule are dropped.
    Stateless, so it runs unchanged on a stream.
    """
    keep = ["partition", "offset"] if keep is None else keep
    flagged = readings.select(
        *keep,
        "sensor_id",
        "timestamp",
        "location",
        F.struct(*[F.col(m) for m in ALERT_METRICS]).alias("metrics"),
        anomalies_column(rules).alias("anomalies"),
    )
    return flagged.where(F.size("anomalies") > 0)


def alert_lines(alerts_df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One printable line per broken rule: ``[SEVERITY] type: reason``.

    ``rule_no`` is the rule's 1-based place among the reading's broken rules.
    """
    keep = ["partition", "offset"] if keep is None else keep
    exploded = alerts_df.select(*keep, F.posexplode("anomalies").alias("pos", "a"))
    return exploded.select(
        *keep,
        (F.col("pos") + 1).cast("int").alias("rule_no"),
        F.concat(
            F.lit("["), F.upper(F.col("a.severity")), F.lit("] "), F.col("a.type"), F.lit(": "), F.col("a.reason")
        ).alias("line"),
    )


def rule_hits_by_group(readings: DataFrame, group: list[str], rules: list[Rule] | None = None) -> DataFrame:
    """Per group and rule: ``readings`` in the group, ``hits`` and ``hit_rate``.

    One pass: the group's reading count and every rule's hit count are
    computed in the same aggregate, then unpivoted to one row per rule.
    """
    rules = rules or traffic_rules()
    agg = readings.groupBy(*group).agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.count_if(rule.fired()).alias(rule.type) for rule in rules],
    )
    stacked = agg.unpivot(group + ["readings"], [rule.type for rule in rules], "rule", "hits")
    return stacked.select(
        *group,
        "rule",
        "readings",
        "hits",
        (F.col("hits") / F.col("readings")).alias("hit_rate"),
    )
