"""Approximate queries stay inside their stated tolerances.

Exact answers are computed by brute force in pandas from the same decoded
rows: a returned quantile must be an observed value whose rank among the
group's sorted values is within 1% of the group size of the target rank, and
a distinct-count estimate must be within 5% of the exact count.
"""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from streetlens.operators.summaries import with_lag
from streetlens.plans import topics, traffic
from streetlens.plans.inputs import mixed_positions, traffic_positions

PROBABILITIES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _rank_ok(values: np.ndarray, returned: float, q: float) -> bool:
    values = np.sort(values)
    n = len(values)
    below = np.searchsorted(values, returned, side="left")
    upto = np.searchsorted(values, returned, side="right")
    if upto == below:
        return False  # not an observed value
    target = q * n
    return below - 0.01 * n <= target <= upto + 0.01 * n


def _check_groups(exact: pd.DataFrame, approx_rows, keys, value):
    groups = {(k if isinstance(k, tuple) else (k,)): g[value].to_numpy() for k, g in exact.groupby(keys, dropna=False)}
    assert len(groups) == len(approx_rows)
    for row in approx_rows:
        key = tuple(row[k] for k in keys)
        values = groups[key]
        assert row["readings"] == len(values)
        for name, q in PROBABILITIES.items():
            assert _rank_ok(values, row[name], q), (key, name, row[name])


def test_speed_quantiles(spark, small_tables):
    exact = traffic_positions(spark, small_tables, ["sensor_id", "average_speed"]).where("average_speed IS NOT NULL")
    pdf = exact.select("sensor_id", "average_speed").toPandas().fillna({"sensor_id": "<null>"})
    rows = [r.asDict() for r in traffic.speed_quantiles(spark, small_tables).collect()]
    for r in rows:
        r["sensor_id"] = r["sensor_id"] if r["sensor_id"] is not None else "<null>"
    _check_groups(pdf, rows, ["sensor_id"], "average_speed")


def test_delivery_lag_quantiles(spark, small_tables):
    lagged = with_lag(mixed_positions(spark, small_tables, fields=["timestamp"]))
    pdf = lagged.select("topic", F.to_date("event_time").alias("event_date"), "lag").toPandas()
    rows = topics.delivery_lag_quantiles(spark, small_tables).collect()
    _check_groups(pdf, rows, ["topic", "event_date"], "lag")


def test_approx_distinct_sensors(spark, small_tables):
    readings = mixed_positions(spark, small_tables, fields=["sensor_id", "timestamp"]).where(
        "event_time IS NOT NULL AND sensor_id IS NOT NULL"
    )
    exact = {
        (r["topic"], r["event_date"]): (r["readings"], r["sensors"])
        for r in readings.groupBy("topic", F.to_date("event_time").alias("event_date"))
        .agg(F.count("*").alias("readings"), F.count_distinct("sensor_id").alias("sensors"))
        .collect()
    }
    rows = topics.approx_distinct_sensors(spark, small_tables).collect()
    assert len(rows) == len(exact)
    for r in rows:
        readings, sensors = exact[(r["topic"], r["event_date"])]
        assert r["readings"] == readings
        assert abs(r["sensors"] - sensors) <= 0.05 * sensors
