"""Every query runs over empty tables and returns rows of its usual shape."""

import os
import tempfile

import pytest

from streetlens import schemas
from tests.catalog import PLAN_MODULES, plan_function

EMPTY_SCHEMAS = {
    "traffic_log": schemas.ENVELOPE,
    "weather_log": schemas.ENVELOPE,
    "energy_log": schemas.ENVELOPE,
    "weather_fetches": "fetch_id bigint, fetched_at timestamp, latitude double, longitude double, payload string",
    "weather_polls": "fetch_id bigint, fetched_at timestamp, latitude double, longitude double, payload string",
    "record_lines": "line_no bigint, line string",
    "traffic_archive": "sensor_id string, sensor_type string, vehicle_count int, average_speed double, "
    "congestion_level string, timestamp string, partition int, offset bigint",
}

QUERY_NAMES = sorted(
    {
        name
        for module in PLAN_MODULES
        for name in dir(module)
        if not name.startswith("_") and name in __import__("streetlens.plans.reference_sql", fromlist=["available"]).available()
    }
)


@pytest.fixture(scope="module")
def empty_tables(spark):
    folder = tempfile.mkdtemp(prefix="streetlens-empty-")
    for name, schema in EMPTY_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", QUERY_NAMES + ["congestion_forecast", "speed_quantiles", "preview_rows", "weather_impact"])
def test_query_on_empty_tables(spark, empty_tables, name):
    df = plan_function(name)(spark, empty_tables)
    rows = df.collect()
    if name == "snapshot_profile":
        assert len(rows) == 1 and rows[0]["total_records"] == 0 and rows[0]["top_sensors"] == []
    elif name == "publish_stats":
        assert [(r["topic"], r["sent"], r["rejected"], r["failed"]) for r in rows] == [(None, 0, 0, 0)]
    elif name == "weather_impact":
        assert len(rows) == 8 and {(r["readings"], r["effect"]) for r in rows} == {(0, None)}
    elif name == "archive_time_travel":
        assert [tuple(r) for r in rows] == [(0, None, 0, 0, 0, None)]
    else:
        assert rows == [], name
