"""Plan properties that keep the jobs scalable.

* no Python evaluation and no cross or nested-loop joins anywhere;
* an exchange to a single partition only ever receives aggregated rows,
  never raw readings;
* log scans read only the columns the job needs;
* a lookup by log position reaches the Parquet scan as a pushed filter.
"""

import re

import pytest
from pyspark.sql import DataFrameWriter

from streetlens.plans import lookups, traffic
from streetlens.plans.reference_sql import available
from tests.catalog import plan_function

STREAMS = {
    "replay_safe_ingest",
    "traffic_alert_stream",
    "live_sensor_summary",
    "congestion_window_stream",
    "traffic_stream_monitor",
    "weather_enrich_stream",
}
NAMES = sorted(set(available()) - STREAMS) + ["speed_quantiles", "delivery_lag_quantiles", "approx_distinct_sensors", "congestion_forecast"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_plan_shape(spark, tiny_tables, name):
    plan = _plan(plan_function(name)(spark, tiny_tables))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan), name
    assert not re.search(r"CartesianProduct|BroadcastNestedLoopJoin", plan), name
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1]
            assert "Aggregate" in child, f"{name}: single-partition exchange over {child.strip()[:80]}"


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_streams_run_no_python(spark, tiny_tables, name, monkeypatch):
    plans, write = [], DataFrameWriter.parquet

    def recorded(self, path, *args, **options):
        plans.append(_plan(self._df))
        return write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", recorded)
    plan_function(name)(spark, tiny_tables)
    assert len(plans) >= 2
    assert not re.search(r"Python|Pandas|Arrow|CartesianProduct|BroadcastNestedLoopJoin", "".join(plans))


def _formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_scans_read_only_needed_columns(spark, tiny_tables):
    plan = _formatted(traffic.congestion_windows(spark, tiny_tables))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        columns = {c.split(":")[0] for c in schema.split(",")}
        assert columns <= {"value", "topic", "partition", "offset", "timestamp"}, columns
        assert "key" not in columns


def test_position_lookup_is_pushed_to_the_scan(spark, tiny_tables):
    plan = _formatted(lookups.next_readings(spark, tiny_tables, starts={0: 10, 2: 20}))
    pushed = re.findall(r"PushedFilters: \[(.*)\]", plan)
    assert any("GreaterThanOrEqual(offset,10)" in p and "GreaterThanOrEqual(offset,20)" in p for p in pushed), pushed
