"""Archive versions, data retention and the live dashboard. All rows are made up."""

import datetime as dt
import tempfile

import pytest

from streetlens import schemas
from streetlens.plans import history, retention
from streetlens.sources import tables
from streetlens.sources.logs import stream_log
from streetlens.streaming.dashboard import read_dashboard, start_live_dashboard
from tests.builders import envelopes, traffic_record

DAY = dt.datetime(2026, 3, 4)


def _message(offset, at, **fields):
    return (0, offset, at, traffic_record(ts=at.isoformat(), **fields))


def _rows(df):
    return sorted(tuple(r) for r in df.select("partition", "offset", "sensor_id").collect())


def test_versions_stay_readable_and_a_repeated_load_adds_nothing(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="streetlens-history-")
    later = DAY + dt.timedelta(days=2)
    log = envelopes(spark, [_message(0, DAY, sensor="A"), _message(1, DAY, sensor="B"), (0, 2, later, None)])
    assert history.load_log_dates(spark, log, root) == [DAY.date(), later.date()]
    first = [(0, 0, "A"), (0, 1, "B")]
    assert _rows(history.read_archive(spark, root, version=0)) == first
    assert _rows(history.read_archive(spark, root, log_date=dt.date(2026, 3, 5))) == first
    assert _rows(history.read_archive(spark, root)) == [*first, (0, 2, None)]
    with pytest.raises(ValueError):
        history.read_archive(spark, root, version=2)

    history.load_log_dates(spark, log.union(log), root)
    states = {r.version: (r.log_date, r.added, r.records, r.sensors, r.newest_event) for r in history.archive_states(spark, root).collect()}
    assert states == {
        0: (DAY.date(), 2, 2, 2, DAY), 1: (later.date(), 1, 3, 2, DAY), 2: (DAY.date(), 0, 3, 2, DAY), 3: (later.date(), 0, 3, 2, DAY),
    }

    # A load that fails before its part is added changes nothing; the next one makes up for it.
    more = envelopes(spark, [_message(3, later, sensor="C")])
    with monkeypatch.context() as m:
        m.setattr(history.tables, "add_part", lambda *_: (_ for _ in ()).throw(OSError("storage is full")))
        with pytest.raises(OSError):
            history.load_log_dates(spark, more, root)
    assert history.read_archive(spark, root).count() == 3
    history.load_log_dates(spark, more, root)
    assert history.read_archive(spark, root).count() == 4


ARCHIVE = "sensor_id string, vehicle_count int, average_speed double, congestion_level string, timestamp string, partition int, offset long"


def _retention_tables(spark, rows):
    root = tempfile.mkdtemp(prefix="streetlens-retention-")
    archive, hours = f"{root}/archive", f"{root}/hours"
    tables.write_version(spark.createDataFrame(rows, ARCHIVE), archive)
    return archive, hours


OLD_AND_NEW = [
    ("A", 10, 20.0, "high", "2026-03-03T23:10:00", 0, 0),
    ("A", None, 40.0, "High", "2026-03-03T23:59:59.999999", 0, 1),
    (None, None, None, None, "2026-03-03T05:00:00", 0, 2),
    ("A", 1, 1.0, "low", "2026-03-04T00:00:00", 0, 3),
    ("A", 2, 2.0, "low", "N/A", 0, 4),
    ("A", 3, 3.0, "low", None, 0, 5),
]


def _hours(spark, root):
    return {(r[0], r[1].hour): tuple(r[2:]) for r in retention.hourly_summaries(spark, root).collect()}


def test_old_readings_become_summaries_that_take_in_late_ones(spark):
    archive, hours = _retention_tables(spark, OLD_AND_NEW)
    retention.apply_retention(spark, archive, hours, DAY.date())
    summed = {("A", 23): (2, 10.0, 10, 30.0, 1), (None, 5): (1, None, None, None, 0)}
    assert _hours(spark, hours) == summed
    assert sorted(r.offset for r in tables.read_current(spark, archive).collect()) == [3, 4, 5]

    before = tables.current_parts(spark, archive), tables.current_parts(spark, hours)
    retention.apply_retention(spark, archive, hours, DAY.date())
    assert (tables.current_parts(spark, archive), tables.current_parts(spark, hours)) == before

    late = spark.createDataFrame([("A", 30, None, "high", "2026-03-03T23:00:00", 0, 6)], ARCHIVE)
    tables.write_version(tables.read_current(spark, archive).union(late), archive)
    retention.apply_retention(spark, archive, hours, DAY.date())
    assert _hours(spark, hours) == summed | {("A", 23): (3, 20.0, 30, 30.0, 2)}


def test_a_run_that_stops_after_the_summaries_is_finished_by_the_next(spark):
    archive, hours = _retention_tables(spark, OLD_AND_NEW)
    assert retention.store_summaries(spark, archive, hours, DAY.date())
    summed = _hours(spark, hours)
    # The next run has a later cutoff, which takes one more reading.
    retention.apply_retention(spark, archive, hours, dt.date(2026, 3, 5))
    assert _hours(spark, hours) == summed | {("A", 0): (1, 1.0, 1, 1.0, 0)}
    assert sorted(r.offset for r in tables.read_current(spark, archive).collect()) == [4, 5]


def test_dashboard_follows_sensors_across_districts_and_restarts(spark):
    root = tempfile.mkdtemp(prefix="streetlens-dashboard-")
    north, south = {"latitude": 41.25, "longitude": 28.5}, {"latitude": 40.5, "longitude": 28.5}
    minute = dt.timedelta(minutes=1)

    def run(*messages):
        envelopes(spark, messages).coalesce(1).write.mode("append").parquet(f"{root}/log")
        logs = {schemas.TRAFFIC_TOPIC: stream_log(spark, f"{root}/log")}
        start_live_dashboard(logs, f"{root}/table", f"{root}/checkpoint").awaitTermination()
        return {r[0]: tuple(r[2:5]) for r in read_dashboard(spark, f"{root}/table").collect()}

    a, b = _message(0, DAY + minute, sensor="A", location=south, speed=10.0, level="high"), _message(1, DAY, sensor="B", location=south, speed=30.0)
    assert run(a, b) == {40.5: (2, 1, 20.0)}
    # A moves away; B's older reading arrives late; a replay and a reading without place change nothing.
    moved = _message(2, DAY + 2 * minute, sensor="A", location=north, speed=50.0)
    late = _message(3, DAY - minute, sensor="B", location=north, speed=90.0)
    assert run(moved, late, a, _message(4, DAY + 9 * minute, sensor="B", location=None)) == {41.3: (1, 0, 50.0), 40.5: (1, 0, 30.0)}
    assert run(_message(5, DAY + 3 * minute, sensor="B", location=north, speed=70.0)) == {41.3: (2, 0, 60.0)}
