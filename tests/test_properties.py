"""Property tests: decoding, routing and ordering laws on generated records.

Records are generated, not real; they mix valid values, explicit nulls,
missing fields, quoted numbers and cut-short text.
"""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from streetlens import schemas
from streetlens.operators import routing, sequence
from streetlens.operators.decode import decode_log, distinct_positions
from tests.builders import envelopes

MISSING = object()

speeds = st.one_of(st.floats(0, 250, allow_nan=False).map(lambda x: round(x, 2)), st.none(), st.just(MISSING))
counts = st.one_of(st.integers(0, 500), st.none(), st.just(MISSING), st.integers(0, 500).map(str))
levels = st.one_of(st.sampled_from(["low", "medium", "high", "HIGH", " high", "heavy"]), st.none(), st.just(MISSING))
ids = st.one_of(st.sampled_from(["TRAFFIC_0001", "traffic_0001", "TRAFFIC_0001 ", "", "Tü"]), st.none(), st.just(MISSING))


@st.composite
def raw_values(draw):
    rec = {}
    for name, strategy in [("sensor_id", ids), ("vehicle_count", counts), ("average_speed", speeds), ("congestion_level", levels)]:
        value = draw(strategy)
        if value is not MISSING:
            rec[name] = value
    text = json.dumps(rec, ensure_ascii=False)
    cut = draw(st.one_of(st.none(), st.integers(1, max(1, len(text) - 1))))
    return text if cut is None else text[:cut]


def _expected(text):
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    def typed(name, kind):
        value = obj.get(name)
        if kind is int:
            return value if isinstance(value, int) and not isinstance(value, bool) else None
        if kind is float:
            return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None
        return value if isinstance(value, str) else None
    return (typed("sensor_id", str), typed("vehicle_count", int), typed("average_speed", float), typed("congestion_level", str))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(raw_values(), min_size=1, max_size=25))
def test_decode_follows_the_typing_rules(spark, values):
    got = {
        r["offset"]: r
        for r in decode_log(envelopes(spark, values), schemas.TRAFFIC).collect()
    }
    for offset, text in enumerate(values):
        expected = _expected(text)
        row = got[offset]
        fields = (row["sensor_id"], row["vehicle_count"], row["average_speed"], row["congestion_level"])
        if expected is None:
            assert row["is_object"] is False and fields == (None, None, None, None), text
        else:
            assert row["is_object"] is True and fields == expected, text


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.sampled_from(["traffic", "weather", "energy", "parking", "Traffic", None]), min_size=1, max_size=30))
def test_routed_plus_rejected_is_everything(spark, types):
    lines = [(i, json.dumps({"sensor_id": f"S{i}", "sensor_type": t})) for i, t in enumerate(types)]
    routed = routing.route_lines(spark.createDataFrame(lines, "line_no bigint, line string"))
    sent = routing.routed_records(routed).count()
    rejected = routing.rejected_lines(routed).count()
    assert sent + rejected == len(types)
    assert sent == sum(t in ("traffic", "weather", "energy") for t in types)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 50)), min_size=1, max_size=40), st.integers(1, 5))
def test_arrival_numbers_do_not_depend_on_splitting(spark, positions, parts):
    start = dt.datetime(2026, 3, 4)
    rows = [(p, o, start + dt.timedelta(seconds=o // 3), "{}") for p, o in positions]
    df = distinct_positions(decode_log(envelopes(spark, rows), schemas.TRAFFIC)).select("log_time", "partition", "offset")
    got = {(r["partition"], r["offset"]): r["seq"] for r in sequence.with_arrival_seq(df.repartition(parts)).collect()}
    unique = sorted({(start + dt.timedelta(seconds=o // 3), p, o) for p, o in positions})
    assert got == {(p, o): i + 1 for i, (_, p, o) in enumerate(unique)}
