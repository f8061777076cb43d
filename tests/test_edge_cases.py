"""Boundary cases of each rule on small inputs built in the test.

All readings, payloads and file contents below are made up for the tests.
"""

import datetime as dt
import json
import logging
import math
import os

import pytest
from pyspark.sql import functions as F

from hoverline.functions import epoch_seconds, parse_iso_instant
from hoverline.operators.landings import detect_landings, landing_marks, trim_after_landing
from hoverline.operators.messages import decode_messages, message_payload, to_messages
from hoverline.operators.polls import (
    cap_capture,
    cap_duration,
    distinct_polls_by_flight,
    downsample,
    fill_readings,
    with_seq,
)
from hoverline.operators.report import NoResultFiles, window_report

POLL_SCHEMA = ("flight_id bigint, mono_s double, height_cm double, flow_vx_cms double, "
               "flow_vy_cms double, flow_x_legacy_cms double, flow_y_legacy_cms double")


def polls(spark, rows):
    """Polls of flight 1 from (mono_s, height, speed) triples."""
    data = [(1, t, h, s, 0.0, None, None) for t, h, s in rows]
    return spark.createDataFrame(data, POLL_SCHEMA)


def landing_of(spark, rows, hold_s=3.0):
    marked = landing_marks(with_seq(fill_readings(distinct_polls_by_flight(polls(spark, rows)))),
                           hold_s=hold_s)
    found = detect_landings(marked).collect()
    return marked, (found[0].landing_s if found else None)


def test_landing_fires_when_the_hold_is_reached_inclusive_limits(spark):
    rows = [(0.5 * i, 5.0, 5.0) for i in range(7)]
    assert landing_of(spark, rows)[1] == 3.0


def test_landing_needs_the_full_hold(spark):
    rows = [(0.5 * i, 5.0, 5.0) for i in range(6)]
    assert landing_of(spark, rows)[1] is None


def test_a_missing_height_restarts_the_timer(spark):
    rows = [(0.5 * i, None if i == 2 else 0.0, 0.0) for i in range(13)]
    marked, landing = landing_of(spark, rows)
    assert landing == 4.5
    assert trim_after_landing(marked).count() == 10


def test_zero_hold_still_needs_a_second_sample(spark):
    assert landing_of(spark, [(0.0, 0.0, 0.0), (0.5, 0.0, 0.0)], hold_s=0.0)[1] == 0.5
    assert landing_of(spark, [(0.0, 0.0, 0.0)], hold_s=0.0)[1] is None


def test_error_code_counts_as_low_and_speed_limit_is_inclusive(spark):
    rows = [(0.5 * i, -100.0, 5.0) for i in range(7)]
    assert landing_of(spark, rows)[1] == 3.0
    rows = [(0.5 * i, 0.0, 5.0001) for i in range(7)]
    assert landing_of(spark, rows)[1] is None


def test_flow_falls_back_to_legacy_then_zero(spark):
    df = spark.createDataFrame(
        [(1, 0.0, 1.0, None, 4.0, None, None), (1, 1.0, 1.0, 3.0, None, None, 4.0)],
        POLL_SCHEMA)
    speeds = sorted(r.speed_cms for r in fill_readings(df).collect())
    assert speeds == [4.0, 5.0]


def test_duration_cap_is_strict(spark):
    df = polls(spark, [(0.0, 1.0, 1.0), (0.5, 1.0, 1.0), (1.0, 1.0, 1.0)])
    assert cap_duration(df.withColumn("run_for_s", F.lit(1.0))).count() == 2


@pytest.mark.parametrize("hz,expected", [(4.0, 200), (2.0, 120), (0.5, 120)])
def test_capture_cap_needs_both_limits(spark, hz, expected):
    df = with_seq(distinct_polls_by_flight(polls(spark, [(i / hz, 1.0, 1.0) for i in range(200)])))
    capped = cap_capture(df.withColumn("capture_s", F.lit(60.0))
                         .withColumn("capture_min_msgs", F.lit(120)))
    assert capped.count() == expected


def test_fixed_rate_sampling_keeps_the_nearest_poll(spark):
    rows = [(t, 1.0, 1.0) for t in (0.0, 0.516, 0.984, 1.516, 2.0)]
    df = distinct_polls_by_flight(polls(spark, rows))
    kept = sorted(r.mono_s for r in downsample(df, 1.0).collect())
    assert kept == [0.0, 0.984, 2.0]


def test_every_nth_row_of_the_status_feed(spark):
    df = spark.createDataFrame([(1, i) for i in range(7)], "flight_id bigint, seq bigint")
    picked = df.where((F.col("seq") + 1) % 3 == 0)
    assert sorted(r.seq for r in picked.collect()) == [2, 5]


def _messages(spark, rows):
    schema = ("event_time timestamp, height double, battery double, pitch double, "
              "roll double, yaw double")
    return spark.createDataFrame(rows, schema)


def _records(spark, payloads):
    rows = [(None, p.encode(), 0, i) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "key binary, value binary, partition int, offset bigint")


def test_decoding_keeps_only_timed_objects_and_nulls_bad_fields(spark):
    # Made-up payloads: not JSON, no timestamp, a quoted height.
    out = decode_messages(_records(spark, ["junk", '{"height":1}',
                                           '{"timestamp":1,"height":"x"}'])).collect()
    assert len(out) == 1 and out[0].timestamp == 1.0 and out[0].height is None


def test_decoding_edge_forms(spark):
    # Made-up payloads: exponent, bare NaN, quoted NaN, trailing junk, cut off.
    payloads = ['{"timestamp": 1.5E+01, "height": NaN, "pitch": "NaN"}',
                '{"timestamp": 16, "height": 2} trailing',
                '{"timestamp": 17, "height": 2',
                '{"timestamp": true}']
    out = decode_messages(_records(spark, payloads)).collect()
    assert len(out) == 1
    assert out[0].timestamp == 15.0 and math.isnan(out[0].height) and out[0].pitch is None
    assert int(out[0].event_time.replace(tzinfo=dt.timezone.utc).timestamp()) == 15


def test_event_time_is_the_same_instant_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = decode_messages(_records(spark, ['{"timestamp": 1762065000.9}']))
        assert out.select(F.unix_seconds("event_time")).first()[0] == 1762065000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("text,expected", [
    ("2024-01-01T00:00:00-05:00", 1704085200.0),
    ("  2024-01-01 05:00:00  ", 1704085200.0),
    ("2024-01-01 05:00:00.250000", 1704085200.25),
    ("2024-01-01 05:00:00+0000", 1704085200.0),
    ("n/a", None), ("", None), (None, None),
    ("2024-01-01", None), ("2024-01-01 05:00:00.1234567", None),
])
def test_iso_text_to_epoch_seconds(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(epoch_seconds(parse_iso_instant("t"))).first()[0] == expected


def test_payload_writes_nan_as_explicit_null(spark):
    df = spark.createDataFrame([(1.0, float("nan"))], "ts double, h double")
    msgs = to_messages(df, {"height": "h", "pitch": "h", "roll": "h", "yaw": "h",
                            "battery": "h"}, F.col("ts"))
    payload = json.loads(msgs.select(message_payload(msgs).cast("string")).first()[0])
    assert payload == {"timestamp": 1.0, "height": None, "pitch": None, "roll": None,
                       "yaw": None, "battery": None}


def _log_files(spark, files):
    rows = [(p, dt.datetime(2026, 1, 1), len(c), c) for p, c in files]
    return spark.createDataFrame(
        rows, "path string, modificationTime timestamp, length bigint, content binary")


def _part(folder, name, header, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(header + "\n" + "\n".join(rows) + "\n")


def test_report_keeps_the_first_files_window(spark, scratch):
    header = "start_time,end_time,avg_height,avg_battery,avg_pitch,avg_roll,avg_yaw"
    _part(scratch, "part-0.csv", header, ["2026-01-01T00:00:00.000Z,2026-01-01T00:00:10.000Z,1,1,1,1,1"])
    _part(scratch, "part-1.csv", header, ["2026-01-01T00:00:00.000Z,2026-01-01T00:00:10.000Z,2,2,2,2,"])
    _part(scratch, "notes.csv", header, ["2026-01-01T00:00:00.000Z,x,9,9,9,9,9"])
    rows = window_report(spark, [scratch]).collect()
    assert len(rows) == 5 and {r.value for r in rows} == {1.0}
    assert {r.label for r in rows} >= {"Height (cm)", "Yaw (deg)"}


def test_report_skips_a_missing_metric_and_needs_start_time(spark, scratch, caplog):
    _part(f"{scratch}/a", "part-0.csv", "start_time,avg_height,avg_battery,avg_pitch,avg_roll",
          ["2026-01-01T00:00:00.000Z,1,2,3,"])
    with caplog.at_level(logging.WARNING):
        rows = window_report(spark, [f"{scratch}/a"]).collect()
    assert sorted(r.metric for r in rows) == ["avg_battery", "avg_height", "avg_pitch", "avg_roll"]
    assert [r.value for r in rows if r.metric == "avg_roll"] == [None]
    assert "avg_yaw" in caplog.text
    _part(f"{scratch}/b", "part-0.csv", "avg_height", ["1"])
    with pytest.raises(ValueError):
        window_report(spark, [f"{scratch}/b"])
    os.makedirs(f"{scratch}/c")
    with pytest.raises(NoResultFiles):
        window_report(spark, [f"{scratch}/c"])



def test_flight_log_name_from_start_time(spark):
    from hoverline.functions import flight_log_name

    df = spark.createDataFrame([(dt.datetime(2025, 10, 29, 19, 10, 16),)], "t timestamp")
    assert df.select(flight_log_name("t")).first()[0] == "flight_20251029_191016"


def test_union_parts_fills_missing_columns(spark):
    from hoverline.operators.report import union_parts

    a = spark.createDataFrame([(1, 2.0)], "start_time int, avg_height double")
    b = spark.createDataFrame([(3,)], "start_time int")
    rows = sorted(tuple(r) for r in union_parts([a, b]).collect())
    assert rows == [(1, 2.0), (3, None)]
    with pytest.raises(NoResultFiles):
        union_parts([])


def test_round_readings_rounds_decimal_halves_away_from_zero(spark):
    from hoverline.operators.polls import round_readings

    df = spark.createDataFrame([(12.3455, -0.0125)], "a double, b double")
    assert tuple(round_readings(df, ("a", "b")).first()) == (12.346, -0.013)


def test_mean_of_readings(spark):
    from hoverline.functions import mean

    rows = [(i % 3, 0.1) for i in range(10)]
    df = spark.createDataFrame(rows, "k int, x double")
    for parts in (1, 3, 7):
        got = df.repartition(parts, "k").agg(mean("x")).first()[0]
        assert got == pytest.approx(0.1)
    mixed = spark.createDataFrame([(0.1,), (float("nan"),)], "x double")
    assert math.isnan(mixed.agg(mean("x")).first()[0])
    fine = spark.createDataFrame([(1.0 / 3,), (2.0 / 3,)], "x double")
    assert fine.agg(mean("x")).first()[0] == pytest.approx(0.5)
    empty = spark.createDataFrame([(None,)], "x double")
    assert empty.agg(mean("x")).first()[0] is None


def test_sample_variance_of_readings(spark):
    from hoverline.functions import sample_variance

    rows = [(i % 4, x) for i, x in enumerate([179.0, -179.0, 0.5, 10.25, 33.125, -7.0])]
    df = spark.createDataFrame(rows, "k int, x double")
    want = statistics_variance([179.0, -179.0, 0.5, 10.25, 33.125, -7.0])
    for parts in (1, 4):
        assert df.repartition(parts, "k").agg(sample_variance("x")).first()[0] == pytest.approx(want)
    one = spark.createDataFrame([(1.0,)], "x double")
    assert one.agg(sample_variance("x")).first()[0] is None
    irrational = spark.createDataFrame([(math.sqrt(2),), (math.pi,)], "x double")
    assert irrational.agg(sample_variance("x")).first()[0] == pytest.approx(
        statistics_variance([math.sqrt(2), math.pi]))


def statistics_variance(values):
    """Sample variance of exact fractions, rounded once."""
    from fractions import Fraction

    xs = [Fraction(v) for v in values]
    m = sum(xs) / len(xs)
    return float(sum((x - m) ** 2 for x in xs) / (len(xs) - 1))
