"""Messages traced to polls, and polls without a message, against plain loops."""

from datetime import timedelta

from pyspark.sql import functions as F

from hoverline.plans import tracing
from hoverline.session import use_utc
from tests.logref import messages

SECOND = timedelta(seconds=1)


def _polls_by_drone(spark, data):
    by_drone = {}
    for poll in spark.read.parquet(f"{data}/sensor_polls.parquet").select(
            "drone_id", "polled_at", "flight_id", "mono_s").distinct().collect():
        by_drone.setdefault(poll.drone_id, []).append(poll)
    return by_drone


def test_every_message_meets_its_nearest_poll(spark, sf_small):
    use_utc(spark)
    polls = _polls_by_drone(spark, sf_small)
    runs = dict(spark.read.parquet(f"{sf_small}/flight_runs.parquet").select("flight_id", "drone_id").collect())
    files = spark.read.parquet(f"{sf_small}/archived_logs.parquet").collect()
    flights = {f.path: f.flight_id for f in files}
    want = {}
    for path, line, at, *_ in messages([(f.path, bytes(f.content)) for f in files]):
        if at is not None:
            drone = runs.get(flights[path])
            near = [(abs(p.polled_at.timestamp() - at), p.polled_at, p.flight_id, p.mono_s)
                    for p in polls.get(drone, ()) if abs(p.polled_at.timestamp() - at) <= 1]
            want[path, line] = (drone, *(min(near)[2:] if near else (None, None)))
    got = tracing.message_poll_match(spark, sf_small).collect()
    assert {(r.path, r.line_no): (r.drone_id, r.flight_id, r.mono_s) for r in got} == want
    assert len(got) == len(want) and any(r.flight_id is not None for r in got)


def test_ties_and_limits(spark):
    """Made-up instants: exactly a second away counts, and the earlier of two equally near polls wins."""
    at = lambda c: F.timestamp_micros((F.col(c) * 1_000_000).cast("bigint"))
    sent = spark.createDataFrame([(1, 10.0), (1, 20.0), (2, 10.0), (None, 10.0)], "drone_id bigint, s double") \
        .select("drone_id", at("s").alias("sent_at"))
    polls = spark.createDataFrame(
        [(1, 9.5, 7, 0.1), (1, 10.5, 6, 0.1), (1, 9.5, 5, 0.9), (1, 9.5, 5, 0.2), (1, 21.0, 5, 3.0), (2, 11.000001, 1, 1.0)],
        "drone_id bigint, s double, flight_id bigint, mono_s double").withColumn("polled_at", at("s"))
    rows = tracing.match_polls(sent, polls).orderBy("drone_id", "sent_at").collect()
    assert [tuple(r)[2:] for r in rows] == [(None, None, None), (5, 0.2, -0.5), (5, 3.0, 1.0), (None, None, None)]


def _uncovered(polls, sent):
    return {(p.flight_id, p.mono_s) for p in polls if not any(
        m.drone_id == p.drone_id and abs(m.sent_at - p.polled_at) <= SECOND
        and m.arrived_at <= p.polled_at + timedelta(minutes=10) for m in sent)}
