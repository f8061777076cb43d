"""Property tests: the landing rule against a plain loop, and message round trips.

Flights and readings are random, made up for the tests.
"""

import math
import random

import pytest
from pyspark.sql import functions as F

from hoverline.operators.landings import detect_landings, landing_marks
from hoverline.operators.messages import decode_messages, message_payload, to_messages
from hoverline.operators.polls import distinct_polls_by_flight, fill_readings, with_seq

POLL_SCHEMA = ("flight_id bigint, mono_s double, height_cm double, flow_vx_cms double, "
               "flow_vy_cms double, flow_x_legacy_cms double, flow_y_legacy_cms double")


def loop_landing(polls, max_height=5.0, max_speed=5.0, hold_s=3.0):
    """The landing rule as one pass over a flight's polls in time order."""
    run_start = None
    for seq, (mono, height, speed) in enumerate(sorted(polls)):
        rest = (height is not None and not math.isnan(height) and height <= max_height
                and speed <= max_speed)
        if not rest:
            run_start = None
        elif run_start is None:
            run_start = mono
        elif round(mono * 1000) - round(run_start * 1000) >= round(hold_s * 1000):
            return seq, mono
    return None


def random_flights(rng, flights=25):
    heights = [None, float("nan"), -100.0, 999.9, 0.0, 2.5, 5.0, 5.5, 40.0]
    data = {}
    for flight in range(1, flights + 1):
        t = rng.uniform(0, 2)
        rows = []
        calm = rng.random() < 0.7
        for _ in range(rng.randint(1, 120)):
            t += rng.choice([0.25, 0.5, 0.5, 0.5, 1.0, 2.0, 0.016])
            height = rng.choice(heights[:5] if calm else heights)
            speed = rng.choice([0.0, 1.0, 5.0, 5.0001, 30.0] if not calm else [0.0, 3.0, 5.0, 8.0])
            rows.append((round(t, 6), height, speed))
        data[flight] = rows
    return data


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_landing_rule_matches_a_plain_loop(spark, seed):
    flights = random_flights(random.Random(seed))
    rows = [(f, t, h, s, 0.0, None, None) for f, polls in flights.items() for t, h, s in polls]
    df = spark.createDataFrame(rows, POLL_SCHEMA)
    marked = landing_marks(with_seq(fill_readings(distinct_polls_by_flight(df))))
    got = {r.flight_id: (r.landing_seq, r.landing_s) for r in detect_landings(marked).collect()}
    want = {f: loop_landing(p) for f, p in flights.items()}
    assert got == {f: v for f, v in want.items() if v is not None}


@pytest.mark.parametrize("seed", [5, 6])
def test_encoded_messages_decode_to_the_same_values(spark, seed):
    rng = random.Random(seed)
    values = [None, float("nan"), 0.0, -0.0, 1e-300, 1.7e9 + 0.123456, -179.5, 1e308]
    rows = [tuple(rng.choice(values) for _ in range(6)) for _ in range(200)]
    cols = ["ts", "h", "p", "r", "y", "b"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols))
    msgs = to_messages(df, {"height": "h", "pitch": "p", "roll": "r", "yaw": "y", "battery": "b"},
                       F.col("ts"))
    records = msgs.select(F.lit(None).cast("binary").alias("key"),
                          message_payload(msgs).alias("value"),
                          F.lit(0).alias("partition"),
                          F.monotonically_increasing_id().alias("offset"),
                          *[F.col(c) for c in ("timestamp", "height", "pitch", "roll", "yaw",
                                                "battery")])
    decoded = decode_messages(records.select("key", "value", "partition", "offset"))
    expected = records.where(F.col("timestamp").isNotNull()).drop("key", "value", "partition")
    got = decoded.select("offset", "timestamp", "height", "pitch", "roll", "yaw", "battery")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_csv_fields_split_like_a_csv_writer(spark):
    import csv
    import io

    from hoverline.functions import csv_fields

    rng = random.Random(11)
    alphabet = ["a", "b", " ", ",", '"', "'", "[", "]", "7", "-", "."]
    lines, expected = [], []
    for _ in range(300):
        fields = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6)))
                  for _ in range(rng.randint(1, 6))]
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        lines.append(buf.getvalue())
        expected.append(fields)
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: r.f for r in df.select("i", csv_fields(F.col("line")).alias("f")).collect()}
    for i, fields in enumerate(expected):
        assert got[i] == fields, (lines[i], got[i], fields)


def test_iso_reading_matches_python(spark):
    import datetime as dt

    from hoverline.functions import epoch_seconds, parse_iso_instant

    rng = random.Random(13)
    texts, want = [], []
    for _ in range(300):
        micros = rng.randrange(0, 2_000_000_000_000_000)
        instant = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
        offset = dt.timedelta(minutes=rng.choice([0, -300, -240, 330, 60]))
        local = instant.astimezone(dt.timezone(offset))
        digits = rng.choice([0, 3, 6])
        text = local.strftime("%Y-%m-%d") + rng.choice([" ", "T"]) + local.strftime("%H:%M:%S")
        if digits:
            text += "." + f"{local.microsecond:06d}"[:digits]
        with_zone = rng.random() < 0.7
        if with_zone:
            text += local.strftime("%z")[:3] + rng.choice([":", ""]) + local.strftime("%z")[3:]
        parsed = dt.datetime.fromisoformat(text.replace(" ", "T"))
        if parsed.tzinfo is None:
            parsed = parsed.replace(tzinfo=dt.timezone.utc)
        texts.append(text)
        want.append(round(parsed.timestamp() * 1e6))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.s for r in df.select("i", epoch_seconds(parse_iso_instant("t")).alias("s")).collect()}
    for i, micros in enumerate(want):
        assert round(got[i] * 1e6) == micros, texts[i]
