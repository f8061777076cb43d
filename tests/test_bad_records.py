"""Records and files that producers got wrong; all of them are made up for the tests."""

import json

from pyspark.sql import functions as F

from hoverline.functions import csv_fields, read_number
from hoverline.operators.messages import decode_messages, decode_records, undecodable_messages
from hoverline.operators.report import window_report
from hoverline.plans import ingest
from hoverline.schemas import LOG_COLUMNS
from hoverline.sources.topic import encode_records, publish, table_sink


def topic_of(spark, payloads):
    return spark.createDataFrame(
        [(b"K", p.encode(), "t", 0, i) for i, p in enumerate(payloads)],
        "key binary, value binary, topic string, partition int, offset bigint")


def test_broken_payloads(spark):
    payloads = ['{"timestamp":1e15,"height":4}', '{"timestamp":101}{"timestamp":5}',
                '{"timestamp":104} junk }', '{"timestamp":7,"height":"Infinity","yaw":"NaN"}',
                '{"timestamp":8,"note":{"a":"}{"},"height":2}', '{"timestamp":9}]  [{"a":1}',
                '{"timestamp":-1e300}', ' {"timestamp":10} ']
    rows = {r.offset: r for r in decode_records(topic_of(spark, payloads)).collect()}
    assert [rows[i].timestamp for i in range(8)] == [1e15, None, None, 7.0, 8.0, None, -1e300, 10.0]
    assert rows[0].event_time is None and rows[0].height == 4.0
    assert rows[3].height is None and rows[3].yaw is None
    assert rows[4].height == 2.0 and rows[7].event_time is not None
    bad = {r.offset: r.reason for r in undecodable_messages(topic_of(spark, payloads)).collect()}
    assert bad == {1: "not_json", 2: "not_json", 5: "not_json"}


def test_only_decimal_numbers_are_numbers(spark):
    cells = ["12d", "5f", "1.5F", "0x1p3", "7", " -2.5e3 ", ".5", "NaN", "x", None, ""]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    got = [r.n for r in df.select("i", read_number("c").alias("n")).orderBy("i").collect()]
    assert got[:4] == [None] * 4 and got[4:7] == [7.0, -2500.0, 0.5]
    assert got[7] != got[7] and got[8:] == [None] * 3


def test_quoted_lines_are_split_in_one_pass(spark):
    line = "1," + '"a,""b""",' * 3000 + ',"",last'
    fields = spark.createDataFrame([(line,)], "l string").select(csv_fields("l").alias("f")).first().f
    assert fields == ["1", *['a,"b"'] * 3000, "", "", "last"]


def listing(spark, files):
    return spark.createDataFrame(
        [(p, m, len(c), c.encode()) for p, m, c in files],
        "path string, modificationTime timestamp_ntz, length bigint, content binary")


def test_report_finds_a_metric_in_the_last_of_many_headers(spark, scratch):
    import os

    os.makedirs(f"{scratch}/out")
    for i in range(1100):
        with open(f"{scratch}/out/part-{i:05}.csv", "w", encoding="utf-8") as file:
            name = "avg_height" if i == 1099 else f"other_{i}"
            file.write(f"start_time,{name}\n2026-01-01T00:00:{i % 60:02}Z,{i}\n")
    assert {r.metric for r in window_report(spark, [f"{scratch}/out"]).collect()} == {"avg_height"}


def test_status_feed_writes_nan_as_a_number(spark, monkeypatch):
    cells = {c: F.lit(None).cast("string") for c in LOG_COLUMNS}
    cells |= {"height_cm": F.lit(float("nan")), "state": F.lit("NaN")}
    row = spark.range(1).select(F.lit(1).alias("flight_id"), F.lit(0).alias("seq"),
                                F.lit(1).alias("print_every_n"), *[v.alias(c) for c, v in cells.items()])
    for name in ("run_polls", "logged_rows", "as_log_rows"):
        monkeypatch.setattr(ingest, name, lambda *_: row)
    line = json.loads(ingest.status_feed(spark, "").first().line)
    assert isinstance(line["height_cm"], float) and line["state"] == "NaN"


def test_published_table_decodes_as_it_is(spark, scratch):
    message = spark.range(5).select(*[F.col("id").cast("double").alias(c) for c in
                                      ("timestamp", "height", "pitch", "roll", "yaw", "battery")])
    sink = table_sink(f"{scratch}/topic", "t")
    assert publish(encode_records(message.coalesce(1)), sink) == publish(encode_records(message.coalesce(1)), sink) == 5
    rows = decode_records(spark.read.parquet(f"{scratch}/topic")).collect()
    assert sorted((r.partition, r.offset) for r in rows) == [(p, o) for p in (0, 1) for o in range(5)]
    assert all(r.timestamp == r.offset for r in rows)


def test_text_that_is_not_json_goes_to_quarantine(spark):
    """Made-up payloads: a printed dictionary and infinities look like JSON but are not."""
    texts = ["{'timestamp': 5}", '{"timestamp": Infinity}', '{"timestamp": 5, "x": -Infinity}', '{"timestamp": 5, "height": +INF}',
             '{"timestamp": 5, "x": "Infinity \\" INF"}', '{"timestamp": 5, "height": NaN}', '{"timestamp": 5, "x": "it\'s"}']
    records = spark.createDataFrame([(0, i, None, t.encode()) for i, t in enumerate(texts)],
                                    "partition int, offset bigint, key binary, value binary")
    assert sorted(r.offset for r in decode_messages(records).collect()) == [4, 5, 6]
    assert {r.offset: r.reason for r in undecodable_messages(records).collect()} == dict.fromkeys(range(4), "not_json")
