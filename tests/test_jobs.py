"""Jobs with sinks: written files, reruns, empty inputs and published counts."""

import csv
import glob
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hoverline.plans import ingest, replay, topic
from hoverline.sources import csv_sets
from hoverline.sources.topic import encode_records, table_sink


def _topic_table(spark, rows, path):
    pq.write_table(pa.table({
        "key": pa.array([], pa.binary()), "value": pa.array([], pa.binary()),
        "topic": pa.array([], pa.string()), "partition": pa.array([], pa.int32()),
        "offset": pa.array([], pa.int64()),
        "timestamp": pa.array([], pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([], pa.int32())}), path)


def test_window_job_leaves_output_alone_for_an_empty_topic(spark, scratch):
    empty = f"{scratch}/empty.parquet"
    _topic_table(spark, [], empty)
    out = f"{scratch}/out"
    os.makedirs(out)
    marker = os.path.join(out, "keep.txt")
    open(marker, "w").close()
    assert topic.window_aggregation_job(spark.read.parquet(empty), out) is False
    assert os.listdir(out) == ["keep.txt"]


def test_window_job_writes_one_sorted_headed_csv(spark, sf_small, scratch):
    records = spark.read.parquet(f"{sf_small}/telemetry_messages.parquet")
    out, quarantine = f"{scratch}/windows", f"{scratch}/quarantine"
    assert topic.window_aggregation_job(records, out, quarantine)
    parts = glob.glob(f"{out}/part-*.csv")
    assert len(parts) == 1
    with open(parts[0]) as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["start_time", "end_time", "avg_height", "avg_battery", "avg_pitch",
                       "avg_roll", "avg_yaw"]
    starts = [r[0] for r in rows[1:]]
    assert starts == sorted(starts)
    assert len(starts) == topic.topic_window_averages(spark, sf_small).count()
    assert spark.read.parquet(quarantine).count() == \
        topic.quarantined_messages(spark, sf_small).count()


def test_flight_ingest_writes_and_archives_per_flight(spark, sf_small, scratch):
    logs_path, archive, counts = f"{scratch}/logs", f"{scratch}/archive", f"{scratch}/counts"
    # An earlier archived copy of another flight must survive the rerun.
    other = os.path.join(archive, "drone-logs", "flight_id=1")
    os.makedirs(other)
    open(os.path.join(other, "part-old.csv"), "w").close()
    written = ingest.flight_ingest_job(spark, sf_small, logs_path, counts, archive)
    rows = ingest.log_flight_ingest(spark, sf_small)
    per_flight = {r.flight_id: r["count"] for r in rows.groupBy("flight_id").count().collect()}
    assert {r.flight_id: r.rows_written for r in written.collect()} == per_flight
    folders = glob.glob(f"{logs_path}/flight_id=*")
    assert len(folders) == len(per_flight)
    sample = sorted(glob.glob(f"{folders[0]}/part-*.csv"))
    assert len(sample) == 1
    with open(sample[0]) as fh:
        header = next(csv.reader(fh))
    assert header[0] == "ts_iso" and header[-1] == "temp_c" and len(header) == 22
    assert os.path.exists(os.path.join(other, "part-old.csv"))
    runs = spark.read.parquet(f"{sf_small}/flight_runs.parquet")
    prefixed = {r.flight_id for r in runs.where(F.col("upload_prefix").isNotNull()).collect()}
    archived = {int(p.rsplit("=", 1)[1]) for p in glob.glob(f"{archive}/*/flight_id=*")
                + glob.glob(f"{archive}/*/*/flight_id=*")}
    assert archived - {1} == prefixed & set(per_flight)
    again = ingest.flight_ingest_job(spark, sf_small, logs_path, counts, archive)
    assert again.count() == len(per_flight)
    assert os.path.exists(os.path.join(other, "part-old.csv"))


def test_status_feed_job_writes_json_lines(spark, sf_small, scratch):
    ingest.status_feed_job(spark, sf_small, f"{scratch}/feed")
    lines = spark.read.text(f"{scratch}/feed")
    assert lines.count() == ingest.status_feed(spark, sf_small).count()


def test_replay_backfill_publishes_every_row_once(spark, sf_small, scratch):
    rows = spark.read.parquet(f"{sf_small}/replay_rows.parquet")
    target = f"{scratch}/topic"
    sent = replay.replay_backfill_job(rows, table_sink(target, "replay"))
    assert sent == rows.count()
    published = spark.read.parquet(target)
    assert published.count() == sent
    # Each file's messages stand together in one partition, in the order of its rows.
    values = [r.value for r in published.where(F.col("key") == F.lit(rows.first().file_name.encode()))
              .orderBy("partition", "offset").collect()]
    of_file = replay.replay_messages(rows.where(F.col("file_name") == rows.first().file_name))
    assert values == [r.value for r in encode_records(of_file.orderBy("row_no")).collect()]
    assert published.groupBy("key").agg(F.countDistinct("partition").alias("n")).where("n > 1").isEmpty()
    assert replay.replay_backfill_job(rows.limit(0), table_sink(f"{scratch}/none", "replay")) == 0
    assert not os.path.exists(f"{scratch}/none")


def test_live_capture_publishes_and_counts_per_run(spark, sf_small, scratch):
    target = f"{scratch}/topic"
    counts = ingest.live_capture_job(spark, sf_small, table_sink(target, "live"),
                                     f"{scratch}/counts")
    messages = ingest.live_capture(spark, sf_small)
    assert sum(r.messages_sent for r in counts.collect()) == messages.count()
    published = spark.read.parquet(target)
    decoded = topic.decode_messages(published.withColumn("partition", F.lit(0))
                                    .withColumn("offset", F.monotonically_increasing_id()))
    back = decoded.select("serial", "timestamp", "height", "pitch", "roll", "yaw", "battery")
    want = messages.select("serial", "timestamp", "height", "pitch", "roll", "yaw", "battery")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_strict_csv_read_fails_on_mixed_headers(spark, scratch):
    import pytest

    same = f"{scratch}/same"
    os.makedirs(same)
    for i in range(2):
        with open(f"{same}/flight_{i}.csv", "w") as fh:
            fh.write("ts_iso,elapsed_s,height_cm\n2026-01-01T00:00:00+00:00,0.5,12.5\n")
    df = csv_sets.strict_scan_csv(spark, same)
    assert df.count() == 2 and dict(df.dtypes)["height_cm"] == "double"
    mixed = f"{scratch}/mixed"
    shutil.copytree(same, mixed)
    with open(f"{mixed}/flight_9.csv", "w") as fh:
        fh.write("ts_iso,height_cm,elapsed_s\n2026-01-01T00:00:00+00:00,12.5,0.5\n")
    with pytest.raises(ValueError):
        csv_sets.strict_scan_csv(spark, mixed)


def test_replay_files_read_into_replay_rows(spark, scratch):
    # Made-up replay export files: one with a quoted cell and a blank line.
    os.makedirs(f"{scratch}/replay/day1")
    with open(f"{scratch}/replay/day1/a.csv", "w") as fh:
        fh.write("timestamp,height,pitch,roll,yaw,battery\n"
                 "2024-01-01 00:00:01.250000,10.5,1,2,3,90\n"
                 "\n"
                 "n/a,\"11\",,2,3,x\n")
    with open(f"{scratch}/replay/b.csv", "w") as fh:
        fh.write("height,timestamp,battery\n7,2024-01-01T00:00:00-05:00,80\n")
    rows = replay.read_replay_files(spark, f"{scratch}/replay")
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [
        ("a.csv", 0, "2024-01-01 00:00:01.250000", 10.5, 1.0, 2.0, 3.0, 90.0),
        ("a.csv", 2, "n/a", 11.0, None, 2.0, 3.0, None),
        ("b.csv", 0, "2024-01-01T00:00:00-05:00", 7.0, None, None, None, 80.0),
    ]
    messages = replay.replay_messages(rows).collect()
    assert [m.timestamp for m in messages] == [1704067201.25, None, 1704085200.0]


def test_flight_log_files_round_trip_in_order(spark, sf_small, scratch):
    from hoverline.schemas import LOG_COLUMNS, LOG_TEXT_COLUMNS
    from hoverline.sources.sinks import write_flight_logs

    rows = ingest.log_flight_ingest(spark, sf_small)
    write_flight_logs(rows, f"{scratch}/logs")
    schema = ", ".join(f"{c} {'string' if c in LOG_TEXT_COLUMNS else 'double'}"
                       for c in LOG_COLUMNS)
    back = spark.read.schema(schema + ", flight_id bigint").option("header", True) \
        .csv(f"{scratch}/logs")
    want = rows.drop("seq").select(*LOG_COLUMNS, "flight_id")
    assert back.count() == want.count()
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    for folder in glob.glob(f"{scratch}/logs/flight_id=*")[:10]:
        (part,) = glob.glob(f"{folder}/part-*.csv")
        with open(part) as fh:
            elapsed = [float(r["elapsed_s"]) for r in csv.DictReader(fh)]
        assert elapsed == sorted(elapsed)


def test_status_feed_lines_round_trip(spark, sf_small, scratch):
    ingest.status_feed_job(spark, sf_small, f"{scratch}/feed2")
    back = sorted(r.value for r in spark.read.text(f"{scratch}/feed2").collect())
    assert back == sorted(r.line for r in ingest.status_feed(spark, sf_small).collect())
