"""Late messages: restated windows in the stored averages."""

from pyspark.sql import functions as F

from hoverline.plans import restatement, topic
from hoverline.session import use_utc


def _records(spark, rows):
    """Topic records made up for the test: (event second, append second, height)."""
    use_utc(spark)
    made = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)],
                                 "offset bigint, event bigint, appended bigint, height double")
    nothing = F.lit(0.0)
    body = F.struct(F.col("event").alias("timestamp"), "height", nothing.alias("pitch"),
                    nothing.alias("roll"), nothing.alias("yaw"), nothing.alias("battery"))
    return made.select(F.lit(b"QDTEST01").alias("key"), F.to_json(body).cast("binary").alias("value"),
                       F.lit(0).alias("partition"), "offset",
                       F.timestamp_seconds("appended").alias("timestamp"))


def _stored(spark, table):
    rows = spark.read.parquet(table).select(F.unix_seconds("start_time"), "avg_height").collect()
    return sorted(tuple(r) for r in rows)


def test_late_messages_restate_and_add_windows_and_leave_others(spark, scratch):
    table, day = f"{scratch}/averages", 86_400
    on_time = [(1000, 1001, 1.0), (1010, 1011, 5.0), (day, day + 1, 7.0)]
    restatement.store_windows(topic.windowed(restatement.decode_messages(_records(spark, on_time))), table)
    # A stored value that no message explains shows whether a window was touched.
    odd = spark.read.parquet(table).withColumn(
        "avg_height", F.when(F.col("avg_height") == 5.0, 50.0).otherwise(F.col("avg_height")))
    restatement.store_windows(restatement.materialize(odd, "odd-averages"), table)
    # Exactly 30 seconds after the window's end is still in time.
    everything = _records(spark, on_time + [(1001, 1041, 3.0), (1011, 1050, 5.0), (2000, 2100, 9.0)])
    got = restatement.restated_windows(everything).select(
        F.unix_seconds("start_time"), "messages", "late_messages", "published", "avg_height")
    assert sorted(tuple(r) for r in got.collect()) == [(1000, 2, 1, True, 2.0), (2000, 1, 1, False, 9.0)]
    want = [(1000, 2.0), (1010, 50.0), (2000, 9.0), (day, 7.0)]
    for _ in range(2):
        assert restatement.restatement_job(everything, table) == 2
        assert _stored(spark, table) == want


def test_without_late_messages_nothing_is_written(spark, scratch):
    assert restatement.restatement_job(_records(spark, [(1000, 1001, 1.0)]), f"{scratch}/none") == 0


def test_windows_and_quarantine_come_from_one_read_of_the_topic(spark, scratch):
    # Every read of this made-up topic breaks other payloads, as if it had changed meanwhile.
    flip = F.udf(lambda: __import__("random").random() < 0.5, "boolean").asNondeterministic()
    records = _records(spark, [(10 * i, 10 * i, 1.0) for i in range(200)])
    changing = records.withColumn("value", F.when(flip(), F.col("value")).otherwise(F.lit(b"broken")))
    topic.window_aggregation_job(changing, f"{scratch}/windows", f"{scratch}/quarantine")
    windows = spark.read.option("header", True).csv(f"{scratch}/windows").count()
    assert windows + spark.read.parquet(f"{scratch}/quarantine").count() == 200


def test_publishing_and_restating_share_one_table(spark, scratch):
    table, day = f"{scratch}/averages", 86_400
    early = [(1000, 1001, 1.0), (1010, 1011, 5.0)]
    later = [(1001, 1041, 3.0), (1020, 1021, 4.0), (2000, 2100, 9.0), (day, day + 1, 7.0)]
    nothing = _records(spark, early).where("false")
    assert restatement.publication_job(nothing, table) == 0
    assert restatement.stored_windows(spark, table) is None
    assert restatement.publication_job(_records(spark, early), table) == 2
    everything = _records(spark, early + later)
    assert restatement.publication_job(everything, table) == 2
    assert _stored(spark, table) == [(1000, 1.0), (1010, 5.0), (1020, 4.0), (day, 7.0)]
    restatement.restatement_job(everything, table)
    whole = topic.windowed(restatement.decode_messages(everything)).select(F.unix_seconds("start_time"), "avg_height")
    mended = sorted(tuple(r) for r in whole.collect())
    assert _stored(spark, table) == mended
    assert restatement.publication_job(everything, table) == 0
    assert _stored(spark, table) == mended
