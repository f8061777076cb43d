"""Tracing topic messages to the sensor polls they stem from.

Messages carry no flight. A message and its poll share the drone and, within a
second, the time, so both are dealt by drone and second and a message looks into its
own second and the two beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverline.session import use_utc
from hoverline.sources.logs import log_messages, scan_flight_logs
from hoverline.sources.tables import load

SECOND = 1_000_000


def archived_messages(archived: DataFrame, runs: DataFrame) -> DataFrame:
    """The messages a backfill of archived logs sends: ``path``, ``line_no``, ``drone_id``, ``sent_at``.

    ``drone_id`` is that of the file's run, null without one. Rows without a readable
    time are left out.
    """
    sent = log_messages(scan_flight_logs(archived)).where(F.col("timestamp").isNotNull()) \
        .select("path", "line_no", F.timestamp_micros((F.col("timestamp") * SECOND).cast("bigint")).alias("sent_at"))
    drones = archived.select("path", "flight_id").join(runs.select("flight_id", "drone_id"), "flight_id", "left")
    return sent.join(drones.select("path", "drone_id"), "path")


def arriving_messages(archived: DataFrame, runs: DataFrame) -> DataFrame:
    """The same messages from a stream of files: ``drone_id``, ``sent_at`` and ``arrived_at``.

    A file's messages reach the topic when the file was last modified.
    """
    drones = runs.select("flight_id", "drone_id")
    files = archived.join(drones, "flight_id").select(
        F.to_json(F.struct("drone_id", F.unix_micros("modificationTime").alias("arrived_at"))).alias("path"), "content")
    known = F.from_json("path", "drone_id bigint, arrived_at bigint")
    return log_messages(scan_flight_logs(files)).where(F.col("timestamp").isNotNull()).select(
        known["drone_id"].alias("drone_id"),
        F.timestamp_micros((F.col("timestamp") * SECOND).cast("bigint")).alias("sent_at"),
        F.timestamp_micros(known["arrived_at"]).alias("arrived_at"))


def second_of(time: Column | str) -> Column:
    return F.floor(F.unix_micros(time) / SECOND)


def seconds_around(time: Column | str) -> Column:
    """The instant's second and its neighbours: all that lies within a second of it."""
    return F.explode(F.array(*[second_of(time) + k for k in (-1, 0, 1)]))


def match_polls(messages: DataFrame, polls: DataFrame) -> DataFrame:
    """Each message with the poll that its drone took nearest in time, at most a second away.

    Adds ``flight_id``, ``mono_s`` and ``offset_s`` (poll less message, in seconds),
    null without a match. Of equally near polls the earlier one counts, then the
    smaller ``flight_id`` and ``mono_s``; repeated polls make no difference. Equal
    instants of a drone are looked up once, however many messages share them.
    """
    asked = messages.where(F.col("drone_id").isNotNull()).select("drone_id", "sent_at").distinct() \
        .withColumn("_second", seconds_around("sent_at"))
    taken = polls.select("drone_id", "polled_at", "flight_id", "mono_s", second_of("polled_at").alias("_second"))
    offset = F.unix_micros("polled_at") - F.unix_micros("sent_at")
    nearest = (asked.join(taken, ["drone_id", "_second"])
               .where(F.abs(offset) <= SECOND)
               .groupBy("drone_id", "sent_at")
               .agg(F.min(F.struct(F.abs(offset).alias("_distance"), "polled_at", "flight_id", "mono_s")).alias("_poll")))
    return messages.join(nearest, ["drone_id", "sent_at"], "left").select(
        *messages.columns, "_poll.flight_id", "_poll.mono_s",
        ((F.unix_micros("_poll.polled_at") - F.unix_micros("sent_at")) / SECOND).alias("offset_s"))


def message_poll_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The poll behind every message of the archived logs."""
    use_utc(spark)
    archived, runs, polls = (load(spark, data_dir, t) for t in ("archived_logs", "flight_runs", "sensor_polls"))
    return match_polls(archived_messages(archived, runs), polls).select(
        "path", "line_no", "drone_id", "sent_at", "flight_id", "mono_s", "offset_s")
