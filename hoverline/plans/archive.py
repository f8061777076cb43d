"""Checks of archived flight logs against the sensor polls they were written from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverline.functions import nan_to_null, parse_iso_instant, read_number
from hoverline.operators.polls import distinct_polls
from hoverline.session import use_utc
from hoverline.sources.logs import file_text, scan_flight_logs
from hoverline.sources.tables import load


def _millis(number: Column) -> Column:
    """A number as written in decimal, rounded half up to three places."""
    return number.cast("string").try_cast("decimal(20,3)")


def compare_logs_with_polls(archived: DataFrame, polls: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per flight with an archived file or an archive prefix.

    Log rows meet polls on flight and elapsed time. ``consistent`` holds when both
    sides have equal row counts, first and last times, every log row has its poll
    and all heights agree. Both sides are reduced per flight before they are joined.
    """
    logs = archived.where(file_text("content").startswith("ts_iso,"))
    rows = (scan_flight_logs(logs)
            .join(archived.select("path", "flight_id"), "path")
            .select("flight_id", _millis(F.col("elapsed_s")).alias("at"),
                    parse_iso_instant("ts_iso").alias("logged_at"),
                    nan_to_null(read_number("height_cm")).alias("logged_height")))
    taken = distinct_polls(polls).select(
        "flight_id", _millis(F.col("mono_s")).alias("at"), F.date_trunc("second", "polled_at").alias("polled_at"),
        nan_to_null("height_cm").alias("height"), F.lit(True).alias("found"))
    per_log = rows.groupBy("flight_id").agg(
        F.count("*").alias("log_rows"), F.min("logged_at").alias("first_log_at"),
        F.max("logged_at").alias("last_log_at"))
    per_poll = taken.groupBy("flight_id").agg(
        F.count("*").alias("polls"), F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"))
    differs = F.col("found") & ~F.col("logged_height").eqNullSafe(F.col("height"))
    pairs = rows.join(taken, ["flight_id", "at"], "left").groupBy("flight_id").agg(
        F.count_if(F.col("found").isNull()).alias("unmatched_rows"),
        F.count_if(differs).alias("height_mismatches"))
    flights = archived.select("flight_id").union(
        runs.where(F.col("upload_prefix").isNotNull()).select("flight_id")).distinct()
    counts = ("log_rows", "polls", "unmatched_rows", "height_mismatches")
    joined = flights.join(per_log, "flight_id", "left").join(per_poll, "flight_id", "left") \
        .join(pairs, "flight_id", "left").fillna(0, counts)
    same = ((F.col("log_rows") == F.col("polls"))
            & F.col("first_log_at").eqNullSafe(F.col("first_polled_at"))
            & F.col("last_log_at").eqNullSafe(F.col("last_polled_at"))
            & (F.col("unmatched_rows") == 0) & (F.col("height_mismatches") == 0))
    return joined.select("flight_id", "log_rows", "polls", "first_log_at", "last_log_at", "first_polled_at",
                         "last_polled_at", "unmatched_rows", "height_mismatches", same.alias("consistent"))


def flight_log_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every flight's archived log with its sensor polls."""
    use_utc(spark)
    return compare_logs_with_polls(*(load(spark, data_dir, name)
                                     for name in ("archived_logs", "sensor_polls", "flight_runs")))
