"""Per-run flight logging: sensor polls -> flight logs, status feed and capture.

Each logger run has its own settings in ``flight_runs`` (sample rate, run
length, auto-stop limits, print interval, capture minimums, archive prefix).
The jobs join those settings onto the run's polls once, on ``flight_id``, and
apply every rule with per-row columns, so one distributed job serves the
whole fleet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverline.functions import epoch_seconds, flight_log_name, nan_to_null
from hoverline.operators.landings import landing_marks
from hoverline.operators.polls import (
    cap_capture,
    cap_duration,
    distinct_polls_by_flight,
    downsample,
    every_nth,
    fill_readings,
    round_readings,
    with_seq,
)
from hoverline.plans.fleet import _DISTINCT, _FILLED, flight_polls_with_runs
from hoverline.schemas import LOG_COLUMNS, LOG_TEXT_COLUMNS, MESSAGE_SOURCES
from hoverline.sources.sinks import archive_flight_logs, write_flight_logs, write_json_lines
from hoverline.session import use_utc
from hoverline.sources.tables import load
from hoverline.sources.topic import encode_records, publish

_ROUNDED = ("flow_vx_cms", "flow_vy_cms", "speed_cms")


def iso_seconds(ts: str = "polled_at"):
    """Whole-second ISO text with a numeric offset, such as ``...T12:00:00+00:00``."""
    return F.date_format(F.col(ts), "yyyy-MM-dd'T'HH:mm:ssxxx")


def run_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct polls with their run settings, partitioned by flight, with
    resolved flow and speed."""
    use_utc(spark)
    runs = load(spark, data_dir, "flight_runs").drop("drone_id")
    polls = load(spark, data_dir, "sensor_polls").join(runs, "flight_id")
    return fill_readings(distinct_polls_by_flight(polls))


def logged_rows(polls_with_runs: DataFrame) -> DataFrame:
    """Apply a run's logging rules to its polls; keeps the run columns.

    Fixed-rate sampling at the run's rate, then the run-length cut, then (for
    auto-stop runs) the cut after the landing found with the run's limits.
    ``seq`` is renumbered over the sampled polls; the later cuts keep a prefix.
    Polls must be partitioned as :func:`run_polls` leaves them.
    """
    sampled = downsample(polls_with_runs.drop("seq"), F.col("sample_rate_hz")).drop("tick")
    capped = with_seq(cap_duration(sampled))
    marked = landing_marks(capped, F.col("stop_height_cm"), F.col("stop_speed_cms"),
                           F.col("stop_hold_s"))
    keep = (~F.col("auto_stop") | F.col("landing_seq").isNull()
            | (F.col("seq") <= F.col("landing_seq")))
    return marked.where(keep).drop("at_rest", "is_landing", "landing_seq")


def as_log_rows(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Shape logged polls as flight-log rows: ``flight_id``, ``seq`` and 22 columns.

    ``keep`` names more columns (such as the run's archive prefix) to carry.
    """
    rounded = round_readings(rows.withColumn("elapsed_s", F.col("mono_s")),
                             ("elapsed_s", *_ROUNDED))
    formatted = {"ts_iso": iso_seconds("polled_at")}
    return rounded.select("flight_id", "seq",
                          *[formatted.get(c, F.col(c)).alias(c) for c in LOG_COLUMNS], *keep)


def log_flight_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's polls turned into its conformed 22-column flight log."""
    return as_log_rows(logged_rows(run_polls(spark, data_dir)))


LOG_FLIGHT_INGEST_SQL = _FILLED + """,
k AS (SELECT s.*, r.sample_rate_hz, r.run_for_s, r.auto_stop, r.stop_height_cm,
        r.stop_speed_cms, r.stop_hold_s,
        floor(s.mono_s * r.sample_rate_hz + 0.5) AS tick FROM s JOIN flight_runs r USING (flight_id)),
n AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY flight_id, tick
        ORDER BY abs(mono_s - tick / sample_rate_hz), mono_s) = 1),
c AS (SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY mono_s) - 1 AS seq,
        coalesce(height_cm IS NOT NULL AND NOT isnan(height_cm) AND height_cm <= stop_height_cm
                 AND speed <= stop_speed_cms, false) AS rest
      FROM n WHERE run_for_s IS NULL OR mono_s < run_for_s),
g AS (SELECT *, sum(CASE WHEN rest THEN 0 ELSE 1 END) OVER (PARTITION BY flight_id
        ORDER BY mono_s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM c),
h AS (SELECT *, min(mono_s) FILTER (WHERE rest) OVER (PARTITION BY flight_id, run) AS run_start
      FROM g),
l AS (SELECT flight_id, min(seq) AS landing_seq FROM h
      WHERE rest AND mono_s > run_start
        AND round(mono_s * 1000) - round(run_start * 1000) >= round(stop_hold_s * 1000)
      GROUP BY flight_id)
SELECT h.flight_id, h.seq,
  strftime(h.polled_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || '+00:00' AS ts_iso,
  round(CAST(h.mono_s AS DECIMAL(18, 6)), 3)::DOUBLE AS elapsed_s, h.state, h.battery_percent,
  h.height_cm, h.bottom_range_cm, h.front_range_cm,
  round(h.fx, 3) AS flow_vx_cms, round(h.fy, 3) AS flow_vy_cms, round(h.speed, 3) AS speed_cms,
  h.angle_roll_deg, h.angle_pitch_deg, h.angle_yaw_deg, h.rel_x, h.rel_y, h.rel_z,
  h.accel_x, h.accel_y, h.accel_z, h.color_front, h.color_back, h.temp_c
FROM h LEFT JOIN l USING (flight_id)
WHERE NOT h.auto_stop OR l.landing_seq IS NULL OR h.seq <= l.landing_seq"""
LOG_FLIGHT_INGEST_SQL = "WITH " + LOG_FLIGHT_INGEST_SQL


def flight_ingest_job(spark: SparkSession, data_dir: str, logs_path: str, counts_path: str,
                      archive_root: str | None = None) -> DataFrame:
    """Write every run's flight log and archive the runs that have a prefix.

    The logged rows are persisted once so the CSV write, the archive write and
    the per-flight row counts read them a single time. The counts are written
    to ``counts_path`` and returned from there.
    """
    runs = load(spark, data_dir, "flight_runs")
    rows = logged_rows(run_polls(spark, data_dir))
    logged = as_log_rows(rows, keep=("upload_prefix",)).persist()
    try:
        write_flight_logs(logged, logs_path)
        if archive_root is not None:
            archive_flight_logs(logged, runs, archive_root)
        named = runs.select("flight_id", flight_log_name("started_at").alias("flight_name"))
        (logged.groupBy("flight_id").agg(F.count(F.lit(1)).alias("rows_written"))
         .join(named, "flight_id", "left")
         .select("flight_id", "flight_name", "rows_written")
         .write.mode("overwrite").parquet(counts_path))
    finally:
        logged.unpersist()
    return spark.read.parquet(counts_path)


def status_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ``print_every_n``-th flight-log row of each run as one JSON line."""
    rows = logged_rows(run_polls(spark, data_dir))
    picked = every_nth(rows, F.col("print_every_n"))
    logged = as_log_rows(picked)
    line = F.to_json(F.struct(*[F.col(c) for c in LOG_COLUMNS]), {"ignoreNullFields": "false"})
    # Spark quotes NaN and infinities; unquoted they read back as numbers.
    numbers = "|".join(c for c in LOG_COLUMNS if c not in LOG_TEXT_COLUMNS)
    line = F.regexp_replace(line, f'"({numbers})":"(NaN|-?Infinity)"', '"$1":$2')
    return logged.select("flight_id", "seq", line.alias("line"))


def status_feed_job(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the status feed as JSON-lines files."""
    write_json_lines(status_feed(spark, data_dir), path)


def live_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's capture as six-field messages keyed by the drone serial."""
    polls = cap_capture(flight_polls_with_runs(spark, data_dir))
    drones = load(spark, data_dir, "drones").select("drone_id", "serial")
    runs = load(spark, data_dir, "flight_runs").select("flight_id", "drone_id")
    fields = {m: nan_to_null(src).alias(m) for m, src in MESSAGE_SOURCES.items()}
    return (polls.select("flight_id", "seq", "polled_at", *fields.values())
            .join(runs, "flight_id")
            .join(drones, "drone_id", "left")
            .select("flight_id", "seq", "serial",
                    epoch_seconds("polled_at").alias("timestamp"),
                    "height", "pitch", "roll", "yaw", "battery"))


LIVE_CAPTURE_PUBLISH_SQL = f"""WITH {_DISTINCT},
q AS (SELECT p.*, row_number() OVER (PARTITION BY flight_id ORDER BY mono_s) - 1 AS seq FROM p)
SELECT q.flight_id, q.seq, d.serial, epoch_us(q.polled_at) / 1e6 AS "timestamp",
  CASE WHEN NOT isnan(height_cm) THEN height_cm END AS height,
  CASE WHEN NOT isnan(angle_pitch_deg) THEN angle_pitch_deg END AS pitch,
  CASE WHEN NOT isnan(angle_roll_deg) THEN angle_roll_deg END AS roll,
  CASE WHEN NOT isnan(angle_yaw_deg) THEN angle_yaw_deg END AS yaw,
  CASE WHEN NOT isnan(battery_percent) THEN battery_percent END AS battery
FROM q JOIN flight_runs r USING (flight_id) LEFT JOIN drones d ON d.drone_id = r.drone_id
WHERE q.mono_s < r.capture_s OR q.seq < r.capture_min_msgs"""


def live_capture_job(spark: SparkSession, data_dir: str, sink: Callable[[DataFrame], None],
                     counts_path: str) -> DataFrame:
    """Publish every run's capture keyed by serial; returns messages sent per run.

    The messages are persisted so publishing and counting read them once; the
    per-run counts are written to ``counts_path`` and returned from there.
    """
    messages = live_capture(spark, data_dir).persist()
    try:
        publish(encode_records(messages, "serial"), sink)
        (messages.groupBy("flight_id").agg(F.count(F.lit(1)).alias("messages_sent"))
         .write.mode("overwrite").parquet(counts_path))
    finally:
        messages.unpersist()
    return spark.read.parquet(counts_path)
