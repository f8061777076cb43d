"""Jobs over sensor polls, flight runs and the drone registry.

Each query reads the stored tables from ``data_dir``. Reference SQL (DuckDB
dialect, tables as views under their own names) states what each query
returns and is used by the tests to check the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoverline.functions import (
    is_number,
    mean,
    sample_variance,
    sql_mean,
    sql_sample_variance,
    utc_date,
    valid_height,
)
from hoverline.operators.aggregates import window_averages
from hoverline.operators.imputation import impute_states, reported_state
from hoverline.operators.landings import detect_landings, landing_marks, trim_after_landing
from hoverline.operators.ordered import in_order, upto, with_neighbour_values
from hoverline.operators.polls import (
    cap_capture,
    cap_duration,
    distinct_polls,
    distinct_polls_by_flight,
    downsample,
    fill_readings,
    flag_at_rest,
    poll_gaps,
    with_elapsed,
    with_seq,
)
from hoverline.schemas import HEIGHT_ERROR_CODES, POLL_COLUMNS
from hoverline.session import use_utc
from hoverline.sources.tables import load


def _polls(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return load(spark, data_dir, "sensor_polls")


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "flight_runs")


def flight_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct polls partitioned by flight, with resolved flow, speed and ``seq``."""
    return with_seq(fill_readings(distinct_polls_by_flight(_polls(spark, data_dir))))


def flight_polls_with_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`flight_polls` joined with each poll's run settings."""
    runs = _runs(spark, data_dir).drop("drone_id")
    return flight_polls(spark, data_dir).join(runs, "flight_id")


# Distinct polls in DuckDB: copies are equal in flight_id and mono_s.
_DISTINCT = """p AS (SELECT * FROM sensor_polls
  QUALIFY row_number() OVER (PARTITION BY flight_id, mono_s) = 1)"""

# Resolved flow and unrounded speed in DuckDB.
_FILLED = _DISTINCT + """,
f AS (SELECT *, coalesce(flow_vx_cms, flow_x_legacy_cms, 0.0) AS fx,
             coalesce(flow_vy_cms, flow_y_legacy_cms, 0.0) AS fy FROM p),
s AS (SELECT *, sqrt(fx * fx + fy * fy) AS speed FROM f)"""


def dedupe_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor poll exactly once, all columns unchanged."""
    return distinct_polls(_polls(spark, data_dir)).select(*POLL_COLUMNS)


DEDUPE_POLLS_SQL = f"WITH {_DISTINCT} SELECT * FROM p"


def filled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planar flow from the current or legacy API, and the unrounded speed."""
    polls = fill_readings(distinct_polls(_polls(spark, data_dir)))
    return polls.select("flight_id", "mono_s", "flow_vx_cms", "flow_vy_cms", "speed_cms")


FILL_READINGS_SQL = f"""WITH {_FILLED}
SELECT flight_id, mono_s, fx AS flow_vx_cms, fy AS flow_vy_cms, speed AS speed_cms FROM s"""


def polls_at_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each poll with ``at_rest``: height known and at most 5 cm, speed at most 5 cm/s."""
    polls = flag_at_rest(fill_readings(distinct_polls(_polls(spark, data_dir))))
    return polls.select("flight_id", "mono_s", "at_rest")


FLAG_AT_REST_SQL = f"""WITH {_FILLED}
SELECT flight_id, mono_s,
  coalesce(height_cm IS NOT NULL AND NOT isnan(height_cm) AND height_cm <= 5.0
           AND speed <= 5.0, false) AS at_rest
FROM s"""


def elapsed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight's polls numbered in time order with seconds since its first poll."""
    polls = with_elapsed(distinct_polls_by_flight(_polls(spark, data_dir)))
    return polls.select("flight_id", F.col("seq").cast("bigint"), "mono_s", "elapsed_s")


WITH_ELAPSED_SQL = f"""WITH {_DISTINCT}
SELECT flight_id, row_number() OVER (PARTITION BY flight_id ORDER BY mono_s) - 1 AS seq,
  mono_s, mono_s - min(mono_s) OVER (PARTITION BY flight_id) AS elapsed_s
FROM p"""


def landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight, the first poll after three seconds at rest without a break."""
    return detect_landings(landing_marks(flight_polls(spark, data_dir)))


# Landing rule in DuckDB: runs of at-rest polls numbered by a running count
# of polls that are not at rest.
_LANDING_MARKS = _FILLED + """,
r AS (SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY mono_s) - 1 AS seq,
        coalesce(height_cm IS NOT NULL AND NOT isnan(height_cm) AND height_cm <= {h}
                 AND speed <= {v}, false) AS rest
      FROM s),
g AS (SELECT *, sum(CASE WHEN rest THEN 0 ELSE 1 END) OVER (PARTITION BY flight_id
        ORDER BY mono_s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM r),
h AS (SELECT *, min(mono_s) FILTER (WHERE rest) OVER (PARTITION BY flight_id, run) AS run_start
      FROM g),
landing AS (SELECT flight_id, min(seq) AS landing_seq, arg_min(mono_s, seq) AS landing_s
  FROM h WHERE rest AND mono_s > run_start
    AND round(mono_s * 1000) - round(run_start * 1000) >= round({hold} * 1000)
  GROUP BY flight_id)"""

_DEFAULT_LANDINGS = _LANDING_MARKS.format(h="5.0", v="5.0", hold="3.0")

DETECT_LANDINGS_SQL = f"WITH {_DEFAULT_LANDINGS} SELECT * FROM landing"


def trimmed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight's polls up to and including its landing poll."""
    polls = trim_after_landing(landing_marks(flight_polls(spark, data_dir)))
    return polls.select("flight_id", "seq", "mono_s")


TRIM_AFTER_LANDING_SQL = f"""WITH {_DEFAULT_LANDINGS}
SELECT r.flight_id, r.seq, r.mono_s FROM r LEFT JOIN landing l USING (flight_id)
WHERE l.landing_seq IS NULL OR r.seq <= l.landing_seq"""


def duration_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's polls taken strictly before its configured run length."""
    polls = cap_duration(flight_polls_with_runs(spark, data_dir))
    return polls.select("flight_id", "seq", "mono_s")


_SEQ_RUNS = _DISTINCT + """,
q AS (SELECT p.*, row_number() OVER (PARTITION BY p.flight_id ORDER BY p.mono_s) - 1 AS seq
      FROM p),
qr AS (SELECT q.*, r.run_for_s, r.capture_s, r.capture_min_msgs, r.sample_rate_hz
       FROM q JOIN flight_runs r USING (flight_id))"""

CAP_DURATION_SQL = f"""WITH {_SEQ_RUNS}
SELECT flight_id, seq, mono_s FROM qr WHERE run_for_s IS NULL OR mono_s < run_for_s"""


def capture_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's polls until both capture time and message minimum are reached."""
    polls = cap_capture(flight_polls_with_runs(spark, data_dir))
    return polls.select("flight_id", "seq", "mono_s")


CAP_CAPTURE_SQL = f"""WITH {_SEQ_RUNS}
SELECT flight_id, seq, mono_s FROM qr WHERE mono_s < capture_s OR seq < capture_min_msgs"""


def downsampled_1hz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight resampled to one poll per second, missed ticks left empty."""
    polls = distinct_polls_by_flight(_polls(spark, data_dir))
    return with_seq(downsample(polls, 1.0)).select("flight_id", F.col("tick").cast("bigint"), "seq", "mono_s")


DOWNSAMPLE_1HZ_SQL = f"""WITH {_DISTINCT},
t AS (SELECT flight_id, mono_s, CAST(floor(mono_s + 0.5) AS BIGINT) AS tick FROM p),
k AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY flight_id, tick
        ORDER BY abs(mono_s - tick), mono_s) = 1)
SELECT flight_id, tick, row_number() OVER (PARTITION BY flight_id ORDER BY mono_s) - 1 AS seq,
  mono_s FROM k"""


def sampling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive polls further apart than two sample periods of their run."""
    return poll_gaps(flight_polls_with_runs(spark, data_dir))


POLL_GAPS_SQL = f"""WITH {_SEQ_RUNS},
d AS (SELECT flight_id, seq, sample_rate_hz,
        mono_s - lag(mono_s) OVER (PARTITION BY flight_id ORDER BY mono_s) AS gap_s FROM qr)
SELECT flight_id, seq, gap_s FROM d WHERE gap_s > 2.0 / sample_rate_hz"""


def logging_rate_by_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Achieved sampling rate of each flight beside its configured rate."""
    per_flight = (distinct_polls(_polls(spark, data_dir))
                  .groupBy("flight_id")
                  .agg(F.count(F.lit(1)).alias("polls"),
                       (F.max("mono_s") - F.min("mono_s")).alias("duration_s")))
    runs = _runs(spark, data_dir).select("flight_id", "sample_rate_hz")
    achieved = F.when(F.col("duration_s") != 0,
                      (F.col("polls") - 1) / F.col("duration_s"))
    return (per_flight.join(runs, "flight_id", "left")
            .select("flight_id", "sample_rate_hz", "polls", "duration_s",
                    achieved.alias("achieved_hz")))


LOGGING_RATE_BY_FLIGHT_SQL = f"""WITH {_DISTINCT},
a AS (SELECT flight_id, count(*) AS polls, max(mono_s) - min(mono_s) AS duration_s
      FROM p GROUP BY flight_id)
SELECT a.flight_id, r.sample_rate_hz, a.polls, a.duration_s,
  CASE WHEN a.duration_s <> 0 THEN (a.polls - 1) / a.duration_s END AS achieved_hz
FROM a LEFT JOIN flight_runs r USING (flight_id)"""


def late_polls_by_flight(spark: SparkSession, data_dir: str, late_s: float = 60.0) -> DataFrame:
    """Flights with polls that reached the collector more than a minute late."""
    delay = (F.unix_micros("received_at") - F.unix_micros("polled_at")) / F.lit(1e6)
    return (distinct_polls(_polls(spark, data_dir))
            .withColumn("delay_s", delay)
            .groupBy("flight_id")
            .agg(F.count(F.lit(1)).alias("polls"),
                 F.count(F.when(F.col("delay_s") > late_s, 1)).alias("late_polls"),
                 F.max("delay_s").alias("max_delay_s"))
            .where(F.col("late_polls") > 0))


LATE_POLLS_BY_FLIGHT_SQL = f"""WITH {_DISTINCT},
d AS (SELECT flight_id, (epoch_us(received_at) - epoch_us(polled_at)) / 1e6 AS delay_s FROM p)
SELECT flight_id, count(*) AS polls, count(*) FILTER (WHERE delay_s > 60.0) AS late_polls,
  max(delay_s) AS max_delay_s
FROM d GROUP BY flight_id HAVING count(*) FILTER (WHERE delay_s > 60.0) > 0"""


def poll_stats_by_drone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drone: height and speed mean/min/max and yaw sample variance."""
    polls = fill_readings(distinct_polls(_polls(spark, data_dir)))
    usable = polls.where(is_number("height_cm") & is_number("angle_yaw_deg"))
    return usable.groupBy("drone_id").agg(
        F.count(F.lit(1)).alias("polls_used"),
        mean("height_cm").alias("avg_height_cm"),
        F.min("height_cm").alias("min_height_cm"),
        F.max("height_cm").alias("max_height_cm"),
        mean("speed_cms").alias("avg_speed_cms"),
        F.min("speed_cms").alias("min_speed_cms"),
        F.max("speed_cms").alias("max_speed_cms"),
        sample_variance("angle_yaw_deg").alias("yaw_variance_deg2"))


POLL_STATS_BY_DRONE_SQL = f"""WITH {_FILLED}
SELECT drone_id, count(*) AS polls_used, {sql_mean('height_cm')} AS avg_height_cm,
  min(height_cm) AS min_height_cm, max(height_cm) AS max_height_cm,
  {sql_mean('speed')} AS avg_speed_cms, min(speed) AS min_speed_cms, max(speed) AS max_speed_cms,
  {sql_sample_variance('angle_yaw_deg')} AS yaw_variance_deg2
FROM s WHERE height_cm IS NOT NULL AND NOT isnan(height_cm)
  AND angle_yaw_deg IS NOT NULL AND NOT isnan(angle_yaw_deg)
GROUP BY drone_id"""


def height_error_codes_by_drone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drone: height error codes and missing heights."""
    low, high = HEIGHT_ERROR_CODES
    h = F.col("height_cm")
    return (distinct_polls(_polls(spark, data_dir))
            .groupBy("drone_id")
            .agg(F.count(F.lit(1)).alias("polls"),
                 F.count(F.when(h == low, 1)).alias("code_low"),
                 F.count(F.when(h == high, 1)).alias("code_high"),
                 F.count(F.when(~is_number(h), 1)).alias("missing")))


HEIGHT_ERROR_CODES_BY_DRONE_SQL = f"""WITH {_DISTINCT}
SELECT drone_id, count(*) AS polls,
  count(*) FILTER (WHERE height_cm = -100.0) AS code_low,
  count(*) FILTER (WHERE height_cm = 999.9) AS code_high,
  count(*) FILTER (WHERE height_cm IS NULL OR isnan(height_cm)) AS missing
FROM p GROUP BY drone_id"""


def failed_reads_by_drone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drone: how often each sensor group gave no reading."""
    c = F.col
    no_flow = ((c("flow_vx_cms").isNull() & c("flow_x_legacy_cms").isNull())
               | (c("flow_vy_cms").isNull() & c("flow_y_legacy_cms").isNull()))
    no_angles = (c("angle_roll_deg").isNull() | c("angle_pitch_deg").isNull()
                 | c("angle_yaw_deg").isNull())
    return (distinct_polls(_polls(spark, data_dir))
            .groupBy("drone_id")
            .agg(F.count(F.lit(1)).alias("polls"),
                 F.count(F.when(c("height_cm").isNull(), 1)).alias("no_height"),
                 F.count(F.when(c("battery_percent").isNull(), 1)).alias("no_battery"),
                 F.count(F.when(no_flow, 1)).alias("no_flow"),
                 F.count(F.when(no_angles, 1)).alias("no_angles"),
                 F.count(F.when(c("temp_c").isNull(), 1)).alias("no_temp")))


FAILED_READS_BY_DRONE_SQL = f"""WITH {_DISTINCT}
SELECT drone_id, count(*) AS polls,
  count(*) FILTER (WHERE height_cm IS NULL) AS no_height,
  count(*) FILTER (WHERE battery_percent IS NULL) AS no_battery,
  count(*) FILTER (WHERE (flow_vx_cms IS NULL AND flow_x_legacy_cms IS NULL)
                      OR (flow_vy_cms IS NULL AND flow_y_legacy_cms IS NULL)) AS no_flow,
  count(*) FILTER (WHERE angle_roll_deg IS NULL OR angle_pitch_deg IS NULL
                      OR angle_yaw_deg IS NULL) AS no_angles,
  count(*) FILTER (WHERE temp_c IS NULL) AS no_temp
FROM p GROUP BY drone_id"""


def implausible_speeds_by_flight(spark: SparkSession, data_dir: str,
                                 limit_cms: float = 1000.0) -> DataFrame:
    """Flights with planar speeds above 1,000 cm/s (unscaled optical flow)."""
    return (fill_readings(distinct_polls(_polls(spark, data_dir)))
            .groupBy("flight_id")
            .agg(F.count(F.lit(1)).alias("polls"),
                 F.count(F.when(F.col("speed_cms") > limit_cms, 1)).alias("fast_polls"),
                 F.max("speed_cms").alias("max_speed_cms"))
            .where(F.col("fast_polls") > 0))


IMPLAUSIBLE_SPEEDS_BY_FLIGHT_SQL = f"""WITH {_FILLED}
SELECT flight_id, count(*) AS polls, count(*) FILTER (WHERE speed > 1000.0) AS fast_polls,
  max(speed) AS max_speed_cms
FROM s GROUP BY flight_id HAVING count(*) FILTER (WHERE speed > 1000.0) > 0"""


def masked_stats_by_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight height statistics with error codes treated as missing."""
    h = F.when(valid_height("height_cm"), F.col("height_cm"))
    return (distinct_polls(_polls(spark, data_dir))
            .withColumn("_h", h)
            .groupBy("flight_id")
            .agg(F.count(F.lit(1)).alias("polls"),
                 F.count("_h").alias("valid_heights"),
                 mean("_h").alias("avg_height_cm"),
                 F.min("_h").alias("min_height_cm"),
                 F.max("_h").alias("max_height_cm")))


_VALID_H = ("height_cm IS NOT NULL AND NOT isnan(height_cm) "
            "AND height_cm NOT IN (-100.0, 999.9)")

MASKED_STATS_BY_FLIGHT_SQL = f"""WITH {_DISTINCT},
v AS (SELECT flight_id, CASE WHEN {_VALID_H} THEN height_cm END AS h FROM p)
SELECT flight_id, count(*) AS polls, count(h) AS valid_heights, {sql_mean('h')} AS avg_height_cm,
  min(h) AS min_height_cm, max(h) AS max_height_cm
FROM v GROUP BY flight_id"""


def circular_yaw_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight mean heading and spread computed on the circle."""
    rad = F.radians("angle_yaw_deg")
    agg = (distinct_polls(_polls(spark, data_dir))
           .where(is_number("angle_yaw_deg"))
           .groupBy("flight_id")
           .agg(F.count(F.lit(1)).alias("n"),
                F.avg(F.sin(rad)).alias("_s"),
                F.avg(F.cos(rad)).alias("_c")))
    resultant = F.sqrt(F.col("_s") * F.col("_s") + F.col("_c") * F.col("_c"))
    heading = F.degrees(F.atan2(F.col("_s"), F.col("_c")))
    heading = F.when(heading <= -180.0, heading + 360.0).otherwise(heading)
    return (agg
            .withColumn("resultant", resultant)
            .select("flight_id", "n", "resultant",
                    F.when(F.col("resultant") >= 1e-9, heading).alias("mean_yaw_deg"),
                    (F.lit(1.0) - F.col("resultant")).alias("circular_variance")))


CIRCULAR_YAW_STATS_SQL = f"""WITH {_DISTINCT},
a AS (SELECT flight_id, count(*) AS n, avg(sin(radians(angle_yaw_deg))) AS s,
        avg(cos(radians(angle_yaw_deg))) AS c
      FROM p WHERE angle_yaw_deg IS NOT NULL AND NOT isnan(angle_yaw_deg) GROUP BY flight_id),
b AS (SELECT *, sqrt(s * s + c * c) AS resultant, degrees(atan2(s, c)) AS m FROM a)
SELECT flight_id, n, resultant,
  CASE WHEN resultant >= 1e-9 THEN CASE WHEN m <= -180.0 THEN m + 360.0 ELSE m END END
    AS mean_yaw_deg,
  1.0 - resultant AS circular_variance
FROM b"""


def battery_drain_by_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battery at the start and end of each flight and the drain per minute."""
    agg = (distinct_polls(_polls(spark, data_dir))
           .where(is_number("battery_percent"))
           .groupBy("flight_id")
           .agg(F.min_by("battery_percent", "mono_s").alias("first_battery"),
                F.max_by("battery_percent", "mono_s").alias("last_battery"),
                ((F.max("mono_s") - F.min("mono_s")) / 60.0).alias("minutes")))
    drain = F.when(F.col("minutes") != 0,
                   (F.col("first_battery") - F.col("last_battery")) / F.col("minutes"))
    return agg.withColumn("drain_per_min", drain)


BATTERY_DRAIN_BY_FLIGHT_SQL = f"""WITH {_DISTINCT},
a AS (SELECT flight_id, arg_min(battery_percent, mono_s) AS first_battery,
        arg_max(battery_percent, mono_s) AS last_battery,
        (max(mono_s) - min(mono_s)) / 60.0 AS minutes
      FROM p WHERE battery_percent IS NOT NULL AND NOT isnan(battery_percent)
      GROUP BY flight_id)
SELECT *, CASE WHEN minutes <> 0 THEN (first_battery - last_battery) / minutes END
  AS drain_per_min FROM a"""


def state_counts_by_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls per flight and reported state; a missing state is its own group."""
    return (distinct_polls(_polls(spark, data_dir))
            .groupBy("flight_id", "state")
            .agg(F.count(F.lit(1)).alias("polls")))


STATE_COUNTS_BY_FLIGHT_SQL = f"""WITH {_DISTINCT}
SELECT flight_id, state, count(*) AS polls FROM p GROUP BY flight_id, state"""


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of run start: runs, drones flown and distinct polls."""
    polls_per_run = (distinct_polls(_polls(spark, data_dir))
                     .groupBy("flight_id").agg(F.count(F.lit(1)).alias("_polls")))
    runs = _runs(spark, data_dir).select("flight_id", "drone_id", "started_at")
    return (runs.join(polls_per_run, "flight_id", "left")
            .groupBy(utc_date("started_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.countDistinct("drone_id").alias("drones"),
                 F.coalesce(F.sum("_polls"), F.lit(0)).cast("bigint").alias("polls")))


_UTC_DAY = "(DATE '1970-01-01' + CAST(floor(epoch_us({c}) / 86400000000) AS INTEGER))"

DAILY_ACTIVITY_SQL = f"""WITH {_DISTINCT},
c AS (SELECT flight_id, count(*) AS n FROM p GROUP BY flight_id)
SELECT {_UTC_DAY.format(c='r.started_at')} AS day, count(*) AS runs,
  count(DISTINCT r.drone_id) AS drones, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS polls
FROM flight_runs r LEFT JOIN c USING (flight_id) GROUP BY 1"""


def flight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per flight: drone, timing, samples, valid peak height, landing."""
    marked = landing_marks(flight_polls(spark, data_dir))
    per_flight = marked.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.min_by("polled_at", "mono_s").alias("first_polled_at"),
        F.max_by("polled_at", "mono_s").alias("last_polled_at"),
        (F.max("mono_s") - F.min("mono_s")).alias("duration_s"),
        F.max(F.when(valid_height("height_cm"), F.col("height_cm"))).alias("max_height_cm"),
        F.min(F.when(F.col("is_landing"), F.col("mono_s"))).alias("landing_s"))
    runs = _runs(spark, data_dir).select("flight_id", "drone_id", "started_at")
    drones = load(spark, data_dir, "drones").select("drone_id", "serial")
    return (per_flight.join(runs, "flight_id")
            .join(drones, "drone_id", "left")
            .select("flight_id", "serial", "started_at", "polls", "first_polled_at",
                    "last_polled_at", "duration_s", "max_height_cm", "landing_s"))


FLIGHT_SUMMARY_SQL = f"""WITH {_DEFAULT_LANDINGS},
a AS (SELECT flight_id, count(*) AS polls, arg_min(polled_at, mono_s) AS first_polled_at,
        arg_max(polled_at, mono_s) AS last_polled_at, max(mono_s) - min(mono_s) AS duration_s,
        max(CASE WHEN {_VALID_H} THEN height_cm END) AS max_height_cm
      FROM p GROUP BY flight_id)
SELECT a.flight_id, d.serial, r.started_at, a.polls, a.first_polled_at, a.last_polled_at,
  a.duration_s, a.max_height_cm, l.landing_s
FROM a JOIN flight_runs r USING (flight_id) LEFT JOIN drones d ON d.drone_id = r.drone_id
LEFT JOIN landing l ON l.flight_id = a.flight_id"""


def landings_by_drone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered drone: flights logged and flights that show a landing."""
    marked = landing_marks(flight_polls(spark, data_dir))
    per_flight = (marked.groupBy("flight_id", "drone_id")
                  .agg(F.max("is_landing").alias("_landed")))
    per_drone = (per_flight.groupBy("drone_id")
                 .agg(F.count(F.lit(1)).alias("flights"),
                      F.count(F.when(F.col("_landed"), 1)).alias("landed_flights")))
    drones = load(spark, data_dir, "drones").select("drone_id", "serial", "model")
    return (drones.join(per_drone, "drone_id", "left")
            .select("drone_id", "serial", "model",
                    F.coalesce("flights", F.lit(0)).cast("bigint").alias("flights"),
                    F.coalesce("landed_flights", F.lit(0)).cast("bigint")
                    .alias("landed_flights")))


LANDINGS_BY_DRONE_SQL = f"""WITH {_DEFAULT_LANDINGS},
fl AS (SELECT DISTINCT drone_id, flight_id FROM p),
a AS (SELECT fl.drone_id, count(*) AS flights, count(l.flight_id) AS landed_flights
      FROM fl LEFT JOIN landing l USING (flight_id) GROUP BY fl.drone_id)
SELECT d.drone_id, d.serial, d.model, CAST(coalesce(a.flights, 0) AS BIGINT) AS flights,
  CAST(coalesce(a.landed_flights, 0) AS BIGINT) AS landed_flights
FROM drones d LEFT JOIN a USING (drone_id)"""


def auto_stop_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing point of every run under its own configured limits."""
    polls = flight_polls_with_runs(spark, data_dir)
    marked = landing_marks(polls, F.col("stop_height_cm"), F.col("stop_speed_cms"),
                           F.col("stop_hold_s"))
    return (marked
            .where(F.col("seq") == F.col("landing_seq"))
            .select("flight_id", "auto_stop", "landing_seq", F.col("mono_s").alias("landing_s")))


AUTO_STOP_LANDINGS_SQL = _FILLED + """,
r AS (SELECT s.*, fr.auto_stop, fr.stop_hold_s,
        row_number() OVER (PARTITION BY s.flight_id ORDER BY s.mono_s) - 1 AS seq,
        coalesce(height_cm IS NOT NULL AND NOT isnan(height_cm) AND height_cm <= fr.stop_height_cm
                 AND speed <= fr.stop_speed_cms, false) AS rest
      FROM s JOIN flight_runs fr USING (flight_id)),
g AS (SELECT *, sum(CASE WHEN rest THEN 0 ELSE 1 END) OVER (PARTITION BY flight_id
        ORDER BY mono_s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM r),
h AS (SELECT *, min(mono_s) FILTER (WHERE rest) OVER (PARTITION BY flight_id, run) AS run_start
      FROM g)
SELECT flight_id, any_value(auto_stop) AS auto_stop, min(seq) AS landing_seq,
  arg_min(mono_s, seq) AS landing_s
FROM h WHERE rest AND mono_s > run_start
  AND round(mono_s * 1000) - round(run_start * 1000) >= round(stop_hold_s * 1000)
GROUP BY flight_id"""
AUTO_STOP_LANDINGS_SQL = "WITH " + AUTO_STOP_LANDINGS_SQL


def poll_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight, 10-second wall-clock window averages of the five metrics."""
    polls = distinct_polls(_polls(spark, data_dir)).select(
        "flight_id", F.col("polled_at").alias("event_time"),
        F.col("height_cm").alias("height"), F.col("battery_percent").alias("battery"),
        F.col("angle_pitch_deg").alias("pitch"), F.col("angle_roll_deg").alias("roll"),
        F.col("angle_yaw_deg").alias("yaw"))
    return window_averages(polls, by=("flight_id",))


POLL_WINDOW_AVERAGES_SQL = f"""WITH {_DISTINCT},
w AS (SELECT *, make_timestamp(CAST(floor(epoch_us(polled_at) / 10000000) AS BIGINT)
        * 10000000) AS start_time FROM p)
SELECT flight_id, start_time, start_time + INTERVAL 10 SECOND AS end_time,
  {sql_mean('height_cm')} AS avg_height, {sql_mean('battery_percent')} AS avg_battery,
  {sql_mean('angle_pitch_deg')} AS avg_pitch, {sql_mean('angle_roll_deg')} AS avg_roll,
  {sql_mean('angle_yaw_deg')} AS avg_yaw
FROM w GROUP BY flight_id, start_time"""


def approx_height_quantiles_by_drone(spark: SparkSession, data_dir: str,
                                     accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of valid height per drone.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a drone with a large share of all polls costs no more than
    the sketch size; its rank error is at most ``n / accuracy``.
    """
    valid = (distinct_polls(_polls(spark, data_dir))
             .where(valid_height("height_cm")))
    return (valid.groupBy("drone_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("height_cm", [0.5, 0.95], accuracy).alias("_q"))
            .select("drone_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def state_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct poll's flight state, filled in where missing or ``0``."""
    polls = flight_polls(spark, data_dir).select(
        "flight_id", "seq", "mono_s", "state", "height_cm", "speed_cms")
    return impute_states(polls).select(
        "flight_id", "seq", "mono_s", "state", "imputed_state", "imputed",
        "prev_state", "next_state", "phase", "height_band", "speed_band")


def battery_rises_by_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights whose battery reading rose above the previous reading.

    A discharging battery only falls, so a rise marks a sensor glitch or a
    battery swap. Per flight with at least one rise: valid readings, rises
    (readings above the flight's previous valid reading) and the largest rise.
    """
    polls = distinct_polls_by_flight(_polls(spark, data_dir))
    valid = polls.withColumn(
        "_battery", F.when(is_number("battery_percent"), F.col("battery_percent")))
    rise = F.col("_battery") - F.col("_before")
    return (with_neighbour_values(valid, "_battery")
            .withColumn("_rise", F.when(rise > 0, rise))
            .groupBy("flight_id")
            .agg(F.count("_battery").alias("readings"),
                 F.count("_rise").alias("rises"),
                 F.max("_rise").alias("max_rise"))
            .where(F.col("rises") > 0))


BATTERY_RISES_BY_FLIGHT_SQL = f"""WITH {_DISTINCT},
v AS (SELECT flight_id, mono_s,
        CASE WHEN NOT isnan(battery_percent) THEN battery_percent END AS b FROM p),
r AS (SELECT flight_id, b, b - last_value(b IGNORE NULLS) OVER (PARTITION BY flight_id
        ORDER BY mono_s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS d FROM v)
SELECT flight_id, count(b) AS readings, count(*) FILTER (WHERE d > 0) AS rises,
  max(CASE WHEN d > 0 THEN d END) AS max_rise
FROM r GROUP BY flight_id HAVING count(*) FILTER (WHERE d > 0) > 0"""


def landing_stream_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed flight, how long after the landing poll a live detector could report it.

    A detector must have seen the landing poll and every earlier one, so the latest
    arrival among them is the moment of the report. The figures size the watermark.
    """
    upto_landing = trim_after_landing(landing_marks(flight_polls(spark, data_dir))) \
        .where(F.col("landing_seq").isNotNull())
    return (upto_landing
            .groupBy("flight_id")
            .agg(F.max("landing_seq").alias("landing_seq"),
                 F.max_by("polled_at", "seq").alias("landed_at"),
                 F.max("received_at").alias("emitted_at"))
            .withColumn("latency_s", (F.unix_micros("emitted_at") - F.unix_micros("landed_at")) / F.lit(1e6)))


LANDING_STREAM_LATENCY_SQL = f"""WITH {_DEFAULT_LANDINGS}
SELECT flight_id, landing_seq, arg_max(polled_at, seq) AS landed_at, max(received_at) AS emitted_at,
  (epoch_us(max(received_at)) - epoch_us(arg_max(polled_at, seq))) / 1e6 AS latency_s
FROM h JOIN landing USING (flight_id) WHERE seq <= landing_seq GROUP BY flight_id, landing_seq"""


# States a drone reports between leaving the ground and being back on it.
AIRBORNE_STATES = ("ModeFlight.TakeOff", "ModeFlight.Flight", "ModeFlight.Landing")


def airtime_logbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take-off time and airborne seconds of every flight, with its drone's running total.

    A poll without a state keeps the last one reported in its flight. Time counts as
    airborne from each airborne poll to the next poll. Maintenance intervals follow
    the total, which runs over the drone's flights in order of their start.
    """
    order = in_order()
    state = F.last(reported_state(F.col("state")), ignorenulls=True).over(upto(order))
    polls = distinct_polls_by_flight(
        _polls(spark, data_dir).select("flight_id", "mono_s", "polled_at", "state"))
    airborne = F.coalesce(F.col("_state").isin(*AIRBORNE_STATES), F.lit(False))
    flights = (polls
               .withColumn("_state", state)
               .withColumn("_next", F.lead("mono_s").over(order))
               .groupBy("flight_id")
               .agg(F.min_by("polled_at", F.when(airborne, F.col("mono_s"))).alias("takeoff_at"),
                    F.coalesce(F.sum(F.when(airborne, F.col("_next") - F.col("mono_s"))),
                               F.lit(0.0)).alias("airborne_s")))
    so_far = upto(Window.partitionBy("drone_id").orderBy("started_at", "flight_id"))
    return (_runs(spark, data_dir).select("flight_id", "drone_id", "started_at")
            .join(flights, "flight_id")
            .withColumn("total_airborne_s", F.sum("airborne_s").over(so_far)))


AIRTIME_LOGBOOK_SQL = f"""WITH {_DISTINCT},
s AS (SELECT flight_id, mono_s, polled_at, lead(mono_s) OVER o AS next_s,
        last_value(CASE WHEN state NOT IN ('', '0') THEN state END IGNORE NULLS) OVER o AS st
      FROM p WINDOW o AS (PARTITION BY flight_id ORDER BY mono_s ROWS BETWEEN UNBOUNDED PRECEDING
        AND CURRENT ROW)),
a AS (SELECT *, coalesce(st IN ('ModeFlight.TakeOff', 'ModeFlight.Flight', 'ModeFlight.Landing'),
        false) AS up FROM s),
f AS (SELECT flight_id, arg_min(polled_at, mono_s) FILTER (WHERE up) AS takeoff_at,
        coalesce(sum(next_s - mono_s) FILTER (WHERE up), 0) AS airborne_s FROM a GROUP BY flight_id)
SELECT flight_id, drone_id, started_at, takeoff_at, airborne_s,
  sum(airborne_s) OVER (PARTITION BY drone_id ORDER BY started_at, flight_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_airborne_s
FROM flight_runs JOIN f USING (flight_id)"""
