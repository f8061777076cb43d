"""Jobs over the telemetry topic (``telemetry_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverline.functions import epoch_seconds, mean, sql_mean, utc_date, valid_height
from hoverline.operators.aggregates import window_averages
from hoverline.operators.messages import decode_messages, serial_text, undecodable_messages
from hoverline.operators.sessions import split_sessions
from hoverline.session import materialize, use_utc
from hoverline.sources.sinks import has_rows, write_single_csv
from hoverline.sources.tables import load


# Decoding in DuckDB. DuckDB's JSON reader rejects a bare NaN, so NaN tokens
# are replaced before validation and restored per field.
_DECODED = r"""t AS (SELECT "partition", "offset", decode(key) AS serial, timestamp AS appended_at,
        decode(value) AS v FROM telemetry_messages),
t2 AS (SELECT *, regexp_replace(v, ':(\s*)NaN', ':\1 0', 'g') AS v2 FROM t),
t3 AS (SELECT *, CASE WHEN json_valid(v2) THEN json_type(v2) = 'OBJECT'
        AND regexp_matches(v, '\}\s*$') ELSE false END AS is_obj FROM t2),
t4 AS (SELECT *, CASE WHEN is_obj THEN v2 END AS j FROM t3),
d AS (SELECT "partition", "offset", serial, appended_at, v, is_obj,
""" + ",\n".join(
    f"""CASE WHEN NOT is_obj THEN NULL
      WHEN regexp_matches(v, '"{f}"\\s*:\\s*NaN') THEN 'NaN'::DOUBLE
      WHEN json_type(j, '$.{f}') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
        THEN json_extract(j, '$.{f}')::DOUBLE END AS {f}"""
    for f in ("timestamp", "height", "pitch", "roll", "yaw", "battery")) + """
  FROM t4),
m AS (SELECT *, make_timestamp(CAST(trunc("timestamp") AS BIGINT) * 1000000) AS event_time
      FROM d WHERE "timestamp" IS NOT NULL)"""

_UTC_DAY = "(DATE '1970-01-01' + CAST(floor(epoch_us({c}) / 86400000000) AS INTEGER))"


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return load(spark, data_dir, "telemetry_messages")


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record decoded into the six fields and its event time."""
    return decode_messages(_topic(spark, data_dir))


DECODE_MESSAGES_SQL = f"""WITH {_DECODED}
SELECT "partition", "offset", serial, "timestamp", height, pitch, roll, yaw, battery, event_time
FROM m"""


def quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records the window jobs drop, with the reason."""
    return undecodable_messages(_topic(spark, data_dir))


UNDECODABLE_MESSAGES_SQL = f"""WITH {_DECODED}
SELECT "partition", "offset", serial,
  CASE WHEN is_obj THEN 'no_timestamp' ELSE 'not_json' END AS reason, v AS payload
FROM d WHERE "timestamp" IS NULL"""


def topic_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-second event-time window averages over the whole topic, sorted by start."""
    return windowed(decode_messages(_topic(spark, data_dir))).orderBy("start_time")


def windowed(messages: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Window averages of decoded messages that can be placed in a window."""
    return window_averages(messages.where(F.col("event_time").isNotNull()), by=by)


_WINDOWED = _DECODED + """,
w AS (SELECT *, make_timestamp(CAST(floor(epoch_us(event_time) / 10000000) AS BIGINT)
        * 10000000) AS start_time FROM m)"""

_AVERAGES = (f"start_time, start_time + INTERVAL 10 SECOND AS end_time, "
             f"{sql_mean('height')} AS avg_height, {sql_mean('battery')} AS avg_battery, "
             f"{sql_mean('pitch')} AS avg_pitch, {sql_mean('roll')} AS avg_roll, "
             f"{sql_mean('yaw')} AS avg_yaw")

WINDOW_AGGREGATION_JOB_SQL = f"""WITH {_WINDOWED}
SELECT {_AVERAGES} FROM w GROUP BY start_time ORDER BY start_time"""

FIRST_WINDOWS_SQL = f"""WITH {_WINDOWED}
SELECT {_AVERAGES} FROM w GROUP BY start_time ORDER BY start_time LIMIT 20"""


def first_windows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` earliest windows of the topic's averages."""
    return topic_window_averages(spark, data_dir).limit(n)


def window_averages_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window averages per drone key; a null key is one group of its own."""
    return windowed(decode_messages(_topic(spark, data_dir)), by=("serial",))


WINDOW_AVERAGES_BY_KEY_SQL = f"""WITH {_WINDOWED}
SELECT serial, {_AVERAGES} FROM w GROUP BY serial, start_time"""


def count_messages_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per drone key and UTC day of append, every record counted."""
    records = _topic(spark, data_dir)
    return (records
            .groupBy(serial_text("key").alias("serial"), utc_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages")))


COUNT_MESSAGES_BY_KEY_SQL = f"""SELECT decode(key) AS serial, {_UTC_DAY.format(c='timestamp')} AS day,
  count(*) AS messages FROM telemetry_messages GROUP BY 1, 2"""


def approx_distinct_keys_by_day(spark: SparkSession, data_dir: str,
                                rsd: float = 0.01) -> DataFrame:
    """Approximate distinct drone keys per UTC day of append (HyperLogLog++)."""
    records = _topic(spark, data_dir).where(F.col("key").isNotNull())
    return (records
            .groupBy(utc_date("timestamp").alias("day"))
            .agg(F.approx_count_distinct("key", rsd).cast("bigint").alias("drones")))


APPROX_DISTINCT_KEYS_BY_DAY_SQL = f"""SELECT {_UTC_DAY.format(c='timestamp')} AS day,
  count(DISTINCT key) AS drones FROM telemetry_messages WHERE key IS NOT NULL GROUP BY 1"""


def resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of records with identical key and payload at several offsets."""
    records = _topic(spark, data_dir)
    return (records
            .groupBy("key", "value")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"))
            .where(F.col("copies") >= 2)
            .select(serial_text("key").alias("serial"), F.col("value").cast("string").alias("payload"),
                    "copies", "first_offset", "last_offset"))


RESENT_MESSAGES_SQL = """SELECT decode(key) AS serial, decode(value) AS payload, count(*) AS copies,
  min("offset") AS first_offset, max("offset") AS last_offset
FROM telemetry_messages GROUP BY key, value HAVING count(*) >= 2"""


def delivery_lag_by_key(spark: SparkSession, data_dir: str, late_s: float = 30.0) -> DataFrame:
    """Gap between event time and append time per drone key and event day."""
    appended = epoch_seconds(F.col("timestamp")).alias("_appended_s")
    decoded = decode_messages(_topic(spark, data_dir), keep=(appended,))
    lag = F.col("_appended_s") - F.col("timestamp")
    return (decoded
            .withColumn("lag_s", lag)
            .groupBy("serial", utc_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.avg("lag_s").alias("avg_lag_s"),
                 F.max("lag_s").alias("max_lag_s"),
                 F.count(F.when(F.col("lag_s") > late_s, 1)).alias("late_messages")))


DELIVERY_LAG_BY_KEY_SQL = f"""WITH {_DECODED},
l AS (SELECT serial, {_UTC_DAY.format(c='event_time')} AS day,
        epoch_us(appended_at) / 1e6 - "timestamp" AS lag_s FROM m)
SELECT serial, day, count(*) AS messages, avg(lag_s) AS avg_lag_s, max(lag_s) AS max_lag_s,
  count(*) FILTER (WHERE lag_s > 30.0) AS late_messages
FROM l GROUP BY serial, day"""


def message_sessions(spark: SparkSession, data_dir: str, gap_s: float = 30.0) -> DataFrame:
    """Flight sessions recovered per drone key by splitting at event-time gaps."""
    digest = F.unhex(F.sha2("value", 256)).alias("_digest")
    decoded = decode_messages(_topic(spark, data_dir), keep=("key", digest))
    return split_sessions(decoded, "serial", "timestamp", gap_s, distinct_by=("key", "_digest"))


MESSAGE_SESSIONS_SQL = f"""WITH {_DECODED},
u AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY serial, v) = 1),
g AS (SELECT serial, "timestamp", CASE WHEN lag("timestamp") OVER o IS NULL
        OR "timestamp" - lag("timestamp") OVER o > 30.0 THEN 1 ELSE 0 END AS opens
      FROM u WINDOW o AS (PARTITION BY serial ORDER BY "timestamp")),
s AS (SELECT *, sum(opens) OVER (PARTITION BY serial ORDER BY "timestamp"
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT serial, min("timestamp") AS session_start, max("timestamp") AS session_end,
  count(*) AS messages FROM s GROUP BY serial, sid"""


def window_aggregation_job(records: DataFrame, output: str, quarantine: str | None = None,
                           preview: int = 20) -> bool:
    """Read the whole topic once and write its window averages as one sorted CSV.

    Stops without touching ``output`` when the topic is empty. Records the
    decoder drops are written to ``quarantine`` beside the results; both then come
    from one stored copy of the topic, whatever arrives meanwhile. The first
    ``preview`` rows are shown from the written output, so the topic is not
    read again. Returns False when there was nothing to do.
    """
    if not has_rows(records):
        return False
    if quarantine is not None:
        records = materialize(records.select("partition", "offset", "key", "value"), "topic-records")
        undecodable_messages(records).write.mode("overwrite").parquet(quarantine)
    write_single_csv(windowed(decode_messages(records)), output)
    spark = records.sparkSession
    spark.read.option("header", True).csv(output).show(preview, truncate=False)
    return True


def clean_window_averages(spark: SparkSession, data_dir: str,
                          duration: str = "10 seconds") -> DataFrame:
    """Window averages fit for reports: height error codes count as missing
    and yaw is averaged on the circle, so wrapping at +-180 does not distort it.

    One row per non-empty window: message and valid-height counts, the masked
    mean height, mean battery, pitch and roll, and the circular mean yaw
    (null when the headings cancel out).
    """
    messages = decode_messages(_topic(spark, data_dir)).where(F.col("event_time").isNotNull())
    rad = F.radians("yaw")
    height = F.when(valid_height("height"), F.col("height"))
    agg = (messages
           .groupBy(F.window("event_time", duration).alias("window"))
           .agg(F.count(F.lit(1)).alias("messages"),
                F.count(height).alias("valid_heights"),
                mean(height).alias("avg_height"),
                mean("battery").alias("avg_battery"),
                mean("pitch").alias("avg_pitch"),
                mean("roll").alias("avg_roll"),
                F.avg(F.sin(rad)).alias("_s"), F.avg(F.cos(rad)).alias("_c")))
    resultant = F.sqrt(F.col("_s") * F.col("_s") + F.col("_c") * F.col("_c"))
    heading = F.degrees(F.atan2(F.col("_s"), F.col("_c")))
    heading = F.when(heading <= -180.0, heading + 360.0).otherwise(heading)
    return agg.select(
        F.col("window.start").alias("start_time"), F.col("window.end").alias("end_time"),
        "messages", "valid_heights", "avg_height", "avg_battery", "avg_pitch", "avg_roll",
        F.when(resultant >= 1e-9, heading).alias("mean_yaw_deg"))


CLEAN_WINDOW_AVERAGES_SQL = f"""WITH {_WINDOWED},
v AS (SELECT *, CASE WHEN height IS NOT NULL AND NOT isnan(height)
        AND height NOT IN (-100.0, 999.9) THEN height END AS vh FROM w),
a AS (SELECT start_time, count(*) AS messages, count(vh) AS valid_heights,
        {sql_mean('vh')} AS avg_height, {sql_mean('battery')} AS avg_battery,
        {sql_mean('pitch')} AS avg_pitch, {sql_mean('roll')} AS avg_roll,
        avg(sin(radians(yaw))) AS s, avg(cos(radians(yaw))) AS c
      FROM v GROUP BY start_time),
b AS (SELECT *, sqrt(s * s + c * c) AS r, degrees(atan2(s, c)) AS m FROM a)
SELECT start_time, start_time + INTERVAL 10 SECOND AS end_time, messages, valid_heights,
  avg_height, avg_battery, avg_pitch, avg_roll,
  CASE WHEN r >= 1e-9 THEN CASE WHEN m <= -180.0 THEN m + 360.0 ELSE m END END AS mean_yaw_deg
FROM b"""
