"""Publishing window averages, and restating those that late messages have changed.

A window is published once, some seconds after its end. Messages that arrive later
change its averages; the restatement mends the stored table afterwards.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverline.functions import mean, utc_date
from hoverline.operators.aggregates import WINDOW_METRICS
from hoverline.operators.messages import decode_messages
from hoverline.plans.topic import _AVERAGES, _DECODED
from hoverline.session import materialize, use_utc
from hoverline.sources.tables import load

AVERAGES = [name for name, _, _ in WINDOW_METRICS]


def _timed(records: DataFrame, duration: str, grace: str) -> DataFrame:
    """Messages with their ``window`` and whether they came after its publication (``late``)."""
    late = F.col("_appended") > F.col("window.end") + F.expr(f"INTERVAL {grace}")
    return (decode_messages(records, keep=(F.col("timestamp").alias("_appended"),))
            .where(F.col("event_time").isNotNull())
            .withColumn("window", F.window("event_time", duration))
            .withColumn("late", late))


def published_windows(records: DataFrame, duration: str = "10 seconds",
                      grace: str = "30 seconds") -> DataFrame:
    """Each window's averages as published ``grace`` after its end.

    Only messages appended by then count, resent ones every time. A window whose
    messages all came later gives no row.
    """
    return (_timed(records, duration, grace).where(~F.col("late"))
            .groupBy("window").agg(*[mean(field).alias(name) for name, field, _ in WINDOW_METRICS])
            .select(F.col("window.start").alias("start_time"), F.col("window.end").alias("end_time"), *AVERAGES))


def topic_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic's windows as first published."""
    use_utc(spark)
    return published_windows(load(spark, data_dir, "telemetry_messages"))


def restated_windows(records: DataFrame, duration: str = "10 seconds",
                     grace: str = "30 seconds") -> DataFrame:
    """Windows that hold late messages, averaged anew over all their messages.

    A window is published ``grace`` after its end; a message appended later is late.
    ``published`` is false for a window whose messages were all late: it is new to
    the stored averages. Resent messages count every time. Windows without late
    messages give no row.
    """
    return (_timed(records, duration, grace)
            .groupBy("window")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if("late").alias("late_messages"),
                 *[mean(field).alias(name) for name, field, _ in WINDOW_METRICS])
            .where("late_messages > 0")
            .select(F.col("window.start").alias("start_time"), F.col("window.end").alias("end_time"),
                    "messages", "late_messages",
                    (F.col("late_messages") < F.col("messages")).alias("published"), *AVERAGES))


def topic_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic's windows that late messages have changed or added."""
    use_utc(spark)
    return restated_windows(load(spark, data_dir, "telemetry_messages"))


# Decoded messages with their window's start and whether they missed its publication, in DuckDB.
_LATE = _DECODED + """,
w AS (SELECT *, make_timestamp(CAST(floor(epoch_us(event_time) / 10000000) AS BIGINT)
        * 10000000) AS start_time FROM m),
l AS (SELECT *, epoch_us(appended_at) > epoch_us(start_time) + 40000000 AS late FROM w)"""

PUBLISHED_WINDOWS_SQL = f"""WITH {_LATE}
SELECT {_AVERAGES} FROM l WHERE NOT late GROUP BY start_time"""

RESTATED_WINDOWS_SQL = f"""WITH {_LATE},
a AS (SELECT {_AVERAGES}, count(*) AS messages, count(*) FILTER (WHERE late) AS late_messages
      FROM l GROUP BY start_time)
SELECT start_time, end_time, messages, late_messages, late_messages < messages AS published,
  avg_height, avg_battery, avg_pitch, avg_roll, avg_yaw
FROM a WHERE late_messages > 0"""


def store_windows(windows: DataFrame, table: str) -> None:
    """Write window averages to ``table``, replacing the UTC days they start on."""
    (windows.select("start_time", "end_time", *AVERAGES)
     .withColumn("day", utc_date("start_time"))
     .repartition("day")
     .sortWithinPartitions("day", "start_time")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(table))


def _merge_windows(rows: DataFrame, table: str) -> None:
    """Put ``rows`` into the stored averages; other stored windows stay as they are."""
    spark = rows.sparkSession
    rows = rows.select("start_time", "end_time", *AVERAGES)
    stored = stored_windows(spark, table)
    if stored is not None:
        days = rows.select(utc_date("start_time").alias("day")).distinct()
        kept = (stored.join(days, "day", "left_semi")
                .join(rows, "start_time", "left_anti"))
        # Days are overwritten, so their new content is stored before they are.
        rows = materialize(rows.unionByName(kept.select(*rows.columns)), "merged-days")
    store_windows(rows, table)


def stored_windows(spark: SparkSession, table: str) -> DataFrame | None:
    """The stored averages, or nothing when none have been published yet."""
    try:
        return spark.read.parquet(table)
    except AnalysisException:
        return None


def publication_job(records: DataFrame, table: str) -> int:
    """Add the windows published since the last run to the stored averages.

    Stored windows stay unchanged, restated ones too. A topic without messages leaves
    the table alone. Returns the number of windows added.
    """
    spark = use_utc(records.sparkSession)
    fresh, stored = published_windows(records), stored_windows(spark, table)
    if stored is not None:
        fresh = fresh.join(stored.select("start_time"), "start_time", "left_anti")
    fresh = materialize(fresh, "published-windows")
    added = fresh.count()
    if added:
        _merge_windows(fresh, table)
    return added


def restatement_job(records: DataFrame, table: str) -> int:
    """Bring the averages stored by :func:`publication_job` in line with the whole topic.

    Restated windows replace their stored rows and new ones are added; only days
    with such windows are written, their other windows unchanged. A rerun writes the
    same rows again. Returns the number of windows restated or added.
    """
    use_utc(records.sparkSession)
    restated = materialize(restated_windows(records), "restated-windows")
    changed = restated.count()
    if changed:
        _merge_windows(restated, table)
    return changed
