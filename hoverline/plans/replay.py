"""Backfilling the topic from replay export rows (``replay_rows``)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverline.functions import epoch_seconds, nan_to_null, parse_iso_instant
from hoverline.session import use_utc
from hoverline.sources.logs import headed_rows, read_log_files
from hoverline.sources.tables import load
from hoverline.sources.topic import encode_records, publish

_METRICS = ("height", "pitch", "roll", "yaw", "battery")


def read_replay_files(spark: SparkSession, path: str, glob_filter: str = "*.csv") -> DataFrame:
    """Replay export CSV files under ``path`` as replay rows.

    ``file_name`` is the file's name, ``row_no`` the 0-based data row within
    the file (exact, as each file is read whole), ``timestamp`` stays text and
    the readings are doubles (unparseable cells become null).
    """
    rows = headed_rows(read_log_files(spark, path, glob_filter), ("timestamp", *_METRICS))
    return rows.select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        (F.col("line_no") - 1).alias("row_no"), "timestamp",
        *[F.col(m).try_cast("double").alias(m) for m in _METRICS])


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return load(spark, data_dir, "replay_rows")


def replay_messages(rows: DataFrame) -> DataFrame:
    """Replay rows as six-field messages in file and row order.

    The text timestamp becomes epoch seconds (null when unreadable; the row is
    still sent and consumers drop it). NaN readings become null.
    """
    ts = epoch_seconds(parse_iso_instant(F.col("timestamp")))
    return (rows
            .select("file_name", "row_no", ts.alias("timestamp"),
                    *[nan_to_null(m).alias(m) for m in _METRICS])
            .orderBy("file_name", "row_no"))


def replay_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages built from every replay export row."""
    return replay_messages(_rows(spark, data_dir))


# Replay timestamp reading in DuckDB: ISO shape checked, then cast with UTC
# as the default offset.
_PARSED = r"""r AS (SELECT *, trim("timestamp", ' ') AS t FROM replay_rows),
p AS (SELECT *, CASE WHEN regexp_full_match(t,
        '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?([+-]\d{2}(:?\d{2})?)?')
      THEN TRY_CAST(CASE WHEN regexp_matches(t, '[+-]\d{2}(:?\d{2})?$') THEN t
                         ELSE t || '+00:00' END AS TIMESTAMPTZ) END AS ts FROM r)"""

REPLAY_BACKFILL_SQL = f"""WITH {_PARSED}
SELECT file_name, row_no, epoch_us(ts) / 1e6 AS "timestamp",
  CASE WHEN NOT isnan(height) THEN height END AS height,
  CASE WHEN NOT isnan(pitch) THEN pitch END AS pitch,
  CASE WHEN NOT isnan(roll) THEN roll END AS roll,
  CASE WHEN NOT isnan(yaw) THEN yaw END AS yaw,
  CASE WHEN NOT isnan(battery) THEN battery END AS battery
FROM p ORDER BY file_name, row_no"""


def replay_rows_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay rows whose timestamp text is missing or cannot be read."""
    rows = _rows(spark, data_dir)
    return (rows
            .where(parse_iso_instant(F.col("timestamp")).isNull())
            .select("file_name", "row_no", "timestamp"))


REPLAY_ROWS_REJECTED_SQL = f"""WITH {_PARSED}
SELECT file_name, row_no, "timestamp" FROM p WHERE ts IS NULL"""


def replay_backfill_job(rows: DataFrame, sink: Callable[[DataFrame], None]) -> int:
    """Send every replay row to the topic; returns the number sent.

    Records are keyed by their file and sent by one task in row order, so the
    topic keeps each file's order. Stops before sending anything when there are
    no rows.
    """
    messages = replay_messages(rows).repartition("file_name").sortWithinPartitions("file_name", "row_no")
    return publish(encode_records(messages, "file_name"), sink)
