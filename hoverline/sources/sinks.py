"""Writers for results: report CSVs, per-flight logs, archives and JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoverline.schemas import LOG_COLUMNS


def has_rows(df: DataFrame) -> bool:
    """True when the input holds at least one row; reads at most one."""
    return not df.isEmpty()


def write_single_csv(df: DataFrame, path: str, sort_by: tuple[str, ...] = ("start_time",),
                     single_file: bool = True) -> None:
    """Overwrite ``path`` with a headed CSV sorted by ``sort_by``.

    With ``single_file`` the sorted range partitions are concatenated in order
    into one file; use it for report-sized results only.
    """
    ordered = df.orderBy(*sort_by)
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.write.mode("overwrite").option("header", True).csv(path)


def write_flight_logs(readings: DataFrame, path: str) -> None:
    """One headed CSV per flight in the 22-column log order; null is an empty cell.

    Rows are hash-partitioned by flight so each flight's file is written by a
    single task, sorted by ``seq`` within it.
    """
    (readings
     .repartition("flight_id")
     .sortWithinPartitions("flight_id", "seq")
     .select("flight_id", *LOG_COLUMNS)
     .write.mode("overwrite")
     .partitionBy("flight_id")
     .option("header", True)
     .csv(path))


def archive_flight_logs(readings: DataFrame, runs: DataFrame, root: str,
                        prefix_col: str = "upload_prefix") -> None:
    """Store each flight's log under its run's prefix, one folder per flight.

    The few prefixes in use are read from ``runs``, which has one row per flight.
    Dynamic partition overwrite replaces exactly the flights being written
    and leaves every other archived flight untouched. A failed write raises.
    """
    prefixes = runs.select(prefix_col).where(F.col(prefix_col).isNotNull()).distinct()
    for prefix, in prefixes.collect():
        target = f"{root.rstrip('/')}/{prefix.strip('/')}"
        (readings.where(F.col(prefix_col) == prefix)
         .repartition("flight_id")
         .sortWithinPartitions("flight_id", "seq")
         .select("flight_id", *LOG_COLUMNS)
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("flight_id")
         .option("header", True)
         .csv(target))


def write_json_lines(lines: DataFrame, path: str, line_col: str = "line") -> None:
    """Write one JSON record per line of text files."""
    lines.select(line_col).write.mode("overwrite").text(path)
