"""Window-average result folders -> deduplicated, sorted long-form series.

Result folders hold headed CSV part files. Several folders (or several part
files) may hold the same window; the row from the first file in file-name
order wins, and within a file the first row. Files are read whole and split
into numbered lines, so "first" is exact rather than dependent on how Spark
splits files.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverline.functions import csv_fields
from hoverline.schemas import WINDOW_METRICS

log = logging.getLogger(__name__)


def union_parts(parts: Sequence[DataFrame]) -> DataFrame:
    """Bag union of result parts by column name; columns a part lacks are null."""
    if not parts:
        raise NoResultFiles("no result parts to combine")
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part, allowMissingColumns=True)
    return combined


class NoResultFiles(RuntimeError):
    """No ``part-*.csv`` file exists in the result folders."""


def read_result_files(spark: SparkSession, dirs: Sequence[str]) -> DataFrame:
    """Every ``part-*.csv`` file whole: ``_file``, header ``_names`` and ``_lines``."""
    files = (spark.read
             .option("pathGlobFilter", "part-*.csv")
             .text(list(dirs), wholetext=True)
             .select(F.col("_metadata.file_path").alias("_file"), F.col("value").alias("_text")))
    lines = F.transform(F.split("_text", "\n", -1), lambda x: F.regexp_replace(x, "\r$", ""))
    return (files
            .select("_file", lines.alias("_lines"))
            .withColumn("_names", csv_fields(F.col("_lines")[0])))


def result_rows(files: DataFrame) -> DataFrame:
    """Numbered data lines of the result files."""
    return (files
            .select("_file", "_names", F.posexplode("_lines").alias("_line", "_text"))
            .where((F.col("_line") > 0) & (F.col("_text") != "")))


def window_report(spark: SparkSession, dirs: Sequence[str]) -> DataFrame:
    """Long-form series ``(metric, label, start_time, value)``, one per metric.

    Raises :class:`NoResultFiles` when there is nothing to read and
    ``ValueError`` when ``start_time`` is missing; a missing metric column is
    logged and skipped. Null values are kept.
    """
    files = read_result_files(spark, dirs)
    if files.isEmpty():
        raise NoResultFiles(f"no part-*.csv result files in {list(dirs)}")
    known = ["start_time", *[name for name, _, _ in WINDOW_METRICS]]
    named = files.select(F.explode("_names").alias("name")).where(F.col("name").isin(known))
    present = {r.name for r in named.distinct().collect()}  # at most the known names
    if "start_time" not in present:
        raise ValueError("no result file has a start_time column")
    metrics = []
    for name, _, label in WINDOW_METRICS:
        if name in present:
            metrics.append((name, label))
        else:
            log.warning("no result file holds %s: the report goes without it", name)

    def cell(name: str):
        pos = F.array_position(F.col("_names"), name)
        return F.nullif(F.get(csv_fields(F.col("_text")), pos - 1), F.lit(""))

    parsed = result_rows(files).select(
        "_file", "_line", cell("start_time").try_cast("timestamp").alias("start_time"),
        *[cell(name).try_cast("double").alias(name) for name, _ in metrics])
    first = (parsed
             .where(F.col("start_time").isNotNull())
             .groupBy("start_time")
             .agg(F.min_by(F.struct(*[name for name, _ in metrics]),
                           F.struct("_file", "_line")).alias("_row"))
             .select("start_time", *[F.col(f"_row.{name}").alias(name) for name, _ in metrics]))
    labels = F.create_map(*[x for name, label in metrics for x in (F.lit(name), F.lit(label))])
    long = first.unpivot("start_time", [name for name, _ in metrics], "metric", "value")
    return (long
            .select("metric", labels[F.col("metric")].alias("label"), "start_time", "value")
            .orderBy("metric", "start_time"))
