"""Strict reading of headed CSV files: one set per header, with inferred types.

Files that share a header text form a set. Every cell tells which types it fits, and
a column takes the first type that all its cells fit, so files can be judged in any
order and a type never depends on a sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverline.functions import csv_fields, parse_iso_instant
from hoverline.functions.columns import ISO_INSTANT_PATTERN, ISO_OFFSET_PATTERN
from hoverline.session import use_utc
from hoverline.sources.logs import read_log_files, with_file_layout
from hoverline.sources.tables import load

NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$"
#: Types from the narrowest to the widest, as Spark names them.
SPARK_TYPES = {"integer": "bigint", "double": "double", "timestamp": "timestamp", "string": "string"}


def fits(cell: Column) -> dict[str, Column]:
    """Which of the narrower types a non-empty cell fits; spaces make it text."""
    return {
        "integer": cell.rlike(r"^[+-]?[0-9]+$") & cell.try_cast("bigint").isNotNull(),
        "double": cell.rlike(NUMBER),
        "timestamp": cell.rlike(ISO_INSTANT_PATTERN) & cell.rlike(ISO_OFFSET_PATTERN)
        & parse_iso_instant(cell).isNotNull()}


def set_rows(files: DataFrame) -> DataFrame:
    """``header`` and ``fields`` of every data line that has as many cells as its header."""
    lines = with_file_layout(files).where(F.col("header").isNotNull()) \
        .select("header", "_width", F.posexplode("_lines").alias("_at", "_line")) \
        .where((F.col("_at") > 0) & (F.col("_line") != ""))
    return lines.select("header", "_width", F.explode(F.array(csv_fields(F.col("_line")))).alias("fields")) \
        .where(F.size("fields") == F.col("_width")).drop("_width")


def csv_set_columns(files: DataFrame) -> DataFrame:
    """The columns of every set: ``header``, ``position``, ``name``, ``type``, ``rows``, ``filled``.

    ``files`` lists files with their ``content``. Files without any text have no
    header; a set without data rows still has its columns, as text.
    """
    headers = with_file_layout(files).where(F.col("header").isNotNull()).select("header").distinct()
    columns = headers.select("header", F.posexplode(csv_fields(F.col("header"))).alias("position", "name"))
    cells = set_rows(files).select("header", F.posexplode("fields").alias("position", "cell"))
    filled = F.col("cell") != ""
    found = cells.groupBy("header", "position").agg(
        F.count("*").alias("rows"), F.count_if(filled).alias("filled"),
        *[F.bool_and(F.when(filled, fit)).alias(name) for name, fit in fits(F.col("cell")).items()])
    kind = F.coalesce(*[F.when(F.col(name), F.lit(name)) for name in ("integer", "double", "timestamp")], F.lit("string"))
    return columns.join(found, ["header", "position"], "left").select(
        "header", "position", "name", kind.alias("type"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("filled", F.lit(0)).cast("bigint").alias("filled"))


def read_csv_set(files: DataFrame) -> DataFrame:
    """The data rows of files that form one set, under the header's own names and typed.

    Fails when the files have different headers: binding cells by position would
    silently put values in the wrong columns.
    """
    columns = csv_set_columns(files)
    if len(columns.select("header").distinct().limit(2).collect()) > 1:
        raise ValueError("the files disagree on the header; read them as one set each")
    cell = lambda i: F.nullif(F.get("fields", i), F.lit(""))
    typed = [(parse_iso_instant(cell(c.position)) if c.type == "timestamp"
              else cell(c.position).cast(SPARK_TYPES[c.type])).alias(c.name)
             for c in columns.orderBy("position").collect()]  # one row per column of one header
    return set_rows(files).select(*typed)


def strict_scan_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """:func:`read_csv_set` over the CSV files under ``paths`` (any Hadoop URI)."""
    return read_csv_set(read_log_files(use_utc(spark), paths))


def log_csv_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and inferred types of the stored flight logs, one set per header."""
    return csv_set_columns(load(use_utc(spark), data_dir, "log_files"))
