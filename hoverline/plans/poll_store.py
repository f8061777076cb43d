"""Sensor polls stored so that a question about some days or drones opens few files.

The polls follow a curve through the plane of time and drone: the time is cut into
slices with equally many polls, and the curve passes through the drones of one slice
upwards, of the next one downwards. Files are equal stretches of this curve, so each
covers a short time and few drones. A small table beside them says what each holds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverline.functions import utc_date
from hoverline.operators.polls import distinct_polls
from hoverline.session import temporary_dir, use_utc
from hoverline.sources.tables import load

#: Polls in a file of about 100 MB, and the fewest files a table is spread over.
FILE_POLLS = 1_500_000
FEWEST_FILES = 80


def store_polls(polls: DataFrame, folder: str) -> None:
    """Write every distinct poll, with all columns, to a new folder.

    ``folder`` gets the polls under ``polls`` and the range of each file under ``files``.
    """
    spark = use_utc(polls.sparkSession)
    size = polls.count()
    n_files = max(FEWEST_FILES, -(-size // FILE_POLLS))
    slices = round(math.sqrt(n_files))
    cuts = polls.agg(F.percentile_approx(F.unix_micros("polled_at"), [k / slices for k in range(1, slices)], 10_000)) \
        .first()[0] or []
    piece = sum((F.when(F.unix_micros("polled_at") > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    turn = F.when(F.col("_slice") % 2 == 0, F.col("drone_id")).otherwise(-F.col("drone_id"))
    curve = ["_slice", "_turn", "polled_at", "mono_s"]
    (distinct_polls(polls).withColumn("_slice", piece).withColumn("_turn", turn)
     .repartitionByRange(n_files, *curve).sortWithinPartitions("drone_id", "polled_at").drop("_slice", "_turn")
     .write.parquet(f"{folder}/polls"))
    stored = spark.read.parquet(f"{folder}/polls")
    (stored.groupBy(F.col("_metadata.file_path").alias("file"))
     .agg(F.count("*").alias("polls"), F.min("polled_at").alias("first_at"), F.max("polled_at").alias("last_at"),
          F.min("drone_id").alias("first_drone"), F.max("drone_id").alias("last_drone"))
     .coalesce(1).write.parquet(f"{folder}/files"))


def files_for(spark: SparkSession, folder: str, days: tuple[str, str], drones: tuple[int, int]) -> list[str]:
    """Paths of the files that may hold polls of these UTC days and drones, both ends included."""
    first, last = (F.lit(day).cast("date") for day in days)
    listed = spark.read.parquet(f"{folder}/files").where(
        (utc_date("last_at") >= first) & (utc_date("first_at") <= last)
        & (F.col("last_drone") >= drones[0]) & (F.col("first_drone") <= drones[1]))
    return [row.file for row in listed.select("file").collect()]


def read_polls(spark: SparkSession, folder: str, days: tuple[str, str], drones: tuple[int, int]) -> DataFrame:
    """The stored polls of a range of days and drones; other files are not opened."""
    use_utc(spark)
    paths: Sequence[str] = files_for(spark, folder, days, drones)
    schema = spark.read.parquet(f"{folder}/polls").schema
    found = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return found.where(utc_date("polled_at").between(*(F.lit(day).cast("date") for day in days))
                       & F.col("drone_id").between(*drones))


def readings_by_time_and_drone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored poll with the file that holds it."""
    folder = f"{temporary_dir(use_utc(spark), 'polls-by-time-and-drone')}/store"
    store_polls(load(spark, data_dir, "sensor_polls"), folder)
    return spark.read.parquet(f"{folder}/polls").select(
        "flight_id", "mono_s", "drone_id", "polled_at", F.col("_metadata.file_name").alias("file"))
