"""Stored daily summaries of the fleet, from which any range of days can be answered.

A day's summary holds exact counts and two sketches: one of the drones seen (HLL) and
one of the valid heights (KLL). Sketches of several days merge into one of all of
them, so a drone seen on many days counts once and quantiles cover the whole range
without reading a poll again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverline.functions import utc_date, valid_height
from hoverline.operators.polls import distinct_polls
from hoverline.session import temporary_dir, use_utc
from hoverline.sources.tables import load

#: Size of the height sketch: ranks are off by well under 0.5 %, at some 30 KB a day.
HEIGHT_K = 2000
#: Registers of the drone sketch, as a power of two: counts are off by about 0.8 %.
DRONE_K = 14
QUANTILES = {"p50": 0.5, "p95": 0.95}
DAYS = 30


def daily_summaries(polls: DataFrame) -> DataFrame:
    """One row per UTC day with polls; repeated polls count once.

    A day without valid heights has no height sketch.
    """
    valid = F.when(valid_height("height_cm"), F.col("height_cm"))
    return (distinct_polls(polls.select("flight_id", "mono_s", "drone_id", "polled_at", "height_cm"))
            .groupBy(utc_date("polled_at").alias("day"))
            .agg(F.count("*").alias("polls"), F.count(valid).alias("heights"),
                 F.hll_sketch_agg("drone_id", DRONE_K).alias("drones"),
                 F.kll_sketch_agg_double(valid, HEIGHT_K).alias("height_sketch"))
            .withColumn("height_sketch", F.when(F.col("heights") > 0, F.col("height_sketch"))))


def store_new_days(polls: DataFrame, table: str) -> int:
    """Add the summaries of days that ``table`` does not have yet; returns how many.

    Stored days are neither read from the polls nor written again.
    """
    spark = use_utc(polls.sparkSession)
    day = utc_date("polled_at")
    try:
        stored = spark.read.parquet(table).select("day")
    except AnalysisException:  # the first run
        stored = None
    if stored is not None:
        polls = polls.join(F.broadcast(stored), day == F.col("day"), "left_anti")  # four bytes a day
    days = polls.select(day.alias("day")).distinct().count()
    if days:
        daily_summaries(polls).coalesce(1).write.mode("append").parquet(table)
    return days


def _merged() -> list[Column]:
    sketch = F.kll_merge_agg_double("height_sketch", HEIGHT_K)
    return [F.sum("polls").alias("polls"),
            F.hll_sketch_estimate(F.hll_union_agg("drones")).alias("drones"),
            F.sum("heights").alias("heights"),
            *[F.when(F.sum("heights") > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(q))).alias(name)
              for name, q in QUANTILES.items()]]


def range_stats(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """One row of fleet figures over the days from ``first`` to ``last``, both included."""
    return summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).agg(*_merged())


def rolling_stats(summaries: DataFrame, days: int = DAYS) -> DataFrame:
    """Fleet figures for every stored day with the ``days - 1`` calendar days before it."""
    ends = summaries.select(F.col("day").alias("to_day"))
    covered = summaries.withColumn("to_day", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    return covered.join(ends, "to_day", "left_semi").groupBy("to_day").agg(*_merged())


def fleet_range_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 30-day figures of the fleet from newly stored daily summaries."""
    table = f"{temporary_dir(use_utc(spark), 'daily-summaries')}/days"
    store_new_days(load(spark, data_dir, "sensor_polls"), table)
    return rolling_stats(spark.read.parquet(table))
