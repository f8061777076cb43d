"""The landing rule: a drone that stays low and still for a hold time has landed.

A run is a maximal stretch of consecutive at-rest polls of a flight; any other
poll ends it. The landing is the earliest poll that is not the first of its run
and comes at least ``hold_s`` after the run's first poll, comparing times in
whole milliseconds so floating-point error cannot move the boundary.

Polls are scanned per flight with windows that share one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoverline.operators.ordered import in_order, upto
from hoverline.operators.polls import at_rest


def _lit(value: Column | float) -> Column:
    return value if isinstance(value, Column) else F.lit(float(value))


def landing_marks(polls: DataFrame, max_height: Column | float = 5.0,
                  max_speed: Column | float = 5.0, hold_s: Column | float = 3.0) -> DataFrame:
    """Add ``at_rest``, ``is_landing`` and the flight's ``landing_seq``.

    Needs ``seq``, ``mono_s``, ``height_cm``, ``speed_cms`` and the layout of
    :func:`hoverline.operators.polls.distinct_polls_by_flight`. Limits may be
    columns, so each run can use its own settings. ``landing_seq`` is null for
    a flight that never lands.
    """
    w = in_order()
    rest = at_rest(F.col("height_cm"), F.col("speed_cms"), _lit(max_height), _lit(max_speed))
    starts = F.col("at_rest") & ~F.coalesce(F.lag("at_rest").over(w), F.lit(False))
    run_start = F.last(F.when(F.col("_starts_run"), F.col("mono_s")), ignorenulls=True).over(upto(w))
    held_ms = F.round(F.col("mono_s") * 1000) - F.round(F.col("_run_start") * 1000)
    landing = (F.col("at_rest") & ~F.col("_starts_run")
               & (held_ms >= F.round(_lit(hold_s) * 1000)))
    first_landing = F.min(F.when(F.col("is_landing"), F.col("seq")))
    return (polls
            .withColumn("at_rest", rest)
            .withColumn("_starts_run", starts)
            .withColumn("_run_start", run_start)
            .withColumn("is_landing", F.coalesce(landing, F.lit(False)))
            .withColumn("landing_seq", first_landing.over(Window.partitionBy("flight_id")))
            .drop("_starts_run", "_run_start"))


def detect_landings(marked: DataFrame) -> DataFrame:
    """One row per flight that lands: ``flight_id, landing_seq, landing_s``."""
    return (marked
            .where(F.col("seq") == F.col("landing_seq"))
            .select("flight_id", "landing_seq", F.col("mono_s").alias("landing_s")))


def trim_after_landing(marked: DataFrame) -> DataFrame:
    """Keep polls up to and including the landing; flights that never land keep all."""
    return marked.where(F.col("landing_seq").isNull() | (F.col("seq") <= F.col("landing_seq")))
