"""Per-poll and per-flight operators over sensor polls.

Polls are repeated now and then (exact copies share ``flight_id`` and
``mono_s``), so every operator starts from :func:`distinct_polls`. Operators
that order a flight's polls hash-partition them once, by flight (see
:mod:`hoverline.operators.ordered`); deduplication and every per-flight window
reuse that partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoverline.functions import is_number, planar_speed, resolved_flow
from hoverline.operators.ordered import in_order, with_key_extent, with_positions

POLL_KEY = ["flight_id", "mono_s"]
#: Polls of whole flights that one task orders at a time, about.
POLLS_PER_TASK = 250_000


def distinct_polls(polls: DataFrame) -> DataFrame:
    """Every poll once: rows equal in ``flight_id`` and ``mono_s`` are copies."""
    return polls.dropDuplicates(POLL_KEY)


def distinct_polls_by_flight(polls: DataFrame) -> DataFrame:
    """Distinct polls hash-partitioned by flight for per-flight ordered work.

    Polls compress to a few bytes, so tasks sized by shuffled bytes would hold millions
    of them in memory. Larger tables are therefore dealt by their number of polls.
    """
    tasks = math.ceil(polls.count() / POLLS_PER_TASK)
    if tasks <= 1:
        return distinct_polls(polls.repartition("flight_id"))
    cores = polls.sparkSession.sparkContext.defaultParallelism
    return distinct_polls(polls.repartition(max(tasks, cores), "flight_id"))


def fill_readings(polls: DataFrame) -> DataFrame:
    """Resolve planar flow from the current or legacy API and add the speed.

    A flow component missing from both APIs was a failed read and becomes
    0.0; ``speed_cms`` is the unrounded length of the flow vector.
    """
    return (polls
            .withColumn("flow_vx_cms", resolved_flow("flow_vx_cms", "flow_x_legacy_cms"))
            .withColumn("flow_vy_cms", resolved_flow("flow_vy_cms", "flow_y_legacy_cms"))
            .withColumn("speed_cms", planar_speed("flow_vx_cms", "flow_vy_cms")))


def at_rest(height: Column, speed: Column, max_height: Column | float = 5.0,
            max_speed: Column | float = 5.0) -> Column:
    """Low and still: height known and at most the limit, speed at most its limit.

    Both limits are inclusive; a NaN or missing height is never at rest.
    """
    if not isinstance(max_height, Column):
        max_height = F.lit(float(max_height))
    if not isinstance(max_speed, Column):
        max_speed = F.lit(float(max_speed))
    return F.coalesce(is_number(height) & (height <= max_height) & (speed <= max_speed),
                      F.lit(False))


def flag_at_rest(polls: DataFrame, max_height: float = 5.0, max_speed: float = 5.0) -> DataFrame:
    """Add ``at_rest`` to polls that already carry ``speed_cms``."""
    return polls.withColumn("at_rest", at_rest(F.col("height_cm"), F.col("speed_cms"),
                                               max_height, max_speed))


def with_elapsed(polls: DataFrame) -> DataFrame:
    """Add ``seq`` (0-based by ``mono_s``) and seconds since the flight's first poll."""
    return (with_key_extent(with_seq(polls), "flight_id", "mono_s")
            .withColumn("elapsed_s", F.col("mono_s") - F.col("_start"))
            .drop("_start", "_end"))


def with_seq(polls: DataFrame) -> DataFrame:
    """Add ``seq``, the 0-based position of each poll in its flight by ``mono_s``."""
    return polls.withColumn("seq", (F.row_number().over(in_order()) - 1).cast("bigint"))


def cap_duration(polls: DataFrame, run_for_s: Column | str = "run_for_s") -> DataFrame:
    """Keep polls taken strictly before the run length; no limit keeps all."""
    limit = F.col(run_for_s) if isinstance(run_for_s, str) else run_for_s
    return polls.where(limit.isNull() | (F.col("mono_s") < limit))


def cap_capture(polls: DataFrame, capture_s: Column | str = "capture_s",
                min_msgs: Column | str = "capture_min_msgs") -> DataFrame:
    """Keep polls until both the capture time and the message minimum are reached.

    Needs ``seq``. Since ``mono_s`` and ``seq`` grow together the kept polls
    are a prefix of the flight: once both limits are met nothing later is kept.
    """
    cs = F.col(capture_s) if isinstance(capture_s, str) else capture_s
    mm = F.col(min_msgs) if isinstance(min_msgs, str) else min_msgs
    return polls.where((F.col("mono_s") < cs) | (F.col("seq") < mm))


def tick_of(hz: Column | float) -> Column:
    """Sample tick of a poll at rate ``hz``: ``floor(mono_s * hz + 0.5)``."""
    rate = hz if isinstance(hz, Column) else F.lit(float(hz))
    return F.floor(F.col("mono_s") * rate + F.lit(0.5))


def downsample(polls: DataFrame, hz: Column | float = 1.0) -> DataFrame:
    """Fixed-rate sampling: at most one poll per tick of ``1/hz`` seconds.

    ``tick = floor(mono_s * hz + 0.5)``; per flight and tick the poll nearest
    ``tick / hz`` is kept, ties going to the smaller ``mono_s``. Ticks without
    a poll give no row. Adds ``tick``.
    """
    rate = hz if isinstance(hz, Column) else F.lit(float(hz))
    ticked = (polls
              .withColumn("tick", tick_of(rate))
              .withColumn("_dist", F.abs(F.col("mono_s") - F.col("tick") / rate)))
    nearest = Window.partitionBy("flight_id", "tick").orderBy("_dist", "mono_s")
    return (ticked
            .withColumn("_rank", F.row_number().over(nearest))
            .where(F.col("_rank") == 1)
            .drop("_rank", "_dist"))


def poll_gaps(polls: DataFrame, sample_rate_hz: Column | str = "sample_rate_hz",
              periods: float = 2.0) -> DataFrame:
    """Consecutive polls further apart than ``periods`` sample periods.

    One row per stall with the later poll's ``seq`` and ``gap_s``.
    """
    rate = F.col(sample_rate_hz) if isinstance(sample_rate_hz, str) else sample_rate_hz
    return (with_positions(polls.drop("seq"))
            .withColumn("gap_s", F.col("mono_s") - F.col("_prev"))
            .where(F.col("gap_s") > F.lit(periods) / rate)
            .select("flight_id", "seq", "gap_s"))


def every_nth(rows: DataFrame, n: Column | int = 1) -> DataFrame:
    """Keep rows n, 2n, 3n, ... of each flight (``seq`` is 0-based)."""
    step = n if isinstance(n, Column) else F.lit(int(n))
    return rows.where((F.col("seq") + 1) % step == 0)


def round_readings(rows: DataFrame, cols: tuple[str, ...], scale: int = 3) -> DataFrame:
    """Round ``cols`` to ``scale`` decimal places, halves away from zero."""
    return rows.withColumns({c: F.round(c, scale) for c in cols})
