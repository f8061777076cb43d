"""Recover sessions from an unkeyed time series by splitting at long gaps.

A session starts at a key's first message and at every message more than
``gap_s`` after the previous one. One drone key can hold a large share of all
messages, so the messages are never ordered per key in one task. Instead:

1. each key's timeline is cut into fixed chunks of ``chunk_s`` seconds and
   sessions are found inside every (key, chunk) with an ordered window;
2. those local sessions (one row each, far fewer than messages) are stitched
   per key: a local session continues the previous one when it starts at
   most ``gap_s`` after the previous one ends, which can only happen across a
   chunk boundary.

Both steps are exact; the chunk size only trades task size for row count in
step 2. ``chunk_s`` must exceed ``gap_s``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def split_sessions(events: DataFrame, key: str, time_s: str, gap_s: float = 30.0,
                   chunk_s: float = 3600.0, distinct_by: tuple[str, ...] = ()) -> DataFrame:
    """Sessions per ``key``: ``session_start``, ``session_end`` and ``messages``.

    ``time_s`` is a numeric time in seconds; rows where it is null or NaN are
    ignored. Rows equal in ``distinct_by`` count once; such rows must share
    their time (as copies of one record do), so they meet in the same chunk
    and are removed there without a shuffle of their own.
    """
    if chunk_s <= gap_s:
        raise ValueError("chunk_s must be larger than gap_s")
    t = F.col(time_s)
    timed = (events
             .where(t.isNotNull() & ~F.isnan(t))
             .select(F.col(key).alias("_key"), t.alias("_t"), *distinct_by)
             .withColumn("_chunk", F.floor(F.col("_t") / F.lit(chunk_s)))
             .repartition("_key", "_chunk"))
    if distinct_by:
        timed = timed.dropDuplicates(["_key", "_chunk", *distinct_by])
    in_chunk = Window.partitionBy("_key", "_chunk").orderBy("_t")
    prev = F.lag("_t").over(in_chunk)
    starts = F.when(prev.isNull() | (F.col("_t") - prev > F.lit(gap_s)), 1).otherwise(0)
    local = (timed
             .withColumn("_starts", starts)
             .withColumn("_local", F.sum("_starts").over(
                 in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .groupBy("_key", "_chunk", "_local")
             .agg(F.min("_t").alias("_start"), F.max("_t").alias("_end"),
                  F.count(F.lit(1)).alias("_n")))
    per_key = Window.partitionBy("_key").orderBy("_start", "_chunk")
    prev_end = F.lag("_end").over(per_key)
    opens = F.when(prev_end.isNull() | (F.col("_start") - prev_end > F.lit(gap_s)), 1) \
        .otherwise(0)
    stitched = (local
                .withColumn("_opens", opens)
                .withColumn("_session", F.sum("_opens").over(
                    per_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return (stitched
            .groupBy("_key", "_session")
            .agg(F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
                 F.sum("_n").cast("bigint").alias("messages"))
            .select(F.col("_key").alias(key), "session_start", "session_end", "messages"))
