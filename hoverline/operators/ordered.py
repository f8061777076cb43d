"""Ordered scans over the polls of each flight.

A flight ends with its battery, so one task can always order one flight: rows
are hash-partitioned by flight once and every rule is a window that reuses that
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_order(key: str = "flight_id", order: str = "mono_s") -> Window:
    """Order of rows within their key."""
    return Window.partitionBy(key).orderBy(order)


def upto(window: Window) -> Window:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_positions(df: DataFrame, key: str = "flight_id", order: str = "mono_s") -> DataFrame:
    """Add ``seq`` (0-based) and ``_prev`` (previous ``order`` value of the key)."""
    w = in_order(key, order)
    return (df
            .withColumn("seq", (F.row_number().over(w) - 1).cast("bigint"))
            .withColumn("_prev", F.lag(order).over(w)))


def with_key_extent(df: DataFrame, key: str, order: str) -> DataFrame:
    """Add ``_start`` and ``_end``: smallest and largest ``order`` of the key."""
    whole = Window.partitionBy(key)
    return (df.withColumn("_start", F.min(order).over(whole))
            .withColumn("_end", F.max(order).over(whole)))


def with_neighbour_values(df: DataFrame, value: str, key: str = "flight_id",
                          order: str = "mono_s") -> DataFrame:
    """Add ``_before`` and ``_after``: the nearest non-null ``value`` strictly
    before and after each row of its key."""
    w = in_order(key, order)
    before = F.last(value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first(value, ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing))
    return df.withColumn("_before", before).withColumn("_after", after)
