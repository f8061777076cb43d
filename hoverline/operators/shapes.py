"""The shape of a flight's readings: outliers, stretches of steady drain, outline of the path.

A flight ends with its battery, so one task can hold one flight. Outliers are window
expressions. The other two choose each point by the ones chosen before, so they run
per flight in numpy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoverline.functions import is_number, valid_height
from hoverline.operators.ordered import in_order
from hoverline.operators.polls import distinct_polls_by_flight
from hoverline.session import ship_package

#: Turns a median absolute deviation into the standard deviation of normal readings.
NORMAL = 1.4826
#: Two divisions cost the same when they differ by less than this.
EQUAL = 1e-7


def median(values) -> F.Column:
    """Median of a sorted array: the mean of the middle two when their number is even."""
    size = F.size(values)
    return (F.get(values, F.floor((size - 1) / 2).cast("int")) + F.get(values, F.floor(size / 2).cast("int"))) / 2


def height_outliers(polls: DataFrame, around: int = 5, limit: float = 3.0) -> DataFrame:
    """Valid heights that stand out from the ``around`` valid ones before and after them.

    A height is an outlier when it lies further from its neighbourhood's median than
    ``limit`` standard deviations, estimated from the median absolute deviation.
    """
    valid = distinct_polls_by_flight(
        polls.where(valid_height("height_cm")).select("flight_id", "mono_s", "height_cm"))
    near = F.collect_list("height_cm").over(in_order().rowsBetween(-around, around))
    # Each array is made once: an explode keeps the next step from repeating it.
    placed = valid.withColumn("_near", near).withColumn("median_cm", F.explode(F.array(median(F.sort_array("_near")))))
    off = F.sort_array(F.transform("_near", lambda h: F.abs(h - F.col("median_cm"))))
    return (placed.withColumn("deviation_cm", F.explode(F.array(median(off))))
            .where(F.abs(F.col("height_cm") - F.col("median_cm")) > limit * NORMAL * F.col("deviation_cm"))
            .select("flight_id", "mono_s", "height_cm", "median_cm", "deviation_cm"))


class Lines:
    """Squared error of the least-squares line through any stretch of readings."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        x, y = x - x.mean(), y - y.mean()
        self.sums = np.vstack([np.zeros(5), np.cumsum(np.c_[x, y, x * x, x * y, y * y], axis=0)])

    def fit(self, start, end) -> tuple[np.ndarray, np.ndarray]:
        """Error and slope for readings ``start`` to ``end`` (exclusive)."""
        n = end - start
        x, y, xx, xy, yy = (self.sums[end] - self.sums[start]).T
        xx, xy, yy = xx - x * x / n, xy - x * y / n, yy - y * y / n
        slope = np.where(xx > 0, xy / np.where(xx > 0, xx, 1), 0.0)
        return np.maximum(yy - slope * xy, 0.0), slope


def steady_stretches(x: np.ndarray, y: np.ndarray, shortest: int = 10, penalty: float = 5.0) -> list[int]:
    """Where the stretches of the cheapest division start, the end of the readings last.

    The cheapest division up to each reading is built from the earlier ones. A start
    that is dearer than the best division up to some reading can never win again once
    a stretch fits behind that reading, so few starts remain to be tried.
    """
    n, lines = len(x), Lines(x, y)
    if n < 2 * shortest:
        return [0, n]
    cost, starts = np.full(n + 1, np.inf), [()] * (n + 1)
    cost[0] = 0.0
    open_, until = np.array([0]), np.array([n + 1])
    for end in range(shortest, n + 1):
        open_, until = open_[until > end], until[until > end]
        fit = lines.fit(open_, end)[0]
        total = cost[open_] + fit + penalty
        cost[end] = total.min()
        best = open_[total <= cost[end] + EQUAL]
        paths = [(*starts[s], int(s)) for s in best]
        starts[end] = min(paths, key=lambda path: (len(path), path))
        beaten = cost[open_] + fit > cost[end] + EQUAL
        until = np.where(beaten, np.minimum(until, end + shortest), until)
        # A stretch that starts here can end from ``end + shortest`` on.
        new = end - shortest + 1
        if new >= shortest:
            open_, until = np.append(open_, new), np.append(until, n + 1)
    return [*starts[n], n]


def battery_change_points(polls: DataFrame, shortest: int = 10, penalty: float = 5.0) -> DataFrame:
    """Each flight's battery readings divided into stretches of steady drain.

    Of all divisions into stretches of at least ``shortest`` readings the one with the
    least squared error around its lines, plus ``penalty`` per stretch, is returned.
    """
    ship_package(polls.sparkSession)

    def divide(flight: pd.DataFrame) -> pd.DataFrame:
        flight = flight.sort_values("mono_s")
        x, y = flight["mono_s"].to_numpy(), flight["battery_percent"].to_numpy()
        cuts = np.array(steady_stretches(x, y, shortest, penalty))
        starts, ends = cuts[:-1], cuts[1:]
        slope = Lines(x, y).fit(starts, ends)[1]
        drain = np.round(-60 * slope, 6) + 0.0
        return pd.DataFrame({
            "flight_id": flight["flight_id"].iloc[0], "segment": np.arange(len(starts)), "start_s": x[starts],
            "end_s": x[ends - 1], "readings": ends - starts,
            "drain_per_min": [None if n == 1 else d for n, d in zip(ends - starts, drain, strict=True)]})

    read = polls.where(is_number("battery_percent")).select("flight_id", "mono_s", "battery_percent")
    return distinct_polls_by_flight(read).groupBy("flight_id").applyInPandas(
        divide, "flight_id bigint, segment bigint, start_s double, end_s double, readings bigint, drain_per_min double")


def distances(points: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Shortest distance of each point to the straight segment between two positions."""
    along = end - start
    length = along @ along
    share = np.clip((points - start) @ along / length, 0, 1) if length else np.zeros(len(points))
    return np.sqrt(((points - start - share[:, None] * along) ** 2).sum(axis=1))


def outline(points: np.ndarray, tolerance: float) -> np.ndarray:
    """Places of the points that keep a path's shape.

    Between two kept points the furthest one is kept when it lies beyond the
    tolerance, and both parts are treated alike.
    """
    kept = np.zeros(len(points), bool)
    kept[[0, -1]] = True
    parts = [(0, len(points) - 1)]
    while parts:
        first, last = parts.pop()
        if last - first < 2:
            continue
        off = distances(points[first + 1:last], points[first], points[last])
        furthest = int(off.argmax())
        if off[furthest] > tolerance:
            middle = first + 1 + furthest
            kept[middle] = True
            parts += [(first, middle), (middle, last)]
    return np.flatnonzero(kept)


def flight_track_outline(polls: DataFrame, tolerance: float = 50.0) -> DataFrame:
    """Each flight's path reduced to few positions; no dropped one lies further off than ``tolerance``."""
    ship_package(polls.sparkSession)
    axes = ["rel_x", "rel_y", "rel_z"]

    def reduce_path(flight: pd.DataFrame) -> pd.DataFrame:
        flight = flight.sort_values("mono_s")
        kept = flight.iloc[outline(flight[axes].to_numpy(), tolerance)]
        return kept.assign(seq=np.arange(len(kept)))[["flight_id", "seq", "mono_s", *axes]]

    known = polls.where(is_number("rel_x") & is_number("rel_y") & is_number("rel_z")).select("flight_id", "mono_s", *axes)
    return distinct_polls_by_flight(known).groupBy("flight_id").applyInPandas(
        reduce_path, "flight_id bigint, seq bigint, mono_s double, rel_x double, rel_y double, rel_z double")
