"""Outliers, battery change points and outlines of the stored flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoverline.operators import shapes
from hoverline.plans.fleet import _DISTINCT, _VALID_H
from hoverline.session import use_utc
from hoverline.sources.tables import load


def height_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heights that stand out from their neighbours although they are no error codes."""
    return shapes.height_outliers(load(use_utc(spark), data_dir, "sensor_polls"))


HEIGHT_OUTLIERS_SQL = f"""WITH {_DISTINCT},
n AS (SELECT flight_id, mono_s, height_cm, list(height_cm) OVER (PARTITION BY flight_id ORDER BY mono_s
        ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS near FROM p WHERE {_VALID_H}),
m AS (SELECT *, list_aggregate(near, 'median') AS median_cm FROM n),
d AS (SELECT *, (SELECT median(abs(h - median_cm)) FROM unnest(near) AS u(h)) AS deviation_cm FROM m)
SELECT flight_id, mono_s, height_cm, median_cm, deviation_cm FROM d
WHERE abs(height_cm - median_cm) > 3 * 1.4826 * deviation_cm"""


def battery_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each flight's battery began to drain faster or slower, or jumped."""
    return shapes.battery_change_points(load(use_utc(spark), data_dir, "sensor_polls"))


def flight_track_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The few positions that keep the shape of each flight's path."""
    return shapes.flight_track_outline(load(use_utc(spark), data_dir, "sensor_polls"))
