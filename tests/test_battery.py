"""Battery forecasts: later levels against a plain search, accuracy, and no look ahead."""

import math

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from hoverline.operators import polls as poll_operators
from hoverline.plans import battery
from hoverline.session import use_utc


def _tables(spark, folder):
    use_utc(spark)
    return (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("sensor_polls", "flight_runs"))


def test_forecasts_of_the_stored_flights(spark, sf_medium, scratch):
    polls, runs = _tables(spark, sf_medium)
    rows = battery.battery_forecast_job(polls, runs, f"{scratch}/model").collect()
    later = {r.flight_id for r in runs.where("started_at >= '2026-09-01'").collect()}
    flights = {}
    for flight, at, level in polls.select("flight_id", "mono_s", "battery_percent").distinct().collect():
        if flight in later and level is not None and not math.isnan(level):
            flights.setdefault(flight, []).append((round(at * 1e6), at, level))
    want = {}
    for flight, levels in flights.items():
        for micros, at, level in levels:
            after = [other for other in levels if other[0] >= micros + 60_000_000]
            if after:
                want[flight, at] = (level, min(after)[2])
    assert want and len(rows) == len(want)
    assert {(r.flight_id, r.mono_s): (r.battery_percent, r.actual) for r in rows} == want
    assert all(0 <= r.forecast <= 100 for r in rows)
    error = sum(abs(r.forecast - r.actual) for r in rows)
    assert error < 0.25 * sum(abs(r.battery_percent - r.actual) for r in rows)

    # The stored model gives the same forecasts, and later polls of a flight never alter them.
    model = LinearRegressionModel.load(f"{scratch}/model")
    altered = polls.withColumn("battery_percent", F.when(F.col("mono_s") > 100, 7.0).otherwise(F.col("battery_percent")))
    again = {(r.flight_id, r.mono_s): r.forecast
             for r in battery.forecast_levels(battery.battery_features(altered), model).collect()}
    early = [r for r in rows if r.mono_s <= 100]
    assert early and all(math.isclose(again[r.flight_id, r.mono_s], r.forecast, rel_tol=1e-12) for r in early)


def test_first_level_a_minute_later(spark):
    """Made-up levels: exactly a minute counts, a gap is bridged, the last minute has none."""
    polls = spark.createDataFrame(
        [(1, 0.0, 90.0), (1, 0.1, 89.0), (1, 60.0, 80.0), (1, 300.0, 50.0), (2, 60.0, 10.0)],
        "flight_id bigint, mono_s double, battery_percent double")
    rows = battery.with_later_level(polls).orderBy("flight_id", "mono_s").collect()
    assert [r.actual for r in rows] == [80.0, 50.0, 50.0, None, None]


def test_nothing_to_learn_from(spark, sf_small, scratch):
    polls, runs = _tables(spark, sf_small)
    rows = battery.battery_forecast_job(polls, runs, f"{scratch}/model", "1990-01-01 00:00:00+00:00").collect()
    assert rows and all(r.forecast == r.battery_percent for r in rows)
    assert battery.battery_forecast_job(polls.where("false"), runs, f"{scratch}/empty").count() == 0


def test_tasks_grow_in_number_with_the_polls(spark, monkeypatch):
    """Made-up flights of 10 polls: no task orders many more polls than it should."""
    monkeypatch.setattr(poll_operators, "POLLS_PER_TASK", 500)
    polls = spark.range(20_000).select(
        F.floor(F.col("id") / 10).alias("flight_id"), (F.col("id") % 10).cast("double").alias("mono_s"),
        F.lit(50.0).alias("battery_percent"))
    levels = battery.with_later_level(battery.battery_features(polls), 2.0)
    tasks = levels.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(t["count"] for t in tasks) == 20_000 and max(t["count"] for t in tasks) < 1_500
