"""Battery levels a minute ahead, so that a drone can be called down in time.

Reported levels are whole percents that jitter by one or two, so the last one alone says
little. A linear model, learned from earlier flights, forecasts the change from how far
the last level lies from the means of recent and of all levels of its flight.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoverline.functions import is_number
from hoverline.operators.ordered import in_order, upto
from hoverline.operators.polls import distinct_polls_by_flight
from hoverline.session import materialize, temporary_dir, use_utc
from hoverline.sources.tables import load

AHEAD_S = 60.0
#: Levels in the mean of recent ones.
RECENT = 20
FEATURES = ["recent_gap", "flight_gap", "minutes"]
#: Flights that started before this instant teach the model.
LEARN_UNTIL = "2026-09-01 00:00:00+00:00"


def battery_features(polls: DataFrame) -> DataFrame:
    """Each distinct poll with a battery level, and what its flight told up to then.

    ``recent_gap`` and ``flight_gap`` are the means of the last levels and of all levels
    so far, less the current one; ``minutes`` is the time since the middle of these
    polls. Later polls of the flight never change them.
    """
    levels = distinct_polls_by_flight(polls.select("flight_id", "mono_s", "battery_percent")) \
        .where(is_number("battery_percent"))
    so_far = upto(in_order())
    level = F.col("battery_percent")
    return levels.withColumns({
        "recent_gap": F.avg(level).over(in_order().rowsBetween(-RECENT, 0)) - level,
        "flight_gap": F.avg(level).over(so_far) - level,
        "minutes": (F.col("mono_s") - F.avg("mono_s").over(so_far)) / 60})


def with_later_level(levels: DataFrame, ahead_s: float = AHEAD_S) -> DataFrame:
    """Add ``actual``, the level of the flight's first poll at least ``ahead_s`` later, or null.

    Times count in whole microseconds. Every poll also asks from ``ahead_s`` later on; going
    back in time, a question's answer is the last level met.
    """
    micros = F.round(F.col("mono_s") * 1e6).cast("bigint")
    told = levels.withColumns({"_at": micros, "_asks": F.lit(False)})
    asked = levels.withColumns({"_at": micros + round(ahead_s * 1e6), "_asks": F.lit(True)})
    backwards = Window.partitionBy("flight_id").orderBy(F.desc("_at"), "_asks", F.desc("mono_s"))
    later = F.last(F.when(~F.col("_asks"), F.col("battery_percent")), ignorenulls=True).over(upto(backwards))
    return told.unionByName(asked).withColumn("actual", later).where("_asks").drop("_at", "_asks")


def learn_drain(levels: DataFrame) -> LinearRegressionModel | None:
    """The model of the change in level from polls with features and ``actual``.

    Infinite levels teach nothing. Without any poll to learn from there is no model.
    """
    change = F.col("actual") - F.col("battery_percent")
    known = levels.withColumn("change", change).where(
        " AND ".join(f"abs({c}) < double('infinity')" for c in ("change", *FEATURES)))
    if known.isEmpty():
        return None
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)
    return LinearRegression(labelCol="change", solver="normal", regParam=1e-6).fit(rows)


def forecast_levels(levels: DataFrame, model: LinearRegressionModel | None) -> DataFrame:
    """Add ``forecast``, a level from 0 to 100; without a model, or next to infinite levels, no change."""
    level = F.col("battery_percent")
    change = F.lit(0.0)
    if model is not None:
        change = sum((F.col(c) * float(k) for c, k in zip(FEATURES, model.coefficients, strict=True)),
                     F.lit(float(model.intercept)))
    return levels.withColumn("forecast", F.greatest(F.lit(0.0), F.least(F.lit(100.0), F.nanvl(level + change, level))))


def battery_forecast_job(polls: DataFrame, runs: DataFrame, folder: str, learn_until: str = LEARN_UNTIL) -> DataFrame:
    """Learn from flights before an instant, store the model in a new folder and forecast the others.

    Returns the forecasts of polls whose later level is known, beside that level. Load
    the model with ``LinearRegressionModel.load`` to forecast the polls of a live flight.
    """
    earlier = runs.select("flight_id", (F.col("started_at") < F.lit(learn_until).cast("timestamp")).alias("_earlier"))
    levels = materialize(with_later_level(battery_features(polls)).where(F.col("actual").isNotNull())
                         .join(earlier, "flight_id"), "battery-levels")
    model = learn_drain(levels.where("_earlier"))
    if model is not None:
        model.save(folder)
    return forecast_levels(levels.where("NOT _earlier"), model).select(
        "flight_id", "mono_s", "battery_percent", "actual", "forecast")


def battery_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts for every flight since September 2026, learned from those before."""
    use_utc(spark)
    folder = f"{temporary_dir(spark, 'battery-model')}/model"
    return battery_forecast_job(load(spark, data_dir, "sensor_polls"), load(spark, data_dir, "flight_runs"), folder)
