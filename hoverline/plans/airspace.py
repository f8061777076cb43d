"""How many drones are in the air at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoverline.functions import utc_date
from hoverline.operators.imputation import reported_state
from hoverline.operators.ordered import in_order, upto
from hoverline.operators.polls import distinct_polls_by_flight
from hoverline.plans.fleet import _DISTINCT, AIRBORNE_STATES
from hoverline.session import materialize, use_utc
from hoverline.sources.tables import load


def airborne_spans(polls: DataFrame) -> DataFrame:
    """``drone_id``, ``up_at`` and ``down_at`` of every flight that was in the air.

    A flight is up from its first airborne poll to its last. A poll without a state
    keeps the last one reported.
    """
    state = F.last(reported_state(F.col("state")), ignorenulls=True).over(upto(in_order()))
    polls = distinct_polls_by_flight(polls.select("flight_id", "drone_id", "mono_s", "polled_at", "state"))
    return (polls.withColumn("_state", state).where(F.col("_state").isin(*AIRBORNE_STATES))
            .groupBy("flight_id")
            .agg(F.min_by("drone_id", "mono_s").alias("drone_id"), F.min_by("polled_at", "mono_s").alias("up_at"),
                 F.max_by("polled_at", "mono_s").alias("down_at"))
            .where("down_at > up_at").drop("flight_id"))


def drones_in_air(spans: DataFrame) -> DataFrame:
    """``changed_at``, ``drones_in_air`` from then on, and the ``day_peak`` of its UTC day.

    Overlapping spans of one drone count once. Take-offs and landings add up per
    instant. The running sum is taken within each hour and starts from the total of
    all hours before, so only a row per hour is ordered in one task.
    """
    by_start = Window.partitionBy("drone_id").orderBy("up_at", "down_at")
    before = F.max("down_at").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(before.isNull() | (F.col("up_at") > before), 1).otherwise(0)
    stays = (spans.withColumn("_apart", apart)
             .withColumn("_stay", F.sum("_apart").over(upto(by_start)))
             .groupBy("drone_id", "_stay").agg(F.min("up_at").alias("up_at"), F.max("down_at").alias("down_at")))
    steps = stays.select(F.explode(F.array(
        F.struct(F.col("up_at").alias("changed_at"), F.lit(1).alias("step")),
        F.struct(F.col("down_at").alias("changed_at"), F.lit(-1).alias("step")))).alias("_one")).select("_one.*")
    changes = materialize(
        steps.groupBy("changed_at").agg(F.sum("step").alias("step")).where("step <> 0")
        .withColumn("hour", F.floor(F.unix_micros("changed_at") / 3_600_000_000)), "air-changes")
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = changes.groupBy("hour").agg(F.sum("step").alias("total")) \
        .select("hour", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("held"))
    now = F.col("held") + F.sum("step").over(upto(Window.partitionBy("hour").orderBy("changed_at")))
    day = utc_date("changed_at")
    # What was in the air until a change belongs to the day as well, unless it is the day's first instant.
    until = F.when(F.unix_micros("changed_at") % 86_400_000_000 != 0, F.col("drones_in_air") - F.col("step"))
    counted = changes.join(hours, "hour").withColumn("drones_in_air", now).withColumn("day", day)
    peaks = counted.groupBy("day").agg(F.max(F.greatest("drones_in_air", until)).alias("day_peak"))
    return counted.join(peaks, "day").select("changed_at", "drones_in_air", "day_peak")


def concurrent_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of drones in the air at every change, with the peak of each day."""
    return drones_in_air(airborne_spans(load(use_utc(spark), data_dir, "sensor_polls")))


CONCURRENT_FLIGHTS_SQL = f"""WITH {_DISTINCT},
s AS (SELECT flight_id, drone_id, mono_s, polled_at,
        last_value(CASE WHEN state NOT IN ('', '0') THEN state END IGNORE NULLS) OVER (
          PARTITION BY flight_id ORDER BY mono_s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st FROM p),
f AS (SELECT any_value(drone_id) AS drone_id, arg_min(polled_at, mono_s) AS up, arg_max(polled_at, mono_s) AS down
      FROM s WHERE st IN ('ModeFlight.TakeOff', 'ModeFlight.Flight', 'ModeFlight.Landing') GROUP BY flight_id),
g AS (SELECT * FROM f WHERE down > up),
t AS (SELECT DISTINCT unnest([up, down, date_trunc('day', up), date_trunc('day', down)]) AS instant FROM g),
n AS (SELECT instant, count(DISTINCT drone_id) AS n FROM t LEFT JOIN g ON up <= instant AND instant < down
      GROUP BY instant),
c AS (SELECT instant, n, coalesce(lag(n) OVER (ORDER BY instant), 0) AS before,
        max(n) OVER (PARTITION BY date_trunc('day', instant)) AS peak FROM n)
SELECT instant AS changed_at, n AS drones_in_air, peak AS day_peak FROM c WHERE n <> before"""
