"""A live status table of the fleet, kept up to date from the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hoverline.functions import is_number
from hoverline.operators.messages import decode_messages
from hoverline.streaming.sources import DRAIN_TRIGGER

READINGS = ("height", "pitch", "roll", "yaw", "battery")


def latest_readings(records: DataFrame, drones: DataFrame) -> DataFrame:
    """Per registered serial: ``last_seen`` and the latest number of every reading.

    Readings are judged one by one, so they may stem from different messages. The
    latest has the largest timestamp, then append time, partition and offset: a
    message that arrives late never replaces a newer value.
    """
    appended = F.col("timestamp").alias("_appended")
    heard = (decode_messages(records, keep=(appended,))
             .where(~F.isnan("timestamp"))
             .join(drones.select("serial"), "serial", "left_semi"))
    order = F.struct("timestamp", "_appended", "partition", "offset")
    return heard.groupBy("serial").agg(
        F.max("timestamp").alias("last_seen"),
        *[F.max_by(c, F.when(is_number(c), order)).alias(c) for c in READINGS])


def start_fleet_status(records: DataFrame, drones: DataFrame, path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep one row per registered drone in the Parquet table at ``path``.

    Spark's state holds one row per drone heard from and is part of the checkpoint.
    Every batch writes the whole table from it, so a batch repeated after a failure
    gives the same table. Drones never heard from have nulls.
    """
    def store(latest: DataFrame, batch: int) -> None:
        (drones.select("drone_id", "serial").join(latest, "serial", "left")
         .select("drone_id", "serial", "last_seen", *READINGS)
         .write.mode("overwrite").parquet(path))

    return (latest_readings(records, drones).writeStream
            .outputMode("complete")
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DRAIN_TRIGGER))
            .foreachBatch(store)
            .start())
