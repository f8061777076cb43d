"""Load the fleet's stored tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("drones", "flight_runs", "sensor_polls", "log_files",
          "telemetry_messages", "replay_rows")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table; its schema comes from the Parquet footer."""
    return spark.read.parquet(table_path(data_dir, name))
