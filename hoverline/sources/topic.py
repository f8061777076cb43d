"""Telemetry topics: bounded and streaming reads, and publishing messages.

Kafka is the production transport. Reads and writes go through Spark's Kafka
source and sink (the ``spark-sql-kafka`` package must be on the classpath).
A Parquet table with the same record layout (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``) stands in for a
topic wherever a broker is not available, and the decoders accept either.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hoverline.operators.messages import message_payload


def read_topic(spark: SparkSession, servers: str, topic: str,
               starting: str = "earliest", ending: str = "latest") -> DataFrame:
    """Bounded read of a whole Kafka topic, from ``starting`` to ``ending`` offsets."""
    return (spark.read.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting)
            .option("endingOffsets", ending)
            .load())


def read_topic_stream(spark: SparkSession, servers: str, topic: str,
                      starting: str = "earliest", max_offsets: int | None = None) -> DataFrame:
    """Continuous read of a Kafka topic; offsets are tracked by the query checkpoint."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting))
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets))
    return reader.load()


def encode_records(messages: DataFrame, key: str | Column | None = None) -> DataFrame:
    """Topic records ``(key, value)``: the key as UTF-8 bytes, the JSON payload."""
    if key is None:
        key_col = F.lit(None).cast("binary")
    else:
        key_col = (F.col(key) if isinstance(key, str) else key).cast("binary")
    return messages.select(key_col.alias("key"), message_payload(messages).alias("value"))


def kafka_sink(servers: str, topic: str) -> Callable[[DataFrame], None]:
    """A sink appending records to a Kafka topic."""
    def write(records: DataFrame) -> None:
        (records.write.format("kafka")
         .option("kafka.bootstrap.servers", servers)
         .option("topic", topic)
         .save())
    return write


def table_sink(path: str, topic: str) -> Callable[[DataFrame], None]:
    """A sink appending records to a Parquet table laid out like a topic.

    Every write opens new partitions after the existing ones, one per task, with
    offsets from 0 in the order of the records.
    """
    def write(records: DataFrame) -> None:
        try:
            last = records.sparkSession.read.parquet(path).agg(F.max("partition")).first()[0]
        except AnalysisException:  # the table does not exist yet
            last = None
        (records
         .withColumn("topic", F.lit(topic))
         .withColumn("partition", F.spark_partition_id() + F.lit(0 if last is None else last + 1))
         .withColumn("offset", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
         .withColumn("timestamp", F.current_timestamp())
         .write.mode("append").parquet(path))
    return write


def publish(records: DataFrame, sink: Callable[[DataFrame], None]) -> int:
    """Append ``records`` through ``sink``; returns how many were sent.

    The count is observed while the records are written, so the input is read
    once. Empty input sends nothing and does not touch the sink.
    """
    if records.isEmpty():
        return 0
    sent = Observation("published")
    sink(records.observe(sent, F.count(F.lit(1)).alias("messages")))
    return int(sent.get["messages"])
