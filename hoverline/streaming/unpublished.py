"""Sensor polls that no topic message covers, found while both still arrive.

Polls and messages are gathered as streams, by drone and moment. A message covers a poll
of its drone within a second, if it reached the topic in time. A moment is kept until the
watermark of both streams has passed it; then its polls that nothing covered are reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hoverline.plans.tracing import SECOND
from hoverline.streaming.jobs import _start

#: A poll counts as sent when a message reached the topic this soon after it.
IN_TIME = "10 minutes"
#: Seconds of one drone that are kept together, in one row of state.
MOMENT_S = 10


def _moment(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / (MOMENT_S * SECOND))


def unpublished_polls(polls: DataFrame, messages: DataFrame, lateness: str = "1 hour",
                      in_time: str = IN_TIME) -> DataFrame:
    """Polls without a message: ``flight_id``, ``mono_s``, ``drone_id``, ``polled_at``.

    ``polls`` and ``messages`` are streams; messages have ``drone_id``, ``sent_at`` and
    ``arrived_at``. Rows may arrive in any order, up to ``lateness`` behind the newest
    time of their stream; it must exceed ``in_time``. Repeated polls count once.

    A poll is filed a second late, at ``at``. The messages that can cover it were then sent
    up to two seconds before, so a message also goes to the moment two seconds after it,
    never to one that may have closed.
    """
    taken = polls.select(
        "drone_id", (F.col("polled_at") + F.expr("INTERVAL 1 SECOND")).alias("at"),
        F.struct("flight_id", "mono_s", "polled_at").alias("poll")).withWatermark("at", lateness)
    sent_at, last = F.col("sent_at"), F.col("sent_at") + F.expr("INTERVAL 2 SECONDS")
    sent = (messages.where(F.col("drone_id").isNotNull()).withWatermark("sent_at", lateness)
            .select("drone_id", F.struct("sent_at", "arrived_at").alias("message"),
                    F.explode(F.when(_moment(sent_at) == _moment(last), F.array(sent_at))
                              .otherwise(F.array(sent_at, last))).alias("at")))
    moments = (taken.unionByName(sent, allowMissingColumns=True)
               .groupBy("drone_id", F.window("at", f"{MOMENT_S} seconds"))
               .agg(F.collect_set("poll").alias("polls"), F.collect_set("message").alias("messages")))
    covered = F.expr(f"""exists(messages, m -> m.sent_at >= poll.polled_at - INTERVAL 1 SECOND
        AND m.sent_at <= poll.polled_at + INTERVAL 1 SECOND AND m.arrived_at <= poll.polled_at + INTERVAL {in_time})""")
    return (moments.select("drone_id", "messages", F.explode("polls").alias("poll")).where(~covered)
            .select("poll.flight_id", "poll.mono_s", "drone_id", "poll.polled_at"))


def start_unpublished_polls(polls: DataFrame, messages: DataFrame, path: str, checkpoint: str,
                            lateness: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Append each uncovered poll to the Parquet table at ``path`` once, across restarts."""
    return _start(unpublished_polls(polls, messages, lateness), path, checkpoint, trigger)
