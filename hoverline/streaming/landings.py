"""Landing detection on live sensor polls, one event per flight.

Polls of a flight can arrive out of order and minutes late, while the landing
rule needs them in ``mono_s`` order. Each flight's state therefore buffers
polls until the event-time watermark passes them, then scans the released
polls in order, carrying the open at-rest run across micro-batches. A flight
emits at most one landing. State lives in the query checkpoint, so a restart
resumes where the last committed batch ended.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from hoverline.operators.polls import at_rest, fill_readings
from hoverline.session import ship_package

LANDING_SCHEMA = StructType([
    StructField("flight_id", LongType()),
    StructField("landing_seq", LongType()),
    StructField("landing_s", DoubleType()),
    StructField("landed_at", TimestampType()),
])

STATE_SCHEMA = StructType([
    StructField("run_start", DoubleType()),      # mono_s opening the current at-rest run
    StructField("processed", LongType()),        # polls scanned so far (the next seq)
    StructField("last_mono", DoubleType()),      # mono_s of the last scanned poll
    StructField("last_event_ms", LongType()),    # latest event time seen
    StructField("fired", BooleanType()),
    StructField("pending_mono", ArrayType(DoubleType())),
    StructField("pending_rest", ArrayType(BooleanType())),
    StructField("pending_ms", ArrayType(LongType())),
])


def scan_runs(mono: np.ndarray, rest: np.ndarray, run_start: float | None,
              hold_ms: float) -> tuple[int | None, float | None]:
    """Scan polls in ``mono`` order; return (index of the landing or None,
    the still-open run's start or None).

    ``run_start`` is the start of a run left open by earlier polls.
    """
    n = len(mono)
    if n == 0:
        return None, run_start
    ms = np.round(mono * 1000.0)
    group = np.cumsum(~rest)
    pos = np.arange(n)
    first_pos = (pd.Series(np.where(rest, pos, n))
                 .groupby(group).transform("min").to_numpy())
    start_ms = ms[np.minimum(first_pos, n - 1)]
    is_first = rest & (pos == first_pos)
    if run_start is not None:
        carried = group == 0
        start_ms = np.where(carried, np.round(run_start * 1000.0), start_ms)
        is_first = is_first & ~carried
    fires = rest & ~is_first & (ms - start_ms >= hold_ms)
    landing = int(np.argmax(fires)) if fires.any() else None
    if rest[-1]:
        last_group = group == group[-1]
        if run_start is not None and group[-1] == 0:
            open_start = run_start
        else:
            open_start = float(mono[np.argmax(last_group & rest)])
    else:
        open_start = None
    return landing, open_start


def _detector(hold_s: float, expire_ms: int):
    hold_ms = round(hold_s * 1000.0)

    def detect(key: tuple, batches: Iterator[pd.DataFrame],
               state: GroupState) -> Iterator[pd.DataFrame]:
        flight_id = int(key[0])
        if state.exists:
            (run_start, processed, last_mono, last_event_ms, fired,
             p_mono, p_rest, p_ms) = state.get
        else:
            run_start, processed, last_mono, last_event_ms, fired = None, 0, None, None, False
            p_mono, p_rest, p_ms = [], [], []
        if state.hasTimedOut and not p_mono:
            state.remove()
            return
        frames = [b[["mono_s", "at_rest", "event_ms"]] for b in batches if len(b)]
        if p_mono:
            frames.append(pd.DataFrame({"mono_s": p_mono, "at_rest": p_rest, "event_ms": p_ms}))
        if not frames:
            frames = [pd.DataFrame({"mono_s": pd.Series(dtype=float),
                                    "at_rest": pd.Series(dtype=bool),
                                    "event_ms": pd.Series(dtype="int64")})]
        pending = (pd.concat(frames, ignore_index=True)
                   .drop_duplicates("mono_s")
                   .sort_values("mono_s", kind="stable"))
        if last_mono is not None:
            pending = pending[pending["mono_s"] > last_mono]
        if len(pending):
            newest = int(pending["event_ms"].max())
            last_event_ms = newest if last_event_ms is None else max(last_event_ms, newest)
        watermark = state.getCurrentWatermarkMs()
        ready = (np.ones(len(pending), dtype=bool) if state.hasTimedOut
                 else (pending["event_ms"] <= watermark).to_numpy())
        # Only a prefix in mono_s order can be scanned; later ready polls wait
        # for the earlier ones still buffered.
        cut = len(pending) if ready.all() else int(np.argmin(ready))
        released, kept = pending.iloc[:cut], pending.iloc[cut:]
        out = []
        if len(released) and not fired:
            mono = released["mono_s"].to_numpy(dtype=float)
            rest = released["at_rest"].to_numpy(dtype=bool)
            landing, run_start = scan_runs(mono, rest, run_start, hold_ms)
            if landing is not None:
                fired = True
                out.append(pd.DataFrame({
                    "flight_id": [flight_id],
                    "landing_seq": [processed + landing],
                    "landing_s": [mono[landing]],
                    "landed_at": [pd.Timestamp(int(released["event_ms"].iloc[landing]),
                                               unit="ms", tz="UTC")],
                }))
        if len(released):
            processed += len(released)
            last_mono = float(released["mono_s"].iloc[-1])
        state.update((run_start, processed, last_mono, last_event_ms, fired,
                      kept["mono_s"].tolist(), kept["at_rest"].tolist(),
                      kept["event_ms"].astype("int64").tolist()))
        if len(kept):
            timeout = int(kept["event_ms"].max()) + 1
        else:
            timeout = (last_event_ms or 0) + expire_ms
        state.setTimeoutTimestamp(max(timeout, watermark + 1))
        yield from out

    return detect


def landing_stream(polls: DataFrame, max_height: float = 5.0, max_speed: float = 5.0,
                   hold_s: float = 3.0, lateness: str = "5 minutes",
                   expire_after_s: int = 3600) -> DataFrame:
    """One landing event per flight from a stream of sensor polls.

    ``lateness`` bounds how late a poll may arrive and still be placed in its
    flight's order; a flight's state is dropped ``expire_after_s`` seconds of
    event time after its last poll.
    """
    ship_package(polls.sparkSession)
    filled = fill_readings(polls)
    rows = (filled
            .withColumn("at_rest", at_rest(F.col("height_cm"), F.col("speed_cms"),
                                           max_height, max_speed))
            .withColumn("event_ms", (F.unix_micros("polled_at") / 1000).cast("long"))
            .withWatermark("polled_at", lateness)
            .select("flight_id", "polled_at", "mono_s", "at_rest", "event_ms"))
    return rows.groupBy("flight_id").applyInPandasWithState(
        _detector(hold_s, expire_after_s * 1000), LANDING_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.EventTimeTimeout)
