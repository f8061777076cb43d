"""Archived logs against a plain-Python comparison of the same tables."""

import csv
import math
from collections import defaultdict
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from hoverline.plans.archive import flight_log_consistency


def millis(x):
    return Decimal(str(x)).quantize(Decimal("0.001"), ROUND_HALF_UP)


def number(x):
    try:
        x = float(x)
    except (TypeError, ValueError):
        return None
    return None if math.isnan(x) else x


@pytest.mark.parametrize("scale", ["small", "medium"])
def test_equals_plain_comparison(spark, sf_small, sf_medium, scale):
    data = sf_small if scale == "small" else sf_medium
    read = lambda sql: duckdb.sql(sql.replace("{}", data)).fetchall()
    polls, logs = defaultdict(dict), defaultdict(list)
    for flight, mono, at, height in read(
            "select flight_id, mono_s, epoch_us(polled_at), height_cm from '{}/sensor_polls.parquet'"):
        polls[flight][mono] = (at // 1_000_000, number(height))
    flights = {f for f, in read("select flight_id from '{}/flight_runs.parquet' where upload_prefix is not null")}
    for flight, content in read("select flight_id, content from '{}/archived_logs.parquet'"):
        flights.add(flight)
        lines = [x.removesuffix("\r") for x in content.decode().removeprefix("\ufeff").split("\n")]
        if lines[0].startswith("ts_iso,"):
            cells = list(csv.reader(x for x in lines if x))
            logs[flight] += [dict(zip(cells[0], c, strict=True)) for c in cells[1:] if len(c) == len(cells[0])]
    want = {}
    for flight in flights:
        own = defaultdict(list)
        for mono, (_, height) in polls[flight].items():
            own[millis(mono)].append(height)
        times, lost, wrong = [], 0, 0
        for row in logs[flight]:
            try:
                times.append(int(datetime.fromisoformat(row["ts_iso"]).timestamp()))
            except ValueError:
                pass
            found = own.get(millis(row["elapsed_s"]), []) if row["elapsed_s"] else []
            lost += not found
            wrong += sum(number(row["height_cm"]) != h for h in found)
        seen = [at for at, _ in polls[flight].values()]
        ends = [min(times, default=None), max(times, default=None), min(seen, default=None), max(seen, default=None)]
        want[flight] = (len(logs[flight]), len(seen), *ends, lost, wrong,
                        len(logs[flight]) == len(seen) and ends[:2] == ends[2:] and not lost and not wrong)
    seconds = lambda t: None if t is None else int(t.replace(tzinfo=timezone.utc).timestamp())
    got = {r.flight_id: (r.log_rows, r.polls, *map(seconds, r[3:7]), *r[7:])
           for r in flight_log_consistency(spark, data).collect()}
    assert got == want
    assert {w[-1] for w in want.values()} == {True, False}
