"""Per-run logging, capture and replay jobs against reference SQL and round trips."""

import json
import os

import pytest

from hoverline.plans import ingest, replay
from hoverline.schemas import LOG_COLUMNS
from tests.oracle import assert_matches

CASES = [
    (ingest.log_flight_ingest, ingest.LOG_FLIGHT_INGEST_SQL),
    (ingest.live_capture, ingest.LIVE_CAPTURE_PUBLISH_SQL),
    (replay.replay_backfill, replay.REPLAY_BACKFILL_SQL),
    (replay.replay_rows_rejected, replay.REPLAY_ROWS_REJECTED_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, sql, scale):
    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), scale)
    assert_matches(query(spark, data_dir), sql, data_dir)


def test_status_feed_lines_parse_back_to_rows(spark, sf_medium):
    feed = ingest.status_feed(spark, sf_medium)
    rows = {(r.flight_id, r.seq): r for r in ingest.log_flight_ingest(spark, sf_medium).collect()}
    runs = {r.flight_id: r.print_every_n for r in
            spark.read.parquet(f"{sf_medium}/flight_runs.parquet").collect()}
    lines = feed.collect()
    expected = [k for k in rows if (k[1] + 1) % runs[k[0]] == 0]
    assert sorted((r.flight_id, r.seq) for r in lines) == sorted(expected)
    for r in lines:
        parsed = json.loads(r.line)
        assert list(parsed) == list(LOG_COLUMNS)
        source = rows[(r.flight_id, r.seq)]
        for c in LOG_COLUMNS:
            want = source[c]
            got = parsed[c]
            if isinstance(want, float) and want != want:
                assert got != got
            else:
                assert got == want, (c, got, want)
