"""Topic jobs checked against their reference SQL on generated tables."""

import os

import pytest

from hoverline.plans import topic


def test_approx_distinct_keys_within_five_percent(spark, sf_medium):
    from tests.oracle import duckdb_rows

    got = {r.day: r.drones for r in topic.approx_distinct_keys_by_day(spark, sf_medium).collect()}
    _, exact = duckdb_rows(topic.APPROX_DISTINCT_KEYS_BY_DAY_SQL, sf_medium)
    assert set(got) == {d for d, _ in exact}
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n
