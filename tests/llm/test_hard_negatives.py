import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoverline.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id bigint, note string, label int, embedding array<float>"


def plain_negatives(rows):
    """Every anchor against every row, one by one."""
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, _, label, v in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    anchors = {}
    for i, label, v in sorted(rows):
        if i % 5 == 0:
            anchors.setdefault(i, (label, v))
    out = []
    for anchor, (label, v) in anchors.items():
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), i, other) for i, other, w in rows)
        positives = [(-s, i) for s, i, other in scored if other == label and i != anchor][:5]
        for top, positive in positives:
            window = [(i, -s) for s, i, other in scored if other != label and 50 * top <= -100 * s <= 95 * top]
            out += [(anchor, positive, rank, i, top, s) for rank, (i, s) in enumerate(window[:3], 1)]
    return sorted(out)


def made_rows(seed, n, step=0.05):
    """Made-up vectors on a coarse grid, so that many scores are equal."""
    rng = random.Random(seed)
    return [(i, "x", rng.randrange(3), [rng.randrange(-2, 9) * step for _ in range(6)]) for i in range(n)]


ODD = [(None, "x", 1, [0.1] * 6), (200, None, None, [0.1] * 6), (205, None, 1, None), (210, "x", 1, []),
       (215, "x", 1, [0.1, None]), (220, "x", 2, [float("nan")] * 6), (225, "x", 2, [float("inf")] * 6),
       (230, "x", 0, [0.3, 0.2]), (0, "again", 1, [0.2] * 6), (7, "x", 1, [0.2] * 6), (7, "x", 1, [0.2] * 6)]


@pytest.mark.parametrize("at_once", [20_000, 20])
def test_negatives_match_brute_force(spark, at_once):
    rows = made_rows(1, 150) + [(300 + i, "copy", i % 2, [0.25] * 6) for i in range(60)] + ODD
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 5 == 0, at_once)
    rows = [(i, n, label, v and [x if x is None else float(np.float32(x)) for x in v]) for i, n, label, v in rows]
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows) != []


def test_large_components_stay_exact(spark):
    rows = [(i, n, label, [float(np.float32(x * 2**19)) for x in v]) for i, n, label, v in made_rows(2, 40, 0.37)]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows) != []


def test_no_rows_and_no_anchors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.col("vec_id") % 5 == 0).collect() == []
    rows = spark.createDataFrame(made_rows(1, 9), SCHEMA)
    assert mine_hard_negatives(rows, F.col("vec_id") < 0).collect() == []
