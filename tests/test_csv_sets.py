"""Strict CSV sets against a plain reading of every cell."""

import re
from datetime import datetime

import pytest

from hoverline.sources import csv_sets
from tests.logref import fields, lines_of

TIME = re.compile(r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?[+-]\d\d(:?\d\d)?")
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN", re.ASCII)


def kind_of(cells):
    def is_time(cell):
        try:
            return bool(TIME.fullmatch(cell)) and datetime.fromisoformat(cell) is not None
        except ValueError:
            return False

    tests = {"integer": lambda c: bool(re.fullmatch(r"[+-]?[0-9]+", c)) and -2**63 <= int(c) < 2**63,
             "double": lambda c: bool(NUMBER.fullmatch(c)), "timestamp": is_time}
    return next((kind for kind, test in tests.items() if cells and all(map(test, cells))), "string")


def plain_columns(files):
    sets = {}
    for content in files:
        lines = lines_of(content)
        if lines is not None:
            width = len(fields(lines[0])) if lines[0] else 1
            sets.setdefault(lines[0], []).extend(
                row for row in (fields(line) for line in lines[1:] if line) if len(row) == width)
    out = []
    for header, rows in sets.items():
        for i, name in enumerate(fields(header) if header else [""]):
            cells = [row[i] for row in rows if row[i] != ""]
            out.append((header, i, name, kind_of(cells), len(rows), len(cells)))
    return sorted(out)


#: Made-up files with cells at the edges of each type.
EDGES = ["a,b,c,d,e\n1,1,2026-01-01T00:00:00+00:00,,x\n-5,1.5e3,2026-01-01 00:00:00.5-05:00,,NaN\n",
         "a,b,c,d,e\n+7,NaN,2026-02-01T00:00:00+0100,,1\n1,2\n\n", "big,spaced,no zone,not a day\n9223372036854775808, 1,"
         "2026-01-01T00:00:00,2026-02-30T00:00:00+00:00\n", "only,header\r\n", "", "\ufefftext", "\"q,r\",s\n\"1,5\",2\n"]


def test_columns_match_a_plain_reading(spark, sf_medium):
    made = spark.createDataFrame([(f"{i}.csv", t.encode()) for i, t in enumerate(EDGES)], "path string, content binary")
    for files in (made, spark.read.parquet(f"{sf_medium}/log_files.parquet").select("path", "content")):
        got = sorted(map(tuple, csv_sets.csv_set_columns(files).collect()))
        assert got == plain_columns([bytes(r.content) for r in files.collect()]) != []


def test_a_set_is_read_with_its_types_and_refuses_other_headers(spark):
    files = spark.createDataFrame([(str(i), t.encode()) for i, t in enumerate(EDGES[:2])], "path string, content binary")
    rows = csv_sets.read_csv_set(files)
    assert rows.dtypes == [("a", "bigint"), ("b", "double"), ("c", "timestamp"), ("d", "string"), ("e", "string")]
    assert sorted((r.a, r.d, r.e) for r in rows.collect()) == [(-5, None, "NaN"), (1, None, "x"), (7, None, "1")]
    with pytest.raises(ValueError):
        csv_sets.read_csv_set(files.union(spark.createDataFrame([("9", b"a,b\n1,2\n")], files.schema)))
