import re

import pytest

from hoverline.llm.mixing import mix_documents, mixed_sources, mixing_rates, source_targets
from tests.llm.rows import documents, prose


def shared(sizes):
    """Share 150 % of all words by weight, again and again, until no source is above twice its size."""
    names = sorted((n for n in sizes if n is not None)) + [None] * (None in sizes)
    weight = {n: (3, 1, 2)[i % 3] for i, n in enumerate(names)}
    left, full, out = 1.5 * sum(sizes.values()), set(), {}
    while True:
        open_ = [n for n in names if n not in full]
        total = sum(weight[n] for n in open_)
        out.update({n: left * weight[n] / total for n in open_})
        over = [n for n in open_ if out[n] > 2 * sizes[n]]
        if not over:
            return out
        for n in over:
            out[n] = 2 * sizes[n]
            full.add(n)
            left -= out[n]


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 5, "c": 70, None: 30}, {"a": 10}, {"b": 1, "a": 1000, "C": 3, "é": 50, "z": 0}])
def test_targets_equal_repeated_sharing(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, size bigint")
    got = {r.source: r.target for r in source_targets(rows).collect()}
    assert got == pytest.approx(shared(sizes))


def test_mix_of_stored_documents(spark, sf_medium):
    rows = mixed_sources(spark, sf_medium).collect()
    texts = dict(spark.read.parquet(f"{sf_medium}/documents.parquet").select("doc_id", "text").collect())
    taken, target = {}, {}
    for r in rows:
        assert r.size == len(re.findall("[^\x20\x09-\x0D]+", texts[r.doc_id] or ""))
        assert r.taken <= 2 * r.size
        key = (r.source_size, r.target)
        taken[key] = taken.get(key, 0) + r.taken
    for (_, target), words in taken.items():
        assert words == pytest.approx(target, rel=0.1)
    assert sorted(rows) == sorted(mixed_sources(spark, sf_medium).collect())


def test_copies_keep_columns_and_follow_rates(spark):
    docs = documents(spark, [prose(i, 20) for i in range(300)])
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == pytest.approx(1.5 * 301, rel=0.1)
    assert mix_documents(documents(spark, [None, "", " "])).columns == docs.columns
    assert mix_documents(documents(spark, [])).count() == 0


def test_documents_without_ids_are_drawn_apart(spark):
    rows = [(None, "a", prose(i, 20)) for i in range(300)]
    mixed = mix_documents(spark.createDataFrame(rows, "doc_id bigint, source string, text string"))
    assert mixed.count() == pytest.approx(1.5 * 300, rel=0.05)
