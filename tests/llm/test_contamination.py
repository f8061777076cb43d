import hashlib
import re

import pytest

from hoverline.llm import contamination
from hoverline.llm.contamination import benchmark_contamination, drop_contaminated, mark_contamination
from tests.llm.rows import ODD_TEXTS, documents, prose

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items):
    """Compare every window with every place in the document."""
    words, hit, found = words_of(text), set(), set()
    places = {}
    for size in {min(13, len(words_of(t))) for _, t in items} - {0}:
        for i in range(len(words) - size + 1):
            places.setdefault(tuple(words[i:i + size]), []).append(i)
    for item, text in items:
        own = words_of(text)
        size = min(13, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            for at in places.get(tuple(own[i:i + size]), ()):
                hit.update(range(at, at + size))
                found.add(item)
    found = sorted(str(i) for i in found if i is not None)
    return (len(words), len(hit), len(found), hashlib.sha256(",".join(found).encode()).hexdigest(),
            len(hit) > 0 and 20 * len(hit) >= len(words))


ITEMS = [(1, prose(50, 30)), (2, "Kalo, mira"), (3, prose(51, 13)), (4, None), (5, "..."), (None, prose(52, 14)),
         (10, prose(50, 20)), (3, "same line same"), (6, "a a a")]


@pytest.mark.parametrize("block_bytes", [2_000_000, 100])
def test_equals_plain_comparison(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
    texts = ODD_TEXTS + [prose(1, 60) + " " + prose(50, 30).upper() + "!", prose(52, 14), "kalo-mira x",
                         prose(3, 400) + " " + " ".join(prose(50, 30).split()[5:18])]
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    by_id = {i if i != 3 else None: t for i, t in enumerate(texts)}
    rows = mark_contamination(docs, benchmark).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert tuple(row[1:]) == plain(by_id[row.doc_id], ITEMS)
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert kept.count() == sum(not r.contaminated for r in rows)


def test_stored_documents(spark, sf_small):
    texts = dict(spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect())
    items = spark.read.parquet(f"{sf_small}/benchmark.parquet").select("item_id", "text").collect()
    rows = benchmark_contamination(spark, sf_small).collect()
    assert {r.doc_id: tuple(r[1:]) for r in rows} == {i: plain(t, items) for i, t in texts.items()}


def test_empty_benchmark_and_documents(spark):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert not any(r.n_hit for r in mark_contamination(documents(spark), none).collect())
    assert mark_contamination(documents(spark, []), none).count() == 0
