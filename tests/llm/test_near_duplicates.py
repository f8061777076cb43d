import random

import numpy as np
import pytest
import xxhash

from hoverline.llm import near_duplicates
from hoverline.llm.near_duplicates import (
    connected_components, covering_masks, fingerprint_links, group_documents, keep_one_of_each_group,
    near_duplicate_groups, simhash)
from tests.llm.rows import ODD_TEXTS, documents, prose


def plain_print(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id reachable over links of at most two bits, by trying all pairs."""
    ids = list(prints)
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if root[b] < root[a] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    root[a], changed = root[b], True
    return root


def test_masks_cover_every_pair_of_bits():
    masks = [m & (1 << 64) - 1 for m in covering_masks()]
    for a in range(64):
        for b in range(64):
            assert any(not m & (1 << a | 1 << b) for m in masks)


@pytest.mark.parametrize("pairwise", [256, 2])
def test_groups_of_close_fingerprints(spark, monkeypatch, pairwise):
    monkeypatch.setattr(near_duplicates, "PAIRWISE", pairwise)
    rng, prints = random.Random(3), [0, (1 << 64) - 1]
    for _ in range(12):
        prints.append(rng.getrandbits(64))
        for _ in range(rng.randint(0, 25)):
            prints.append(prints[-1] ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    signed = sorted({int(np.uint64(p).astype(np.int64)) for p in prints})
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp bigint"))
    got = {r.node: r.root for r in connected_components(links).collect()}
    want = plain_groups({p: p & (1 << 64) - 1 for p in signed})
    assert {p: got.get(p, p) for p in signed} == want


def test_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)], "a bigint, b bigint")
    assert {r.root for r in connected_components(links).collect()} == {0}


def test_stored_documents(spark, sf_small):
    texts = dict(spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect())
    prints = {i: plain_print(t) for i, t in texts.items()}
    roots = plain_groups(prints)
    rows = near_duplicate_groups(spark, sf_small).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == \
        {i: (f"{prints[i]:016x}", roots[i]) for i in texts}


def test_odd_rows_and_keeping_one(spark):
    assert all(simhash(t) & (1 << 64) - 1 == plain_print(t) for t in ODD_TEXTS)
    docs = documents(spark, [*ODD_TEXTS, prose(9, 300), prose(9, 300), prose(9, 301)])
    grouped = group_documents(docs).collect()
    assert len(grouped) == docs.count()
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in kept.collect()) == \
        sorted({r.component_id if r.component_id is not None else -1 for r in grouped})
    assert group_documents(documents(spark, [])).count() == 0


def test_different_texts_without_or_under_one_id(spark):
    texts = [prose(i, 200) for i in range(20, 28)]
    rows = [(None, t) for t in texts[:4]] + [(7, t) for t in texts[4:]] + [(None, texts[0]), (7, texts[5]), (8, texts[6])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(r.text for r in keep_one_of_each_group(docs).collect()) == sorted(texts)
