import hashlib
from collections import Counter

from hoverline.llm.repeated_passages import documents_without_repeats, remove_repeats
from tests.llm.rows import ODD_TEXTS, documents, prose


def plain(texts):
    """Count all windows of all texts and drop the words of those found twice."""
    split = [(t or "").encode().split() for t in texts]
    windows = [[tuple(w[i:i + 35]) for i in range(len(w) - 34)] for w in split]
    often = Counter(w for own in windows for w in own)
    out = []
    for words, own in zip(split, windows, strict=True):
        gone = {i + k for i, w in enumerate(own) if often[w] > 1 for k in range(35)}
        out.append((len(words), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return out


def test_equals_plain_counting(spark):
    shared, half = prose(60, 50), prose(61, 36)
    texts = [*ODD_TEXTS[:-1], *(f"{prose(i, 30)} {shared} {prose(90 + i, 25)}" for i in range(20)),
             f"{half} {prose(70, 20)} {half}", f"x {half}", " ".join(shared.split()[4:39]),
             " ".join(shared.split()[4:38]), "la lo " * 60, prose(2, 30000)[500:9000], prose(80, 35)]
    rows = documents(spark, texts)
    want = Counter((i if i != 3 else None, *w) for i, w in zip(
        [*range(len(texts)), len(texts) - 1], plain([*texts, texts[-1]]), strict=True))
    assert Counter((r.doc_id, r.n_words, r.kept_text) for r in remove_repeats(rows).collect()) == want


def test_stored_documents(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()
    want = {r.doc_id: (n, n - len(kept.split()), hashlib.sha256(kept.encode()).hexdigest())
            for r, (n, kept) in zip(rows, plain([r.text for r in rows]), strict=True)}
    assert {r.doc_id: tuple(r[1:]) for r in documents_without_repeats(spark, sf_small).collect()} == want


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
