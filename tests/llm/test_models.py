"""Held-out accuracy of the trained text classifiers, and their odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from hoverline.llm import language_id, quality_score
from hoverline.llm.language_id import document_languages, predict_language
from hoverline.llm.quality_score import document_quality, score_quality
from tests.llm.rows import documents, prose


def test_quality_separates_held_out_labels(spark, sf_medium):
    scored = document_quality(spark, sf_medium)
    assert scored.count() == 1000
    labels = spark.read.parquet(f"{sf_medium}/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    good = [r.score for r in rows if r.quality == 1]
    bad = [r.score for r in rows if r.quality == 0]
    wins = sum((g > b) + (g == b) / 2 for g in good for b in bad)
    assert wins / (len(good) * len(bad)) > 0.85
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)


def test_language_of_held_out_documents(spark, sf_medium):
    truth = spark.read.parquet(f"{sf_medium}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, sf_medium).where("held_out").join(truth, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_matrix_gives_the_kernel_regression():
    """Folded weights score a text as the ridge regression on explicit kernel values does."""
    texts = [prose(i, 30) for i in range(12)] + [prose(i, 30).upper().replace("A", "Ö") for i in range(12)]
    langs = ["a"] * 12 + ["b"] * 12
    names, weights = language_id.fit_languages(texts, langs)
    learnt = [*texts, *(t[len(t) // 3:len(t) // 3 + 60] for t in texts)]
    strings = lambda t: {(n, f" {t.lower()} "[i:i + n]) for n in (1, 2, 3, 4) for i in range(len(t) + 3 - n)}
    kernel = lambda s, t: len(strings(s) & strings(t)) / (len(strings(s)) * len(strings(t))) ** 0.5
    new = [prose(99, 30), prose(98, 30).upper().replace("A", "Ö")]
    values = np.array([[kernel(s, t) for t in learnt] for s in [*learnt, *new]])
    # With every text as a landmark, the primal ridge on the mapped texts is the kernel ridge with an offset.
    lowest, vectors = np.linalg.eigh(values[:len(learnt)])
    keep = lowest > 1e-6 * lowest.max()
    mapped = np.c_[values @ (vectors[:, keep] / np.sqrt(lowest[keep])), np.ones(len(values))]
    own, share = mapped[:len(learnt)], 1 / len(texts)
    target = np.array([[lang == name for name in names] for lang in [*langs, *langs]], float)
    solved = np.linalg.solve(own.T @ own * share + language_id.RIDGE / 100 * np.eye(own.shape[1]), own.T @ target * share)
    scores = language_id.presence(new) @ weights[:-1] + weights[-1]
    assert np.abs(scores - mapped[-2:] @ solved).max() < 0.05
    assert scores.argmax(axis=1).tolist() == [0, 1]


def test_every_language_is_learnt(spark):
    """Made-up languages, each with letters of its own; one has long texts only."""
    def text(k, seed, n):
        rng = random.Random(seed)
        return " ".join("".join(chr(0x4E00 + 12 * k + rng.randrange(12)) for _ in range(4)) for _ in range(n))

    rows = [(300 * i + k, text(k, 300 * i + k, 6000 if k == 5 else 12), f"l{k:03}") for i in range(5) for k in range(260)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    told = {r.doc_id: r.lang_pred for r in predict_language(docs).collect()}
    assert sum(told[i] == lang for i, _, lang in rows) > 0.98 * len(rows)
    assert all(told[i] == lang for i, _, lang in rows if lang == "l005")


def test_labels_without_texts_do_not_fill_the_sample(spark, monkeypatch):
    monkeypatch.setattr(quality_score, "SAMPLE_ROWS", 20)
    rows = [(i, None if i < 900 else prose(i, 60) if i % 2 else f"{i} $$ buy " * 30) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    scores = {r.doc_id: r.score for r in score_quality(docs, labels).where("doc_id >= 900").collect()}
    assert min(s for i, s in scores.items() if i % 2) > max(s for i, s in scores.items() if not i % 2)


def test_odd_rows(spark):
    docs = documents(spark)
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    some = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"), F.lit("x").alias("text"))
    for labels in (none, some):
        scores = score_quality(docs, labels).collect()
        assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
    told = {r.doc_id: r.lang_pred for r in predict_language(docs).collect()}
    assert told[0] == told[1] == told[2] == "und" and told[4] in ("en", "de")
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in predict_language(unlabelled).collect()} == {"und"}
    assert score_quality(documents(spark, []), none).count() == 0
    assert predict_language(documents(spark, [])).count() == 0
