"""Tell the language of a text with a string kernel.

Two texts are compared by the character strings of one to four letters that occur in
both, however often (a blended-spectrum presence kernel, normalised to 1 for equal
texts). Nystrom landmarks stand in for all training texts, and one ridge regression
per language is fitted on the kernel values against them. The kernel is an inner
product of presence vectors, so landmarks and weights fold into one matrix and a
batch is scored by a single matrix product.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverline.llm.text import held_out, map_texts
from hoverline.sources.tables import load

LENGTHS = (1, 2, 3, 4)
#: Strings are told apart by a hash of this many values.
BUCKETS = 1 << 15
#: About this many training texts in all and per language, but at least ``FEWEST`` for
#: every language, each a stretch of up to ``SAMPLE_CHARS`` characters. This bounds what
#: the driver holds; a language adds 130 KB to the broadcast matrix.
SAMPLE_ROWS = 1600
LANGUAGE_ROWS = 400
FEWEST = 20
SAMPLE_CHARS = 20_000
#: Landmarks in all, but at least ``LANGUAGE_LANDMARKS`` for every language.
LANDMARKS = 600
LANGUAGE_LANDMARKS = 2
RIDGE = 1e-2
#: Characters hashed at a time, and texts scored at a time.
STRETCH = 1 << 20
BATCH = 128


def presence(texts: list[str]) -> np.ndarray:
    """One row per text, scaled to length 1, marking the hashed strings that occur in it."""
    rows = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(rows, texts, strict=True):
        text = f" {text.lower()} "
        for start in range(0, len(text), STRETCH):
            part = text[start:start + STRETCH + LENGTHS[-1] - 1]
            codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4")
            for length in LENGTHS:
                if len(codes) >= length:
                    mixed = np.full(len(codes) - length + 1, length, np.uint32)
                    for k in range(length):
                        mixed = (mixed ^ codes[k:len(codes) - length + 1 + k]) * np.uint32(0x9E3779B1)
                        mixed ^= mixed >> np.uint32(15)
                    row[mixed % np.uint32(BUCKETS)] = 1
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def fit_languages(texts: list[str], langs: list[str]) -> tuple[list[str], np.ndarray]:
    """The languages and a matrix of ``BUCKETS`` + 1 rows that scores presence vectors."""
    names = sorted(set(langs))
    # A short piece of each text joins it, since short texts must be told apart too.
    texts = [*texts, *(t[len(t) // 3:len(t) // 3 + 60] for t in texts)]
    langs = [*langs, *langs]
    order = sorted(range(len(texts)), key=langs.__getitem__)
    n_marks = min(len(texts), max(LANDMARKS, LANGUAGE_LANDMARKS * len(names)))
    marks = presence([texts[order[i * len(texts) // n_marks]] for i in range(n_marks)])
    kernel = np.concatenate([presence(texts[i:i + BATCH]) @ marks.T for i in range(0, len(texts), BATCH)])
    among = marks @ marks.T
    values, vectors = np.linalg.eigh(among.astype(float))
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    mapped = np.c_[kernel @ root, np.ones(len(texts))]
    target = np.array(langs)[:, None] == np.array(names)
    share = 1 / target.sum(axis=0)
    weight = (target * share).sum(axis=1)[:, None]
    solved = np.linalg.solve(
        (mapped * weight).T @ mapped + RIDGE / 100 * np.eye(mapped.shape[1]), (mapped * weight).T @ target)
    return names, np.vstack([marks.T @ (root @ solved[:-1]), solved[-1:]]).astype(np.float32)


def training_texts(docs: DataFrame) -> DataFrame:
    """A sample of every language's labelled texts outside the test fold.

    Rows are drawn by a hash of id and text. Of a long text a stretch is learnt, which
    starts at a place drawn alike.
    """
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    room = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0))
    known = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & (F.length("text") > 0)) \
        .select("doc_id", "lang", "text", draw.alias("draw"), F.floor(room * draw).cast("int").alias("from"))
    counts = known.groupBy("lang").agg(F.count("*").alias("rows"))
    languages = max(1, counts.count())
    wanted = max(FEWEST, min(LANGUAGE_ROWS, SAMPLE_ROWS // languages))
    return known.join(F.broadcast(counts), "lang") \
        .where(F.col("draw") < 1.2 * wanted / F.col("rows")) \
        .select("lang", "doc_id", F.substring("text", F.col("from") + 1, F.lit(SAMPLE_CHARS)).alias("text")) \
        .orderBy("doc_id", "text").limit(2 * wanted * languages).select("lang", "text")


def predict_language(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    Every language that labels a text with a letter outside the test fold is learnt.
    A null text, a text without a letter, and every text when no language is known
    is ``und`` with score 0.
    """
    sample = [r for r in training_texts(docs).collect() if has_letter(r.text)]
    names, weights = fit_languages([r.text for r in sample], [r.lang for r in sample]) if sample else ([], None)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def columns(texts: list) -> dict[str, list]:
        langs, scores = ["und"] * len(texts), [0.0] * len(texts)
        told = [i for i, t in enumerate(texts) if names and has_letter(t)]
        for start in range(0, len(told), BATCH):
            rows = told[start:start + BATCH]
            values = presence([texts[i] for i in rows]) @ shared.value[:-1] + shared.value[-1]
            best = values.argmax(axis=1)
            for i, k, value in zip(rows, best, values.max(axis=1), strict=True):
                langs[i], scores[i] = names[k], float(min(1, max(0, value)))
        return {"lang_pred": langs, "score": scores}

    return map_texts(docs.select("doc_id", "text"), columns, "lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return predict_language(load(spark, data_dir, "documents")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
