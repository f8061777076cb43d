"""Score text quality by how well examples of good and bad text compress it.

Two Zstandard dictionaries are trained, one on good and one on bad labelled texts.
Text resembling the good examples compresses better with their dictionary. The
difference of the two sizes over their sum, with the plain compression ratio that
tells repetition, becomes a probability by logistic calibration. Each half of the
labelled texts is measured with dictionaries of the other half for that, and the
final dictionaries are trained on all of them.
"""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverline.llm.text import held_out, map_texts
from hoverline.sources.tables import load

#: At most this many labelled texts of each kind are learnt from, none longer than
#: ``SAMPLE_CHARS``, which bounds what the driver holds to some tens of MB.
SAMPLE_ROWS = 3000
SAMPLE_CHARS = 20_000
DICTIONARY_BYTES = 64_000
#: Texts are compressed in pieces, so the dictionary counts from start to end.
PIECE_BYTES = 4096
LEVEL = 3
GOOD_FROM = 0.3


def _pieces(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "surrogatepass")
    return [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def _dictionary(texts: list[str]) -> bytes:
    """A dictionary of the texts' common strings; their plain content when there are too few."""
    pieces = [p[i:i + 512] for t in texts for p in _pieces(t) for i in range(0, len(p), 512)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[:DICTIONARY_BYTES]


class Compressors:
    """Features of a text from its size under both dictionaries and without one."""

    def __init__(self, good: bytes, bad: bytes):
        make = lambda data: zstandard.ZstdCompressor(
            level=LEVEL, write_content_size=False, write_dict_id=False,
            dict_data=zstandard.ZstdCompressionDict(data) if data else None)
        self.all = [make(good), make(bad), make(b"")]

    def features(self, text: str | None) -> list[float]:
        pieces = _pieces(text)
        good, bad, plain = (sum(len(c.compress(p)) for p in pieces) for c in self.all)
        length = sum(map(len, pieces))
        if not length:
            return [1.0, 0.0, 0.0, 0.0]
        return [1.0, (bad - good) / (bad + good), float(np.log(plain / length)), 1 / length]


def _calibrate(features: np.ndarray, good: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression with a small ridge, by Newton's method."""
    beta, ridge = np.zeros(features.shape[1]), 1e-4 * np.eye(features.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        slope = features.T @ (weight * (good - p)) - ridge @ beta
        step = np.linalg.solve((features * (weight * p * (1 - p))[:, None]).T @ features + ridge, slope)
        beta += np.clip(step, -20, 20)
        if np.abs(step).max() < 1e-8:
            break
    return beta


def learn_quality(docs: DataFrame, labels: DataFrame) -> tuple[bytes, bytes, np.ndarray]:
    """Both dictionaries and the calibration, from labelled rows outside the test fold.

    Without texts of both kinds the score is the same for every text.
    """
    texts = docs.where(F.length("text").between(1, SAMPLE_CHARS))
    known = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)) \
        .select("doc_id", "quality").join(texts.select("doc_id"), "doc_id", "left_semi")
    counts = dict(known.groupBy("quality").count().collect())
    chosen = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
              for q in (0, 1)]
    # At most 2 * SAMPLE_ROWS pairs of numbers, so it is safe to broadcast.
    rows = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id") \
        .select("doc_id", "quality", "text").orderBy("doc_id", "text").limit(4 * SAMPLE_ROWS).collect()
    texts = {q: [r.text for r in rows if r.quality == q] for q in (0, 1)}
    if min(map(len, texts.values())) < 4:
        share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
        return b"", b"", np.array([np.log(share / (1 - share)), 0.0, 0.0, 0.0])
    x, y, weight = [], [], []
    for half in (0, 1):
        sizes = Compressors(*(_dictionary(texts[q][1 - half::2]) for q in (1, 0)))
        for q in (0, 1):
            own = texts[q][half::2]
            x += [sizes.features(t) for t in own]
            y += [q] * len(own)
            weight += [counts[q] / len(texts[q])] * len(own)
    weight = np.array(weight) / sum(weight) * len(weight)
    return _dictionary(texts[1]), _dictionary(texts[0]), _calibrate(np.array(x), np.array(y, float), weight)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is good, for every whole text.

    Null and empty texts get the score of a text without evidence.
    """
    good, bad, beta = learn_quality(docs, labels)
    kept: list[Compressors] = []

    def columns(texts: list) -> dict[str, list]:
        if not kept:
            kept.append(Compressors(good, bad))
        x = np.array([kept[0].features(t) for t in texts]).reshape(-1, len(beta))
        return {"score": (1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))).tolist()}

    return map_texts(docs.select("doc_id", "text"), columns, "score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    scored = score_quality(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
