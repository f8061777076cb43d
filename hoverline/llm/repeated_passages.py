"""Remove passages of 35 words or more that occur elsewhere in the corpus.

Comparing all 35-word windows would move several times the corpus. Instead every
window is named by an anchor, the smallest hash among its 8-word strings. Equal
windows have equal anchors, and neighbouring windows mostly share one, so a
document shrinks to some short runs of windows. Three steps narrow the search:

1. A run whose anchor occurs once in the corpus holds nothing repeated.
2. Runs of equal words are repeated as a whole.
3. Of the runs left, which share an anchor but differ, the single windows are
   compared.

Every step is a count with a map-side sum or a join on narrow rows, so a passage
in a third of all documents fills no single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverline.llm.text import map_texts
from hoverline.session import materialize, ship_package
from hoverline.sources.tables import load

WINDOW = 35
ANCHOR_WORDS = 8
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class WordString:
    """A text as words, with a hash of any stretch of them in constant time."""

    def __init__(self, text: str | None):
        import xxhash

        self.words = (text or "").encode("utf-8", "surrogatepass").split()
        n = len(self.words)
        codes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.words), np.uint64, n)
        self.sums = np.zeros(n + 1, np.uint64)
        np.add.accumulate(codes * _powers(_BASE, n), out=self.sums[1:])
        self.back = _powers(_INVERSE, n)

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[stops] - self.sums[starts]) * self.back[starts] + stops.astype(np.uint64)
                      - starts.astype(np.uint64))

    def strings(self, size: int) -> np.ndarray:
        """Hash of every stretch of ``size`` words."""
        starts = np.arange(max(0, len(self.words) - size + 1))
        return self.hashes(starts, starts + size)

    def runs(self) -> tuple[np.ndarray, ...]:
        """Anchor, hash of all words, first window and number of windows of each run."""
        low = self.strings(ANCHOR_WORDS)
        if len(self.words) < WINDOW:
            return (np.empty(0, np.uint64),) * 4
        width, want = 1, WINDOW - ANCHOR_WORDS + 1
        while width < want:
            step = min(width, want - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        starts = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
        stops = np.r_[starts[1:], len(low)]
        return low[starts], self.hashes(starts, stops + WINDOW - 1), starts, stops - starts


def _with_key(docs: DataFrame) -> DataFrame:
    """Rows with their key: the id and a hash of the text."""
    return docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(0)).alias("id"),
                       F.xxhash64("text").alias("print"))


def _rows(batch: pa.RecordBatch, at: list[int], **columns: np.ndarray) -> pa.RecordBatch:
    keys = [batch.column(c).take(pa.array(at, pa.int64())) for c in ("id", "print")]
    made = [pa.array(c.astype(np.uint64).view(np.int64)) for c in columns.values()]
    return pa.RecordBatch.from_arrays(keys + made, names=["id", "print", *columns])


def window_runs(docs: DataFrame) -> DataFrame:
    """All runs of all documents: key, ``anchor``, ``run`` hash, ``start``, ``n`` windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [WordString(t.as_py()).runs() for t in batch.column("text")]
            at = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            if len(at):
                anchor, whole, start, n = (np.concatenate(c) for c in zip(*found, strict=True))
                yield _rows(batch, at, anchor=anchor, run=whole, start=start, n=n)

    return docs.select("id", "print", "text").mapInArrow(
        run, "id bigint, print bigint, anchor bigint, run bigint, start bigint, n bigint")


def compared_windows(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """Key, ``anchor``, ``window`` hash and ``start`` of each window in the runs ``asked`` for."""
    lists = asked.groupBy("id", "print").agg(F.collect_list(F.struct("anchor", "start", "n")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, anchors, windows, starts = [], [], [], []
            for i, (text, runs) in enumerate(zip(batch.column("text"), batch.column("runs"), strict=True)):
                hashes = WordString(text.as_py()).strings(WINDOW)
                for one in runs.as_py():
                    own = np.arange(one["start"], one["start"] + one["n"])
                    at.append(np.full(len(own), i))
                    anchors.append(np.full(len(own), one["anchor"], np.int64).view(np.uint64))
                    windows.append(hashes[own])
                    starts.append(own)
            if at:
                yield _rows(batch, np.concatenate(at), anchor=np.concatenate(anchors),
                            window=np.concatenate(windows), start=np.concatenate(starts))

    # A text that stands in several rows under one id is read once; its runs are already known to repeat.
    return docs.join(lists, ["id", "print"]).select("id", "print", "text", "runs").mapInArrow(
        run, "id bigint, print bigint, anchor bigint, window bigint, start bigint")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Key and ``spans`` (first window, number of windows) that also occur in another place."""
    runs = window_runs(docs)
    often = runs.groupBy("anchor").agg(F.count("*").alias("places"), F.min("run").alias("low"),
                                       F.max("run").alias("high")).where("places > 1")
    shared = materialize(runs.join(often.select("anchor", (F.col("low") != F.col("high")).alias("differ")),
                                   "anchor"), "shared-runs")
    differ = shared.where("differ")
    place = F.struct("id", "print", "start")
    kinds = differ.groupBy("anchor", "run").agg(F.count("*").alias("copies"), F.min(place).alias("first"))
    judged = materialize(differ.join(kinds, ["anchor", "run"]), "differing-runs")
    # One of several equal runs speaks for them when single windows are compared.
    windows = materialize(compared_windows(docs, judged.where(place == F.col("first"))), "compared-windows")
    common = windows.groupBy("anchor", "window").agg(F.count("*").alias("places")).where("places > 1")
    single = windows.join(common, ["anchor", "window"]).select("id", "print", "start", F.lit(1).alias("n"))
    whole = shared.where("not differ").select("id", "print", "start", "n") \
        .union(judged.where("copies > 1").select("id", "print", "start", "n"))
    return whole.union(single).groupBy("id", "print").agg(F.collect_set(F.struct("start", "n")).alias("spans"))


def unique_words(text: str | None, spans: list[dict]) -> tuple[int, list[bytes]]:
    """Number of words, and those outside the given windows and outside windows the text itself repeats."""
    string = WordString(text)
    windows = string.strings(WINDOW)
    change = np.zeros(len(string.words) + 1, np.int64)
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    own = np.flatnonzero(times[which] > 1) if len(windows) else np.empty(0, np.int64)
    starts = np.r_[own, np.array([s["start"] for s in spans], np.int64)].astype(np.int64)
    stops = np.r_[own + WINDOW, np.array([s["start"] + s["n"] + WINDOW - 1 for s in spans], np.int64)]
    np.add.at(change, starts, 1)
    np.add.at(change, stops.astype(np.int64), -1)
    covered = np.cumsum(change[:-1]) > 0
    return len(string.words), [string.words[i] for i in np.flatnonzero(~covered)]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``kept_text`` (the words left, joined by one space) per document.

    A word goes when it lies in a 35-word window that also starts anywhere else, in
    the same or another document; all places of a passage are treated alike. Texts
    of fewer than 35 words stay whole; a null text has no words. Repeated rows
    repeat each other's passages.
    """
    keyed = _with_key(docs)
    ship_package(docs.sparkSession)
    both = keyed.join(repeated_windows(keyed), ["id", "print"], "left") \
        .select("doc_id", F.struct("text", "spans").alias("page"))

    def columns(pages: list) -> dict[str, list]:
        left = [unique_words(p["text"], p["spans"] or []) for p in pages]
        return {"n_words": [n for n, _ in left], "n_kept": [len(words) for _, words in left],
                "kept_text": [b" ".join(words).decode("utf-8", "surrogatepass") for _, words in left]}

    return map_texts(both, columns, "n_words bigint, n_kept bigint, kept_text string", text="page")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every stored document, and a digest of those kept."""
    return remove_repeats(load(spark, data_dir, "documents")).select(
        "doc_id", "n_words", (F.col("n_words") - F.col("n_kept")).alias("n_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"))
