"""Near-duplicate documents by SimHash, found with covering bit masks.

Fingerprints that differ in at most ``RADIUS`` bits are linked, and linked
documents form one group. The 64 bits are cut into ``PARTS`` parts. A table for
every choice of ``RADIUS`` parts masks those out; two fingerprints within the
radius differ in at most that many parts, so they are equal in some table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverline.llm.text import map_texts
from hoverline.session import materialize, ship_package
from hoverline.sources.tables import load

SHINGLE_WORDS = 3
RADIUS = 2
#: Six parts leave 42 bits to agree on, so unrelated texts seldom meet, and at most
#: 2**22 different fingerprints can share a bucket, which bounds it to 32 MB.
PARTS = 6
#: Buckets up to this size are compared pairwise, larger ones by looking up all
#: fingerprints within the radius; both find every link.
PAIRWISE = 256


def simhash(text: str | None) -> int:
    """Bit i is set when more than half of the shingles' XXH64 values have it set."""
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    tails = [words[k:] for k in range(SHINGLE_WORDS)] if len(words) >= SHINGLE_WORDS else [[b" ".join(words)]]
    digest, votes, total = xxhash.xxh64_intdigest, np.zeros(64, np.int64), len(tails[-1])
    hashes = np.fromiter((digest(b" ".join(s), 42) for s in zip(*tails, strict=False)), np.uint64, total)
    for start in range(0, total, 65536):
        part = hashes[start:start + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<i8")[0])


def covering_masks(parts: int = PARTS, radius: int = RADIUS) -> list[int]:
    """Signed 64-bit masks, one for every choice of ``radius`` parts left out."""
    edges = [64 * k // parts for k in range(parts + 1)]
    part = [(1 << edges[k + 1]) - (1 << edges[k]) for k in range(parts)]
    full = (1 << 64) - 1
    masks = [full ^ sum(part[k] for k in out) for out in combinations(range(parts), radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _flips(mask: int) -> np.ndarray:
    """All changes of one or two bits that ``mask`` leaves out."""
    free = [np.uint64(1 << k) for k in range(64) if not mask >> k & 1]
    return np.array(free + [a | b for a, b in combinations(free, 2)], np.uint64)


def bucket_links(prints: np.ndarray, mask: int) -> list[tuple[int, int]]:
    """Links that connect what belongs together in one sorted bucket of distinct prints."""
    root = np.arange(len(prints))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def join(a: np.ndarray, b: np.ndarray) -> None:
        for i, j in zip(a.tolist(), b.tolist(), strict=True):
            i, j = find(i), find(j)
            root[max(i, j)] = min(i, j)

    if len(prints) <= PAIRWISE:
        for step in range(1, len(prints)):
            near = np.flatnonzero(np.bitwise_count(prints[step:] ^ prints[:-step]) <= RADIUS)
            join(near, near + step)
    else:
        for flip in _flips(mask):
            other = prints ^ flip
            at = np.minimum(np.searchsorted(prints, other), len(prints) - 1)
            near = np.flatnonzero((prints[at] == other) & (at < np.arange(len(prints))))
            join(at[near], near)
    return [(i, top) for i in range(len(prints)) if (top := find(i)) != i]


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``fp``) that connect each group.

    Every fingerprint goes to one bucket per mask. A bucket yields at most one
    link per member, never its pairs.
    """
    masks = covering_masks()
    tables = F.array(*[F.struct(F.lit(k).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
                       for k, m in enumerate(masks)])
    placed = prints.select("fp", F.explode(tables).alias("at")).select("at.mask", "at.key", "fp")
    dealt = placed.repartition("mask", "key").sortWithinPartitions("mask", "key")
    ship_package(prints.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        for batch in _with_end(batches):
            last = batch is None
            now = held if last else [np.concatenate([h, batch.column(i).to_numpy()])
                                     for i, h in enumerate(held)]
            mask, key, fp = now
            if not len(fp):
                continue
            starts = np.flatnonzero(np.r_[True, (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])])
            stops = np.r_[starts[1:], len(fp)]
            if not last:  # the last bucket may go on in the next batch
                held = [column[starts[-1]:] for column in now]
                starts, stops = starts[:-1], stops[:-1]
            several = np.flatnonzero(stops - starts > 1)
            a, b = [], []
            for i in several.tolist():
                members = np.sort(fp[starts[i]:stops[i]].view(np.uint64))
                for x, y in bucket_links(members, masks[int(mask[starts[i]])]):
                    a.append(members[x])
                    b.append(members[y])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (a, b)], names=["a", "b"])

    return dealt.mapInArrow(run, "a bigint, b bigint")


def _with_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to, over any chain of links.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. Chains shrink
    by half or more in each round. Each round is stored in the shared folder.
    """
    smaller = lambda df: df.groupBy("a").agg(F.min("b").alias("low"))
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a != b").distinct(), "links")
    mark = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = smaller(both).select("a", F.least("a", "low").alias("low"))
        edges = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .distinct()
        low = smaller(edges)
        edges = materialize(
            edges.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
            .where("a != b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = now


def group_documents(docs: DataFrame, *also: str) -> DataFrame:
    """``doc_id``, ``fp``, ``root`` and ``component_id``, the smallest id in the document's group.

    ``root`` is a fingerprint that names the group even where ids are missing or
    repeated. Columns named in ``also`` are passed on. Null and empty texts have
    fingerprint zero and are grouped like any other; texts of fewer than three words
    are one shingle. Rows without an id belong to a group but never name it, unless
    it has no other rows.
    """
    prints = materialize(map_texts(docs.select("doc_id", "text", *also),
                                   lambda texts: {"fp": [simhash(t) for t in texts]}, "fp bigint"),
                         "fingerprints")
    known = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    found = connected_components(fingerprint_links(known.select("fp")))
    rooted = known.join(found, known["fp"] == found["node"], "left") \
        .select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return prints.join(named.select("fp", "root", "component_id"), "fp")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of every near-duplicate group, the one with the smallest id.

    Rows are told apart by id and text, so different texts without an id, or under
    one id, each count for their own group. Of equal candidates one row stays.
    """
    digest = F.xxhash64("text")
    grouped = group_documents(docs.select("doc_id", "text", digest.alias("__digest")), "__digest")
    chosen = grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id"))) \
        .groupBy("root", F.col("component_id").alias("__keep")).agg(F.min("__digest").alias("__text"))
    rows = docs.select("doc_id", digest.alias("__digest"), F.struct("*").alias("__row"))
    # Copies meet in their own tasks first, so that a text without an id may be as frequent as it likes.
    return rows.join(chosen, rows["doc_id"].eqNullSafe(chosen["__keep"]) & (rows["__digest"] == chosen["__text"])) \
        .groupBy("root").agg(F.min_by("__row", F.xxhash64("__row")).alias("__row")).select("__row.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return group_documents(load(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
