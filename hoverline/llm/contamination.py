"""Find benchmark passages in documents with a Wu-Manber multi-pattern search.

The patterns are all 13-word windows of the benchmark items (a shorter item is one
pattern). Over patterns of one length m the search looks at the last two words of
an m-word frame. A shift table tells how far the frame can move when that pair
stands earlier in some pattern or in none; only a pair that ends a pattern is
looked up, first by the pattern's opening pair, and confirmed word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from hoverline.session import discard, materialize, ship_package
from hoverline.sources.tables import load

WINDOW = 13
#: Items are searched in blocks of about this many bytes of text. A worker holds
#: the tables of one block, some 30 times as large, however long the benchmark is.
BLOCK_BYTES = 2_000_000
#: A document is contaminated when at least one word in this many is hit.
HIT_SHARE = 20

_WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20
                    for c in (ord(chr(b).lower()) if b < 0x80 else b for b in range(256)))


def benchmark_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class PatternSearch:
    """Wu-Manber tables for word patterns that all have ``length`` words."""

    def __init__(self, length: int, patterns: dict[tuple, set]):
        self.length = length
        self.block = min(2, length)
        self.default = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.endings: dict[tuple, dict[tuple, list]] = defaultdict(lambda: defaultdict(list))
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                pair = pattern[end - self.block:end]
                self.shift[pair] = min(self.shift.get(pair, self.default), length - end)
            self.endings[pattern[-self.block:]][pattern[:self.block]].append((pattern, items))

    def find(self, words: list[bytes]):
        """Yield (start, items) of every pattern occurrence."""
        length, block, default, shift = self.length, self.block, self.default, self.shift
        end, last = length, len(words)
        while end <= last:
            pair = tuple(words[end - block:end])
            move = shift.get(pair, default)
            if move:
                end += move
                continue
            start = end - length
            for pattern, items in self.endings[pair].get(tuple(words[start:start + block]), ()):
                if tuple(words[start:end]) == pattern:
                    yield start, items
            end += 1


@lru_cache(maxsize=1)
def _searches(block: tuple[tuple, ...], window: int) -> list[PatternSearch]:
    by_length: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
    for item, text in block:
        words = benchmark_words(text)
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if size else 0):
            by_length[size][tuple(words[start:start + size])].add(item)
    return [PatternSearch(size, patterns) for size, patterns in by_length.items()]


def item_blocks(benchmark: DataFrame) -> Iterator[tuple[tuple, ...]]:
    """The benchmark in blocks of bounded size, one at a time."""
    block, size = [], 0
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string"), "text")
    for item, text in items.toLocalIterator():
        if block and size + len(text) > BLOCK_BYTES:
            yield tuple(block)
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield tuple(block)


def search_text(text: str | None, block: tuple[tuple, ...], window: int) -> tuple[int, list[int], set]:
    """A text's word count, where stretches of hit words start and end, and the items found."""
    words, items, edges = benchmark_words(text), set(), []
    found = sorted((start, start + patterns.length, named)
                   for patterns in _searches(block, window) for start, named in patterns.find(words))
    for start, end, named in found:
        items |= named
        if edges and start <= edges[-1]:
            edges[-1] = max(edges[-1], end)
        else:
            edges += [start, end]
    return len(words), edges, items - {None}


def merged(edges: list[int], more: list[int]) -> list[int]:
    """Two lists of stretches as one."""
    out: list[int] = []
    for start, end in sorted([*zip(edges[::2], edges[1::2]), *zip(more[::2], more[1::2])]):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


FOUND = "n_words bigint, edges array<bigint>, items array<string>"


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``passages``: word count, stretches of hit words and items found in each text.

    The text is the column ``text``, or that field of a column ``row``.

    A worker searches one document at a time and holds one block of the benchmark.
    Most benchmarks are one block. For each further one the documents are stored with
    what was found so far and read again, so nothing held or broadcast grows with the
    benchmark.
    """
    ship_package(docs.sparkSession)
    context, columns = docs.sparkSession.sparkContext, docs.columns
    kind = to_arrow_type(StructType.fromDDL(FOUND))

    def searching(shared: Broadcast, first: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column("text") if "text" in columns else batch.column("row").field("text")
                rows = []
                for i in range(len(batch)):
                    n, edges, items = search_text(texts[i].as_py(), shared.value, window)
                    if not first:
                        before = batch.column("passages")[i].as_py()
                        edges, items = merged(before["edges"], edges), items.union(before["items"])
                    rows.append({"n_words": n, "edges": edges, "items": sorted(items)})
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in columns), pa.array(rows, kind)], names=[*columns, "passages"])
        return run

    schema = StructType([*docs.schema.fields, StructField("passages", StructType.fromDDL(FOUND))])
    found, held, last = docs, docs, None
    for block in item_blocks(benchmark):
        if last is not None:
            found = materialize(found, "passages-found")
            last.unpersist()
            discard(held)
            held = found
        last = context.broadcast(block)
        found = found.mapInArrow(searching(last, "passages" not in found.columns), schema)
    return found


def hit_words(passages: Column) -> Column:
    """Words inside stretches: the ends less the starts."""
    return F.aggregate(F.transform(passages["edges"], lambda edge, i: F.when(i % 2 == 1, edge).otherwise(-edge)),
                       F.lit(0).cast("bigint"), lambda total, edge: total + edge)


def is_contaminated(passages: Column) -> Column:
    hit = hit_words(passages)
    return (hit > 0) & (HIT_SHARE * hit >= passages["n_words"])


def mark_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document its words, hit words, items found and whether it is contaminated.

    ``docs`` has ``doc_id`` and ``text``; ``benchmark`` has ``item_id`` and ``text``.
    A null text has no words. An item without an id marks words but is not counted;
    items sharing an id count once. Without items nothing is contaminated.
    """
    passages = F.col("passages")
    return find_passages(docs.select("doc_id", "text"), benchmark, window).select(
        "doc_id", passages["n_words"].alias("n_words"), hit_words(passages).alias("n_hit"),
        F.size(passages["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(passages["items"], ","), 256).alias("items_sha256"),
        is_contaminated(passages).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their columns unchanged.

    Documents without a text or without words stay.
    """
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"))
    return find_passages(rows, benchmark).where(~is_contaminated(F.col("passages"))).select("row.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark every document by the benchmark passages it holds."""
    return mark_contamination(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
