"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens. Where both end a token at the same
byte, the text falls into groups that cover the same bytes; inside a group the
tokens whose bytes overlap are linked. The ends are met by galloping: every end of
the shorter list strides through the longer one, doubling its stride until it has
passed, and then halves the gap. Equal ends cut the groups, and the difference of
two neighbouring ranks is the range of tokens that one token overlaps.

Over a whole corpus the links show which tokens stand for each other, to move token
statistics or embeddings from one vocabulary to the other.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverline.llm.text import some_texts
from hoverline.llm.token_counts import tokenizer_file
from hoverline.session import materialize, ship_package
from hoverline.sources.tables import load

#: How a byte-level vocabulary of this family splits a text before merging.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The word mark of a piece vocabulary, standing for a space.
MARK = "▁"
WIDE_SPACE = re.compile(r" \s")
#: Words kept by a worker with their ids, some 250 bytes each; beyond that it starts anew.
MAX_KEPT = 300_000
#: The most frequent pairs, looked up in every task; rarer ones are joined. 13 bytes each.
KNOWN_PAIRS = 500_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TwoTokenizers:
    """Ids of both tokenizers for a space and a text, and the bytes of their tokens."""

    def __init__(self, byte_level: str, pieces: bytes):
        import sentencepiece
        import tiktoken

        model = json.loads(byte_level)["model"]
        ids, place = model["vocab"], byte_characters()
        merged = [m if isinstance(m, str) else " ".join(m) for m in model["merges"]]
        order = [ids[m.replace(" ", "")] for m in merged]
        if order != sorted(order):
            raise ValueError("the vocabulary's ids are not in the order of its merges")
        ranks = {bytes(place[c] for c in token): i for token, i in ids.items() if all(c in place for c in token)}
        # Special strings are entries without a merge; inside a text they are plain text.
        ranks = {token: i for token, i in ranks.items() if len(token) == 1 or i <= order[-1]}
        self.bytewise = tiktoken.Encoding("byte-level", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
        self.piecewise = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        named = [self.piecewise.id_to_piece(i) for i in range(self.piecewise.get_piece_size())]
        self.pieces = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p)
                       else p.replace(MARK, " ").encode() for p in named]
        # Then merges never cross from a word into the space behind it, and words can be encoded alone.
        self.by_word = not any(re.search(f"[^{MARK}]{MARK}", p) for p in named)
        self.lengths = [np.zeros(max(ids.values()) + 1, np.int64), np.array([len(p) for p in self.pieces])]
        for token, i in ranks.items():
            self.lengths[0][i] = len(token)
        self.sizes = [len(n) for n in self.lengths]
        self.kept: tuple[dict[str, bytes], dict[str, bytes]] = {}, {}

    def _encode(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """Both tokenizers' ids of each text, as packed 32-bit numbers."""
        for text, pieces in zip(texts, self.piecewise.encode(texts, num_threads=1), strict=True):
            yield (np.array(self.bytewise.encode_ordinary(f" {text}"), "<u4").tobytes(),
                   np.array(pieces, "<u4").tobytes())

    def _encode_words(self, words: list[str]) -> list[list[bytes]]:
        """Both tokenizers' ids of each word, read as one text and cut behind each word."""
        ends = np.cumsum([len(word.encode()) + 1 for word in words])
        result = []
        for packed, lengths in zip(next(self._encode([" ".join(words)])), self.lengths, strict=True):
            token_ends = np.cumsum(lengths[np.frombuffer(packed, "<u4")])
            cuts = np.searchsorted(token_ends, ends)
            if len(words) and (cuts[-1] == len(token_ends) or (token_ends[cuts] != ends).any()):
                # Some pieces stand for other characters than the text has.
                return [list(side) for side in zip(*self._encode(words), strict=True)]
            cuts = [0, *(4 * cuts + 4).tolist()]
            result.append([packed[i:j] for i, j in zip(cuts, cuts[1:], strict=False)])
        return result

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of a space and each text; none where the tokens do not spell the text.

        Words between single spaces are encoded once and kept. A text with other white
        space behind a space is encoded whole, since such runs are tokens of their own.
        """
        split = [text.split(" ") for text in texts]
        apart = [self.by_word and "" not in words and not WIDE_SPACE.search(text)
                 for text, words in zip(texts, split, strict=True)]
        first, second = self.kept
        if len(first) > MAX_KEPT:
            first.clear()
            second.clear()
        new = list({word for words, each in zip(split, apart, strict=True) if each for word in words}.difference(first))
        for kept, found in zip(self.kept, self._encode_words(new), strict=True):
            kept.update(zip(new, found, strict=True))
        for text, words, each in zip(texts, split, apart, strict=True):
            if each:
                found = b"".join([first[w] for w in words]), b"".join([second[w] for w in words])
            else:
                found = next(self._encode([text])) if text else (b"", b"")
            a, b = (np.frombuffer(ids, "<u4") for ids in found)
            # The byte-level tokens always spell the text; pieces may stand for other characters.
            if b"".join([self.pieces[i] for i in b.tolist()]) != f" {text}".encode():
                a = b = a[:0]
            yield a, b


def gallop(ends: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """For each of ``ends`` the place of the first end in ``longer`` that is not smaller.

    Both lists rise and close at the same byte. All ends search in step, each from
    its proportional place.
    """
    high = np.arange(len(ends)) * len(longer) // max(1, len(ends))
    low, stride = high - 1, 1  # longer[low] < end <= longer[high] once both have settled
    while True:
        early, late = (low >= 0) & (longer[low] >= ends), longer[high] < ends
        if not (early.any() or late.any()):
            break
        low = np.where(early, np.maximum(low - stride, -1), low)
        high = np.where(late, np.minimum(high + stride, len(longer) - 1), high)
        stride *= 2
    while (high - low > 1).any():
        middle = (low + high) // 2
        below = longer[middle] < ends
        settled = high - low <= 1
        low, high = np.where(below & ~settled, middle, low), np.where(below | settled, high, middle)
    return high


def align(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of one text from the byte ends of its tokens.

    Returns the number of A and of B tokens up to the end of each group, and the
    positions of the A and the B token of every link.
    """
    swapped = len(a_ends) > len(b_ends)
    short, long = (b_ends, a_ends) if swapped else (a_ends, b_ends)
    last = gallop(short, long)
    common = long[last] == short
    first = np.concatenate([[0], (last + common)[:-1]])
    spans = last - first + 1
    one = np.repeat(np.arange(len(short)), spans)
    other = np.arange(spans.sum()) - np.repeat(np.cumsum(spans) - spans, spans) + np.repeat(first, spans)
    cuts = np.flatnonzero(common) + 1, last[common] + 1
    return (*cuts[::-1], other, one) if swapped else (*cuts, one, other)


def spell_groups(a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> bytes:
    """The groups as text: ``a1,a2|b1;a3|b2,b3`` with decimal ids."""
    place_a = np.arange(len(a)) + np.concatenate([[0], b_cuts])[np.searchsorted(a_cuts, np.arange(len(a)), "right")]
    place_b = np.arange(len(b)) + a_cuts[np.searchsorted(b_cuts, np.arange(len(b)), "right")]
    ids = np.empty(len(a) + len(b), np.int64)
    ids[place_a], ids[place_b] = a, b
    width = len(str(ids.max()))
    text = np.zeros((len(ids), width + 1), np.uint8)
    for column in range(width):
        power = 10 ** (width - 1 - column)
        text[:, column] = np.where((ids >= power) | (power == 1), ids // power % 10 + ord("0"), 0)
    text[:, width] = ord(",")
    text[place_a[a_cuts - 1], width] = ord("|")
    text[place_b[b_cuts - 1], width] = ord(";")
    return text[text > 0].tobytes()[:-1]


_LOADED: dict[int, TwoTokenizers] = {}


def worker_tokenizers(files: tuple[str, bytes]) -> TwoTokenizers:
    """This worker's tokenizers with the words they have met, over all its tasks."""
    key = hash(files)
    if key not in _LOADED:
        _LOADED[key] = TwoTokenizers(*files)
    return _LOADED[key]


def link_tokens(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """Tokens, groups and linked id pairs of each text.

    A pair is the A id times ``B's vocabulary size`` plus the B id; ``pairs`` holds
    each once, ``times`` how many links it has.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))
    schema = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
              "pairs array<bigint>, times array<int>")

    def measures(tokens: TwoTokenizers, a: np.ndarray, b: np.ndarray) -> tuple:
        if not len(a):
            return 0, 0, 0, 0, "", [], []
        a_ends, b_ends = np.cumsum(tokens.lengths[0][a]), np.cumsum(tokens.lengths[1][b])
        a_cuts, b_cuts, linked_a, linked_b = align(a_ends, b_ends)
        pairs, times = np.unique(a[linked_a].astype(np.int64) * tokens.sizes[1] + b[linked_b], return_counts=True)
        digest = hashlib.sha256(spell_groups(a, b, a_cuts, b_cuts)).hexdigest()
        return len(a), len(b), len(a_cuts), len(linked_a), digest, pairs, times.astype(np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = worker_tokenizers(shared.value)
        for batch in batches:
            ids, start = batch.column("doc_id"), 0
            for texts in some_texts(batch.column("text")):
                rows = [measures(tokens, a, b) for a, b in tokens.encode([t or "" for t in texts])]
                n_a, n_b, n_groups, n_links, digests, pairs, times = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(start, len(texts)), *(pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups, n_links)),
                     pa.array(digests), pa.array(pairs, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int32()))],
                    names=[part.split()[0] for part in schema.split(", ")])
                start += len(texts)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pair_counts(linked: DataFrame, b_size: int) -> DataFrame:
    """``pair``, the ``docs`` that hold it, and whether no pair of its A id has more (``best``)."""
    counts = linked.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs")) \
        .withColumn("a", F.floor(F.col("pair") / b_size))
    highest = counts.groupBy("a").agg(F.max("docs").alias("highest"))
    return counts.join(highest, "a").select("pair", "docs", (F.col("docs") == F.col("highest")).alias("best"))


def align_tokens(docs: DataFrame, byte_level: str, pieces: bytes, known_pairs: int = KNOWN_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers meet in each document, and how common its links are.

    ``byte_level`` is the JSON text of a byte-level BPE tokenizer (A), ``pieces`` a
    piece model with byte fallback (B). Per row of ``docs``: ``n_a``, ``n_b``,
    ``n_groups``, ``n_links``, ``n_best`` (links whose pair is in the most documents
    of all pairs of its A id), ``count_sum`` (documents holding the pair, summed over
    links) and ``groups_sha256``. Null and empty texts, and texts that the pieces
    cannot spell, have zeros and an empty digest. Rows are judged one by one, so
    repeated rows and ids give equal results and each counts as a document.

    The links are stored once. Counts of the ``known_pairs`` most frequent pairs go
    to every task; the few others a document holds are joined.
    """
    spark = docs.sparkSession
    b_size = TwoTokenizers(byte_level, pieces).sizes[1]
    linked = materialize(link_tokens(docs, byte_level, pieces)
                         .withColumn("row", F.monotonically_increasing_id()), "token-links")
    counts = materialize(pair_counts(linked, b_size), "token-pairs")
    known = counts.orderBy(F.desc("docs"), "pair").limit(known_pairs).toArrow().sort_by("pair")
    shared = spark.sparkContext.broadcast([known.column(c).to_numpy() for c in ("pair", "docs", "best")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, docs, best = shared.value
        for batch in batches:
            held, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
            flat, sizes = held.flatten().to_numpy(), held.value_lengths().to_numpy()
            at = np.minimum(np.searchsorted(pairs, flat), max(0, len(pairs) - 1))
            found = pairs[at] == flat if len(pairs) else np.zeros(len(flat), bool)
            ends = np.cumsum(sizes)

            def per_row(values: np.ndarray) -> np.ndarray:
                total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
                return total[ends] - total[ends - sizes]

            at = at[found]
            links = np.zeros((2, len(flat)), np.int64)
            links[:, found] = times[found] * best[at], times[found] * docs[at]
            rest = np.concatenate([[0], np.cumsum(per_row(~found))]).astype(np.int32)
            left = [pa.ListArray.from_arrays(rest, pa.array(v[~found])) for v in (flat, times)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in own), *(pa.array(per_row(n)) for n in links), *left],
                names=[*own, "n_best", "count_sum", "pairs", "times"])

    own = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    marked = linked.mapInArrow(run, (
        "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
        "n_best bigint, count_sum bigint, pairs array<bigint>, times array<int>"))
    if known.num_rows == known_pairs:
        rare = marked.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("one")) \
            .select("row", F.col("one.pairs").alias("pair"), F.col("one.times").alias("times")) \
            .join(counts, "pair").groupBy("row").agg(
                F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"),
                F.sum(F.col("docs") * F.col("times")).alias("rare_sum"))
        marked = marked.join(rare, "row", "left").withColumns({
            "n_best": F.col("n_best") + F.coalesce("rare_best", F.lit(0)),
            "count_sum": F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))})
    return marked.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of a byte-level and a piece vocabulary in every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    return align_tokens(load(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), pieces)
