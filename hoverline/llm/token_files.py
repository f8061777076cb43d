"""Token files: a corpus as one sequence of token ids in compressed binary files.

A file holds whole documents in id order, in segments of some million tokens. A
segment's tokens lie in blocks of 128 coded by patched frame of reference: the block's minimum is subtracted, the rest is packed at
the width that fits 90 % of the values, and the bits that do not fit are kept in an
exception list. An index gives the byte where each block starts, so a reader can
unpack any stretch alone.

Layout of a segment: a big-endian header (``HEADER``), the arrays listed in ``arrays``
in little-endian order and the packed blocks. A file is its segments in turn and a line
feed. Files lie in folders named for their place in the corpus and their number of
tokens, so a reader learns where each file starts from the listing alone.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoverline.llm.token_alignment import byte_characters
from hoverline.llm.token_counts import tokenizer_file
from hoverline.session import materialize, ship_package, temporary_dir
from hoverline.sources.tables import load

BLOCK = 128
FITTING = 0.9
END_ID = 1
#: A segment, and a file, is closed at the first document end after this many tokens.
#: A full file has over 100 MB.
SEGMENT_TOKENS = 1_000_000
FILE_TOKENS = 64_000_000
#: Text that makes about one file; a small corpus is spread over the cores instead.
FILE_TEXT_BYTES = 256 << 20
TASK_TEXT_BYTES = 8 << 20
#: Text whose words are looked up together.
GROUP_BYTES = 4 << 20
#: The end of a word and the mark that closes it. The tokenizer always parts them; an
#: apostrophe may start a piece of its own, so it is left to the tokenizer.
CLOSED_WORD = r"([a-z0-9ß-öø-ÿ])([!-&(-/:-@\[-`{-~])"
#: A word that is one pre-token and that lower-casing alone normalizes.
LETTERS = re.compile("[a-zÀ-ÖØ-öø-ÿ]+")
#: Encoded words kept by a worker, some 170 bytes each; beyond that it forgets the older half.
MAX_KEPT = 400_000

#: Magic, tokens, documents, exceptions.
HEADER = struct.Struct(">4sQQQ")
MAGIC = b"PFR2"


def arrays(n_docs: int, n_blocks: int, n_exceptions: int) -> list[tuple[str, int]]:
    """Type and length of the arrays behind the header."""
    return [("<i8", n_docs), ("u1", n_docs), ("<u4", n_docs),  # ids, whether known, tokens
            ("<u4", n_blocks), ("u1", n_blocks), ("<u8", n_blocks),  # minimum, width, start
            ("<u8", n_exceptions), ("<u4", n_exceptions)]  # place, high bits


def _lane(width: int) -> int:
    """Bits of the machine type that holds a packed value."""
    return 16 if width <= 16 else 32


def _repack(values: np.ndarray, width: int) -> np.ndarray:
    """The low ``width`` bits of each value in rows of a block, as bytes."""
    lane = _lane(width)
    lanes = values.astype(f"<u{lane // 8}").view(np.uint8)
    if width == lane:
        return lanes
    bits = np.unpackbits(lanes, axis=1, bitorder="little").reshape(-1, BLOCK, lane)
    return np.packbits(bits[:, :, :width].reshape(len(values), -1), axis=1, bitorder="little")


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    lane = _lane(width)
    if width < lane:
        bits = np.zeros((len(packed), BLOCK, lane), np.uint8)
        bits[:, :, :width] = np.unpackbits(packed, axis=1, bitorder="little").reshape(-1, BLOCK, width)
        packed = np.packbits(bits.reshape(len(packed), -1), axis=1, bitorder="little")
    return packed.view(f"<u{lane // 8}")


def _by_width(widths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of equal width, some thousands at a time."""
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        for i in range(0, len(rows), 4096):
            yield int(width), rows[i:i + 4096]


def pack_segment(ids: np.ndarray, doc_ids: list, sizes: list) -> bytes:
    """One segment from the token ids of whole documents."""
    n_blocks = -(-len(ids) // BLOCK)
    values = np.pad(ids.astype("<u4"), (0, n_blocks * BLOCK - len(ids)), mode="edge").reshape(-1, BLOCK)
    low = values.min(axis=1)
    values -= low[:, None]
    rank = int(FITTING * (BLOCK - 1))
    fitting = np.partition(values, rank, axis=1)[:, rank]
    widths = np.ceil(np.log2(fitting.astype(float) + 1)).astype(np.uint8)
    high = values >> np.minimum(widths, 31).astype(np.uint32)[:, None]
    high[widths == 32] = 0
    high = high.ravel()
    places = np.flatnonzero(high)
    lengths = widths.astype(np.uint64) * (BLOCK // 8)
    starts = np.cumsum(lengths) - lengths
    packed = np.zeros(int(lengths.sum()), np.uint8)
    for width, rows in _by_width(widths):
        if width:
            at = starts[rows].astype(np.int64)[:, None] + np.arange(width * BLOCK // 8)
            packed[at] = _repack(values[rows], width)
    known = [d is not None for d in doc_ids]
    parts = ([d or 0 for d in doc_ids], known, sizes, low, widths, starts, places, high[places])
    kinds = arrays(len(doc_ids), n_blocks, len(places))
    return b"".join([
        HEADER.pack(MAGIC, len(ids), len(doc_ids), len(places)),
        *[np.asarray(part).astype(kind).tobytes() for part, (kind, _) in zip(parts, kinds, strict=True)],
        packed.tobytes()])


def unpack_file(content: bytes) -> Iterator[tuple[np.ndarray, list, np.ndarray]]:
    """Token ids, document ids and tokens per document of each segment of a file."""
    at = 0
    while at < len(content) - 1:
        *segment, at = unpack_segment(content, at)
        yield tuple(segment)


def unpack_segment(content: bytes, at: int) -> tuple[np.ndarray, list, np.ndarray, int]:
    """The segment that starts at a byte of the file, and the byte behind it."""
    magic, n_tokens, n_docs, n_exceptions = HEADER.unpack_from(content, at)
    if magic != MAGIC:
        raise ValueError("not a token file")
    at, read = at + HEADER.size, []
    for kind, length in arrays(n_docs, -(-n_tokens // BLOCK), n_exceptions):
        read.append(np.frombuffer(content, kind, length, at))
        at += read[-1].nbytes
    doc_ids, known, sizes, low, widths, starts, places, high = read
    packed = np.frombuffer(content, np.uint8, int(widths.sum(dtype=np.int64)) * BLOCK // 8, at)
    values = np.zeros((len(low), BLOCK), "<u4")
    for width, rows in _by_width(widths):
        if width:
            take = starts[rows].astype(np.int64)[:, None] + np.arange(width * BLOCK // 8)
            values[rows] = _unpack(packed[take], width)
    values.ravel()[places] |= (high.astype(np.uint64) << widths[places // BLOCK]).astype(np.uint32)
    values += low[:, None]
    return (values.ravel()[:n_tokens],
            [int(d) if k else None for d, k in zip(doc_ids, known, strict=True)], sizes, at + packed.nbytes)


class WordIds:
    """Token ids of texts, made from the ids of their words, which are kept.

    Holds for tokenizers that lower-case, drop white space and mark the ends of words:
    there a text's ids are those of its words in turn.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [token.content.lower() for token in added]
        #: The same merges for words in byte-level characters, with a space between them.
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.characters = {byte: character for character, byte in byte_characters().items()} | {ord(" "): " "}
        #: Whether a token ends a word.
        self.last = np.zeros(self.merges.get_vocab_size(), bool)
        suffix = self.merges.model.end_of_word_suffix
        self.last[[i for token, i in self.merges.get_vocab().items() if token.endswith(suffix)]] = True
        self.kept: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def letters_encoded(self, words: list[bytes]) -> Iterator[bytes]:
        """Ids of each of some lower-case words of letters, encoded together."""
        text = b" ".join(words).decode("latin-1").translate(self.characters)
        ids = np.array(self.merges.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        stops = 4 * np.flatnonzero(self.last[ids]) + 4
        joined = ids.tobytes()
        return (joined[start:stop] for start, stop in pairwise([0, *stops.tolist()]))

    def learn(self, words: list[bytes]) -> None:
        """Keep the ids of words that are new or were met long ago."""
        letters, lowered = [], []
        for word in words:
            text = word.decode()
            if word in self.older:
                self.kept[word] = self.older[word]
            elif LETTERS.fullmatch(text):
                letters.append(word)
                lowered.append(word if word.isascii() else text.lower().encode())
            else:
                self.kept[word] = self.encoded(text)
        if letters:
            self.kept.update(zip(letters, self.letters_encoded(lowered), strict=True))

    def of_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word. Words not met for long are forgotten."""
        if len(self.kept) >= MAX_KEPT // 2:
            self.older, self.kept = self.kept, {}
        found = list(map(self.kept.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        self.learn([words[i] for i in missing])
        for i in missing:
            found[i] = self.kept[words[i]]
        return found

    def of_texts(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text as little-endian bytes; a null text has none."""
        texts = texts.fill_null("")
        group = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // GROUP_BYTES
        starts = [*np.flatnonzero(np.diff(group, prepend=-1)).tolist(), len(texts)]
        for start, stop in pairwise(starts):
            yield from self._of_group(texts.slice(start, stop - start))

    def _of_group(self, texts: pa.Array) -> Iterator[bytes]:
        lowered = pc.ascii_lower(texts)
        special = [pc.match_substring(lowered, string).to_pylist() for string in self.special]
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(lowered, CLOSED_WORD, r"\1 \2"))
        words = split.flatten().dictionary_encode()
        distinct = pa.ListArray.from_arrays([0, len(words.dictionary)], words.dictionary)
        # One split is faster than an object made for each word in turn.
        ids = self.of_words(pc.binary_join(distinct, " ")[0].as_py().encode().split(b" "))
        ids = pa.array(ids, pa.large_binary()).take(words.indices)
        ends = np.append(0, np.cumsum(pc.binary_length(ids)))[split.offsets.to_numpy()].tolist()
        joined = memoryview(ids.buffers()[2] or b"")
        for text, (start, end), *found in zip(texts, pairwise(ends), *special, strict=True):
            yield self.encoded(text.as_py()) if any(found) else bytes(joined[start:end])

    def ids(self, text: str) -> bytes:
        """Ids of one text."""
        return next(self.of_texts(pa.array([text])))


_WORDS: dict[int, WordIds] = {}


def worker_words(definition: str) -> WordIds:
    """The words that this worker has encoded so far, over all its tasks."""
    key = hash(definition)
    if key not in _WORDS:
        _WORDS[key] = WordIds(definition)
    return _WORDS[key]


def forget_words() -> None:
    """Free the words of this worker, which writes no more for now."""
    _WORDS.clear()


def write_token_files(docs: DataFrame, definition: str, folder: str) -> None:
    """Write the documents' token ids in ascending ``doc_id`` order to a new folder.

    Ids come from the tokenizer whose JSON text is ``definition``; each document ends
    with ``END_ID``. A null text is an empty document, a null id comes first, rows
    with equal ids stand in the order of their texts' hashes, so that no id is too
    frequent for one task. Files are committed by Spark's own writer, so a lost or
    repeated task leaves no double.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(definition)
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, partition, number = worker_words(shared.value), TaskContext.get().partitionId(), 0
        held, doc_ids, sizes, total = [], [], [], 0
        segments, written = [], 0
        for batch in _with_end(batches):
            rows = [] if batch is None else zip(
                batch.column("doc_id").to_pylist(), words.of_texts(batch.column("text")), strict=True)
            for doc_id, ids in rows:
                held.append(ids + end)
                doc_ids.append(doc_id)
                sizes.append(len(held[-1]) // 4)
                total += sizes[-1]
                if total >= SEGMENT_TOKENS:
                    segments.append(_segment(held, doc_ids, sizes))
                    written += total
                    held, doc_ids, sizes, total = [], [], [], 0
                if written >= FILE_TOKENS:
                    yield _file(partition, number, written, segments)
                    segments, written, number = [], 0, number + 1
            if batch is None and (held or segments):
                segments += [_segment(held, doc_ids, sizes)] if held else []
                yield _file(partition, number, written + total, segments)

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    spread = min(16 * spark.sparkContext.defaultParallelism, size // TASK_TEXT_BYTES)
    order = ["doc_id", F.xxhash64("text"), "text"]
    ordered = docs.select("doc_id", "text") \
        .repartitionByRange(max(1, spread, -(-size // FILE_TEXT_BYTES)), *order[:2]).sortWithinPartitions(*order)
    files = ordered.mapInArrow(run, "part int, number int, tokens bigint, content binary")
    files.withColumn("content", F.col("content").cast("string")) \
        .write.partitionBy("part", "number", "tokens").text(folder)


def _segment(held: list, doc_ids: list, sizes: list) -> bytes:
    return pack_segment(np.frombuffer(b"".join(held), "<u4"), doc_ids, sizes)


def _file(part: int, number: int, tokens: int, segments: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([tokens], pa.int64()),
         pa.array([b"".join(segments)], pa.binary())], names=["part", "number", "tokens", "content"])


def _with_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


READ = "path string, doc_id bigint, start bigint, n_tokens bigint, ids binary"


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of a folder of token files: ``path`` of its file, ``doc_id``, ``start``
    (tokens of all documents before it), ``n_tokens`` and the ids as ``ids``
    (little-endian 32-bit)."""
    files = spark.read.format("binaryFile").load(folder).where("length > 0")
    if "tokens" not in files.columns:  # nothing was written
        return spark.createDataFrame([], READ)
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file from the listing alone, stored so that Spark knows its size.
    firsts = materialize(files.select("part", "number", F.coalesce(
        F.sum("tokens").over(before), F.lit(0)).cast("bigint").alias("first")), "token-file-starts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        for batch in batches:
            for path, first, content in zip(*(batch.column(c) for c in ("path", "first", "content")), strict=True):
                start = first.as_py()
                for ids, doc_ids, sizes in unpack_file(content.as_py()):
                    stops = np.cumsum(sizes, dtype=np.int64)
                    for i in range(0, len(doc_ids), 1024):
                        part = slice(i, i + 1024)
                        yield pa.RecordBatch.from_arrays([
                            pa.array([path.as_py()] * len(doc_ids[part])),
                            pa.array(doc_ids[part], pa.int64()), pa.array(start + stops[part] - sizes[part]),
                            pa.array(sizes[part].astype(np.int64)),
                            pa.array([ids[b - n:b].tobytes() for b, n in zip(
                                stops[part].tolist(), sizes[part].tolist(), strict=True)], pa.binary())],
                            names=["path", "doc_id", "start", "n_tokens", "ids"])
                    start += len(ids)

    placed = files.join(F.broadcast(firsts), ["part", "number"])  # some 30 bytes a file
    return placed.select("path", "first", "content").mapInArrow(run, READ)


def tokenize_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the documents to new token files and return what the files hold.

    ``folder`` must not exist yet. Without one the files are removed when the
    application ends. An empty or null text is a document of the end mark alone.
    """
    folder = folder or f"{temporary_dir(docs.sparkSession, 'token-files')}/files"
    write_token_files(docs, tokenizer_file("word_bpe_49k.json"), folder)
    return read_token_files(docs.sparkSession, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the corpus' token files."""
    return tokenize_documents(load(spark, data_dir, "documents"))
