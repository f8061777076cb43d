import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hoverline.llm import token_files
from hoverline.llm.token_counts import tokenizer_file
from hoverline.llm.token_files import (
    WordIds, document_token_files, pack_segment, read_token_files, unpack_file, write_token_files)
from tests.llm.rows import ODD_TEXTS, documents, prose

DEFINITION = tokenizer_file("word_bpe_49k.json")
WHOLE = Tokenizer.from_str(DEFINITION)
WORDS = WordIds(DEFINITION)


def ids_of(text):
    return WHOLE.encode(text or "", add_special_tokens=False).ids + [1]


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=" \n\t\r\x0b\x1c\x85\xa0　aBK1'st.,éÉ漢́Σİ<|", max_size=25))
def test_words_in_turn_equal_whole_encoding(text):
    assert np.frombuffer(WORDS.ids(text), "<u4").tolist() == ids_of(text)[:-1]


@pytest.mark.parametrize("group_bytes", [1, 300, 1 << 20])
def test_batches_equal_whole_encoding(monkeypatch, group_bytes):
    monkeypatch.setattr(token_files, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(token_files, "MAX_KEPT", 40)
    texts = [*ODD_TEXTS, *[prose(i, 30) for i in range(20)], "ÀÉß, É!! a,b.c 'sa x's; <|endoftext|>", "İ, ≠ a=\u0338b", ""]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in WordIds(DEFINITION).of_texts(pa.array(texts, pa.string()))]
    assert got == [ids_of(text)[:-1] for text in texts]


def test_each_word_is_encoded_once_while_it_recurs(monkeypatch):
    monkeypatch.setattr(token_files, "GROUP_BYTES", 1)
    monkeypatch.setattr(token_files, "MAX_KEPT", 40)
    words, calls = WordIds(DEFINITION), []
    encode = words.letters_encoded
    monkeypatch.setattr(words, "letters_encoded", lambda new: calls.append(new) or encode(new))
    rare = ["".join(chr(97 + int(digit)) for digit in str(i)) for i in range(1000, 1300)]
    list(words.of_texts(pa.array([f"often, {a} Often {b}" for a, b in zip(rare[::2], rare[1::2], strict=True)])))
    assert len(calls) == 150
    assert sum(new.count(b"often") for new in calls) == 1


@settings(max_examples=100, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 40), st.integers(0, 2**32 - 1)), min_size=1, max_size=700))
def test_file_round_trip(values):
    ids = np.array(values, np.uint32)
    sizes = [len(values) // 3, len(values) - len(values) // 3]
    segment = pack_segment(ids, [None, -7], sizes)
    read = list(unpack_file(segment * 3 + b"\n"))
    assert len(read) == 3
    for got, doc_ids, got_sizes in read:
        assert got.tolist() == values
        assert (doc_ids, got_sizes.tolist()) == ([None, -7], sizes)


@pytest.mark.parametrize("segment_tokens", [4_000_000, 50])
def test_files_hold_documents_in_order(spark, scratch, monkeypatch, segment_tokens):
    monkeypatch.setattr(token_files, "SEGMENT_TOKENS", segment_tokens)
    monkeypatch.setattr(token_files, "FILE_TOKENS", 4 * segment_tokens)
    monkeypatch.setattr(token_files, "TASK_TEXT_BYTES", 20_000)
    texts = ODD_TEXTS + [prose(i, 30) for i in range(40)] + ["<|ENDOFTEXT|> <|endoftext|>x"]
    write_token_files(documents(spark, texts).repartition(5), DEFINITION, f"{scratch}/files")
    rows = sorted(read_token_files(spark, f"{scratch}/files").collect(), key=lambda r: r.start)
    order = sorted([*range(len(texts)), len(texts) - 1], key=lambda i: (i != 3, i))
    start = 0
    assert len(rows) == len(order)
    for row, i in zip(rows, order, strict=True):
        assert (row.doc_id, row.start) == (None if i == 3 else i, start)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids_of(texts[i])
        start += row.n_tokens


def test_stored_documents(spark, sf_small):
    texts = dict(spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect())
    rows = {r.doc_id: r for r in document_token_files(spark, sf_small).collect()}
    start = 0
    for doc_id in sorted(texts):
        ids = np.array(ids_of(texts[doc_id]), "<u4")
        assert tuple(rows[doc_id][1:]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_table(spark, scratch):
    write_token_files(documents(spark, []), DEFINITION, f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").count() == 0
