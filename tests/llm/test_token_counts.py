from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hoverline.llm.token_counts import PieceCounts, count_tokens, document_token_counts, tokenizer_file
from tests.llm.rows import ODD_TEXTS, documents

DEFINITION = tokenizer_file("byte_bpe_50k.json")
WHOLE = Tokenizer.from_str(DEFINITION)
COUNTS = PieceCounts(DEFINITION)


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=" \n\t\r\x0b\x1c\x1f\x85\xa0  　​aB1'st.,é漢́", max_size=25))
def test_sum_of_units_equals_whole_encoding(text):
    assert COUNTS.count(text) == len(WHOLE.encode(text, add_special_tokens=False).ids)


def test_odd_rows(spark):
    by_id = {i if i != 3 else None: t or "" for i, t in enumerate(ODD_TEXTS)}
    rows = count_tokens(documents(spark), DEFINITION).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for row in rows:
        text = by_id[row.doc_id]
        assert row.n_bytes == len(text.encode())
        assert row.n_tokens == len(WHOLE.encode(text, add_special_tokens=False).ids)
    assert count_tokens(documents(spark, []), DEFINITION).count() == 0


def test_stored_documents(spark, sf_small):
    texts = dict(spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect())
    for row in document_token_counts(spark, sf_small).collect():
        assert row.n_tokens == len(WHOLE.encode(texts[row.doc_id], add_special_tokens=False).ids)
        assert row.over_limit == (row.n_tokens > 1024)
