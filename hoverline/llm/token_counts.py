"""Count the tokens of whole texts without making their ids.

A byte-level BPE never merges across a pre-token, so a text's count is the sum of
its pre-tokens' piece counts. Few pre-tokens are new after some thousand texts:
each distinct one is encoded once per worker, and a document only adds up its
frequencies times those counts.
"""

from __future__ import annotations

import os
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverline.llm.text import map_texts
from hoverline.sources.tables import load

#: Counts kept by a worker, some 200 bytes each; beyond that it starts anew.
MAX_KEPT = 1_000_000
#: Longest text a model takes in one piece.
TOKEN_LIMIT = 1024

#: Unicode white space, as the tokenizer's own pattern sees it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with one space before it, or white space up to there. The tokenizer may
#: split a unit further but never joins two.
UNIT = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class PieceCounts(dict):
    """Token count of each unit seen so far, filled in by the tokenizer."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [token.content for token in added]

    def __missing__(self, unit: str) -> int:
        count = len(self.tokenizer.encode(unit, add_special_tokens=False))
        if len(self) >= MAX_KEPT:
            self.clear()
        self[unit] = count
        return count

    def count(self, text: str) -> int:
        # White space beside a special string is split differently: leave those to the tokenizer.
        if any(special in text for special in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        return sum(n * self[unit] for unit, n in Counter(UNIT.findall(text)).items())


_COUNTS: dict[int, PieceCounts] = {}


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """Add ``n_tokens`` to ``doc_id`` and ``n_bytes`` of each document.

    ``definition`` is the JSON text of a byte-level BPE tokenizer. No special
    tokens are added; special strings inside a text count as the tokenizer
    reads them. A null or empty text has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def columns(texts: list) -> dict[str, list]:
        key = hash(shared.value)
        if key not in _COUNTS:
            _COUNTS[key] = PieceCounts(shared.value)
        counts = _COUNTS[key]
        return {"n_tokens": [counts.count(text or "") for text in texts]}

    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
                        .alias("n_bytes"), "text")
    return map_texts(sized, columns, "n_tokens bigint")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the model's length."""
    counted = count_tokens(load(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
