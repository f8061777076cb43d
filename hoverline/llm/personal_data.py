"""Find personal data in texts: patterns propose, checksums confirm, context weighs.

A regular expression proposes spans of each kind. A validator then looks at what the
expression cannot: the Luhn digit of a payment card, the mod-97 remainder of a bank
account, the range of an address part. What is left has a score by kind, raised by
words nearby that announce such data and lowered by words that announce something
else. Kinds that a text form alone settles are always reported; the others need
their context.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverline.llm.text import map_texts
from hoverline.sources.tables import load

#: Characters on both sides of a span in which context words count.
NEARBY = 40
#: Spans that need context are reported from this score.
REPORTED = 0.5
#: What one announcing word adds, and one misleading word takes away.
CONTEXT = 0.3


def digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def luhn(text: str) -> bool:
    """Whether the digits pass the checksum of payment cards."""
    doubled = [int(c) * (2 if i % 2 else 1) for i, c in enumerate(reversed(digits(text)))]
    return sum(n - 9 if n > 9 else n for n in doubled) % 10 == 0


def mod_97(text: str) -> bool:
    """Whether an account number leaves the remainder 1, its first four characters moved behind."""
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


class Kind(NamedTuple):
    """One kind of data. ``score`` is that of a valid span without context."""

    name: str
    pattern: re.Pattern
    valid: Callable[[str], bool]
    score: float
    always: bool
    announced_by: re.Pattern
    misleading: re.Pattern = re.compile(r"(?!)")
    #: Text that every match holds; texts without it are not searched.
    needs: str = ""


def _words(*words: str) -> re.Pattern:
    return re.compile(rf"\b(?:{'|'.join(words)})\b", re.I)


_CALL = _words("call", "cell", "contact", "fax", "mobile", "phone", "tel", "telephone", "téléphone", "telefon",
               "teléfono", "whatsapp")
#: A run of name characters or digits starts once, so that long runs are read a single time.
KINDS = (
    Kind("email", re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
         lambda text: True, 0.9, True, _words("contact", "e-?mail", "mail", "write to"), needs="@"),
    Kind("ip", re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
         lambda text: all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in text.split(".")),
         0.6, True, _words("address", "host", "ip", "server"), _words("release", "section", "v", "version"), "."),
    Kind("card", re.compile(r"[0-9](?:[ -]?[0-9])++"), lambda text: 16 <= len(digits(text)) <= 19 and luhn(text),
         0.7, True, _words("card", "credit", "debit", "karte", "mastercard", "tarjeta", "visa")),
    Kind("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), lambda text: 8 <= len(digits(text)) <= 15,
         0.7, True, _CALL, needs="+"),
    Kind("account", re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
         lambda text: 15 <= len(text.replace(" ", "")) <= 34 and mod_97(text),
         0.8, False, _words("account", "bank", "iban", "konto")),
    Kind("local_phone", re.compile(r"(?<![0-9+] )(?<![0-9+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ /-])[0-9]{3,4}[ -][0-9]{3,4}(?![0-9-])"),
         lambda text: 8 <= len(digits(text)) <= 12, 0.3, False, _CALL),
)
#: Only these are told apart by their form alone.
BASE = tuple(kind.name for kind in KINDS if kind.always)


def matches(kind: Kind, text: str) -> Iterator[re.Match]:
    """The kind's matches from left to right, none overlapping.

    The patterns look behind to skip the inside of a run. Right behind a match a new
    one may still start there, so that place is tried on its own.
    """
    tail = _TAILS[kind.name]
    match = kind.pattern.search(text) if kind.needs in text else None
    while match:
        yield match
        match = tail.match(text, match.end()) or kind.pattern.search(text, match.end())


#: The patterns without a leading look-behind.
_TAILS = {kind.name: re.compile(re.sub(r"^(?:\(\?<![^)]*\))+", "", kind.pattern.pattern)) for kind in KINDS}


def score(kind: Kind, text: str, start: int, end: int) -> float:
    """Confidence from 0 to 1 in a valid span, by the words around it."""
    before, behind = text[max(0, start - NEARBY):start], text[end:end + NEARBY]
    value = kind.score
    for words, change in ((kind.announced_by, CONTEXT), (kind.misleading, -CONTEXT)):
        if words.search(before) or words.search(behind):
            value += change
    return round(min(1.0, max(0.0, value)), 2)


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of the personal data in a text, by kind, then by place.

    A span that needs context is left out where a settled one overlaps it.
    """
    spans = []
    for kind in KINDS if text else ():
        for match in matches(kind, text):
            start, end = match.span()
            if not kind.valid(match[0]):
                continue
            value = score(kind, text, start, end)
            if kind.always or (value >= REPORTED and not any(s < end and start < e for _, s, e, _ in spans)):
                spans.append((kind.name, start, end, value))
    return spans


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``personal_data``: kind, start, end (exclusive) and score of each span.

    Positions count code points. Null and empty texts have no spans. Other columns,
    repeated rows and ids are passed on as they are; the text is dropped.
    """
    return map_texts(docs, lambda texts: {"personal_data": [
        [dict(zip(("kind", "start", "end", "score"), span, strict=True)) for span in find_spans(t)] for t in texts]},
        "personal_data array<struct<kind:string,start:bigint,end:bigint,score:double>>", text)


def mask_text(text: str | None) -> str | None:
    """The text with every span replaced by its kind, such as ``<email>``."""
    parts, at = [], 0
    for kind, start, end, _ in sorted(find_spans(text), key=lambda span: (span[1], -span[2])):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with personal data masked in their texts, all columns kept in order."""
    copied = docs.withColumn("__unmasked", F.col(f"`{text}`")).drop(text)
    return map_texts(copied, lambda texts: {text: [mask_text(t) for t in texts]},
                     f"{text} string", "__unmasked").select(*[f"`{c}`" for c in docs.columns])


def listed(spans: list[tuple]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end, _ in spans)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    def columns(texts: list) -> dict[str, list]:
        found = [find_spans(t) for t in texts]
        base = [[span for span in spans if span[0] in BASE] for spans in found]
        return {**{f"n_{name}": [sum(s[0] == name for s in spans) for spans in base] for name in BASE},
                "base_sha256": [hashlib.sha256(listed(spans).encode()).hexdigest() for spans in base],
                "spans": [listed(spans) for spans in found]}

    return map_texts(load(spark, data_dir, "documents").select("doc_id", "text"), columns,
                     "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string")
