"""All names, numbers and addresses here are made up for the tests."""

import random
import re
import time

from hoverline.llm import personal_data
from tests.llm.rows import documents

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    """The settled kinds by the plain patterns and checks."""
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            numbers = [int(c) for c in m[0] if c in "0123456789"]
            doubled = [n if i % 2 == 0 else sum(divmod(2 * n, 10)) for i, n in enumerate(numbers[::-1])]
            if {"email": lambda: True, "ip": lambda: max(map(int, m[0].split("."))) <= 255,
                "card": lambda: 16 <= len(numbers) <= 19 and sum(doubled) % 10 == 0,
                "phone": lambda: 8 <= len(numbers) <= 15}[kind]():
                yield kind, *m.span()


def test_settled_kinds_match_plain_patterns():
    rng = random.Random(4)
    parts = ["a", "b.c", "@", ".", "-", "_", "+", " ", "(", ")", "1", "25", "256", "0001", "4808875255130719", "é", "x@y.z",
             "10.0.0.1", "+1 (524) 555-7373", "\n", "4111 1111 1111 1111", "٣"]
    for _ in range(6000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 14)))
        found = [s[:3] for s in personal_data.find_spans(text) if s[0] in personal_data.BASE]
        assert found == list(plain_spans(text)), text


def test_context_decides():
    kinds = lambda text: [kind for kind, *_ in personal_data.find_spans(text)]
    assert kinds("Bank: GB82 WEST 1234 5698 7654 32.") == ["account"]
    assert kinds("Bank: GB83 WEST 1234 5698 7654 32.") == []
    assert kinds("Please call (524) 555-7373 today") == ["local_phone"]
    assert kinds("It scored 524 555-7373 in the table") == []
    assert kinds("call +1 (524) 555-7373 today") == ["phone"]
    score = lambda text: personal_data.find_spans(text)[0][3]
    assert score("server 10.2.3.4") > score("it is 10.2.3.4") > score("version 10.2.3.4")


def test_long_runs_are_read_once():
    start = time.perf_counter()
    for run in ("x", "7", "7.", "x.", "+1 ", "a@", "+", "A1"):
        personal_data.find_spans(run * 300_000)
    assert time.perf_counter() - start < 30


def test_odd_rows_and_masking(spark):
    texts = [None, "", "none", "me@example.org, 10.0.0.1", "é me@example.org"]
    docs = documents(spark, texts)
    found = personal_data.find_personal_data(docs)
    assert found.columns == [c for c in docs.columns if c != "text"] + ["personal_data"]
    spans = {r.score: [(s.kind, s.start, s.end) for s in r.personal_data] for r in found.collect()}
    assert spans == {0: [], 1: [], 2: [], 3: [("email", 0, 14), ("ip", 16, 24)], 4: [("email", 2, 16)]}
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert {r.score: r.text for r in masked.collect()} == dict(enumerate([None, "", "none", "<email>, <ip>", "é <email>"]))
    assert personal_data.find_personal_data(documents(spark, [])).collect() == []
