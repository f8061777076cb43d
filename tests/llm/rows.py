"""Small invented texts that the operator tests share."""

import random

SYLLABLES = "ka lo mi ra te shu ben dor fel gant hul ist".split()


def prose(seed: int, n_words: int) -> str:
    """Invented sentences; equal seeds give equal texts."""
    rng = random.Random(seed)
    out = []
    for i in range(n_words):
        word = "".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4)))
        out.append((word.capitalize() if i % 9 == 0 else word) + ("." if i % 9 == 8 else ""))
    return " ".join(out)


#: Made-up awkward rows: missing, empty, blank, odd spaces, long, repeated.
ODD_TEXTS = [
    None, "", " \t\r\n\x0b\f ", "one", "A b \x1cc\x85d", "  two   spaces\n\n\nand lines \n",
    "café K İstanbul ΣΣ", "\U0001f600 à́   x",
    "it's they're <|endoftext|>  <|endoftext|> end", "same line\nsame line\nsame line",
    "a b c d e a b c d e", prose(1, 40), prose(1, 40), prose(2, 30000), "x" * 5000, "a " * 3000,
]


def documents(spark, texts=ODD_TEXTS):
    """A documents table with a clashing extra column and a null and a repeated id."""
    rows = [(i if i != 3 else None, t, [None, "en", "de"][i % 3], [None, "s1", "s2", "s3"][i % 4],
             None if t is None else len(t), i) for i, t in enumerate(texts)]
    if rows:
        rows.append(rows[-1])
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, n_chars int, score int")
