"""Line-first cleaning: judge every line, drop the failures, then judge what is left.

Web text mixes prose with menus, tables of links and notices. The rules look at
one line at a time, so a good article keeps its prose and loses only its menu; a
document goes when the failed lines held too much of its text, or when its words
are few or keep repeating. Everything is a built-in expression: no row leaves the
JVM and nothing is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverline.llm.text import WORD_BREAK, words
from hoverline.sources.tables import load

#: Marks that markup, code and decoration put in a line; prose has few of them.
SYMBOLS = "#*$%&|<>"
#: Phrases of site furniture, matched in lower-case lines.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "click here", "cookie policy",
    "enable javascript", "log in to", "privacy policy", "sign up for",
    "subscribe to our", "terms of service", "terms of use")
#: A line with more than this share of its words in such phrases is site furniture; prose
#: may mention one.
MAX_BOILERPLATE = 0.2
#: Entries of site menus. A line fails when they are most of its words.
MENU_ENTRIES = ("about", "contact", "faq", "home", "login", "menu", "register", "search", "sitemap")
#: A line fails above this share of symbols per word.
MAX_SYMBOLS_PER_WORD = 0.3
#: A line of at least this many words, all capitalised and without punctuation, is a list
#: of names or entries; a headline is shorter.
LISTED_WORDS = 15
#: So many lines in a row, each of a few words and without an end mark, are a menu or a
#: list of links in any language. A heading or a date stands among prose.
MENU_LINES = 4
MENU_LINE_WORDS = 4
#: A line with more than this share of words ending in an exclamation mark is shouting.
MAX_SHOUTED = 0.5
#: A document is rejected when failed lines held more than this share of its words.
MAX_LOST = 0.3
MIN_WORDS = 10
WINDOW = 5
MAX_REPEATED_PERCENT = 20


def _count(text: Column, pattern: str) -> Column:
    """How many characters of ``text`` match a character class."""
    return F.length(F.regexp_replace(text, f"[^{pattern}]+", ""))


def line_fails(line: Column) -> Column:
    """True for a line that is decoration, shouting, a list of names or site furniture."""
    size = F.size(words(line))
    shouted = F.size(F.split(line, r"!(?=[\x20\x09-\x0D]|$)")) - 1
    listed = (size >= LISTED_WORDS) & ~line.rlike(r"[.!?:;,\"')\]]") \
        & ~line.rlike(r"(?:^|\s)[^\s\p{Lu}]")
    phrases = "|".join(BOILERPLATE)
    found = F.regexp_extract_all(F.lower(line), F.lit(phrases), F.lit(0))
    return ((_count(line, SYMBOLS) > MAX_SYMBOLS_PER_WORD * size)
            | (shouted > MAX_SHOUTED * size)
            | listed
            | (2 * F.size(F.regexp_extract_all(F.lower(line), F.lit(rf"\b({'|'.join(MENU_ENTRIES)})\b"), F.lit(0))) > size)
            | (F.lower(line).rlike(phrases)
               & (F.size(words(F.array_join(found, " "))) > MAX_BOILERPLATE * size)))


def in_menu(brief: Column, i: Column) -> Column:
    """True when line ``i`` is one of ``MENU_LINES`` brief lines in a row."""
    at = lambda place: F.coalesce(F.get(brief, place), F.lit(False))
    runs = [reduce(Column.__and__, [at(i - back + k) for k in range(MENU_LINES)]) for back in range(MENU_LINES)]
    return at(i) & reduce(Column.__or__, runs)


def repeated_words(placed: Column) -> Column:
    """Places of the windows that occur twice or more; see ``with_line_rules``."""
    same = lambda other, one: F.coalesce(F.get(placed, other)["h"] == one["h"], F.lit(False))
    return F.sort_array(F.transform(
        F.filter(placed, lambda one, i: same(i - 1, one) | same(i + 1, one)),
        lambda one: one["at"]))


def with_line_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a struct ``line_rules`` with the counts and verdicts of each document.

    Fields: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words in
    5-word windows found twice or more), ``base_failed`` (fewer than 10 words, or
    over 20 % repeated words), ``lost_words`` (words of failed lines), ``kept`` and
    ``clean_text`` (the passing lines; the text itself when none fails). A null or
    empty text has no words and is rejected. Rows are judged alone, so repeated rows get equal results. An
    existing column named ``line_rules`` is replaced.

    Windows are compared by 64-bit hash and found again by sorting (hash, place)
    pairs inside the row, so a very long text costs n log n and no shuffle.
    """
    spare = "__line_rules_"
    col = lambda name: F.col(spare + name)
    step = docs.withColumns({
        spare + "text": F.coalesce(F.col(text), F.lit("")),
        spare + "words": words(F.col(text)),
        spare + "lines": F.split(F.coalesce(F.col(text), F.lit("")), "\n")})
    n = F.size(col("words"))
    tokens = col("words")
    step = step.withColumns({
        spare + "windows": F.when(n >= WINDOW, F.transform(
            F.slice(tokens, 1, F.greatest(n - (WINDOW - 1), F.lit(0))),
            lambda word, i: F.xxhash64(word, *[F.get(tokens, i + k) for k in range(1, WINDOW)])))
        .otherwise(F.array().cast("array<bigint>")),
        spare + "worded": F.filter(col("lines"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))})
    step = step.withColumns({
        spare + "placed": F.when(
            F.size(F.array_distinct(col("windows"))) < F.size(col("windows")),
            F.sort_array(F.transform(
                col("windows"), lambda h, i: F.struct(h.alias("h"), i.alias("at")))))
        .otherwise(F.array().cast("array<struct<h:bigint,at:int>>")),
        spare + "brief": F.transform(col("worded"), lambda x: (F.size(words(x)) <= MENU_LINE_WORDS)
                                     & ~x.rlike(r"\p{P}\s*$"))})
    step = step.withColumn(spare + "good", F.filter(
        col("worded"), lambda x, i: ~(in_menu(col("brief"), i) | line_fails(x))))
    step = step.withColumn(spare + "at", repeated_words(col("placed")))
    at = col("at")
    step = step.withColumn(spare + "repeat", F.aggregate(
        F.transform(at, lambda here, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - here, F.lit(WINDOW)))),
        F.lit(0).cast("bigint"), lambda total, x: total + x))
    step = step.withColumn(spare + "clean", F.when(
        F.size(col("good")) == F.size(col("worded")), col("text")).otherwise(F.array_join(col("good"), "\n")))
    size = n.cast("bigint")
    lost = size - F.size(words(col("clean")))
    base_failed = (size < MIN_WORDS) | (100 * col("repeat") > MAX_REPEATED_PERCENT * size)
    rules = F.struct(
        size.alias("n_words"),
        F.length(F.array_join(tokens, "")).cast("bigint").alias("word_chars"),
        _count(col("text"), SYMBOLS).cast("bigint").alias("n_symbols"),
        (F.size(col("worded")) - F.size(F.array_distinct(col("worded")))).cast("bigint")
        .alias("n_dup_lines"),
        col("repeat").alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        lost.alias("lost_words"),
        (~base_failed & (lost <= MAX_LOST * size)).alias("kept"),
        col("clean").alias("clean_text"))
    kept = [f"`{c}`" for c in docs.columns if c != "line_rules"]
    return step.select(*kept, rules.alias("line_rules"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, each without its failed lines; other columns are unchanged.

    Documents with a null or empty text, or fewer than 10 words, go.
    """
    judged = with_line_rules(docs.withColumn("__row", F.struct("*")).select("text", "__row"))
    # The verdict passes through a one-element explode; a plain filter would be pushed below the
    # projections and carry a copy of all their expressions for every use.
    verdict = F.explode(F.array(F.struct(
        F.col("line_rules.kept").alias("kept"), F.col("line_rules.clean_text").alias("clean"), "__row"))).alias("one")
    return judged.select(verdict).where("one.kept").select(*[
        F.col("one.clean").alias(c) if c == "text" else F.col(f"one.__row.`{c}`") for c in docs.columns])


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the line rules for every document."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "base_failed", "kept", "lost_words")
    return with_line_rules(docs).select("doc_id", *[f"line_rules.{f}" for f in fields])
