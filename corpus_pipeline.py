"""Turn raw documents into a training corpus: clean, deduplicate, decontaminate, mix, tokenize.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. ``run`` stores
each stage's result in the shared folder and reads it back for the next, so a lost
executor costs one stage's work at most. Stages may meet empty tables, null or repeated
ids and null texts; what they do with them stands beside each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverline.llm import contamination, line_rules, mixing, near_duplicates, token_files
from hoverline.session import discard, materialize
from hoverline.sources.tables import load


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the line rules, without their failed lines.

    Null and empty texts go, as do all of fewer than 10 words.
    """
    kept = line_rules.keep_good_documents(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Texts without words are one group. Rows without an id count by their text.
    """
    return near_duplicates.keep_one_of_each_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without much benchmark text; those without words stay."""
    return contamination.drop_contaminated(docs, load(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or thinned to their source's weight.

    A missing source is a source like any other.
    """
    return mixing.mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str, folder: str | None = None) -> DataFrame:
    """Token files of the corpus, and where each document lies in them.

    A null text is a document of its end mark alone.
    """
    return token_files.tokenize_documents(docs, folder)


STAGES = [
    ("clean", clean),
    ("deduplicate", deduplicate),
    ("decontaminate", decontaminate),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """All stages in turn over the stored documents.

    The token files go to ``folder``, which must not exist yet; without one they last as
    long as the application. A stage's result is removed once the next one is stored.
    """
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        more = {"folder": folder} if stage is tokenize else {}
        result = materialize(stage(spark, docs, data_dir, **more), f"corpus-{name}")
        discard(docs)
        docs = result
    return docs
