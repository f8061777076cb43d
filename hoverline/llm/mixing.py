"""Mix sources to target weights by repeating and thinning their documents.

Word counts are summed per source, turned into a target by weight, and the
target over the source's size is its repetition rate. A document is emitted
floor(rate) times, plus once more with a probability equal to the fraction,
drawn from a hash of the document, so a rerun emits the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoverline.llm.text import words
from hoverline.session import materialize
from hoverline.sources.tables import load

#: Weights dealt to the sources in name order, over and over.
WEIGHTS = (3, 1, 2)
#: Size of the whole mix as a share of the input.
MIX_SHARE = 1.5
#: No source is repeated more often than this.
MAX_RATE = 2.0
#: Seeds tried per source; the one whose draw comes nearest the target is used.
SEEDS = 32


def draw_key() -> Column:
    """What a document's draw depends on: its text too, as ids may be missing or repeated."""
    return F.xxhash64("doc_id", "text").alias("draw_key")


def extra_copy(key: Column, seed: Column, fraction: Column) -> Column:
    """1 with probability ``fraction``, as a fixed function of the document and the seed."""
    draw = F.pmod(F.xxhash64(key, seed), F.lit(1 << 30)) / float(1 << 30)
    return (draw < fraction).cast("int")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words per source from rows of ``source`` and ``size``.

    Sources in code-point order, null last, get the ``WEIGHTS`` in turn and share
    ``MIX_SHARE`` of all words. A target stops at ``MAX_RATE`` times its source's
    size and the excess is shared again by weight. That ends at one common level:
    sorted by size over weight, the first sources are full and the others get the
    level times their weight. The windows run over one row per source.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    per = per.withColumn("weight", F.element_at(
        F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1))
    cap = MAX_RATE * F.col("source_size")
    by_fill = Window.orderBy(cap / F.col("weight"), F.col("source").isNull(),
                             F.col("source").cast("binary"))
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((MIX_SHARE * F.sum("source_size").over(everything)
              - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    per = per.withColumn("level", level)
    # The first source that its share does not fill sets the level of all after it.
    per = per.withColumn("level", F.max(F.when(
        F.col("level") * F.col("weight") <= cap, F.col("level"))).over(everything))
    target = F.coalesce(F.least(cap, F.col("level") * F.col("weight")), cap)
    return per.select("source", "source_size", target.alias("target"))


def mixing_rates(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sizes per document (``doc_id, source, size, draw_key``) and a small table of rates per source.

    Both are stored in the shared folder, so every later use reads a few narrow
    columns and Spark knows the rates' true size when it picks a join.
    """
    sizes = materialize(docs.select(
        "doc_id", "source", F.size(words(F.col("text"))).cast("bigint").alias("size"), draw_key()), "mix-sizes")
    rates = materialize(source_targets(sizes).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
        .otherwise(0.0)).withColumn("copies", F.floor("rate").cast("int"))
        .withColumn("fraction", F.col("rate") - F.col("copies")), "mix-rates")
    joined = with_rates(sizes, rates)
    taken = joined.groupBy("source").agg(*[
        F.sum(F.col("size") * (F.col("copies") + extra_copy(F.col("draw_key"), F.lit(k), F.col("fraction"))))
        .alias(f"taken_{k}") for k in range(SEEDS)])
    best = F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"taken_{k}") - F.col("target")), F.lit(k).alias("seed"))
        for k in range(SEEDS)]))["seed"]
    drawn = with_rates(taken, rates).select("source", "source_size", "target", "copies",
                                            "fraction", best.alias("seed"))
    return sizes, materialize(drawn, "mix-draws")


def with_rates(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Join rows to their source's rates; a null source is a source like any other."""
    other = rates.withColumnRenamed("source", "__source")
    return rows.join(other, rows["source"].eqNullSafe(other["__source"])).drop("__source")


def copies_taken() -> Column:
    return F.col("copies") + extra_copy(F.col("draw_key"), F.col("seed"), F.col("fraction"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """Every document as often as the mix takes it, with its columns unchanged.

    Empty tables give an empty mix; a null or empty text has size 0 and follows
    its source's rate; repeated rows are drawn alike.
    """
    _, rates = mixing_rates(docs)
    packed = docs.select("source", draw_key(), F.struct("*").alias("__row"))
    times = F.array_repeat(F.lit(0), copies_taken())
    return with_rates(packed, rates).select("__row", F.explode(times)).select("__row.*")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its size, its source's size and target, and the words the mix takes."""
    sizes, rates = mixing_rates(load(spark, data_dir, "documents"))
    return with_rates(sizes, rates).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * copies_taken()).alias("taken"))
