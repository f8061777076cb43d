"""Learning flight state from sensor readings and filling in missing states.

The model is a back-off table of the most frequent reported state for each
combination of discrete features, learned with ordinary aggregations:

* ``prev_state`` / ``next_state``: the nearest reported states before and
  after the poll in its flight (a flight moves Ready -> TakeOff -> Flight ->
  Landing, so the neighbours pin most gaps down);
* ``phase``: the poll's position in its flight, in tenths of the flight;
* ``height_band`` and ``speed_band``: coarse height and planar-speed classes.

A poll is looked up at the most specific level whose feature combination was
seen in training, down to the overall most frequent state (one value). Each level is one
grouped count whose size is bounded by the number of feature combinations,
not by the number of polls, so the model stays small at any scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoverline.functions import is_number
from hoverline.operators.ordered import with_key_extent, with_neighbour_values
from hoverline.session import materialize
from hoverline.schemas import HEIGHT_ERROR_CODES

# Reported values that carry no state.
NO_STATE_VALUES = ("0", "")

# Feature combinations from most to least specific; () is the overall majority.
BACKOFF_LEVELS: tuple[tuple[str, ...], ...] = (
    ("prev_state", "next_state", "phase", "height_band", "speed_band"),
    ("prev_state", "next_state", "phase"),
    ("prev_state", "next_state"),
    ("phase", "height_band", "speed_band"),
    ("phase",),
)


def reported_state(state: Column) -> Column:
    """The reported state, or null when it is missing or carries no state."""
    return F.when(state.isNotNull() & ~state.isin(*NO_STATE_VALUES), state)


def with_state_features(polls: DataFrame, label: str = "label") -> DataFrame:
    """Add the features of every poll; ``label`` holds the known state or null.

    Needs ``flight_id``, ``mono_s``, ``height_cm``, ``speed_cms`` and the
    partitioning of the polls by flight.
    """
    spanned = with_key_extent(with_neighbour_values(polls, label), "flight_id", "mono_s")
    start = F.col("_start")
    span = F.col("_end") - start
    phase = F.when(span > 0, F.least(F.floor((F.col("mono_s") - start) / span * 10),
                                     F.lit(9))).otherwise(F.lit(0))
    h = F.col("height_cm")
    height_band = (F.when(~is_number(h), F.lit("none"))
                   .when(h.isin(*HEIGHT_ERROR_CODES), F.lit("code"))
                   .when(h <= 5, F.lit("ground"))
                   .when(h <= 50, F.lit("low"))
                   .when(h <= 120, F.lit("mid"))
                   .otherwise(F.lit("high")))
    s = F.col("speed_cms")
    speed_band = (F.when(~is_number(s), F.lit("none"))
                  .when(s <= 5, F.lit("still"))
                  .when(s <= 100, F.lit("slow"))
                  .when(s <= 1000, F.lit("moving"))
                  .otherwise(F.lit("fast")))
    return (spanned
            .withColumnRenamed("_before", "prev_state")
            .withColumnRenamed("_after", "next_state")
            .withColumn("phase", phase.cast("int"))
            .withColumn("height_band", height_band)
            .withColumn("speed_band", speed_band)
            .drop("_start", "_end"))


def learn_state_model(featured: DataFrame, label: str = "label",
                      levels: Sequence[tuple[str, ...]] = BACKOFF_LEVELS
                      ) -> tuple[list[DataFrame], str | None]:
    """Most frequent label per feature combination, one table per level, and
    the overall most frequent label.

    All levels are counted in one pass with grouping sets; ``grouping_id``
    tells the levels apart, so a feature that is really null stays distinct
    from one a level does not use. Ties go to the larger state text so the
    model is deterministic.
    """
    known = featured.where(F.col(label).isNotNull())
    features = sorted({k for keys in levels for k in keys})
    counts = (known
              .groupingSets([[*keys, label] for keys in levels] + [[label]], *features, label)
              .agg(F.count(F.lit(1)).alias("_n"), F.grouping_id().alias("_gid")))
    best = (counts.groupBy("_gid", *features)
            .agg(F.max(F.struct("_n", label)).getField(label).alias("_best")))
    best = materialize(best, "state-model")

    def level_gid(keys: tuple[str, ...]) -> int:
        grouped = set(keys) | {label}
        order = [*features, label]
        return sum(1 << (len(order) - 1 - i) for i, c in enumerate(order) if c not in grouped)

    tables = []
    for i, keys in enumerate(levels):
        tables.append(best.where(F.col("_gid") == level_gid(keys))
                      .select(*[F.col(k).alias(f"_m{i}_{k}") for k in keys],
                              F.col("_best").alias(f"_pred{i}")))
    overall = best.where(F.col("_gid") == level_gid(())).select("_best").first()
    return tables, (overall[0] if overall else None)


def predict_state(featured: DataFrame, model: tuple[list[DataFrame], str | None],
                  levels: Sequence[tuple[str, ...]] = BACKOFF_LEVELS) -> DataFrame:
    """Add ``predicted_state`` from the most specific level that knows the poll."""
    tables, overall = model
    out = featured
    for i, (keys, table) in enumerate(zip(levels, tables)):
        cond = [F.col(k).eqNullSafe(F.col(f"_m{i}_{k}")) for k in keys]
        out = out.join(table, cond, "left").drop(*[f"_m{i}_{k}" for k in keys])
    preds = [F.col(f"_pred{i}") for i in range(len(tables))]
    return (out
            .withColumn("predicted_state", F.coalesce(*preds, F.lit(overall)))
            .drop(*[f"_pred{i}" for i in range(len(tables))]))


def impute_states(polls: DataFrame) -> DataFrame:
    """Fill in missing or ``0`` states; keeps the reported state where it exists.

    Adds ``imputed_state`` and ``imputed`` (true where the state was filled in).
    The features are stored once in the shared folder; learning every level
    and predicting then read that table.
    """
    labelled = polls.withColumn("label", reported_state(F.col("state")))
    featured = materialize(with_state_features(labelled), "state-features")
    model = learn_state_model(featured)
    unknown = predict_state(featured.where(F.col("label").isNull()), model)
    known = featured.where(F.col("label").isNotNull()) \
        .withColumn("predicted_state", F.col("label"))
    both = known.unionByName(unknown)
    return (both
            .withColumn("imputed", F.col("label").isNull())
            .withColumn("imputed_state", F.col("predicted_state"))
            .drop("label", "predicted_state"))


def holdout_accuracy(polls: DataFrame, fraction: float = 0.2, seed: int = 7) -> tuple[float, float]:
    """Accuracy on reported states hidden from training, and the accuracy of
    always guessing the most frequent state (the baseline to beat).

    A deterministic hash of ``(flight_id, mono_s)`` picks the hidden polls.
    """
    bucket = F.abs(F.xxhash64("flight_id", "mono_s", F.lit(seed))) % 1000
    truth = reported_state(F.col("state"))
    hidden = truth.isNotNull() & (bucket < int(fraction * 1000))
    marked = polls.withColumn("_truth", truth).withColumn("_hidden", hidden) \
        .withColumn("label", F.when(~F.col("_hidden"), F.col("_truth")))
    featured = materialize(with_state_features(marked), "state-holdout")
    model = learn_state_model(featured)
    scored = predict_state(featured.where(F.col("_hidden")), model)
    result = scored.agg(F.avg((F.col("predicted_state") == F.col("_truth")).cast("double")),
                        F.avg((F.col("_truth") == F.lit(model[1])).cast("double"))).first()
    return float(result[0]), float(result[1])
