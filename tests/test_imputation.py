"""Flight-state imputation: filled states, and accuracy on held-out states."""

from pyspark.sql import functions as F

from hoverline.operators.imputation import holdout_accuracy
from hoverline.plans import fleet


def test_fills_every_missing_state_and_keeps_reported_ones(spark, sf_medium):
    out = fleet.state_imputation(spark, sf_medium)
    polls = fleet.dedupe_polls(spark, sf_medium)
    assert out.count() == polls.count()
    assert out.where(F.col("imputed_state").isNull()).count() == 0
    kept = out.where(~F.col("imputed"))
    assert kept.where(F.col("state") != F.col("imputed_state")).count() == 0
    filled = out.where(F.col("imputed"))
    assert filled.where(F.col("state").isNotNull() & (F.col("state") != "0")).count() == 0


def test_held_out_states_are_predicted_better_than_the_majority(spark, sf_medium):
    polls = fleet.flight_polls(spark, sf_medium)
    accuracy, baseline = holdout_accuracy(polls, 0.2)
    assert accuracy >= 0.9
    assert accuracy > baseline
