"""Predicting how much of a video a viewer will watch.

A prediction is the global mean plus a video effect and a visitor effect. Effects are mean residuals
shrunk towards zero, so an id with few plays has little effect and an unknown id has none. They are
stored as tables and joined to plays, so the model scales to any number of ids.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, least, lit, sqrt

from watchlake.functions.times import start_of_day
from watchlake.functions.values import is_valid_percent
from watchlake.operators.frames import dated, lookup_join, filter_not_null
from watchlake.scratch import materialize

# Shrinkage priors: with this many plays, an id's effect is half its mean residual.
PRIOR_PLAYS = {"media_id": 8, "visitor_id": 5}
# Fallback prediction when there is no training data.
NEUTRAL_PERCENT = 50.0


def predict_watch_depth(plays: DataFrame, cutoff: date) -> DataFrame:
    """Return the plays on or after `cutoff`, with `predicted_percent` and the training mean as `baseline_percent`."""
    examples = plays.select("media_id", "visitor_id", "date", "watched_percent")
    examples = examples.where(is_valid_percent(col("watched_percent")))
    dated_df = dated(examples, name="instant")
    training = dated_df.where(col("instant") < start_of_day(cutoff))
    holdout = dated_df.where(col("instant") >= start_of_day(cutoff))

    mean = lit(
        training.agg(coalesce(avg("watched_percent"), lit(NEUTRAL_PERCENT))).first()[0]
    )
    training = training.withColumn("estimate", mean)
    holdout = holdout.withColumn("estimate", mean)
    for key, prior_plays in PRIOR_PLAYS.items():
        effect = F.sum(col("watched_percent") - col("estimate")) / (
            count("*") + prior_plays
        )
        effects = materialize(
            filter_not_null(training, key).groupBy(key).agg(effect.alias("effect")),
            "depth-effects",
        )
        training = _add_effects(training, effects, key)
        holdout = _add_effects(holdout, effects, key)

    predicted = least(greatest("estimate", lit(0.0)), lit(100.0))
    return holdout.select(
        *examples.columns,
        predicted.alias("predicted_percent"),
        mean.alias("baseline_percent"),
    )


def watch_depth_report(scored: DataFrame) -> DataFrame:
    """Return one row with the RMSE of the predictions and of the constant baseline."""
    metric_cols = {
        "model_rmse": "predicted_percent",
        "baseline_rmse": "baseline_percent",
    }
    return scored.agg(
        count("*").alias("plays"),
        *(
            sqrt(avg((col(pred_col) - col("watched_percent")) ** 2)).alias(name)
            for name, pred_col in metric_cols.items()
        ),
    )


def _add_effects(plays: DataFrame, effects: DataFrame, join_key: str) -> DataFrame:
    estimate = col("estimate") + coalesce("effect", lit(0.0))
    return (
        lookup_join(plays, effects, join_key)
        .withColumn("estimate", estimate)
        .drop("effect")
    )
