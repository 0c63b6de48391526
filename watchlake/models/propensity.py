"""Return propensity: the probability that a known viewer plays again soon.

A logistic regression is trained on the latest period with a known outcome: features are computed
as of one horizon before the cutoff, and the label is whether the visitor returned before the cutoff.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    datediff,
    exp,
    lit,
    log1p,
    try_divide,
    when,
)

from watchlake.functions.times import to_utc_date
from watchlake.functions.values import zero_if_null
from watchlake.operators.frames import dated, filter_not_null
from watchlake.scratch import materialize_measured

HORIZON = timedelta(days=14)
# Probabilities are rounded to this many decimals when computing ROC AUC.
ROC_DECIMALS = 4


def visit_days(plays: DataFrame) -> DataFrame:
    """Aggregate the model input: `plays` and the `last_seen` timestamp per non-null visitor and UTC `day`."""
    grouped = dated(filter_not_null(plays, "visitor_id")).groupBy(
        "visitor_id", to_utc_date(col("date")).alias("day")
    )
    return grouped.agg(count("*").alias("plays"), F.max("date").alias("last_seen"))


def return_propensity(
    visits: DataFrame, cutoff: date, horizon: timedelta = HORIZON
) -> DataFrame:
    """Predict the `probability` of a play within `horizon` of `cutoff` for each visitor seen before `cutoff`."""
    examples, metrics = materialize_measured(
        _build_labeled_features(visits, cutoff - horizon, horizon).select(
            "features", "returned"
        ),
        "examples",
        rate=avg("returned"),
    )
    probability = _fit(examples, metrics["rate"]).alias("probability")
    visitor_features = _build_labeled_features(
        visits.where(col("day") < cutoff), cutoff, horizon
    )
    return visitor_features.select("visitor_id", "plays", "last_seen", probability)


def evaluate_propensity(
    scored: DataFrame, visits: DataFrame, cutoff: date, horizon: timedelta = HORIZON
) -> DataFrame:
    """Return one row with the ROC AUC on the holdout period and the predicted and actual return rates."""
    outcomes = scored.join(
        _build_labeled_features(visits, cutoff, horizon).select(
            "visitor_id", "returned"
        ),
        "visitor_id",
    )
    bins = outcomes.groupBy(F.round("probability", ROC_DECIMALS).alias("level")).agg(
        count("*").alias("visitors"),
        F.sum("returned").alias("returned"),
        F.sum("probability").alias("expected"),
    )
    negatives = col("visitors") - col("returned")
    bins = bins.withColumn(
        "outranked", F.sum(negatives).over(Window.orderBy("level")) - negatives / 2
    )
    concordant_pairs = F.sum(col("returned") * col("outranked"))
    return bins.agg(
        zero_if_null(F.sum("visitors")).alias("visitors"),
        try_divide(concordant_pairs, F.sum("returned") * F.sum(negatives)).alias(
            "roc_auc"
        ),
        (F.sum("expected") / F.sum("visitors")).alias("predicted_rate"),
        (F.sum("returned") / F.sum("visitors")).alias("return_rate"),
    )


def _build_labeled_features(
    visits: DataFrame, as_of: date, horizon: timedelta
) -> DataFrame:
    """Build point-in-time `features` and a `returned` label (within `horizon`) for visitors seen before `as_of`."""
    is_history = col("day") < as_of
    age_days = when(is_history, datediff(lit(as_of), "day"))
    plays = F.sum(when(is_history, col("plays")))
    days_active = count(age_days)
    recency = F.min(age_days)
    tenure = F.max(age_days)
    recent_activity = F.sum(F.pow(lit(0.5), age_days / horizon.days))
    visitor_features = (
        visits.where(col("day") < as_of + horizon)
        .groupBy("visitor_id")
        .agg(
            plays.alias("plays"),
            F.max(when(is_history, col("last_seen"))).alias("last_seen"),
            array(
                *map(log1p, [plays, days_active, recency, tenure, recent_activity])
            ).alias("features"),
            bool_or(~is_history).cast("double").alias("returned"),
        )
    )
    return filter_not_null(visitor_features, "last_seen")


def _fit(examples: DataFrame, base_rate: float | None) -> Column:
    """Return the fitted probability as an expression over `features`, or a constant for empty or single-class data."""
    if base_rate in (None, 0.0, 1.0):
        return lit(0.5 if base_rate is None else base_rate)
    regression = GeneralizedLinearRegression(
        family="binomial", labelCol="returned", regParam=0.01
    )
    model = regression.fit(
        examples.withColumn("features", array_to_vector(col("features")))
    )
    terms = (
        col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
