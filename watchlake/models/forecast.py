"""Forecasting daily plays per country.

Most countries have too few plays to fit their own trend. A single model of growth times weekly
seasonality is fitted to the global total, then allocated to countries by their recent share of plays.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    greatest,
    lit,
    pmod,
    posexplode,
    try_divide,
    when,
)

from watchlake.functions.times import to_utc_date
from watchlake.functions.values import zero_if_null
from watchlake.operators.frames import dated, filter_not_null
from watchlake.operators.metrics import total_plays

TREND_HALF_LIFE_DAYS = 42
SHARE_HALF_LIFE_DAYS = 21
# A country's weekday share is shrunk towards its overall share until that weekday has about this many plays.
WEEKDAY_PRIOR_PLAYS = 2_000


def aggregate_daily_country_plays(plays_with_location: DataFrame) -> DataFrame:
    """Aggregate the time series to forecast: `plays` per `country` and UTC `day`."""
    valid_plays = dated(filter_not_null(plays_with_location, "country"))
    return valid_plays.groupBy("country", to_utc_date(col("date")).alias("day")).agg(
        total_plays()
    )


def forecast_plays(
    daily_plays: DataFrame, cutoff: date, horizon: int = 14
) -> DataFrame:
    """Return `forecast_plays` per country for `horizon` days from `cutoff`, with the prior week as `baseline_plays`."""
    history = daily_plays.where(col("day") < cutoff).withColumn(
        "offset", datediff("day", lit(cutoff))
    )
    # Collects only one row per calendar day.
    totals = dict(sorted(history.groupBy("offset").sum("plays").collect()))
    latest_offset = max(totals, default=0)
    global_forecast = _forecast_daily_totals(totals, horizon)
    exposure = [0.0] * 7
    for offset, plays in totals.items():
        exposure[offset % 7] += plays * 0.5 ** (
            (latest_offset - offset) / SHARE_HALF_LIFE_DAYS
        )

    def sum_by_weekday(value: Column) -> Column:
        sums = (
            F.sum(when(pmod("offset", lit(7)) == weekday, value))
            for weekday in range(7)
        )
        return array(*map(zero_if_null, sums))

    decayed_plays = col("plays") * F.pow(
        lit(0.5), (latest_offset - col("offset")) / SHARE_HALF_LIFE_DAYS
    )
    country_stats = history.groupBy("country").agg(
        try_divide(F.sum(decayed_plays), lit(sum(exposure))).alias("share"),
        sum_by_weekday(decayed_plays).alias("recent"),
        sum_by_weekday(when(col("offset") >= -7, col("plays"))).alias("last_week"),
    )
    weekday = col("ahead") % 7
    expected = col("share") * lit(exposure)[weekday]
    weekday_lift = (col("recent")[weekday] + WEEKDAY_PRIOR_PLAYS) / (
        expected + WEEKDAY_PRIOR_PLAYS
    )
    return country_stats.select(
        "*", posexplode(lit(global_forecast)).alias("ahead", "total")
    ).select(
        "country",
        date_add(lit(cutoff), "ahead").alias("day"),
        greatest(col("total") * col("share") * weekday_lift, lit(0.0)).alias(
            "forecast_plays"
        ),
        col("last_week")[weekday].alias("baseline_plays"),
    )


def evaluate_forecast(forecast: DataFrame, daily_plays: DataFrame) -> DataFrame:
    """Return one row with the forecast period's actual plays and the total absolute errors of forecast and baseline."""
    actual = zero_if_null("plays")
    return forecast.join(daily_plays, ["country", "day"], "left").agg(
        zero_if_null(F.sum(actual)).alias("actual_plays"),
        F.sum(F.abs(col("forecast_plays") - actual)).alias("forecast_error"),
        F.sum(F.abs(col("baseline_plays") - actual))
        .cast("double")
        .alias("baseline_error"),
    )


def _forecast_daily_totals(totals: Mapping[int, int], horizon: int) -> list[float]:
    """Extrapolate daily totals, keyed by day offset from the cutoff, using robust log-linear regression.

    Recent days get more weight, campaign spikes are downweighted (Huber), and a small ridge penalty keeps
    trend and seasonality flat when history is short. Growth is extrapolated for at most one quarter.
    """
    days = sorted(offset for offset, plays in totals.items() if plays > 0)
    if not days:
        return [0.0] * horizon

    def build_design_matrix(offsets: np.ndarray) -> np.ndarray:
        quarters_ahead = np.minimum((offsets - days[-1]) / 91, 1)
        return np.column_stack(
            [np.ones(len(offsets)), quarters_ahead, np.eye(7)[offsets % 7]]
        )

    features = build_design_matrix(np.array(days))
    target = np.log([float(totals[day]) for day in days])
    recency_weights = 0.5 ** ((days[-1] - np.array(days)) / TREND_HALF_LIFE_DAYS)
    ridge_penalty = np.diag([0.0] + [0.02] * 8)
    weights = recency_weights
    for _ in range(10):
        weighted_features = features.T * weights
        coefficients = np.linalg.solve(
            weighted_features @ features + ridge_penalty, weighted_features @ target
        )
        abs_residuals = np.abs(target - features @ coefficients) + 1e-3
        weights = recency_weights * np.minimum(
            1, 2 * np.median(abs_residuals) / abs_residuals
        )
    return np.exp(build_design_matrix(np.arange(horizon)) @ coefficients).tolist()
