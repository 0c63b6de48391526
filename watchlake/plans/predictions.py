"""Models trained on the stored plays. Each writes its results and an evaluation report, and logs the report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchlake.jobs.publish import publish_model
from watchlake.models import forecast, propensity, segments, watch_depth
from watchlake.models.recommendations import Recommender
from watchlake.plans.dataset import (
    Source,
    resolve_output_lake,
    read_plays_with_location,
    stored_plays,
)
from watchlake.scratch import materialize

# Train/test cutoff: plays on or after this UTC date are held out for evaluation.
CUT = date(2024, 3, 18)


def daily_plays_forecast(
    spark: SparkSession, source: Source, cut: date = CUT
) -> DataFrame:
    """Forecast daily plays per country for the two weeks from `cut`, alongside a same-weekday baseline."""
    daily_plays = materialize(
        forecast.aggregate_daily_country_plays(read_plays_with_location(spark, source)),
        "daily-plays",
    )
    return publish_model(
        forecast.forecast_plays(daily_plays, cut),
        lambda predictions: forecast.evaluate_forecast(predictions, daily_plays),
        resolve_output_lake(spark, source),
        "daily_plays_forecast",
    )


def return_propensity(
    spark: SparkSession, source: Source, cut: date = CUT
) -> DataFrame:
    """Predict each known viewer's probability of returning within the two weeks from `cut`."""
    visits = materialize(
        propensity.visit_days(stored_plays(spark, source)), "visit-days"
    )
    return publish_model(
        propensity.return_propensity(visits, cut),
        lambda predictions: propensity.evaluate_propensity(predictions, visits, cut),
        resolve_output_lake(spark, source),
        "return_propensity",
    )


def watch_depth_model(
    spark: SparkSession, source: Source, cut: date = CUT
) -> DataFrame:
    """Predict watch depth for plays on or after `cut`, using a model trained on earlier plays."""
    predictions = watch_depth.predict_watch_depth(stored_plays(spark, source), cut)
    published = publish_model(
        predictions,
        watch_depth.watch_depth_report,
        resolve_output_lake(spark, source),
        "watch_depth",
    )
    return published.drop("baseline_percent")


def video_recommendations(
    spark: SparkSession, source: Source, cut: date = CUT
) -> DataFrame:
    """Recommend ten unwatched videos per visitor, using a model trained on plays before `cut`."""
    model = Recommender(stored_plays(spark, source), cut)
    return publish_model(
        model.recommend(),
        model.report,
        resolve_output_lake(spark, source),
        "video_recommendations",
    )


def viewer_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster viewers into four behavioural segments."""
    segmented = segments.viewer_segments(stored_plays(spark, source))
    return publish_model(
        segmented,
        segments.segment_report,
        resolve_output_lake(spark, source),
        "viewer_segments",
    )
