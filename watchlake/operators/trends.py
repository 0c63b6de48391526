"""Audience and video trends over time, and viewer retention by watch depth.

Plays are aggregated to one row per id and day, week or bin before any window function runs. Window
partition size is therefore bounded by the date range, even when plays are skewed by visitor or video.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    first,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from watchlake.functions.times import to_utc_date, week_start
from watchlake.functions.values import zero_if_null
from watchlake.operators.frames import build_date_spine, dated, filter_not_null
from watchlake.operators.metrics import total_plays, filter_known_depth
from watchlake.scratch import materialize


def rolling_audience(
    plays: DataFrame, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return daily new visitors and exact rolling unique visitors for each of `window_sizes`, in days.

    A visitor is counted by their latest visit, which stays active until the next visit or until it
    leaves the window. Visits are pre-aggregated by active duration before being exploded into days,
    which avoids duplicating plays for each day in the window.
    """
    visits = (
        dated(filter_not_null(plays, "visitor_id"))
        .select("visitor_id", to_utc_date(col("date")).alias("day"))
        .distinct()
    )
    visitor_window = Window.partitionBy("visitor_id").orderBy("day")
    active_days = least(
        datediff(lead("day").over(visitor_window), "day"), lit(max(window_sizes))
    )
    visit_intervals = visits.select(
        "day",
        active_days.alias("days"),
        lag("day").over(visitor_window).isNull().alias("is_first"),
    )
    visit_counts = materialize(
        visit_intervals.groupBy("day", "days", "is_first").count(), "visit-tallies"
    )

    age, visitor_count = col("age"), col("count")
    exploded_counts = visit_counts.withColumn(
        "age", explode(sequence(lit(0), col("days") - 1))
    )
    daily_counts = exploded_counts.groupBy(date_add("day", age).alias("day")).agg(
        F.sum(when(col("is_first") & (age == 0), visitor_count)).alias("new_visitors"),
        *(
            F.sum(when(age < days, visitor_count)).alias(f"visitors_{days}d")
            for days in window_sizes
        ),
    )
    return (
        build_date_spine(visit_counts, "day")
        .join(daily_counts, "day", "left")
        .fillna(0)
    )


def cohort_retention(plays: DataFrame) -> DataFrame:
    """Compute weekly retention, with visitors grouped into cohorts by the week of their first play."""
    week = week_start(to_utc_date(col("date"))).alias("week")
    visitor_weeks = (
        dated(filter_not_null(plays, "visitor_id"))
        .select("visitor_id", week)
        .distinct()
    )
    cohort_activity = visitor_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("visitor_id"))
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    return (
        cohort_activity.groupBy("cohort_week", weeks_later)
        .agg(count("*").alias("visitors"))
        .withColumn(
            "cohort_size",
            first("visitors").over(
                Window.partitionBy("cohort_week").orderBy("weeks_later")
            ),
        )
        .withColumn("retention", col("visitors") / col("cohort_size"))
    )


def weekly_video_growth(plays: DataFrame) -> DataFrame:
    """Compute week-over-week play growth per video, zero-filling gaps through the last week with any play."""
    week = week_start(to_utc_date(col("date"))).alias("week")
    grouped_plays = dated(filter_not_null(plays, "media_id")).groupBy("media_id", week)
    weekly_plays = materialize(grouped_plays.agg(total_plays()), "weekly-plays")
    last_week = weekly_plays.agg(F.max("week")).scalar()

    next_active_week = lead("week").over(Window.partitionBy("media_id").orderBy("week"))
    intervals = weekly_plays.withColumn(
        "days", datediff(coalesce(next_active_week, date_add(last_week, 7)), "week")
    )
    gap_filled = intervals.withColumn(
        "offset", explode(sequence(lit(0), col("days") - 7, lit(7)))
    ).select(
        "media_id",
        date_add("week", "offset").alias("week_start"),
        zero_if_null(when(col("offset") == 0, col("plays"))).alias("plays"),
    )
    previous_plays = lag("plays").over(
        Window.partitionBy("media_id").orderBy("week_start")
    )
    growth = try_divide("plays", "previous_plays") - 1
    return gap_filled.withColumn("previous_plays", previous_plays).withColumn(
        "growth", growth
    )


def compute_retention_curve(plays: DataFrame, step: int = 5) -> DataFrame:
    """Return the count and share of each video's plays that reach each watch depth threshold."""
    points = (
        struct(
            lit(depth).alias("depth"),
            count_if(col("watched_percent") >= depth).alias("reached"),
        )
        for depth in range(step, 101, step)
    )
    curves = (
        filter_known_depth(filter_not_null(plays, "media_id"))
        .groupBy("media_id")
        .agg(count("*").alias("plays"), array(*points).alias("points"))
    )
    return curves.select("media_id", "plays", inline("points")).select(
        "media_id", "depth", "reached", (col("reached") / col("plays")).alias("share")
    )
