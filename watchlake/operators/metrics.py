"""The dashboard's panels, each computed from a frame of plays.

All counts are exact. Distinct counts shuffle by label and id together, so a label that holds most
of the plays is still spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    floor,
    isnan,
    least,
    lit,
    row_number,
    when,
)

from watchlake.functions.times import to_utc_date
from watchlake.functions.values import nan_to_null, zero_if_null
from watchlake.operators.frames import (
    dated,
    lookup_join,
    filter_not_null,
    with_timestamp,
)
from watchlake.operators.ranking import (
    with_row_number,
    rank_by_total,
    get_top_n_per_group,
)
from watchlake.operators.star import ALL_COUNTRIES, ALL_VIDEOS, StarSchema

DEPTH_BINS = 20
TOP_COUNTRIES = 20


def total_plays() -> Column:
    """Sum the play counts, returning 0 for empty input."""
    return zero_if_null(F.sum("play_count")).alias("plays")


def unique_visitors() -> Column:
    """Count distinct non-null visitor IDs."""
    return count_distinct("visitor_id").alias("unique_visitors")


def avg_watched_pct() -> Column:
    """Compute the unweighted mean percent watched, ignoring null and NaN."""
    return avg(nan_to_null(col("watched_percent"))).alias("avg_watched_pct")


def active_videos() -> Column:
    """Count distinct videos played, by ID rather than title."""
    return count_distinct("media_id").alias("active_videos")


def depth_bin(percent: Column, num_bins: int = DEPTH_BINS) -> Column:
    """Return the 1-based, left-closed bin for a percentage.

    100 falls in the last bin. Out-of-range values go to bins 0 and `num_bins` + 1.
    """
    in_range_bin = least(floor(percent / (100 / num_bins)) + 1, lit(num_bins))
    return (
        when(percent < 0, 0)
        .when(percent > 100, num_bins + 1)
        .when(percent.isNotNull(), in_range_bin)
        .cast("int")
    )


def filter_known_depth(plays: DataFrame) -> DataFrame:
    """Keep plays whose `watched_percent` is neither null nor NaN."""
    return filter_not_null(plays, "watched_percent").where(~isnan("watched_percent"))


def headline_kpis(plays: DataFrame) -> DataFrame:
    """Return one row with total plays, unique visitors, mean percent watched and active videos."""
    return plays.agg(
        total_plays(), unique_visitors(), avg_watched_pct(), active_videos()
    )


def date_bounds(plays: DataFrame) -> DataFrame:
    """Return one row with data availability flags and the default range for the date filter."""
    min_date, max_date = F.min("date"), F.max("date")
    return with_timestamp(plays).agg(
        (F.count("*") > 0).alias("has_rows"),
        min_date.isNotNull().alias("has_dates"),
        min_date.alias("min_date"),
        max_date.alias("max_date"),
        to_utc_date(min_date).alias("first_day"),
        to_utc_date(max_date).alias("last_day"),
    )


def daily_trend(plays: DataFrame, *extra_measures: Column) -> DataFrame:
    """Aggregate plays, unique visitors and any `extra_measures` for each UTC day with plays, ordered by day."""
    by_day = dated(plays).groupBy(to_utc_date(col("date")).alias("day"))
    return by_day.agg(total_plays(), unique_visitors(), *extra_measures).orderBy("day")


def compute_watch_histogram(plays: DataFrame, num_bins: int = DEPTH_BINS) -> DataFrame:
    """Count plays per watch depth bin. The two outlier bins are unbounded on one side."""
    bin_width = 100 / num_bins
    bin_index = col("bin")
    counts = (
        filter_known_depth(plays)
        .groupBy(depth_bin(col("watched_percent"), num_bins).alias("bin"))
        .count()
    )
    return counts.select(
        "bin",
        when(bin_index > 0, (bin_index - 1) * bin_width).alias("lower_edge"),
        when(bin_index <= num_bins, bin_index * bin_width).alias("upper_edge"),
        col("count").alias("events"),
    )


def video_performance(plays_with_titles: DataFrame) -> DataFrame:
    """Aggregate plays, visitors and watch depth per title, most played first. Videos sharing a title are combined."""
    title_metrics = (
        filter_not_null(plays_with_titles, "title")
        .groupBy("title")
        .agg(total_plays(), unique_visitors(), avg_watched_pct())
    )
    return rank_by_total(title_metrics, "plays", "plays_rank").orderBy(
        desc("plays"), "title"
    )


def count_visitors_by_country(plays: DataFrame, visitors: DataFrame) -> DataFrame:
    """Count unique visitors per country. Visitor IDs are deduplicated before the join to reduce its input."""
    visitor_countries = filter_not_null(
        visitors.select("visitor_id", "country"), "country"
    )
    active_visitors = lookup_join(
        plays.select("visitor_id").distinct(), visitor_countries, "visitor_id", "inner"
    )
    return active_visitors.groupBy("country").agg(
        F.count("visitor_id").alias("unique_visitors")
    )


def get_top_countries(
    plays: DataFrame, visitors: DataFrame, count: int = TOP_COUNTRIES
) -> DataFrame:
    """Return the top countries by unique visitors, with their rank in `place`. Ties are broken by name."""
    order = [desc("unique_visitors"), asc("country")]
    top_countries = (
        count_visitors_by_country(plays, visitors).orderBy(*order).limit(count)
    )
    return top_countries.withColumn("place", row_number().over(Window.orderBy(*order)))


def top_videos_per_country(enriched_plays: DataFrame, count: int = 10) -> DataFrame:
    """Return the most played titles for each visitor country. Ties are broken by title."""
    by_country_title = filter_not_null(enriched_plays, "country", "title").groupBy(
        "country", "title"
    )
    totals = by_country_title.agg(total_plays(), unique_visitors(), avg_watched_pct())
    top_videos = get_top_n_per_group(totals, "country", [desc("plays"), "title"], count)
    return top_videos.select(
        "country", "place", "title", "plays", "unique_visitors", "avg_watched_pct"
    )


def plays_per_visitor(plays: DataFrame) -> DataFrame:
    """Return the total plays for each non-null visitor ID."""
    return filter_not_null(plays, "visitor_id").groupBy("visitor_id").agg(total_plays())


def loyalty_split(plays: DataFrame) -> DataFrame:
    """Return one row counting returning (multiple plays) and one-time (exactly one play) visitors."""
    return plays_per_visitor(plays).agg(
        count_if(col("plays") > 1).alias("returning_viewers"),
        count_if(col("plays") == 1).alias("one_time_viewers"),
    )


def filter_options(star: StarSchema) -> DataFrame:
    """Return the numbered options for the title and country filters: "all" as 0, then each label in use."""

    def get_used_labels(
        dimension: DataFrame, join_key: str, label_column: str
    ) -> DataFrame:
        referenced = lookup_join(
            filter_not_null(dimension, label_column),
            star.fact.select(join_key).distinct(),
            join_key,
            "left_semi",
        )
        return referenced.select(
            lit(label_column).alias("filter_name"), col(label_column).alias("label")
        )

    labels = get_used_labels(star.media, "media_id", "title").union(
        get_used_labels(star.visitors, "visitor_id", "country")
    )
    numbered = with_row_number(
        labels.distinct(), ["label"], "option_no", within=["filter_name"]
    )
    default_labels = create_map(
        lit("title"), lit(ALL_VIDEOS), lit("country"), lit(ALL_COUNTRIES)
    )
    default_options = star.fact.sparkSession.range(1, numPartitions=1).select(
        explode(default_labels).alias("filter_name", "label"), lit(0).alias("option_no")
    )
    return default_options.unionByName(numbered).select(
        "filter_name", "option_no", "label"
    )
