"""Pre-aggregate KPIs for many slices at once so that dashboards do not have to scan individual plays."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    grouping,
    lit,
    nullif,
    row_number,
    try_divide,
    when,
)

from watchlake.functions.times import to_utc_date
from watchlake.functions.values import is_valid_percent, nan_to_null
from watchlake.operators.frames import lookup_join, filter_not_null, with_timestamp
from watchlake.operators.metrics import DEPTH_BINS, TOP_COUNTRIES, depth_bin
from watchlake.operators.star import ALL_COUNTRIES, ALL_VIDEOS, StarSchema
from watchlake.scratch import materialize, materialize_measured
from watchlake.session import default_settings, task_count

# Each play contributes to up to nine grouping sets, all of which its task holds in memory.
PLAYS_PER_TASK = 125_000

_LOYALTY_SPLIT = ("returning_viewers", "one_time_viewers")

# Panels whose label is determined by the visitor, or by the video, share one grouping set.
_PANELS_BY_VISITOR = (("total", "country", "loyalty"), ("day",), ("title",), ("depth",))
_PANELS_BY_VIDEO = (
    ("total", "title"),
    ("day",),
    ("country",),
    ("depth",),
    ("loyalty",),
)


def opening_plays(star: StarSchema) -> DataFrame:
    """Return the plays for the default dashboard view, whose date filter covers the full date range, if any.

    The fact table is scanned and its timestamps are parsed once, into a narrow temp table.
    """
    plays = with_timestamp(
        star.plays().select(
            "media_id", "visitor_id", "date", "play_count", "watched_percent"
        )
    )
    plays, stats = materialize_measured(plays, "opening-plays", dated=F.count("date"))
    return filter_not_null(plays, "date") if stats["dated"] else plays


def _get_visitor_labels(plays: DataFrame, visitors: DataFrame) -> DataFrame:
    """Compute each visitor's `country` and `loyalty` in one shuffle so that plays are joined only once."""
    combined = plays.select("visitor_id", "play_count").unionByName(
        visitors.select("visitor_id", "country"), allowMissingColumns=True
    )
    total_plays = F.sum("play_count")
    loyalty = (
        when(col("visitor_id").isNull(), None)
        .when(total_plays > 1, "returning")
        .when(total_plays == 1, "one_time")
    )
    return combined.groupBy("visitor_id").agg(
        F.max("country").alias("country"), loyalty.alias("loyalty")
    )


def compute_all_panels(
    plays: DataFrame,
    media: DataFrame,
    visitors: DataFrame,
    countries: int = TOP_COUNTRIES,
) -> DataFrame:
    """Compute KPIs per (`panel`, `label`) for all panels in a single aggregation."""
    plays = with_timestamp(plays)
    plays_with_titles = lookup_join(
        plays, media.select("media_id", "title"), "media_id"
    )
    enriched_plays = lookup_join(
        plays_with_titles, _get_visitor_labels(plays, visitors), "visitor_id"
    )
    percent = col("watched_percent")
    labels = {
        "total": lit("all"),
        "day": to_utc_date(col("date")),
        "title": col("title"),
        "country": col("country"),
        "depth": when(
            is_valid_percent(percent), (depth_bin(percent) - 1) * (100 // DEPTH_BINS)
        ),
        "loyalty": col("loyalty"),
    }

    def aggregate(df: DataFrame) -> DataFrame:
        subtotals = _subtotals(
            df.withColumns(labels), _PANELS_BY_VISITOR, _PANELS_BY_VIDEO
        )
        stringified = subtotals.withColumns(
            {panel: col(panel).cast("string") for panel in labels}
        )
        unpivoted = stringified.unpivot(
            stringified.drop(*labels).columns, list(labels), "panel", "label"
        )
        return _roll_up_kpis(
            filter_not_null(unpivoted, "label"), "panel", "label"
        ).drop(*_LOYALTY_SPLIT)

    totals = _aggregate_in_bounded_tasks(aggregate, enriched_plays, plays.count())
    # The top-N limit applies only to countries; every other label gets its own window partition.
    rank_window = Window.partitionBy(
        "panel", when(col("panel") != "country", col("label"))
    )
    rank = row_number().over(rank_window.orderBy(desc("unique_visitors"), "label"))
    return (
        totals.withColumn("place", rank).where(col("place") <= countries).drop("place")
    )


def compute_star_panels(star: StarSchema) -> DataFrame:
    """Run `compute_all_panels` for the star schema's selection, or for the default view if there is none."""
    return compute_all_panels(opening_plays(star), star.media, star.visitors)


def kpi_cube(enriched_plays: DataFrame) -> DataFrame:
    """Compute KPIs for every combination of `title` and `country`, where null means "all".

    Plays with a null label count towards "all" and do not get a separate row.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return _compute_kpis_by(
            _explode_filter_combinations(df), "title", "country"
        ).drop(*_LOYALTY_SPLIT)

    return _aggregate_in_bounded_tasks(
        aggregate, enriched_plays, enriched_plays.count()
    )


def _explode_filter_combinations(enriched_plays: DataFrame) -> DataFrame:
    """Explode each play to one row per matching filter combination (up to four), where null means "all"."""
    df = enriched_plays
    for name in ("title", "country"):
        label = col(name)
        filter_values = when(label.isNull(), array(label)).otherwise(
            array(label, lit(None))
        )
        df = df.withColumn(name, explode(filter_values))
    return df


def selection_kpis(enriched_plays: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute KPIs and the loyalty split for each saved selection, with zero counts if no plays match.

    Plays are matched to selections with an equi-join on title and country, so the date range
    predicate is evaluated only for selections with matching labels.
    """
    filters = selections.select(
        "selection_id",
        "start_date",
        "end_date",
        nullif("title", lit(ALL_VIDEOS)).alias("chosen_title"),
        nullif("country", lit(ALL_COUNTRIES)).alias("chosen_country"),
    )
    start = col("start_date")
    end = col("end_date")

    def aggregate(df: DataFrame) -> DataFrame:
        plays = _explode_filter_combinations(
            with_timestamp(df).withColumn("day", to_utc_date(col("date")))
        )
        matched_plays = plays.join(
            filters,
            col("title").eqNullSafe(col("chosen_title"))
            & col("country").eqNullSafe(col("chosen_country"))
            & (start.isNull() | end.isNull() | col("day").between(start, end)),
        )
        return _compute_kpis_by(matched_plays, "selection_id")

    totals = _aggregate_in_bounded_tasks(
        aggregate, enriched_plays, enriched_plays.count()
    )
    count_columns = [
        name
        for name in totals.columns
        if name not in ("selection_id", "avg_watched_pct")
    ]
    return (
        selections.select("selection_id")
        .join(totals, "selection_id", "left")
        .fillna(0, count_columns)
    )


def _aggregate_in_bounded_tasks(
    aggregate: Callable[[DataFrame], DataFrame], plays: DataFrame, count: int
) -> DataFrame:
    """Aggregate `count` plays, keeping the number of rows per task bounded as the input grows.

    Spark sizes tasks by input bytes, not by aggregation state. Range partitioning colocates a typical
    visitor's plays and splits those of a high-volume visitor. The subtotal shuffle is scaled to match.
    """
    if count <= PLAYS_PER_TASK:
        return aggregate(plays)
    spark = plays.sparkSession
    num_tasks = task_count(spark, count, PLAYS_PER_TASK)
    shuffle_partitions = max(
        num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            shuffle_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    }
    with default_settings(spark, settings):
        return materialize(
            aggregate(plays.repartitionByRange(num_tasks, "visitor_id", "media_id")),
            "headlines",
        )


def _compute_kpis_by(plays: DataFrame, *keys: str) -> DataFrame:
    """Compute KPIs and the loyalty split, grouped by `keys`."""
    return _roll_up_kpis(_subtotals(plays, [keys], [keys]), *keys)


def _subtotals(
    plays: DataFrame,
    by_visitor: Sequence[Sequence[str]],
    by_video: Sequence[Sequence[str]],
) -> DataFrame:
    """Compute per-visitor and per-video subtotals for the given grouping sets in a single pass.

    This expands each play to two rows per set, rather than the three needed for two distinct counts
    alongside regular sums, and provides the loyalty split at no extra cost.
    """
    percent = nan_to_null(col("watched_percent"))
    grouping_sets = [[*keys, "visitor_id"] for keys in by_visitor] + [
        [*keys, "media_id"] for keys in by_video
    ]
    return plays.groupingSets(
        grouping_sets, *dict.fromkeys(key for keys in grouping_sets for key in keys)
    ).agg(
        (grouping("media_id") == 1).alias("by_visitor"),
        F.sum("play_count").alias("play_count"),
        F.sum(percent).alias("percent_sum"),
        F.count(percent).alias("percent_count"),
    )


def _roll_up_kpis(subtotals: DataFrame, *keys: str) -> DataFrame:
    def sum_visitor_subtotals(column: str) -> Column:
        return F.sum(when(col("by_visitor"), col(column)))

    visitor_plays = when(col("visitor_id").isNotNull(), col("play_count"))
    return subtotals.groupBy(*keys).agg(
        sum_visitor_subtotals("play_count").alias("plays"),
        F.count("visitor_id").alias("unique_visitors"),
        try_divide(
            sum_visitor_subtotals("percent_sum"), sum_visitor_subtotals("percent_count")
        ).alias("avg_watched_pct"),
        F.count("media_id").alias("active_videos"),
        count_if(visitor_plays > 1).alias("returning_viewers"),
        count_if(visitor_plays == 1).alias("one_time_viewers"),
    )
