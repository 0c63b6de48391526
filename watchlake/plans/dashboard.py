"""Marketing dashboard queries. Each panel takes a `selection` that filters by date range, title and country."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchlake.jobs import medallion, publish, releases
from watchlake.lake import Lake
from watchlake.operators import metrics, panels
from watchlake.operators.star import Selection, StarSchema
from watchlake.plans.dataset import (
    GOLD_SNAPSHOTS,
    Source,
    generate_database_name,
    create_lake,
    resolve_output_lake,
    stored_plays,
    read_stored_star,
    table,
)
from watchlake.scratch import new_scratch_dir
from watchlake.sources.tables import dataset_path

EVERYTHING = Selection()
DETAIL_SELECTION = Selection(
    date(2024, 2, 1), date(2024, 2, 29), title="Welcome Tour", country="US"
)
EXPORT_SELECTION = Selection(date(2024, 2, 1), date(2024, 3, 31))


def dashboard_refresh(
    spark: SparkSession, source: Source, selection: Selection = EVERYTHING
) -> DataFrame:
    """Compute all dashboard panels. Dataset tables are registered as gold tables and read through the catalog."""
    if isinstance(source, Lake):
        return panels.compute_star_panels(
            read_stored_star(spark, source).where(selection)
        )
    paths = {
        name: dataset_path(source, snapshot)
        for snapshot, name in GOLD_SNAPSHOTS.items()
    }
    database = generate_database_name()
    releases.register_gold(spark, create_lake(spark), database, paths)
    return publish.dashboard_panels(spark, database, selection)


def enriched_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return all plays joined with the media and visitor dimensions."""
    return read_stored_star(spark, source).records()


def filtered_records(
    spark: SparkSession, source: Source, selection: Selection = DETAIL_SELECTION
) -> DataFrame:
    """Return the enriched plays matching `selection` for the detail table."""
    return read_stored_star(spark, source).where(selection).records()


def csv_export(
    spark: SparkSession, source: Source, selection: Selection = EXPORT_SELECTION
) -> DataFrame:
    """Export the records matching `selection` to CSV and read them back."""
    return publish.export_records(
        read_stored_star(spark, source).where(selection),
        new_scratch_dir(spark, "export"),
    )


def filter_options(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sorted options for the title and country filters."""
    return metrics.filter_options(read_stored_star(spark, source))


def date_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Return data availability flags and the default range for the date filter."""
    return metrics.date_bounds(stored_plays(spark, source))


def headline_kpis(
    spark: SparkSession, source: Source, selection: Selection = EVERYTHING
) -> DataFrame:
    """Compute total plays, unique visitors, mean percent watched and active videos."""
    return metrics.headline_kpis(_read_filtered_plays(spark, source, selection))


def daily_trend(
    spark: SparkSession, source: Source, selection: Selection = EVERYTHING
) -> DataFrame:
    """Count plays and unique visitors per day."""
    return metrics.daily_trend(_read_filtered_plays(spark, source, selection))


def watch_histogram(
    spark: SparkSession, source: Source, selection: Selection = EVERYTHING
) -> DataFrame:
    """Compute a histogram of watch depth."""
    return metrics.compute_watch_histogram(
        _read_filtered_plays(spark, source, selection)
    )


def video_performance(
    spark: SparkSession, source: Source, selection: Selection = EVERYTHING
) -> DataFrame:
    """Rank titles by plays, with unique visitors and mean percent watched for each."""
    return metrics.video_performance(
        _read_filtered_plays(spark, source, selection, media=True)
    )


def visitors_by_country(
    spark: SparkSession, source: Source, selection: Selection = EVERYTHING
) -> DataFrame:
    """Count unique visitors per country."""
    visitors = table(spark, source, "stored_visitors")
    return metrics.count_visitors_by_country(
        _read_filtered_plays(spark, source, selection), visitors
    )


def top_countries(
    spark: SparkSession, source: Source, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return the top 20 countries by unique visitors."""
    visitors = table(spark, source, "stored_visitors")
    return metrics.get_top_countries(
        _read_filtered_plays(spark, source, selection), visitors
    )


def top_videos_per_country(
    spark: SparkSession, source: Source, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return the top 10 titles by plays for each visitor country."""
    star = read_stored_star(spark, source).where(selection)
    return metrics.top_videos_per_country(star.plays(media=True, visitors=True))


def plays_per_visitor(
    spark: SparkSession, source: Source, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return total plays per visitor."""
    return metrics.plays_per_visitor(_read_filtered_plays(spark, source, selection))


def loyalty_split(
    spark: SparkSession, source: Source, selection: Selection = EVERYTHING
) -> DataFrame:
    """Count returning and one-time viewers."""
    return metrics.loyalty_split(_read_filtered_plays(spark, source, selection))


def selection_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Compute headline KPIs and returning and one-time viewer counts for each saved selection."""
    plays = read_stored_star(spark, source).plays(media=True, visitors=True)
    return panels.selection_kpis(plays, table(spark, source, "saved_selections"))


def kpi_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Write a cube of headline KPIs by title and country to the gold layer."""
    cube = panels.kpi_cube(
        read_stored_star(spark, source).plays(media=True, visitors=True)
    )
    return medallion.write_gold_table(
        cube, resolve_output_lake(spark, source), "kpi_cube"
    )


def _read_filtered_plays(
    spark: SparkSession, source: Source, selection: Selection, media: bool = False
) -> DataFrame:
    """Read the plays matching `selection`, loading dimension tables only when needed."""
    star = StarSchema(
        stored_plays(spark, source),
        table(spark, source, "stored_media") if media or selection.has_title else None,
        table(spark, source, "stored_visitors") if selection.has_country else None,
        selection,
    )
    return star.plays(media=media)
