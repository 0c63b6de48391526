"""Star schema queries: join plays to their dimensions and apply dashboard filters."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from watchlake.functions.times import end_of_day, start_of_day
from watchlake.operators.frames import lookup_join, with_timestamp

# Sentinel values that disable the corresponding filter.
ALL_VIDEOS = "All videos"
ALL_COUNTRIES = "All countries"


@dataclass(frozen=True)
class Selection:
    """Dashboard filter criteria, all of which are optional.

    The date range covers whole UTC days and applies only if both bounds are set, in which case plays
    without a valid timestamp are excluded. Title and country match exactly; country refers to the visitor.
    """

    start: date | None = None
    end: date | None = None
    title: str | None = None
    country: str | None = None

    @property
    def has_range(self) -> bool:
        return self.start is not None and self.end is not None

    @property
    def has_title(self) -> bool:
        return self.title not in (None, ALL_VIDEOS)

    @property
    def has_country(self) -> bool:
        return self.country not in (None, ALL_COUNTRIES)


@dataclass(frozen=True)
class StarSchema:
    """The gold fact and dimension tables, with a dashboard filter.

    The fact table's `date` may be a timestamp or a timestamp string. If the table is partitioned by `day`,
    date range filters use partition pruning. Unused dimensions may be omitted.
    """

    fact: DataFrame
    media: DataFrame | None = None
    visitors: DataFrame | None = None
    selection: Selection = Selection()

    def where(self, selection: Selection) -> StarSchema:
        return replace(self, selection=selection)

    def plays(self, media: bool = False, visitors: bool = False) -> DataFrame:
        """Return the filtered plays, joined only to the dimensions that are requested or filtered on.

        Spark cannot know that dimension keys are unique, so it would not eliminate an unused join.
        """
        df, filters = self.fact, self.selection
        if filters.has_range and "day" in df.columns:
            df = df.where(col("day").between(filters.start, filters.end))
        elif filters.has_range:
            df = with_timestamp(df).where(
                col("date").between(
                    start_of_day(filters.start), end_of_day(filters.end)
                )
            )
        if media or filters.has_title:
            df = lookup_join(df, self.media, "media_id", suffix="_media")
        if filters.has_title:
            df = df.where(col("title") == filters.title)
        if visitors or filters.has_country:
            df = lookup_join(df, self.visitors, "visitor_id", suffix="_visitor")
        if filters.has_country:
            df = df.where(col("country") == filters.country)
        return df.drop("day")

    def records(self) -> DataFrame:
        """Return the filtered plays with all video and visitor attributes, and `date` as a timestamp."""
        return with_timestamp(self.plays(media=True, visitors=True))
