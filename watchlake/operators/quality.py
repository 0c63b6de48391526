"""Audits of loads: what was lost, came late, came twice or changed its shape."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    map_from_entries,
    map_keys,
    nullif,
    sort_array,
    struct,
    try_divide,
    when,
)

from watchlake.functions.times import parse_instant, shift_timestamp
from watchlake.functions.values import finite_number, is_valid_percent, zero_if_null
from watchlake.operators.frames import (
    build_date_spine,
    dated,
    lookup_join,
    filter_not_null,
)
from watchlake.operators.marks import event_time_text
from watchlake.operators.paging import filter_accepted, judge_replies
from watchlake.operators.silver import landed_event_key, with_event_day
from watchlake.schemas import EVENT_KEY, UNKNOWN_TITLE
from watchlake.scratch import materialize

LOOKBACK_HOURS = (0, 1, 6, 24, 72, 168, 720)

# A load is compared with this many earlier days and may differ from them by this factor.
ALERT_DAYS = 7
ALERT_FACTOR = 2.0
# A fault in at most this share of a load's rows raises no alert.
ALERT_SHARE = 0.02


def _percent_viewed() -> Column:
    return finite_number(col("percent_viewed"))


def _get_first_arrivals(landed: DataFrame) -> DataFrame:
    return landed.groupBy(*landed_event_key()).agg(
        F.min("load_date").alias("load_date")
    )


def compute_load_quality(landed: DataFrame) -> DataFrame:
    """Volume, new events and unusable values for each calendar day, with zeros where nothing landed."""
    faults = {
        "no_visitor": col("visitor_key").isNull(),
        "no_title": nullif("media_name", lit(UNKNOWN_TITLE)).isNull(),
        "bad_time": parse_instant(col("received_at")).isNull(),
        "bad_percent": ~is_valid_percent(_percent_viewed()).eqNullSafe(True),
    }
    deliveries = landed.groupBy("load_date").agg(
        count("*").alias("delivered"),
        *(F.sum(fault.cast("long")).alias(name) for name, fault in faults.items()),
    )
    novelties = (
        _get_first_arrivals(landed)
        .groupBy("load_date")
        .agg(count("*").alias("new_events"))
    )
    days = (
        build_date_spine(landed, "load_date")
        .join(deliveries, "load_date", "left")
        .join(novelties, "load_date", "left")
    )
    return days.select("load_date", "delivered", "new_events", *faults).fillna(0)


def load_alerts(
    quality: DataFrame, days: int = ALERT_DAYS, factor: float = ALERT_FACTOR
) -> DataFrame:
    """Each `load_quality` day's volume and fault shares beside what was `usual` in the `days` before.

    It is an alert if nothing landed, if the volume is off by more than `factor` either way, or if a
    share has grown by more than `factor` and is above `ALERT_SHARE`. Days without a load are not usual.
    """
    faults = ["repeats", "no_visitor", "no_title", "bad_time", "bad_percent"]
    counts = quality.withColumns(
        {"volume": col("delivered"), "repeats": col("delivered") - col("new_events")}
    )
    measures = counts.unpivot(
        ["load_date", "delivered"], ["volume", *faults], "measure", "rows"
    )

    is_volume = col("measure") == "volume"
    base = when(is_volume, least("delivered", lit(1))).otherwise(col("delivered"))
    before = Window.partitionBy("measure").orderBy("load_date").rowsBetween(-days, -1)
    compared = measures.select(
        "load_date",
        "measure",
        when(is_volume, col("rows"))
        .otherwise(try_divide("rows", "delivered"))
        .alias("observed"),
        try_divide(F.sum("rows").over(before), F.sum(base).over(before)).alias("usual"),
    )
    observed = col("observed")
    usual = col("usual")
    too_low = is_volume & ((observed == 0) | (observed * factor < usual))
    too_high = (observed > usual * factor) & (observed > ALERT_SHARE)
    return compared.withColumn("is_alert", (too_low | too_high).eqNullSafe(True))


def summarize_late_arrivals(landed: DataFrame) -> DataFrame:
    """How each day's play count grew from load to load, to show when a day is complete."""
    events = filter_not_null(with_event_day(_get_first_arrivals(landed)), "day")
    arrivals = events.groupBy("day", "load_date").agg(count("*").alias("new_plays"))
    of_day = Window.partitionBy("day")
    so_far = F.sum("new_plays").over(of_day.orderBy("load_date"))
    return arrivals.select(
        "day",
        "load_date",
        datediff("load_date", "day").alias("delay_days"),
        "new_plays",
        so_far.alias("plays_so_far"),
        (so_far / F.sum("new_plays").over(of_day)).alias("share_so_far"),
    )


def lookback_coverage(
    landed: DataFrame, hours: Sequence[int] = LOOKBACK_HOURS
) -> DataFrame:
    """For each candidate lookback, how many dated events an ingestion with per-video marks would have missed.

    When an event first arrived, its video's mark stood at the latest event time of earlier loads.
    The event is missed unless it is later than that mark less the lookback. As in ingestion, the time
    falls back to `created_at`.
    """
    events = landed.groupBy(*landed_event_key(), event_time_text().alias("event_time"))
    arrivals = dated(events.agg(F.min("load_date").alias("load_date")), "event_time")
    earlier_loads = (
        Window.partitionBy("media_id")
        .orderBy("load_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    marks = (
        landed.groupBy(col("target_media_id").alias("media_id"), "load_date")
        .agg(F.max(parse_instant(event_time_text())).alias("mark"))
        .withColumn("mark", F.max("mark").over(earlier_loads))
    )

    def outcome(lookback: int) -> Column:
        missed = count_if(
            col("event_time")
            <= shift_timestamp(col("mark"), -timedelta(hours=lookback))
        )
        return struct(
            lit(lookback).alias("lookback_hours"),
            count("*").alias("events"),
            missed.alias("missed"),
        )

    outcomes = lookup_join(arrivals, marks, ["media_id", "load_date"]).agg(
        array(*map(outcome, hours)).alias("outcomes")
    )
    return outcomes.select(inline("outcomes")).withColumn(
        "share_caught", 1 - try_divide("missed", "events")
    )


def redelivery_conflicts(landed: DataFrame) -> DataFrame:
    """Events whose copies disagree, with the number of different values per field; null is a value.

    A narrow first pass finds the few events that came more than once. Only their copies go on to
    the four distinct counts, which cost a row each.
    """
    fields = {
        "percents": _percent_viewed(),
        "titles": col("media_name"),
        "addresses": col("ip"),
        "countries": col("country"),
    }
    copies = landed.select(
        *landed_event_key(), *(value.alias(name) for name, value in fields.items())
    )
    repeated = copies.groupBy(*EVENT_KEY).count().where(col("count") > 1)
    values = (
        (count_distinct(name) + F.max(col(name).isNull().cast("int"))).alias(name)
        for name in fields
    )
    events = lookup_join(copies, repeated, EVENT_KEY, "left_semi").groupBy(*EVENT_KEY)
    return events.agg(count("*").alias("copies"), *values).where(greatest(*fields) > 1)


def get_changes_since(landed: DataFrame, last_load: date) -> DataFrame:
    """Events that loads after `last_load` have `added` or whose percent they have `revised`.

    Both states come from one aggregation, so no earlier snapshot is stored or joined.
    """
    copy = struct("extracted_at", _percent_viewed().alias("percent"))
    states = (
        landed.select(*landed_event_key(), copy.alias("copy"), "load_date")
        .groupBy(*EVENT_KEY)
        .agg(
            F.max(when(col("load_date") <= last_load, col("copy"))).alias("old"),
            F.max("copy").alias("new"),
        )
    )
    added = col("old").isNull()
    return states.where(
        added | ~col("old.percent").eqNullSafe(col("new.percent"))
    ).select(
        *EVENT_KEY,
        when(added, "added").otherwise("revised").alias("change_kind"),
        col("old.percent").alias("old_percent"),
        col("new.percent").alias("new_percent"),
    )


def reconcile_ingest(replies: DataFrame, landed: DataFrame) -> DataFrame:
    """Per video, the events the API `served`, those `missing` from the landing zone, and those `skipped`.

    A missing event is skipped for good if it is no later than the video's latest landed event,
    because an incremental run will never ask for it again.
    """
    served = filter_accepted(judge_replies(replies)).select(
        col("media_id").alias("target_media_id"), inline("events")
    )
    sightings = served.select(*landed_event_key(), lit(True).alias("served"))
    sightings = sightings.union(landed.select(*landed_event_key(), lit(False)))
    events = sightings.groupBy(*EVENT_KEY).agg(
        bool_or("served").alias("served"), bool_and("served").alias("missing")
    )
    reached = landed.groupBy(col("target_media_id").alias("media_id")).agg(
        F.max(parse_instant(col("received_at"))).alias("landed_until")
    )
    skipped = col("missing") & (
        parse_instant(col("captured_timestamp")) <= col("landed_until")
    )
    return (
        lookup_join(events.where("served"), reached, "media_id")
        .groupBy("media_id")
        .agg(
            count("*").alias("served"),
            count_if("missing").alias("missing"),
            count_if(skipped).alias("skipped"),
        )
    )


def detect_schema_drift(events: DataFrame) -> DataFrame:
    """Per load and field of any load, how many (`load_date`, `fields`) rows carry it and whether it came or went.

    A field's tallies are gathered into one map, with an entry per load day, and then looked up for
    every load.
    """
    fields = col("fields")
    name = col("field_name")
    # Each event also yields the null name, whose tally is the number of events in the load.
    names = array_append(array_distinct(map_keys(fields)), lit(None).cast("string"))
    tallies = (
        filter_not_null(events, "load_date")
        .withColumn("field_name", explode(names))
        .groupBy("load_date", "field_name")
        .agg(count("*").alias("present"), count(fields[name]).alias("filled"))
    )
    tallies = materialize(tallies, "field-tallies")
    load = struct("load_date", col("present").alias("events"))
    loads = tallies.where(name.isNull()).agg(sort_array(collect_list(load))).scalar()
    by_load = map_from_entries(
        collect_list(struct("load_date", struct("present", "filled")))
    )
    grid = (
        filter_not_null(tallies, "field_name")
        .groupBy("field_name")
        .agg(by_load.alias("by_load"))
    )
    grid = grid.withColumn("loads", loads).select(
        "field_name", "by_load", inline("loads")
    )

    tally = col("by_load")[col("load_date")]
    counts = grid.select(
        "load_date",
        "field_name",
        "events",
        zero_if_null(tally["present"]).alias("present"),
        zero_if_null(tally["filled"]).alias("filled"),
    )
    there = col("present") > 0
    was_there = lag(there).over(Window.partitionBy("field_name").orderBy("load_date"))
    drift = (
        when(there & ~was_there, "added")
        .when(~there & was_there, "dropped")
        .otherwise("none")
    )
    return counts.withColumn("drift", drift)
