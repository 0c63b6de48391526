"""Data quality checks for gold table keys and value ranges, which are not enforced by constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from watchlake.functions.values import is_valid_percent, zero_if_null
from watchlake.operators.frames import (
    dated,
    lookup_join,
    filter_not_null,
    with_timestamp,
)
from watchlake.operators.star import StarSchema


def double_counted_plays(plays: DataFrame) -> DataFrame:
    """Find duplicate plays by known visitors, caused by the same timestamp appearing in different formats."""
    by_play_key = dated(filter_not_null(plays, "media_id", "visitor_id")).groupBy(
        "media_id", "visitor_id", "date"
    )
    surplus = F.sum("play_count") - F.max("play_count")
    return by_play_key.agg(
        count("*").alias("spellings"), surplus.alias("surplus_plays")
    ).where(col("spellings") > 1)


def check_gold_integrity(star: StarSchema) -> DataFrame:
    """Count violations of the gold tables' declared keys and value ranges, returning one row per check."""
    percent = col("watched_percent")
    unit_weight = lit(1)
    play_checks = {
        "play_date": (col("date").isNull(), unit_weight),
        "percent_range": (~is_valid_percent(percent), unit_weight),
    }
    return (
        _check_dimension_keys(star.fact, star.media, "media")
        .union(_check_dimension_keys(star.fact, star.visitors, "visitor"))
        .union(_count_violations(with_timestamp(star.fact), play_checks))
        .union(
            _count_violations(
                star.visitors,
                {"country_code": (~col("country").rlike(r"^[A-Z]{2}\z"), unit_weight)},
            )
        )
    )


def summarize_star(star: StarSchema) -> DataFrame:
    """Return one row with table row counts, the number of plays missing either dimension, and the play date range."""
    plays = with_timestamp(star.fact)
    for dimension, key in ((star.media, "media_id"), (star.visitors, "visitor_id")):
        plays = lookup_join(
            plays, dimension.select(key, lit(True).alias(f"has_{key}")), key
        )
    is_orphan = col("has_media_id").isNull() | col("has_visitor_id").isNull()
    combined = plays.select(
        lit("fact").alias("table"), is_orphan.alias("is_orphan"), "date"
    )
    for dimension, name in ((star.media, "media"), (star.visitors, "visitor")):
        combined = combined.unionByName(
            dimension.select(lit(name).alias("table")), allowMissingColumns=True
        )
    return combined.agg(
        *(
            count_if(col("table") == name).alias(f"{name}_rows")
            for name in ("media", "visitor", "fact")
        ),
        count_if("is_orphan").alias("orphan_plays"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    )


def _check_dimension_keys(
    fact: DataFrame, dimension: DataFrame, name: str
) -> DataFrame:
    """Check for null, duplicate, orphaned and unused keys using per-key row counts from the fact and dimension."""
    key = f"{name}_id"
    all_keys = fact.select(key, lit(True).alias("is_play")).union(
        dimension.select(key, lit(False))
    )
    key_counts = all_keys.groupBy(key).agg(
        count_if("is_play").alias("plays"), count_if(~col("is_play")).alias("entries")
    )
    fact_count = col("plays")
    dimension_count = col("entries")
    checks = {
        f"{name}_key": (col(key).isNull() | (dimension_count > 1), dimension_count),
        f"orphan_{name}": (dimension_count == 0, fact_count),
        f"unused_{name}": (fact_count == 0, dimension_count),
    }
    return _count_violations(key_counts, checks)


def _count_violations(
    df: DataFrame, checks: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Evaluate all checks in a single pass.

    Each check is a (violation condition, weight) pair. The weight is the number of table rows an input row represents.
    """
    results = (
        struct(
            lit(name).alias("check_name"),
            zero_if_null(F.sum(when(is_violation, weight))).alias("violations"),
            zero_if_null(F.sum(weight)).alias("checked"),
        )
        for name, (is_violation, weight) in checks.items()
    )
    return df.agg(array(*results).alias("results")).select(inline("results"))
