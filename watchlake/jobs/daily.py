"""Daily pipeline that turns polled API responses into queryable gold tables."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from watchlake.jobs import increments, ingest, medallion, publish, releases
from watchlake.lake import Lake
from watchlake.operators import metrics
from watchlake.operators.star import Selection
from watchlake.scratch import working_tables
from watchlake.sources.polling import Poll

logger = logging.getLogger(__name__)


@working_tables()
def run_day(
    poll: Poll,
    lake: Lake,
    database: str,
    run_time: datetime,
    *,
    use_marks: bool = False,
    incremental: bool = False,
    mask_addresses: bool = False,
    reported: Selection = Selection(),
) -> DataFrame:
    """Ingest, rebuild all layers, register gold and return the daily trend of plays matching `reported`.

    `run_time` becomes the checkpoint, so it must not be later than the start of the poll.
    With `incremental`, the layers are updated from new loads rather than rebuilt. A failed stage
    raises, so later stages do not run. Rerunning is always safe: events ingested twice are
    deduplicated, and every other stage is idempotent.
    """
    spark = poll.pages.sparkSession
    ingest_events = (
        ingest.ingest_since_marks if use_marks else ingest.ingest_since_checkpoint
    )

    logger.info("stage 1 of 2: ingest")
    ingest_events(poll, lake, run_time)
    logger.info(
        "stage 2 of 2: build bronze, silver and gold, and register gold in %s", database
    )
    if incremental:
        increments.update_tiers(spark, lake, run_time, mask_addresses)
        releases.register_gold(spark, lake, database)
    else:
        medallion.refresh_all(spark, lake, run_time, mask_addresses, database)
    plays_df = publish.registered_star(spark, database).where(reported).plays()
    return metrics.daily_trend(plays_df, metrics.active_videos())
