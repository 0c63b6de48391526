"""Recommending unseen videos.

A video's score for a visitor blends its popularity with its highest affinity to any video the visitor
has played. Affinities are learned from all transitions between videos. A visitor who played n videos has
seen at most n entries of any list, so taking the top n + `count` candidates from each played video's list
and from the popularity ranking gives exactly the same result as scoring the whole catalog.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from watchlake.functions.times import start_of_day
from watchlake.functions.values import zero_if_null
from watchlake.operators.frames import lookup_join
from watchlake.operators.ranking import with_row_number, get_top_n_per_group
from watchlake.operators.sessions import filter_journey_plays, count_video_transitions
from watchlake.scratch import materialize, materialize_measured
from watchlake.session import task_count

# The share of a score that comes from the visitor's own plays rather than from popularity.
TASTE_WEIGHT = 0.6
# Smooth transition counts so that a single random transition does not produce a strong affinity.
MOVE_DISCOUNT = 0.75
PRIOR_MOVES = 10

# Candidates far outnumber views, so they are counted first and repartitioned to about this many per task.
OFFERS_PER_TASK = 750_000
# A visitor's candidates get one salt bucket per this many played videos, to mitigate skew from crawlers.
VIDEOS_PER_LANE = 100
# Nearly every visitor joins to the top-ranked catalog rows, so this many are broadcast.
POPULAR_HEAD = 10_000
# A video's list is split into pages of this many entries; its first page is replicated once per this many viewers.
PAGE_ENTRIES = 32
VIEWERS_PER_COPY = 5_000

_VIEW = ["visitor_id", "media_id"]


class Recommender:
    """Item-to-item recommender trained on the plays before `cut`.

    The model consists of two temporary tables: the `catalog` of (`media_id`, `popularity`, `rank`) and the
    `affinities` of (`played`, `media_id`, `affinity`).
    """

    def __init__(self, plays: DataFrame, cut: date, count: int = 10) -> None:
        self.count = count
        valid_plays = filter_journey_plays(plays)
        training = valid_plays.where(col("date") < start_of_day(cut))
        self._later = (
            valid_plays.where(col("date") >= start_of_day(cut))
            .select(*_VIEW)
            .distinct()
        )
        self._views, metrics = materialize_measured(
            training.select(*_VIEW).distinct(), "views", count=F.count("*")
        )
        self._view_count = metrics["count"]

        popularity = self._views.groupBy("media_id").agg(
            (F.count("*") / max(metrics["count"], 1)).alias("popularity")
        )
        self.catalog = materialize(
            with_row_number(popularity, [desc("popularity"), "media_id"], "rank"),
            "catalog",
        )
        self.affinities = materialize(
            _compute_affinities(
                materialize(count_video_transitions(training), "moves")
            ),
            "affinities",
        )

    def recommend(self) -> DataFrame:
        """Return each visitor's top unseen videos as (`visitor_id`, `place`, `media_id`, `score`)."""
        video_counts = self._views.groupBy("visitor_id").agg(
            F.count("*").alias("videos")
        )
        max_rank = col("videos") + self.count
        num_salts = ceil(col("videos") / VIDEOS_PER_LANE)
        video_counts, popularity_metrics = materialize_measured(
            video_counts, "breadth", offers=zero_if_null(F.sum(max_rank))
        )
        list_lengths = lookup_join(
            self.affinities.groupBy("played").count(), self._audiences(), "played"
        )
        views = lookup_join(self._views, video_counts, "visitor_id")
        views = lookup_join(
            views, list_lengths.withColumnRenamed("played", "media_id"), "media_id"
        )
        views = views.withColumn("depth", least(zero_if_null("count"), max_rank)).drop(
            "count"
        )
        views, view_metrics = materialize_measured(
            views, "depths", offers=zero_if_null(F.sum("depth")), views=F.count("*")
        )

        candidates = self._offers_by_taste(views, self._tasks(view_metrics["offers"]))
        candidates = candidates.union(
            self._offers_by_popularity(
                video_counts, self._tasks(popularity_metrics["offers"])
            )
        )
        seen = views.select(*_VIEW, "videos").withColumn("seen", lit(True))
        scored = (
            candidates.unionByName(seen, allowMissingColumns=True)
            .select(
                *_VIEW,
                "score",
                "seen",
                pmod(xxhash64("media_id"), num_salts).alias("lane"),
            )
            .repartition(
                self._tasks(
                    view_metrics["offers"]
                    + popularity_metrics["offers"]
                    + view_metrics["views"]
                ),
                "visitor_id",
                "lane",
            )
            .groupBy(*_VIEW, "lane")
            .agg(F.max("score").alias("score"), F.max("seen").alias("seen"))
            .where(col("seen").isNull())
        )
        top_n = get_top_n_per_group(
            scored, "visitor_id", [desc("score"), "media_id"], self.count
        )
        return top_n.select("visitor_id", "place", "media_id", "score")

    def report(self, recommendations: DataFrame) -> DataFrame:
        """Return one row with the hit rates of `recommendations` and of a most-popular-unseen-videos baseline.

        Only visitors who later played an unseen catalog video are evaluated; a hit is such a video in their list.
        """
        ranks = self.catalog.select("media_id", "rank")
        num_partitions = self._tasks(self._view_count * self.count)
        holdout, views, top_n = (
            df.repartition(num_partitions, *_VIEW)
            for df in (self._later, self._views, recommendations)
        )
        relevant = holdout.join(views, _VIEW, "left_anti").join(top_n, _VIEW, "left")
        visitor_hits = (
            lookup_join(relevant, ranks, "media_id", "inner")
            .groupBy("visitor_id")
            .agg(
                bool_or(col("place").isNotNull()).alias("model_hit"),
                F.min("rank").alias("wanted_rank"),
            )
        )
        # In the popularity baseline, a relevant video moves up one rank for each more popular video already seen.
        baseline_rank = col("wanted_rank") - count_if(col("rank") < col("wanted_rank"))
        seen = lookup_join(
            lookup_join(self._views, visitor_hits, "visitor_id", "inner"),
            ranks,
            "media_id",
        )
        outcomes = seen.groupBy(*visitor_hits.columns).agg(
            (baseline_rank <= self.count).alias("popular_hit")
        )
        return outcomes.agg(
            F.count("*").alias("visitors"),
            try_divide(count_if("model_hit"), F.count("*")).alias("hit_rate"),
            try_divide(count_if("popular_hit"), F.count("*")).alias(
                "popularity_hit_rate"
            ),
        )

    def _tasks(self, offers: int) -> int:
        return task_count(self._views.sparkSession, offers, OFFERS_PER_TASK)

    def _audiences(self) -> DataFrame:
        return self.catalog.select(
            "media_id", ceil(col("popularity") * self._view_count)
        ).toDF("played", "viewers")

    def _offers_by_taste(self, views: DataFrame, num_partitions: int) -> DataFrame:
        """Return the top candidates from each played video's list. Even a crawler gets at most one row per affinity."""
        pairs = lookup_join(self.affinities, self.catalog, "media_id")
        scored = pairs.select("played", "media_id", _score(col("affinity")))
        rank_window = Window.partitionBy("played").orderBy(desc("score"), "media_id")
        ranked = scored.withColumn("rank", row_number().over(rank_window))
        entries = sort_array(collect_list(struct("rank", "media_id", "score"))).alias(
            "entries"
        )
        pages = ranked.groupBy("played", _rank_to_page("rank").alias("page")).agg(
            entries
        )

        # Salt the join to spread a popular video's viewers across partitions. Far fewer of them need each later page.
        num_salts = ceil(col("viewers") / (VIEWERS_PER_COPY * (col("page") + 1) ** 2))
        pages = lookup_join(pages, self._audiences(), "played")
        pages = pages.withColumn("copy", explode(sequence(lit(0), num_salts - 1)))
        played = views.where(col("depth") > 0).withColumnRenamed("media_id", "played")
        page_requests = played.withColumn(
            "page", explode(sequence(lit(0), _rank_to_page("depth")))
        )
        page_requests = page_requests.withColumn(
            "copy", pmod(xxhash64("visitor_id"), num_salts)
        )

        join_keys = ["played", "page", "copy"]
        page_requests, pages = (
            df.drop("viewers").repartition(num_partitions, *join_keys)
            for df in (page_requests, pages)
        )
        top_entries = F.slice(
            "entries", 1, (col("depth") - col("page") * PAGE_ENTRIES).cast("int")
        )
        candidates = page_requests.join(pages, join_keys).select(
            "visitor_id", "videos", inline(top_entries)
        )
        return candidates.select(*_VIEW, "videos", "score")

    def _offers_by_popularity(
        self, video_counts: DataFrame, num_partitions: int
    ) -> DataFrame:
        """Return the n + `count` most popular videos for a visitor who played n, leaving at least `count` unseen."""
        max_rank = col("videos") + self.count
        in_head = col("rank") <= POPULAR_HEAD
        head_ranks = sequence(lit(1), least(max_rank, lit(POPULAR_HEAD)))
        all_ranks = sequence(lit(1), max_rank)
        head = video_counts.repartition(num_partitions, "visitor_id").withColumn(
            "rank", explode(head_ranks)
        )
        tail = (
            video_counts.where(max_rank > POPULAR_HEAD)
            .withColumn("rank", explode(all_ranks))
            .where(~in_head)
        )
        candidates = lookup_join(
            head, broadcast(self.catalog.where(in_head)), "rank", "inner"
        )
        return candidates.union(
            lookup_join(tail, self.catalog, "rank", "inner")
        ).select(*_VIEW, "videos", _score(lit(0.0)))


def _rank_to_page(rank_col: str) -> Column:
    return floor((col(rank_col) - 1) / PAGE_ENTRIES)


def _score(affinity: Column) -> Column:
    return (TASTE_WEIGHT * affinity + (1 - TASTE_WEIGHT) * col("popularity")).alias(
        "score"
    )


def _compute_affinities(transitions: DataFrame) -> DataFrame:
    """Compute the smoothed share of each `played` video's transitions that go to or come from each other video."""
    bidirectional = transitions.union(
        transitions.select("to_media", "from_media", "moves")
    ).toDF("played", "media_id", "moves")
    pairs = bidirectional.groupBy("played", "media_id").agg(
        F.sum("moves").alias("moves")
    )
    totals = bidirectional.groupBy("played").agg(F.sum("moves").alias("all_moves"))
    affinity = (col("moves") - MOVE_DISCOUNT) / (col("all_moves") + PRIOR_MOVES)
    return lookup_join(pairs, totals, "played").select(
        "played", "media_id", affinity.alias("affinity")
    )
