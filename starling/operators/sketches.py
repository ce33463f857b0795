"""Approximate counts with small, mergeable state, for archives too large to count exactly.

- Daily active users: HyperLogLog++ (``approx_count_distinct``), partial per task, merged per day.
- Period stargazers: one HLL sketch per repository; or one per repository and day, stored once and
  united for any range of days (``hll_union_agg``).
- Stargazers won, kept and lost: one theta sketch per repository and week, as only those can be intersected.
- Most-starred repositories: the engine's frequent-items summary (``approx_top_k``), which tracks a
  fixed number of repositories per task. With 10,000 tracked, an estimate is off by about 0.02% of all
  star events at most, and exact while there are fewer repositories than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.operators.quality import star_rows
from starling.operators.reports import between_dates, week_start

HLL_LG_CONFIG_K = 14  # 2^14 buckets: about 0.8% relative standard error once a sketch is dense.
TRACKED_REPOS = 10_000
THETA_LG_ENTRIES = 13  # up to 8,192 users exactly; 1.1% relative standard error beyond.


def approx_daily_active_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date: estimated distinct active users and the exact number of events."""
    return events.groupBy("date").agg(
        F.approx_count_distinct("user_id", rsd).alias("active_users_estimate"),
        F.count(F.lit(1)).alias("events"),
    )


def daily_stargazer_sketches(events: DataFrame, start=None, end=None) -> DataFrame:
    """One HLL sketch of stargazers and a star count per (date, repo_id, repo_name)."""
    stars = star_rows(events, start, end).where(F.col("repo_name").isNotNull())
    return stars.groupBy("date", "repo_id", "repo_name").agg(
        F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("sketch"),
        F.count(F.lit(1)).alias("star_events"),
    )


def approx_period_stargazers(events: DataFrame, start=None, end=None) -> DataFrame:
    """Per (repo_id, repo_name): estimated distinct stargazers over the range, exact star events."""
    stars = star_rows(events, start, end).where(F.col("repo_name").isNotNull())
    return stars.groupBy("repo_id", "repo_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K)).alias("stargazers_estimate"),
        F.count(F.lit(1)).alias("star_events"),
    )


def period_stargazers_from_sketches(daily: DataFrame, start=None, end=None) -> DataFrame:
    """``approx_period_stargazers`` answered from stored ``daily_stargazer_sketches`` alone."""
    return between_dates(daily, start, end).groupBy("repo_id", "repo_name").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("stargazers_estimate"),
        F.sum("star_events").cast("long").alias("star_events"),
    )


def stargazers_to_date(daily: DataFrame) -> DataFrame:
    """Per stored daily sketch: estimated stargazers of that day, and of all days up to it.

    A repository has one row per day, so a window holds a few thousand sketches at most.
    """
    so_far = Window.partitionBy("repo_id", "repo_name").orderBy("date")
    return daily.select(
        "date",
        "repo_id",
        "repo_name",
        "star_events",
        F.hll_sketch_estimate("sketch").alias("stargazers_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("stargazers_to_date_estimate"),
    )


def approx_top_starred_repos(events: DataFrame, k: int = 20, start=None, end=None, tracked: int = TRACKED_REPOS) -> DataFrame:
    """The k most starred repositories by id over the range, from bounded-memory summaries."""
    if k < 1:
        raise ValueError("k must be a positive integer")
    tracked = max(tracked, k)
    summary = star_rows(events, start, end).agg(F.expr(f"approx_top_k(repo_id, {tracked}, {tracked})").alias("top"))
    order = [F.col("star_events_estimate").desc(), F.col("repo_id").asc()]
    estimates = summary.select(F.inline("top")).toDF("repo_id", "star_events_estimate")
    top = estimates.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "repo_id", "star_events_estimate")


def weekly_stargazer_sketches(events: DataFrame) -> DataFrame:
    """One theta sketch of stargazers and a star count per repository and Monday-based week."""
    stars = star_rows(events).where("user_id is not null")
    return stars.groupBy("repo_id", week_start("date").alias("week_start")).agg(
        F.theta_sketch_agg("user_id", THETA_LG_ENTRIES).alias("sketch"), F.count("*").alias("star_events")
    )


def stargazer_turnover(weekly: DataFrame) -> DataFrame:
    """Per repository and week: estimated stargazers that are new against the week before, kept, and lost.

    Answered from :func:`weekly_stargazer_sketches` alone, which is read twice: store it first. Each sketch goes to its
    own week and to the next one, so that both weeks of a repository meet in one aggregation. The first week has nothing to
    be compared with and gets no row.
    """
    first, last = weekly.agg(F.min("week_start"), F.max("week_start")).first()
    own = weekly.select("repo_id", "week_start", F.col("sketch").alias("now"), F.lit(None).cast("binary").alias("before"), "star_events")
    following = weekly.select("repo_id", F.date_add("week_start", 7), F.lit(None).cast("binary"), "sketch", F.lit(0).cast("long"))
    weeks = own.union(following).where((F.col("week_start") > F.lit(first)) & (F.col("week_start") <= F.lit(last)))
    both = weeks.groupBy("week_start", "repo_id").agg(
        F.first("now", ignorenulls=True).alias("now"), F.first("before", ignorenulls=True).alias("before"), F.sum("star_events").alias("star_events")
    )

    def only(one: str, other: str) -> F.Column:
        return F.coalesce(F.theta_sketch_estimate(F.theta_difference(one, other)), F.theta_sketch_estimate(one), F.lit(0))

    kept = F.coalesce(F.theta_sketch_estimate(F.theta_intersection("now", "before")), F.lit(0))
    return both.select(
        "week_start", "repo_id", "star_events",
        only("now", "before").alias("new_estimate"), kept.alias("kept_estimate"), only("before", "now").alias("lost_estimate"),
    )
