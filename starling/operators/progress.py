"""What follows what: stargazers who become contributors, and the lives of issues and pull requests.

Both reports need the first event of one kind after the first of another. Each such minimum is an aggregation joined
with the next kind of event, so that a very busy item is counted within each task and never gathered in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.classes import FORK, PR_OPENED, STAR
from starling.functions.timeparts import epoch_micros_to_ntz

MINUTE = 60_000_000
ITEM = ("repo_id", "kind", "number")


def funnel_steps(events: DataFrame) -> DataFrame:
    """Distinct stars, forks and opened pull requests of ``(repo_id, user_id, at, event_class)``."""
    known = events.where("repo_id is not null and user_id is not null and at is not null")
    return known.where(F.col("event_class").isin(STAR, FORK, PR_OPENED)).select("repo_id", "user_id", "event_class", "at").distinct()


def contributor_funnel(steps: DataFrame) -> DataFrame:
    """Stargazers per repository, those who forked it later, and those of them who then opened a pull request.

    Takes :func:`funnel_steps`, which is read several times: store it first. A step counts only if it is later than
    the first time that the user took the step before.
    """
    pair = ["repo_id", "user_id"]

    def first_after(event_class: str, before: DataFrame, instant: str, name: str) -> DataFrame:
        later = steps.where(F.col("event_class") == event_class).join(before, pair).where(F.col("at") > F.col(instant))
        return later.groupBy(pair).agg(F.min("at").alias(name))

    starred = steps.where(F.col("event_class") == STAR).groupBy(pair).agg(F.min("at").alias("starred"))
    forked = first_after(FORK, starred, "starred", "forked")
    contributed = first_after(PR_OPENED, forked, "forked", "contributed")
    users = starred.join(forked, pair, "left").join(contributed, pair, "left")
    return users.groupBy("repo_id").agg(
        F.count("starred").alias("stargazers"), F.count("forked").alias("forkers"), F.count("contributed").alias("contributors")
    )


def item_moves(events: DataFrame) -> DataFrame:
    """Distinct openings, closings and reopenings of issues and pull requests.

    Takes ``(event_type, repo_id, number, action, at)``; ``at`` is the instant in microseconds.
    """
    kind = F.when(F.col("event_type") == "IssuesEvent", "issue").when(F.col("event_type") == "PullRequestEvent", "pull_request")
    moves = events.withColumn("kind", kind).where(F.col("action").isin("opened", "closed", "reopened"))
    return moves.select(*ITEM, "action", "at").dropna().distinct()


def issue_lifecycles(moves: DataFrame) -> DataFrame:
    """One row per issue or pull request: when it opened, how long its first closing took, and whether it is open now.

    Takes :func:`item_moves`, which is read twice: store it first. Closings before the first opening don't end it, but
    are counted. Of a closing and a reopening at the same instant, the closing is taken to be the later.
    """
    closed = F.col("action") == "closed"
    items = moves.groupBy(*ITEM).agg(
        F.min(F.when(F.col("action") == "opened", F.col("at"))).alias("opened"),
        F.count_if(closed).alias("times_closed"),
        (~F.max(F.struct("at", closed.alias("closed")))["closed"]).alias("is_open"),
    )
    ends = moves.where(closed).join(items.select(*ITEM, "opened"), list(ITEM)).where("at >= opened")
    ends = ends.groupBy(*ITEM).agg(F.min("at").alias("ended"))
    return items.join(ends, list(ITEM), "left").select(
        *ITEM,
        epoch_micros_to_ntz("opened").alias("opened_at"),
        epoch_micros_to_ntz("ended").alias("first_closed_at"),
        F.floor((F.col("ended") - F.col("opened")) / MINUTE).alias("minutes_to_close"),
        "times_closed",
        "is_open",
    )
