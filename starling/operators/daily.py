"""The repository and user daily tables.

Both are exact. A repository's stars and forks count distinct users, a user's starred projects
count distinct repositories; opened issues and pull requests count events, repeats included.
Every (date, key, name) group seen in the events gets a row, even when none of its events is
classified, and null ids or names form groups of their own.

The repository table has two conditional distinct counts. Written directly, Spark expands every
event into three rows before aggregating. Instead it is built in two levels: first one row per
(group, class, user) with an event count, then one row per group. Both levels aggregate
partially on the map side, so a repository holding a large share of all events is spread over
many tasks by its users before the small per-group rows meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.classes import FORK, ISSUE_OPENED, PR_OPENED, STAR, event_class
from starling.functions.schemas import REPO_DAILY, USER_DAILY


def _with_class(events: DataFrame) -> DataFrame:
    if "event_class" in events.columns:
        return events
    return events.withColumn("event_class", event_class("event_type", "action"))


def repo_partials(events: DataFrame) -> DataFrame:
    """First level of the repository table: one row per (date, repo, name, class, user).

    The user is kept only for stars and forks, whose distinct users are counted; other classes
    collapse to one row per group and class with the number of events in ``n``. Partials from
    different inputs add up: union them and group again with :func:`repo_daily_from_partials`.
    """
    ev = _with_class(events)
    user = F.when(F.col("event_class").isin(STAR, FORK), F.col("user_id"))
    return ev.groupBy("date", "repo_id", "repo_name", "event_class", user.alias("user_id")).agg(
        F.count(F.lit(1)).alias("n")
    )


def merge_repo_partials(partials: DataFrame) -> DataFrame:
    """Re-aggregate repository partials from several inputs into one row per partial key."""
    return partials.groupBy("date", "repo_id", "repo_name", "event_class", "user_id").agg(F.sum("n").alias("n"))


def repo_daily_from_partials(partials: DataFrame) -> DataFrame:
    """Second level of the repository table, from (merged) partials."""
    cls, user = F.col("event_class"), F.col("user_id")
    return (
        partials.groupBy("date", "repo_id", "repo_name")
        .agg(
            F.count_if((cls == STAR) & user.isNotNull()).alias("num_stars"),
            F.count_if((cls == FORK) & user.isNotNull()).alias("num_forks"),
            F.coalesce(F.sum(F.when(cls == ISSUE_OPENED, F.col("n"))), F.lit(0)).cast("long").alias("num_issues_created"),
            F.coalesce(F.sum(F.when(cls == PR_OPENED, F.col("n"))), F.lit(0)).cast("long").alias("num_prs_created"),
        )
        .select(*REPO_DAILY.fieldNames())
    )


def repo_daily(events: DataFrame) -> DataFrame:
    """Per day and repository: distinct stargazers, distinct forkers, opened issues, opened PRs."""
    return repo_daily_from_partials(repo_partials(events))


def user_partials(events: DataFrame) -> DataFrame:
    """First level of the user table: one row per (date, user, login, class, starred repo)."""
    ev = _with_class(events)
    repo = F.when(F.col("event_class") == STAR, F.col("repo_id"))
    cls = F.when(F.col("event_class").isin(STAR, ISSUE_OPENED, PR_OPENED), F.col("event_class"))
    return ev.groupBy("date", "user_id", "user_login", cls.alias("event_class"), repo.alias("repo_id")).agg(
        F.count(F.lit(1)).alias("n")
    )


def merge_user_partials(partials: DataFrame) -> DataFrame:
    """Re-aggregate user partials from several inputs into one row per partial key."""
    return partials.groupBy("date", "user_id", "user_login", "event_class", "repo_id").agg(F.sum("n").alias("n"))


def user_daily_from_partials(partials: DataFrame) -> DataFrame:
    """Second level of the user table, from (merged) partials."""
    cls, repo = F.col("event_class"), F.col("repo_id")
    return (
        partials.groupBy("date", "user_id", "user_login")
        .agg(
            F.count_if((cls == STAR) & repo.isNotNull()).alias("num_starred_projects"),
            F.coalesce(F.sum(F.when(cls == ISSUE_OPENED, F.col("n"))), F.lit(0)).cast("long").alias("num_issues_created"),
            F.coalesce(F.sum(F.when(cls == PR_OPENED, F.col("n"))), F.lit(0)).cast("long").alias("num_prs_created"),
        )
        .select(*USER_DAILY.fieldNames())
    )


def user_daily(events: DataFrame) -> DataFrame:
    """Per day and user, across repositories: distinct repos starred, opened issues, opened PRs.

    Forks are not counted. Written with one conditional distinct count, which Spark plans as a
    two-step aggregate without expanding rows.
    """
    ev = _with_class(events)
    cls = F.col("event_class")
    return (
        ev.groupBy("date", "user_id", "user_login")
        .agg(
            F.count_distinct(F.when(cls == STAR, F.col("repo_id"))).alias("num_starred_projects"),
            F.count_if(cls == ISSUE_OPENED).alias("num_issues_created"),
            F.count_if(cls == PR_OPENED).alias("num_prs_created"),
        )
        .select(*USER_DAILY.fieldNames())
    )
