"""Archive and event profiles: what landed, what was rejected, what repeats, what arrived late.

All of these read archive lines or parsed events and aggregate them, shuffling narrow
rows only. Distinct counts are exact and planned by Spark as partial aggregates keyed
by the counted value first, so one busy day, hour or file never lands whole in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starling.functions.classes import STAR
from starling.functions.timeparts import archive_epoch_hour, epoch_hour_start, event_epoch_hour
from starling.operators.reports import between_dates
from starling.operators.events import BAD_DATE, BLANK, MALFORMED, MISSING_TYPE, classify_events, line_outcomes
from starling.sources.lines import decode_lines


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per date: distinct active users (any event type), events, and distinct active repositories."""
    return events.groupBy("date").agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("repo_id").alias("active_repos"),
    )


def event_type_daily_counts(events: DataFrame) -> DataFrame:
    """Per (date, event_type): events, distinct users and distinct repositories."""
    return events.groupBy("date", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.count_distinct("repo_id").alias("distinct_repos"),
    )


def hourly_event_counts(events_with_created_at: DataFrame) -> DataFrame:
    """Per UTC hour of the event instant: events, distinct users, distinct repositories.

    Expects parsed events carrying their raw ``created_at``. Only full date-times count; offsets
    are honoured, so ``...T01:30:00+05:30`` falls in the 20:00 UTC hour of the day before.
    """
    hours = events_with_created_at.withColumn("_hour", event_epoch_hour("created_at")).where(F.col("_hour").isNotNull())
    counted = hours.groupBy("_hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.count_distinct("repo_id").alias("distinct_repos"),
    )
    return counted.select(epoch_hour_start("_hour").alias("hour_start"), "events", "distinct_users", "distinct_repos")


def late_arrivals_by_file(events_with_file: DataFrame) -> DataFrame:
    """Per archive file: events with a full date-time, how many landed after their own hour, and the worst lateness.

    Lateness is the hour the file name denotes minus the UTC hour containing the event, in
    whole hours. Expects parsed events carrying ``file_name`` and ``created_at``.
    """
    ev = events_with_file.withColumn("_hour", event_epoch_hour("created_at")).where(F.col("_hour").isNotNull())
    ev = ev.withColumn("_late", archive_epoch_hour("file_name") - F.col("_hour"))
    return ev.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("_late") >= 1).alias("late_events"),
        F.max("_late").alias("max_lateness_hours"),
    )


def archive_file_profile(lines: DataFrame) -> DataFrame:
    """Per archive file: its lines by outcome and the range of event dates it holds.

    ``lines = blank_lines + malformed_lines + rejected_lines + events`` for every file.
    """
    outcomes = line_outcomes(lines.select("file_name", "line"), "line")
    reason = F.col("reason")
    kept = reason.isNull()
    return outcomes.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(reason == BLANK).alias("blank_lines"),
        F.count_if(reason == MALFORMED).alias("malformed_lines"),
        F.count_if(reason.isin(MISSING_TYPE, BAD_DATE)).alias("rejected_lines"),
        F.count_if(kept).alias("events"),
        F.min(F.when(kept, F.col("date"))).alias("min_date"),
        F.max(F.when(kept, F.col("date"))).alias("max_date"),
    )


_ID_ONLY = StructType([StructField("id", StringType(), True)])


def repeated_event_ids(lines: DataFrame) -> DataFrame:
    """Event ids found on two or more lines, with copies, files, and the earliest and latest file.

    Files are ordered by the hour their name denotes (hours compare as numbers), then by name.
    Only the id is decoded, and only (id, file) pairs are shuffled.
    """
    ids = decode_lines(lines.select("file_name", "line"), "line", _ID_ONLY).where(F.col("id").isNotNull())
    order_key = F.struct(archive_epoch_hour("file_name").alias("h"), F.col("file_name").alias("f"))
    return (
        ids.groupBy(F.col("id").alias("event_id"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("file_name").alias("files"),
            F.min_by("file_name", order_key).alias("first_file"),
            F.max_by("file_name", order_key).alias("last_file"),
        )
        .where(F.col("copies") >= 2)
    )


def _name_changes(events: DataFrame, id_col: str, name_col: str) -> DataFrame:
    pairs = (
        events.where(F.col(id_col).isNotNull() & F.col(name_col).isNotNull())
        .groupBy(id_col, name_col)
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("events"))
    )
    # One row per (id, name) pair reaches the window, so a partition holds only one id's names.
    names = F.count(F.lit(1)).over(Window.partitionBy(id_col))
    return pairs.withColumn("_names", names).where(F.col("_names") >= 2).drop("_names")


def repo_name_changes(events: DataFrame) -> DataFrame:
    """Repositories seen under two or more names (compared exactly), one row per (id, name)."""
    return _name_changes(events, "repo_id", "repo_name")


def user_login_changes(events: DataFrame) -> DataFrame:
    """Users seen under two or more logins (compared exactly), one row per (id, login)."""
    return _name_changes(events, "user_id", "user_login")


def star_rows(events: DataFrame, start=None, end=None) -> DataFrame:
    """Star events in an inclusive date range with a repository id."""
    stars = classify_events(events).where((F.col("event_class") == STAR) & F.col("repo_id").isNotNull())
    return between_dates(stars, start, end)


def period_distinct_stargazers(events: DataFrame, start=None, end=None) -> DataFrame:
    """Per (repo_id, repo_name): distinct users who starred over the whole range, and star events.

    Daily tables can only give sums of daily counts; this counts each user once per period.
    """
    stars = star_rows(events, start, end).where(F.col("repo_name").isNotNull())
    return stars.groupBy("repo_id", "repo_name").agg(
        F.count_distinct("user_id").alias("stargazers"), F.count(F.lit(1)).alias("star_events")
    )
