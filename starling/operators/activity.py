"""What users do over time: sessions, and how many were active lately."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.timeparts import epoch_micros_to_ntz

MINUTE = 60_000_000


def session_slots(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Events of ``(user_id, at, repo_id)`` counted per user, repository and slot of ``gap_minutes``.

    ``at`` is the instant in microseconds. Two events of one slot are less than the gap apart, so a slot never falls
    into two sessions. A very active user is counted within each task first and leaves few rows.
    """
    timed = events.where("user_id is not null and at is not null")
    slot = F.floor(F.col("at") / (gap_minutes * MINUTE)).alias("slot")
    return timed.groupBy("user_id", slot, "repo_id").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("events"))


def user_sessions(slots: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of every user from :func:`session_slots`, which is read twice: store it first.

    An event more than the gap after the one before starts a session; exactly the gap goes on with it. One row per
    session: its first and last instant as UTC wall-clock times, its events, repeats included, and its repositories.
    """
    in_order = Window.partitionBy("user_id").orderBy("slot")
    bounds = slots.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    idle = F.col("first") - F.lag("last").over(in_order)
    starts = bounds.withColumn("start", F.when(idle.isNull() | (idle > gap_minutes * MINUTE), F.col("first")))
    named = starts.select("user_id", "slot", F.last("start", ignorenulls=True).over(in_order).alias("start"))
    sessions = slots.join(named, ["user_id", "slot"]).groupBy("user_id", "start").agg(
        F.max("last").alias("end"), F.sum("events").alias("events"), F.count_distinct("repo_id").alias("repos")
    )
    return sessions.select(
        "user_id", epoch_micros_to_ntz("start").alias("session_start"), epoch_micros_to_ntz("end").alias("session_end"), "events", "repos"
    )


def rolling_active_users(user_daily: DataFrame, days: int = 28) -> DataFrame:
    """Per calendar date: users active on it, and users active on at least one of the ``days`` dates that end with it.

    An active date counts a user from that date until the next one, or until it is ``days`` old. So every user adds
    one at each active date and takes one away later, and a running sum over the calendar gives exact counts without
    copying a row for each day. Rows that repeat a user and date cancel out.
    """
    rows = user_daily.where("user_id is not null").select("user_id", "date")
    following = F.lead("date").over(Window.partitionBy("user_id").orderBy("date"))
    spans = rows.withColumn("next", following)
    ends = F.least("next", F.date_add("date", days))  # without a next date: when it is too old
    last_of_day = (F.col("next").isNull() | (F.col("next") > F.col("date"))).cast("long")
    changes = spans.select(
        F.inline(F.array(
            F.struct(F.col("date").alias("date"), last_of_day.alias("active"), F.lit(1).alias("change")),
            F.struct(ends.alias("date"), F.lit(0).cast("long").alias("active"), F.lit(-1).alias("change")),
        ))
    )
    daily = changes.groupBy("date").agg(F.sum("active").alias("active"), F.sum("change").alias("change"))
    bounds = rows.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first is not null")
    calendar = bounds.select(F.explode(F.sequence("first", "last")).alias("date"))
    # One row per calendar date, so the running sum fits in one task at any size of the table.
    return calendar.join(daily, "date", "left").select(
        "date",
        F.coalesce("active", F.lit(0)).cast("long").alias("active_users"),
        F.coalesce(F.sum("change").over(Window.orderBy("date")), F.lit(0)).cast("long").alias(f"active_users_{days}d"),
    )
