"""Give events without a repository name the name that the repository bore at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Microseconds of time, a day, by which the events of one repository are split.
SPAN = 86_400_000_000


def fill_repo_names(events: DataFrame) -> DataFrame:
    """``events`` with missing names filled from the latest earlier event, or one of the same instant, of the same id.

    ``at`` holds each event's instant in microseconds; rows without one neither give nor receive a name. Of several
    names at one instant the first in byte order counts. Later names are never used.

    Only repositories with a missing name are looked at. Their events are split by day: within a day the latest name
    is found in order of instants, and one name per day carries over to the days after it. So a busy repository is
    spread over many tasks. ``events`` is read several times: store it first.
    """
    missing = F.col("repo_id").isNotNull() & F.col("repo_name").isNull() & F.col("at").isNotNull()
    wanted = events.where(missing).select("repo_id", "at").distinct()
    named = events.where("repo_id is not null and repo_name is not null and at is not null")
    named = named.join(wanted.select("repo_id").distinct(), "repo_id", "left_semi")
    named = named.groupBy("repo_id", "at").agg(F.min("repo_name").alias("name"))
    steps = named.unionByName(wanted.withColumn("name", F.lit(None).cast("string"))).withColumn("span", F.floor(F.col("at") / SPAN))

    within = Window.partitionBy("repo_id", "span").orderBy("at")
    before = Window.partitionBy("repo_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = steps.groupBy("repo_id", "span").agg(F.max_by("name", F.when(F.col("name").isNotNull(), F.col("at"))).alias("name"))
    carried = spans.select("repo_id", "span", F.last("name", ignorenulls=True).over(before).alias("carried"))
    latest = steps.withColumn("latest", F.last("name", ignorenulls=True).over(within)).where("name is null")
    fills = latest.join(carried, ["repo_id", "span"]).select("repo_id", "at", F.coalesce("latest", "carried").alias("found"))
    filled = events.where(missing).join(fills, ["repo_id", "at"], "left").withColumn("repo_name", F.col("found"))
    return events.where(~missing).unionByName(filled.select(events.columns))
