"""Repositories that share their stargazers with the most starred ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.operators.quality import star_rows


def stargazer_pairs(events: DataFrame) -> DataFrame:
    """``(repo_id, user_id)`` of every user who starred a repository, once."""
    return star_rows(events).where("user_id is not null").select("repo_id", "user_id").distinct()


def stargazer_overlap(pairs: DataFrame, leaders: int = 20, companions: int = 10) -> DataFrame:
    """For each of the most starred repositories, the others that share most stargazers with it, ranked.

    Ties go to the lower id. A user meets the leaders that they starred, never all pairs of their repositories, so
    the work grows with the stars, by ``leaders`` at most. ``pairs``, from :func:`stargazer_pairs`, is read three
    times: store it first.
    """
    top = pairs.groupBy("repo_id").agg(F.count("*").alias("stargazers"))
    top = top.orderBy(F.col("stargazers").desc(), "repo_id").limit(leaders).withColumnRenamed("repo_id", "leader")
    fans = pairs.join(F.broadcast(top), pairs["repo_id"] == top["leader"]).select("leader", "stargazers", "user_id")  # ``leaders`` rows
    shared = pairs.join(fans, "user_id").where("repo_id <> leader")
    shared = shared.groupBy("leader", "stargazers", "repo_id").agg(F.count("*").alias("shared_stargazers"))
    order = Window.partitionBy("leader").orderBy(F.col("shared_stargazers").desc(), "repo_id")
    ranked = shared.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= companions)
    return ranked.select(F.col("leader").alias("repo_id"), "rank", F.col("repo_id").alias("other_repo_id"), "shared_stargazers", "stargazers")
