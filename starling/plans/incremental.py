"""Restartable incremental refresh of the daily tables.

Each run takes the archive files that landed since the last committed run, and rebuilds only
the dates those files touch, from partial aggregates kept for every date; the published daily
tables (one folder per date under ``state_dir``) are updated after every micro-batch. It is the
stream of :mod:`starling.streaming.archive_stream` run with an "available now" trigger: the
stream's checkpoint records which files each run committed, so a run stopped at any point is
resumed by the next one without losing or repeating a file, whatever the run boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.functions.schemas import REPO_TABLE, USER_TABLE
from starling.streaming.archive_stream import (
    DAILY,
    DEFAULT_FILES_PER_TRIGGER,
    read_committed_files,
    read_daily_table,
    start_daily_stream,
)


def refresh_daily(
    spark: SparkSession, raw_dir: str, state_dir: str, max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER
) -> None:
    """Process every archive in ``raw_dir`` not yet committed, in batches of at most
    ``max_files_per_trigger`` files, then return."""
    query = start_daily_stream(
        spark, raw_dir, state_dir, outputs={DAILY}, max_files_per_trigger=max_files_per_trigger, available_now=True
    )
    query.awaitTermination()


def published_repo_daily(spark: SparkSession, state_dir: str) -> DataFrame:
    """The repository daily table as the refreshes have published it."""
    return read_daily_table(spark, state_dir, REPO_TABLE)


def published_user_daily(spark: SparkSession, state_dir: str) -> DataFrame:
    """The user daily table as the refreshes have published it."""
    return read_daily_table(spark, state_dir, USER_TABLE)


def committed_files(spark: SparkSession, state_dir: str) -> DataFrame:
    """Which files each run committed, one row per file and micro-batch."""
    return read_committed_files(spark, state_dir)
