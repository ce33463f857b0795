"""The daily aggregation job: archives in, both daily tables out in every format.

Scan the ``*.json.gz`` archives directly in the landing folder, parse them once, build the
repository and user daily tables and publish each as CSV, Parquet and Delta under one output
root, each write replacing the earlier copy. A missing folder, or one without archives, writes
nothing and leaves earlier outputs intact; an archive that cannot be decompressed fails the run.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import SparkSession

from starling.functions.schemas import REPO_TABLE, USER_TABLE
from starling.operators.daily import repo_daily, user_daily
from starling.operators.events import parse_events
from starling.plans.concurrent import run_concurrently
from starling.plans.publish import publish, resolve_formats
from starling.sources.archives import scan_archives

log = logging.getLogger(__name__)


def run_daily(
    spark: SparkSession,
    raw_dir: str,
    output_root: str,
    formats: Sequence[str] | None = None,
    partition_by: Sequence[str] | None = None,
) -> dict[str, dict[str, str]] | None:
    """Run the job; returns the paths written per table and format, or ``None`` when there was no input.

    The formats are resolved before anything is read, so asking for Delta without the connector
    fails before any write. Parsed events are persisted for the two aggregations and released
    even when a write fails. Each table is written CSV, then Parquet, then Delta; the two tables
    are published side by side. ``partition_by=["date"]`` stores the Parquet and Delta copies one
    folder per date, so date-range reports read only their days.
    """
    chosen = resolve_formats(spark, formats)
    raw = scan_archives(spark, raw_dir)
    if raw is None:
        log.warning("no *.json.gz archive found in %s; nothing written", raw_dir)
        return None
    events = parse_events(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The two tables only share the cached events; publish them side by side.
        repo_paths, user_paths = run_concurrently(
            lambda: publish(repo_daily(events), output_root, REPO_TABLE, chosen, partition_by),
            lambda: publish(user_daily(events), output_root, USER_TABLE, chosen, partition_by),
        )
        return {REPO_TABLE: repo_paths, USER_TABLE: user_paths}
    finally:
        events.unpersist()
