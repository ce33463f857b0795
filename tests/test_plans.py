"""Physical plans of the catalog queries stay in the JVM and decode each line once."""

from __future__ import annotations

import inspect

import pytest

from starling import catalog

# Queries that write before returning are covered by their own tests; their plans read files back.
WRITING = {
    "csv_publish",
    "parquet_publish",
    "partitioned_daily_publish",
    "multi_format_publish",
    "delta_publish",
    "invalid_event_lines",
    "history_refresh_job",
    "user_history_refresh_job",
    "refresh_and_report",
    "complete_days_refresh",
    "weekly_stargazer_turnover",
}
QUERIES = sorted(
    name
    for name, fn in inspect.getmembers(catalog, inspect.isfunction)
    if fn.__module__ == "starling.catalog" and not name.startswith("_") and name != "table" and name not in WRITING
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns_and_pushes_date_filters(spark, sf0001):
    assert "ReadSchema: struct<line:string>" in _plan(catalog.repo_daily(spark, sf0001))
    ranged = _plan(catalog.date_range_filter(spark, sf0001))
    assert "PushedFilters" in ranged and "GreaterThanOrEqual(date" in ranged and "LessThanOrEqual(date" in ranged
