"""Approximate answers stay within their stated error of the exact ones."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starling import catalog
from starling.operators import quality, sketches


def test_top_repositories_of_a_skewed_stream(spark):
    rng = random.Random(7)
    # Made-up stream: one id takes a third of all rows, a few are warm, the rest rare.
    ids = [1] * 3000 + [2] * 900 + [3] * 700 + [rng.randrange(10, 5000) for _ in range(4400)]
    rng.shuffle(ids)
    rows = [(i, "WatchEvent", None, dt.date(2024, 1, 1)) for i in ids]
    events = spark.createDataFrame(rows, "repo_id long, event_type string, action string, date date")
    top = sketches.approx_top_starred_repos(events, 3, tracked=500).collect()
    assert [r["repo_id"] for r in top] == [1, 2, 3]
    for r in top:
        assert abs(r["star_events_estimate"] - ids.count(r["repo_id"])) <= 3.5 * len(ids) / 500


def test_stored_sketches_answer_any_period(spark, sf001):
    events = catalog.parse_events(spark, sf001)
    daily = sketches.daily_stargazer_sketches(events)
    for start, end in ((None, None), ("2024-01-03", "2024-01-09")):
        stored = {(r["repo_id"], r["repo_name"]): r for r in sketches.period_stargazers_from_sketches(daily, start, end).collect()}
        exact = {(r["repo_id"], r["repo_name"]): r for r in quality.period_distinct_stargazers(events, start, end).collect()}
        assert stored.keys() == exact.keys()
        for key, r in exact.items():
            assert stored[key]["star_events"] == r["star_events"]
            assert abs(stored[key]["stargazers_estimate"] - r["stargazers"]) <= 0.05 * r["stargazers"]
    last = {}
    for r in catalog.stored_stargazer_sketches(spark, sf001).orderBy("date").collect():
        last[r["repo_id"], r["repo_name"]] = r["stargazers_to_date_estimate"]
    for r in quality.period_distinct_stargazers(events).collect():
        assert abs(last[r["repo_id"], r["repo_name"]] - r["stargazers"]) <= 0.05 * r["stargazers"]


def test_approx_top_starred_repos_within_allowed_error(spark, sf001):
    approx = catalog.approx_top_starred_repos(spark, sf001).collect()
    stars = catalog.event_classification(spark, sf001).where(
        (F.col("event_class") == "star") & F.col("repo_id").isNotNull() & F.col("date").between("2024-01-01", "2024-01-31")
    )
    exact = {r["repo_id"]: r["c"] for r in stars.groupBy("repo_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    total = sum(exact.values())
    counts = sorted(exact.values(), reverse=True)
    kth = counts[19] if len(counts) >= 20 else 0
    chosen = {r["repo_id"] for r in approx}
    assert [r["rank"] for r in approx] == list(range(1, len(approx) + 1))
    for r in approx:
        assert abs(r["star_events_estimate"] - exact[r["repo_id"]]) <= 0.001 * total
    for repo_id, c in exact.items():
        if c > kth + 0.002 * total:
            assert repo_id in chosen
        if c < kth - 0.002 * total:
            assert repo_id not in chosen


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_period_stargazers_within_tolerance(spark, request, folder):
    tables = request.getfixturevalue(folder)
    approx = {(r["repo_id"], r["repo_name"]): (r["stargazers_estimate"], r["star_events"]) for r in catalog.approx_period_stargazers(spark, tables).collect()}
    exact = {(r["repo_id"], r["repo_name"]): (r["stargazers"], r["star_events"]) for r in catalog.period_distinct_stargazers(spark, tables).collect()}
    assert approx.keys() == exact.keys()
    close = 0
    for key, (estimate, events) in approx.items():
        true, true_events = exact[key]
        assert events == true_events
        assert abs(estimate - true) <= 0.15 * true
        assert estimate >= 1 if true >= 1 else estimate == 0
        close += abs(estimate - true) <= 0.05 * true
    assert close >= 0.95 * len(approx)


def test_approx_daily_active_users_within_tolerance(spark, sf001):
    approx = {r["date"]: (r["active_users_estimate"], r["events"]) for r in catalog.approx_daily_active_users(spark, sf001).collect()}
    exact = {r["date"]: (r["active_users"], r["events"]) for r in catalog.daily_active_users(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    close = 0
    for date, (estimate, events) in approx.items():
        true, true_events = exact[date]
        assert events == true_events and estimate >= 0 and (estimate == 0) == (true == 0)
        assert abs(estimate - true) <= 0.15 * true
        close += abs(estimate - true) <= 0.05 * true
    assert close >= 0.95 * len(approx)
