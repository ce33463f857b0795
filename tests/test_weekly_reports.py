"""Weekly reports and download manifests on small made-up tables, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

from starling.operators import landing, reports


def _day(text):
    return dt.date.fromisoformat(text)


def test_trending_compares_with_the_week_before(spark):
    # Mondays: 4, 11, 18 and 25 March 2024. The table starts on a Monday.
    rows = [
        ("2024-03-04", 1, "a/old", 5), ("2024-03-12", 1, "a/new", 9), ("2024-03-13", 2, "b", 4),
        ("2024-03-14", 3, "c", 4), ("2024-03-26", 1, "a/new", 2), ("2024-03-12", None, "d", 99), ("2024-03-12", 4, None, 99),
    ]
    daily = spark.createDataFrame([(_day(d), i, name, s) for d, i, name, s in rows], "date date, repo_id long, repo_name string, num_stars long")
    got = [tuple(r) for r in reports.weekly_trending_repos(daily, 2).orderBy("week_start", "rank").collect()]
    assert got == [
        (_day("2024-03-11"), 1, 1, "a/new", 9, 5, 4),
        (_day("2024-03-11"), 2, 2, "b", 4, 0, 4),
        (_day("2024-03-25"), 1, 1, "a/new", 2, 0, 2),
    ]


def test_first_week_needs_a_whole_week_before(spark):
    rows = [(_day("2024-03-05"), 1, "a", 5), (_day("2024-03-12"), 1, "a", 9)]
    daily = spark.createDataFrame(rows, "date date, repo_id long, repo_name string, num_stars long")
    assert reports.weekly_trending_repos(daily).count() == 0


def test_retention_counts_users_once_a_week(spark):
    rows = [("2024-03-04", 1, "x"), ("2024-03-10", 1, "y"), ("2024-03-06", 2, None), ("2024-03-19", 1, "y"), ("2024-03-20", 3, "z"), ("2024-03-20", None, "q")]
    daily = spark.createDataFrame([(_day(d), i, name) for d, i, name in rows], "date date, user_id long, user_login string")
    got = sorted(tuple(r) for r in reports.weekly_user_retention(daily).collect())
    assert got == [(_day("2024-03-04"), 0, 2, 2), (_day("2024-03-04"), 2, 2, 1), (_day("2024-03-18"), 0, 1, 1)]


def test_manifest_of_requested_months(spark):
    asked = ["2024-02", "2024-02", None, "", "2023-13", "2024-1", " 2024-03", "2024-03\n", "0000-05", "2023-02-01", "2023-02"]
    got = landing.requested_hours(spark.createDataFrame([(m,) for m in asked], "month string"), "https://example.org/").orderBy("date", "hour").collect()
    assert len(got) == (28 + 29) * 24
    assert got[5].asDict() == {
        "date": _day("2023-02-01"), "hour": 5, "file_name": "2023-02-01-5.json.gz", "url": "https://example.org/2023-02-01-5.json.gz",
    }
