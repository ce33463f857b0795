"""Rules of parsing, classification, the daily tables and the reports, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starling.functions.schemas import PARSED_EVENT, REPO_DAILY, USER_DAILY
from starling.operators import daily, events, reports


def _line(type_=None, actor=None, repo=None, action=None, created_at="2024-01-05T10:00:00Z", **extra):
    obj = {"type": type_, "actor": actor, "repo": repo, "payload": {"action": action} if action else {}, "created_at": created_at}
    obj.update(extra)
    return json.dumps({k: v for k, v in obj.items() if v is not None or k in extra})


def _lines(spark, lines):
    return spark.createDataFrame([(f"f{i}", i, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string")


def _parsed(spark, rows):
    """rows: (date, repo, user, type, action); ids name users `user_<id>` and repos `org/repo_<id>`."""
    data = [
        (t, u, None if u is None else f"user_{u}", r, None if r is None else f"org/repo_{r}", dt.date.fromisoformat(d), a)
        for d, r, u, t, a in rows
    ]
    return spark.createDataFrame(data, PARSED_EVENT)


FRIDAY, SUNDAY = "2025-03-07", "2025-03-09"
# A made-up weekend: each block of rows puts one counting rule to the test.
WEEKEND = [
    *[(FRIDAY, 41, user, "WatchEvent", "started") for user in (5, 6, 8, 5)],  # user 5 stars twice: counts once
    *[(FRIDAY, 41, 9, "ForkEvent", None)] * 2,  # two forks by one user: one forker
    *[(FRIDAY, 41, 5, "IssuesEvent", "opened")] * 2,  # issues count each time
    (FRIDAY, 41, 8, "PullRequestEvent", "opened"),
    (FRIDAY, 63, 9, "IssueCommentEvent", "created"),  # counts for nothing, but makes its rows
    *[(SUNDAY, 57, user, "ForkEvent", None) for user in (5, 6)],
    (SUNDAY, 57, 6, "IssuesEvent", "reopened"),
    *[(SUNDAY, 57, 8, "PullRequestEvent", "opened")] * 3,
    (SUNDAY, 57, 8, "PullRequestEvent", "Opened"),  # the action is case-sensitive
    (SUNDAY, 41, 8, "WatchEvent", "started"),
]


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_repo_daily_answers(spark):
    got = daily.repo_daily(_parsed(spark, WEEKEND))
    assert got.schema == REPO_DAILY or got.columns == REPO_DAILY.fieldNames()
    friday, sunday = map(dt.date.fromisoformat, (FRIDAY, SUNDAY))
    assert _rows(got, got.columns) == [
        (friday, 41, "org/repo_41", 3, 1, 2, 1),
        (friday, 63, "org/repo_63", 0, 0, 0, 0),
        (sunday, 41, "org/repo_41", 1, 0, 0, 0),
        (sunday, 57, "org/repo_57", 0, 2, 0, 3),
    ]


def test_user_daily_answers(spark):
    got = daily.user_daily(_parsed(spark, WEEKEND))
    assert got.columns == USER_DAILY.fieldNames()
    counts = {(str(r["date"]), r["user_id"]): tuple(r)[3:] for r in got.collect()}
    assert counts == {
        (FRIDAY, 5): (1, 2, 0), (FRIDAY, 6): (1, 0, 0), (FRIDAY, 8): (1, 0, 1), (FRIDAY, 9): (0, 0, 0),
        (SUNDAY, 5): (0, 0, 0), (SUNDAY, 6): (0, 0, 0), (SUNDAY, 8): (1, 0, 3),
    }


def test_reports_over_the_weekend(spark):
    repo, user = daily.repo_daily(_parsed(spark, WEEKEND)), daily.user_daily(_parsed(spark, WEEKEND))
    assert tuple(reports.summary_totals(repo).first()) == (4, 3, 2, 4)
    totals = {r["repo_id"]: tuple(r)[2:] for r in reports.repo_totals(repo).collect()}
    assert totals == {41: (4, 1, 2, 1), 57: (0, 2, 0, 3), 63: (0, 0, 0, 0)}
    top = reports.top_users(reports.user_totals(user), 2).collect()
    assert [(r["rank"], r["user_id"], r["total_activity"]) for r in top] == [(1, 8, 6), (2, 5, 3)]
    assert [tuple(r)[1:] for r in reports.daily_trend(repo).collect()] == [(3, 1, 2, 1), (1, 2, 0, 3)]


def test_only_well_formed_objects_with_typed_fields_are_events(spark):
    """One line per form that a lenient JSON reader would take; what is expected is worked out by hand."""
    good = _line("ForkEvent", {"id": 4, "login": "ann"}, {"id": 9, "name": "o/x"})
    stamp = '"created_at":"2025-03-09T12:00:00Z"'
    cases = {
        good + " xyz": "malformed",
        good + good: "malformed",
        good + "," + good: "malformed",
        good.replace('"', "'"): "malformed",
        "[" + good + "]": "malformed",
        "null": "malformed",
        good[:-5]: "malformed",
        '{"type":123,' + stamp + "}": "missing_type",
        '{"type":{"a":1},' + stamp + "}": "missing_type",
        '{"type":"ForkEvent","created_at":"2025-03-09T99:99:99Z"}': "bad_date",
        '{"type":"ForkEvent","created_at":"2025-03-09\\n"}': "bad_date",
    }
    rejected = {r["line"]: r["reason"] for r in events.invalid_lines(_lines(spark, [*cases, good]), keep=["line"]).collect()}
    assert rejected == cases
    kept = [
        '{"type":"ForkEvent","actor":{"id":4,"login":77},' + stamp + "}",  # a number is no login
        '{"type":"ForkEvent","created_at":"2025-03-09T10:00:00+0530"}',
        '{"type":"ForkEvent","created_at":"2025-03-09T10:00:00+05"}',
    ]
    rows = events.parse_lines(_lines(spark, kept)).collect()
    assert {(r["user_id"], r["user_login"], str(r["date"])) for r in rows} == {(4, None, SUNDAY), (None, None, SUNDAY)}
    assert len(rows) == 3


def test_parse_rules(spark):
    lines = [
        _line("WatchEvent", {"id": 1, "login": "a"}, {"id": 10, "name": "o/r"}, "started"),
        _line(None, {"id": 1, "login": "a"}, {"id": 10, "name": "o/r"}),  # null type: dropped
        _line("WatchEvent", {"id": 1, "login": "a"}, {"id": 10, "name": "o/r"}, created_at=None),
        _line("WatchEvent", {"id": 1, "login": "a"}, {"id": 10, "name": "o/r"}, created_at="not-a-date"),
        _line("WatchEvent", {"id": 1, "login": "a"}, {"id": 10, "name": "o/r"}, created_at=""),
        _line("WatchEvent", {"id": 1, "login": "a"}, {"id": 10, "name": "o/r"}, created_at="2024-02-30T00:00:00Z"),
        _line("WatchEvent", {"id": "7", "login": "quoted"}, {"id": 10, "name": "o/r"}, created_at="2024-01-01T23:30:00-08:00"),
        _line("ForkEvent", None, None, created_at="2024-01-03T01:00:00.123Z"),
        '{"type":"WatchEvent","actor":{"id":2,"login":"b"},"repo":{"id":1',  # cut off
        "",
        "   ",
        _line("PushEvent", {"id": 3, "login": "c"}, {"id": 11, "name": "o/s"}) + "\r",
    ]
    got = events.parse_lines(_lines(spark, lines))
    assert got.columns == PARSED_EVENT.fieldNames()
    rows = Counter(tuple(r[c] for c in ["event_type", "user_id", "user_login", "repo_id", "date"]) for r in got.collect())
    assert rows == Counter(
        [
            ("WatchEvent", 1, "a", 10, dt.date(2024, 1, 5)),
            ("WatchEvent", None, "quoted", 10, dt.date(2024, 1, 1)),
            ("ForkEvent", None, None, None, dt.date(2024, 1, 3)),
            ("PushEvent", 3, "c", 11, dt.date(2024, 1, 5)),
        ]
    )


def test_date_ignores_session_time_zone(spark):
    lines = [_line("WatchEvent", {"id": 1, "login": "a"}, {"id": 10, "name": "o/r"}, created_at="2024-01-01T23:30:00-08:00")]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert events.parse_lines(_lines(spark, lines)).first()["date"] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_invalid_line_reasons(spark):
    lines = [
        "",
        " \t",
        '{"type":"WatchEvent","actor":{"id":2',
        "[1, 2]",
        _line(None, {"id": 1, "login": "a"}),
        _line("WatchEvent", {"id": 1, "login": "a"}, created_at="yesterday"),
        _line("WatchEvent", {"id": "1", "login": "a"}),
    ]
    got = events.invalid_lines(_lines(spark, lines)).orderBy("line_no").collect()
    assert [(r["line_no"], r["reason"]) for r in got] == [
        (0, "blank"),
        (1, "blank"),
        (2, "malformed"),
        (3, "malformed"),
        (4, "missing_type"),
        (5, "bad_date"),
    ]


def test_classification_is_exact(spark):
    rows = [
        ("2024-01-01", 1, 1, "WatchEvent", None),
        ("2024-01-01", 1, 1, "IssuesEvent", "Opened"),
        ("2024-01-01", 1, 1, "IssuesEvent", "reopened"),
        ("2024-01-01", 1, 1, "IssuesEvent", None),
        ("2024-01-01", 1, 1, "PushEvent", "opened"),
        ("2024-01-01", 1, 1, "PullRequestEvent", " opened"),
        ("2024-01-01", 1, 1, "PullRequestEvent", "opened"),
        ("2024-01-01", 1, 1, "watchevent", None),
    ]
    got = [r["event_class"] for r in events.classify_events(_parsed(spark, rows)).collect()]
    assert got == ["star", None, None, None, None, None, "pr_opened", None]


def test_daily_edge_rules(spark):
    rows = [
        ("2024-01-01", 5, 1, "WatchEvent", None),  # star with no action counts
        ("2024-01-01", 5, 1, "WatchEvent", "started"),  # repeated star counts once
        ("2024-01-01", 5, 1, "ForkEvent", None),
        ("2024-01-01", 5, 1, "ForkEvent", None),  # repeated fork counts once
        ("2024-01-01", 5, 2, "IssuesEvent", "opened"),
        ("2024-01-01", 5, 2, "IssuesEvent", "opened"),  # repeated issue counts twice
        ("2024-01-01", 6, 3, "PushEvent", None),  # push only: a row of zeros
        ("2024-01-01", 7, None, "WatchEvent", "started"),  # null actor: no star
        ("2024-01-01", 7, None, "IssuesEvent", "opened"),  # null actor: issue still counts
    ]
    parsed = _parsed(spark, rows)
    repo = {r["repo_id"]: tuple(r)[3:] for r in daily.repo_daily(parsed).collect()}
    assert repo == {5: (1, 1, 2, 0), 6: (0, 0, 0, 0), 7: (0, 0, 1, 0)}
    user = {r["user_id"]: tuple(r)[3:] for r in daily.user_daily(parsed).collect()}
    assert user[None] == (1, 1, 0)
    assert user[1] == (1, 0, 0)  # forks are not counted for users


def test_renamed_repository_splits(spark):
    data = [(t, 1, "u", 9, name, dt.date(2024, 1, 1), None) for t, name in [("WatchEvent", "o/a"), ("WatchEvent", "o/A")]]
    got = daily.repo_daily(spark.createDataFrame(data, PARSED_EVENT))
    assert sorted(r["repo_name"] for r in got.collect()) == ["o/A", "o/a"]


def test_report_ranges_and_leaderboards(spark):
    d = dt.date
    rows = [
        (d(2024, 1, 1), 1, "a", 5, 0, 0, 0),
        (d(2024, 1, 3), 1, "a", 5, 0, 0, 0),
        (d(2024, 1, 3), 2, "b", 10, 0, 0, 0),
        (d(2024, 1, 3), None, "ghost", 99, 0, 0, 0),
        (d(2024, 1, 3), 3, None, 99, 0, 0, 0),
        (d(2024, 1, 3), 4, "d", 0, 0, 0, 0),
    ]
    repo = spark.createDataFrame(rows, REPO_DAILY)
    assert reports.between_dates(repo, "2024-01-03", "2024-01-03").count() == 5
    assert reports.between_dates(repo, None, "2024-01-01").count() == 1
    empty = reports.summary_totals(reports.between_dates(repo, "2025-01-01", "2025-01-31")).first()
    assert tuple(empty) == (0, 0, 0, 0)
    top = reports.top_repos(reports.repo_totals(repo), "num_stars", 10).collect()
    # null keys never appear; the same star on two days counts twice; zero scores may appear
    assert [(r["rank"], r["repo_id"], r["num_stars"]) for r in top] == [(1, 1, 10), (2, 2, 10), (3, 4, 0)]
    assert reports.summary_totals(repo).first()["total_stars"] == 218
    trend = reports.daily_trend(repo).collect()
    assert [r["date"] for r in trend] == [d(2024, 1, 1), d(2024, 1, 3)]
    gaps = reports.store_date_gaps(repo).collect()
    assert [(r["date"], r["previous_date"], r["next_date"]) for r in gaps] == [(d(2024, 1, 2), d(2024, 1, 1), d(2024, 1, 3))]
    with pytest.raises(ValueError):
        reports.top_repos(reports.repo_totals(repo), "num_stars", 0)


def test_week_start_is_monday(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, d),) for d in range(1, 15)], "date date")
    got = {r["date"].day: r["w"] for r in df.select("date", reports.week_start("date").alias("w")).collect()}
    assert got[1] == dt.date(2024, 1, 1) and got[7] == dt.date(2024, 1, 1) and got[8] == dt.date(2024, 1, 8)
    assert got[14] == dt.date(2024, 1, 8)


def test_repo_daily_plan_has_no_expand_or_python(spark):
    parsed = _parsed(spark, WEEKEND)
    plan = daily.repo_daily(parsed)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and "Python" not in plan


def test_leaderboard_is_a_top_n_not_a_sort(spark):
    repo = daily.repo_daily(_parsed(spark, WEEKEND))
    top = reports.top_repos(reports.repo_totals(repo), "num_stars", 3)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert top.where(F.col("rank") > 3).count() == 0


def test_display_labels(spark):
    user = daily.user_daily(_parsed(spark, WEEKEND))
    top = reports.with_labels(reports.top_users(reports.user_totals(user), 2), reports.TOP_USER_LABELS)
    assert top.columns == ["rank", "user_id", "User", "Stars Given", "Issues Opened", "PRs Opened", "Total"]
    trend = reports.with_labels(reports.daily_trend(daily.repo_daily(_parsed(spark, WEEKEND))), reports.TREND_LABELS)
    assert trend.columns == ["date", "Stars", "Forks", "Issues Created", "PRs Created"]


def test_empty_range_gives_zero_totals_and_empty_boards(spark):
    repo = daily.repo_daily(_parsed(spark, WEEKEND))
    empty = reports.report_range(repo, repo, "2030-01-01", "2030-01-31")
    assert tuple(reports.summary_totals(empty).first()) == (0, 0, 0, 0)
    assert reports.top_repos(reports.repo_totals(empty), "num_forks", 5).count() == 0
    assert reports.daily_trend(empty).count() == 0


def test_hours_of_names_and_timestamps_are_zone_free(spark):
    from starling.functions.timeparts import archive_epoch_hour, epoch_hour_start, event_epoch_hour

    names = spark.createDataFrame(
        [("2024-01-05-7.json.gz",), ("2024-01-05-07.json.gz",), ("2024-01-05-24.json.gz",), ("notes.txt",), ("2024-02-30-1.json.gz",)],
        "n string",
    )
    got = [r[0] for r in names.select(epoch_hour_start(archive_epoch_hour("n"))).collect()]
    assert got == [dt.datetime(2024, 1, 5, 7), dt.datetime(2024, 1, 5, 7), None, None, None]
    stamps = spark.createDataFrame(
        [("2024-01-01T01:30:00+05:30",), ("2024-01-01T23:30:00-08:00",), ("2024-01-05T10:00:00.123Z",),
         ("2024-01-05T10:00:00",), ("2024-01-05",), ("2024-01-05T25:00:00Z",), ("not-a-date",), (None,)],
        "c string",
    )
    got = [r[0] for r in stamps.select(epoch_hour_start(event_epoch_hour("c"))).collect()]
    assert got == [dt.datetime(2023, 12, 31, 20), dt.datetime(2024, 1, 2, 7), dt.datetime(2024, 1, 5, 10),
                   dt.datetime(2024, 1, 5, 10), None, None, None, None]


def test_raw_lines_reach_both_daily_tables(spark):
    owner, guest = {"id": 71, "login": "olive"}, {"id": 72, "login": "pavel"}
    made_up = [  # one repository renamed during the day, an unknown user, and a second star after the renaming
        _line("WatchEvent", guest, {"id": 300, "name": "kiln/clay"}, "started", "2025-06-02T00:00:00Z"),
        _line("WatchEvent", guest, {"id": 300, "name": "kiln/stone"}, "started", "2025-06-02T18:45:09Z"),
        _line("IssuesEvent", None, {"id": 300, "name": "kiln/stone"}, "opened", "2025-06-02T23:59:59+02:00"),
        _line("PullRequestEvent", owner, {"id": 300, "name": "kiln/stone"}, "opened", "2025-06-02T07:10:00Z"),
    ]
    parsed = events.parse_lines(_lines(spark, made_up))
    assert {tuple(r)[2:] for r in daily.repo_daily(parsed).collect()} == {("kiln/clay", 1, 0, 0, 0), ("kiln/stone", 1, 0, 1, 1)}
    # Both names are one repository, so pavel starred one project.
    assert {tuple(r)[1:] for r in daily.user_daily(parsed).collect()} == {(72, "pavel", 1, 0, 0), (None, None, 0, 1, 0), (71, "olive", 0, 0, 1)}
