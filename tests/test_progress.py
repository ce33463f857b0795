"""Funnels and lifecycles on small rows made up for the test; instants are minutes."""

from __future__ import annotations

import datetime as dt

from starling.operators import progress

MINUTE = progress.MINUTE


def test_funnel_steps_must_follow_each_other(spark):
    star, fork, opened = "star", "fork", "pr_opened"
    rows = [
        (1, 10, 5, star), (1, 10, 3, star), (1, 10, 4, fork), (1, 10, 6, opened),  # the first star counts
        (1, 11, 5, star), (1, 11, 5, fork), (1, 11, 9, opened),  # a fork at the same instant is not later
        (1, 12, 5, star), (1, 12, 2, fork), (1, 12, 8, fork), (1, 12, 7, opened),  # pull request before the fork that counts
        (1, 13, 1, fork), (1, 13, 2, opened),  # no stargazer
        (2, 10, 9, star), (2, 10, 9, star), (2, None, 9, star), (None, 10, 9, star), (2, 11, None, star),
        (3, 10, 1, fork), (4, 10, 1, "issue_opened"), (5, 10, 1, None),
    ]
    events = spark.createDataFrame(rows, "repo_id long, user_id long, at long, event_class string")
    found = progress.contributor_funnel(progress.funnel_steps(events)).orderBy("repo_id")
    assert [tuple(r) for r in found.collect()] == [(1, 3, 2, 1), (2, 1, 0, 0)]
    assert progress.contributor_funnel(progress.funnel_steps(events.limit(0))).count() == 0


def test_lives_of_issues_and_pull_requests(spark):
    issue, pull = "IssuesEvent", "PullRequestEvent"
    rows = [
        (issue, 1, 7, "opened", 10.0), (issue, 1, 7, "closed", 12.99), (issue, 1, 7, "closed", 12.99), (issue, 1, 7, "reopened", 20.0),
        (pull, 1, 7, "closed", 5.0), (pull, 1, 7, "opened", 6.0), (pull, 1, 7, "closed", 6.0),  # closed before, and at once
        (issue, 1, 8, "closed", 3.0), (issue, 1, 8, "reopened", 3.0),  # never seen opening; closed at equal instants
        (issue, 2, 7, "closed", 1.0), (issue, 2, 7, "opened", 2.0),
        (issue, 3, None, "opened", 1.0), (issue, None, 3, "opened", 1.0), (issue, 3, 3, "labeled", 1.0), (issue, 3, 3, "opened", None),
        ("ForkEvent", 3, 3, "opened", 1.0),
    ]
    rows = [(*row[:4], None if row[4] is None else round(row[4] * MINUTE)) for row in rows]
    events = spark.createDataFrame(rows, "event_type string, repo_id long, number long, action string, at long")
    found = progress.issue_lifecycles(progress.item_moves(events)).orderBy("repo_id", "kind", "number").collect()

    def at(minutes):
        return dt.datetime(1970, 1, 1) + dt.timedelta(minutes=minutes)

    assert [tuple(r) for r in found] == [
        (1, "issue", 7, at(10), at(12.99), 2, 1, True),
        (1, "issue", 8, None, None, None, 1, False),
        (1, "pull_request", 7, at(6), at(6), 0, 2, False),
        (2, "issue", 7, at(2), None, None, 1, True),
    ]
