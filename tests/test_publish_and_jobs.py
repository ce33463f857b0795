"""Sinks, the daily job and the history refresh, on small made-up inputs written by the tests."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os

import pytest

from starling.functions.schemas import REPO_DAILY, REPO_TABLE
from starling.plans import history
from starling.plans.daily_job import run_daily


def _event(type_, user, repo, hour="00", action=None, payload=True):
    obj = {
        "id": f"{type_}-{user}-{repo}-{hour}",
        "type": type_,
        "actor": {"id": user, "login": f"user_{user}"},
        "repo": {"id": repo, "name": f"org/repo_{repo}"},
        "created_at": f"2024-01-05T{hour}:00:00Z",
    }
    if payload:
        obj["payload"] = {"action": action} if action else {}
    return json.dumps(obj)


def _write_gz(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def _daily_rows(spark):
    d = dt.date(2024, 1, 5)
    return spark.createDataFrame(
        [
            (d, 1, "plain", 1, 2, 3, 4),
            (d, None, None, 0, 0, 0, 0),
            (d, 2, "", 1, 0, 0, 0),
            (d, 3, " spaced ", 0, 1, 0, 0),
            (d, 4, 'co,mma "quoted"', 0, 0, 1, 0),
            (d, 5, "line\nbreak", 0, 0, 0, 1),
            (dt.date(2024, 1, 6), 6, "back\\slash\"", 2, 0, 0, 0),
        ],
        REPO_DAILY,
    )


def _same(a, b):
    return sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_daily_job_fails_on_truncated_archive(spark, scratch):
    raw = f"{scratch}/raw"
    os.makedirs(raw)
    data = gzip.compress(("\n".join(_event("WatchEvent", u, 10) for u in range(2000)) + "\n").encode())
    with open(f"{raw}/2024-01-05-0.json.gz", "wb") as f:
        f.write(data[: len(data) // 2])
    with pytest.raises(Exception):
        run_daily(spark, raw, f"{scratch}/out", formats=["parquet"])
    assert not os.path.exists(f"{scratch}/out/parquet/repo_aggregates/_SUCCESS")


def test_history_refresh_replaces_whole_dates(spark, scratch):
    d = dt.date
    stored = spark.createDataFrame(
        [(d(2023, 12, 1), 1, "a", 1, 0, 0, 0), (d(2024, 1, 5), 1, "a", 9, 0, 0, 0), (d(2024, 1, 5), 2, "b", 9, 0, 0, 0),
         (d(2024, 1, 5), None, None, 0, 0, 0, 0)],
        REPO_DAILY,
    )
    rebuilt = spark.createDataFrame([(d(2024, 1, 5), 1, "a", 3, 0, 0, 0), (d(2024, 1, 6), 3, "c", 1, 0, 0, 0)], REPO_DAILY)
    history.publish_history(stored, scratch)
    history.refresh_history(rebuilt, scratch)
    first = history.read_history(spark, scratch, REPO_TABLE)
    expected = [(d(2023, 12, 1), 1, "a", 1, 0, 0, 0), (d(2024, 1, 5), 1, "a", 3, 0, 0, 0), (d(2024, 1, 6), 3, "c", 1, 0, 0, 0)]
    assert sorted(map(tuple, first.collect()), key=repr) == sorted(expected, key=repr)
    history.refresh_history(rebuilt, scratch)  # rerun: same table
    assert sorted(map(tuple, history.read_history(spark, scratch, REPO_TABLE).collect()), key=repr) == sorted(expected, key=repr)
    assert history.refresh_history(rebuilt.limit(0), scratch) is False
    assert history.read_history(spark, scratch, REPO_TABLE).count() == 3
