"""Streaming ingest, daily tables and hourly counts over small made-up archives landing in turn."""

from __future__ import annotations

import calendar
import datetime as dt
import gzip
import json
import os
from collections import Counter

import pytest

from starling.functions.schemas import REPO_TABLE, USER_TABLE
from starling.operators import daily, events
from starling.plans.incremental import committed_files, published_repo_daily, refresh_daily
from starling.streaming.archive_stream import (
    ALL_OUTPUTS,
    DailyTablesWriter,
    archive_line_stream,
    read_daily_table,
    read_events,
    read_rejected,
    start_daily_stream,
)
from starling.streaming.hourly import HourlyCountsWriter, hourly_counts, start_hourly_stream
from starling.streaming import state as state_module
from starling.streaming.state import read_parts


def _event(type_, user, repo, created, action=None):
    return json.dumps(
        {
            "id": f"{type_}{user}{repo}{created}",
            "type": type_,
            "actor": {"id": user, "login": f"u{user}"},
            "repo": {"id": repo, "name": f"o/r{repo}"},
            "payload": {"action": action} if action else {},
            "created_at": created,
        }
    )


def _land(raw, name, lines, landed: dt.datetime):
    os.makedirs(raw, exist_ok=True)
    path = f"{raw}/{name}"
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))
    stamp = calendar.timegm(landed.timetuple())
    os.utime(path, (stamp, stamp))


# Made-up archive files: (name, lines, landing time).
FILES = [
    ("2024-01-05-10.json.gz", [_event("WatchEvent", 1, 7, "2024-01-05T10:05:00Z", "started"), _event("PushEvent", 2, 7, "2024-01-05T10:06:00Z"), "", "{cut"], dt.datetime(2024, 1, 5, 11, 10)),
    ("2024-01-05-11.json.gz", [_event("WatchEvent", 1, 7, "2024-01-05T11:00:00Z", "started"), _event("IssuesEvent", 3, 7, "2024-01-05T11:01:00Z", "opened")], dt.datetime(2024, 1, 5, 12, 10)),
    ("2024-01-05-12.json.gz", [_event("ForkEvent", 4, 8, "2024-01-05T12:00:00Z"), _event("WatchEvent", 5, 8, "2024-01-05T12:30:00Z", "started")], dt.datetime(2024, 1, 5, 13, 10)),
    # Lands three days late and carries a star of 2024-01-05 by a new user, and a repeat.
    ("2024-01-08-3.json.gz", [_event("WatchEvent", 6, 7, "2024-01-05T10:30:00Z", "started"), _event("WatchEvent", 1, 7, "2024-01-05T10:40:00Z", "started"), _event("PullRequestEvent", 6, 9, "2024-01-08T03:00:00Z", "opened")], dt.datetime(2024, 1, 8, 4, 0)),
]


def _all_lines(spark):
    rows = [(name, line) for name, lines, _ in FILES for line in lines]
    return spark.createDataFrame(rows, "file_name string, line string")


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_incremental_refresh_equals_batch_across_runs(spark, scratch):
    raw, state = f"{scratch}/raw", f"{scratch}/state"
    for name, lines, landed in FILES[:2]:
        _land(raw, name, lines, landed)
    refresh_daily(spark, raw, state, max_files_per_trigger=1)
    first = {(r["repo_id"]): r["num_stars"] for r in published_repo_daily(spark, state).collect()}
    assert first == {7: 1}
    for name, lines, landed in FILES[2:]:
        _land(raw, name, lines, landed)
    refresh_daily(spark, raw, state, max_files_per_trigger=1)
    refresh_daily(spark, raw, state)  # a run with nothing new changes nothing
    expected = daily.repo_daily(events.parse_lines(_all_lines(spark)))
    assert _multiset(published_repo_daily(spark, state)) == _multiset(expected)
    stars = {r["repo_id"]: r["num_stars"] for r in published_repo_daily(spark, state).where("date = date'2024-01-05'").collect()}
    assert stars == {7: 2, 8: 1}  # user 1 starred repo 7 in three files: counted once
    files = Counter(r["file_name"] for r in committed_files(spark, state).collect())
    assert files == Counter(name for name, _, _ in FILES)


def test_ingest_keeps_repeats_and_quarantines_rejects(spark, scratch):
    raw, state = f"{scratch}/raw", f"{scratch}/state"
    for name, lines, landed in FILES:
        _land(raw, name, lines, landed)
    start_daily_stream(spark, raw, state, ALL_OUTPUTS, max_files_per_trigger=2).awaitTermination()
    got = read_events(spark, state)
    expected = events.parse_lines(_all_lines(spark), "line", ("file_name",))
    assert _multiset(got) == _multiset(expected)
    reasons = Counter(r["reason"] for r in read_rejected(spark, state).collect())
    assert reasons == Counter({"blank": 1, "malformed": 1})
    user = read_daily_table(spark, state, USER_TABLE)
    assert _multiset(user) == _multiset(daily.user_daily(events.parse_lines(_all_lines(spark))))


def test_replayed_batch_is_not_double_counted(spark, scratch):
    raw, state = f"{scratch}/raw", f"{scratch}/state"
    for name, lines, landed in FILES:
        _land(raw, name, lines, landed)
    batch = spark.read.text(f"{raw}/*.json.gz").selectExpr(
        "_metadata.file_name AS file_name", "unix_micros(_metadata.file_modification_time) AS landed_us", "value AS line"
    )
    writer = DailyTablesWriter(state)
    writer(batch, 0)
    writer(batch, 0)  # the same batch again, as after a failure before its commit
    expected = daily.repo_daily(events.parse_lines(_all_lines(spark)))
    assert _multiset(read_daily_table(spark, state, REPO_TABLE)) == _multiset(expected)


def test_hourly_counts_drop_files_later_than_the_allowance(spark, scratch):
    raw, state = f"{scratch}/raw", f"{scratch}/state"
    for name, lines, landed in FILES:
        _land(raw, name, lines, landed)
    start_hourly_stream(spark, raw, state, allowance_hours=48, max_files_per_trigger=1).awaitTermination()
    got = {r["hour_start"]: (r["events"], r["distinct_users"], r["distinct_repos"]) for r in hourly_counts(spark, state).collect()}
    # The late file's 2024-01-05 10:00 events arrive 3 days later and are dropped; its own hour counts.
    assert got == {
        dt.datetime(2024, 1, 5, 10): (2, 2, 1),
        dt.datetime(2024, 1, 5, 11): (2, 2, 1),
        dt.datetime(2024, 1, 5, 12): (2, 2, 1),
        dt.datetime(2024, 1, 8, 3): (1, 1, 1),
    }
    # Hours of 2024-01-05 closed when the late file's landing passed their deadline, exactly once.
    closed = HourlyCountsWriter(state).closed_hours(spark).collect()
    assert sorted(r["hour_start"] for r in closed) == [dt.datetime(2024, 1, 5, h) for h in (10, 11, 12)]


def test_hourly_stream_reads_archives_once_and_heeds_the_landing_of_invalid_lines(spark, scratch):
    raw, state = f"{scratch}/raw", f"{scratch}/state"
    _land(raw, "2024-01-05-10.json.gz", [_event("WatchEvent", 1, 1, "2024-01-05T10:00:00Z")] * 3, dt.datetime(2024, 1, 5, 11))
    _land(raw, "2024-01-09-10.json.gz", ["not an event"] * 2, dt.datetime(2024, 1, 9, 11))
    query = start_hourly_stream(spark, raw, state)
    query.awaitTermination()
    assert sum(progress["numInputRows"] for progress in query.recentProgress) == 5
    closed = HourlyCountsWriter(state).closed_hours(spark).collect()
    assert [(r["hour_start"], r["events"]) for r in closed] == [(dt.datetime(2024, 1, 5, 10), 3)]


def test_stream_source_takes_only_archives_in_the_folder(spark, scratch):
    raw = f"{scratch}/raw"
    _land(raw, "2024-01-05-10.json.gz", ["{}"], dt.datetime(2024, 1, 5, 11))
    _land(f"{raw}/copy", "2024-01-05-10.json.gz", ["{}"], dt.datetime(2024, 1, 5, 11))
    _land(f"{raw}/day=5", "2024-01-05-11.json.gz", ["{}"], dt.datetime(2024, 1, 5, 12))  # partition-style folder
    with open(f"{raw}/notes.txt", "w") as f:
        f.write("{}\n")
    stream = archive_line_stream(spark, raw)
    assert stream.isStreaming and stream.columns == ["file_name", "landed_us", "line"]
    seen = []
    query = stream.writeStream.foreachBatch(lambda df, _: seen.extend(r["file_name"] for r in df.collect())).option(
        "checkpointLocation", f"{scratch}/ck"
    ).trigger(availableNow=True).start()
    query.awaitTermination()
    assert seen == ["2024-01-05-10.json.gz"]


class _FailsOnce(DailyTablesWriter):
    """A writer that dies after writing batch 1's outputs, before the batch is committed."""

    failed = False

    def __call__(self, batch, batch_id):
        super().__call__(batch, batch_id)
        if batch_id == 1 and not _FailsOnce.failed:
            _FailsOnce.failed = True
            raise RuntimeError("made-up failure for the test")


def test_restart_after_a_failed_batch_neither_loses_nor_doubles(spark, scratch):
    raw, state = f"{scratch}/raw", f"{scratch}/state"
    for name, lines, landed in FILES:
        _land(raw, name, lines, landed)
    stream = archive_line_stream(spark, raw, 1).writeStream.option("checkpointLocation", f"{state}/checkpoint")
    failing = stream.foreachBatch(_FailsOnce(state)).trigger(availableNow=True).start()
    with pytest.raises(Exception):
        failing.awaitTermination()
    # Restart from the same checkpoint: batch 1 is replayed, then the rest follow.
    start_daily_stream(spark, raw, state, ALL_OUTPUTS, max_files_per_trigger=1).awaitTermination()
    expected = daily.repo_daily(events.parse_lines(_all_lines(spark)))
    assert _multiset(read_daily_table(spark, state, REPO_TABLE)) == _multiset(expected)
    assert _multiset(read_events(spark, state)) == _multiset(events.parse_lines(_all_lines(spark), "line", ("file_name",)))


def _stars(spark, state):
    parts = read_parts(spark, state, "repo_partials").drop("batch_id")
    return _multiset(daily.repo_daily_from_partials(daily.merge_repo_partials(parts)))


@pytest.mark.parametrize("stop_at", [None, "_note_merge", "_put_merged", "_empty_batches"])
def test_merged_state_gives_the_same_tables(spark, scratch, monkeypatch, stop_at):
    """Merge after two files, also with a stop at each step; then go on, merge again and compare with a batch run."""
    raw, merge_state = f"{scratch}/raw", state_module.merge_parts
    state = f"{scratch}/state"
    for name, lines, landed in FILES[:2]:
        _land(raw, name, lines, landed)
    refresh_daily(spark, raw, state, max_files_per_trigger=1)
    before = _stars(spark, state)
    assert {r.state_parts for r in state_module.count_parts(spark, state, "repo_partials").collect()} == {2}
    if stop_at:
        with monkeypatch.context() as patch:
            patch.setattr(state_module, stop_at, lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                merge_state(spark, state)
        assert _stars(spark, state) == before
    else:
        merge_state(spark, state)
    for name, lines, landed in FILES[2:]:
        _land(raw, name, lines, landed)
    refresh_daily(spark, raw, state, max_files_per_trigger=1)  # the stream goes on, on merged or half-merged state
    expected = _multiset(daily.repo_daily(events.parse_lines(_all_lines(spark))))
    assert _stars(spark, state) == _multiset(published_repo_daily(spark, state)) == expected
    for _ in range(2):
        merge_state(spark, state)
        assert _stars(spark, state) == expected
        assert {r.state_parts for r in state_module.count_parts(spark, state, "repo_partials").collect()} == {1}
