"""Sessions, rolling counts, filled names, turnover, overlap and publishing gates on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from starling.functions.schemas import LISTING, REPO_DAILY, REPO_TABLE, USER_DAILY, USER_TABLE
from starling.functions.timeparts import epoch_micros_to_ntz, event_epoch_micros
from starling.operators import activity, events, names, overlap, sketches
from starling.plans.history import publish_history, read_history, refresh_complete_days
from starling.streaming.alarms import ALARMS, AlarmWriter, read_alarms, start_alarm_stream

DAY = dt.date(2024, 1, 5)


def test_lines_that_are_no_json_object(spark):
    """Text that closes or extends whatever the decoder puts around a line, and numbers that JSON doesn't know."""
    whole = '{"id":"1","type":"WatchEvent","created_at":"2024-01-05T10:00:00Z"}'
    bad = [f"{whole}] xyz", f"{whole}],[{whole}", f"{whole},{whole}", f'{whole},"x":1', f'{whole}],"x":[{whole}', f"{whole},{{}}", f"{whole} x", f"{whole}}}", f"[{whole}]"]
    bad += [whole[:-1] + rest for rest in (',"n":NaN}', ',"n":Infinity}', ',"n":-INF}', ',"n":01}', ",'n':1}", ',"n":1,}', "")] + ["null", "1", '"a"']
    lines = spark.createDataFrame([(line,) for line in [whole, f" {whole} \r", *bad]], "line string")
    assert [r.reason for r in events.line_outcomes(lines).collect()] == [None, None] + ["malformed"] * len(bad)


def test_instants(spark):
    texts = ["2024-01-05T10:00:00Z", "2024-01-05T10:00:00.25+05:30", "1969-12-31T23:59:59.1234567-00:30", "2024-01-05", "2024-02-30T00:00:00Z", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(epoch_micros_to_ntz(event_epoch_micros("t")).alias("at")).collect()
    expected = [dt.datetime(2024, 1, 5, 10), dt.datetime(2024, 1, 5, 4, 30, 0, 250_000), dt.datetime(1970, 1, 1, 0, 29, 59, 123_456), None, None, None]
    assert [r["at"] for r in found] == expected


def test_sessions_cross_midnight_and_end_after_the_gap(spark):
    def at(hour, minute, second=0, day=5):
        return int(dt.datetime(2024, 1, day, hour, minute, second, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)

    rows = [(1, at(23, 40), 7), (1, at(0, 10, 0, 6), 8), (1, at(0, 40, 0, 6), 7), (1, at(1, 10, 1, 6), None), (1, at(1, 10, 1, 6), None), (2, at(23, 50), 7)]
    rows += [(None, at(12, 0), 7), (3, None, 7)]
    slots = activity.session_slots(spark.createDataFrame(rows, "user_id long, at long, repo_id long"))
    found = activity.user_sessions(slots).orderBy("user_id", "session_start").collect()
    assert [tuple(r) for r in found] == [
        (1, dt.datetime(2024, 1, 5, 23, 40), dt.datetime(2024, 1, 6, 0, 40), 3, 2),  # exactly the gap goes on
        (1, dt.datetime(2024, 1, 6, 1, 10, 1), dt.datetime(2024, 1, 6, 1, 10, 1), 2, 0),  # a second more ends it
        (2, dt.datetime(2024, 1, 5, 23, 50), dt.datetime(2024, 1, 5, 23, 50), 1, 1),
    ]


def test_rolling_counts_equal_brute_force(spark):
    chance = random.Random(3)
    rows = [(DAY + dt.timedelta(chance.choice([0, 1, 2, 9, 40, 41, 90])), chance.choice([None, *range(12)]), login) for login in "ab" for _ in range(60)]
    found = activity.rolling_active_users(spark.createDataFrame(rows, "date date, user_id long, user_login string")).orderBy("date").collect()
    known = [(date, user) for date, user, _ in rows if user is not None]
    assert [r.date for r in found] == [DAY + dt.timedelta(i) for i in range(91)]
    for r in found:
        assert r.active_users == len({u for d, u in known if d == r.date})
        assert r.active_users_28d == len({u for d, u in known if r.date - dt.timedelta(28) < d <= r.date})
    assert activity.rolling_active_users(spark.createDataFrame(rows, "date date, user_id long, user_login string").where("user_id = 99")).count() == 0


def test_missing_names_come_from_the_latest_earlier_event(spark):
    span = names.SPAN
    rows = [(1, None, 5), (1, "b", 10), (1, "a", 10), (1, None, 10), (1, None, 9), (1, "new", span + 3), (1, None, span + 2), (1, None, 5 * span), (1, None, None)]
    rows += [(2, None, 7), (None, None, 7), (None, "x", 1), (3, "kept", 8), (1, "timeless", None)]
    found = names.fill_repo_names(spark.createDataFrame(rows, "repo_id long, repo_name string, at long")).collect()
    key = lambda r: tuple((x is None, x or 0) for x in (r[0], r[2])) + (r[1] or "",)
    assert sorted(map(tuple, found), key=key) == sorted([
        (1, None, 5), (1, "b", 10), (1, "a", 10), (1, "a", 10), (1, None, 9), (1, "new", span + 3), (1, "a", span + 2), (1, "new", 5 * span), (1, None, None),
        (2, None, 7), (None, None, 7), (None, "x", 1), (3, "kept", 8), (1, "timeless", None),
    ], key=key)


def _stars(spark, rows):
    return spark.createDataFrame([(r, u, d, "WatchEvent", None) for r, u, d in rows], "repo_id long, user_id long, date date, event_type string, action string")


def test_overlap_equals_all_pairs(spark):
    chance = random.Random(5)
    rows = [(int(chance.paretovariate(0.7)) % 40, chance.randrange(60), DAY) for _ in range(900)] + [(r, 999, DAY) for r in range(40)] + [(77, None, DAY), (None, 1, DAY)]
    fans = {}
    for repo, user, _ in rows:
        if repo is not None and user is not None:
            fans.setdefault(repo, set()).add(user)
    expected = []
    for leader in sorted(fans, key=lambda r: (-len(fans[r]), r))[:5]:
        shared = sorted(((-len(fans[leader] & fans[r]), r) for r in fans if r != leader and fans[leader] & fans[r]))[:3]
        expected += [(leader, rank, r, -n, len(fans[leader])) for rank, (n, r) in enumerate(shared, 1)]
    found = overlap.stargazer_overlap(overlap.stargazer_pairs(_stars(spark, rows)), leaders=5, companions=3).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_turnover_is_near_the_exact_sets(spark):
    """Repository 1 has 30,000 stargazers a week, 2 stars in turns, 3 only once; the third week has no star at all."""
    week = [dt.date(2024, 1, 1) + dt.timedelta(7 * i) for i in range(5)]
    users = spark.range(30_000)
    big = [users.select(F.lit(1).alias("repo_id"), (F.col("id") + 10_000 * i).alias("user_id"), F.lit(week[i] + dt.timedelta(6)).alias("date")) for i in (0, 1)]
    rows = [(2, u, week[i]) for i, own in ((0, (1, 2, 3)), (1, (3, 4)), (3, (3,)), (4, (3, 3))) for u in own] + [(3, 5, week[1])]
    small = _stars(spark, rows)
    kinds = small.select("event_type", "action").distinct()
    stars = small.unionByName(big[0].union(big[1]).crossJoin(kinds))
    found = {(r.week_start, r.repo_id): tuple(r)[2:] for r in sketches.stargazer_turnover(sketches.weekly_stargazer_sketches(stars)).collect()}
    events_, *estimates = found.pop((week[1], 1))
    assert events_ == 30_000 and all(abs(a - b) <= 0.05 * 40_000 for a, b in zip(estimates, (10_000, 20_000, 10_000)))
    assert abs(found.pop((week[2], 1))[3] - 30_000) <= 1_500
    assert found == {
        (week[1], 2): (2, 1, 1, 2), (week[1], 3): (1, 1, 0, 0), (week[2], 2): (0, 0, 0, 2), (week[2], 3): (0, 0, 0, 1),
        (week[3], 2): (1, 1, 0, 0), (week[4], 2): (2, 0, 1, 0),
    }


def _listing(spark, rows):
    return spark.createDataFrame(rows, LISTING)


def test_only_complete_days_are_published(spark, scratch):
    landed = dt.datetime(2024, 1, 9)
    days = [DAY + dt.timedelta(i) for i in range(3)]
    files = [(f"raw/{day}-{hour}.json.gz", 9, landed) for day in days[:2] for hour in range(24)]
    files[30] = (files[30][0], 0, landed)  # the second day lacks one hour: its file is empty
    files += [(files[30][0].replace("raw/", "raw/copy/"), 9, landed), (f"raw/{days[2]}-0.json.gz", 9, landed)]
    old = [(day, 1, "o/r", 5, 5, 5, 5) for day in (DAY - dt.timedelta(1), *days[:2])] + [(days[0], None, None, 0, 0, 0, 0)]
    new = [(day, 2, "o/s", 1, 1, 1, 1) for day in days]
    publish_history(spark.createDataFrame(old, REPO_DAILY), f"{scratch}/{REPO_TABLE}")
    publish_history(spark.createDataFrame([r[:6] for r in old], USER_DAILY), f"{scratch}/{USER_TABLE}")
    rebuilt = {REPO_TABLE: spark.createDataFrame(new, REPO_DAILY), USER_TABLE: spark.createDataFrame([r[:6] for r in new], USER_DAILY)}
    for _ in range(2):  # again changes nothing
        refresh_complete_days(rebuilt, _listing(spark, files), scratch)
        assert sorted(map(tuple, read_history(spark, f"{scratch}/{REPO_TABLE}", REPO_TABLE).collect())) == [old[0], new[0], old[2]]
        assert sorted(map(tuple, read_history(spark, f"{scratch}/{USER_TABLE}", USER_TABLE).collect())) == [old[0][:6], new[0][:6], old[2][:6]]
        held_back = spark.read.parquet(f"{scratch}/held_back_dates").collect()
        assert {(r.date, r.missing_hours) for r in held_back} == {(days[1], 1), (days[2], 23)}


def test_alarms_are_raised_once_while_files_land(spark, scratch):
    """Hour 0 lands exactly when due, hour 1 a microsecond late, hour 2 never; the clock stops when hour 3 is due."""
    due = [dt.datetime(2024, 1, 1, 3 + hour) for hour in range(4)]
    waves = [
        [("raw/2024-01-01-0.json.gz", 5, due[0]), ("raw/2024-01-01-2.json.gz", 0, due[0])],
        [("raw/2024-01-01-1.json.gz", 5, due[1] + dt.timedelta(microseconds=1))],
        [("raw/notes.txt", 5, due[2]), ("raw/2024-01-01-2.json.gz.part", 5, due[2])],
        [("raw/copy/2024-01-01-2.json.gz", 5, due[3])],
    ]
    raised = []
    for number, wave in enumerate(waves):
        _listing(spark, wave).coalesce(1).write.mode("append").parquet(f"{scratch}/listing")
        listing = spark.readStream.schema(LISTING).parquet(f"{scratch}/listing")
        start_alarm_stream(listing, f"{scratch}/state", "2024-01").awaitTermination()  # every wave restarts the stream
        AlarmWriter(f"{scratch}/state", "2024-01")(_listing(spark, wave), number)  # a batch replayed after a failure
        raised.append(sorted(r.hour for r in read_alarms(spark, f"{scratch}/state").collect()))
    assert raised == [[], [1], [1], [1, 2]]
    found = {r.hour: (r.due_at, r.landed_at) for r in read_alarms(spark, f"{scratch}/state").collect()}
    assert found == {1: (due[1], due[1] + dt.timedelta(microseconds=1)), 2: (due[2], None)}
    assert spark.read.parquet(f"{scratch}/state/{ALARMS}").count() == 2
