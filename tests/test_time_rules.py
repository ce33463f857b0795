"""Event dates and UTC hours agree with a plain-Python statement of the rules on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starling.functions.timeparts import epoch_hour_start, event_date, event_epoch_hour

_TIME = re.compile(r"([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:[.][0-9]+)?)?")
_FULL = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})([.][0-9]+)?(Z|([+-])([0-9]{2}):([0-9]{2}))?")


def expected_date(text):
    """The day written at the start of the text, if the text is a date optionally followed by T and a time."""
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text[:10]):
        return None
    if text[10:]:
        time = _TIME.match(text, 11)
        if text[10] != "T" or not time or int(time[1]) > 23 or int(time[2]) > 59 or int(time[3] or 0) > 59:
            return None
        zone = text[time.end() :].removeprefix(" ")
        if text[time.end() :] and not (zone and re.match(r"[A-Za-z+\[-]", zone) and not re.search(r"[\r\n]", zone)):
            return None
    try:
        return dt.date.fromisoformat(text[:10])
    except ValueError:
        return None


def expected_hour(text):
    """The UTC hour containing a full date-time, offsets honoured, missing offset read as UTC."""
    m = _FULL.fullmatch(text or "")
    if not m:
        return None
    try:
        day = dt.date.fromisoformat(text[:10])
    except ValueError:
        return None
    hh, mi, ss = int(m[4]), int(m[5]), int(m[6])
    if hh > 23 or mi > 59 or ss > 59:
        return None
    offset = 0
    if m[9]:
        offset = (1 if m[9] == "+" else -1) * (int(m[10]) * 60 + int(m[11]))
    local = dt.datetime.combine(day, dt.time(hh, mi))
    return (local - dt.timedelta(minutes=offset)).replace(minute=0)


two = st.integers(0, 99).map(lambda n: f"{n:02d}")
dates = st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32))
offsets = st.one_of(
    st.just(""),
    st.just("Z"),
    st.builds(lambda s, h, m: f"{s}{h}:{m}", st.sampled_from("+-"), two, two),
    st.builds(lambda h, m: f"+{h}{m}", two, two),  # offset without a colon: read for the date, not for the hour
)
fractions = st.one_of(st.just(""), st.integers(0, 999999).map(lambda n: f".{n}"))
times = st.builds(lambda h, m, s, f, o: f"T{h}:{m}:{s}{f}{o}", two, two, two, fractions, offsets)
texts = st.one_of(
    st.builds(lambda d, t: d + t, dates, times),
    dates,
    st.builds(lambda d, h, m: f"{d}T{h}:{m}", dates, two, two),  # no seconds: a date, not a full date-time
    st.builds(lambda d, t: f" {d}{t}", dates, times),  # leading space
    st.builds(lambda d, t: f"{d} {t[1:]}", dates, times),  # space instead of T
    st.text(max_size=30),
    st.none(),
)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=50, max_size=300))
def test_dates_and_hours_match_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = df.select("c", event_date("c").alias("d"), epoch_hour_start(event_epoch_hour("c")).alias("h")).collect()
    for row in got:
        assert row["d"] == expected_date(row["c"]), row["c"]
        assert row["h"] == expected_hour(row["c"]), row["c"]
