"""Listing a real landing folder and checking it against a month's hourly manifest."""

from __future__ import annotations

import calendar
import datetime as dt
import os
from starling.operators import landing
from starling.sources import list_landing


def _touch(path, content: bytes, landed: dt.datetime):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(content)
    stamp = calendar.timegm(landed.timetuple()) + landed.microsecond / 1e6
    os.utime(path, (stamp, stamp))


def test_manifest_months(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        for month, n, first, last in [
            ("2024-02", 696, "2024-02-01-0.json.gz", "2024-02-29-23.json.gz"),
            ("2023-02", 672, "2023-02-01-0.json.gz", "2023-02-28-23.json.gz"),
            ("2024-03", 744, "2024-03-01-0.json.gz", "2024-03-31-23.json.gz"),
        ]:
            names = [r["file_name"] for r in landing.hourly_manifest(spark, month).orderBy("date", "hour").collect()]
            assert len(names) == n == len(set(names)) and names[0] == first and names[-1] == last
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_listing_a_missing_folder_is_empty(spark, scratch):
    listing = list_landing(spark, f"{scratch}/nothing-here")
    assert listing.count() == 0 and listing.columns == ["path", "length", "modified_at"]
