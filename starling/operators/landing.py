"""Checks of the landing folder against the hours a month should have.

The manifest of a month is generated inside Spark (dates crossed with integer hours, never
through zoned timestamps, so daylight-saving changes cannot drop or double an hour). A listing
of the landing folder is a DataFrame of ``path`` (relative to the landing root), ``length`` and
``modified_at`` (TIMESTAMP_NTZ). Joins between the two are on file names. The manifest has at
most 744 rows, so where it is the side to build (the audit) it is broadcast outright; where
the listing is (missing hours, coverage, lateness), adaptive execution broadcasts it once its
measured size is known to be small, and shuffles otherwise.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.timeparts import ntz_epoch_minutes
from starling.sources.archives import base_name, is_selected_archive

# Public host of the hourly event archives, used as the default prefix of manifest URLs.
DEFAULT_BASE_URL = "https://data.gharchive.org"

_MONTH = r"(?!0000)[0-9]{4}-(0[1-9]|1[0-2])"


def hourly_manifest(spark: SparkSession, month: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Every hourly archive a month should have: ``date``, ``hour``, ``file_name``, ``url``.

    Names have a zero-padded day and an unpadded hour, e.g. ``2024-01-05-7.json.gz``.
    ``month`` must be ``YYYY-MM``.
    """
    if not re.fullmatch(_MONTH, month):
        raise ValueError(f"month must be YYYY-MM, got {month!r}")
    return requested_hours(spark.range(1).select(F.lit(month).alias("month")), base_url)


def requested_hours(requests: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The hourly archives of every month in ``requests(month)``, each month once.

    A request that isn't exactly ``YYYY-MM`` asks for nothing.
    """
    months = requests.where(F.col("month").rlike(rf"\A{_MONTH}\z")).select("month").distinct()
    first = F.concat("month", F.lit("-01")).cast("date")
    return _hours_of(months.select(F.explode(F.sequence(first, F.last_day(first))).alias("date")), base_url)


def _hours_of(days: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The 24 hourly archives of each date."""
    hours = days.select("date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    name = F.concat(F.col("date").cast("string"), F.lit("-"), F.col("hour").cast("string"), F.lit(".json.gz"))
    return hours.select(
        "date",
        F.col("hour").cast("int").alias("hour"),
        name.alias("file_name"),
        F.concat(F.lit(base_url.rstrip("/") + "/"), name).alias("url"),
    )


def landed_archives(listing: DataFrame, folder: str = "raw") -> DataFrame:
    """Listed files that count as landed, directly in ``folder`` and not empty, with their ``file_name``."""
    prefix = folder.strip("/") + "/"
    return listing.where(
        F.col("path").startswith(prefix) & ~F.substr(F.col("path"), F.lit(len(prefix) + 1)).contains("/") & (F.col("length") > 0)
    ).withColumn("file_name", base_name("path"))


def _landed(listing: DataFrame, folder: str) -> DataFrame:
    return landed_archives(listing, folder).select("file_name")


def missing_hours(manifest: DataFrame, listing: DataFrame, folder: str = "raw") -> DataFrame:
    """Manifest rows with no non-empty file of that exact name directly in ``folder``.

    This is what a stopped download still has to fetch when it resumes. Zero-byte files,
    partial downloads, uncompressed copies and copies in sub-folders do not count as landed.
    """
    return manifest.join(_landed(listing, folder), "file_name", "left_anti").select("date", "hour", "file_name", "url")


def missing_by_date(dates: DataFrame, listing: DataFrame, folder: str = "raw") -> DataFrame:
    """``(date, missing_hours)``: how many of the 24 hourly archives of each date have not landed."""
    landed = _landed(listing, folder).distinct().withColumn("landed", F.lit(True))
    hours = _hours_of(dates.select("date").distinct()).join(landed, "file_name", "left")
    return hours.groupBy("date").agg(F.count_if(F.col("landed").isNull()).alias("missing_hours"))


def archive_coverage(manifest: DataFrame, listing: DataFrame, month: str, folder: str = "raw") -> DataFrame:
    """One row: how many of the month's expected hourly files have landed, and how many are missing."""
    flagged = manifest.join(_landed(listing, folder).withColumn("_landed", F.lit(True)), "file_name", "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("expected"),
        F.count_if(F.col("_landed")).alias("available"),
    ).select(
        F.lit(month).alias("month"),
        "expected",
        "available",
        (F.col("expected") - F.col("available")).alias("missing"),
    )


def landed_file_audit(listing: DataFrame, manifest: DataFrame, folder: str = "raw") -> DataFrame:
    """Flag every listed file: read by a daily run, an hourly file of the month, empty."""
    prefix = folder.strip("/") + "/"
    # A month's manifest has at most 744 rows (31 days x 24 hours): safe to broadcast.
    names = F.broadcast(manifest.select(F.col("file_name").alias("_manifest_name")).withColumn("_in_manifest", F.lit(True)))
    listed = listing.withColumn("_name", base_name("path")).withColumn(
        "_direct", F.col("path") == F.concat(F.lit(prefix), F.col("_name"))
    )
    joined = listed.join(names, listed["_name"] == names["_manifest_name"], "left")
    return joined.select(
        "path",
        is_selected_archive("path", folder).alias("read_by_run"),
        (F.col("_direct") & F.coalesce(F.col("_in_manifest"), F.lit(False))).alias("in_month"),
        (F.col("length") == 0).alias("empty"),
    )


def file_arrival_lateness(manifest: DataFrame, listing: DataFrame, folder: str = "raw") -> DataFrame:
    """For each expected hourly file: when it landed and how many whole minutes after its hour ended.

    Zero-byte files have a landing time; files that never landed have nulls.
    """
    prefix = folder.strip("/") + "/"
    landed = listing.select(F.col("path").alias("_path"), F.col("modified_at").alias("landed_at"))
    joined = manifest.join(landed, F.concat(F.lit(prefix), manifest["file_name"]) == landed["_path"], "left")
    hour_end = F.unix_date("date").cast("long") * 1440 + (F.col("hour") + 1) * 60
    return joined.select(
        "date",
        "hour",
        "file_name",
        "landed_at",
        (ntz_epoch_minutes("landed_at") - hour_end).alias("delay_minutes"),
    )
