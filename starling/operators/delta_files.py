"""Check published Delta tables from a listing of their files and the text of their transaction logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starling.sources.lines import decode_lines

#: ``<table>/_delta_log/<version>.json``; hidden, unfinished and checkpoint files of a log have other names.
COMMIT = r"(?s)\A(.+)/_delta_log/([0-9]{20})\.json\z"
ACTION = StructType([
    StructField("add", StructType([StructField("path", StringType()), StructField("size", LongType())])),
    StructField("remove", StructType([StructField("path", StringType())])),
])


def commit_lines(log_lines: DataFrame) -> DataFrame:
    """Lines of committed versions with ``table_path`` and ``version``, which stays text: it may exceed a long."""
    commits = log_lines.where(F.col("log_path").rlike(COMMIT))
    return commits.select(
        F.regexp_extract("log_path", COMMIT, 1).alias("table_path"), F.regexp_extract("log_path", COMMIT, 2).alias("version"), "line_no", "line"
    )


def last_actions(commits: DataFrame) -> DataFrame:
    """Per table and data file: whether the latest version holds it, and the size it was added with.

    Lines that are no JSON object, or hold neither an added nor a removed path, do nothing.
    """
    decoded = decode_lines(commits, "line", ACTION)
    actions = F.array(
        F.struct(F.col("remove.path").alias("file_path"), F.lit(False).alias("held"), F.lit(None).cast("long").alias("size")),
        F.struct(F.col("add.path").alias("file_path"), F.lit(True).alias("held"), F.col("add.size").alias("size")),
    )
    each = decoded.select("table_path", "version", "line_no", F.inline(actions)).where("file_path is not null")
    last = F.max(F.struct("version", "line_no", "held", "size")).alias("last")
    return each.groupBy("table_path", "file_path").agg(last).select("table_path", "file_path", "last.held", "last.size")


def audit_delta_files(listing: DataFrame, log_lines: DataFrame) -> DataFrame:
    """One row per data file of every table that has a commit, with its listed length and a ``status``.

    - ``live``: in the latest version, and as long as the log says;
    - ``damaged``: in the latest version, with another length;
    - ``missing``: in the latest version, but not listed;
    - ``removed``: replaced by a later version, but still listed;
    - ``stray``: a Parquet file in the table's own folder that no commit names, as stopped runs leave behind.
    """
    commits = commit_lines(log_lines)
    files = listing.select(F.col("path"), "length")
    actions = last_actions(commits).withColumn("path", F.concat_ws("/", "table_path", "file_path"))
    status = (
        F.when(~F.col("held"), "removed")
        .when(F.col("length").isNull(), "missing")
        .when(F.col("length") == F.col("size"), "live")
        .otherwise("damaged")
    )
    named = actions.join(files, "path", "left").where("held or length is not null")
    named = named.select("table_path", "file_path", "length", status.alias("status"))
    place = r"(?s)\A(.+)/([^/]*\.parquet)\z"
    unnamed = files.where(F.col("path").rlike(place)).join(actions, "path", "left_anti").select(
        F.regexp_extract("path", place, 1).alias("table_path"), F.regexp_extract("path", place, 2).alias("file_path"),
        "length", F.lit("stray").alias("status"),
    )
    tables = commits.select("table_path").distinct()
    return named.unionByName(unnamed.join(tables, "table_path", "left_semi"))
