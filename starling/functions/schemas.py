"""Declared schemas of every table the library reads or writes.

The raw event schema is declared, never inferred: inference would scan the whole archive
once more and would widen on every undeclared field. Only the seven leaf fields the daily
tables need are declared, so the JSON decoder skips everything else.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RAW_EVENT = StructType(
    [
        StructField("type", StringType(), True),
        StructField(
            "actor",
            StructType([StructField("id", LongType(), True), StructField("login", StringType(), True)]),
            True,
        ),
        StructField(
            "repo",
            StructType([StructField("id", LongType(), True), StructField("name", StringType(), True)]),
            True,
        ),
        StructField("payload", StructType([StructField("action", StringType(), True)]), True),
        StructField("created_at", StringType(), True),
    ]
)

#: Raw events with the number of the issue or pull request they are about.
NUMBERED_EVENT = StructType(
    [
        StructField("payload", StructType([*RAW_EVENT["payload"].dataType.fields, StructField("number", LongType(), True)]), True)
        if field.name == "payload"
        else field
        for field in RAW_EVENT.fields
    ]
)

PARSED_EVENT = StructType(
    [
        StructField("event_type", StringType(), True),
        StructField("user_id", LongType(), True),
        StructField("user_login", StringType(), True),
        StructField("repo_id", LongType(), True),
        StructField("repo_name", StringType(), True),
        StructField("date", DateType(), True),
        StructField("action", StringType(), True),
    ]
)

REPO_DAILY = StructType(
    [
        StructField("date", DateType(), True),
        StructField("repo_id", LongType(), True),
        StructField("repo_name", StringType(), True),
        StructField("num_stars", LongType(), True),
        StructField("num_forks", LongType(), True),
        StructField("num_issues_created", LongType(), True),
        StructField("num_prs_created", LongType(), True),
    ]
)

USER_DAILY = StructType(
    [
        StructField("date", DateType(), True),
        StructField("user_id", LongType(), True),
        StructField("user_login", StringType(), True),
        StructField("num_starred_projects", LongType(), True),
        StructField("num_issues_created", LongType(), True),
        StructField("num_prs_created", LongType(), True),
    ]
)

# Published table names and the metrics of each.
REPO_TABLE = "repo_aggregates"
USER_TABLE = "user_aggregates"
REPO_METRICS = ("num_stars", "num_forks", "num_issues_created", "num_prs_created")
USER_METRICS = ("num_starred_projects", "num_issues_created", "num_prs_created")

DAILY_SCHEMAS = {REPO_TABLE: REPO_DAILY, USER_TABLE: USER_DAILY}

# A listing of a landing folder: path relative to the landing root, size and landing time.
LISTING = StructType(
    [
        StructField("path", StringType(), False),
        StructField("length", LongType(), False),
        StructField("modified_at", TimestampNTZType(), False),
    ]
)

MANIFEST = StructType(
    [
        StructField("date", DateType(), False),
        StructField("hour", IntegerType(), False),
        StructField("file_name", StringType(), False),
        StructField("url", StringType(), False),
    ]
)

AUDIT = StructType(
    [
        StructField("path", StringType(), False),
        StructField("read_by_run", BooleanType(), False),
        StructField("in_month", BooleanType(), False),
        StructField("empty", BooleanType(), False),
    ]
)
