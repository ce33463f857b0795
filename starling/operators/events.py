"""Flatten raw events, keep the valid ones, classify them, and explain the rejected lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.classes import event_class
from starling.functions.schemas import RAW_EVENT
from starling.functions.timeparts import event_date
from starling.sources.lines import decode_lines, is_blank

# Why a line yields no event, in the order the checks apply.
BLANK = "blank"
MALFORMED = "malformed"
MISSING_TYPE = "missing_type"
BAD_DATE = "bad_date"


def flatten_events(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project raw events to the flat parsed-event columns, without dropping anything.

    ``keep`` names input columns carried in front of the parsed ones (a file name, the raw
    ``created_at``). Ids arrive as BIGINT from the declared schema; the date is the day written
    in ``created_at`` (see :func:`starling.functions.event_date`).
    """
    return raw.select(
        *keep,
        F.col("type").alias("event_type"),
        F.col("actor.id").alias("user_id"),
        F.col("actor.login").alias("user_login"),
        F.col("repo.id").alias("repo_id"),
        F.col("repo.name").alias("repo_name"),
        event_date(F.col("created_at")).alias("date"),
        F.col("payload.action").alias("action"),
    )


def parse_events(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten raw events and keep those with a type and a date.

    Only a null type or a null date drops an event; null ids and names stay and form their own
    groups later. Repeated lines stay repeated. The filter follows the projection, so Catalyst
    evaluates it right after decoding, before any shuffle.
    """
    return flatten_events(raw, keep).where(F.col("event_type").isNotNull() & F.col("date").isNotNull())


def parse_lines(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Parse a table of archive text lines (such as ``event_lines``) into valid events."""
    raw = decode_lines(lines, line_col, RAW_EVENT)
    return parse_events(raw, keep)


def classify_events(events: DataFrame) -> DataFrame:
    """Add ``event_class``: star, fork, issue_opened, pr_opened, or null for other events."""
    return events.withColumn("event_class", event_class("event_type", "action"))


def rejection_reason(line_col: str = "line"):
    """Column giving the first reason a decoded line yields no event, null when it is kept.

    Expects the columns of :func:`starling.sources.lines.decode_lines` with ``flag_malformed``.
    """
    return (
        F.when(is_blank(line_col), F.lit(BLANK))
        .when(F.col("malformed"), F.lit(MALFORMED))
        .when(F.col("type").isNull(), F.lit(MISSING_TYPE))
        .when(event_date(F.col("created_at")).isNull(), F.lit(BAD_DATE))
    )


def line_outcomes(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Decode lines and add ``reason`` (null for lines that yield an event) and ``date``.

    All input columns are kept. Every line gets exactly one outcome, so per-file tallies of
    reasons and kept events add up to the line count.
    """
    decoded = decode_lines(lines, line_col, RAW_EVENT, flag_malformed=True)
    return decoded.select(
        *lines.columns,
        rejection_reason(line_col).alias("reason"),
        event_date(F.col("created_at")).alias("date"),
    )


def invalid_lines(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Quarantine: every line that yields no parsed event, with the first reason that rejects it."""
    return line_outcomes(lines, line_col).where(F.col("reason").isNotNull()).select(*keep, "reason")
