"""Schemas and column expressions shared by every operator."""

from starling.functions.classes import EVENT_CLASSES, FORK, ISSUE_OPENED, PR_OPENED, STAR, event_class
from starling.functions.timeparts import (
    archive_epoch_hour,
    epoch_hour_start,
    event_date,
    event_epoch_hour,
    ntz_epoch_minutes,
)

__all__ = [
    "EVENT_CLASSES",
    "FORK",
    "ISSUE_OPENED",
    "PR_OPENED",
    "STAR",
    "archive_epoch_hour",
    "epoch_hour_start",
    "event_class",
    "event_date",
    "event_epoch_hour",
    "ntz_epoch_minutes",
]
