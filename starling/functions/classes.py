"""The four event classes the daily tables count, declared once as data.

A star is any ``WatchEvent`` and a fork any ``ForkEvent``, whatever the action. An opened issue
or pull request needs the action to be exactly ``opened``: matching is case-sensitive and
untrimmed, so ``Opened``, ``closed``, ``reopened`` and null do not count. Every other event is
left unclassified (null) but still belongs to its repository's and user's daily group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAR = "star"
FORK = "fork"
ISSUE_OPENED = "issue_opened"
PR_OPENED = "pr_opened"

# (class label, event type, required action or None when any action counts)
EVENT_CLASSES = (
    (STAR, "WatchEvent", None),
    (FORK, "ForkEvent", None),
    (ISSUE_OPENED, "IssuesEvent", "opened"),
    (PR_OPENED, "PullRequestEvent", "opened"),
)


def event_class(event_type: Column | str = "event_type", action: Column | str = "action") -> Column:
    """One ``CASE WHEN`` column naming the class of an event, or null for unclassified events."""
    t = F.col(event_type) if isinstance(event_type, str) else event_type
    a = F.col(action) if isinstance(action, str) else action
    expr = None
    for label, type_name, required_action in EVENT_CLASSES:
        cond = t == type_name
        if required_action is not None:
            cond = cond & (a == required_action)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
