"""Comparing a published history with a rebuild from the archives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.schemas import REPO_METRICS

def _per_date(daily: DataFrame, prefix: str, rows_name: str) -> DataFrame:
    names = {"num_stars": "stars", "num_forks": "forks", "num_issues_created": "issues", "num_prs_created": "prs"}
    return daily.groupBy("date").agg(
        *[F.sum(m).cast("long").alias(f"{prefix}_{names[m]}") for m in REPO_METRICS],
        F.count(F.lit(1)).alias(rows_name),
    )


def store_vs_rebuild(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Per date present in both tables: the four metric sums and row counts of each, side by side.

    Days published from incomplete archives show lower stored sums than the rebuild.
    """
    s = _per_date(stored, "stored", "rows_stored")
    r = _per_date(rebuilt, "rebuilt", "rows_rebuilt")
    joined = s.join(r, "date", "inner")
    return joined.select(
        "date",
        "stored_stars",
        "rebuilt_stars",
        "stored_forks",
        "rebuilt_forks",
        "stored_issues",
        "rebuilt_issues",
        "stored_prs",
        "rebuilt_prs",
        "rows_stored",
        "rows_rebuilt",
    )
