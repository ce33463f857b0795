"""Keep a published daily history current by replacing whole dates.

The history is stored as Parquet with one folder per date. A refresh writes the rebuilt rows
with dynamic partition overwrite: exactly the dates present in the new rows are replaced, every
other date folder is left untouched, and nothing else of the history is read or rewritten. The cost
grows with the rebuilt days, not with the history. A rerun with the same rows rewrites the same folders
with the same content, so refreshes are idempotent.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from starling.operators.landing import missing_by_date
from starling.plans.publish import read_partitioned, write_parquet, write_partitioned
from starling.plans.workspace import stored

log = logging.getLogger(__name__)


def publish_history(daily: DataFrame, path: str) -> None:
    """Store a whole daily table as a date-partitioned history at ``path``, replacing what was there."""
    write_partitioned(daily, path, "date", dynamic=False)


def refresh_history(new_daily: DataFrame, path: str) -> bool:
    """Replace every date of the history at ``path`` that ``new_daily`` covers with its rows.

    Returns False, writing nothing, when ``new_daily`` has no row, so an empty rebuild never
    erases history. The rebuilt rows are persisted so the emptiness check and the write share
    one computation.
    """
    cached = new_daily.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if cached.isEmpty():
            log.warning("rebuilt table is empty; history at %s left untouched", path)
            return False
        write_partitioned(cached, path, "date", dynamic=True)
        return True
    finally:
        cached.unpersist()


def read_history(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a date-partitioned history back with its declared schema and column order."""
    return read_partitioned(spark, path, table)


def refresh_complete_days(rebuilt: dict[str, DataFrame], listing: DataFrame, root: str, folder: str = "raw") -> None:
    """Refresh the histories ``<root>/<table>`` with those days whose 24 hourly archives have all landed.

    ``rebuilt`` maps each table to its rebuilt rows, ``listing`` lists the landing folder. All other days keep their
    stored rows; ``<root>/held_back_dates`` lists the rebuilt dates that were held back, with their missing hours.
    Every table is refreshed by the same dates, also one that has no row on some of them.
    """
    new = {table: stored(daily, table) for table, daily in rebuilt.items()}
    dates = reduce(DataFrame.union, [daily.select("date") for daily in new.values()])
    missing = stored(missing_by_date(dates, listing, folder), "missing-by-date")
    write_parquet(missing.where("missing_hours > 0"), f"{root}/held_back_dates")
    complete = missing.where("missing_hours = 0").select("date")
    for table, daily in new.items():
        refresh_history(daily.join(complete, "date", "left_semi"), f"{root}/{table}")
