"""Partial state of the live daily tables, and merging it without losing or doubling anything.

Every micro-batch stores one part for each date it touches, in ``<name>/date=<date>/batch_id=<n>``. A merge turns
all parts of a date into one, in ``<name>_merged/date=<date>``:

1. write the merged parts into a fresh folder;
2. make a journal entry that names the folder and the last batch in it;
3. replace those dates of the merged table;
4. make a journal entry that the merge is over, remove the fresh folder, and empty the table of the batches.

The entry of step 2 is one new empty file that says everything in its name, so it is there or it isn't. Before it,
readers see the old parts only. After it, they take the dates of the fresh folder from there and skip the batches that
it holds, whatever step 3 has done so far; the next merge first finishes that step. Parts of batches go only in step 4.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.daily import merge_repo_partials, merge_user_partials

PARTS = {
    "repo_partials": "date date, repo_id bigint, repo_name string, event_class string, user_id bigint, n bigint, batch_id bigint",
    "user_partials": "date date, user_id bigint, user_login string, event_class string, repo_id bigint, n bigint, batch_id bigint",
}
MERGE = {"repo_partials": merge_repo_partials, "user_partials": merge_user_partials}
JOURNAL = "merges"


def _files(spark: SparkSession, path: str):
    """The Hadoop path and file system of ``path``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _children(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder; none when it doesn't exist."""
    path, files = _files(spark, folder)
    return [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []


def _last_merge(spark: SparkSession, state_dir: str) -> tuple[int, int, str]:
    """Number of the newest journal entry, the last batch merged, and the folder of an unfinished merge, if any."""
    entries = [name.split(".") for name in _children(spark, f"{state_dir}/{JOURNAL}") if name.count(".") == 2]
    number, through, folder = max(entries, key=lambda entry: int(entry[0]), default=("0", "-1", ""))
    return int(number), int(through), "" if folder == "done" else folder


def _note_merge(spark: SparkSession, state_dir: str, through: int, folder: str) -> None:
    path, files = _files(spark, f"{state_dir}/{JOURNAL}/{_last_merge(spark, state_dir)[0] + 1}.{through}.{folder or 'done'}")
    if not files.createNewFile(path):
        raise RuntimeError("another merge of this state is running")


def read_parts(spark: SparkSession, state_dir: str, name: str, dates: list[str] | None = None) -> DataFrame:
    """The parts that count, of the given dates (``YYYY-MM-DD``) or of all; ``batch_id`` tells the parts of a date apart.

    Only the folders of those dates are listed.
    """
    _, through, folder = _last_merge(spark, state_dir)
    tables = [f"{state_dir}/{folder}/{name}"] if folder else []
    tables += [f"{state_dir}/{name}_merged", f"{state_dir}/{name}"]
    found, merged = [], set()
    for table in tables:
        own = {child.removeprefix("date=") for child in _children(spark, table) if child.startswith("date=")}
        own &= own if dates is None else set(dates)
        batches = table == tables[-1]
        if not batches:
            own -= merged  # a merge that isn't finished goes before the merged table
            merged |= own
        if own:
            read = spark.read.schema(PARTS[name]).option("basePath", table).parquet(*[f"{table}/date={date}" for date in sorted(own)])
            found.append(read.where(F.col("batch_id") > through) if batches else read)
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], PARTS[name])


def count_parts(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    """``(date, state_parts)``: how many parts are stored for each date, merged ones that still lie there included."""
    tables = [(table, _children(spark, table)) for table in (f"{state_dir}/{name}_merged", f"{state_dir}/{name}")]
    stored = [
        spark.read.schema(PARTS[name]).parquet(table).select("date", F.struct(F.lit(i).alias("table"), "batch_id").alias("part"))
        for i, (table, children) in enumerate(tables) if any(child.startswith("date=") for child in children)
    ]
    if not stored:
        return spark.createDataFrame([], "date date, state_parts bigint")
    return reduce(DataFrame.unionByName, stored).groupBy("date").agg(F.count_distinct("part").alias("state_parts"))


def merge_parts(spark: SparkSession, state_dir: str) -> None:
    """Merge all parts that committed batches stored, so that each date has one.

    Run it while the stream stands still. A merge that stopped part way is finished first; merging again changes
    nothing. Parts of a batch that was not committed go, as the stream stores them again when it replays the batch.
    """
    state_dir = state_dir.rstrip("/")
    _, through, folder = _last_merge(spark, state_dir)
    if folder:
        _put_merged(spark, state_dir, folder)
        _note_merge(spark, state_dir, through, "")
    committed = max((int(name) for name in _children(spark, f"{state_dir}/checkpoint/commits") if name.isdigit()), default=-1)
    if committed > through:
        folder = f"merge-{uuid.uuid4().hex[:12]}"
        for name, merge in MERGE.items():
            dates = [child.removeprefix("date=") for child in _children(spark, f"{state_dir}/{name}") if child.startswith("date=")]
            if dates:
                parts = read_parts(spark, state_dir, name, dates).where(F.col("batch_id") <= committed)
                merged = merge(parts).withColumn("batch_id", F.lit(committed).cast("long"))
                merged.hint("rebalance", "date").write.partitionBy("date").parquet(f"{state_dir}/{folder}/{name}")
        _note_merge(spark, state_dir, committed, folder)
        _put_merged(spark, state_dir, folder)
        _note_merge(spark, state_dir, committed, "")
        path, files = _files(spark, f"{state_dir}/{folder}")
        files.delete(path, True)  # made above
    _empty_batches(spark, state_dir)


def _put_merged(spark: SparkSession, state_dir: str, folder: str) -> None:
    """Replace the dates of the merged tables that ``folder`` holds."""
    for name in PARTS:
        if _children(spark, f"{state_dir}/{folder}/{name}"):
            parts = spark.read.schema(PARTS[name]).parquet(f"{state_dir}/{folder}/{name}").hint("rebalance", "date")
            parts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(f"{state_dir}/{name}_merged")


def _empty_batches(spark: SparkSession, state_dir: str) -> None:
    """Overwrite the tables of the batches with nothing, once all committed batches are in the merged tables."""
    for name in PARTS:
        if any(child.startswith("date=") for child in _children(spark, f"{state_dir}/{name}")):
            nothing = spark.createDataFrame([], PARTS[name]).write.mode("overwrite").option("partitionOverwriteMode", "static")
            nothing.partitionBy("date", "batch_id").parquet(f"{state_dir}/{name}")
