"""Keep parsed events and both daily tables current while archive files land.

A Structured Streaming file source watches the landing folder (``*.json.gz`` directly in it),
taking files oldest first by modification time; its checkpoint records which files each
micro-batch committed, so a stopped job resumes without losing or repeating a file. Each
micro-batch is handled by ``foreachBatch``:

1. decode and parse the batch's lines once (persisted for the steps below);
2. append the parsed events and the quarantined lines, each in a ``batch_id=<n>`` folder;
3. add the batch's first-level daily aggregates (see :mod:`starling.operators.daily`) to the
   partial-aggregate state, stored one folder per ``date`` and ``batch_id``;
4. rebuild the daily tables for exactly the dates the batch touched, from all partials of those
   dates, and replace those date folders of the published tables.

Why not a streaming aggregation: exact distinct counts are not supported by Spark's streaming
state, and a late event must still update its date days later. The partial aggregates are
additive and keep the distinct keys (user per repository star, repository per user star), so
a date rebuilt from them is exact however its events were split over files and batches.

:func:`starling.streaming.state.merge_parts` merges the partials of a date into one part between runs.

Every write of batch ``n`` replaces only folders tagged ``n`` (dynamic partition overwrite), so if
a batch is replayed after a failure its writes are repeated, never doubled. The state lives in
the folder passed as ``state_dir``; on a cluster it must be a shared file system.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starling.functions.schemas import REPO_DAILY, REPO_TABLE, USER_DAILY, USER_TABLE
from starling.operators.daily import (
    merge_repo_partials,
    merge_user_partials,
    repo_daily_from_partials,
    repo_partials,
    user_daily_from_partials,
    user_partials,
)
from starling.operators.events import flatten_events, rejection_reason
from starling.plans.concurrent import run_concurrently
from starling.sources.archives import SCAN_OPTIONS, describe_lines, directly_in, number_lines
from starling.sources.lines import decode_lines
from starling.streaming.state import read_parts

log = logging.getLogger(__name__)

EVENTS = "events"
FILES = "committed_files"
# Default cap on files per micro-batch: a week of hourly archives. It bounds the first batch of
# a run over a long backlog; "available now" runs split the backlog into batches of this size.
DEFAULT_FILES_PER_TRIGGER = 168
REJECTED = "rejected_lines"
DAILY = "daily"
ALL_OUTPUTS = frozenset({EVENTS, REJECTED, DAILY})


def archive_line_stream(spark: SparkSession, raw_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming lines of the archives landing in ``raw_dir``: file name, landing time, text.

    ``landed_us`` is the file's modification time in microseconds since the epoch (UTC).
    Files are picked oldest first; a file already taken is never read again.
    """
    reader = spark.readStream.format("text").options(**SCAN_OPTIONS).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return describe_lines(reader.load(raw_dir).where(directly_in(spark, raw_dir)))


def _write_batch_folder(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_state(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A state or output folder, or an empty table of ``schema`` when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # a folder that does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def existing_folders(spark: SparkSession, paths: list[str]) -> list[str]:
    """The folders of ``paths`` that exist, checked one by one on the file system (no listing)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        if path.getFileSystem(conf).exists(path):
            found.append(p)
    return found


class DailyTablesWriter:
    """The ``foreachBatch`` function of the stream; see the module documentation."""

    def __init__(self, state_dir: str, outputs: Iterable[str] = ALL_OUTPUTS):
        self.state_dir = state_dir.rstrip("/")
        self.outputs = frozenset(outputs)

    def path(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        decoded = decode_lines(number_lines(batch), "line", flag_malformed=REJECTED in self.outputs)
        tagged = decoded.withColumn("batch_id", F.lit(batch_id).cast("long"))
        if REJECTED in self.outputs:
            tagged = tagged.withColumn("reason", rejection_reason("line"))
        tagged = tagged.drop("line").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            events = flatten_events(tagged, ("file_name", "batch_id")).where(
                F.col("event_type").isNotNull() & F.col("date").isNotNull()
            )
            # Which files this batch committed, with their landing time (empty files have no lines).
            files = tagged.groupBy("file_name", "batch_id").agg(
                F.max("landed_us").alias("landed_us"), F.count(F.lit(1)).alias("lines")
            )
            _write_batch_folder(files, self.path(FILES), ["batch_id"])  # fills the cache for the other writes
            writes = []
            if EVENTS in self.outputs:
                writes.append(lambda: _write_batch_folder(events, self.path(EVENTS), ["batch_id"]))
            if REJECTED in self.outputs:
                rejected = tagged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "batch_id")
                writes.append(lambda: _write_batch_folder(rejected, self.path(REJECTED), ["batch_id"]))
            if writes:
                run_concurrently(*writes)
            if DAILY in self.outputs:
                self._update_daily(events, batch_id)
        finally:
            tagged.unpersist()

    def _update_daily(self, events: DataFrame, batch_id: int) -> None:
        spark = events.sparkSession
        # The dates of one batch are few (days spanned by a handful of hourly files).
        dates = [r["date"].isoformat() for r in events.select("date").distinct().collect()]
        if not dates:
            return

        def write_partials(name: str, partials: DataFrame) -> None:
            # Clustered by date, so each date folder gets few files per batch, not one per task.
            tagged_partials = partials.withColumn("batch_id", F.lit(batch_id).cast("long")).hint("rebalance", "date")
            _write_batch_folder(tagged_partials, self.path(name), ["date", "batch_id"])

        def rebuild(name: str, table: str, merge, finish) -> None:
            state = read_parts(spark, self.state_dir, name, dates)
            daily = finish(merge(state.drop("batch_id")))
            _write_batch_folder(daily.hint("rebalance", "date"), self.path(table), ["date"])

        # The repository and user sides are independent: submit their jobs side by side.
        run_concurrently(
            lambda: write_partials("repo_partials", repo_partials(events)),
            lambda: write_partials("user_partials", user_partials(events)),
        )
        run_concurrently(
            lambda: rebuild("repo_partials", REPO_TABLE, merge_repo_partials, repo_daily_from_partials),
            lambda: rebuild("user_partials", USER_TABLE, merge_user_partials, user_daily_from_partials),
        )
        log.info("batch %d rebuilt %d dates", batch_id, len(dates))


def start_daily_stream(
    spark: SparkSession,
    raw_dir: str,
    state_dir: str,
    outputs: Iterable[str] = ALL_OUTPUTS,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the stream. With ``available_now`` it processes every file visible now and stops.

    Otherwise it keeps running, checking for new files every ``processing_time``.
    """
    writer = DailyTablesWriter(state_dir, outputs)
    stream = archive_line_stream(spark, raw_dir, max_files_per_trigger).writeStream.foreachBatch(writer).option(
        "checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint"
    )
    stream = stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime=processing_time)
    return stream.start()


def read_events(spark: SparkSession, state_dir: str) -> DataFrame:
    """Parsed events ingested so far, with the file each came from."""
    schema = (
        "file_name string, event_type string, user_id bigint, user_login string, repo_id bigint, "
        "repo_name string, date date, action string, batch_id bigint"
    )
    return read_state(spark, f"{state_dir.rstrip('/')}/{EVENTS}", schema).drop("batch_id")


def read_rejected(spark: SparkSession, state_dir: str) -> DataFrame:
    """Quarantined lines ingested so far, with the reason each was rejected."""
    schema = "file_name string, line_no bigint, reason string, batch_id bigint"
    return read_state(spark, f"{state_dir.rstrip('/')}/{REJECTED}", schema).drop("batch_id")


def read_daily_table(spark: SparkSession, state_dir: str, table: str) -> DataFrame:
    """The daily table the stream keeps current, in schema column order."""
    schema = REPO_DAILY if table == REPO_TABLE else USER_DAILY
    df = read_state(spark, f"{state_dir.rstrip('/')}/{table}", schema)
    return df.select(*schema.fieldNames())


def read_committed_files(spark: SparkSession, state_dir: str) -> DataFrame:
    """The files each micro-batch committed: name, batch, landing time and line count."""
    schema = "file_name string, landed_us bigint, lines bigint, batch_id bigint"
    return read_state(spark, f"{state_dir.rstrip('/')}/{FILES}", schema)
