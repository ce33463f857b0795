"""Hourly event counts while files land, closing each hour after a lateness allowance.

An event counts for its UTC hour only if its file landed no later than ``allowance_hours``
(48 by default) after the end of that hour; later events are dropped as too late. The clock is
the landing time of the newest file processed, since files are taken in landing order: once it
passes an hour's deadline no later file can add to that hour, and the hour is emitted, final,
to the ``closed_hours`` table.

Each micro-batch (``foreachBatch``) adds its exact first-level counts, one row per
(hour, user, repository) with an event count, to a partial state stored one folder per day and
batch; distinct users and repositories of an hour are counted from those rows when it closes.
The batch's clock is stored beside them, so a replayed batch finds the same previous clock and
re-emits the same hours into its own ``batch_id`` folder instead of emitting them twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starling.functions.timeparts import epoch_hour_start, event_epoch_hour
from starling.operators.events import flatten_events
from starling.sources.lines import decode_lines
from starling.streaming.archive_stream import (
    DEFAULT_FILES_PER_TRIGGER,
    _write_batch_folder,
    archive_line_stream,
    existing_folders,
    read_state,
)

_US_PER_HOUR = 3_600_000_000
_PARTIALS = "hour bigint, user_id bigint, repo_id bigint, n bigint, day bigint, batch_id bigint"
_CLOCK = "clock_us bigint, batch_id bigint"
_CLOSED = "hour_start timestamp_ntz, events bigint, distinct_users bigint, distinct_repos bigint, batch_id bigint"


def _counts(partials: DataFrame) -> DataFrame:
    counted = partials.groupBy("hour").agg(
        F.sum("n").cast("long").alias("events"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.count_distinct("repo_id").alias("distinct_repos"),
    )
    return counted.select(epoch_hour_start("hour").alias("hour_start"), "events", "distinct_users", "distinct_repos")


class HourlyCountsWriter:
    """The ``foreachBatch`` function of the hourly stream; see the module documentation."""

    def __init__(self, state_dir: str, allowance_hours: int = 48):
        self.state_dir = state_dir.rstrip("/")
        self.allowance_hours = allowance_hours

    def path(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def deadline_us(self, hour: F.Column) -> F.Column:
        """Latest landing time (epoch microseconds) at which an event of ``hour`` still counts."""
        return (hour + 1 + self.allowance_hours) * _US_PER_HOUR

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = flatten_events(decode_lines(batch, "line"), ("landed_us", "created_at")).withColumn("hour", event_epoch_hour("created_at"))
        valid = F.col("event_type").isNotNull() & F.col("date").isNotNull()
        counted = valid & (F.col("landed_us") <= self.deadline_us(F.col("hour")))
        # Lines that don't count share one group without an hour: they still move the clock, and the archives are read once.
        keys = [F.when(counted, F.col(name)).alias(name) for name in ("hour", "user_id", "repo_id")]
        grouped = events.select("landed_us", *keys).groupBy("hour", "user_id", "repo_id")
        grouped = grouped.agg(F.count(F.lit(1)).alias("n"), F.max("landed_us").alias("landed_us")).persist(StorageLevel.MEMORY_AND_DISK)
        tag = F.lit(batch_id).cast("long").alias("batch_id")
        partials = grouped.where(F.col("hour").isNotNull()).select(
            "hour", "user_id", "repo_id", "n", F.floor(F.col("hour") / 24).cast("long").alias("day"), tag
        )
        batch_clock = grouped.agg(F.max("landed_us").alias("clock_us")).select("clock_us", tag)
        try:
            _write_batch_folder(batch_clock, self.path("clock"), ["batch_id"])  # fills the cache for the other write
            _write_batch_folder(partials.hint("rebalance", "day"), self.path("partials"), ["day", "batch_id"])
        finally:
            grouped.unpersist()

        clocks = read_state(spark, self.path("clock"), _CLOCK).where(F.col("batch_id") <= batch_id)
        row = clocks.agg(
            F.max("clock_us").alias("now"),
            F.max(F.when(F.col("batch_id") < batch_id, F.col("clock_us"))).alias("before"),
        ).first()
        now, before = row["now"], row["before"]
        if now is None:
            return
        # Hours whose deadline passed during this batch: before <= deadline < now.
        deadline = self.deadline_us(F.col("hour"))
        closing = deadline < F.lit(now)
        if before is not None:
            closing = closing & (deadline >= F.lit(before))
            # An archive that became visible late, but within the allowance, adds to hours already closed:
            # they are emitted again, and the newest row of an hour counts.
            own = read_state(spark, self.path("partials"), _PARTIALS).where(F.col("batch_id") == batch_id)
            reopened = [r["hour"] for r in own.where(deadline < F.lit(before)).select("hour").distinct().collect()]
            closing = closing | F.col("hour").isin(reopened)
        # Only the day folders that can hold closing hours are read: those between the previous
        # clock's and this clock's deadlines (all days up to now on the first batch).
        last_day = (now // _US_PER_HOUR - self.allowance_hours - 1) // 24 + 1
        if before is None:
            state = read_state(spark, self.path("partials"), _PARTIALS).where(F.col("day") <= last_day)
        else:
            first_day = (before // _US_PER_HOUR - self.allowance_hours - 2) // 24
            days = sorted({*range(first_day, last_day + 1), *(hour // 24 for hour in reopened)})
            folders = existing_folders(spark, [f"{self.path('partials')}/day={d}" for d in days])
            if not folders:
                return
            state = spark.read.schema(_PARTIALS).option("basePath", self.path("partials")).parquet(*folders)
        closed = _counts(state.where(closing)).withColumn("batch_id", F.lit(batch_id).cast("long"))
        _write_batch_folder(closed, self.path("closed_hours"), ["batch_id"])

    def open_hours(self, spark: SparkSession) -> DataFrame:
        """Provisional counts of the hours still open at the current clock."""
        now = read_state(spark, self.path("clock"), _CLOCK).agg(F.max("clock_us")).first()[0]
        state = read_state(spark, self.path("partials"), _PARTIALS)
        if now is not None:
            state = state.where(self.deadline_us(F.col("hour")) >= F.lit(now))
        return _counts(state)

    def closed_hours(self, spark: SparkSession) -> DataFrame:
        """Hours emitted as final, each as it was emitted last."""
        closed = read_state(spark, self.path("closed_hours"), _CLOSED)
        values = [c for c in closed.columns if c != "hour_start"]
        newest = closed.groupBy("hour_start").agg(F.max_by(F.struct(*values), "batch_id").alias("row"))
        return newest.select("hour_start", "row.*").select(closed.columns).drop("batch_id")


def start_hourly_stream(
    spark: SparkSession,
    raw_dir: str,
    state_dir: str,
    allowance_hours: int = 48,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the hourly stream; with ``available_now`` it processes the visible files and stops."""
    writer = HourlyCountsWriter(state_dir, allowance_hours)
    stream = archive_line_stream(spark, raw_dir, max_files_per_trigger).writeStream.foreachBatch(writer).option(
        "checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint"
    )
    stream = stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime=processing_time)
    return stream.start()


def hourly_counts(spark: SparkSession, state_dir: str, allowance_hours: int = 48) -> DataFrame:
    """Every hour with counted events: the closed hours, final, and the open ones, provisional."""
    writer = HourlyCountsWriter(state_dir, allowance_hours)
    return writer.closed_hours(spark).unionByName(writer.open_hours(spark))
