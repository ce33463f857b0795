"""Raise an alarm as soon as an hourly archive is overdue, and record when it lands after all.

The stream reads a listing of the landing folder in order of landing time, which is also its clock. Each
micro-batch stores the landings it saw in a folder of its own and raises the alarms whose time came during the
batch: those between the clock before it and the clock after it. A replayed batch finds the same two clocks
and repeats its own alarms in place, so that none is lost or raised twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starling.operators.landing import hourly_manifest, landed_archives
from starling.streaming.archive_stream import _write_batch_folder, read_state

LANDINGS, ALARMS = "landings", "alarms"
_LANDING = "file_name string, landed_at timestamp_ntz, batch_id bigint"
_ALARM = "date date, hour int, file_name string, due_at timestamp_ntz, batch_id bigint"


def due_hours(spark: SparkSession, month: str, allowance_hours: int) -> DataFrame:
    """The hourly archives of a month, each with the moment by which it must have landed."""
    after = F.make_dt_interval(hours=F.col("hour") + 1 + allowance_hours)
    return hourly_manifest(spark, month).select("date", "hour", "file_name", (F.col("date").cast("timestamp_ntz") + after).alias("due_at"))


class AlarmWriter:
    """The ``foreachBatch`` function of the stream; see the module documentation."""

    def __init__(self, state_dir: str, month: str, allowance_hours: int = 2, folder: str = "raw"):
        self.state_dir, self.month, self.allowance_hours, self.folder = state_dir.rstrip("/"), month, allowance_hours, folder

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, number = batch.sparkSession, F.lit(batch_id).cast("long").alias("batch_id")
        # Every listed path moves the clock; only landed archives keep their name.
        clock = batch.agg(F.max("modified_at").alias("landed_at")).select(F.lit(None).cast("string").alias("file_name"), "landed_at")
        landed = landed_archives(batch, self.folder).select("file_name", F.col("modified_at").alias("landed_at"))
        _write_batch_folder(landed.unionByName(clock).select("*", number), f"{self.state_dir}/{LANDINGS}", ["batch_id"])

        seen = read_state(spark, f"{self.state_dir}/{LANDINGS}", _LANDING).where(F.col("batch_id") <= batch_id)
        before = F.max(F.when(F.col("batch_id") < batch_id, F.col("landed_at")))
        clocks = seen.agg(before.alias("before"), F.max("landed_at").alias("now")).first()
        if clocks.now is None:
            return
        due = due_hours(spark, self.month, self.allowance_hours).where(F.col("due_at") < F.lit(clocks.now))
        if clocks.before is not None:
            due = due.where(F.col("due_at") >= F.lit(clocks.before))
        in_time = seen.select("file_name", "landed_at")
        overdue = due.join(in_time, (due["file_name"] == in_time["file_name"]) & (in_time["landed_at"] <= due["due_at"]), "left_anti")
        _write_batch_folder(overdue.select("*", number), f"{self.state_dir}/{ALARMS}", ["batch_id"])


def start_alarm_stream(
    listing: DataFrame, state_dir: str, month: str, allowance_hours: int = 2, available_now: bool = True, processing_time: str = "1 minute"
) -> StreamingQuery:
    """Start the stream over ``listing(path, length, modified_at)``, a streaming DataFrame in order of landing time."""
    writer = listing.writeStream.foreachBatch(AlarmWriter(state_dir, month, allowance_hours))
    writer = writer.option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def read_alarms(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every alarm raised so far, with the landing time of the file if it has landed since."""
    state_dir = state_dir.rstrip("/")
    landed = read_state(spark, f"{state_dir}/{LANDINGS}", _LANDING).where("file_name is not null").select("file_name", "landed_at")
    alarms = read_state(spark, f"{state_dir}/{ALARMS}", _ALARM)
    return alarms.join(landed, "file_name", "left").select("date", "hour", "file_name", "due_at", "landed_at")
