"""List a landing folder as a DataFrame, for the landing checks and archive audits.

The listing is file-system metadata only (path, size, modification time), gathered with the
Hadoop FileSystem API that Spark's own file index uses, so it works on any Hadoop file system.
Unlike Spark's file sources it keeps zero-byte and hidden files (``.crc``, ``_SUCCESS``), which an
audit of the landing folder must see. A landing folder holds one file per hour, so its listing
is small (under 10,000 rows a year) next to the data it describes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.schemas import LISTING

_MS_PER_DAY = 86_400_000


def epoch_millis_to_ntz(ms: Column) -> Column:
    """Epoch milliseconds as the UTC wall-clock TIMESTAMP_NTZ, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(ms / _MS_PER_DAY).cast("int"))
    rest = ms - F.floor(ms / _MS_PER_DAY) * _MS_PER_DAY
    seconds = ((rest % 60_000) / F.lit(1000)).cast("decimal(8,3)")
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), (rest / 3_600_000).cast("int"), ((rest % 3_600_000) / 60_000).cast("int"), seconds
    )


def list_landing(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root``, recursively: ``path`` relative to ``root``, ``length``, ``modified_at``."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # The local file system hides checksum files behind a filtering wrapper; list the raw one.
    if jvm.java.lang.Class.forName("org.apache.hadoop.fs.ChecksumFileSystem").isInstance(fs):
        fs = fs.getRawFileSystem()
    if not fs.exists(base):
        return spark.createDataFrame([], LISTING)
    prefix = fs.makeQualified(base).toString().rstrip("/") + "/"
    files = fs.listFiles(base, True)
    rows = []
    while files.hasNext():
        status = files.next()
        full = status.getPath().toString()
        rows.append((full[len(prefix):] if full.startswith(prefix) else full, status.getLen(), status.getModificationTime()))
    listed = spark.createDataFrame(rows, "path string, length bigint, modified_ms bigint")
    return listed.select("path", "length", epoch_millis_to_ntz(F.col("modified_ms")).alias("modified_at"))
