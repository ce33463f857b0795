"""Read published daily tables back with their own schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.functions.schemas import DAILY_SCHEMAS

# Reads what ``starling.plans.publish.write_csv`` wrote: doubled quotes, line breaks inside names, and a null
# marker (NUL) that no real value carries, so that an empty string and a null stay different.
CSV_READ_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "nullValue": "\u0000"}


def read_daily(spark: SparkSession, path: str, fmt: str = "parquet", table: str | None = None) -> DataFrame:
    """Load a daily table stored at ``path``.

    Parquet and Delta carry their schema; CSV is read with the declared schema of ``table``
    (``repo_aggregates`` or ``user_aggregates``) and a header line, never inferred, so that
    types and nulls survive the round trip. Columns come back in schema order.
    """
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "delta":
        df = spark.read.format("delta").load(path)
    elif fmt == "csv":
        if table not in DAILY_SCHEMAS:
            raise ValueError(f"CSV needs a known table name, got {table!r}")
        df = spark.read.schema(DAILY_SCHEMAS[table]).options(**CSV_READ_OPTIONS).csv(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    if table in DAILY_SCHEMAS:
        df = df.select(*DAILY_SCHEMAS[table].fieldNames())
    return df
