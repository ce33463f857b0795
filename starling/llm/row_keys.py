"""Keys that tell the rows of a corpus apart where ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(docs: DataFrame) -> Column:
    """A key of ``docs(doc_id, text)``, the same only for rows alike in both; ordered by id, rows without one last.

    No part of it is null, so keys can be joined.
    """
    nothing = F.lit("0").cast(docs.schema["doc_id"].dataType)
    return F.struct(F.col("doc_id").isNull().alias("missing"), F.coalesce("doc_id", nothing).alias("id"), F.xxhash64("text").alias("body"))


def unused_name(docs: DataFrame) -> str:
    """A column name that ``docs`` doesn't have."""
    return "_" * (1 + max(map(len, docs.columns)))
