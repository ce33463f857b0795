"""Where jobs keep intermediate tables, state and checkpoints.

On a cluster this is the shared folder the session names in ``spark.checkpoint.dir``; every
executor can read it and it outlives any one executor. Each call takes a fresh sub-folder, so
concurrent or repeated runs never share state by accident. Only when the setting is absent, as
in a local test session, does the session get a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registering a fresh local one only when none is set.

    ``spark.checkpoint.dir`` is fixed when the session starts; a folder given later with
    ``SparkContext.setCheckpointDir`` counts too. Only when neither exists (a local test session)
    is a temporary folder made and registered as the checkpoint folder.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        context = spark.sparkContext
        root = context.getCheckpointDir()
        if not root:
            if not context.master.startswith("local") or context.master.startswith("local-cluster"):
                raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that every executor shares")
            context.setCheckpointDir(tempfile.mkdtemp(prefix="starling-"))
            root = context.getCheckpointDir()
    parsed = urlparse(root)
    if parsed.scheme == "file":  # a local folder: a plain path serves Spark and local tools alike
        root = parsed.path
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root, named after ``label``."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh folder and read back, for a result that several later steps read."""
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
