"""Clean, mix and encode a document corpus.

``STAGES`` lists the steps in order. Each reads the documents that the step before it kept; ``run`` writes
every step's result as Parquet into the session's shared folder and reads it back, so that a lost executor
costs one step at most.

Rows are judged one by one, also where ids are missing or repeated. Of equal rows, and of documents without
words, one stays; the latter go when sources are mixed. Every step turns an empty table into an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.llm import decontamination, mixing, queries, simhash, token_files, toxicity
from starling.llm.row_keys import unused_name
from starling.plans.workspace import fresh_folder

#: Documents with at least this probability of being toxic go.
TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic documents, as learned from the labels table."""
    labelled = toxicity.sample_labelled(docs, queries.table(spark, tables_dir, "labels"))
    evidence, prior = toxicity.learn_evidence(labelled)
    name = unused_name(docs)
    return toxicity.score_toxicity(docs, evidence, prior, name).where(f"`{name}` < {TOXIC}").drop(name)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_leaks(docs, queries.table(spark, tables_dir, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents of each source to its target, repeating some if needed."""
    return mixing.take_mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents as token files, and describe each document from the files read back."""
    folder = fresh_folder(spark, "tokens")
    token_files.write_token_files(docs, queries.tokenizer_definition(), folder)
    return token_files.read_token_files(spark, folder)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_by_source),
    ("token files", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to the documents table and return what the last one returns."""
    docs = queries.table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        folder = fresh_folder(spark, f"corpus-{number}")
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
