"""Each corpus operator applied to a whole input table, as functions of ``(spark, tables_dir)``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm import (
    cells,
    decontamination,
    embeddings,
    infilling,
    languages,
    licences,
    mixing,
    quality,
    repeated_bytes,
    simhash,
    token_files,
    toxicity,
)
from starling.plans.workspace import fresh_folder


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id of its group of near copies."""
    return simhash.simhash_groups(table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes of every document."""
    return mixing.mix_sources(table(spark, tables_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and the smallest id of its group."""
    return embeddings.near_vectors(table(spark, tables_dir, "embeddings"))


def _held_out(parts: int, part: int) -> F.Column:
    """Whether a document is kept from learning, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality; a third of the labels is held out."""
    docs, held = table(spark, tables_dir, "documents"), _held_out(3, 1)
    vectors, network = quality.fit_quality(docs, table(spark, tables_dir, "labels").where(~held))
    scored = quality.score_quality(docs, vectors, network)
    return scored.select("doc_id", held.alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic; a fifth of the labels is held out."""
    docs, held = table(spark, tables_dir, "documents"), _held_out(5, 0)
    evidence, prior = toxicity.learn_evidence(toxicity.sample_labelled(docs, table(spark, tables_dir, "labels").where(~held)))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), evidence, prior)
    return scored.select("doc_id", held.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def token_files_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as entropy-coded token ids, and describe each document from the files read back."""
    folder = fresh_folder(spark, "tokens")
    token_files.write_token_files(table(spark, tables_dir, "documents"), tokenizer_definition(), folder)
    return token_files.read_token_files(spark, folder)


def tokenizer_definition(path: str | None = None) -> str:
    """The JSON text of a tokenizer; by default that of ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return decontamination.benchmark_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences declared in the documents."""
    return licences.licence_notices(table(spark, tables_dir, "documents"))


def without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and checksum of what stays of every document once strings of 100 bytes seen earlier are removed."""
    cut = repeated_bytes.cut_repeats(table(spark, tables_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["begin"])
    return cut.withColumn("n_removed", n_removed).select(
        "doc_id",
        (F.length("kept") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the known ones is held out."""
    docs, held = table(spark, tables_dir, "documents"), _held_out(4, 2)
    predicted = languages.predict_language(docs, languages.learn_profiles(docs.where(~held)))
    return predicted.select("doc_id", held.alias("held_out"), "lang_pred", "score")


def infilling_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged to fill in its middle, as checksums of the output and of the text restored from it."""
    return infilling.infilling_digests(infilling.infilling_pieces(table(spark, tables_dir, "documents")))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding of 64 components with its cluster, its distance, and the sums of distances."""
    found, centroids = cells.cluster_vectors(table(spark, tables_dir, "embeddings"), width=64)
    folder = fresh_folder(spark, "clusters")
    found.write.parquet(folder)
    found = spark.read.parquet(folder)
    names = [(i, hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()) for i, row in enumerate(centroids.tolist())]
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row for each centroid, so these sides stay small at any size of the table.
    each = spark.createDataFrame(names, "cluster int, centroid_sha256 string").join(inertia, "cluster")
    each = each.join(F.broadcast(inertia.agg(F.sum("cluster_inertia").alias("inertia"))))
    return found.join(F.broadcast(each), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
