"""Mix document sources to target weights, counted in words.

Every source gets a share of the words to take by its weight, but never more than a fixed number of
passes over its own documents. Documents are put in a hash-random order within their source, running
word counts are built across tasks, and the order is cut exactly where the source's budget ends; a
budget above the source's size takes whole passes first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
#: Documents of a source that one running sum covers on average.
DOCUMENTS_PER_RANGE = 4_096


def word_count(text: str) -> F.Column:
    """Words of a text column, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """``(source, source_size, target)`` of ``sizes(source, size)``.

    Sources take the weights in turn by code point, null last. Together the targets equal the size of
    all sources. A target stops at ``max_passes`` times its source's size, and what it leaves goes to the
    others by weight: sources are capped in order of the level at which they run out.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("level", "source_size", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    pick = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(ordered) - 1) % len(weights) + 1)
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", pick)
        .withColumn("most", F.lit(float(max_passes)) * F.col("source_size"))
        .withColumn("level", F.col("most") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("even", F.col("left") / F.sum("weight").over(onward))
        .withColumn("even", F.min(F.when(F.col("level") >= F.col("even"), F.struct("level", "even"))).over(everything)["even"])
        .select("source", "source_size", F.least("most", F.col("even") * F.col("weight")).alias("target"))
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """``(doc_id, size, source_size, target, taken, source, place, passes)`` for every row of ``docs(doc_id, text, source)``.

    ``taken`` is the number of words that the mix takes of the document, repeats counted: its size times
    the whole passes, and in the last pass as much as the budget still holds when its turn comes. The
    order hangs on the id alone, so reruns agree. Texts without words take nothing; a null source is a
    source of its own; repeated rows count each time; an empty table gives an empty result.
    """
    sizes = docs.select("doc_id", "source", word_count("text").alias("size")).checkpoint()
    ranges = max(1, sizes.count() // DOCUMENTS_PER_RANGE)
    place = F.xxhash64("doc_id")
    share = (F.shiftright(place, 32) + F.lit(2**31)) / F.lit(2.0**32)
    keyed = sizes.select("*", place.alias("place"), F.floor(share * ranges).alias("range"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy("source", "range")
        .agg(F.sum("size").alias("words"))
        .select("source", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    )
    targets = source_targets(sizes, weights, max_passes)
    plan = starts.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source")).select("s.*", "source_size", "target")
    within = Window.partitionBy("source", "range").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = keyed.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    budget = F.round("target").cast("long")
    passes = F.coalesce(F.floor(F.try_divide(budget, F.col("source_size"))), F.lit(0))
    rest = budget - passes * F.col("source_size") - F.col("start") - F.col("before")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return (
        placed.alias("d")
        .join(plan.alias("p"), F.expr("d.source <=> p.source and d.range = p.range"))
        .select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), "d.source", "place", passes.alias("passes"))
    )


def take_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """The rows of ``docs`` that ``mix_sources`` takes, as often as it takes them, with their own columns.

    Documents stay whole: the one at which a source's budget ends is taken if most of it fits. Documents
    without words are left out. Only the place where each source's order is cut is joined to the texts.
    """
    mix = mix_sources(docs, weights, max_passes)
    mostly = (F.col("size") > 0) & (2 * (F.col("taken") - F.col("passes") * F.col("size")) >= F.col("size"))
    cuts = mix.groupBy("source").agg(F.max("passes").alias("passes"), F.max(F.when(mostly, F.col("place"))).alias("last"))
    times = F.col("c.passes") + F.coalesce((F.xxhash64("d.doc_id") <= F.col("c.last")).cast("int"), F.lit(0))
    return (
        docs.alias("d")
        .join(cuts.alias("c"), F.expr("d.source <=> c.source"))
        .where(word_count("d.text") > 0)
        .select(F.struct("d.*").alias("row"), F.explode(F.array_repeat(F.lit(0), times.cast("int"))))
        .select("row.*")
    )
