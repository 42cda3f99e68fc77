"""Mixing document sources to target weights by weighted random sampling.

Every source gets a target number of words. Whole passes over the source
(epochs) come first; what is then left of the target is filled by a weighted
sample without replacement (Efraimidis and Spirakis): each document draws an
exponential key divided by its quality weight, and documents are taken in key
order until their sizes add up to the rest.

A source may hold a third of all documents, so its keys are never sorted in one
task. Keys are first summed in buckets that hold about sqrt(n) documents at most;
only the one bucket in which a source's budget runs out is sorted row by row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lockerlake.llm.common import read_documents, stored, uniform, word_count

#: Sources up to which the one-row-per-source plan is sent to every executor.
BROADCAST_SOURCES = 100_000
SYMBOLS = r"[#*$%&|<>]"


def symbol_quality(text: str | Column) -> Column:
    """A weight from 0.05 to 1 that falls with the symbols per word of a text."""
    symbols = F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0))
    return F.greatest(F.lit(0.05), F.lit(1.0) - symbols / F.greatest(word_count(text), F.lit(1)))


def cycled_weights(*weights: float) -> Column:
    """Weights dealt to the sources in their order, starting again after the last."""
    return F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int")).cast("double")


def source_targets(sizes: DataFrame, weight: Column, max_repeats: int) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    ``sizes`` has one row per source. Targets share the total size by weight,
    but none exceeds ``max_repeats`` times its source; the excess is shared
    among the others by weight. With sources sorted by cap per weight, the
    level every uncapped source gets per unit of weight is the largest value of
    (total - caps before) / (weights from here on).

    The windows have no partition key: they see one row per source, not per
    document.
    """
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    ranked = ranked.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    everything = Window.partitionBy()
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(onward)
    return (
        ranked.withColumn("level", level)
        .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    weight: Column,
    quality: Column | None = None,
    max_repeats: int = 3,
    seed: int = 20,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``docs`` needs ``doc_id`` and ``source``. ``weight`` is an expression over
    the table of sources (``source``, ``source_size``, ``rank`` from 0 in code
    point order, null last). ``copies`` says how often the mix takes the
    document, at most ``max_repeats`` times.

    Null sources form one source of their own. Documents without words have
    size 0 and change no total. Rows with the same ``doc_id`` draw the same key
    and are taken or left together. An empty table gives an empty result. Input
    columns named like a result column are replaced. Reruns give the same mix.
    """
    buckets = max(1, math.isqrt(docs.count()))
    quality = F.lit(1.0) if quality is None else F.greatest(F.coalesce(quality, F.lit(1.0)), F.lit(1e-6))
    key = F.greatest(-F.log(uniform("doc_id", seed=seed)) / quality, F.lit(1e-300))
    drawn = docs.withColumn("size", size).withColumn("_key", key)
    # On a log scale, exponential keys spread equally wide whatever their quality weight.
    drawn = drawn.withColumn("_bucket", F.floor(F.log("_key") * buckets))

    sums = stored(drawn.groupBy("source", "_bucket").agg(F.sum("size").alias("bucket_size")), "mix-buckets")
    targets = source_targets(sums.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weight, max_repeats)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs.cast("long")).withColumn(
        "rest", F.col("target") - F.col("epochs") * F.col("source_size")
    )
    # The bucket in which the rest of a source's target runs out, and what is taken before it.
    filled = F.sum("bucket_size").over(Window.partitionBy("source").orderBy("_bucket"))
    t = targets.withColumnRenamed("source", "_source")
    edge = (
        sums.withColumn("filled", filled)
        .join(t, F.col("source").eqNullSafe(F.col("_source")))
        .filter(F.col("filled") > F.col("rest"))
        .groupBy("source")
        .agg(F.min(F.struct("_bucket", (F.col("filled") - F.col("bucket_size")).alias("before"), "rest")).alias("edge"))
        .select(F.col("source").alias("_source"), "edge.*")
        .withColumnRenamed("_bucket", "_edge")
    )
    edge = stored(edge, "mix-edges")
    in_edge = drawn.select("source", "_bucket", "_key", "size").join(
        _small(edge), F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_edge"))
    )
    by_key = Window.partitionBy("source").orderBy("_key")
    through = F.col("before") + F.sum("size").over(by_key.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    same_key = F.sum("size").over(Window.partitionBy("source", "_key"))
    # A document that straddles the end is taken when that brings the sum nearer to the target.
    cut = (
        in_edge.withColumn("middle", through - same_key / 2)
        .filter(F.col("middle") <= F.col("rest"))
        .groupBy("source")
        .agg(F.max("_key").alias("_cut"))
        .withColumnRenamed("source", "_cut_source")
    )
    plan = (
        t.join(edge.select(F.col("_source").alias("_edge_source"), "_edge"), F.col("_source").eqNullSafe(F.col("_edge_source")), "left")
        .join(cut, F.col("_source").eqNullSafe(F.col("_cut_source")), "left")
        .select("_source", "source_size", "target", "epochs", "_edge", "_cut")
    )
    plan = stored(plan, "mix-plan")
    sampled = (F.col("_bucket") < F.col("_edge")) | (
        (F.col("_bucket") == F.col("_edge")) & (F.col("_key") <= F.coalesce("_cut", F.lit(-1.0)))
    )
    own = {"source_size", "target", "epochs", "copies"}
    rows = drawn.drop(*[c for c in drawn.columns if c.lower() in own])
    return (
        rows.join(_small(plan), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", F.col("epochs") + F.coalesce(sampled, F.lit(False)).cast("long"))
        .drop("_source", "_edge", "_cut", "_key", "_bucket", "epochs")
    )


def _small(per_source: DataFrame) -> DataFrame:
    """Broadcast a table with one row per source while there are few sources."""
    return F.broadcast(per_source) if per_source.count() <= BROADCAST_SOURCES else per_source


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents with source weights 5, 2, 1, repeating, to the corpus's own size.

    Gives per document its words, its source's words and target, and the words
    the mix takes from it, repeats counted.
    """
    measured = read_documents(spark, data_dir).select(
        "doc_id", "source", word_count("text").alias("size"), symbol_quality("text").alias("quality")
    )
    mixed = mix_sources(stored(measured, "mix-sizes"), F.col("size"), cycled_weights(5, 2, 1), F.col("quality"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )
