"""From raw documents to training shards.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
with the columns it was given; the last one adds ``shard`` and ``slot``. Every
stage's result is written to shared storage before the next one starts, so a
lost executor never sends the run back to an earlier stage.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockerlake.llm import decontaminate, grading, mixing, sharding, simhash
from lockerlake.llm.common import read_documents, stored, word_count
from lockerlake.sources.feeds import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier learned from the labels finds toxic or poor."""
    graded = grading.with_grades(docs, grading.labelled_model(spark, docs, data_dir), grading.GOOD)
    return graded.filter("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each source to its target weight; a document taken twice comes twice."""
    weights = mixing.cycled_weights(5, 2, 1)
    mixed = mixing.mix_sources(docs, word_count("text"), weights, mixing.symbol_quality("text"))
    taken = mixed.filter("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return taken.select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents into shards of near-equal bytes."""
    return sharding.shard_by_size(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix),
    ("shards", shard),
]


def results(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    """What each stage leaves of the documents of ``data_dir``, as stored, one after the other."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
        yield docs


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    *_, shards = results(spark, data_dir)
    return shards


def _by_source(docs: DataFrame) -> DataFrame:
    """Documents and words per source; words end at any Unicode white space."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"\P{IsWhite_Space}+")), F.lit(0))
    return docs.groupBy("source").agg(F.count("*").alias("documents"), F.sum(words).alias("words"))


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and words per source before and after each stage, from raw documents to shards.

    Every source of the documents has a row for every stage, also once nothing
    of it is left.
    """
    sizes = [stored(_by_source(docs), "source-sizes") for docs in chain([read_documents(spark, data_dir)], results(spark, data_dir))]
    report = None
    for number, ((name, _), before, after) in enumerate(zip(STAGES, sizes, sizes[1:]), 1):
        rows = sizes[0].select("source")
        for side, size in (("before", before), ("after", after)):
            own = size.select(F.col("source").alias("_source"), *[F.col(c).alias(f"{c}_{side}") for c in ("documents", "words")])
            rows = rows.join(own, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
        counts = [F.coalesce(f"{c}_{side}", F.lit(0)).alias(f"{c}_{side}") for c in ("documents", "words") for side in ("before", "after")]
        rows = rows.select(F.lit(number).alias("stage_no"), F.lit(name).alias("stage"), "source", *counts)
        report = rows if report is None else report.unionByName(rows)
    return report
