"""Usage counts per key and item, and rankings over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usage_counts(df: DataFrame, key: str, item: str, count: str = "count") -> DataFrame:
    """Rows per ``(key, item)``, repeats included: ``key, item, count`` (bigint)."""
    return df.groupBy(key, item).agg(F.count(F.lit(1)).alias(count))


def top_items(
    counts: DataFrame,
    key: str,
    item: str,
    count: str = "count",
    names: tuple[str, ...] = ("most_frequent_pl", "second_most_frequent_pl"),
) -> DataFrame:
    """Per key, its items by count descending then item ascending, one column per place.

    A key with fewer items than places gets NULL in the missing places. The
    ``row_number() <= k`` filter lets Spark keep only k rows per key and task
    before the shuffle.
    """
    k = len(names)
    order = Window.partitionBy(key).orderBy(F.col(count).desc(), F.col(item).asc())
    ranked = counts.withColumn("_pos", F.row_number().over(order)).filter(F.col("_pos") <= k)
    return ranked.groupBy(key).agg(
        *[F.max(F.when(F.col("_pos") == i + 1, F.col(item))).alias(n) for i, n in enumerate(names)]
    )


def dense_usage_rank(counts: DataFrame, key: str, count: str = "count", rank: str = "rank") -> DataFrame:
    """Adds ``rank``: 1 plus the number of distinct larger counts of the same key."""
    order = Window.partitionBy(key).orderBy(F.col(count).desc())
    return counts.withColumn(rank, F.dense_rank().over(order).cast("int"))


def top_dense_ranks(counts: DataFrame, key: str, count: str = "count", k: int = 2, rank: str = "rank") -> DataFrame:
    """Rows of dense rank ``<= k``, ties included, so a key can keep more than k rows."""
    return dense_usage_rank(counts, key, count, rank).filter(F.col(rank) <= k)


def pivot_ranks(ranked: DataFrame, key: str, item: str, rank: str = "rank") -> DataFrame:
    """Per key, the smallest and largest item of ranks 1 and 2.

    Columns ``r1_first, r1_last, r2_first, r2_last``. The rank values are given,
    so the pivot needs no extra job to discover them.
    """
    pivoted = ranked.groupBy(key).pivot(rank, [1, 2]).agg(
        F.min(item).alias("first"), F.max(item).alias("last")
    )
    return pivoted.select(
        key,
        F.col("1_first").alias("r1_first"),
        F.col("1_last").alias("r1_last"),
        F.col("2_first").alias("r2_first"),
        F.col("2_last").alias("r2_last"),
    )


def tied_top_pair(pivoted: DataFrame, key: str) -> DataFrame:
    """Both favourites from rank 1: the second is NULL unless the top count is tied."""
    return pivoted.select(
        key,
        F.col("r1_first").alias("most_frequent_pl"),
        F.nullif(F.col("r1_last"), F.col("r1_first")).alias("second_most_frequent_pl"),
    )
