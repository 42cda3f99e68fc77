"""First event per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_event(df: DataFrame, key: str, ts: str, item: str) -> DataFrame:
    """Per key, the earliest ``(ts, item)`` pair: ``key, item, ts``.

    On equal instants the smallest item wins, so the result does not depend on
    row order. ``min`` over the pair is an aggregate, combined map-side before the
    shuffle, so a key with many rows sends one partial row per task.
    """
    pair = F.min(F.struct(F.col(ts).alias("t"), F.col(item).alias("i")))
    return df.groupBy(key).agg(pair.alias("_first")).select(
        key, F.col("_first.i").alias(item), F.col("_first.t").alias(ts)
    )


def first_event_unordered(df: DataFrame, key: str, ts: str, item: str) -> DataFrame:
    """Per key, the earliest ``ts`` with ``item`` taken from any one row.

    The item need not belong to the earliest row; kept for parity with tables
    built that way.
    """
    return df.groupBy(key).agg(F.first(item).alias(item), F.min(ts).alias(ts))
