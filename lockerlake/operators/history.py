"""Type 2 validity history and point-in-time lookups over it.

A change event ``(key, value, ts)`` opens a version that holds from ``ts`` up to,
not including, the next event of the same key. Events at the same instant are
ordered by a rank; for consent, a grant ranks before a withdrawal, so the
withdrawal is the version left in force.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockerlake.operators.ordered import SLICE_MICROS, carry_latest, next_in_order

CURRENT = "current"


def scd2_history(
    events: DataFrame,
    key: str,
    ts: str,
    value: str,
    rank: Column,
    slice_micros: int = SLICE_MICROS,
) -> DataFrame:
    """One version per event: ``key, value, start_timestamp, end_timestamp, flag``.

    ``end_timestamp`` is the next event's ``ts`` in ``(ts, rank)`` order, NULL on
    the key's last event, which alone is flagged ``'current'``; all others get
    ``''``. Repeated events are kept, so events at one instant give empty intervals.
    """
    versions = events.select(
        key, value, F.col(ts).alias("start_timestamp"), rank.alias("_rank")
    )
    versions = next_in_order(
        versions, key, "start_timestamp", [F.col("_rank")], "end_timestamp", slice_micros
    )
    return versions.select(
        key,
        value,
        "start_timestamp",
        "end_timestamp",
        F.when(F.col("end_timestamp").isNull(), F.lit(CURRENT)).otherwise(F.lit("")).alias("flag"),
    )


def latest_value(events: DataFrame, key: str, ts: str, value: str, rank: Column) -> DataFrame:
    """Per key, the value of its last event in ``(ts, rank)`` order: ``key, value``.

    An aggregate rather than a window, so it combines map-side and a hot key
    costs one partial row per task.
    """
    last = F.max(F.struct(F.col(ts).alias("t"), rank.alias("r"), F.col(value).alias("v")))
    return events.groupBy(key).agg(last.alias("_last")).select(key, F.col("_last.v").alias(value))


def version_in_force(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    fact_ts: str,
    start: str,
    rank: Column,
    carry: list[str],
    out_prefix: str = "",
    slice_micros: int = SLICE_MICROS,
) -> DataFrame:
    """As-of join: each fact row with the version in force at its instant.

    The version in force at ``t`` is the key's last version, in ``(start, rank)``
    order, with ``start <= t``; with half-open intervals ``[start, next start)``
    that is the one interval holding ``t``. Adds the ``carry`` columns of that
    version (prefixed by ``out_prefix``), NULL when none is in force. Every fact
    row is kept once, repeats included.

    Facts and versions are merged into one time-ordered stream per key and the
    latest version is carried forward, so the cost is linear in facts plus
    versions rather than their product per key.
    """
    ver = F.struct(F.col(start).alias("_s"), rank.alias("_r"), *[F.col(c) for c in carry])
    v = versions.select(F.col(key), F.col(start).alias("_ts"), F.lit(0).alias("_kind"), ver.alias("_ver"))
    ver_type = v.schema["_ver"].dataType
    fact_cols = facts.columns
    f = facts.withColumns(
        {"_ts": F.col(fact_ts), "_kind": F.lit(1), "_ver": F.lit(None).cast(ver_type)}
    )
    merged = f.unionByName(v, allowMissingColumns=True)
    merged = carry_latest(merged, key, "_ts", [F.col("_kind")], "_ver", "_found", slice_micros)
    return merged.filter(F.col("_kind") == 1).select(
        *fact_cols, *[F.col(f"_found.{c}").alias(out_prefix + c) for c in carry]
    )
