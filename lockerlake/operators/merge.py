"""Row-level changes expressed as joins: each returns the target's next state.

Parquet has no in-place ``MERGE``; these give the table that such a statement
would leave behind, to be written as a new snapshot. Target rows that match no
source row pass through unchanged. Keys match on ``=``, so a NULL key never
matches, and a match is detected with a marker column, never with a nullable
payload column.

Every merge joins target and source once on the keys, so both sides are
shuffled on the keys only once, and the source-uniqueness check below runs on
the already partitioned source without another shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lockerlake.functions.columns import run_clock

APPEND = "append"
UPDATE = "update"

_T = "_t_"
_S = "_s_"


class Side:
    """Column access for one side of a merge condition."""

    def __init__(self, prefix: str):
        self._prefix = prefix

    def __call__(self, name: str) -> Column:
        return F.col(self._prefix + name)


def assert_unique_keys(source: DataFrame, keys: list[str], what: str = "merge source") -> DataFrame:
    """Fail the query if ``source`` holds a key twice; otherwise pass it through.

    A merge source with a repeated key has no defined outcome, so the query
    stops with the offending key and its row count rather than write a table.
    """
    per_key = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    shown = F.concat_ws(", ", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])
    check = F.when(
        F.col("_rows_per_key") > 1,
        F.raise_error(F.concat(F.lit(f"{what} holds key ("), shown, F.lit(") "), F.col("_rows_per_key").cast("string"), F.lit(" times"))),
    )
    return (
        source.withColumn("_rows_per_key", per_key)
        .filter(F.coalesce(check.cast("boolean"), F.lit(True)))
        .drop("_rows_per_key")
    )


def _sides(target: DataFrame, source: DataFrame, keys: list[str], how: str = "full_outer") -> DataFrame:
    t = target.select(*keys, *[F.col(c).alias(_T + c) for c in target.columns if c not in keys], F.lit(True).alias("_t_in"))
    s = source.select(*keys, *[F.col(c).alias(_S + c) for c in source.columns if c not in keys], F.lit(True).alias("_s_in"))
    return t.join(s, keys, how)


def merge_upsert_tracked(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    run_ts: _dt.datetime | str | None,
    update_when: Callable[[Side, Side], Column] | None = None,
    method: str = "changed_method",
    stamp: str = "changed_timestamp",
    insert: bool = True,
) -> DataFrame:
    """Upsert with audit columns.

    Matched rows take the source's values and are marked ``'update'`` (only
    where ``update_when(t, s)`` holds, if given; otherwise the target row is
    kept). Source rows without a match are inserted and marked ``'append'``, or
    ignored without ``insert``.
    Both get ``run_ts`` as their change time. ``source`` has the target's
    columns except the two audit columns.
    """
    source = assert_unique_keys(source, keys)
    joined = _sides(target, source, keys, "full_outer" if insert else "left_outer")
    t, s = Side(_T), Side(_S)
    matched = F.col("_t_in") & F.col("_s_in")
    take_source = F.col("_s_in") & ~F.coalesce(F.col("_t_in"), F.lit(False))
    if update_when is None:
        take_source = take_source | matched
    else:
        take_source = take_source | (matched & F.coalesce(update_when(t, s), F.lit(False)))
    take_source = F.coalesce(take_source, F.lit(False))
    kind = F.when(F.col("_t_in").isNull(), F.lit(APPEND)).otherwise(F.lit(UPDATE))
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c == method:
            out.append(F.when(take_source, kind).otherwise(t(c)).alias(c))
        elif c == stamp:
            out.append(F.when(take_source, run_clock(run_ts)).otherwise(t(c)).alias(c))
        else:
            out.append(F.when(take_source, s(c)).otherwise(t(c)).alias(c))
    return joined.select(*out)


def merge_accumulate(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    measure: str,
    run_ts: _dt.datetime | str | None,
    method: str = "changed_method",
    stamp: str = "changed_timestamp",
) -> DataFrame:
    """Add source measures to matched rows (``'update'``) and insert the rest (``'append'``)."""
    source = assert_unique_keys(source.select(*keys, measure), keys)
    joined = _sides(target, source, keys)
    t, s = Side(_T), Side(_S)
    in_source = F.coalesce(F.col("_s_in"), F.lit(False))
    kind = F.when(F.col("_t_in").isNull(), F.lit(APPEND)).otherwise(F.lit(UPDATE))
    total = F.coalesce(t(measure), F.lit(0)) + F.coalesce(s(measure), F.lit(0))
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c == measure:
            out.append(F.when(in_source, total).otherwise(t(c)).cast("bigint").alias(c))
        elif c == method:
            out.append(F.when(in_source, kind).otherwise(t(c)).alias(c))
        elif c == stamp:
            out.append(F.when(in_source, run_clock(run_ts)).otherwise(t(c)).alias(c))
        else:
            out.append(t(c).alias(c))
    return joined.select(*out)


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Replace matched rows by the source's and insert the rest; no audit columns."""
    source = assert_unique_keys(source.select(*target.columns), keys)
    t, s = Side(_T), Side(_S)
    values = [c if c in keys else F.when(F.col("_s_in"), s(c)).otherwise(t(c)).alias(c) for c in target.columns]
    return _sides(target, source, keys).select(*values)


def delete_where(target: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; rows where it is NULL stay."""
    return target.filter(~F.coalesce(condition, F.lit(False)))
