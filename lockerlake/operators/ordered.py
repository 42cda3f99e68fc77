"""Per-key ordered scans that stay parallel when one key holds a large share of rows.

A window partitioned by key sends every row of a key to one task. When one user
holds a third of a feed, that task sorts a third of the data alone. So the scans
here first look for such heavy keys. Where there is none, a plain window does.
Otherwise the heavy keys' rows are split into time slices (``slice_micros``
wide): the window runs per ``(key, slice)``, and a small per-slice summary
carries results across slice boundaries. It has one row per ordinary key and one
per heavy key and slice, bounded by the time span and not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lockerlake.functions.columns import col_of

#: Width of one time slice. One hour spreads a hot key over ~24 tasks a day;
#: the cross-slice summary holds at most 24 rows per key and day.
SLICE_MICROS = 3_600_000_000

#: A key is heavy if it holds more rows than this.
HEAVY_ROWS = 500_000
#: Heavy keys that are cut into slices.
MAX_HEAVY = 1000
#: Cells in which rows are counted by a hash of their key.
CELLS = 1 << 16

_SLICE = "_slice"


def time_slice(ts: str | Column, slice_micros: int = SLICE_MICROS) -> Column:
    """Monotone slice number of an instant."""
    return F.floor(F.unix_micros(col_of(ts)) / F.lit(slice_micros))


def heavy_keys(df: DataFrame, key: str) -> list:
    """The keys whose rows are too many for one task; the ``MAX_HEAVY`` largest at most.

    Rows are first counted by a hash of their key, in one pass with a small
    result. Only keys in a crowded cell are then counted one by one.
    """
    cell = F.pmod(F.xxhash64(key), F.lit(CELLS))
    cells = df.groupBy(cell.alias("_cell")).agg(F.count(F.lit(1)).alias("_rows"))
    crowded = [r[0] for r in cells.filter(F.col("_rows") > HEAVY_ROWS).collect()]
    if not crowded:
        return []
    counts = df.filter(F.col(key).isNotNull() & cell.isin(crowded)).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return [r[0] for r in counts.filter(F.col("_rows") > HEAVY_ROWS).orderBy(F.desc("_rows")).limit(MAX_HEAVY).collect()]


def _sliced(df: DataFrame, key: str, heavy: list, slice_: Column) -> DataFrame:
    """``df`` with the slice of each row; all rows of an ordinary key are in one."""
    return df.withColumn(_SLICE, F.when(F.col(key).isin(heavy), slice_).otherwise(F.lit(0)))


def next_in_order(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: list[Column],
    out: str,
    slice_micros: int = SLICE_MICROS,
) -> DataFrame:
    """Add ``out``: the ``ts`` of the next row of the same key in ``(ts, *tiebreak)`` order.

    NULL on each key's last row. Rows with a NULL ``ts`` must be filtered out first.
    """
    heavy = heavy_keys(df, key)
    if not heavy:
        return df.withColumn(out, F.lead(ts).over(Window.partitionBy(key).orderBy(F.col(ts), *tiebreak)))
    sliced = _sliced(df, key, heavy, time_slice(ts, slice_micros))
    in_slice = Window.partitionBy(key, _SLICE).orderBy(F.col(ts), *tiebreak)
    sliced = sliced.withColumn("_next_in_slice", F.lead(ts).over(in_slice))

    heads = sliced.groupBy(key, _SLICE).agg(F.min(ts).alias("_head"))
    by_slice = Window.partitionBy(key).orderBy(_SLICE)
    heads = heads.select(key, _SLICE, F.lead("_head").over(by_slice).alias("_next_head"))

    return (
        sliced.join(heads, [key, _SLICE], "left")
        .withColumn(out, F.coalesce("_next_in_slice", "_next_head"))
        .drop(_SLICE, "_next_in_slice", "_next_head")
    )


def carry_latest(
    df: DataFrame,
    key: str,
    ts: str,
    order: list[Column],
    value: str,
    out: str,
    slice_micros: int = SLICE_MICROS,
) -> DataFrame:
    """Add ``out``: the largest non-NULL ``value`` among rows of the same key up to this one.

    Rows are ordered by ``(ts, *order)``; "up to" includes the row itself. With
    ``value`` a struct whose first fields are the ordering fields, the largest
    value is the latest one, so this is an as-of lookup of the last value seen.
    """
    heavy = heavy_keys(df, key)
    through = Window.unboundedPreceding, Window.currentRow
    if not heavy:
        return df.withColumn(out, F.max(value).over(Window.partitionBy(key).orderBy(F.col(ts), *order).rowsBetween(*through)))
    sliced = _sliced(df, key, heavy, time_slice(ts, slice_micros))
    running = Window.partitionBy(key, _SLICE).orderBy(F.col(ts), *order).rowsBetween(*through)
    sliced = sliced.withColumn("_in_slice", F.max(value).over(running))

    tails = sliced.groupBy(key, _SLICE).agg(F.max(value).alias("_tail"))
    earlier = Window.partitionBy(key).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    tails = tails.select(key, _SLICE, F.max("_tail").over(earlier).alias("_before"))

    return (
        sliced.join(tails, [key, _SLICE], "left")
        .withColumn(out, F.coalesce("_in_slice", "_before"))
        .drop(_SLICE, "_in_slice", "_before")
    )


def number_in_order(
    df: DataFrame,
    key: str,
    ts: str,
    order: list[Column],
    out: str,
    slice_micros: int = SLICE_MICROS,
) -> DataFrame:
    """Add ``out``: the row's number, from 1, among the rows of its key in ``(ts, *order)`` order.

    Rows with a NULL ``ts`` come last.
    """
    in_order = F.col(ts).asc_nulls_last(), *order
    heavy = heavy_keys(df, key)
    if not heavy:
        return df.withColumn(out, F.row_number().over(Window.partitionBy(key).orderBy(*in_order)).cast("long"))
    sliced = _sliced(df, key, heavy, F.coalesce(time_slice(ts, slice_micros), F.lit((1 << 63) - 1)))
    sliced = sliced.withColumn("_place", F.row_number().over(Window.partitionBy(key, _SLICE).orderBy(*in_order)))
    sizes = sliced.groupBy(key, _SLICE).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(key).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(key, _SLICE, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return sliced.join(sizes, [key, _SLICE]).withColumn(out, F.col("_before") + F.col("_place")).drop(_SLICE, "_place", "_before")
