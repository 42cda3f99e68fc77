"""Tables arranged so that a lookup by any of several columns opens few files.

Sorting by one column helps lookups by that column alone. Here each column's
value is replaced by its place among sampled quantiles, and the places' bits are
interleaved into one number. Rows that are near in this number are near in every
column, so range partitioning by it gives files with narrow ranges of each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a value's place: 64 quantiles per column.
BITS = 6
#: Rows sampled for the quantiles, whatever the table's size.
SAMPLE_ROWS = 20_000


def _quantiles(sample: list, bits: int) -> list:
    """The values that cut a sorted sample into ``2^bits`` parts."""
    parts = 1 << bits
    return sorted({sample[len(sample) * i // parts] for i in range(1, parts)}) if sample else []


def _place(column: str, cuts: list) -> Column:
    """How many of ``cuts`` lie at or below the value; 0 for NULL."""
    held = F.array(*map(F.lit, cuts)) if cuts else F.array().cast("array<string>")
    return F.coalesce(F.size(F.filter(held, lambda cut: cut <= F.col(column))), F.lit(0))


def clustering_key(rows: DataFrame, columns: list[str], bits: int = BITS) -> Column:
    """The interleaved places of ``columns`` among their quantiles in a sample of ``rows``."""
    share = min(1.0, SAMPLE_ROWS / max(1, rows.count()))
    sample = rows.select(*columns).sample(share, seed=11).collect()
    places = [_place(c, _quantiles(sorted(r[c] for r in sample if r[c] is not None), bits)) for c in columns]
    key = F.lit(0).cast("long")
    for bit in range(bits):
        for i, place in enumerate(places):
            taken = F.shiftright(place, bit).bitwiseAND(F.lit(1)).cast("long")
            key = key + F.shiftleft(taken, bit * len(columns) + i)
    return key


def write_in_ranges(rows: DataFrame, path: str, files: int, *order: str | Column) -> None:
    """Store ``rows`` as ``files`` files of similar size, each a range in ``order``.

    Rows that ``order`` doesn't tell apart are spread by their own hash, so one
    very common value fills several files.
    """
    rows.repartitionByRange(files, *order, F.xxhash64(*rows.columns)).write.parquet(path)


def file_ranges(stored: DataFrame, column: str) -> DataFrame:
    """The smallest and largest value of ``column`` in each file of a stored table, as (file, low, high).

    Spark sorts rows to find the smallest text of a group. Files are told apart
    by a hash of their path, as the sort would hold the whole path for each row.
    """
    file = F.xxhash64(F.col("_metadata.file_path"))
    return stored.groupBy(file.alias("file")).agg(F.min(column).alias("low"), F.max(column).alias("high"))


def files_opened(stored: DataFrame, column: str) -> DataFrame:
    """(files, lookups, mean_files) for looking up each distinct value of ``column`` in a stored table.

    A lookup opens the files whose smallest and largest value enclose its own.
    The ranges, one per file, are few; the values are checked where they lie.
    """
    ranges = file_ranges(stored, column).collect()
    spans = [F.struct(F.lit(r["low"]).alias("low"), F.lit(r["high"]).alias("high")) for r in ranges if r["low"] is not None]
    opened = F.size(F.filter(F.array(*spans), lambda s: F.col(column).between(s["low"], s["high"]))) if spans else F.lit(0)
    values = stored.select(column).filter(F.col(column).isNotNull()).distinct()
    return values.agg(
        F.lit(len(ranges)).cast("long").alias("files"), F.count("*").alias("lookups"), F.avg(opened).alias("mean_files")
    )
