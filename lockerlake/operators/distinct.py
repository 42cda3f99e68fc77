"""Distinct counts from stored summaries.

A summary is a HyperLogLog sketch of a few kilobytes. Summaries merge, so one
per key and day answers any range of days, within about two percent, without
reading the rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Logarithm of a sketch's registers: 4,096 give a standard error of 1.6 %.
PRECISION = 12


def daily_summaries(rows: DataFrame, key: str, day: Column, counted: str, precision: int = PRECISION) -> DataFrame:
    """``key, day, summary``: a sketch of the distinct ``counted`` values per key and day."""
    return rows.groupBy(key, day.alias("day")).agg(F.hll_sketch_agg(counted, precision).alias("summary"))


def distinct_between(summaries: DataFrame, key: str, first, last, out: str) -> DataFrame:
    """``key, out``: distinct values per key over the days from ``first`` through ``last``."""
    days = summaries.filter(F.col("day").between(F.lit(first), F.lit(last)))
    return days.groupBy(key).agg(F.hll_sketch_estimate(F.hll_union_agg("summary")).alias(out))


def rolling_distinct(summaries: DataFrame, key: str, days: int, out: str) -> DataFrame:
    """``key, day, out``: distinct values per key over the last ``days`` days, for each day on which there are any.

    Days without a summary of their own are included up to the latest day of all
    keys. A key's window holds one row per day, however many values were counted.
    """
    latest = summaries.agg(F.max("day")).first()[0]
    by_day = Window.partitionBy(key).orderBy("day")
    # Each day fills the days up to the key's next one, as far as the range reaches.
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(latest).cast("date"))
    reached = summaries.withColumn("_until", F.least(F.date_add("day", days - 1), until))
    filled = reached.withColumn("_filled", F.explode(F.sequence("day", "_until")))
    own = filled.select(key, F.col("_filled").alias("day"), F.when(F.col("_filled") == F.col("day"), F.col("summary")).alias("summary"))
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    last = Window.partitionBy(key).orderBy(number).rangeBetween(1 - days, 0)
    return own.select(key, "day", F.hll_sketch_estimate(F.hll_union_agg("summary").over(last)).alias(out))
