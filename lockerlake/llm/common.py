"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockerlake.plans.storage import new_run_dir
from lockerlake.sources.feeds import read_table

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
#: 2^53, the number of distinct doubles drawn by `uniform`.
_STEPS = float(1 << 53)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared work folder and read back.

    This cuts the lineage with files every executor can read, so a lost
    executor costs at most the tasks it was running.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def uniform(*cols: str | Column, seed: int) -> Column:
    """A repeatable number strictly between 0 and 1 drawn from the columns' values."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(_STEPS)


def word_count(text: str | Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


class Numbering(dict):
    """Numbers its keys from 0 in the order in which they are first looked up."""

    def __missing__(self, key) -> int:
        number = self[key] = len(self)
        return number
