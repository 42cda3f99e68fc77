"""Where jobs keep the tables they write, and how they write them.

Tables are plain Parquet directories. A job that writes gets a folder of its own
under the session's shared work folder: ``spark.checkpoint.dir`` when the
session names one, else a ``_lockerlake`` folder in the session's warehouse
directory. Both are shared by all executors on a cluster. Each run takes a new
sub-folder, so runs never overwrite each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lockerlake.sources.files import writer


def _checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def work_root(spark: SparkSession) -> str:
    """The shared folder under which jobs write their tables and checkpoints."""
    found = _checkpoint_dir(spark)
    if not found:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        found = f"{warehouse.rstrip('/')}/_lockerlake"
        spark.sparkContext.setCheckpointDir(f"{found}/checkpoints")
    return found.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name``."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def partition_folder(parts: list[str]) -> Column:
    """The folder of a row's partition below its table, as in ``day=2025-01-31/bucket=3``."""
    return F.concat_ws("/", *[F.concat(F.lit(f"{part}="), F.col(part).cast("string")) for part in parts])


def replace_partitions(rows: DataFrame, path: str, parts: list[str], emptied: list[str]) -> None:
    """Replace the partitions of the table at ``path`` that ``rows`` fall into.

    ``rows`` may be read from these partitions: their old files are replaced once
    the new ones are complete, so a write that fails leaves the table as it was.
    ``emptied`` names the folders of partitions that are left without a row.
    """
    write = writer(rows.hint("rebalance", *parts)).mode("overwrite").option("partitionOverwriteMode", "dynamic")
    write.partitionBy(*parts).parquet(path)
    empty = rows.sparkSession.createDataFrame([], T.StructType([f for f in rows.schema if f.name not in parts]))
    for folder in emptied:
        empty.write.mode("overwrite").parquet(f"{path}/{folder}")


def compact_partitions(spark: SparkSession, source: str, target: str, partition: str) -> None:
    """Copy a partitioned table into few files of similar size per partition.

    The ``rebalance`` hint lets adaptive execution cut each partition value's
    rows into chunks of about ``spark.sql.adaptive.advisoryPartitionSizeInBytes``,
    so a large day is split over several files and a small one stays whole.
    """
    rows = spark.read.parquet(source)
    rows.hint("rebalance", partition).write.mode("overwrite").partitionBy(partition).parquet(target)


def overwrite_merge_schema(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Replace the table at ``path`` by ``rows``, widening its schema.

    The stored columns keep their order and come first, followed by the columns
    only ``rows`` has; stored columns that ``rows`` lacks become NULL. Only the
    stored schema is read, never its rows, so the write does not read its own
    target.
    """
    stored = spark.read.parquet(path).schema
    widened = spark.createDataFrame([], stored).unionByName(rows, allowMissingColumns=True)
    widened.write.mode("overwrite").parquet(path)
