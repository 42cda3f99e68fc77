"""File-system housekeeping through Hadoop's FileSystem.

It is the same file system Spark reads and writes with, so these work on any
storage the session is configured for (local disk, HDFS, object stores).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

#: Codec of stored Parquet files. Random ids take about half the space that they take with Spark's default codec.
CODEC = "zstd"


def writer(df: DataFrame) -> DataFrameWriter:
    """A writer for files that are kept."""
    return df.write.option("compression", CODEC)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Directories matching a glob pattern, as full paths."""
    fs, p = _fs_path(spark, pattern)
    found = fs.globStatus(p)
    if found is None:
        return []
    return sorted(str(s.getPath().toString()) for s in found if s.isDirectory())


def make_dir(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def move_dir(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this module created earlier in the same call."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)
