"""Stored tables in buckets of a key, where a write replaces only the buckets it touches."""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lockerlake.sources.files import list_dirs, make_dir, writer

#: Key buckets of a table. A table for many more users takes more, so that a bucket stays small.
BUCKETS = 16

_FOLDER = re.compile(r"=([\d-]+)/bucket=(\d+)/?$")

Version = int | _dt.date


def _version(text: str) -> Version:
    return int(text) if text.isdigit() else _dt.date.fromisoformat(text)


class VersionedTable:
    """A table in buckets of a key, each with versions of its own: ``<root>/version=<n>/bucket=<b>``.

    A bucket's largest version is current. Writing some buckets leaves the files
    of the others alone, so a small batch costs a small part of the table. The
    number of buckets is fixed for a table's life. Versions are numbers or days;
    ``label`` names their folders.
    """

    def __init__(self, root: str, schema: T.StructType, key: str = "user_id", buckets: int = BUCKETS, label: str = "version"):
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.buckets = buckets
        self.label = label

    def bucket(self) -> Column:
        """The bucket of a row."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that ``rows`` fall into."""
        return [r[0] for r in rows.select(self.bucket()).distinct().collect()]

    def folder(self, version: Version) -> str:
        return f"{self.root}/{self.label}={version}"

    def folders(self, spark: SparkSession, before: Version | None = None) -> dict[int, str]:
        """The current folder of each bucket, or its last one before version ``before``."""
        current: dict[int, tuple[Version, str]] = {}
        for path in list_dirs(spark, f"{self.root}/{self.label}=*/bucket=*"):
            text, bucket = _FOLDER.search(path).groups()
            found = _version(text), path
            if before is None or found[0] < before:
                current[int(bucket)] = max(current.get(int(bucket), found), found)
        return {bucket: path for bucket, (_, path) in current.items()}

    def read(self, spark: SparkSession, before: Version | None = None, buckets: Iterable[int] | None = None) -> DataFrame:
        """The table as it is, or as it was before version ``before``; all buckets or the given ones."""
        paths = [p for b, p in self.folders(spark, before).items() if buckets is None or b in buckets]
        if not paths:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def write(self, df: DataFrame, version: Version, buckets: Iterable[int] = ()) -> None:
        """Store ``df`` as version ``version`` of the buckets that its rows fall into.

        Those of ``buckets`` without a row are empty from this version on.
        """
        rows = df.select(*self.schema.fieldNames(), self.bucket().alias("bucket")).hint("rebalance", "bucket")
        writer(rows).mode("overwrite").partitionBy("bucket").parquet(self.folder(version))
        for bucket in buckets:
            make_dir(df.sparkSession, f"{self.folder(version)}/bucket={bucket}")
