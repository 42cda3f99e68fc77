"""Daily landing directories and the bronze tables loaded from them.

A feed's daily batch lands as Parquet under ``<root>/YYYY/MM/DD``. Bronze keeps
every landed row, valid or not, with lineage columns, partitioned by
``ingest_date`` (the landing day). Loading a day replaces only that day's
partition, so a load can be repeated or a range caught up without duplicating
rows.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lockerlake.functions.columns import landing_day_of_path, run_clock, source_file, utc_date
from lockerlake.sources.feeds import CONSENT_SCHEMA, DELIVERY_SCHEMA
from lockerlake.sources.files import list_dirs, move_dir, path_exists, remove_own, writer

_DAY_DIR = re.compile(r"(\d{4})/(\d{2})/(\d{2})/?$")


def day_dir(root: str, day: _dt.date) -> str:
    return f"{root.rstrip('/')}/{day:%Y/%m/%d}"


def landing_days(spark: SparkSession, root: str) -> list[_dt.date]:
    """Landing days present under ``root``, ascending."""
    days = []
    for path in list_dirs(spark, f"{root.rstrip('/')}/[0-9]*/[0-9]*/[0-9]*"):
        m = _DAY_DIR.search(path)
        if m:
            days.append(_dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3))))
    return sorted(days)


def land_batches(rows: DataFrame, root: str, columns: list[str], day_col: str = "landing_date") -> list[_dt.date]:
    """Write each landing day's rows to ``<root>/YYYY/MM/DD`` as Parquet, without the day column.

    All days are written by one job, partitioned by day into a staging folder
    whose day folders are then moved into place, so the source is scanned once
    however many days it spans. The days are read from the staging folder's
    partition directories, not from a second pass over the rows. Each task writes
    the days of the rows that it reads: the feed is not shuffled, and a day gets
    at most one file for each of the source's scan tasks.
    If a row has no day, or a target day folder already exists, the call fails
    before moving anything into place.
    """
    spark = rows.sparkSession
    staging = f"{root.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    writer(rows.select(*columns, day_col)).partitionBy(day_col).parquet(staging)
    prefix = f"{day_col}="
    found = {}
    for path in list_dirs(spark, f"{staging}/{prefix}*"):
        value = path.rstrip("/").rsplit("/", 1)[1][len(prefix) :]
        try:
            found[_dt.date.fromisoformat(value)] = path
        except ValueError:
            remove_own(spark, staging)
            raise ValueError(f"rows without a landing day: {day_col} is {value}") from None
    days = sorted(found)
    clashes = [day_dir(root, d) for d in days if path_exists(spark, day_dir(root, d))]
    if clashes:
        remove_own(spark, staging)
        raise FileExistsError(f"landing directories already exist: {', '.join(clashes[:5])}")
    for d in days:
        move_dir(spark, found[d], day_dir(root, d))
    remove_own(spark, staging)
    return days


def scan_landing(spark: SparkSession, root: str, days: list[_dt.date], schema: T.StructType) -> DataFrame | None:
    """Rows of the given landing days that have a directory, with ``source_file``; None if none has."""
    paths = [day_dir(root, d) for d in days if path_exists(spark, day_dir(root, d))]
    if not paths:
        return None
    return spark.read.schema(schema).parquet(*paths).withColumn("source_file", source_file())


def landed_counts(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows per landing day, read back from the day directories under ``root``."""
    if not landing_days(spark, root):
        return spark.createDataFrame([], "landing_date date, num_rows long")
    rows = spark.read.schema(schema).parquet(f"{root.rstrip('/')}/[0-9]*/[0-9]*/[0-9]*")
    return rows.groupBy(landing_day_of_path(source_file()).alias("landing_date")).agg(
        F.count(F.lit(1)).alias("num_rows")
    )


# Bronze schemas: the feed's columns, then lineage and the event's UTC date.

BRONZE_DELIVERY_SCHEMA = T.StructType(
    DELIVERY_SCHEMA.fields
    + [
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("delivery_date", T.DateType()),
        T.StructField("ingest_date", T.DateType()),
    ]
)
BRONZE_CONSENT_SCHEMA = T.StructType(
    CONSENT_SCHEMA.fields
    + [
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("changed_date", T.DateType()),
        T.StructField("ingest_date", T.DateType()),
    ]
)


class Feed:
    """A batch feed: its landing schema, bronze schema and event-date column."""

    def __init__(self, name: str, schema: T.StructType, bronze_schema: T.StructType, event_date: str):
        self.name = name
        self.schema = schema
        self.bronze_schema = bronze_schema
        self.event_date = event_date

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


DELIVERY_FEED = Feed("deliveries", DELIVERY_SCHEMA, BRONZE_DELIVERY_SCHEMA, "delivery_date")
CONSENT_FEED = Feed("consents", CONSENT_SCHEMA, BRONZE_CONSENT_SCHEMA, "changed_date")


def ingest_days(
    spark: SparkSession,
    feed: Feed,
    landing_root: str,
    bronze_path: str,
    days: list[_dt.date],
    run_ts,
) -> list[_dt.date]:
    """Load the given landing days into bronze, replacing only their partitions.

    Days without a directory are skipped. The partitions written are exactly
    the days read (dynamic partition overwrite), so a repeated or overlapping
    load leaves one copy of each row. Returns the days loaded.
    """
    landed = scan_landing(spark, landing_root, days, feed.schema)
    if landed is None:
        return []
    rows = landed.select(
        *feed.columns,
        run_clock(run_ts).alias("ingest_time"),
        "source_file",
        utc_date("timestamp").alias(feed.event_date),
        landing_day_of_path("source_file").alias("ingest_date"),
    )
    (
        writer(rows)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingest_date")
        .parquet(bronze_path)
    )
    return [d for d in days if path_exists(spark, day_dir(landing_root, d))]


def read_bronze(spark: SparkSession, feed: Feed, bronze_path: str) -> DataFrame:
    """The bronze table; an empty one if nothing was loaded yet."""
    if not path_exists(spark, bronze_path):
        return spark.createDataFrame([], feed.bronze_schema)
    return spark.read.schema(feed.bronze_schema).parquet(bronze_path)


def bronze_between(bronze: DataFrame, after: _dt.date | None, through: _dt.date) -> DataFrame:
    """Rows loaded for landing days ``after < ingest_date <= through`` (a partition filter)."""
    cond = F.col("ingest_date") <= F.lit(through)
    if after is not None:
        cond = cond & (F.col("ingest_date") > F.lit(after))
    return bronze.filter(cond)
