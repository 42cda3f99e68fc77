"""What each run read and wrote per stored table, and how long it took.

Durations are taken while the runs work. Rows are counted afterwards in the
stored files, whose folders say which run wrote them, so counting slows no run
and a task that was repeated doesn't count twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lockerlake.plans.runs import SCHEMAS, Lake, partitions, stored_schema

COSTS = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("state_rows", T.LongType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("seconds", T.DoubleType()),
    ]
)


class StoredRows:
    """Row counts of every folder of a lake's tables: one number per table, run and bucket."""

    def __init__(self, spark: SparkSession, lake: Lake):
        feeds = {"deliveries": lake.deliveries(spark), "consents": lake.consents(spark)}
        tables = [(name, rows.select(F.col("ingest_date").alias("day"), F.lit(0).alias("bucket"))) for name, rows in feeds.items()]
        for name in SCHEMAS:
            rows = spark.read.schema(stored_schema(name)).parquet(lake.table_root(name))
            bucket = F.col("bucket") if "bucket" in partitions(name) else F.lit(0)
            tables.append((name, rows.select(F.col("snapshot_date").alias("day"), bucket.alias("bucket"))))
        self.counts: dict[str, dict[tuple[_dt.date, int], int]] = {}
        for name, rows in tables:
            self.counts[name] = {(r["day"], r["bucket"]): r["count"] for r in rows.groupBy("day", "bucket").count().collect()}

    def written(self, table: str, day: _dt.date) -> int:
        return sum(n for (d, _), n in self.counts[table].items() if d == day)

    def held(self, table: str, day: _dt.date, buckets: list[int] | None = None) -> int:
        """Rows of a table after the run of ``day``: all loads of a feed, the latest folder of each bucket otherwise."""
        found = {key: n for key, n in self.counts[table].items() if key[0] <= day and (buckets is None or key[1] in buckets)}
        if table not in SCHEMAS:
            return sum(found.values())
        latest = {bucket: max(d for d, b in found if b == bucket) for _, bucket in found}
        return sum(found[d, bucket] for bucket, d in latest.items())


def run_costs(spark: SparkSession, lake: Lake, after: _dt.date) -> DataFrame:
    """One row per stored table and run later than ``after`` that ``lake`` made.

    ``state_rows`` is the table's size after the run. ``rows_read`` counts the
    stored rows that the update read, a feed's landed rows for a load; the run's
    own batch and key lists, shared by all updates, are left out.
    ``rows_written`` includes unchanged rows that were written again.
    """
    stored = StoredRows(spark, lake)
    rows = []
    for day, table, reads, seconds in lake.updates:
        if day <= after:
            continue
        if table in SCHEMAS:
            read, written = sum(stored.held(*source) for source in reads), stored.written(table, day)
        else:  # a load writes every row that it reads
            read = written = sum(stored.written(feed, landed) for feed, landed, _ in reads)
        rows.append((day, table, stored.held(table, day), read, written, seconds))
    return spark.createDataFrame(rows, COSTS)
