"""Locker dashboards from daily summaries, and delivery files arranged for lookups."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockerlake.functions.columns import utc_date
from lockerlake.jobs.report import VALID_DELIVERIES_SQL
from lockerlake.operators.distinct import daily_summaries, distinct_between, rolling_distinct
from lockerlake.plans.clustering import clustering_key, files_opened, write_in_ranges
from lockerlake.plans.storage import new_run_dir
from lockerlake.sources.feeds import read_deliveries, valid_deliveries

ROLLING_DAYS = 28
LAYOUT_FILES = 64


def store_user_summaries(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Store one summary of the users per locker and delivery day."""
    rows = valid_deliveries(read_deliveries(spark, data_dir))
    summaries = daily_summaries(rows, "parcel_locker_id", utc_date("timestamp"), "user_id")
    summaries.write.parquet(path)
    return spark.read.schema(summaries.schema).parquet(path)


def locker_rolling_users(spark, data_dir) -> DataFrame:
    """Each locker's distinct users over the last 28 days, estimated for every day."""
    summaries = store_user_summaries(spark, data_dir, new_run_dir(spark, "locker-users"))
    return rolling_distinct(summaries, "parcel_locker_id", ROLLING_DAYS, "users_28d")


def locker_users_between(summaries: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Each locker's distinct users over any range of days, from stored summaries alone."""
    return distinct_between(summaries, "parcel_locker_id", first, last, "users")


def clustered_delivery_files(spark, data_dir, files: int = LAYOUT_FILES) -> DataFrame:
    """Files opened per lookup of a user or a locker, stored by arrival and clustered by both."""
    rows = read_deliveries(spark, data_dir)
    columns = ["user_id", "parcel_locker_id"]
    orders = {"arrival": F.col("landing_date"), "clustered": clustering_key(rows, columns)}
    found = None
    for layout, order in orders.items():
        path = new_run_dir(spark, f"deliveries-{layout}")
        write_in_ranges(rows, path, files, order)
        stored = spark.read.schema(rows.schema).parquet(path)
        for column in columns:
            own = files_opened(stored, column).select(F.lit(layout).alias("layout"), F.lit(column).alias("lookup_column"), "*")
            found = own if found is None else found.unionByName(own)
    return found


# Reference SQL (DuckDB). The rolling counts are exact there, estimates here.

LOCKER_ROLLING_USERS_SQL = f"""
WITH d AS (SELECT DISTINCT parcel_locker_id, user_id, CAST(timezone('UTC', timestamp) AS DATE) AS used
           FROM ({VALID_DELIVERIES_SQL.format(cut="")}))
SELECT parcel_locker_id, CAST(used + CAST(n AS INTEGER) AS DATE) AS day, count(DISTINCT user_id) AS users_28d
FROM d, range({ROLLING_DAYS}) r(n) WHERE used + CAST(n AS INTEGER) <= (SELECT max(used) FROM d) GROUP BY 1, 2
"""
