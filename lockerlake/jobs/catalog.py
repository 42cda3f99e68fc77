"""Jobs that use the session catalog: a month-partitioned table, schema widening and a stored view."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockerlake.functions.columns import utc_date, year_month
from lockerlake.jobs.params import BATCH_AFTER, BATCH_THROUGH, RUN_TS, RUN_TS_THROUGH
from lockerlake.jobs.report import INIT_LOCKER_USAGE_SQL, feed_ctes
from lockerlake.jobs.runs import BATCH_CTES_SQL, prepared_daily_run
from lockerlake.plans import runs, silver
from lockerlake.plans.storage import new_run_dir, overwrite_merge_schema as widen_and_overwrite
from lockerlake.sources.feeds import read_deliveries, valid_deliveries

MONTH_TABLE = "deliveries_by_month"


def _database() -> str:
    return f"lockerlake_{uuid.uuid4().hex[:10]}"


def month_partitioned_deliveries(spark, data_dir, database: str | None = None, location: str | None = None) -> DataFrame:
    """Create a month-partitioned deliveries table at a location, insert every row, read it back."""
    database = database or _database()
    location = location or new_run_dir(spark, "deliveries-by-month")
    table = f"{database}.{MONTH_TABLE}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"""CREATE TABLE {table} (
              user_id STRING, parcel_locker_id STRING, delivery_timestamp TIMESTAMP,
              delivery_date DATE, year_month STRING)
            USING parquet PARTITIONED BY (year_month) LOCATION '{location}'"""
    )
    rows = read_deliveries(spark, data_dir).select(
        "user_id",
        "parcel_locker_id",
        F.col("timestamp").alias("delivery_timestamp"),
        utc_date("timestamp").alias("delivery_date"),
    )
    rows = rows.withColumn("year_month", year_month("delivery_date"))
    rows.write.insertInto(table, overwrite=True)
    return spark.table(table)


def overwrite_merge_schema(spark, data_dir) -> DataFrame:
    """Overwrite an older locker-usage table (with a ``legacy_note`` column) by the init counts.

    The older table is the usage at an earlier landing day with a note column,
    standing for a table written by a previous version of the job.
    """
    path = new_run_dir(spark, "locker-usage")
    deliveries = read_deliveries(spark, data_dir)
    older = silver.usage_counts_table(valid_deliveries(deliveries, BATCH_AFTER))
    older.withColumn("legacy_note", F.lit("counted by an earlier version")).write.parquet(path)
    widen_and_overwrite(spark, silver.init_locker_usage(valid_deliveries(deliveries), RUN_TS), path)
    return spark.read.parquet(path)


CONSENT_UPSERT_VIEW = "consent_at_first_upserts"


def consent_upsert_view(spark, data_dir, database: str | None = None) -> DataFrame:
    """Store a catalog view of consent at first delivery for the users a day's run appended or updated."""
    lake = prepared_daily_run(spark, data_dir)
    lake.database = database or _database()
    lake.publish(spark, BATCH_THROUGH)
    return store_upsert_view(spark, lake.database, RUN_TS_THROUGH.date())


def store_upsert_view(spark, database: str, run_date: _dt.date) -> DataFrame:
    """Store and read the view over a database that a lake publishes its tables to.

    Every later run moves the tables on, and the view with them.
    """
    spark.sql(
        f"""CREATE OR REPLACE VIEW {database}.{CONSENT_UPSERT_VIEW} AS
        WITH changed AS (
          SELECT user_id, timestamp_first_received_parcel AS first_ts
          FROM {database}.{runs.FIRST_DELIVERY}
          WHERE changed_method IN ('update', 'append')
            AND date_from_unix_date(CAST(floor(unix_micros(changed_timestamp) / 86400000000) AS INT))
                = DATE '{run_date.isoformat()}'
        ), versions AS (
          SELECT * FROM {database}.{runs.CONSENT_HISTORY}
          WHERE end_timestamp IS NULL OR end_timestamp > start_timestamp
        )
        SELECT c.user_id,
               coalesce(v.marketing_consent, false) AS if_marketing_consent_when_first_parcel,
               v.start_timestamp, v.end_timestamp
        FROM changed c LEFT JOIN versions v
          ON v.user_id = c.user_id AND v.start_timestamp <= c.first_ts
         AND (v.end_timestamp IS NULL OR c.first_ts < v.end_timestamp)"""
    )
    return spark.table(f"{database}.{CONSENT_UPSERT_VIEW}")


MONTH_PARTITIONED_DELIVERIES_SQL = """
SELECT user_id, parcel_locker_id, timestamp AS delivery_timestamp,
       CAST(timezone('UTC', timestamp) AS DATE) AS delivery_date,
       strftime(CAST(timezone('UTC', timestamp) AS DATE), '%Y%m') AS year_month
FROM parcel_deliveries
"""

OVERWRITE_MERGE_SCHEMA_SQL = f"""
SELECT user_id, parcel_locker_id, count, CAST(NULL AS VARCHAR) AS legacy_note, changed_method, changed_timestamp
FROM ({INIT_LOCKER_USAGE_SQL})
"""

CONSENT_UPSERT_VIEW_SQL = (
    "WITH"
    + feed_ctes(BATCH_THROUGH)
    + BATCH_CTES_SQL
    + """SELECT a.user_id, coalesce(a.marketing_consent, false) AS if_marketing_consent_when_first_parcel,
       a.start_timestamp, a.end_timestamp
FROM at_first a JOIN moved m ON m.user_id = a.user_id WHERE m.changed"""
)
