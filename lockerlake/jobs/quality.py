"""Data-quality views of the two batch feeds: lateness, conflicts, copies and gaps.

Rows that silver skips are kept in bronze; these jobs say which they are and
why, and which users fall outside the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockerlake.jobs.analytics import feed_lateness
from lockerlake.plans import silver
from lockerlake.plans.storage import new_run_dir, read_parquet, write_parquet
from lockerlake.sources.feeds import (
    consent_is_valid,
    delivery_is_valid,
    read_consents,
    read_deliveries,
    valid_consents,
    valid_deliveries,
)


def late_arrival_profile(spark, data_dir) -> DataFrame:
    """Rows per feed, landing day and delay in days (landing day minus event day)."""
    return feed_lateness(spark, data_dir).groupBy("feed", "landing_date", "lateness_days").agg(
        F.count(F.lit(1)).alias("num_rows")
    )


def consent_conflicts(spark, data_dir) -> DataFrame:
    """Users with both a grant and a withdrawal at one instant; the withdrawal wins."""
    consents = valid_consents(read_consents(spark, data_dir))
    per_instant = consents.groupBy("user_id", "timestamp").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.max("marketing_consent").alias("_any_true"),
        F.min("marketing_consent").alias("_all_true"),
    )
    return per_instant.filter(F.col("_any_true") & ~F.col("_all_true")).select(
        "user_id", "timestamp", "num_rows", F.lit(False).alias("winning_value")
    )


def duplicate_delivery_rows(spark, data_dir) -> DataFrame:
    """Delivery records sent more than once, NULLs comparing equal."""
    rows = read_deliveries(spark, data_dir)
    per_record = rows.groupBy("user_id", "parcel_locker_id", "timestamp").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("landing_date").alias("first_landing"),
        F.max("landing_date").alias("last_landing"),
    )
    return per_record.filter(F.col("copies") >= 2)


def invalid_rows(deliveries: DataFrame, consents: DataFrame) -> DataFrame:
    """Rows of both feeds that silver skips, with the first NULL column as reason."""

    def reason(payload: str):
        return (
            F.when(F.col("user_id").isNull(), F.lit("user_id"))
            .when(F.col(payload).isNull(), F.lit(payload))
            .otherwise(F.lit("timestamp"))
        )

    bad_deliveries = deliveries.filter(~delivery_is_valid()).select(
        F.lit("deliveries").alias("feed"),
        "user_id",
        F.col("parcel_locker_id").alias("payload"),
        "timestamp",
        "landing_date",
        reason("parcel_locker_id").alias("reason"),
    )
    bad_consents = consents.filter(~consent_is_valid()).select(
        F.lit("consents").alias("feed"),
        "user_id",
        F.when(F.col("marketing_consent"), F.lit("true"))
        .when(~F.col("marketing_consent"), F.lit("false"))
        .alias("payload"),
        "timestamp",
        "landing_date",
        reason("marketing_consent").alias("reason"),
    )
    return bad_deliveries.unionByName(bad_consents)


def invalid_batch_rows(spark, data_dir, quarantine_dir: str | None = None) -> DataFrame:
    """Write the rows silver must skip to a quarantine table and read it back.

    The feeds themselves are left as they are, so bronze still holds every row.
    """
    target = quarantine_dir or new_run_dir(spark, "quarantine-batch-rows")
    rows = invalid_rows(read_deliveries(spark, data_dir), read_consents(spark, data_dir))
    write_parquet(rows, target, partition_by=["feed"])
    stored = read_parquet(spark, target, rows.schema)
    return stored.select("feed", "user_id", "payload", "timestamp", "landing_date", "reason")


def users_without_consent(spark, data_dir) -> DataFrame:
    """Users with a valid delivery and no counting consent row, with their deliveries."""
    deliveries = valid_deliveries(read_deliveries(spark, data_dir))
    consent_users = valid_consents(read_consents(spark, data_dir)).select("user_id")
    per_user = deliveries.groupBy("user_id").agg(F.count(F.lit(1)).alias("deliveries"))
    return per_user.join(consent_users, "user_id", "left_anti")


def consent_without_delivery(spark, data_dir) -> DataFrame:
    """Users with counting consent rows but no valid delivery."""
    consents = valid_consents(read_consents(spark, data_dir))
    delivery_users = valid_deliveries(read_deliveries(spark, data_dir)).select("user_id")
    changes = consents.groupBy("user_id").agg(F.count(F.lit(1)).alias("changes"))
    now = silver.current_consent_from_events(consents).withColumnRenamed("marketing_consent", "consent_now")
    return changes.join(now, "user_id").join(delivery_users, "user_id", "left_anti")


LATE_ARRIVAL_PROFILE_SQL = """
SELECT feed, landing_date, lateness_days, count(*) AS num_rows FROM (
  SELECT 'deliveries' AS feed, landing_date,
         CAST(landing_date - CAST(timezone('UTC', timestamp) AS DATE) AS INT) AS lateness_days
  FROM parcel_deliveries
  UNION ALL
  SELECT 'consents', landing_date, CAST(landing_date - CAST(timezone('UTC', timestamp) AS DATE) AS INT)
  FROM consent_events
) GROUP BY 1, 2, 3
"""

CONSENT_CONFLICTS_SQL = """
SELECT user_id, timestamp, count(*) AS num_rows, false AS winning_value
FROM consent_events
WHERE user_id IS NOT NULL AND marketing_consent IS NOT NULL AND timestamp IS NOT NULL
GROUP BY user_id, timestamp
HAVING bool_or(marketing_consent) AND NOT bool_and(marketing_consent)
"""

DUPLICATE_DELIVERY_ROWS_SQL = """
SELECT user_id, parcel_locker_id, timestamp, count(*) AS copies,
       min(landing_date) AS first_landing, max(landing_date) AS last_landing
FROM parcel_deliveries GROUP BY user_id, parcel_locker_id, timestamp HAVING count(*) >= 2
"""

INVALID_BATCH_ROWS_SQL = """
SELECT 'deliveries' AS feed, user_id, parcel_locker_id AS payload, timestamp, landing_date,
       CASE WHEN user_id IS NULL THEN 'user_id' WHEN parcel_locker_id IS NULL THEN 'parcel_locker_id'
            ELSE 'timestamp' END AS reason
FROM parcel_deliveries WHERE user_id IS NULL OR parcel_locker_id IS NULL OR timestamp IS NULL
UNION ALL
SELECT 'consents', user_id, CASE WHEN marketing_consent THEN 'true' WHEN NOT marketing_consent THEN 'false' END,
       timestamp, landing_date,
       CASE WHEN user_id IS NULL THEN 'user_id' WHEN marketing_consent IS NULL THEN 'marketing_consent'
            ELSE 'timestamp' END
FROM consent_events WHERE user_id IS NULL OR marketing_consent IS NULL OR timestamp IS NULL
"""

USERS_WITHOUT_CONSENT_SQL = """
SELECT user_id, count(*) AS deliveries FROM parcel_deliveries
WHERE user_id IS NOT NULL AND parcel_locker_id IS NOT NULL AND timestamp IS NOT NULL
  AND user_id NOT IN (SELECT user_id FROM consent_events
                      WHERE user_id IS NOT NULL AND marketing_consent IS NOT NULL AND timestamp IS NOT NULL)
GROUP BY user_id
"""

CONSENT_WITHOUT_DELIVERY_SQL = """
WITH c AS (
  SELECT user_id, marketing_consent, timestamp FROM consent_events
  WHERE user_id IS NOT NULL AND marketing_consent IS NOT NULL AND timestamp IS NOT NULL
)
SELECT user_id, count(*) AS changes,
       arg_max(marketing_consent, (timestamp, NOT marketing_consent)) AS consent_now
FROM c
WHERE user_id NOT IN (SELECT user_id FROM parcel_deliveries
                      WHERE user_id IS NOT NULL AND parcel_locker_id IS NOT NULL AND timestamp IS NOT NULL)
GROUP BY user_id
"""
