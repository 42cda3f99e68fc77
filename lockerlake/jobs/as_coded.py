"""Jobs that reproduce the original notebooks' tables, and the usage rankings.

See ``plans.as_coded`` for how these differ from the corrected tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockerlake.jobs.params import BATCH_AFTER, BATCH_THROUGH, RUN_TS
from lockerlake.jobs.report import feed_ctes
from lockerlake.operators.ordered import next_in_order
from lockerlake.operators.usage import dense_usage_rank, pivot_ranks, top_dense_ranks, usage_counts
from lockerlake.plans import as_coded, silver
from lockerlake.sources.feeds import (
    delivery_is_valid,
    landed_between,
    read_consents,
    read_deliveries,
    valid_consents,
    valid_deliveries,
)

#: Run date of the notebooks' ``current_date()``: open versions end on it.
RUN_DATE = RUN_TS.date()


def _counts(spark, data_dir) -> DataFrame:
    return usage_counts(valid_deliveries(read_deliveries(spark, data_dir)), "user_id", "parcel_locker_id")


def first_delivery_as_coded(spark, data_dir, run_ts=RUN_TS) -> DataFrame:
    """Earliest date and instant per user, with the locker of an arbitrary row."""
    deliveries = valid_deliveries(read_deliveries(spark, data_dir))
    return silver.stamp_change(silver.first_deliveries_unordered(deliveries), silver.INIT, run_ts)


def consent_history_as_coded(spark, data_dir) -> DataFrame:
    """Type 2 history with versions ordered by timestamp alone.

    Changes at the same instant are ordered arbitrarily, so which of them is
    left open (and flagged ``'current'``) is not fixed.
    """
    consents = valid_consents(read_consents(spark, data_dir))
    versions = consents.select("user_id", "marketing_consent", F.col("timestamp").alias("start_timestamp"))
    versions = next_in_order(versions, "user_id", "start_timestamp", [], "end_timestamp")
    return versions.select(
        "user_id",
        "marketing_consent",
        "start_timestamp",
        "end_timestamp",
        F.when(F.col("end_timestamp").isNull(), F.lit("current")).otherwise(F.lit("")).alias("flag"),
    )


def late_rows_before_first_day(spark, data_dir, after=BATCH_AFTER, through=BATCH_THROUGH) -> DataFrame:
    """Batch deliveries of known users dated before their stored first-delivery day."""
    rows = read_deliveries(spark, data_dir).filter(delivery_is_valid())
    stored = silver.first_deliveries(valid_deliveries(rows, after))
    batch = landed_between(rows, after, through).select("user_id", "parcel_locker_id", "timestamp", "landing_date")
    return as_coded.rows_before_stored_day(batch, stored)


def consent_at_first_by_day(spark, data_dir, run_date=RUN_DATE) -> DataFrame:
    """One row per user and consent version, flagged by calendar day."""
    firsts = silver.first_deliveries(valid_deliveries(read_deliveries(spark, data_dir)))
    history = silver.consent_history(valid_consents(read_consents(spark, data_dir)))
    return as_coded.versions_flagged_by_day(history, firsts, run_date)


def usage_dense_rank(spark, data_dir) -> DataFrame:
    """Each user's lockers ranked by usage count, ties sharing a rank without gaps."""
    return dense_usage_rank(_counts(spark, data_dir), "user_id")


def top_ranks_with_ties(spark, data_dir) -> DataFrame:
    """Each user's lockers of dense rank 1 and 2, ties included."""
    return top_dense_ranks(_counts(spark, data_dir), "user_id", k=2)


def pivot_top_ranks(spark, data_dir) -> DataFrame:
    """Smallest and largest locker id of each user's dense ranks 1 and 2."""
    return pivot_ranks(top_dense_ranks(_counts(spark, data_dir), "user_id", k=2), "user_id", "parcel_locker_id")


def tied_top_pair(spark, data_dir) -> DataFrame:
    """Both favourite lockers from rank 1: the runner-up is NULL unless tied."""
    return as_coded.top_pair_from_first_rank(_counts(spark, data_dir))


def user_report_as_coded(spark, data_dir, run_date=RUN_DATE) -> DataFrame:
    """The five-way inner-join report, one row per user and consent version."""
    deliveries = valid_deliveries(read_deliveries(spark, data_dir))
    history = silver.consent_history(valid_consents(read_consents(spark, data_dir)))
    return as_coded.report_inner_join(deliveries, history, run_date)


_RUN_DATE_SQL = f"DATE '{RUN_DATE.isoformat()}'"

RANK_CTES_SQL = """
, ranked AS (
  SELECT user_id, parcel_locker_id, n AS count,
         CAST(dense_rank() OVER (PARTITION BY user_id ORDER BY n DESC) AS INT) AS rank
  FROM counts
), pivoted AS (
  SELECT user_id,
         min(CASE WHEN rank = 1 THEN parcel_locker_id END) AS r1_first,
         max(CASE WHEN rank = 1 THEN parcel_locker_id END) AS r1_last,
         min(CASE WHEN rank = 2 THEN parcel_locker_id END) AS r2_first,
         max(CASE WHEN rank = 2 THEN parcel_locker_id END) AS r2_last
  FROM ranked GROUP BY user_id
), flagged AS (
  SELECT h.user_id,
         CASE WHEN f.day BETWEEN CAST(timezone('UTC', h.start_timestamp) AS DATE)
                             AND coalesce(CAST(timezone('UTC', h.end_timestamp) AS DATE), {run_date})
              THEN h.marketing_consent ELSE false END AS if_marketing_consent_when_first_parcel,
         h.start_timestamp, h.end_timestamp, f.day AS date_first_received_parcel
  FROM hist h JOIN firsts f ON f.user_id = h.user_id
)
""".replace("{run_date}", _RUN_DATE_SQL)

_WITH_RANKS = "WITH" + feed_ctes() + RANK_CTES_SQL

USAGE_DENSE_RANK_SQL = _WITH_RANKS + "SELECT * FROM ranked"

TOP_RANKS_WITH_TIES_SQL = _WITH_RANKS + "SELECT * FROM ranked WHERE rank <= 2"

PIVOT_TOP_RANKS_SQL = _WITH_RANKS + "SELECT * FROM pivoted"

TIED_TOP_PAIR_SQL = (
    _WITH_RANKS
    + """SELECT user_id, r1_first AS most_frequent_pl,
       CASE WHEN r1_last <> r1_first THEN r1_last END AS second_most_frequent_pl
FROM pivoted"""
)

CONSENT_AT_FIRST_BY_DAY_SQL = _WITH_RANKS + "SELECT * FROM flagged"

USER_REPORT_AS_CODED_SQL = (
    _WITH_RANKS
    + """SELECT f.user_id, f.parcel_locker_id AS id_parcel_locker_first_used, f.day AS date_first_received_parcel,
       p.r1_first AS most_frequent_pl,
       CASE WHEN p.r1_last <> p.r1_first THEN p.r1_last END AS second_most_frequent_pl,
       g.if_marketing_consent_when_first_parcel, k.size AS num_users_when_first_parcel,
       n.marketing_consent AS if_marketing_consent_when_reporting
FROM firsts f
JOIN pivoted p ON p.user_id = f.user_id
JOIN flagged g ON g.user_id = f.user_id
JOIN now n ON n.user_id = f.user_id
JOIN cohorts k ON k.day = f.day"""
)

LATE_ROWS_BEFORE_FIRST_DAY_SQL = f"""
WITH d AS (
  SELECT user_id, parcel_locker_id, timestamp, landing_date FROM parcel_deliveries
  WHERE user_id IS NOT NULL AND parcel_locker_id IS NOT NULL AND timestamp IS NOT NULL
), stored AS (
  SELECT user_id, min(CAST(timezone('UTC', timestamp) AS DATE)) AS day
  FROM d WHERE landing_date <= DATE '{BATCH_AFTER.isoformat()}' GROUP BY user_id
)
SELECT d.user_id, d.parcel_locker_id, d.timestamp, d.landing_date
FROM d JOIN stored s ON s.user_id = d.user_id
WHERE d.landing_date > DATE '{BATCH_AFTER.isoformat()}' AND d.landing_date <= DATE '{BATCH_THROUGH.isoformat()}'
  AND CAST(timezone('UTC', d.timestamp) AS DATE) < s.day
"""
