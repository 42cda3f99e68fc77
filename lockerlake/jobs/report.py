"""Init-mode silver tables and the report, built from the feed tables, stored and read back.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the feed tables as
``<name>.parquet``, plus an optional landing-day cutoff: only rows that had
landed by the end of that day count, however early their event time. With no
cutoff every row counts.

The ``*_SQL`` constants state the same results in plain SQL over tables named
after the feeds; they serve as reference answers in tests.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from lockerlake.jobs.params import AS_OF_DAY, RUN_TS
from lockerlake.operators.usage import top_items, usage_counts
from lockerlake.plans import silver
from lockerlake.plans.report import build_report
from lockerlake.plans.storage import new_run_dir, read_parquet, write_parquet
from lockerlake.sources.feeds import read_consents, read_deliveries, valid_consents, valid_deliveries


def _deliveries(spark: SparkSession, data_dir: str, cutoff: _dt.date | None) -> DataFrame:
    return valid_deliveries(read_deliveries(spark, data_dir), cutoff)


def _consents(spark: SparkSession, data_dir: str, cutoff: _dt.date | None) -> DataFrame:
    return valid_consents(read_consents(spark, data_dir), cutoff)


def _table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a new table and read back."""
    path = new_run_dir(df.sparkSession, name)
    write_parquet(df, path)
    return read_parquet(df.sparkSession, path, df.schema)


def init_first_delivery(spark, data_dir, cutoff=None, run_ts=RUN_TS) -> DataFrame:
    """Each user's first valid delivery: locker, UTC date and instant."""
    return _table(silver.init_first_delivery(_deliveries(spark, data_dir, cutoff), run_ts), "init-first-delivery")


def init_locker_usage(spark, data_dir, cutoff=None, run_ts=RUN_TS) -> DataFrame:
    """Valid delivery rows per user and locker, repeats included."""
    return _table(silver.init_locker_usage(_deliveries(spark, data_dir, cutoff), run_ts), "init-locker-usage")


def init_consent_history(spark, data_dir, cutoff=None) -> DataFrame:
    """Type 2 consent history: one validity interval per valid consent row."""
    return _table(silver.consent_history(_consents(spark, data_dir, cutoff)), "init-consent-history")


def init_consent_at_first(spark, data_dir, cutoff=None, run_ts=RUN_TS) -> DataFrame:
    """Per user, the consent version in force at the first delivery instant."""
    firsts = silver.first_deliveries(_deliveries(spark, data_dir, cutoff))
    history = silver.consent_history(_consents(spark, data_dir, cutoff))
    return _table(silver.init_consent_at_first(firsts, history, run_ts), "init-consent-at-first")


def init_current_consent(spark, data_dir, cutoff=None) -> DataFrame:
    """Each user's consent at report time: the value of their last change."""
    return silver.current_consent_from_events(_consents(spark, data_dir, cutoff))


def init_cohort_sizes(spark, data_dir, cutoff=None) -> DataFrame:
    """Users per first-delivery date."""
    return silver.cohort_sizes(silver.first_deliveries(_deliveries(spark, data_dir, cutoff)))


def init_top_lockers(spark, data_dir, cutoff=None) -> DataFrame:
    """Each user's most and second most used lockers (count, then id)."""
    counts = usage_counts(_deliveries(spark, data_dir, cutoff), "user_id", "parcel_locker_id")
    return top_items(counts, "user_id", "parcel_locker_id")


def init_user_report(spark, data_dir, cutoff=None) -> DataFrame:
    """The eight-column per-user report over the rows landed by ``cutoff``."""
    return _table(build_report(_deliveries(spark, data_dir, cutoff), _consents(spark, data_dir, cutoff)), "init-user-report")


def report_as_of(spark, data_dir, day=AS_OF_DAY) -> DataFrame:
    """The report as it stood after the load of landing day ``day``."""
    return init_user_report(spark, data_dir, day)


# Reference SQL. ``{deliveries}`` and ``{consents}`` are the counting rows of
# each feed; the pieces below are shared by the statements that follow.

VALID_DELIVERIES_SQL = """
SELECT user_id, parcel_locker_id, timestamp, landing_date FROM parcel_deliveries
WHERE user_id IS NOT NULL AND parcel_locker_id IS NOT NULL AND timestamp IS NOT NULL{cut}
"""

VALID_CONSENTS_SQL = """
SELECT user_id, marketing_consent, timestamp, landing_date FROM consent_events
WHERE user_id IS NOT NULL AND marketing_consent IS NOT NULL AND timestamp IS NOT NULL{cut}
"""

FEED_CTES_SQL = """
d AS ({deliveries}),
c AS ({consents}),
firsts AS (
  SELECT user_id, parcel_locker_id, timestamp, CAST(timezone('UTC', timestamp) AS DATE) AS day
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp, parcel_locker_id) AS rn FROM d)
  WHERE rn = 1
),
counts AS (SELECT user_id, parcel_locker_id, count(*) AS n FROM d GROUP BY user_id, parcel_locker_id),
top2 AS (
  SELECT user_id, max(CASE WHEN rn = 1 THEN parcel_locker_id END) AS pl1,
                  max(CASE WHEN rn = 2 THEN parcel_locker_id END) AS pl2
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, parcel_locker_id) AS rn FROM counts)
  GROUP BY user_id
),
hist AS (
  SELECT user_id, marketing_consent, timestamp AS start_timestamp,
         lead(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp, marketing_consent DESC) AS end_timestamp
  FROM c
),
cohorts AS (SELECT day, count(*) AS size FROM firsts GROUP BY day),
at_first AS (
  SELECT f.user_id, f.day, h.marketing_consent, h.start_timestamp, h.end_timestamp
  FROM firsts f LEFT JOIN hist h
    ON h.user_id = f.user_id AND h.start_timestamp <= f.timestamp
   AND (h.end_timestamp IS NULL OR f.timestamp < h.end_timestamp)
),
now AS (SELECT user_id, marketing_consent FROM hist WHERE end_timestamp IS NULL),
report AS (
  SELECT f.user_id, f.parcel_locker_id AS id_parcel_locker_first_used,
         f.day AS date_first_received_parcel,
         t.pl1 AS most_frequent_pl, t.pl2 AS second_most_frequent_pl,
         coalesce(a.marketing_consent, false) AS if_marketing_consent_when_first_parcel,
         k.size AS num_users_when_first_parcel,
         coalesce(n.marketing_consent, false) AS if_marketing_consent_when_reporting
  FROM firsts f JOIN top2 t ON t.user_id = f.user_id
  JOIN at_first a ON a.user_id = f.user_id
  JOIN cohorts k ON k.day = f.day
  LEFT JOIN now n ON n.user_id = f.user_id
)
"""


def feed_ctes(cutoff: _dt.date | None = None) -> str:
    """The shared CTEs over rows landed by ``cutoff`` (all rows when None)."""
    cut = "" if cutoff is None else f" AND landing_date <= DATE '{cutoff.isoformat()}'"
    return FEED_CTES_SQL.format(
        deliveries=VALID_DELIVERIES_SQL.format(cut=cut).strip(),
        consents=VALID_CONSENTS_SQL.format(cut=cut).strip(),
    )


def _run_ts_sql(run_ts: _dt.datetime) -> str:
    return f"TIMESTAMPTZ '{run_ts.isoformat()}'"


INIT_FIRST_DELIVERY_SQL = (
    "WITH"
    + feed_ctes()
    + """SELECT user_id, parcel_locker_id AS id_parcel_locker_first_used, day AS date_first_received_parcel,
       timestamp AS timestamp_first_received_parcel, 'init' AS changed_method,
       """
    + _run_ts_sql(RUN_TS)
    + """ AS changed_timestamp
FROM firsts"""
)

INIT_LOCKER_USAGE_SQL = (
    "WITH"
    + feed_ctes()
    + "SELECT user_id, parcel_locker_id, n AS count, 'init' AS changed_method, "
    + _run_ts_sql(RUN_TS)
    + " AS changed_timestamp FROM counts"
)

INIT_CONSENT_HISTORY_SQL = (
    "WITH"
    + feed_ctes()
    + """SELECT user_id, marketing_consent, start_timestamp, end_timestamp,
       CASE WHEN end_timestamp IS NULL THEN 'current' ELSE '' END AS flag
FROM hist"""
)

INIT_CONSENT_AT_FIRST_SQL = (
    "WITH"
    + feed_ctes()
    + """SELECT user_id, coalesce(marketing_consent, false) AS if_marketing_consent_when_first_parcel,
       start_timestamp, end_timestamp, day AS date_first_received_parcel, 'init' AS changed_method, """
    + _run_ts_sql(RUN_TS)
    + """ AS changed_timestamp
FROM at_first"""
)

INIT_CURRENT_CONSENT_SQL = "WITH" + feed_ctes() + "SELECT user_id, marketing_consent FROM now"

INIT_COHORT_SIZES_SQL = (
    "WITH" + feed_ctes() + "SELECT day AS date_first_received_parcel, size AS num_users_when_first_parcel FROM cohorts"
)

INIT_TOP_LOCKERS_SQL = (
    "WITH"
    + feed_ctes()
    + "SELECT user_id, pl1 AS most_frequent_pl, pl2 AS second_most_frequent_pl FROM top2"
)

USER_REPORT_SQL = "WITH" + feed_ctes() + "SELECT * FROM report"


def report_as_of_sql(day: _dt.date) -> str:
    """The report over rows landed by the end of ``day``."""
    return "WITH" + feed_ctes(day) + "SELECT * FROM report"


REPORT_AS_OF_SQL = report_as_of_sql(AS_OF_DAY)
