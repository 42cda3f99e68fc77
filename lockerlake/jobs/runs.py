"""Jobs that land, ingest and run the pipeline over stored tables, then read results back.

Each job writes under a fresh folder in the session's work folder (see
``plans.storage``), lands the feed tables there as daily landing directories,
and then does its own work on what it landed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockerlake.functions.columns import utc_date
from lockerlake.jobs.params import (
    BATCH_AFTER,
    BATCH_THROUGH,
    FOLD_START,
    RUN_TS,
    RUN_TS_AFTER,
    RUN_TS_THROUGH,
    end_of_day,
)
from lockerlake.jobs.report import INIT_CONSENT_HISTORY_SQL, USER_REPORT_SQL, feed_ctes, report_as_of_sql
from lockerlake.plans import incremental, runs
from lockerlake.plans.change_feed import changes_by_day
from lockerlake.plans.costs import run_costs
from lockerlake.plans.runs import Lake
from lockerlake.plans.storage import compact_partitions, new_run_dir, work_root
from lockerlake.sources.feeds import (
    consent_is_valid,
    delivery_is_valid,
    landed_between,
    read_consents,
    read_deliveries,
    valid_deliveries,
)
from lockerlake.sources.landing import (
    CONSENT_FEED,
    DELIVERY_FEED,
    bronze_between,
    day_dir,
    ingest_days,
    land_batches,
    landed_counts,
    landing_days,
    read_bronze,
)


#: Deliveries per key bucket of the state tables.
ROWS_PER_BUCKET = 1_000_000


def _land(spark: SparkSession, data_dir: str, lake: Lake, deliveries: bool = True, consents: bool = True) -> None:
    if deliveries:
        land_batches(read_deliveries(spark, data_dir), lake.delivery_landing, DELIVERY_FEED.columns)
    if consents:
        land_batches(read_consents(spark, data_dir), lake.consent_landing, CONSENT_FEED.columns)


def landed_lake(spark: SparkSession, data_dir: str, name: str) -> Lake:
    """A new lake whose landing folders hold both feed tables, one directory per landing day.

    Its state tables get a bucket for every ``ROWS_PER_BUCKET`` deliveries, so
    that small tables are not cut into tiny files.
    """
    buckets = 1 + read_deliveries(spark, data_dir).count() // ROWS_PER_BUCKET
    lake = Lake(new_run_dir(spark, name), buckets=buckets)
    _land(spark, data_dir, lake)
    return lake


def _all_landing_days(spark: SparkSession, lake: Lake) -> list[_dt.date]:
    return sorted(set(landing_days(spark, lake.delivery_landing)) | set(landing_days(spark, lake.consent_landing)))


# Landing and bronze.


def land_delivery_batches(spark, data_dir) -> DataFrame:
    """Write each landing day's deliveries as ``YYYY/MM/DD`` Parquet; rows per day read back."""
    root = new_run_dir(spark, "landing-deliveries")
    land_batches(read_deliveries(spark, data_dir), root, DELIVERY_FEED.columns)
    return landed_counts(spark, root, DELIVERY_FEED.schema)


def land_consent_batches(spark, data_dir) -> DataFrame:
    """Write each landing day's consent changes as ``YYYY/MM/DD`` Parquet; rows per day read back."""
    root = new_run_dir(spark, "landing-consents")
    land_batches(read_consents(spark, data_dir), root, CONSENT_FEED.columns)
    return landed_counts(spark, root, CONSENT_FEED.schema)


def _ingest_job(spark, data_dir, feed, after, through, run_ts, name, repeat: bool) -> DataFrame:
    lake = Lake(new_run_dir(spark, name))
    is_delivery = feed is DELIVERY_FEED
    _land(spark, data_dir, lake, deliveries=is_delivery, consents=not is_delivery)
    landing = lake.delivery_landing if is_delivery else lake.consent_landing
    bronze = lake.bronze_deliveries if is_delivery else lake.bronze_consents
    days = [d for d in landing_days(spark, landing) if after < d <= through]
    for _ in range(2 if repeat else 1):
        ingest_days(spark, feed, landing, bronze, days, run_ts)
    return bronze_between(read_bronze(spark, feed, bronze), after, through)


def ingest_delivery_batch(spark, data_dir, day=BATCH_THROUGH, run_ts=RUN_TS_THROUGH) -> DataFrame:
    """Load one landing day of deliveries into bronze (twice, which changes nothing)."""
    return _ingest_job(spark, data_dir, DELIVERY_FEED, day - _dt.timedelta(days=1), day, run_ts, "ingest-deliveries", True)


def ingest_consent_batch(spark, data_dir, day=BATCH_THROUGH, run_ts=RUN_TS_THROUGH) -> DataFrame:
    """Load one landing day of consent changes into bronze (twice, which changes nothing)."""
    return _ingest_job(spark, data_dir, CONSENT_FEED, day - _dt.timedelta(days=1), day, run_ts, "ingest-consents", True)


def ingest_delivery_range(spark, data_dir, after=BATCH_AFTER, through=BATCH_THROUGH, run_ts=RUN_TS_THROUGH) -> DataFrame:
    """Catch bronze deliveries up over landing days ``after < d <= through``."""
    return _ingest_job(spark, data_dir, DELIVERY_FEED, after, through, run_ts, "ingest-deliveries", True)


def ingest_consent_range(spark, data_dir, after=BATCH_AFTER, through=BATCH_THROUGH, run_ts=RUN_TS_THROUGH) -> DataFrame:
    """Catch bronze consents up over landing days ``after < d <= through``."""
    return _ingest_job(spark, data_dir, CONSENT_FEED, after, through, run_ts, "ingest-consents", True)


def compact_bronze_partitions(spark, data_dir, files_per_day: int = 16) -> DataFrame:
    """Rewrite a small-file bronze table into few similar-sized files per landing day.

    The small-file table is made first by writing every landing day as
    ``files_per_day`` files or more, the shape many small loads leave behind.
    """
    root = new_run_dir(spark, "compaction")
    rows = read_deliveries(spark, data_dir).select(
        "user_id", "parcel_locker_id", "timestamp", F.col("landing_date").alias("ingest_date")
    )
    fragmented = f"{root}/bronze_fragmented"
    tasks = max(files_per_day, rows.rdd.getNumPartitions())
    rows.repartition(tasks).write.partitionBy("ingest_date").parquet(fragmented)
    compacted = f"{root}/bronze_compacted"
    compact_partitions(spark, fragmented, compacted, "ingest_date")
    return spark.read.schema(rows.schema).parquet(compacted)


# Init and daily runs.


def run_init(spark, data_dir, through=None, run_ts=RUN_TS) -> DataFrame:
    """Init mode end to end; the stored report read back."""
    lake = landed_lake(spark, data_dir, "run-init")
    day = runs.run_init(spark, lake, through, run_ts)
    return lake.read(spark, runs.USER_REPORT, day)


def prepared_daily_run(
    spark, data_dir, after=BATCH_AFTER, through=BATCH_THROUGH, run_ts_after=RUN_TS_AFTER, run_ts=RUN_TS_THROUGH
) -> Lake:
    """A lake after an init through ``after`` and one daily run through ``through``."""
    lake = landed_lake(spark, data_dir, "run-daily")
    runs.run_init(spark, lake, after, run_ts_after)
    runs.run_daily(spark, lake, after, through, run_ts)
    return lake


def run_daily(spark, data_dir, after=BATCH_AFTER, through=BATCH_THROUGH, run_ts=RUN_TS_THROUGH) -> DataFrame:
    """Daily mode end to end after an init through ``after``; the stored report read back."""
    lake = prepared_daily_run(spark, data_dir, after, through, run_ts=run_ts)
    return lake.read(spark, runs.USER_REPORT, through)


def _daily_table(spark, data_dir, table: str) -> DataFrame:
    lake = prepared_daily_run(spark, data_dir)
    return lake.read(spark, table, BATCH_THROUGH)


def daily_first_delivery(spark, data_dir) -> DataFrame:
    """The first-delivery snapshot after one daily run."""
    return _daily_table(spark, data_dir, runs.FIRST_DELIVERY)


def daily_locker_usage(spark, data_dir) -> DataFrame:
    """The locker-usage snapshot after one daily run."""
    return _daily_table(spark, data_dir, runs.LOCKER_USAGE)


def daily_consent_history(spark, data_dir) -> DataFrame:
    """The consent-history snapshot after one daily run."""
    return _daily_table(spark, data_dir, runs.CONSENT_HISTORY)


def daily_consent_at_first(spark, data_dir) -> DataFrame:
    """The consent-at-first-delivery snapshot after one daily run."""
    return _daily_table(spark, data_dir, runs.CONSENT_AT_FIRST)


def daily_user_report(spark, data_dir) -> DataFrame:
    """The report snapshot after one daily run."""
    return _daily_table(spark, data_dir, runs.USER_REPORT)


def correct_known_first_deliveries(
    spark, data_dir, after=_dt.date(2025, 1, 26), through=_dt.date(2025, 2, 2)
) -> DataFrame:
    """Correct the stored first deliveries of known users from a late batch, adding no new users.

    The corrected table is stored as the snapshot of ``through`` and read back.
    """
    lake = Lake(new_run_dir(spark, "corrections"))
    rows = read_deliveries(spark, data_dir)
    table = runs.silver.init_first_delivery(valid_deliveries(rows, after), end_of_day(after))
    lake.write(table, runs.FIRST_DELIVERY, after)
    known = lake.read(spark, runs.FIRST_DELIVERY, after)
    batch = valid_deliveries(landed_between(rows, after, through))
    lake.write(incremental.correct_first_delivery(known, batch, end_of_day(through)), runs.FIRST_DELIVERY, through)
    return lake.read(spark, runs.FIRST_DELIVERY, through)


def changed_silver_rows(spark, data_dir) -> DataFrame:
    """First-delivery rows appended or updated by the run of ``BATCH_THROUGH``."""
    lake = prepared_daily_run(spark, data_dir)
    table = lake.read(spark, runs.FIRST_DELIVERY, BATCH_THROUGH)
    run_date = RUN_TS_THROUGH.date()
    return table.filter(
        F.col("changed_method").isin("update", "append") & (utc_date("changed_timestamp") == F.lit(run_date))
    )


def untouched_since_init(spark, data_dir) -> DataFrame:
    """Locker-usage rows that no daily run has touched since init."""
    lake = prepared_daily_run(spark, data_dir)
    return lake.read(spark, runs.LOCKER_USAGE, BATCH_THROUGH).filter(F.col("changed_method") == "init")


def delete_appended_consent_rows(spark, data_dir) -> DataFrame:
    """Delete the rows the daily run appended to consent at first delivery, then read back."""
    lake = prepared_daily_run(spark, data_dir)
    lake.delete(spark, runs.CONSENT_AT_FIRST, BATCH_THROUGH, F.col("changed_method") == "append")
    return lake.read(spark, runs.CONSENT_AT_FIRST, BATCH_THROUGH)


def updated_or_new_rows_as_coded(spark, data_dir, after=BATCH_AFTER, through=BATCH_THROUGH) -> DataFrame:
    """Users with a usage row updated by any run, or appended by the run of ``through``.

    One locker-usage update per landing day in ``(after, through]``; each
    day's state is checkpointed so the plan does not grow with the days.
    """
    work_root(spark)  # names a checkpoint folder where the session has none
    rows = read_deliveries(spark, data_dir)
    valid = rows.filter(F.col("user_id").isNotNull() & F.col("parcel_locker_id").isNotNull() & F.col("timestamp").isNotNull())
    state = runs.silver.init_locker_usage(
        valid.filter(F.col("landing_date") <= F.lit(after)).select("user_id", "parcel_locker_id", "timestamp"), end_of_day(after)
    )
    days = sorted(
        r[0]
        for r in valid.filter((F.col("landing_date") > F.lit(after)) & (F.col("landing_date") <= F.lit(through)))
        .select("landing_date")
        .distinct()
        .collect()
    )
    for day in days:
        batch = valid.filter(F.col("landing_date") == F.lit(day)).select("user_id", "parcel_locker_id", "timestamp")
        state = incremental.daily_locker_usage(state, batch, end_of_day(day)).checkpoint()
    run_date = through
    picked = state.filter(
        (F.col("changed_method") == "update")
        | ((F.col("changed_method") == "append") & (utc_date("changed_timestamp") == F.lit(run_date)))
    )
    return picked.select("user_id").distinct()


# Replays.


def replayed(spark, data_dir, start=FOLD_START) -> tuple[Lake, _dt.date]:
    """A lake after an init through ``start`` and one daily run per later landing day, with the last day."""
    lake = landed_lake(spark, data_dir, "fold")
    previous = runs.run_init(spark, lake, start, end_of_day(start))
    for day in [d for d in _all_landing_days(spark, lake) if d > start]:
        runs.run_daily(spark, lake, previous, day, end_of_day(day))
        previous = day
    return lake, previous


def daily_fold_report(spark, data_dir, start=FOLD_START) -> DataFrame:
    """The report at the end of a replay of the whole feed, day by day."""
    lake, last = replayed(spark, data_dir, start)
    return lake.read(spark, runs.USER_REPORT, last)


def daily_run_cost_profile(spark, data_dir, start=FOLD_START) -> DataFrame:
    """Rows read, rows written and seconds of every daily run of a replay, per stored table."""
    lake, _ = replayed(spark, data_dir, start)
    return run_costs(spark, lake, start)


def report_change_feed(spark, data_dir) -> DataFrame:
    """Per landing day, the report rows that day added or changed; the report starts out empty."""
    deliveries, consents = (read(spark, data_dir).withColumn("day", F.col("landing_date")) for read in (read_deliveries, read_consents))
    return changes_by_day(deliveries.filter(delivery_is_valid()), consents.filter(consent_is_valid()))


def backfill_rerun(spark, data_dir, grown_day=BATCH_AFTER + _dt.timedelta(days=3), through=BATCH_THROUGH) -> DataFrame:
    """Rerun from the snapshot before a landing day that gained files after its run.

    The case is built from the tables: day ``grown_day`` first lands without
    its late rows (those dated before the landing day), every day through
    ``through`` is run, then the late rows arrive as an extra file in that
    day's directory and the runs from that day on are repeated.
    """
    lake = Lake(new_run_dir(spark, "backfill"))
    deliveries = read_deliveries(spark, data_dir)
    late = (F.col("landing_date") == F.lit(grown_day)) & (utc_date("timestamp") < F.col("landing_date"))
    held_back = F.coalesce(late, F.lit(False))
    land_batches(deliveries.filter(~held_back), lake.delivery_landing, DELIVERY_FEED.columns)
    land_batches(read_consents(spark, data_dir), lake.consent_landing, CONSENT_FEED.columns)
    start = BATCH_AFTER
    previous = runs.run_init(spark, lake, start, end_of_day(start))
    for day in [d for d in _all_landing_days(spark, lake) if start < d <= through]:
        runs.run_daily(spark, lake, previous, day, end_of_day(day))
        previous = day
    deliveries.filter(held_back).select(*DELIVERY_FEED.columns).write.mode("append").parquet(
        day_dir(lake.delivery_landing, grown_day)
    )
    runs.rerun_from(spark, lake, grown_day, through, end_of_day)
    return lake.read(spark, runs.USER_REPORT, through)


# Reference SQL (DuckDB) for the jobs above.


def _d(day: _dt.date) -> str:
    return f"DATE '{day.isoformat()}'"


def _ts(value: _dt.datetime) -> str:
    return f"TIMESTAMPTZ '{value.isoformat()}'"


_A, _B, _RA, _RB = _d(BATCH_AFTER), _d(BATCH_THROUGH), _ts(RUN_TS_AFTER), _ts(RUN_TS_THROUGH)

LAND_DELIVERY_BATCHES_SQL = "SELECT landing_date, count(*) AS num_rows FROM parcel_deliveries GROUP BY 1"
LAND_CONSENT_BATCHES_SQL = "SELECT landing_date, count(*) AS num_rows FROM consent_events GROUP BY 1"

COMPACT_BRONZE_PARTITIONS_SQL = (
    "SELECT user_id, parcel_locker_id, timestamp, landing_date AS ingest_date FROM parcel_deliveries"
)

RUN_INIT_SQL = USER_REPORT_SQL
RUN_DAILY_SQL = report_as_of_sql(BATCH_THROUGH)
DAILY_USER_REPORT_SQL = RUN_DAILY_SQL
DAILY_FOLD_REPORT_SQL = USER_REPORT_SQL
BACKFILL_RERUN_SQL = RUN_DAILY_SQL

DAILY_CONSENT_HISTORY_SQL = INIT_CONSENT_HISTORY_SQL.replace(feed_ctes(), feed_ctes(BATCH_THROUGH))

BATCH_CTES_SQL = f"""
, fa AS (
  SELECT user_id, parcel_locker_id AS locker, timestamp AS ts
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp, parcel_locker_id) AS rn
        FROM d WHERE landing_date <= {_A}) WHERE rn = 1
), moved AS (
  SELECT f.user_id, fa.user_id IS NULL AS is_new,
         fa.user_id IS NULL OR fa.ts <> f.timestamp OR fa.locker <> f.parcel_locker_id AS changed
  FROM firsts f LEFT JOIN fa ON fa.user_id = f.user_id
), consent_batch AS (SELECT DISTINCT user_id FROM c WHERE landing_date > {_A})
"""

_WITH_BATCH = "WITH" + feed_ctes(BATCH_THROUGH) + BATCH_CTES_SQL

DAILY_FIRST_DELIVERY_SQL = (
    _WITH_BATCH
    + f"""SELECT f.user_id, f.parcel_locker_id AS id_parcel_locker_first_used, f.day AS date_first_received_parcel,
       f.timestamp AS timestamp_first_received_parcel,
       CASE WHEN m.is_new THEN 'append' WHEN m.changed THEN 'update' ELSE 'init' END AS changed_method,
       CASE WHEN m.changed THEN {_RB} ELSE {_RA} END AS changed_timestamp
FROM firsts f JOIN moved m ON m.user_id = f.user_id"""
)

DAILY_LOCKER_USAGE_SQL = (
    _WITH_BATCH
    + f"""SELECT user_id, parcel_locker_id, count(*) AS count,
       CASE WHEN count(*) FILTER (WHERE landing_date <= {_A}) = 0 THEN 'append'
            WHEN count(*) FILTER (WHERE landing_date > {_A}) > 0 THEN 'update' ELSE 'init' END AS changed_method,
       CASE WHEN count(*) FILTER (WHERE landing_date > {_A}) > 0 THEN {_RB} ELSE {_RA} END AS changed_timestamp
FROM d GROUP BY user_id, parcel_locker_id"""
)

DAILY_CONSENT_AT_FIRST_SQL = (
    _WITH_BATCH
    + f"""SELECT a.user_id, coalesce(a.marketing_consent, false) AS if_marketing_consent_when_first_parcel,
       a.start_timestamp, a.end_timestamp, a.day AS date_first_received_parcel,
       CASE WHEN m.is_new THEN 'append' WHEN m.changed OR b.user_id IS NOT NULL THEN 'update' ELSE 'init' END
         AS changed_method,
       CASE WHEN m.changed OR b.user_id IS NOT NULL THEN {_RB} ELSE {_RA} END AS changed_timestamp
FROM at_first a JOIN moved m ON m.user_id = a.user_id LEFT JOIN consent_batch b ON b.user_id = a.user_id"""
)

CORRECT_KNOWN_FIRST_DELIVERIES_SQL = (
    "WITH"
    + feed_ctes(_dt.date(2025, 2, 2))
    + """, known AS (
  SELECT user_id, min((timestamp, parcel_locker_id)) AS old FROM d WHERE landing_date <= DATE '2025-01-26' GROUP BY 1
)
SELECT f.user_id, f.parcel_locker_id AS id_parcel_locker_first_used, f.day AS date_first_received_parcel,
       f.timestamp AS timestamp_first_received_parcel,
       CASE WHEN (f.timestamp, f.parcel_locker_id) < k.old THEN 'update' ELSE 'init' END AS changed_method,
       CASE WHEN (f.timestamp, f.parcel_locker_id) < k.old THEN TIMESTAMPTZ '2025-02-02 23:59:59+00'
            ELSE TIMESTAMPTZ '2025-01-26 23:59:59+00' END AS changed_timestamp
FROM firsts f JOIN known k ON k.user_id = f.user_id"""
)

CHANGED_SILVER_ROWS_SQL = f"SELECT * FROM ({DAILY_FIRST_DELIVERY_SQL}) WHERE changed_method IN ('update', 'append')"
UNTOUCHED_SINCE_INIT_SQL = f"SELECT * FROM ({DAILY_LOCKER_USAGE_SQL}) WHERE changed_method = 'init'"
DELETE_APPENDED_CONSENT_ROWS_SQL = (
    f"SELECT * FROM ({DAILY_CONSENT_AT_FIRST_SQL}) WHERE changed_method IS DISTINCT FROM 'append'"
)

UPDATED_OR_NEW_ROWS_AS_CODED_SQL = f"""
WITH p AS (
  SELECT user_id, parcel_locker_id, min(landing_date) AS first_land, max(landing_date) AS last_land
  FROM parcel_deliveries
  WHERE user_id IS NOT NULL AND parcel_locker_id IS NOT NULL AND timestamp IS NOT NULL AND landing_date <= {_B}
  GROUP BY 1, 2
)
SELECT DISTINCT user_id FROM p
WHERE last_land > {_A} AND (first_land < last_land OR last_land = {_B})
"""


def _report_by_day_sql() -> str:
    """The report as of every landing day, keyed by ``snap``, in one statement."""
    return """
days AS (SELECT DISTINCT landing_date AS snap FROM parcel_deliveries
         UNION SELECT DISTINCT landing_date FROM consent_events),
d AS (SELECT s.snap, p.user_id, p.parcel_locker_id, p.timestamp FROM parcel_deliveries p JOIN days s ON p.landing_date <= s.snap
      WHERE p.user_id IS NOT NULL AND p.parcel_locker_id IS NOT NULL AND p.timestamp IS NOT NULL),
c AS (SELECT s.snap, e.user_id, e.marketing_consent, e.timestamp FROM consent_events e JOIN days s ON e.landing_date <= s.snap
      WHERE e.user_id IS NOT NULL AND e.marketing_consent IS NOT NULL AND e.timestamp IS NOT NULL),
firsts AS (
  SELECT snap, user_id, parcel_locker_id, timestamp, CAST(timezone('UTC', timestamp) AS DATE) AS day
  FROM (SELECT *, row_number() OVER (PARTITION BY snap, user_id ORDER BY timestamp, parcel_locker_id) AS rn FROM d)
  WHERE rn = 1
),
counts AS (SELECT snap, user_id, parcel_locker_id, count(*) AS n FROM d GROUP BY 1, 2, 3),
top2 AS (
  SELECT snap, user_id, max(CASE WHEN rn = 1 THEN parcel_locker_id END) AS pl1,
                        max(CASE WHEN rn = 2 THEN parcel_locker_id END) AS pl2
  FROM (SELECT *, row_number() OVER (PARTITION BY snap, user_id ORDER BY n DESC, parcel_locker_id) AS rn FROM counts)
  GROUP BY 1, 2
),
hist AS (
  SELECT snap, user_id, marketing_consent, timestamp AS t0,
         lead(timestamp) OVER (PARTITION BY snap, user_id ORDER BY timestamp, marketing_consent DESC) AS t1
  FROM c
),
cohorts AS (SELECT snap, day, count(*) AS size FROM firsts GROUP BY 1, 2),
report AS (
  SELECT f.snap, f.user_id, f.parcel_locker_id AS id_parcel_locker_first_used, f.day AS date_first_received_parcel,
         t.pl1 AS most_frequent_pl, t.pl2 AS second_most_frequent_pl,
         coalesce(h.marketing_consent, false) AS if_marketing_consent_when_first_parcel,
         k.size AS num_users_when_first_parcel,
         coalesce(n.marketing_consent, false) AS if_marketing_consent_when_reporting
  FROM firsts f JOIN top2 t ON t.snap = f.snap AND t.user_id = f.user_id
  JOIN cohorts k ON k.snap = f.snap AND k.day = f.day
  LEFT JOIN hist h ON h.snap = f.snap AND h.user_id = f.user_id AND h.t0 <= f.timestamp
       AND (h.t1 IS NULL OR f.timestamp < h.t1)
  LEFT JOIN hist n ON n.snap = f.snap AND n.user_id = f.user_id AND n.t1 IS NULL
),
ordered AS (SELECT snap, lag(snap) OVER (ORDER BY snap) AS prev FROM days)
"""


REPORT_CHANGE_FEED_SQL = (
    "WITH"
    + _report_by_day_sql()
    + """SELECT r.snap AS snapshot_date, r.user_id, r.id_parcel_locker_first_used, r.date_first_received_parcel,
       r.most_frequent_pl, r.second_most_frequent_pl, r.if_marketing_consent_when_first_parcel,
       r.num_users_when_first_parcel, r.if_marketing_consent_when_reporting,
       CASE WHEN p.user_id IS NULL THEN 'append' ELSE 'update' END AS change_kind
FROM report r JOIN ordered o ON o.snap = r.snap
LEFT JOIN report p ON p.snap = o.prev AND p.user_id = r.user_id
WHERE p.user_id IS NULL
   OR (r.id_parcel_locker_first_used, r.date_first_received_parcel, r.most_frequent_pl, r.second_most_frequent_pl,
       r.if_marketing_consent_when_first_parcel, r.num_users_when_first_parcel, r.if_marketing_consent_when_reporting)
      IS DISTINCT FROM
      (p.id_parcel_locker_first_used, p.date_first_received_parcel, p.most_frequent_pl, p.second_most_frequent_pl,
       p.if_marketing_consent_when_first_parcel, p.num_users_when_first_parcel, p.if_marketing_consent_when_reporting)"""
)
