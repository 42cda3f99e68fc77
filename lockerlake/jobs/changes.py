"""What a daily batch changes: new rows, new users, corrected first deliveries, moved cohorts.

A batch is every row landed in ``(after, through]``; the state it is compared
with is built from the rows landed by ``after``. Each job aggregates the batch
per user before it meets the state, so its cost follows the batch plus one pass
over the per-user state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lockerlake.jobs.params import AS_OF_DAY, BATCH_AFTER, BATCH_THROUGH
from lockerlake.plans import incremental, silver
from lockerlake.sources.feeds import (
    landed_between,
    read_consents,
    read_deliveries,
    valid_consents,
    valid_deliveries,
)


def new_delivery_rows(spark, data_dir, after=BATCH_AFTER, through=BATCH_THROUGH) -> DataFrame:
    """Delivery rows that arrived in the landing-day range, whatever their event time."""
    return landed_between(read_deliveries(spark, data_dir), after, through)


def new_consent_rows(spark, data_dir, after=BATCH_AFTER, through=BATCH_THROUGH) -> DataFrame:
    """Consent rows that arrived in the landing-day range, whatever their event time."""
    return landed_between(read_consents(spark, data_dir), after, through)


def _state_and_batch(spark, data_dir, after, through):
    rows = read_deliveries(spark, data_dir)
    state = silver.first_deliveries(valid_deliveries(rows, after))
    batch = valid_deliveries(landed_between(rows, after, through))
    return state, batch


def _changes(spark, data_dir, after, through) -> DataFrame:
    state, batch = _state_and_batch(spark, data_dir, after, through)
    return incremental.first_delivery_changes(state, batch)


def first_delivery_corrections(spark, data_dir, after=BATCH_AFTER, through=BATCH_THROUGH) -> DataFrame:
    """Known users whose batch holds an earlier delivery, with old and new first delivery."""
    return (
        _changes(spark, data_dir, after, through)
        .filter(~F.col("is_new"))
        .select(
            "user_id",
            "old_locker",
            "old_timestamp",
            F.col("id_parcel_locker_first_used").alias("new_locker"),
            F.col("timestamp_first_received_parcel").alias("new_timestamp"),
        )
    )


def cohort_moves(spark, data_dir, after=BATCH_AFTER, through=BATCH_THROUGH) -> DataFrame:
    """Users whose first-delivery date moved to an earlier day."""
    return (
        _changes(spark, data_dir, after, through)
        .filter(~F.col("is_new") & (F.col("date_first_received_parcel") != F.col("old_date")))
        .select("user_id", "old_date", F.col("date_first_received_parcel").alias("new_date"))
    )


def cohort_size_changes(spark, data_dir, after=BATCH_AFTER, through=BATCH_THROUGH) -> DataFrame:
    """First-delivery dates whose cohort size differs between the two cutoffs."""
    state, batch = _state_and_batch(spark, data_dir, after, through)
    return incremental.cohort_size_changes(state, incremental.first_delivery_changes(state, batch))


def new_users_in_batch(spark, data_dir, after=BATCH_AFTER, through=BATCH_THROUGH) -> DataFrame:
    """Users whose first valid delivery arrives in the batch, with that delivery."""
    return (
        _changes(spark, data_dir, after, through)
        .filter(F.col("is_new"))
        .select("user_id", "id_parcel_locker_first_used", "date_first_received_parcel", "timestamp_first_received_parcel")
    )


def users_to_refresh(spark, data_dir, after=BATCH_AFTER, through=BATCH_THROUGH) -> DataFrame:
    """Users whose report row must be recomputed after the batch, with the first reason."""
    rows = read_deliveries(spark, data_dir)
    state = silver.first_deliveries(valid_deliveries(rows, after))
    batch = valid_deliveries(landed_between(rows, after, through))
    consent_batch = valid_consents(landed_between(read_consents(spark, data_dir), after, through))
    changes = incremental.first_delivery_changes(state, batch)
    firsts = silver.first_deliveries(valid_deliveries(rows, through))
    return incremental.users_to_refresh(firsts, changes, batch, consent_batch)


def bronze_as_of(spark, data_dir, day=AS_OF_DAY) -> DataFrame:
    """The deliveries bronze table as it stood after the load of ``day``."""
    rows = read_deliveries(spark, data_dir).filter(F.col("landing_date") <= F.lit(day))
    return rows.select("user_id", "parcel_locker_id", "timestamp", F.col("landing_date").alias("ingest_date"))


def bronze_load_history(spark, data_dir) -> DataFrame:
    """One row per feed and load day: version number, load day and row count.

    The per-day counts are one row per calendar day, so numbering them with a
    window over each feed handles a few hundred rows, whatever the data size.
    """
    loads = (
        read_deliveries(spark, data_dir).select(F.lit("deliveries").alias("feed"), "landing_date")
        .unionByName(read_consents(spark, data_dir).select(F.lit("consents").alias("feed"), "landing_date"))
        .groupBy("feed", F.col("landing_date").alias("ingest_date"))
        .agg(F.count(F.lit(1)).alias("num_rows"))
    )
    version = F.row_number().over(Window.partitionBy("feed").orderBy("ingest_date")) - 1
    return loads.select("feed", "ingest_date", version.cast("bigint").alias("version"), "num_rows")


def _d(day) -> str:
    return f"DATE '{day.isoformat()}'"


_A, _B = _d(BATCH_AFTER), _d(BATCH_THROUGH)

_FIRSTS_AT_SQL = """
valid AS (
  SELECT user_id, parcel_locker_id, timestamp, landing_date FROM parcel_deliveries
  WHERE user_id IS NOT NULL AND parcel_locker_id IS NOT NULL AND timestamp IS NOT NULL
), fa AS (
  SELECT user_id, parcel_locker_id AS locker, timestamp AS ts, CAST(timezone('UTC', timestamp) AS DATE) AS day
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp, parcel_locker_id) rn
        FROM valid WHERE landing_date <= {a}) WHERE rn = 1
), fb AS (
  SELECT user_id, parcel_locker_id AS locker, timestamp AS ts, CAST(timezone('UTC', timestamp) AS DATE) AS day
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp, parcel_locker_id) rn
        FROM valid WHERE landing_date <= {b}) WHERE rn = 1
)
""".format(a=_A, b=_B)

NEW_DELIVERY_ROWS_SQL = f"SELECT * FROM parcel_deliveries WHERE landing_date > {_A} AND landing_date <= {_B}"

NEW_CONSENT_ROWS_SQL = f"SELECT * FROM consent_events WHERE landing_date > {_A} AND landing_date <= {_B}"

FIRST_DELIVERY_CORRECTIONS_SQL = f"""
WITH {_FIRSTS_AT_SQL}
SELECT fa.user_id, fa.locker AS old_locker, fa.ts AS old_timestamp, fb.locker AS new_locker, fb.ts AS new_timestamp
FROM fa JOIN fb USING (user_id) WHERE fa.ts <> fb.ts OR fa.locker <> fb.locker
"""

COHORT_MOVES_SQL = f"""
WITH {_FIRSTS_AT_SQL}
SELECT fa.user_id, fa.day AS old_date, fb.day AS new_date FROM fa JOIN fb USING (user_id) WHERE fa.day <> fb.day
"""

COHORT_SIZE_CHANGES_SQL = f"""
WITH {_FIRSTS_AT_SQL},
sa AS (SELECT day, count(*) AS n FROM fa GROUP BY day),
sb AS (SELECT day, count(*) AS n FROM fb GROUP BY day)
SELECT coalesce(sa.day, sb.day) AS date_first_received_parcel, coalesce(sa.n, 0) AS old_size, coalesce(sb.n, 0) AS new_size
FROM sa FULL JOIN sb ON sa.day = sb.day WHERE coalesce(sa.n, 0) <> coalesce(sb.n, 0)
"""

NEW_USERS_IN_BATCH_SQL = f"""
WITH {_FIRSTS_AT_SQL}
SELECT user_id, locker AS id_parcel_locker_first_used, day AS date_first_received_parcel,
       ts AS timestamp_first_received_parcel
FROM fb WHERE user_id NOT IN (SELECT user_id FROM fa)
"""

USERS_TO_REFRESH_SQL = f"""
WITH {_FIRSTS_AT_SQL},
changed AS (
  SELECT fb.user_id, fa.day AS old_day, fb.day AS new_day FROM fb LEFT JOIN fa USING (user_id)
  WHERE fa.user_id IS NULL OR fa.ts <> fb.ts OR fa.locker <> fb.locker
), days AS (SELECT old_day AS day FROM changed WHERE old_day IS NOT NULL UNION SELECT new_day FROM changed),
reasons AS (
  SELECT user_id, 1 AS reason FROM valid WHERE landing_date > {_A} AND landing_date <= {_B}
  UNION ALL
  SELECT user_id, 2 FROM consent_events
  WHERE user_id IS NOT NULL AND marketing_consent IS NOT NULL AND timestamp IS NOT NULL
    AND landing_date > {_A} AND landing_date <= {_B}
  UNION ALL
  SELECT fb.user_id, 3 FROM fb LEFT JOIN fa USING (user_id)
  WHERE fb.day IN (SELECT day FROM days) OR fa.day IN (SELECT day FROM days)
)
SELECT user_id, CAST(min(reason) AS INT) AS reason FROM reasons
WHERE user_id IN (SELECT user_id FROM fb) GROUP BY user_id
"""

BRONZE_AS_OF_SQL = f"""
SELECT user_id, parcel_locker_id, timestamp, landing_date AS ingest_date FROM parcel_deliveries
WHERE landing_date <= {_d(AS_OF_DAY)}
"""

BRONZE_LOAD_HISTORY_SQL = """
SELECT feed, ingest_date, row_number() OVER (PARTITION BY feed ORDER BY ingest_date) - 1 AS version, num_rows
FROM (
  SELECT 'deliveries' AS feed, landing_date AS ingest_date, count(*) AS num_rows FROM parcel_deliveries GROUP BY 2
  UNION ALL
  SELECT 'consents', landing_date, count(*) FROM consent_events GROUP BY 2
)
"""
