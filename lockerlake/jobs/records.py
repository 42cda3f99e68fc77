"""What was known about users, and when: consent as known on any day, and each user's own records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lockerlake.functions.columns import utc_date
from lockerlake.jobs.inbox import CONSENT_LINES_SQL, DELIVERY_LINES_SQL
from lockerlake.jobs.report import VALID_CONSENTS_SQL
from lockerlake.operators.bitemporal import known_versions
from lockerlake.operators.ordered import number_in_order
from lockerlake.sources.feeds import CONSENT_LINES, DELIVERY_LINES, consent_is_valid, read_consents, read_deliveries, read_table
from lockerlake.sources.inbox import CONSENT_RECORD, DELIVERY_RECORD, valid_records


def known_consent(consents: DataFrame) -> DataFrame:
    """Every consent version that was ever known, from rows with their ``landing_date``.

    The consent at instant t as known on day d is the row with
    ``valid_from <= t < valid_to`` and ``known_from <= d < known_to``.
    """
    return known_versions(consents.filter(consent_is_valid()), "user_id", "timestamp", "marketing_consent", "landing_date")


def bitemporal_consent_history(spark, data_dir) -> DataFrame:
    """Which consent a user had given at any instant, as known on any landing day."""
    return known_consent(read_consents(spark, data_dir))


def wrongly_open(versions: DataFrame) -> DataFrame:
    """Runs of days on which a user counted as consenting but had withdrawn: ``first_day, last_day, days``.

    A day is judged by its end. Both what was known and what was true are
    intervals of days; a sweep over their ends finds where they contradict.
    """
    start, end = utc_date("valid_from"), utc_date("valid_to")
    seen = versions.filter("marketing_consent").select(
        "user_id", F.greatest(start, "known_from").alias("start"), F.least(end, "known_to").alias("end"), F.lit(1).alias("seen"), F.lit(0).alias("gone")
    )
    true = versions.filter("known_to IS NULL AND NOT marketing_consent").select(
        "user_id", start.alias("start"), end.alias("end"), F.lit(0).alias("seen"), F.lit(1).alias("gone")
    )
    spans = seen.unionByName(true).filter("`end` IS NULL OR start < `end`")
    opened = spans.select("user_id", F.col("start").alias("day"), "seen", "gone")
    closed = spans.filter("`end` IS NOT NULL").select("user_id", F.col("end").alias("day"), (-F.col("seen")).alias("seen"), (-F.col("gone")).alias("gone"))
    # One row per user and day on which something changes.
    steps = opened.unionByName(closed).groupBy("user_id", "day").agg(F.sum("seen").alias("seen"), F.sum("gone").alias("gone"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    wrong = (F.sum("seen").over(by_day) > 0) & (F.sum("gone").over(by_day) > 0)
    steps = steps.select("user_id", "day", F.lead("day").over(by_day).alias("until"), wrong.alias("wrong"))
    runs = steps.withColumn("run", F.count_if(~F.col("wrong")).over(by_day)).filter("wrong").groupBy("user_id", "run")
    runs = runs.agg(F.min("day").alias("first_day"), F.date_sub(F.max("until"), 1).alias("last_day"))
    return runs.select("user_id", "first_day", "last_day", (F.datediff("last_day", "first_day") + 1).alias("days"))


def missed_withdrawals(spark, data_dir) -> DataFrame:
    """Days on which users counted as open to marketing although their withdrawal only landed later."""
    return wrongly_open(known_consent(read_consents(spark, data_dir)))


def user_data_export(spark, data_dir) -> DataFrame:
    """Every record stored about each user, from both feeds and both ways of arrival, numbered in order."""

    def records(rows: DataFrame, kind: str, arrival: str, value: str, instant: str, landed) -> DataFrame:
        return rows.filter("user_id IS NOT NULL").select(
            "user_id",
            F.lit(kind).alias("kind"),
            F.lit(arrival).alias("arrival"),
            F.col(instant).alias("event_ts"),
            F.col(value).cast("string").alias("value"),
            landed.alias("landed_on"),
        )

    landed_at = utc_date("landed_at")
    lines = [
        valid_records(read_table(spark, data_dir, name), spec, ["landed_at"])
        for name, spec in ((DELIVERY_LINES, DELIVERY_RECORD), (CONSENT_LINES, CONSENT_RECORD))
    ]
    everything = (
        records(read_deliveries(spark, data_dir), "delivery", "batch", "parcel_locker_id", "timestamp", F.col("landing_date"))
        .unionByName(records(read_consents(spark, data_dir), "consent", "batch", "marketing_consent", "timestamp", F.col("landing_date")))
        .unionByName(records(lines[0], "delivery", "stream", "parcel_locker_id", "delivery_timestamp", landed_at))
        .unionByName(records(lines[1], "consent", "stream", "marketing_consent", "consent_timestamp", landed_at))
    )
    order = [F.col(c).asc_nulls_last() for c in ("kind", "arrival", "landed_on", "value")]
    numbered = number_in_order(everything, "user_id", "event_ts", order, "record_no")
    return numbered.select("user_id", "record_no", "kind", "arrival", "event_ts", "value", "landed_on")


# Reference SQL (DuckDB), by brute force over users and days.

BITEMPORAL_CONSENT_HISTORY_SQL = f"""
WITH c AS ({VALID_CONSENTS_SQL.format(cut="").strip()}),
e AS (SELECT user_id, timestamp AS ts, min(landing_date) AS known,
             min(landing_date) FILTER (WHERE NOT marketing_consent) AS refused FROM c GROUP BY 1, 2),
days AS (SELECT DISTINCT user_id, landing_date AS day FROM c),
state AS (
  SELECT e.user_id, e.ts, days.day, coalesce(e.refused > days.day, true) AS value, min(n.ts) AS until
  FROM e JOIN days ON days.user_id = e.user_id AND days.day >= e.known
  LEFT JOIN e n ON n.user_id = e.user_id AND n.ts > e.ts AND n.known <= days.day
  GROUP BY ALL
),
marked AS (
  SELECT *, row_number() OVER w = 1 OR value <> lag(value) OVER w OR until IS DISTINCT FROM lag(until) OVER w AS is_new
  FROM state WINDOW w AS (PARTITION BY user_id, ts ORDER BY day)
)
SELECT user_id, value AS marketing_consent, ts AS valid_from, until AS valid_to, day AS known_from,
       lead(day) OVER (PARTITION BY user_id, ts ORDER BY day) AS known_to
FROM marked WHERE is_new
"""

MISSED_WITHDRAWALS_SQL = f"""
WITH c AS ({VALID_CONSENTS_SQL.format(cut="").strip()}),
days AS (
  SELECT user_id, CAST(unnest(generate_series(CAST(least(min(landing_date), min(CAST(timezone('UTC', timestamp) AS DATE))) AS TIMESTAMP),
         CAST(max(landing_date) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM c GROUP BY user_id
),
state AS (
  SELECT d.user_id, d.day, max((c.timestamp, NOT c.marketing_consent)) AS really,
         max((c.timestamp, NOT c.marketing_consent)) FILTER (WHERE c.landing_date <= d.day) AS known
  FROM days d JOIN c ON c.user_id = d.user_id AND CAST(timezone('UTC', c.timestamp) AS DATE) <= d.day GROUP BY 1, 2
),
wrong AS (
  SELECT user_id, day, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS run
  FROM state WHERE really[2] AND NOT known[2]
)
SELECT user_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days FROM wrong GROUP BY user_id, run
"""

USER_DATA_EXPORT_SQL = f"""
WITH r AS (
  SELECT user_id, 'delivery' AS kind, 'batch' AS arrival, timestamp AS event_ts, parcel_locker_id AS value, landing_date AS landed_on
  FROM parcel_deliveries
  UNION ALL SELECT user_id, 'consent', 'batch', timestamp, CAST(marketing_consent AS VARCHAR), landing_date FROM consent_events
  UNION ALL SELECT p.user_id, 'delivery', 'stream', p.delivery_timestamp, p.parcel_locker_id, CAST(timezone('UTC', l.landed_at) AS DATE)
  FROM ({DELIVERY_LINES_SQL}) p JOIN delivery_json_lines l USING (file_name, line_no) WHERE p.is_valid
  UNION ALL SELECT p.user_id, 'consent', 'stream', p.consent_timestamp, p.marketing_consent, CAST(timezone('UTC', l.landed_at) AS DATE)
  FROM ({CONSENT_LINES_SQL}) p JOIN consent_json_lines l USING (file_name, line_no) WHERE p.is_valid
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY event_ts NULLS LAST, kind, arrival, landed_on NULLS LAST, value NULLS LAST)
       AS record_no, kind, arrival, event_ts, value, landed_on
FROM r WHERE user_id IS NOT NULL
"""
