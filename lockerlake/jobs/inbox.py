"""Jobs over the inbox JSON lines: parsing, quarantine and the combined bronze view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockerlake.functions.columns import utc_date
from lockerlake.plans.storage import new_run_dir, write_parquet
from lockerlake.sources.feeds import CONSENT_LINES, DELIVERY_LINES, read_consents, read_deliveries, read_table
from lockerlake.sources.inbox import CONSENT_RECORD, DELIVERY_RECORD, invalid_lines, valid_records

_WHERE = ["file_name", "line_no"]


def parse_delivery_json(spark, data_dir) -> DataFrame:
    """Valid delivery lines as records, with the file and line they came from."""
    return valid_records(read_table(spark, data_dir, DELIVERY_LINES), DELIVERY_RECORD, _WHERE)


def parse_consent_json(spark, data_dir) -> DataFrame:
    """Valid consent lines as records, with the file and line they came from."""
    return valid_records(read_table(spark, data_dir, CONSENT_LINES), CONSENT_RECORD, _WHERE)


def json_line_quarantine(spark, data_dir, quarantine_dir: str | None = None) -> DataFrame:
    """Write the non-blank lines of both inboxes that are not valid records to a quarantine table."""
    bad = invalid_lines(read_table(spark, data_dir, DELIVERY_LINES), DELIVERY_RECORD, _WHERE).unionByName(
        invalid_lines(read_table(spark, data_dir, CONSENT_LINES), CONSENT_RECORD, _WHERE)
    )
    target = quarantine_dir or new_run_dir(spark, "quarantine-json-lines")
    write_parquet(bad, target, partition_by=["feed"])
    return spark.read.schema(bad.schema).parquet(target).select("feed", "file_name", "line_no", "line")


def unified_delivery_bronze(spark, data_dir) -> DataFrame:
    """Batch-landed and streamed deliveries in one relation, marked by how they arrived."""
    batch = read_deliveries(spark, data_dir).select(
        "user_id", "parcel_locker_id", F.col("timestamp").alias("event_ts"), F.lit("batch").alias("arrival")
    )
    stream = valid_records(read_table(spark, data_dir, DELIVERY_LINES), DELIVERY_RECORD).select(
        "user_id", "parcel_locker_id", F.col("delivery_timestamp").alias("event_ts"), F.lit("stream").alias("arrival")
    )
    both = batch.unionByName(stream)
    return both.select("user_id", "parcel_locker_id", "event_ts", utc_date("event_ts").alias("event_date"), "arrival")


def unified_consent_bronze(spark, data_dir) -> DataFrame:
    """Batch-landed and streamed consent changes in one relation, marked by how they arrived."""
    batch = read_consents(spark, data_dir).select(
        "user_id", "marketing_consent", F.col("timestamp").alias("event_ts"), F.lit("batch").alias("arrival")
    )
    stream = valid_records(read_table(spark, data_dir, CONSENT_LINES), CONSENT_RECORD).select(
        "user_id", "marketing_consent", F.col("consent_timestamp").alias("event_ts"), F.lit("stream").alias("arrival")
    )
    both = batch.unionByName(stream)
    return both.select("user_id", "marketing_consent", "event_ts", utc_date("event_ts").alias("event_date"), "arrival")


# Reference SQL (DuckDB). A line is checked with DuckDB's own JSON functions.

_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})$"


def _lines_sql(table: str, a: str, b: str, ts: str, b_type: str) -> str:
    """Lines of ``table`` with validity and parsed fields ``a`` (string), ``b`` and ``ts``."""
    return f"""
SELECT file_name, line_no, line, ok AND obj AND ta IN ('VARCHAR', 'NULL', 'ABSENT')
          AND tb IN ('{b_type}', 'NULL', 'ABSENT')
          AND (tt IN ('NULL', 'ABSENT') OR (tt = 'VARCHAR' AND regexp_full_match(vt, '{_ISO}'))) AS is_valid,
       CASE WHEN ta = 'VARCHAR' THEN va END AS {a},
       CASE WHEN tb = '{b_type}' THEN vb END AS {b},
       CASE WHEN tt = 'VARCHAR' THEN CAST(vt AS TIMESTAMPTZ) END AS {ts}
FROM (
  SELECT *, coalesce(CASE WHEN ok THEN json_type(line) = 'OBJECT' END, false) AS obj,
         CASE WHEN ok THEN coalesce(json_type(line, '$.{a}'), 'ABSENT') END AS ta,
         CASE WHEN ok THEN coalesce(json_type(line, '$.{b}'), 'ABSENT') END AS tb,
         CASE WHEN ok THEN coalesce(json_type(line, '$.{ts}'), 'ABSENT') END AS tt,
         CASE WHEN ok THEN json_extract_string(line, '$.{a}') END AS va,
         CASE WHEN ok THEN json_extract_string(line, '$.{b}') END AS vb,
         CASE WHEN ok THEN json_extract_string(line, '$.{ts}') END AS vt
  FROM (SELECT *, json_valid(line) AS ok FROM {table} WHERE trim(line) <> '')
)"""


DELIVERY_LINES_SQL = _lines_sql("delivery_json_lines", "user_id", "parcel_locker_id", "delivery_timestamp", "VARCHAR")
CONSENT_LINES_SQL = _lines_sql("consent_json_lines", "user_id", "marketing_consent", "consent_timestamp", "BOOLEAN")

PARSE_DELIVERY_JSON_SQL = f"""
SELECT file_name, line_no, user_id, parcel_locker_id, delivery_timestamp
FROM ({DELIVERY_LINES_SQL}) WHERE is_valid
"""

PARSE_CONSENT_JSON_SQL = f"""
SELECT file_name, line_no, user_id, CAST(marketing_consent AS BOOLEAN) AS marketing_consent, consent_timestamp
FROM ({CONSENT_LINES_SQL}) WHERE is_valid
"""

JSON_LINE_QUARANTINE_SQL = f"""
SELECT 'deliveries' AS feed, file_name, line_no, line FROM ({DELIVERY_LINES_SQL}) WHERE NOT is_valid
UNION ALL
SELECT 'consents', file_name, line_no, line FROM ({CONSENT_LINES_SQL}) WHERE NOT is_valid
"""

UNIFIED_DELIVERY_BRONZE_SQL = f"""
SELECT user_id, parcel_locker_id, timestamp AS event_ts, CAST(timezone('UTC', timestamp) AS DATE) AS event_date,
       'batch' AS arrival
FROM parcel_deliveries
UNION ALL
SELECT user_id, parcel_locker_id, delivery_timestamp, CAST(timezone('UTC', delivery_timestamp) AS DATE), 'stream'
FROM ({DELIVERY_LINES_SQL}) WHERE is_valid
"""

UNIFIED_CONSENT_BRONZE_SQL = f"""
SELECT user_id, marketing_consent, timestamp AS event_ts, CAST(timezone('UTC', timestamp) AS DATE) AS event_date,
       'batch' AS arrival
FROM consent_events
UNION ALL
SELECT user_id, CAST(marketing_consent AS BOOLEAN), consent_timestamp,
       CAST(timezone('UTC', consent_timestamp) AS DATE), 'stream'
FROM ({CONSENT_LINES_SQL}) WHERE is_valid
"""
