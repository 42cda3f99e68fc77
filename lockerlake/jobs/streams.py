"""Streaming jobs: the inbox is filled in waves and each stream is restarted between them.

Files appear in the order they landed: the lines table is split at two
``landed_at`` cut points into three waves, each wave's files are written into
the inbox, and the stream is run to drain what is there. Every restart resumes
from the checkpoint, so the final tables show each file taken exactly once.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockerlake.jobs.inbox import CONSENT_LINES_SQL, DELIVERY_LINES_SQL
from lockerlake.jobs.report import FEED_CTES_SQL
from lockerlake.plans.storage import new_run_dir
from lockerlake.sources.feeds import CONSENT_LINES, DELIVERY_LINES, read_table
from lockerlake.sources.inbox import CONSENT_RECORD, DELIVERY_RECORD, RecordSpec
from lockerlake.streaming import stateful
from lockerlake.streaming.inbox_stream import VersionedTable, read_bronze_stream_table, stream_to_bronze, write_inbox_files

WAVES = 3


def _waves(lines: DataFrame) -> list[DataFrame]:
    """The lines split into ``WAVES`` groups of whole files, in ``landed_at`` order."""
    seconds = F.unix_seconds("landed_at")
    cuts = [i / WAVES for i in range(1, WAVES)]
    row = lines.select(F.percentile_approx(seconds, cuts, 10_000).alias("cuts")).first()
    bounds = list(row.cuts) if row and row.cuts else []
    waves, lower = [], None
    for upper in bounds + [None]:
        cond = F.lit(True)
        if lower is not None:
            cond = cond & (seconds > F.lit(lower))
        if upper is not None:
            cond = cond & (seconds <= F.lit(upper))
        waves.append(lines.filter(cond))
        lower = upper
    return waves


def replay_inbox(spark: SparkSession, lines: DataFrame, inbox: str, drain: Callable[[], None]) -> None:
    """Write the inbox wave by wave, draining the streams after each wave."""
    for wave in _waves(lines):
        write_inbox_files(wave, inbox)
        drain()


def _stream_files(spark, data_dir, table_name: str, spec: RecordSpec, name: str) -> DataFrame:
    root = new_run_dir(spark, name)
    inbox, table, quarantine, checkpoints = (f"{root}/{p}" for p in ("inbox", "bronze", "quarantine", "checkpoints"))
    lines = read_table(spark, data_dir, table_name)
    replay_inbox(spark, lines, inbox, lambda: stream_to_bronze(spark, inbox, spec, table, quarantine, checkpoints))
    return read_bronze_stream_table(spark, table, spec)


def stream_delivery_files(spark, data_dir) -> DataFrame:
    """Delivery inbox files streamed into the month-partitioned bronze table."""
    return _stream_files(spark, data_dir, DELIVERY_LINES, DELIVERY_RECORD, "stream-deliveries")


def stream_consent_files(spark, data_dir) -> DataFrame:
    """Consent inbox files streamed into the month-partitioned bronze table."""
    return _stream_files(spark, data_dir, CONSENT_LINES, CONSENT_RECORD, "stream-consents")


def streaming_first_delivery(spark, data_dir) -> DataFrame:
    """Each user's first delivery, kept from the delivery stream."""
    root = new_run_dir(spark, "streaming-first-delivery")
    table = VersionedTable(f"{root}/first_delivery", stateful.FIRST_DELIVERY_SCHEMA)
    inbox = f"{root}/inbox"
    lines = read_table(spark, data_dir, DELIVERY_LINES)
    replay_inbox(spark, lines, inbox, lambda: stateful.maintain_first_delivery(spark, inbox, table, f"{root}/checkpoint"))
    return table.read(spark)


def streaming_locker_usage(spark, data_dir) -> DataFrame:
    """Delivery counts per user and locker, kept from the delivery stream."""
    root = new_run_dir(spark, "streaming-locker-usage")
    table = VersionedTable(f"{root}/locker_usage", stateful.USAGE_SCHEMA)
    inbox = f"{root}/inbox"
    lines = read_table(spark, data_dir, DELIVERY_LINES)
    replay_inbox(spark, lines, inbox, lambda: stateful.maintain_locker_usage(spark, inbox, table, f"{root}/checkpoint"))
    return table.read(spark)


def streaming_user_report(spark, data_dir) -> DataFrame:
    """The per-user report kept current from both inbox streams.

    After each drain of both inboxes the report is rebuilt from the streamed
    silver tables and written as the next version of the report table.
    """
    root = new_run_dir(spark, "streaming-report")
    firsts = VersionedTable(f"{root}/first_delivery", stateful.FIRST_DELIVERY_SCHEMA)
    usage = VersionedTable(f"{root}/locker_usage", stateful.USAGE_SCHEMA)
    history = VersionedTable(f"{root}/consent_history", stateful.HISTORY_SCHEMA)
    report = VersionedTable(f"{root}/user_report", stateful.REPORT_SCHEMA)
    delivery_inbox, consent_inbox = f"{root}/inbox/deliveries", f"{root}/inbox/consents"
    # One inbox may have fewer waves than the other; every wave is drained.
    waves = zip_longest(_waves(read_table(spark, data_dir, DELIVERY_LINES)), _waves(read_table(spark, data_dir, CONSENT_LINES)))
    for n, (delivery_wave, consent_wave) in enumerate(waves):
        for wave, inbox in ((delivery_wave, delivery_inbox), (consent_wave, consent_inbox)):
            if wave is not None:
                write_inbox_files(wave, inbox)
        stateful.maintain_first_delivery(spark, delivery_inbox, firsts, f"{root}/checkpoints/first_delivery")
        stateful.maintain_locker_usage(spark, delivery_inbox, usage, f"{root}/checkpoints/locker_usage")
        stateful.maintain_consent_history(spark, consent_inbox, history, f"{root}/checkpoints/consent_history")
        current = stateful.report_from_streamed(spark, firsts.read(spark), usage.read(spark), history.read(spark))
        report.write(current, n)
    return report.read(spark)


def streaming_consent_at_each_delivery(spark, data_dir) -> DataFrame:
    """Every streamed delivery with the consent in force then, kept current from both inboxes.

    Files arrive in waves, and the stream is restarted after each.
    """
    root = new_run_dir(spark, "streaming-consent")
    changes = VersionedTable(f"{root}/consent_changes", stateful.CHANGE_SCHEMA)
    found = VersionedTable(f"{root}/consent_at_each_delivery", stateful.CONSENT_THEN_SCHEMA)
    inboxes = f"{root}/inbox/deliveries", f"{root}/inbox/consents"
    waves = zip_longest(*[_waves(read_table(spark, data_dir, name)) for name in (DELIVERY_LINES, CONSENT_LINES)])
    for wave in waves:
        for lines, inbox in zip(wave, inboxes):
            if lines is not None:
                write_inbox_files(lines, inbox)
        stateful.maintain_consent_at_each_delivery(spark, *inboxes, changes, found, f"{root}/checkpoint")
    return found.read(spark).withColumnRenamed("timestamp", "delivery_timestamp")


# Reference SQL (DuckDB).

STREAM_DELIVERY_FILES_SQL = f"""
SELECT user_id, parcel_locker_id, delivery_timestamp, CAST(timezone('UTC', delivery_timestamp) AS DATE) AS delivery_date,
       strftime(CAST(timezone('UTC', delivery_timestamp) AS DATE), '%Y%m') AS year_month
FROM ({DELIVERY_LINES_SQL}) WHERE is_valid
"""

STREAM_CONSENT_FILES_SQL = f"""
SELECT user_id, CAST(marketing_consent AS BOOLEAN) AS marketing_consent, consent_timestamp,
       CAST(timezone('UTC', consent_timestamp) AS DATE) AS consent_date,
       strftime(CAST(timezone('UTC', consent_timestamp) AS DATE), '%Y%m') AS year_month
FROM ({CONSENT_LINES_SQL}) WHERE is_valid
"""

_STREAM_FEED_CTES = FEED_CTES_SQL.format(
    deliveries=f"""SELECT user_id, parcel_locker_id, delivery_timestamp AS timestamp FROM ({DELIVERY_LINES_SQL})
      WHERE is_valid AND user_id IS NOT NULL AND parcel_locker_id IS NOT NULL AND delivery_timestamp IS NOT NULL""",
    consents=f"""SELECT user_id, CAST(marketing_consent AS BOOLEAN) AS marketing_consent, consent_timestamp AS timestamp
      FROM ({CONSENT_LINES_SQL})
      WHERE is_valid AND user_id IS NOT NULL AND marketing_consent IS NOT NULL AND consent_timestamp IS NOT NULL""",
)

STREAMING_FIRST_DELIVERY_SQL = (
    "WITH"
    + _STREAM_FEED_CTES
    + """SELECT user_id, parcel_locker_id AS id_parcel_locker_first_used, day AS date_first_received_parcel,
       timestamp AS timestamp_first_received_parcel FROM firsts"""
)

STREAMING_LOCKER_USAGE_SQL = "WITH" + _STREAM_FEED_CTES + "SELECT user_id, parcel_locker_id, n AS count FROM counts"

STREAMING_USER_REPORT_SQL = "WITH" + _STREAM_FEED_CTES + "SELECT * FROM report"

STREAMING_CONSENT_AT_EACH_DELIVERY_SQL = (
    "WITH"
    + _STREAM_FEED_CTES
    + """SELECT d.user_id, d.parcel_locker_id, d.timestamp AS delivery_timestamp, h.marketing_consent AS consent_then,
       h.start_timestamp AS version_start
FROM d LEFT JOIN hist h
  ON h.user_id = d.user_id AND h.start_timestamp <= d.timestamp
 AND (h.end_timestamp IS NULL OR d.timestamp < h.end_timestamp)"""
)
