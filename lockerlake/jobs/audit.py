"""Checks of the stored report against a full rebuild, and the report over everything that arrived."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockerlake.jobs.inbox import CONSENT_LINES_SQL, DELIVERY_LINES_SQL, parse_consent_json, parse_delivery_json
from lockerlake.jobs.report import FEED_CTES_SQL, VALID_CONSENTS_SQL, VALID_DELIVERIES_SQL
from lockerlake.plans.report import REPORT_COLUMNS, build_report
from lockerlake.plans.storage import new_run_dir
from lockerlake.sources.feeds import read_consents, read_deliveries, valid_consents, valid_deliveries

MISSED_DAY = _dt.date(2025, 2, 10)


def differences(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """One row per user and report column in which two reports differ, both values as text.

    A user whom one report lacks has NULL in all its columns there.
    """
    values = REPORT_COLUMNS[1:]
    old, new = (df.select("user_id", F.struct(*values).alias(side)) for df, side in ((stored, "old"), (rebuilt, "new")))
    cells = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("old")[c].cast("string").alias("stored_value"),
            F.col("new")[c].cast("string").alias("rebuilt_value"),
        )
        for c in values
    ]
    both = old.join(new, "user_id", "full_outer").select("user_id", F.inline(F.array(*cells)))
    return both.filter(~F.col("stored_value").eqNullSafe(F.col("rebuilt_value")))


def reconcile_report(spark, data_dir, missed=MISSED_DAY) -> DataFrame:
    """Every value that is wrong in a report whose loads of landing day ``missed`` were skipped."""
    deliveries, consents = read_deliveries(spark, data_dir), read_consents(spark, data_dir)
    loaded = ~F.col("landing_date").eqNullSafe(F.lit(missed))
    stored = build_report(valid_deliveries(deliveries.filter(loaded)), valid_consents(consents.filter(loaded)))
    return differences(stored, build_report(valid_deliveries(deliveries), valid_consents(consents)))


def append_records(records: DataFrame, table: str, columns: list[str]) -> None:
    """Insert inbox records into a catalog table by column list; columns not named become NULL.

    ``records`` and ``columns`` include ``file_name`` and ``line_no``. Lines
    that the table already holds are left out, so a repeated call adds nothing.
    """
    spark = records.sparkSession
    known = spark.table(table).filter("file_name IS NOT NULL").select("file_name", "line_no")
    names = ", ".join(columns)
    new = records.join(known, ["file_name", "line_no"], "left_anti").select(*columns)
    spark.sql(f"INSERT INTO {table} ({names}) SELECT {names} FROM {{new}}", new=new)


def full_feed_report(spark, data_dir, database: str | None = None) -> DataFrame:
    """The report over batch rows and inbox records together.

    Both feeds' batch rows are stored as catalog tables, the inbox records are
    appended to them, and the report over the tables is stored and read back.
    """
    database = database or f"lockerlake_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    feeds = {
        "deliveries": (read_deliveries, parse_delivery_json, "parcel_locker_id", "delivery_timestamp"),
        "consents": (read_consents, parse_consent_json, "marketing_consent", "consent_timestamp"),
    }
    for name, (read, parse, value, instant) in feeds.items():
        table = f"{database}.{name}"
        if not spark.catalog.tableExists(table):
            batch = read(spark, data_dir).select("user_id", value, "timestamp", "landing_date")
            places = {"file_name": F.lit(None).cast("string"), "line_no": F.lit(None).cast("int")}
            batch.withColumns(places).write.option("path", new_run_dir(spark, name)).saveAsTable(table)
        records = parse(spark, data_dir).withColumnRenamed(instant, "timestamp")
        append_records(records, table, ["user_id", value, "timestamp", "file_name", "line_no"])
    deliveries, consents = (spark.table(f"{database}.{name}") for name in feeds)
    table = f"{database}.user_report_{uuid.uuid4().hex[:10]}"
    report = build_report(valid_deliveries(deliveries), valid_consents(consents))
    report.write.option("path", new_run_dir(spark, "full-feed-report")).saveAsTable(table)
    return spark.table(table)


# Reference SQL (DuckDB).


def _report_sql(deliveries: str, consents: str) -> str:
    return "(WITH" + FEED_CTES_SQL.format(deliveries=deliveries, consents=consents) + "SELECT * FROM report)"


_ALL = VALID_DELIVERIES_SQL.format(cut=""), VALID_CONSENTS_SQL.format(cut="")
_SKIPPED = f" AND landing_date IS DISTINCT FROM DATE '{MISSED_DAY.isoformat()}'"

RECONCILE_REPORT_SQL = f"""
WITH old AS {_report_sql(VALID_DELIVERIES_SQL.format(cut=_SKIPPED), VALID_CONSENTS_SQL.format(cut=_SKIPPED))},
new AS {_report_sql(*_ALL)}
""" + " UNION ALL ".join(
    f"""SELECT coalesce(old.user_id, new.user_id) AS user_id, '{c}' AS column_name,
       CAST(old.{c} AS VARCHAR) AS stored_value, CAST(new.{c} AS VARCHAR) AS rebuilt_value
FROM old FULL JOIN new ON old.user_id = new.user_id WHERE old.{c} IS DISTINCT FROM new.{c}"""
    for c in REPORT_COLUMNS[1:]
)

FULL_FEED_REPORT_SQL = "SELECT * FROM " + _report_sql(
    _ALL[0]
    + f"""UNION ALL SELECT user_id, parcel_locker_id, delivery_timestamp, NULL FROM ({DELIVERY_LINES_SQL})
WHERE is_valid AND user_id IS NOT NULL AND parcel_locker_id IS NOT NULL AND delivery_timestamp IS NOT NULL""",
    _ALL[1]
    + f"""UNION ALL SELECT user_id, CAST(marketing_consent AS BOOLEAN), consent_timestamp, NULL FROM ({CONSENT_LINES_SQL})
WHERE is_valid AND user_id IS NOT NULL AND marketing_consent IS NOT NULL AND consent_timestamp IS NOT NULL""",
)
