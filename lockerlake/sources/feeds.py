"""The two batch feeds and the rules that decide which of their rows count.

A delivery row counts when ``user_id``, ``parcel_locker_id`` and ``timestamp``
are all present; a consent row when ``user_id``, ``marketing_consent`` and
``timestamp`` are. Ids are compared byte for byte: nothing is trimmed or
case-folded, so ``'LKC00007 '`` is a locker of its own. Rows that do not count
stay in bronze and are left out of every silver table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lockerlake.functions.columns import all_not_null

DELIVERIES = "parcel_deliveries"
CONSENTS = "consent_events"
DELIVERY_LINES = "delivery_json_lines"
CONSENT_LINES = "consent_json_lines"

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("parcel_locker_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
CONSENT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("marketing_consent", T.BooleanType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DELIVERIES)


def read_consents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CONSENTS)


def delivery_is_valid():
    return all_not_null("user_id", "parcel_locker_id", "timestamp")


def consent_is_valid():
    return all_not_null("user_id", "marketing_consent", "timestamp")


def landed_through(df: DataFrame, cutoff: _dt.date | None, col: str = "landing_date") -> DataFrame:
    """Rows that had landed by the end of ``cutoff`` (all rows when it is None)."""
    return df if cutoff is None else df.filter(F.col(col) <= F.lit(cutoff))


def landed_between(df: DataFrame, after: _dt.date, through: _dt.date, col: str = "landing_date") -> DataFrame:
    """Rows of the landing days ``after < day <= through``, whatever their event time."""
    return df.filter((F.col(col) > F.lit(after)) & (F.col(col) <= F.lit(through)))


def valid_deliveries(df: DataFrame, cutoff: _dt.date | None = None) -> DataFrame:
    """Counting delivery rows as ``(user_id, parcel_locker_id, timestamp)``."""
    return landed_through(df, cutoff).filter(delivery_is_valid()).select(
        "user_id", "parcel_locker_id", "timestamp"
    )


def valid_consents(df: DataFrame, cutoff: _dt.date | None = None) -> DataFrame:
    """Counting consent rows as ``(user_id, marketing_consent, timestamp)``."""
    return landed_through(df, cutoff).filter(consent_is_valid()).select(
        "user_id", "marketing_consent", "timestamp"
    )
