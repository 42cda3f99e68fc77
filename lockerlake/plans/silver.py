"""Silver tables built in full from the counting rows of the two feeds.

Each builder takes DataFrames and returns a DataFrame; reading and writing is
left to the callers (``plans.runs`` stores them, the query functions return them).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockerlake.functions.columns import run_clock, utc_date
from lockerlake.operators.firsts import first_event, first_event_unordered
from lockerlake.operators.history import CURRENT, latest_value, scd2_history
from lockerlake.operators.usage import usage_counts

INIT = "init"
APPEND = "append"
UPDATE = "update"

FIRST_DELIVERY_COLUMNS = [
    "user_id",
    "id_parcel_locker_first_used",
    "date_first_received_parcel",
    "timestamp_first_received_parcel",
    "changed_method",
    "changed_timestamp",
]
LOCKER_USAGE_COLUMNS = ["user_id", "parcel_locker_id", "count", "changed_method", "changed_timestamp"]
HISTORY_COLUMNS = ["user_id", "marketing_consent", "start_timestamp", "end_timestamp", "flag"]
CONSENT_AT_FIRST_COLUMNS = [
    "user_id",
    "if_marketing_consent_when_first_parcel",
    "start_timestamp",
    "end_timestamp",
    "date_first_received_parcel",
    "changed_method",
    "changed_timestamp",
]


def withdrawal_last() -> Column:
    """Rank of a consent change among changes at the same instant: grants first."""
    return ~F.col("marketing_consent")


def stamp_change(df: DataFrame, method: str, run_ts: _dt.datetime | str | None) -> DataFrame:
    """Add the two audit columns ``changed_method`` and ``changed_timestamp``."""
    return df.withColumns({"changed_method": F.lit(method), "changed_timestamp": run_clock(run_ts)})


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Per user, the earliest valid delivery; the smallest locker id on equal instants."""
    firsts = first_event(deliveries, "user_id", "timestamp", "parcel_locker_id")
    return firsts.select(
        "user_id",
        F.col("parcel_locker_id").alias("id_parcel_locker_first_used"),
        utc_date("timestamp").alias("date_first_received_parcel"),
        F.col("timestamp").alias("timestamp_first_received_parcel"),
    )


def first_deliveries_unordered(deliveries: DataFrame) -> DataFrame:
    """Earliest date and instant per user, with the locker of an arbitrary row."""
    firsts = first_event_unordered(deliveries, "user_id", "timestamp", "parcel_locker_id")
    return firsts.select(
        "user_id",
        F.col("parcel_locker_id").alias("id_parcel_locker_first_used"),
        utc_date("timestamp").alias("date_first_received_parcel"),
        F.col("timestamp").alias("timestamp_first_received_parcel"),
    )


def init_first_delivery(deliveries: DataFrame, run_ts) -> DataFrame:
    return stamp_change(first_deliveries(deliveries), INIT, run_ts)


def usage_counts_table(deliveries: DataFrame) -> DataFrame:
    """Valid rows per user and locker: ``user_id, parcel_locker_id, count``."""
    return usage_counts(deliveries, "user_id", "parcel_locker_id")


def init_locker_usage(deliveries: DataFrame, run_ts) -> DataFrame:
    return stamp_change(usage_counts_table(deliveries), INIT, run_ts)


def consent_history(consents: DataFrame) -> DataFrame:
    """Type 2 history of valid consent rows (see ``operators.history.scd2_history``)."""
    return scd2_history(consents, "user_id", "timestamp", "marketing_consent", withdrawal_last())


def current_consent(history: DataFrame) -> DataFrame:
    """Each user's consent at report time: the open version of the history."""
    return history.filter(F.col("flag") == CURRENT).select("user_id", "marketing_consent")


def current_consent_from_events(consents: DataFrame) -> DataFrame:
    """Each user's last consent value, straight from valid consent rows."""
    return latest_value(consents, "user_id", "timestamp", "marketing_consent", withdrawal_last())


def non_empty_versions(history: DataFrame) -> DataFrame:
    """Versions whose interval holds at least one instant.

    Changes at the same instant give empty intervals ``[t, t)``; no instant lies
    in them, so leaving them out makes at most one version hold at any instant.
    """
    return history.filter(
        F.col("end_timestamp").isNull() | (F.col("end_timestamp") > F.col("start_timestamp"))
    )


def consent_at_first(firsts: DataFrame, history: DataFrame) -> DataFrame:
    """Per user with a first delivery, the consent version in force at its instant.

    ``if_marketing_consent_when_first_parcel`` is false and the bounds NULL when
    no version was in force (or the user has no consent row at all).

    A user has one first delivery, so the version in force is the last of those
    that began by then: one join and a grouped maximum on ``user_id``, without
    ordering anything and without moving the first deliveries twice.
    """
    facts = firsts.select("user_id", "timestamp_first_received_parcel", "date_first_received_parcel")
    begun = F.col("start_timestamp") <= F.col("timestamp_first_received_parcel")
    last = F.max(F.when(begun, F.struct("start_timestamp", "end_timestamp", "marketing_consent")))
    found = facts.join(non_empty_versions(history), "user_id", "left").groupBy(*facts.columns).agg(last.alias("_last"))
    return found.select(
        "user_id",
        F.coalesce(F.col("_last.marketing_consent"), F.lit(False)).alias("if_marketing_consent_when_first_parcel"),
        "_last.start_timestamp",
        "_last.end_timestamp",
        "date_first_received_parcel",
    )


def init_consent_at_first(firsts: DataFrame, history: DataFrame, run_ts) -> DataFrame:
    return stamp_change(consent_at_first(firsts, history), INIT, run_ts)


def cohort_sizes(firsts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Users per first-delivery date, or per other columns ``by``.

    One row per date, so the result is bounded by the calendar span, however many
    users there are.
    """
    return firsts.groupBy(*(by or ["date_first_received_parcel"])).agg(
        F.count(F.lit(1)).alias("num_users_when_first_parcel")
    )
