"""The per-user report: first use, favourite lockers, cohort size and consent.

The report is assembled from the silver tables, so a full build and a daily
refresh share the same code: a refresh passes silver rows restricted to the
users it recomputes, plus cohort sizes taken over all users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockerlake.operators.usage import top_items, usage_counts
from lockerlake.plans.silver import (
    cohort_sizes,
    consent_at_first,
    consent_history,
    current_consent,
    first_deliveries,
)

REPORT_COLUMNS = [
    "user_id",
    "id_parcel_locker_first_used",
    "date_first_received_parcel",
    "most_frequent_pl",
    "second_most_frequent_pl",
    "if_marketing_consent_when_first_parcel",
    "num_users_when_first_parcel",
    "if_marketing_consent_when_reporting",
]


def with_cohort_sizes(firsts: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Attach each user's cohort size by first-delivery date.

    The cohort table has one row per calendar day of the data's time span, so
    it stays small however many users there are; it is broadcast and the
    per-user side is never shuffled for this join.
    """
    return firsts.join(F.broadcast(cohorts), "date_first_received_parcel", "inner")


def assemble_report(
    firsts: DataFrame,
    top: DataFrame,
    at_first: DataFrame,
    current: DataFrame,
    cohorts: DataFrame,
) -> DataFrame:
    """Join the per-user silver parts into the eight report columns.

    ``firsts`` decides which users appear. All joins except the cohort lookup
    are on ``user_id`` and each side has one row per user, so Spark can keep
    one hash partitioning on ``user_id`` for the whole chain. Consent columns
    are false for a user without a consent version.
    """
    base = firsts.select("user_id", "id_parcel_locker_first_used", "date_first_received_parcel")
    joined = (
        base.join(top, "user_id", "left")
        .join(at_first.select("user_id", "if_marketing_consent_when_first_parcel"), "user_id", "left")
        .join(current.withColumnRenamed("marketing_consent", "_now"), "user_id", "left")
    )
    return with_cohort_sizes(joined, cohorts).select(
        "user_id",
        "id_parcel_locker_first_used",
        "date_first_received_parcel",
        "most_frequent_pl",
        "second_most_frequent_pl",
        F.coalesce("if_marketing_consent_when_first_parcel", F.lit(False)).alias(
            "if_marketing_consent_when_first_parcel"
        ),
        "num_users_when_first_parcel",
        F.coalesce("_now", F.lit(False)).alias("if_marketing_consent_when_reporting"),
    )


def build_report(deliveries: DataFrame, consents: DataFrame) -> DataFrame:
    """The report over valid delivery and consent rows, built in full."""
    firsts = first_deliveries(deliveries)
    top = top_items(usage_counts(deliveries, "user_id", "parcel_locker_id"), "user_id", "parcel_locker_id")
    history = consent_history(consents)
    return assemble_report(
        firsts, top, consent_at_first(firsts, history), current_consent(history), cohort_sizes(firsts)
    )
