"""Daily updates: each function takes the stored state and a batch, and returns the next state.

A batch is every row that landed in the run's landing-day range, whatever its
event time, so late rows are applied when they arrive. Every function here
gives the same table as a full build over all rows landed so far, apart from the
audit columns, which record when and how each row last changed.

Work per run is proportional to the batch plus one pass over each state table:
batch rows are aggregated per user (or per user and locker) before they meet
the state, and only users the batch can affect are recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockerlake.operators.merge import merge_accumulate, merge_upsert, merge_upsert_tracked
from lockerlake.operators.usage import top_items, usage_counts
from lockerlake.plans.report import assemble_report, with_cohort_sizes
from lockerlake.plans.silver import (
    cohort_sizes,
    consent_at_first,
    consent_history,
    current_consent,
    first_deliveries,
)


def _earlier(t, s):
    """The batch's first delivery beats the stored one: smaller ``(instant, locker)``."""
    new = F.struct(s("timestamp_first_received_parcel"), s("id_parcel_locker_first_used"))
    old = F.struct(t("timestamp_first_received_parcel"), t("id_parcel_locker_first_used"))
    return new < old


def daily_first_delivery(state: DataFrame, batch: DataFrame, run_ts) -> DataFrame:
    """Add users new in the batch and correct users whose batch holds an earlier delivery."""
    return merge_upsert_tracked(state, first_deliveries(batch), ["user_id"], run_ts, update_when=_earlier)


def correct_first_delivery(state: DataFrame, batch: DataFrame, run_ts) -> DataFrame:
    """Correct known users whose batch holds an earlier delivery; leave new users out."""
    return merge_upsert_tracked(state, first_deliveries(batch), ["user_id"], run_ts, update_when=_earlier, insert=False)


def first_delivery_changes(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Users whose first delivery the batch sets or moves earlier, with old and new values.

    Columns: ``user_id``, the new ``id_parcel_locker_first_used``,
    ``date_first_received_parcel`` and ``timestamp_first_received_parcel``, the
    stored ``old_locker``, ``old_date`` and ``old_timestamp`` (NULL for a new
    user) and ``is_new``.
    """
    stored = state.select(
        "user_id",
        F.col("id_parcel_locker_first_used").alias("old_locker"),
        F.col("date_first_received_parcel").alias("old_date"),
        F.col("timestamp_first_received_parcel").alias("old_timestamp"),
        F.lit(True).alias("_known"),
    )
    joined = first_deliveries(batch).join(stored, "user_id", "left")
    earlier = F.struct("timestamp_first_received_parcel", "id_parcel_locker_first_used") < F.struct(
        "old_timestamp", "old_locker"
    )
    return joined.filter(F.col("_known").isNull() | earlier).select(
        "user_id",
        "id_parcel_locker_first_used",
        "date_first_received_parcel",
        "timestamp_first_received_parcel",
        "old_locker",
        "old_date",
        "old_timestamp",
        F.col("_known").isNull().alias("is_new"),
    )


def cohort_size_deltas(changes: DataFrame) -> DataFrame:
    """Net change of each cohort's size: +1 where a user arrives, -1 where one leaves."""
    arrivals = changes.select(F.col("date_first_received_parcel").alias("day"), F.lit(1).alias("delta"))
    departures = changes.filter(~F.col("is_new")).select(F.col("old_date").alias("day"), F.lit(-1).alias("delta"))
    return (
        arrivals.unionByName(departures)
        .groupBy(F.col("day").alias("date_first_received_parcel"))
        .agg(F.sum("delta").cast("bigint").alias("delta"))
    )


def cohort_size_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Dates whose cohort size differs after the batch, with old and new size."""
    old = cohort_sizes(state).withColumnRenamed("num_users_when_first_parcel", "old_size")
    deltas = cohort_size_deltas(changes).filter(F.col("delta") != 0)
    return deltas.join(old, "date_first_received_parcel", "left").select(
        "date_first_received_parcel",
        F.coalesce("old_size", F.lit(0)).cast("bigint").alias("old_size"),
        (F.coalesce("old_size", F.lit(0)) + F.col("delta")).cast("bigint").alias("new_size"),
    )


def daily_locker_usage(state: DataFrame, batch: DataFrame, run_ts) -> DataFrame:
    """Add the batch's valid rows per user and locker to the stored counts."""
    counts = usage_counts(batch, "user_id", "parcel_locker_id")
    return merge_accumulate(state, counts, ["user_id", "parcel_locker_id"], "count", run_ts)


def daily_consent_history(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Rebuild the versions of users with batch rows; other users' rows pass through.

    The stored versions are exactly the user's earlier changes, so adding the
    batch's changes and rebuilding the intervals splits any interval a late
    change falls into.
    """
    touched = batch.select("user_id").distinct()
    kept = state.join(touched, "user_id", "left_anti")
    events = (
        state.join(touched, "user_id", "left_semi")
        .select("user_id", "marketing_consent", F.col("start_timestamp").alias("timestamp"))
        .unionByName(batch.select("user_id", "marketing_consent", "timestamp"))
    )
    return kept.unionByName(consent_history(events))


def daily_consent_at_first(
    state: DataFrame,
    firsts: DataFrame,
    history: DataFrame,
    changes: DataFrame,
    consent_batch: DataFrame,
    run_ts,
) -> DataFrame:
    """Recompute consent at first parcel for users whose first delivery or history changed.

    ``firsts`` and ``history`` are the tables after the same run. Users new in
    the batch are appended; the others recomputed are marked as updated.
    """
    users = changes.select("user_id").unionByName(consent_batch.select("user_id")).distinct()
    recomputed = consent_at_first(
        firsts.join(users, "user_id", "left_semi"), history.join(users, "user_id", "left_semi")
    )
    return merge_upsert_tracked(state, recomputed, ["user_id"], run_ts)


def users_to_refresh(firsts: DataFrame, changes: DataFrame, batch: DataFrame, consent_batch: DataFrame) -> DataFrame:
    """Users whose report row can change, with the first reason that applies.

    1: a valid delivery in the batch; 2: a valid consent change in the batch;
    3: a first-delivery date that another user's first delivery moved into or
    out of, so its cohort size may have changed. ``firsts`` is the first-delivery
    table after the run; only users in it are returned.
    """
    affected_days = (
        changes.select(F.col("date_first_received_parcel").alias("day"))
        .unionByName(changes.filter(~F.col("is_new")).select(F.col("old_date").alias("day")))
        .distinct()
    )
    by_delivery = batch.select("user_id", F.lit(1).alias("reason"))
    by_consent = consent_batch.select("user_id", F.lit(2).alias("reason"))
    # One row per calendar day at most, so the day list is small whatever the scale.
    by_cohort = firsts.join(
        F.broadcast(affected_days), firsts["date_first_received_parcel"] == affected_days["day"], "left_semi"
    ).select("user_id", F.lit(3).alias("reason"))
    reasons = by_delivery.unionByName(by_consent).unionByName(by_cohort)
    return (
        reasons.groupBy("user_id")
        .agg(F.min("reason").cast("int").alias("reason"))
        .join(firsts.select("user_id"), "user_id", "left_semi")
    )


def daily_user_report(
    state: DataFrame,
    firsts: DataFrame,
    usage: DataFrame,
    at_first: DataFrame,
    history: DataFrame,
    refresh: DataFrame,
) -> DataFrame:
    """Bring the report rows of ``refresh`` users up to date and upsert them.

    Users with batch rows of their own (reasons 1 and 2) are recomputed from
    the updated silver tables. For the others (reason 3) only the size of their
    cohort can differ, so their stored row is kept. Every row then takes its
    cohort's size, which is the stored one where nobody came or went.
    """
    keys = refresh.filter("reason < 3").select("user_id")
    firsts_r = firsts.join(keys, "user_id", "left_semi")
    top_r = top_items(
        usage.join(keys, "user_id", "left_semi").select("user_id", "parcel_locker_id", "count"),
        "user_id",
        "parcel_locker_id",
    )
    at_first_r = at_first.join(keys, "user_id", "left_semi")
    current_r = current_consent(history.join(keys, "user_id", "left_semi"))
    sizes = cohort_sizes(firsts)
    rows = assemble_report(firsts_r, top_r, at_first_r, current_r, sizes)
    merged = merge_upsert(state, rows, ["user_id"])
    return with_cohort_sizes(merged.drop("num_users_when_first_parcel"), sizes).select(*state.columns)
