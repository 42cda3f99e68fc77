"""Per-user state kept current from the inbox streams.

First deliveries, usage counts and consent histories are versioned tables. A
micro-batch is aggregated per key and merged into them by the same steps as a
daily batch, so the tables themselves are the state, and the checkpoint only
keeps which files were taken. The report is rebuilt from the streamed silver
tables after each drain, so it follows both streams.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lockerlake.operators.history import version_in_force
from lockerlake.operators.usage import top_items
from lockerlake.plans import incremental
from lockerlake.plans.report import REPORT_COLUMNS, assemble_report
from lockerlake.plans.silver import cohort_sizes, consent_at_first, current_consent, withdrawal_last
from lockerlake.sources.files import make_dir
from lockerlake.sources.inbox import CONSENT_RECORD, DELIVERY_RECORD
from lockerlake.streaming.inbox_stream import (
    VersionedTable,
    inbox_lines,
    parsed_records,
    run_foreach_batch,
    versioned_sink,
)

FIRST_DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("id_parcel_locker_first_used", T.StringType()),
        T.StructField("date_first_received_parcel", T.DateType()),
        T.StructField("timestamp_first_received_parcel", T.TimestampType()),
    ]
)
USAGE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("parcel_locker_id", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("marketing_consent", T.BooleanType()),
        T.StructField("start_timestamp", T.TimestampType()),
        T.StructField("end_timestamp", T.TimestampType()),
        T.StructField("flag", T.StringType()),
    ]
)
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("id_parcel_locker_first_used", T.StringType()),
        T.StructField("date_first_received_parcel", T.DateType()),
        T.StructField("most_frequent_pl", T.StringType()),
        T.StructField("second_most_frequent_pl", T.StringType()),
        T.StructField("if_marketing_consent_when_first_parcel", T.BooleanType()),
        T.StructField("num_users_when_first_parcel", T.LongType()),
        T.StructField("if_marketing_consent_when_reporting", T.BooleanType()),
    ]
)
CHANGE_SCHEMA = T.StructType(HISTORY_SCHEMA.fields[:2] + [T.StructField("timestamp", T.TimestampType())])
CONSENT_THEN_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("parcel_locker_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("consent_then", T.BooleanType()),
        T.StructField("version_start", T.TimestampType()),
    ]
)


def counting_deliveries(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream of delivery records with user, locker and instant all present."""
    records = parsed_records(inbox_lines(spark, inbox), DELIVERY_RECORD)
    return records.filter(
        F.col("user_id").isNotNull() & F.col("parcel_locker_id").isNotNull() & F.col("delivery_timestamp").isNotNull()
    ).select("user_id", "parcel_locker_id", F.col("delivery_timestamp").alias("timestamp"))


def counting_consents(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream of consent records with user, value and instant all present."""
    records = parsed_records(inbox_lines(spark, inbox), CONSENT_RECORD)
    return records.filter(
        F.col("user_id").isNotNull() & F.col("marketing_consent").isNotNull() & F.col("consent_timestamp").isNotNull()
    ).select("user_id", "marketing_consent", F.col("consent_timestamp").alias("timestamp"))


def maintain_first_delivery(spark: SparkSession, inbox: str, table: VersionedTable, checkpoint: str) -> None:
    """Drain new inbox files into the per-user first-delivery table."""
    step = partial(incremental.daily_first_delivery, run_ts=None)
    run_foreach_batch(counting_deliveries(spark, inbox), versioned_sink(table, step), checkpoint)


def maintain_locker_usage(spark: SparkSession, inbox: str, table: VersionedTable, checkpoint: str) -> None:
    """Drain new inbox files into the per-user, per-locker count table."""
    step = partial(incremental.daily_locker_usage, run_ts=None)
    run_foreach_batch(counting_deliveries(spark, inbox), versioned_sink(table, step), checkpoint)


def maintain_consent_history(spark: SparkSession, inbox: str, table: VersionedTable, checkpoint: str) -> None:
    """Drain new consent files into the type 2 history, splitting intervals for late changes."""
    run_foreach_batch(
        counting_consents(spark, inbox), versioned_sink(table, incremental.daily_consent_history), checkpoint
    )


def report_from_streamed(spark: SparkSession, firsts: DataFrame, usage: DataFrame, history: DataFrame) -> DataFrame:
    """The eight-column report from streamed silver tables."""
    top = top_items(usage, "user_id", "parcel_locker_id")
    report = assemble_report(firsts, top, consent_at_first(firsts, history), current_consent(history), cohort_sizes(firsts))
    return report.select(*REPORT_COLUMNS)


def with_consent(deliveries: DataFrame, changes: DataFrame) -> DataFrame:
    """Each delivery with the consent in force at its instant and the start of that version."""
    changes = changes.withColumnRenamed("timestamp", "version_start")
    found = version_in_force(
        deliveries.select("user_id", "parcel_locker_id", "timestamp"),
        changes.withColumn("consent_then", F.col("marketing_consent")),
        "user_id",
        "timestamp",
        "version_start",
        withdrawal_last(),
        ["consent_then", "version_start"],
    )
    return found.select(*CONSENT_THEN_SCHEMA.fieldNames())


def maintain_consent_at_each_delivery(
    spark: SparkSession, deliveries: str, consents: str, changes: VersionedTable, found: VersionedTable, checkpoint: str
) -> None:
    """Drain new files of both inboxes into ``found``: every delivery with the consent in force then.

    Both inboxes feed one query, so a micro-batch and its place in the
    checkpoint cover both. ``changes`` keeps all consent changes. A delivery is
    looked up when it arrives, and again when a change arrives that took effect
    at or before its instant, however late that is. Other rows pass through, and
    buckets of other users are left alone.
    """
    for inbox in (deliveries, consents):
        make_dir(spark, inbox)
    arrived = counting_deliveries(spark, deliveries).unionByName(counting_consents(spark, consents), allowMissingColumns=True)

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.persist()
        try:
            new = batch.filter("marketing_consent IS NOT NULL").select(*CHANGE_SCHEMA.fieldNames())
            if renewed := changes.touched(new):
                changes.write(changes.read(session, batch_id, renewed).unionByName(new), batch_id)
            buckets = found.touched(batch)
            if not buckets:
                return
            stored = found.read(session, batch_id, buckets)
            since = new.groupBy("user_id").agg(F.min("timestamp").alias("_since"))
            marked = stored.join(since, "user_id", "left").withColumn("_again", F.coalesce(F.col("timestamp") >= F.col("_since"), F.lit(False)))
            again = marked.filter("_again").unionByName(batch.filter("parcel_locker_id IS NOT NULL"), allowMissingColumns=True)
            known = changes.read(session, batch_id + 1, buckets)
            kept = marked.filter("NOT _again").select(*stored.columns)
            found.write(kept.unionByName(with_consent(again, known)), batch_id)
        finally:
            batch.unpersist()

    run_foreach_batch(arrived, sink, checkpoint)
