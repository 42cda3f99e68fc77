"""Rows that must not get lost: odd folders, dates, empty inboxes and empty feeds."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lockerlake.functions.columns import landing_day_of_path
from lockerlake.jobs import inbox, quality, report, runs, streams
from lockerlake.plans import incremental
from lockerlake.sources.feeds import CONSENT_LINES, DELIVERY_LINES, read_deliveries, read_table, valid_consents, valid_deliveries
from lockerlake.sources.inbox import DELIVERY_RECORD, parse_lines
from lockerlake.sources.landing import DELIVERY_FEED, ingest_days, land_batches, landing_days, read_bronze
from lockerlake.streaming.inbox_stream import inbox_lines, run_foreach_batch


def feeds(spark, source, target, **changed):
    """A copy of the feed tables in which some are replaced by a filtered version."""
    os.makedirs(target)
    for name in ("parcel_deliveries", "consent_events", DELIVERY_LINES, CONSENT_LINES):
        if name in changed:
            read_table(spark, source, name).filter(changed[name]).write.parquet(f"{target}/{name}.parquet")
        else:
            shutil.copy(f"{source}/{name}.parquet", f"{target}/{name}.parquet")
    return str(target)


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory):
    names = ("parcel_deliveries", "consent_events", DELIVERY_LINES, CONSENT_LINES)
    return feeds(spark, small_dir, tmp_path_factory.mktemp("feeds") / "empty", **dict.fromkeys(names, "false"))


def test_landing_under_a_dated_folder_keeps_each_day(spark, small_dir, tmp_path):
    root, bronze = str(tmp_path / "2020/01/02/land"), str(tmp_path / "bronze")
    rows = read_deliveries(spark, small_dir)
    days = land_batches(rows, root, DELIVERY_FEED.columns)
    assert days == landing_days(spark, root)
    ingest_days(spark, DELIVERY_FEED, root, bronze, days, dt.datetime(2025, 6, 1))
    want = {(r[0], r[1]) for r in rows.groupBy("landing_date").count().collect()}
    assert {(r[0], r[1]) for r in read_bronze(spark, DELIVERY_FEED, bronze).groupBy("ingest_date").count().collect()} == want
    files = [f for _, _, names in os.walk(root) for f in names if f.endswith(".parquet")]
    assert len(files) <= 2 * len(days)


def test_landing_writes_days_where_they_are_read(spark, small_dir, tmp_path):
    """Each task writes its own rows of a day, so that the feed is not shuffled."""
    root = str(tmp_path / "land")
    rows = read_deliveries(spark, small_dir).limit(40).withColumn("landing_date", F.lit(dt.date(2025, 2, 1)))
    land_batches(rows.repartition(4), root, DELIVERY_FEED.columns)
    files = glob.glob(f"{root}/2025/02/01/*.parquet")
    assert len(files) == 4
    assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}
    assert spark.read.parquet(root + "/2025/02/01").count() == 40


def test_rows_without_a_landing_day_are_refused(spark, small_dir, tmp_path):
    rows = read_deliveries(spark, small_dir).withColumn("landing_date", F.when(F.col("user_id") > "usr_8", F.col("landing_date")))
    with pytest.raises(ValueError, match="without a landing day"):
        land_batches(rows, str(tmp_path / "land"), DELIVERY_FEED.columns)


def test_old_files_are_streamed(spark, tmp_path):
    box, taken = tmp_path / "inbox", []
    box.mkdir()
    for n, age in enumerate((0, 90)):
        (box / f"{n}.txt").write_text("line\n")
        stamp = dt.datetime(2025, 5, 1).timestamp() - age * 86_400
        os.utime(box / f"{n}.txt", (stamp, stamp))
        run_foreach_batch(inbox_lines(spark, str(box)), lambda df, _: taken.append(df.count()), str(tmp_path / "checkpoint"))
    assert sum(taken) == 2


def test_report_streams_every_wave_beside_an_empty_inbox(spark, small_dir, tmp_path):
    data_dir = feeds(spark, small_dir, tmp_path / "feeds", **{CONSENT_LINES: "false"})
    users = {r.user_id for r in streams.streaming_user_report(spark, data_dir).collect()}
    assert users == {r.user_id for r in streams.streaming_first_delivery(spark, small_dir).collect()}


def test_empty_feeds_give_empty_tables(spark, empty_dir):
    jobs = [runs.run_init, runs.land_delivery_batches, runs.land_consent_batches, quality.invalid_batch_rows]
    for job in [*jobs, inbox.json_line_quarantine, report.init_user_report, report.init_consent_history]:
        assert job(spark, empty_dir).count() == 0


def test_blank_lines_are_skipped(spark):
    lines = spark.createDataFrame([("\t",), ("  ",), ("",), ("x",)], "line string")
    assert [r.line for r in parse_lines(lines, DELIVERY_RECORD).collect()] == ["x"]


def test_cohort_members_keep_their_stored_row(spark):
    """A user without rows in the batch only gets a new cohort size: their lockers aren't ranked again."""
    at = dt.datetime(2025, 1, 6, 12)
    deliveries = spark.createDataFrame([("a", "L1", at), ("b", "L2", at)], "user_id string, parcel_locker_id string, timestamp timestamp")
    consents = spark.createDataFrame([], "user_id string, marketing_consent boolean, timestamp timestamp")
    from lockerlake.plans.report import build_report
    from lockerlake.plans import silver

    stored = build_report(valid_deliveries(deliveries), valid_consents(consents)).filter("user_id = 'a'")
    stored = stored.withColumns({"most_frequent_pl": F.lit("kept"), "num_users_when_first_parcel": F.lit(1).cast("long")})
    firsts, history = silver.init_first_delivery(deliveries, at), silver.consent_history(consents)
    refresh = spark.createDataFrame([("a", 3), ("b", 1)], "user_id string, reason int")
    usage, at_first = silver.init_locker_usage(deliveries, at), silver.init_consent_at_first(firsts, history, at)
    found = {r.user_id: r for r in incremental.daily_user_report(stored, firsts, usage, at_first, history, refresh).collect()}
    assert {u: (r.most_frequent_pl, r.num_users_when_first_parcel) for u, r in found.items()} == {"a": ("kept", 2), "b": ("L2", 2)}


def test_landing_day_of_a_path(spark):
    """The last day in a path counts, and only a file's further folders take a search of the path."""
    day = "2025-02-03"
    paths = {
        "file:/lake/2024/01/01/landing/2025/02/03/part-0.parquet": day,
        "2025/02/03/part-0.parquet": day,
        "/lake/2025/02/03/hour=4/part-0.parquet": day,
        "/lake/x2025/02/03/part-0.parquet": day,
        "/lake/12025/02/03/part-0.parquet": None,
        "/lake/2025/02/part-0.parquet": None,
        "part-0.parquet": None,
    }
    rows = spark.createDataFrame([*[(p,) for p in paths], (None,)], "path string")
    found = {r.path: r.day for r in rows.select("path", landing_day_of_path("path").cast("string").alias("day")).collect()}
    assert found == {**paths, None: None}
