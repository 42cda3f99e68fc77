"""Erased users leave no trace in any file, and all other rows stay."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lockerlake.jobs import quality, report, runs
from lockerlake.jobs.params import BATCH_AFTER, BATCH_THROUGH, RUN_TS, RUN_TS_AFTER, RUN_TS_THROUGH
from lockerlake.plans import runs as plan
from lockerlake.plans.erasure import erase_users
from tests.conftest import rows_of


def files(root: str) -> dict[str, int]:
    """Every stored file with its inode, which changes when it is written again."""
    return {f: os.stat(f).st_ino for f in glob.glob(f"{root}/**/*.parquet", recursive=True)}


def stored_ids(root: str) -> dict[str, int]:
    """How many rows each user id has in all files."""
    found: dict[str, int] = {}
    for file in files(root):
        for user in pq.read_table(file, columns=["user_id"], partitioning=None)["user_id"].to_pylist():
            found[user] = found.get(user, 0) + 1
    return found


@pytest.fixture(scope="module")
def lake(spark, small_dir):
    """A lake after an init and a daily run, with a quarantine."""
    made = runs.landed_lake(spark, small_dir, "erasure")
    plan.run_init(spark, made, BATCH_AFTER, RUN_TS_AFTER)
    plan.run_daily(spark, made, BATCH_AFTER, BATCH_THROUGH, RUN_TS_THROUGH)
    quality.invalid_batch_rows(spark, small_dir, made.quarantine)
    return made


def test_no_file_keeps_an_erased_user(spark, small_dir, lake):
    root = lake.root.removeprefix("file:")
    before, ids = files(root), stored_ids(root)
    # Some users with much and little data, one without any, and one only in quarantine or bronze.
    known = sorted(u for u in ids if u is not None)
    gone = {*known[::40], max(known, key=ids.get), "usr_nobody"}
    users = spark.createDataFrame([(u,) for u in [*gone, None]], "user_id string")
    erase_users(spark, lake, users)
    after = stored_ids(root)
    assert after == {u: n for u, n in ids.items() if u not in gone}
    assert after[None] == ids[None]
    kept = set(before.items()) & set(files(root).items())
    assert kept  # partitions without a listed user keep their files

    deliveries = lake.deliveries(spark).filter(F.col("ingest_date") <= F.lit(BATCH_THROUGH))
    consents = lake.consents(spark).filter(F.col("ingest_date") <= F.lit(BATCH_THROUGH))
    want = report.build_report(plan._valid_deliveries(deliveries), plan._valid_consents(consents))
    assert rows_of(lake.read(spark, plan.USER_REPORT, BATCH_THROUGH)) == rows_of(want)

    now = files(root)
    assert not any(erase_users(spark, lake, users).values())
    assert files(root) == now

    day = plan.run_init(spark, plan.Lake(f"{root}-again", lake.delivery_landing, lake.consent_landing), None, RUN_TS)
    again = plan.Lake(f"{root}-again").read(spark, plan.USER_REPORT, day)
    assert not {r.user_id for r in again.collect()} & gone


def test_a_partition_may_lose_all_its_rows(spark, lake):
    everyone = lake.read(spark, plan.FIRST_DELIVERY, BATCH_AFTER).select("user_id").collect()
    erase_users(spark, lake, spark.createDataFrame(everyone, "user_id string"))
    assert lake.read(spark, plan.USER_REPORT, BATCH_AFTER).count() == 0
    assert not {r.user_id for r in everyone} & stored_ids(lake.root.removeprefix("file:")).keys()
