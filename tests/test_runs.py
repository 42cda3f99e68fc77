"""Stored runs: landing, bronze loads, init and daily runs, catalog jobs and replays."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from lockerlake.jobs import catalog, report, runs
from lockerlake.jobs.params import BATCH_AFTER, BATCH_THROUGH, FOLD_START, RUN_TS_THROUGH, end_of_day
from lockerlake.plans import incremental, silver
from lockerlake.plans.runs import CONSENT_AT_FIRST, CONSENT_HISTORY, FIRST_DELIVERY, LOCKER_USAGE, SCHEMAS, USER_REPORT
from lockerlake.sources.feeds import read_table
from tests.conftest import assert_same_rows, duck, rows_of

CASES = [
    (runs.land_delivery_batches, runs.LAND_DELIVERY_BATCHES_SQL),
    (runs.land_consent_batches, runs.LAND_CONSENT_BATCHES_SQL),
    (runs.compact_bronze_partitions, runs.COMPACT_BRONZE_PARTITIONS_SQL),
    (runs.run_init, runs.RUN_INIT_SQL),
    (runs.run_daily, runs.RUN_DAILY_SQL),
    (runs.daily_first_delivery, runs.DAILY_FIRST_DELIVERY_SQL),
    (runs.daily_locker_usage, runs.DAILY_LOCKER_USAGE_SQL),
    (runs.daily_consent_history, runs.DAILY_CONSENT_HISTORY_SQL),
    (runs.daily_consent_at_first, runs.DAILY_CONSENT_AT_FIRST_SQL),
    (runs.daily_user_report, runs.DAILY_USER_REPORT_SQL),
    (runs.changed_silver_rows, runs.CHANGED_SILVER_ROWS_SQL),
    (runs.untouched_since_init, runs.UNTOUCHED_SINCE_INIT_SQL),
    (runs.delete_appended_consent_rows, runs.DELETE_APPENDED_CONSENT_ROWS_SQL),
    (runs.updated_or_new_rows_as_coded, runs.UPDATED_OR_NEW_ROWS_AS_CODED_SQL),
    (runs.backfill_rerun, runs.BACKFILL_RERUN_SQL),
    (catalog.month_partitioned_deliveries, catalog.MONTH_PARTITIONED_DELIVERIES_SQL),
    (catalog.overwrite_merge_schema, catalog.OVERWRITE_MERGE_SCHEMA_SQL),
    (catalog.consent_upsert_view, catalog.CONSENT_UPSERT_VIEW_SQL),
]


#: Jobs that only read the lake a daily run leaves behind.
READERS = {name for name in dir(runs) if name.startswith("daily_")} | {"changed_silver_rows", "untouched_since_init"}


@pytest.fixture(scope="module")
def daily_lake(spark, small_dir):
    return runs.prepared_daily_run(spark, small_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, daily_lake, monkeypatch, job, sql):
    if job.__name__ in READERS:
        monkeypatch.setattr(runs, "prepared_daily_run", lambda *_: daily_lake)
    assert_same_rows(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,table", [(runs.ingest_delivery_range, "parcel_deliveries"), (runs.ingest_consent_range, "consent_events")])
def test_ingest_range_keeps_every_landed_row_once(spark, small_dir, job, table):
    got = job(spark, small_dir)
    payload = "parcel_locker_id" if table == "parcel_deliveries" else "marketing_consent"
    event_date = "delivery_date" if table == "parcel_deliveries" else "changed_date"
    rows = got.select("user_id", payload, "timestamp", "ingest_date", event_date, "ingest_time", "source_file").collect()
    want = duck(small_dir).execute(
        f"SELECT user_id, {payload}, timestamp, landing_date, CAST(timezone('UTC', timestamp) AS DATE) FROM {table} "
        f"WHERE landing_date > DATE '{BATCH_AFTER}' AND landing_date <= DATE '{BATCH_THROUGH}'"
    ).fetchall()
    strip = [(u, p, t.replace(tzinfo=None) if t else None, d, e) for u, p, t, d, e in want]
    assert sorted(map(repr, [tuple(r)[:5] for r in rows])) == sorted(map(repr, strip))
    for r in rows:
        assert r.ingest_time == RUN_TS_THROUGH.replace(tzinfo=None)
        assert r.ingest_date.strftime("%Y/%m/%d") in r.source_file


def test_ingest_batch_is_one_day(spark, small_dir):
    got = runs.ingest_delivery_batch(spark, small_dir)
    days = {r.ingest_date for r in got.select("ingest_date").distinct().collect()}
    assert days <= {BATCH_THROUGH}
    want = duck(small_dir).execute(
        f"SELECT count(*) FROM parcel_deliveries WHERE landing_date = DATE '{BATCH_THROUGH}'"
    ).fetchone()[0]
    assert got.count() == want


def test_landing_refuses_existing_day(spark, small_dir, tmp_path):
    from lockerlake.sources.feeds import read_deliveries
    from lockerlake.sources.landing import DELIVERY_FEED, land_batches

    root = str(tmp_path / "landing")
    rows = read_deliveries(spark, small_dir).filter(F.col("landing_date") <= F.lit(BATCH_AFTER))
    land_batches(rows, root, DELIVERY_FEED.columns)
    with pytest.raises(FileExistsError):
        land_batches(rows, root, DELIVERY_FEED.columns)


def test_merge_source_with_repeated_key_fails(spark):
    from lockerlake.operators.merge import merge_upsert

    target = spark.createDataFrame([("u1", 1)], "user_id string, n int")
    source = spark.createDataFrame([("u2", 2), ("u2", 3)], "user_id string, n int")
    with pytest.raises(Exception, match="holds key"):
        merge_upsert(target, source, ["user_id"]).collect()


def test_delete_keeps_unknown_condition(spark):
    from lockerlake.operators.merge import delete_where

    df = spark.createDataFrame([("a", "append"), ("b", None), ("c", "init")], "k string, m string")
    assert sorted(r.k for r in delete_where(df, F.col("m") == "append").collect()) == ["b", "c"]


def test_rerun_of_same_range_changes_nothing(spark, small_dir):
    from lockerlake.plans import runs as plan

    lake = runs.prepared_daily_run(spark, small_dir)
    before = {t: rows_of(lake.read(spark, t, BATCH_THROUGH)) for t in plan.SCHEMAS}
    plan.run_daily(spark, lake, BATCH_AFTER, BATCH_THROUGH, RUN_TS_THROUGH)
    after = {t: rows_of(lake.read(spark, t, BATCH_THROUGH)) for t in plan.SCHEMAS}
    assert before == after


def test_month_table_partitions_share_year_month(spark, small_dir):
    df = catalog.month_partitioned_deliveries(spark, small_dir)
    bad = df.filter(F.col("year_month") != F.date_format("delivery_date", "yyyyMM"))
    assert bad.count() == 0
    assert all(re.fullmatch(r"\d{6}", r.year_month) for r in df.select("year_month").distinct().collect() if r.year_month)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_change_feed_matches_reference_sql(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(runs.report_change_feed(spark, data_dir), data_dir, runs.REPORT_CHANGE_FEED_SQL)


def shuffles_by_user(df):
    """The shuffles by ``user_id`` in a plan, as printed; one that is printed twice runs once."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning(user_id" in line]


def test_change_feed_moves_its_rows_once(spark, small_dir):
    """Steps on users work on the feeds as first dealt out by user."""
    found = shuffles_by_user(runs.report_change_feed(spark, small_dir))
    assert found and all("REPARTITION_BY_NUM" in line for line in found)


def test_consent_at_first_moves_each_table_once(spark):
    at = dt.datetime(2025, 1, 6, 12)
    firsts = spark.createDataFrame([("a", "L1", at.date(), at, "init", at)], SCHEMAS[FIRST_DELIVERY])
    history = spark.createDataFrame([("a", True, at, None, "current")], SCHEMAS[CONSENT_HISTORY])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert len(shuffles_by_user(silver.consent_at_first(firsts, history))) == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_daily_report_takes_the_stored_report_once(spark):
    names = (USER_REPORT, FIRST_DELIVERY, LOCKER_USAGE, CONSENT_AT_FIRST, CONSENT_HISTORY)
    refresh = spark.createDataFrame([], "user_id string, reason int")
    updated = incremental.daily_user_report(*[spark.createDataFrame([], SCHEMAS[name]) for name in names], refresh)
    sources = re.findall(r"(?:LogicalRDD|LocalRelation).*", updated._jdf.queryExecution().analyzed().toString())
    assert len([line for line in sources if "num_users_when_first_parcel" in line]) == 1


def test_change_feed_follows_late_rows_and_overtaking_lockers(spark):
    """Made-up feeds of one user, whose first delivery moves twice while two lockers take turns in the lead."""
    from lockerlake.plans.change_feed import changes_by_day

    rows = [(1, "B", 20), (2, "A", 21), (3, "A", 22), (4, "B", 10), (4, "B", 23), (5, "C", 5), (6, "A", 24), (6, "A", 25), (7, "C", 26)]
    consents = [(1, True, 15), (2, False, 8), (3, True, 4), (5, False, 19)]
    instant = "timestamp'2025-01-01' + make_interval(0, 0, 0, at) AS timestamp"
    day = "date_add(date'2025-02-01', landed) AS day"
    deliveries = spark.createDataFrame(rows, "landed int, parcel_locker_id string, at int").selectExpr("'u' AS user_id", "parcel_locker_id", instant, day)
    changes = spark.createDataFrame(consents, "landed int, marketing_consent boolean, at int").selectExpr("'u' AS user_id", "marketing_consent", instant, day)
    got = {r.snapshot_date.day - 1: r for r in changes_by_day(deliveries, changes).collect()}
    state = {d: (r.id_parcel_locker_first_used, r.most_frequent_pl, r.second_most_frequent_pl, r.if_marketing_consent_when_first_parcel) for d, r in got.items()}
    assert state == {
        1: ("B", "B", None, True),
        2: ("B", "A", "B", True),
        4: ("B", "B", "A", False),
        5: ("C", "B", "A", True),
        6: ("C", "A", "B", True),
    }
    assert [got[d].change_kind for d in sorted(got)] == ["append"] + ["update"] * 4


@pytest.fixture(scope="module")
def replayed_week(spark, small_dir, tmp_path_factory):
    """A week of daily runs after the init, on the rows landed by then."""
    through, folder = FOLD_START + dt.timedelta(days=7), tmp_path_factory.mktemp("week")
    for name in ("parcel_deliveries", "consent_events"):
        rows = read_table(spark, small_dir, name).filter(F.col("landing_date") <= F.lit(through))
        rows.write.parquet(str(folder / f"{name}.parquet"))
    return runs.replayed(spark, str(folder))


def test_day_by_day_runs_end_at_the_full_report(spark, small_dir, replayed_week, monkeypatch):
    monkeypatch.setattr(runs, "replayed", lambda *_: replayed_week)
    got = runs.daily_fold_report(spark, small_dir)
    assert rows_of(got) == rows_of(report.init_user_report(spark, small_dir, replayed_week[1]))


def test_cost_profile_has_every_table_of_every_run(spark, small_dir, replayed_week, monkeypatch):
    monkeypatch.setattr(runs, "replayed", lambda *_: replayed_week)
    lake, last = replayed_week
    costs = {(r.run_date, r.table_name): r for r in runs.daily_run_cost_profile(spark, small_dir).collect()}
    days = [FOLD_START + dt.timedelta(days=n) for n in range(1, (last - FOLD_START).days + 1)]
    tables = ["deliveries", "consents", *runs.runs.SCHEMAS]
    assert sorted(costs) == sorted((day, table) for day in days for table in tables)
    for (day, table), cost in costs.items():
        if table in runs.runs.SCHEMAS:
            assert cost.state_rows == lake.read(spark, table, day).count()
        else:
            feed = lake.deliveries(spark) if table == "deliveries" else lake.consents(spark)
            assert cost.state_rows == feed.filter(F.col("ingest_date") <= F.lit(day)).count()
            assert cost.rows_written == feed.filter(F.col("ingest_date") == F.lit(day)).count()
        assert 0 <= cost.rows_written <= cost.state_rows and cost.seconds > 0


def test_a_run_leaves_the_buckets_it_does_not_touch_alone(spark):
    """One user's parcel and consent write one bucket of each state table again."""
    from lockerlake.plans import runs as plan
    from lockerlake.plans.storage import new_run_dir
    from lockerlake.sources.landing import CONSENT_FEED, DELIVERY_FEED, land_batches

    lake, first, second = plan.Lake(new_run_dir(spark, "buckets")), dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    # Made-up users and lockers.
    landed = [(f"u{n}", "l1", dt.datetime(2025, 1, 1, 8), first) for n in range(100)] + [("u7", "l2", dt.datetime(2025, 1, 2, 8), second)]
    deliveries = spark.createDataFrame(landed, "user_id string, parcel_locker_id string, timestamp timestamp, landing_date date")
    consents = deliveries.withColumn("marketing_consent", F.lit(True))
    land_batches(deliveries, lake.delivery_landing, DELIVERY_FEED.columns)
    land_batches(consents, lake.consent_landing, CONSENT_FEED.columns)
    plan.run_init(spark, lake, first, end_of_day(first))
    states = [table for table in plan.SCHEMAS if table != plan.USER_REPORT]
    before = {table: lake.state(table).folders(spark) for table in states}
    plan.run_daily(spark, lake, first, second, end_of_day(second))
    for table in states:
        after = lake.state(table).folders(spark)
        changed = {bucket for bucket in after if after[bucket] != before[table][bucket]}
        assert changed == set(lake.state(table).touched(deliveries.filter("user_id = 'u7'")))
    valid = plan._valid_deliveries(lake.deliveries(spark)), plan._valid_consents(lake.consents(spark))
    assert rows_of(lake.read(spark, plan.USER_REPORT, second)) == rows_of(report.build_report(*valid))


def test_stored_view_follows_the_next_run(spark, small_dir):
    from lockerlake.plans import runs as plan

    lake = runs.prepared_daily_run(spark, small_dir)
    lake.database = "view_follows"
    lake.publish(spark, BATCH_THROUGH)
    next_day = BATCH_THROUGH + dt.timedelta(days=1)
    view = catalog.store_upsert_view(spark, lake.database, next_day)
    assert view.count() == 0
    plan.run_daily(spark, lake, BATCH_THROUGH, next_day, end_of_day(next_day))
    changed = lake.read(spark, plan.FIRST_DELIVERY, next_day).filter(F.to_date("changed_timestamp") == F.lit(next_day))
    want = lake.read(spark, plan.CONSENT_AT_FIRST, next_day).join(changed, "user_id", "left_semi")
    got = spark.table(f"{lake.database}.{catalog.CONSENT_UPSERT_VIEW}")
    assert rows_of(got) == rows_of(want.select(*got.columns)) != []
