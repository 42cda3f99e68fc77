"""Analytics, rankings, as-coded and quality jobs agree with their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lockerlake.jobs import analytics, as_coded, audit, quality, records, report, runs
from lockerlake.operators import ordered
from tests.conftest import assert_same_rows, duck, rows_of

CASES = [
    (analytics.consent_at_each_delivery, analytics.CONSENT_AT_EACH_DELIVERY_SQL),
    (analytics.locker_first_use_counts, analytics.LOCKER_FIRST_USE_COUNTS_SQL),
    (analytics.consent_rate_by_cohort, analytics.CONSENT_RATE_BY_COHORT_SQL),
    (analytics.consent_transition_counts, analytics.CONSENT_TRANSITION_COUNTS_SQL),
    (analytics.busiest_lockers, analytics.BUSIEST_LOCKERS_SQL),
    (analytics.locker_daily_load, analytics.LOCKER_DAILY_LOAD_SQL),
    (analytics.locker_zone_load, analytics.LOCKER_ZONE_LOAD_SQL),
    (analytics.cohort_retention, analytics.COHORT_RETENTION_SQL),
    (analytics.consented_users_by_day, analytics.CONSENTED_USERS_BY_DAY_SQL),
    (audit.reconcile_report, audit.RECONCILE_REPORT_SQL),
    (audit.full_feed_report, audit.FULL_FEED_REPORT_SQL),
    (runs.correct_known_first_deliveries, runs.CORRECT_KNOWN_FIRST_DELIVERIES_SQL),
    (as_coded.usage_dense_rank, as_coded.USAGE_DENSE_RANK_SQL),
    (as_coded.top_ranks_with_ties, as_coded.TOP_RANKS_WITH_TIES_SQL),
    (as_coded.pivot_top_ranks, as_coded.PIVOT_TOP_RANKS_SQL),
    (as_coded.tied_top_pair, as_coded.TIED_TOP_PAIR_SQL),
    (as_coded.consent_at_first_by_day, as_coded.CONSENT_AT_FIRST_BY_DAY_SQL),
    (as_coded.user_report_as_coded, as_coded.USER_REPORT_AS_CODED_SQL),
    (as_coded.late_rows_before_first_day, as_coded.LATE_ROWS_BEFORE_FIRST_DAY_SQL),
    (quality.late_arrival_profile, quality.LATE_ARRIVAL_PROFILE_SQL),
    (quality.consent_conflicts, quality.CONSENT_CONFLICTS_SQL),
    (quality.duplicate_delivery_rows, quality.DUPLICATE_DELIVERY_ROWS_SQL),
    (quality.invalid_batch_rows, quality.INVALID_BATCH_ROWS_SQL),
    (quality.users_without_consent, quality.USERS_WITHOUT_CONSENT_SQL),
    (quality.consent_without_delivery, quality.CONSENT_WITHOUT_DELIVERY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_approx_distinct_users_within_bounds(spark, odd_dir):
    got = dict(rows_of(analytics.approx_distinct_users_per_locker(spark, odd_dir)))
    exact = dict(
        duck(odd_dir)
        .execute(
            "SELECT parcel_locker_id, count(DISTINCT user_id) FROM parcel_deliveries "
            "WHERE user_id IS NOT NULL AND parcel_locker_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    errors = [abs(got[k] - n) / n for k, n in exact.items()]
    assert all(e <= 0.25 for e in errors)
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)
    assert all(got[k] == n for k, n in exact.items() if n <= 100)


def test_lateness_quantiles_rank_error(spark, odd_dir):
    got = rows_of(analytics.approx_lateness_quantiles(spark, odd_dir))
    assert len(got) == 6
    con = duck(odd_dir)
    for feed, q, value in got:
        table = "parcel_deliveries" if feed == "deliveries" else "consent_events"
        values = sorted(
            v
            for (v,) in con.execute(
                f"SELECT CAST(landing_date - CAST(timezone('UTC', timestamp) AS DATE) AS INT) FROM {table} "
                "WHERE timestamp IS NOT NULL"
            ).fetchall()
        )
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == value]
        assert ranks, (feed, q, value)
        assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_first_delivery_as_coded_keeps_earliest_instant(spark, odd_dir):
    coded = as_coded.first_delivery_as_coded(spark, odd_dir)
    exact = duck(odd_dir).execute(
        "SELECT user_id, min(timestamp) FROM parcel_deliveries "
        "WHERE user_id IS NOT NULL AND parcel_locker_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1"
    ).fetchall()
    got = rows_of(coded.select("user_id", "timestamp_first_received_parcel"))
    want = sorted(((u, t.replace(tzinfo=None)) for u, t in exact), key=repr)
    assert got == want
    assert coded.filter(F.col("changed_method") != "init").count() == 0


def test_consent_history_as_coded_one_current_per_user(spark, odd_dir):
    hist = as_coded.consent_history_as_coded(spark, odd_dir)
    per_user = hist.groupBy("user_id").agg(F.sum((F.col("flag") == "current").cast("int")).alias("n"))
    assert per_user.filter(F.col("n") != 1).count() == 0


def test_repeated_full_feed_report_appends_nothing(spark, odd_dir):
    first = rows_of(audit.full_feed_report(spark, odd_dir, "full_feed_twice"))
    size = spark.table("full_feed_twice.deliveries").count()
    assert rows_of(audit.full_feed_report(spark, odd_dir, "full_feed_twice")) == first
    assert spark.table("full_feed_twice.deliveries").count() == size


@pytest.mark.parametrize("job,sql", [
    (report.init_consent_history, report.INIT_CONSENT_HISTORY_SQL),
    (analytics.consent_at_each_delivery, analytics.CONSENT_AT_EACH_DELIVERY_SQL),
    (records.user_data_export, records.USER_DATA_EXPORT_SQL),
])
def test_heavy_keys_are_scanned_in_slices(spark, odd_dir, monkeypatch, job, sql):
    """The same rows come out when many users count as heavy."""
    monkeypatch.setattr(ordered, "HEAVY_ROWS", 2)
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
