"""Init builders and the report agree with their reference SQL."""

from __future__ import annotations

import pytest

from lockerlake.jobs import report
from tests.conftest import assert_same_rows

CASES = [
    (report.init_first_delivery, report.INIT_FIRST_DELIVERY_SQL),
    (report.init_locker_usage, report.INIT_LOCKER_USAGE_SQL),
    (report.init_consent_history, report.INIT_CONSENT_HISTORY_SQL),
    (report.init_consent_at_first, report.INIT_CONSENT_AT_FIRST_SQL),
    (report.init_current_consent, report.INIT_CURRENT_CONSENT_SQL),
    (report.init_cohort_sizes, report.INIT_COHORT_SIZES_SQL),
    (report.init_top_lockers, report.INIT_TOP_LOCKERS_SQL),
    (report.init_user_report, report.USER_REPORT_SQL),
    (report.report_as_of, report.REPORT_AS_OF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_report_columns(spark, small_dir):
    df = report.init_user_report(spark, small_dir)
    assert df.columns == [
        "user_id",
        "id_parcel_locker_first_used",
        "date_first_received_parcel",
        "most_frequent_pl",
        "second_most_frequent_pl",
        "if_marketing_consent_when_first_parcel",
        "num_users_when_first_parcel",
        "if_marketing_consent_when_reporting",
    ]
    rows = df.collect()
    assert len({r.user_id for r in rows}) == len(rows)
    assert sum(1 for _ in rows) == sum(
        r.num_users_when_first_parcel for r in df.groupBy("date_first_received_parcel").agg(
            __import__("pyspark.sql.functions", fromlist=["max"]).max("num_users_when_first_parcel").alias("num_users_when_first_parcel")
        ).collect()
    )
