"""Consent as known on any day, and the export of users' records, against SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from lockerlake.jobs import records
from lockerlake.operators import ordered
from tests.conftest import assert_same_rows

CASES = [
    (records.bitemporal_consent_history, records.BITEMPORAL_CONSENT_HISTORY_SQL),
    (records.missed_withdrawals, records.MISSED_WITHDRAWALS_SQL),
    (records.user_data_export, records.USER_DATA_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, folder, request, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_a_late_withdrawal_splits_what_was_known(spark):
    at = lambda day: dt.datetime(2025, 2, day, 12)
    on = lambda day: dt.date(2025, 2, day)
    # A grant, a withdrawal that lands four days late, and a refusal of the grant itself a day after it.
    rows = [("u", True, at(1), on(1)), ("u", False, at(3), on(7)), ("u", True, at(5), on(5)), ("u", False, at(5), on(6)), ("v", True, at(1), on(1))]
    changes = spark.createDataFrame(rows + rows, "user_id string, marketing_consent boolean, timestamp timestamp, landing_date date")
    found = records.known_consent(changes)
    got = {(r[1], r[2].day, r[3] and r[3].day, r[4].day, r[5] and r[5].day) for r in found.filter("user_id = 'u'").collect()}
    assert got == {
        (True, 1, None, 1, 5), (True, 1, 5, 5, 7), (True, 1, 3, 7, None),
        (False, 3, 5, 7, None), (True, 5, None, 5, 6), (False, 5, None, 6, None),
    }
    assert [tuple(r) for r in records.wrongly_open(found).collect()] == [("u", on(3), on(5), 3)]


def test_looking_for_heavy_users_reads_the_records_once(spark, monkeypatch):
    """Records may be costly to parse, so they are not read again unless some user may have too many."""
    monkeypatch.setattr(ordered, "HEAVY_ROWS", 5)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = spark.range(40).selectExpr("concat('u', id % 20) AS user_id").mapInPandas(counted, "user_id string")
    assert ordered.heavy_keys(rows, "user_id") == []
    assert read.value == 40
    many = rows.unionByName(spark.range(9).selectExpr("'u3' AS user_id")).unionByName(spark.range(9).selectExpr("CAST(NULL AS string) AS user_id"))
    assert ordered.heavy_keys(many, "user_id") == ["u3"]
