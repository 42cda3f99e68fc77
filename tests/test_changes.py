"""Batch-change jobs agree with their reference SQL."""

from __future__ import annotations

import pytest

from lockerlake.jobs import changes
from tests.conftest import assert_same_rows

CASES = [
    (changes.new_delivery_rows, changes.NEW_DELIVERY_ROWS_SQL),
    (changes.new_consent_rows, changes.NEW_CONSENT_ROWS_SQL),
    (changes.first_delivery_corrections, changes.FIRST_DELIVERY_CORRECTIONS_SQL),
    (changes.cohort_moves, changes.COHORT_MOVES_SQL),
    (changes.cohort_size_changes, changes.COHORT_SIZE_CHANGES_SQL),
    (changes.new_users_in_batch, changes.NEW_USERS_IN_BATCH_SQL),
    (changes.users_to_refresh, changes.USERS_TO_REFRESH_SQL),
    (changes.bronze_as_of, changes.BRONZE_AS_OF_SQL),
    (changes.bronze_load_history, changes.BRONZE_LOAD_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
