"""Inbox JSON parsing agrees with DuckDB's JSON functions, and handles odd lines."""

from __future__ import annotations

import pytest

from lockerlake.jobs import inbox
from lockerlake.sources.inbox import CONSENT_RECORD, DELIVERY_RECORD, parse_lines
from tests.conftest import assert_same_rows

CASES = [
    (inbox.parse_delivery_json, inbox.PARSE_DELIVERY_JSON_SQL),
    (inbox.parse_consent_json, inbox.PARSE_CONSENT_JSON_SQL),
    (inbox.json_line_quarantine, inbox.JSON_LINE_QUARANTINE_SQL),
    (inbox.unified_delivery_bronze, inbox.UNIFIED_DELIVERY_BRONZE_SQL),
    (inbox.unified_consent_bronze, inbox.UNIFIED_CONSENT_BRONZE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_odd_lines(spark):
    # Made-up inbox lines covering each rule.
    lines = [
        ('{"user_id": "u1", "parcel_locker_id": "LKA00001", "delivery_timestamp": "2025-02-01T10:00:00Z"}', True),
        ('{"delivery_timestamp": "2025-02-01T11:00:00.5+01:00", "parcel_locker_id": "LKA00001", "user_id": "u2"}', True),
        ('  {"user_id":"u3","parcel_locker_id":"\\u004cKB00002","delivery_timestamp":null}  ', True),
        ('{"user_id": "u4"}', True),
        ('{"user_id": 7, "parcel_locker_id": "LKA00001", "delivery_timestamp": "2025-02-01T10:00:00Z"}', False),
        ('{"user_id": "u5", "parcel_locker_id": "LKA00001", "delivery_timestamp": "2025-02-01T10:00:00"}', False),
        ('{"user_id": "u6", "parcel_locker_id": "LKA00001", "delivery_timestamp": "2025-02-01T1', False),
        ('[1, 2]', False),
        ('[{"user_id": "u7"}]', False),
        ('null', False),
        ('"u8"', False),
        ('{"note": 1, "user_id": "u9", "note": {"a": 1, "a": 2}}', True),
        ('{"user_id": {"id": "u10"}}', False),
        ('{"user_id": "u11", "delivery_timestamp": "2025-02-01T10:00Z"}', True),
        ('{"user_id": "u12"}{"user_id": "u13"}', False),
        ('{"user_id": "u12"}, {"user_id": "u13"}', False),
        ('{"user_id": "u12"}, "more": {"user_id": "u13"}', False),
        ('{"user_id": "u12"} trailing', False),
        ('{"user_id": "u12"}]', False),
        ('{"user_id": "u12"},', False),
        ("{'user_id': 'u12'}", False),
        ('{user_id: "u12"}', False),
        ('{"user_id": "u12", "n": NaN}', False),
        ('{"user_id": "u12", "n": -Infinity}', False),
        ('{"user_id": "u12", "n": 012}', False),
        ('{"user_id": "u12", "n": [1, 2,]}', False),
        ('{"user_id": "u12", "n": {"a": [1, {"b": null}], "c": 1e5}}', True),
        ('{}', True),
        ('7', False),
        ('\t \r', None),
        ('', None),
        ('   ', None),
    ]
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(lines)], "line_no int, line string")
    got = {r.line_no: r for r in parse_lines(df, DELIVERY_RECORD).collect()}
    for i, (_, valid) in enumerate(lines):
        if valid is None:
            assert i not in got
        else:
            assert got[i].is_valid is valid, lines[i][0]
    assert got[2].parcel_locker_id == "LKB00002"
    assert got[1].delivery_timestamp.hour in (10,)


def test_quoted_boolean_is_invalid(spark):
    # Made-up consent lines.
    df = spark.createDataFrame(
        [(1, '{"user_id": "u1", "marketing_consent": "true", "consent_timestamp": "2025-02-01T10:00:00Z"}'),
         (2, '{"user_id": "u1", "marketing_consent": false, "consent_timestamp": "2025-02-01T10:00:00Z"}')],
        "line_no int, line string",
    )
    got = {r.line_no: r.is_valid for r in parse_lines(df, CONSENT_RECORD).collect()}
    assert got == {1: False, 2: True}
