"""Inbox streams: files taken once across restarts, state kept right."""

from __future__ import annotations

import json

import pytest

from lockerlake.jobs import streams
from lockerlake.streaming import stateful
from lockerlake.streaming.inbox_stream import VersionedTable, write_inbox_files
from tests.conftest import assert_same_rows, rows_of

CASES = [
    (streams.stream_delivery_files, streams.STREAM_DELIVERY_FILES_SQL),
    (streams.stream_consent_files, streams.STREAM_CONSENT_FILES_SQL),
    (streams.streaming_first_delivery, streams.STREAMING_FIRST_DELIVERY_SQL),
    (streams.streaming_locker_usage, streams.STREAMING_LOCKER_USAGE_SQL),
    (streams.streaming_user_report, streams.STREAMING_USER_REPORT_SQL),
    (streams.streaming_consent_at_each_delivery, streams.STREAMING_CONSENT_AT_EACH_DELIVERY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), small_dir, sql)


def test_late_consent_changes_correct_stored_deliveries(spark, tmp_path):
    """Made-up files of both inboxes give the same rows in any order, each taken after a restart."""
    stamp = "2025-02-{:02d}T10:00:00Z".format
    delivery = lambda user, day: {"user_id": user, "parcel_locker_id": "LKA00001", "delivery_timestamp": stamp(day)}
    change = lambda user, value, day: {"user_id": user, "marketing_consent": value, "consent_timestamp": stamp(day)}
    files = [
        ("deliveries", [delivery("u1", 3), delivery("u1", 3), delivery("u1", 9), delivery("u2", 5)]),
        ("consents", [change("u1", True, 1), change("u1", False, 9), change("u1", True, 9)]),
        ("consents", [change("u1", False, 2), change("u3", True, 1)]),
        ("deliveries", [delivery("u3", 1), delivery("u1", 1), {"user_id": "u1"}]),
    ]
    want = [("u1", 1, True, 1), ("u1", 3, False, 2), ("u1", 3, False, 2), ("u1", 9, False, 9), ("u2", 5, None, None), ("u3", 1, True, 1)]
    for n, order in enumerate([(0, 1, 2, 3), (2, 0, 3, 1)]):
        root = tmp_path / str(n)
        changes = VersionedTable(f"{root}/changes", stateful.CHANGE_SCHEMA)
        found = VersionedTable(f"{root}/found", stateful.CONSENT_THEN_SCHEMA)
        inboxes = {feed: f"{root}/inbox/{feed}" for feed in ("deliveries", "consents")}
        for i in order:
            feed, records = files[i]
            lines = [(f"{i}.json", k, json.dumps(r)) for k, r in enumerate(records)]
            write_inbox_files(spark.createDataFrame(lines, "file_name string, line_no int, line string"), inboxes[feed])
            stateful.maintain_consent_at_each_delivery(spark, *inboxes.values(), changes, found, f"{root}/checkpoint")
        rows = found.read(spark).collect()
        got = [(r.user_id, r.timestamp.day, r.consent_then, r.version_start and r.version_start.day) for r in rows]
        assert sorted(got, key=repr) == sorted(want, key=repr)


def test_a_batch_leaves_other_buckets_alone(spark, tmp_path):
    table = VersionedTable(str(tmp_path), stateful.USAGE_SCHEMA)
    table.write(spark.createDataFrame([(f"u{i}", "LKA00001", 1) for i in range(200)], stateful.USAGE_SCHEMA), 0)
    before = table.folders(spark)
    one = spark.createDataFrame([("u7", "LKA00001", 2)], stateful.USAGE_SCHEMA)
    buckets = table.touched(one)
    table.write(table.read(spark, 1, buckets).filter("user_id <> 'u7'").unionByName(one), 1)
    after = table.folders(spark)
    assert len(before) == 16 and [b for b in before if before[b] != after[b]] == buckets
    assert sum(r["count"] for r in table.read(spark).collect()) == 201
    assert rows_of(table.read(spark, before=1)) == rows_of(spark.createDataFrame([(f"u{i}", "LKA00001", 1) for i in range(200)], stateful.USAGE_SCHEMA))


def test_many_small_files_are_taken_together(spark, tmp_path):
    """Every micro-batch writes the table's buckets again, so a drain of small made-up files is one batch."""
    record = '{"user_id": "u%d", "parcel_locker_id": "LKA00001", "delivery_timestamp": "2025-02-01T10:00:00Z"}'
    table, inbox = VersionedTable(f"{tmp_path}/usage", stateful.USAGE_SCHEMA), f"{tmp_path}/inbox"
    for wave in range(2):
        lines = [(f"{wave}-{i}.json", 0, record % (i % 7)) for i in range(70)]
        write_inbox_files(spark.createDataFrame(lines, "file_name string, line_no int, line string"), inbox)
        stateful.maintain_locker_usage(spark, inbox, table, f"{tmp_path}/checkpoint")
    assert len(list((tmp_path / "usage").glob("version=*"))) == 2
    assert rows_of(table.read(spark)) == [(f"u{i}", "LKA00001", 20) for i in range(7)]
