"""Rolling users against exact counts, files opened per lookup, and deliveries counted once."""

from __future__ import annotations

import datetime as dt

import pytest

from lockerlake.jobs import lockers
from lockerlake.plans.clustering import file_ranges
from lockerlake.plans.counted_once import deliveries_once, later_copies
from lockerlake.sources.feeds import read_deliveries
from tests.conftest import duck, rows_of, sql_rows


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_rolling_users_are_close(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    got = {(r[0], r[1]): r[2] for r in lockers.locker_rolling_users(spark, data_dir).collect()}
    want = {(r[0], r[1]): r[2] for r in sql_rows(data_dir, lockers.LOCKER_ROLLING_USERS_SQL)}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= max(1, 0.1 * n) for k, n in want.items())


def test_summaries_answer_any_range(spark, small_dir, tmp_path):
    first, last = dt.date(2025, 1, 20), dt.date(2025, 2, 9)
    summaries = lockers.store_user_summaries(spark, small_dir, str(tmp_path / "summaries"))
    got = {r[0]: r[1] for r in lockers.locker_users_between(summaries, first, last).collect()}
    want = dict(duck(small_dir).execute(
        "SELECT parcel_locker_id, count(DISTINCT user_id) FROM parcel_deliveries WHERE user_id IS NOT NULL AND parcel_locker_id IS NOT NULL "
        f"AND CAST(timezone('UTC', timestamp) AS DATE) BETWEEN DATE '{first}' AND DATE '{last}' GROUP BY 1"
    ).fetchall())
    assert got.keys() == want.keys() and all(abs(got[k] - n) <= max(1, 0.1 * n) for k, n in want.items())


def test_clustered_files_serve_both_lookups(spark, small_dir, tmp_path, monkeypatch):
    made = []

    def new_dir(_, name):
        made.append(str(tmp_path / name))
        return made[-1]

    monkeypatch.setattr(lockers, "new_run_dir", new_dir)
    found = {(r["layout"], r["lookup_column"]): r for r in lockers.clustered_delivery_files(spark, small_dir).collect()}
    assert len(found) == 4 and {r["files"] for r in found.values()} == {64}
    for column in ("user_id", "parcel_locker_id"):
        assert found["clustered", column]["mean_files"] <= 64 / 3 < found["arrival", column]["mean_files"]
    rows = read_deliveries(spark, small_dir)
    for path in made:
        assert rows_of(spark.read.parquet(path)) == rows_of(rows)
    # The figures come from the files themselves.
    path = f"{made[1]}/*.parquet"
    exact = duck(small_dir).execute(
        f"WITH f AS (SELECT min(user_id) AS low, max(user_id) AS high FROM read_parquet('{path}', filename = true) GROUP BY filename), "
        f"v AS (SELECT DISTINCT user_id AS u FROM read_parquet('{path}') WHERE user_id IS NOT NULL) "
        "SELECT count(*) * 1.0 / (SELECT count(*) FROM v) FROM v JOIN f ON u BETWEEN low AND high"
    ).fetchone()[0]
    assert found["clustered", "user_id"]["mean_files"] == pytest.approx(exact)


def test_ranges_are_found_without_carrying_paths(spark, tmp_path):
    for part, ids in {"a": ["u2", None, "u10"], "b": ["u3"], "c": [None]}.items():
        spark.createDataFrame([(i,) for i in ids], "user_id string").coalesce(1).write.parquet(str(tmp_path / part))
    ranges = file_ranges(spark.read.parquet(*[str(tmp_path / part) for part in "abc"]), "user_id")
    assert dict(ranges.dtypes)["file"] == "bigint"
    assert sorted((r.low or "", r.high or "") for r in ranges.collect()) == [("", ""), ("u10", "u2"), ("u3", "u3")]


def test_copies_of_a_delivery(spark):
    at, on = dt.datetime(2025, 2, 1, 9), lambda day: dt.date(2025, 2, day)
    rows = [("u", "L", at, on(3), "batch"), ("u", "L", at, on(2), "inbox"), ("u", "L", at, on(9), "batch"), ("u", None, at, on(1), "batch"), ("v", "L", at, on(1), "batch")]
    arrived = spark.createDataFrame(rows, "user_id string, parcel_locker_id string, timestamp timestamp, landed_on date, arrival string")
    assert rows_of(deliveries_once(arrived)) == [("u", "L", at, on(2), 2, 1), ("v", "L", at, on(1), 1, 0)]
    assert [(r.landed_on, r.arrival, r.copy_no) for r in later_copies(arrived).orderBy("copy_no").collect()] == [(on(3), "batch", 2), (on(9), "batch", 3)]
