"""Init and daily runs over stored tables: landing folders → bronze → silver → gold.

Layout under a lake root::

    bronze/deliveries/ingest_date=YYYY-MM-DD/   every landed delivery row
    bronze/consents/ingest_date=YYYY-MM-DD/     every landed consent row
    quarantine/feed=<feed>/                     landed rows that silver skips, with the reason
    work/<name>/snapshot_date=YYYY-MM-DD/       per-run key lists (changed first deliveries, users to refresh)
    silver/<table>/snapshot_date=YYYY-MM-DD/bucket=N/   users whose state that day's run wrote
    gold/user_report/snapshot_date=YYYY-MM-DD/          the whole report after the run of that day

State tables are kept in buckets of ``user_id``. A run writes the buckets that
its rows fall into, and the other users' state stays in the files of earlier
runs. The report is whole each time, since one new user changes the cohort size
of users in every bucket.

Bronze loads replace only their own day partitions. A run through day ``b``
reads the snapshot of the previous run day ``a`` and the bronze rows with
``a < ingest_date <= b``, and writes new ``b`` snapshots. It never writes to its
own inputs, so a failed or repeated run can simply be run again, and a landing
day that gains files later is handled by rerunning from the snapshot before it.
The report is written last.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lockerlake.operators.merge import delete_where
from lockerlake.operators.usage import top_items
from lockerlake.plans import incremental, silver
from lockerlake.plans.buckets import BUCKETS, VersionedTable
from lockerlake.plans.report import assemble_report
from lockerlake.plans.storage import replace_partitions
from lockerlake.sources.feeds import consent_is_valid, delivery_is_valid
from lockerlake.sources.files import writer
from lockerlake.sources.landing import (
    CONSENT_FEED,
    DELIVERY_FEED,
    Feed,
    bronze_between,
    ingest_days,
    landing_days,
    list_dirs,
    path_exists,
    read_bronze,
)

FIRST_DELIVERY = "first_delivery"
LOCKER_USAGE = "locker_usage"
CONSENT_HISTORY = "consent_history"
CONSENT_AT_FIRST = "consent_at_first"
USER_REPORT = "user_report"

_AUDIT = [T.StructField("changed_method", T.StringType()), T.StructField("changed_timestamp", T.TimestampType())]

SCHEMAS = {
    FIRST_DELIVERY: T.StructType(
        [
            T.StructField("user_id", T.StringType()),
            T.StructField("id_parcel_locker_first_used", T.StringType()),
            T.StructField("date_first_received_parcel", T.DateType()),
            T.StructField("timestamp_first_received_parcel", T.TimestampType()),
            *_AUDIT,
        ]
    ),
    LOCKER_USAGE: T.StructType(
        [
            T.StructField("user_id", T.StringType()),
            T.StructField("parcel_locker_id", T.StringType()),
            T.StructField("count", T.LongType()),
            *_AUDIT,
        ]
    ),
    CONSENT_HISTORY: T.StructType(
        [
            T.StructField("user_id", T.StringType()),
            T.StructField("marketing_consent", T.BooleanType()),
            T.StructField("start_timestamp", T.TimestampType()),
            T.StructField("end_timestamp", T.TimestampType()),
            T.StructField("flag", T.StringType()),
        ]
    ),
    CONSENT_AT_FIRST: T.StructType(
        [
            T.StructField("user_id", T.StringType()),
            T.StructField("if_marketing_consent_when_first_parcel", T.BooleanType()),
            T.StructField("start_timestamp", T.TimestampType()),
            T.StructField("end_timestamp", T.TimestampType()),
            T.StructField("date_first_received_parcel", T.DateType()),
            *_AUDIT,
        ]
    ),
    USER_REPORT: T.StructType(
        [
            T.StructField("user_id", T.StringType()),
            T.StructField("id_parcel_locker_first_used", T.StringType()),
            T.StructField("date_first_received_parcel", T.DateType()),
            T.StructField("most_frequent_pl", T.StringType()),
            T.StructField("second_most_frequent_pl", T.StringType()),
            T.StructField("if_marketing_consent_when_first_parcel", T.BooleanType()),
            T.StructField("num_users_when_first_parcel", T.LongType()),
            T.StructField("if_marketing_consent_when_reporting", T.BooleanType()),
        ]
    ),
}

_LAYER = {USER_REPORT: "gold"}


def partitions(table: str) -> list[str]:
    """The columns that a table's folders are named by."""
    return ["snapshot_date"] if table == USER_REPORT else ["snapshot_date", "bucket"]


def stored_schema(table: str) -> T.StructType:
    """A table's schema over all its snapshots."""
    kinds = {"snapshot_date": T.DateType(), "bucket": T.IntegerType()}
    return T.StructType([*SCHEMAS[table], *[T.StructField(part, kinds[part]) for part in partitions(table)]])


class Update(NamedTuple):
    """One table's part of a run: the stored tables it read, as (table, day, buckets), and its duration."""

    day: _dt.date
    table: str
    reads: list[tuple]
    seconds: float


def together(*steps: Callable) -> list:
    """The results of steps that don't need each other; their Spark jobs share the executors."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [done.result() for done in [pool.submit(step) for step in steps]]


class Lake:
    """Where a pipeline's landing folders and stored tables live.

    With a ``database``, its catalog tables show the snapshots of the last run.
    ``buckets`` is fixed for a lake's life: give the same number each time.
    ``updates`` lists what the runs of this object did, table by table.
    """

    def __init__(
        self,
        root: str,
        delivery_landing: str | None = None,
        consent_landing: str | None = None,
        database: str | None = None,
        buckets: int = BUCKETS,
    ):
        self.root = root.rstrip("/")
        self.database = database
        self.buckets = buckets
        self.updates: list[Update] = []
        self.delivery_landing = delivery_landing or f"{self.root}/landing/deliveries"
        self.consent_landing = consent_landing or f"{self.root}/landing/consents"
        self.bronze_deliveries = f"{self.root}/bronze/deliveries"
        self.bronze_consents = f"{self.root}/bronze/consents"
        self.quarantine = f"{self.root}/quarantine"

    def table_root(self, table: str) -> str:
        return f"{self.root}/{_LAYER.get(table, 'silver')}/{table}"

    def snapshot_path(self, table: str, day: _dt.date) -> str:
        return f"{self.table_root(table)}/snapshot_date={day.isoformat()}"

    def state(self, table: str) -> VersionedTable:
        return VersionedTable(self.table_root(table), SCHEMAS[table], buckets=self.buckets, label="snapshot_date")

    def read(self, spark: SparkSession, table: str, day: _dt.date, buckets: list[int] | None = None) -> DataFrame:
        """A table after the run of ``day``; of a state table, all buckets or the given ones."""
        if table == USER_REPORT:
            return spark.read.schema(SCHEMAS[table]).parquet(self.snapshot_path(table, day))
        return self.state(table).read(spark, day + _dt.timedelta(days=1), buckets)

    def write(self, df: DataFrame, table: str, day: _dt.date, buckets: list[int] | None = None) -> None:
        """Store a table after the run of ``day``; of a state table, all buckets or the given ones."""
        if table == USER_REPORT:
            writer(df.select(*SCHEMAS[table].fieldNames())).mode("overwrite").parquet(self.snapshot_path(table, day))
        else:
            self.state(table).write(df, day, range(self.buckets) if buckets is None else buckets)

    def delete(self, spark: SparkSession, table: str, day: _dt.date, condition: Column) -> None:
        """Delete the rows for which ``condition`` is true from a state table as it is after the run of ``day``."""
        state = self.state(table)
        held = state.touched(self.read(spark, table, day).filter(condition))
        if held:
            left = delete_where(self.read(spark, table, day, held), condition).withColumn("bucket", state.bucket())
            emptied = set(held) - set(state.touched(left))
            replace_partitions(left, state.folder(day), ["bucket"], [f"bucket={b}" for b in emptied])

    def keep(self, df: DataFrame, name: str, day: _dt.date) -> DataFrame:
        """Write a run's intermediate result under ``work/`` and return it read back.

        Used for small per-run key lists that several later writes join with:
        they are computed once instead of once per consumer, and the consumers'
        plans start from stored files rather than from the whole lineage.
        """
        path = f"{self.root}/work/{name}/snapshot_date={day.isoformat()}"
        writer(df).mode("overwrite").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def publish(self, spark: SparkSession, day: _dt.date) -> None:
        """Point the catalog tables at the snapshots of ``day``, so that views over them follow the runs.

        A rerun of an earlier day leaves them at the latest one.
        """
        if self.database is None or day < max(self.snapshot_days(spark), default=day):
            return
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        for table in SCHEMAS:
            name, path = f"{self.database}.{table}", self.snapshot_path(table, day)
            known = spark.catalog.tableExists(name)
            if table != USER_REPORT:
                self._publish_buckets(spark, name, table, known)
            elif known:
                spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            else:
                spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
            spark.catalog.refreshTable(name)

    def _publish_buckets(self, spark: SparkSession, name: str, table: str, known: bool) -> None:
        """Point each partition of a catalog table at the current folder of its bucket."""
        folders = {f"PARTITION (bucket={b})": f"LOCATION '{path}'" for b, path in self.state(table).folders(spark).items()}
        if known:
            for part, location in folders.items():
                spark.sql(f"ALTER TABLE {name} {part} SET {location}")
        else:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS[table])
            root = self.table_root(table)
            spark.sql(f"CREATE TABLE {name} ({columns}, bucket int) USING parquet PARTITIONED BY (bucket) LOCATION '{root}'")
            spark.sql(f"ALTER TABLE {name} ADD {' '.join(f'{part} {location}' for part, location in folders.items())}")

    def snapshot_days(self, spark: SparkSession, table: str = USER_REPORT) -> list[_dt.date]:
        days = []
        for path in list_dirs(spark, f"{self.table_root(table)}/snapshot_date=*"):
            days.append(_dt.date.fromisoformat(path.rsplit("snapshot_date=", 1)[1].strip("/")))
        return sorted(days)

    def deliveries(self, spark: SparkSession) -> DataFrame:
        return read_bronze(spark, DELIVERY_FEED, self.bronze_deliveries)

    def consents(self, spark: SparkSession) -> DataFrame:
        return read_bronze(spark, CONSENT_FEED, self.bronze_consents)


def _valid_deliveries(bronze: DataFrame) -> DataFrame:
    return bronze.filter(delivery_is_valid()).select("user_id", "parcel_locker_id", "timestamp")


def _valid_consents(bronze: DataFrame) -> DataFrame:
    return bronze.filter(consent_is_valid()).select("user_id", "marketing_consent", "timestamp")


def ingest_range(spark: SparkSession, lake: Lake, after: _dt.date | None, through: _dt.date | None, run_ts) -> list[_dt.date]:
    """Load every landing day of both feeds with ``after < day <= through`` into bronze."""

    def in_range(d: _dt.date) -> bool:
        return (after is None or d > after) and (through is None or d <= through)

    def load(feed: Feed, landing: str, bronze: str) -> list[_dt.date]:
        started = time.perf_counter()
        days = [d for d in landing_days(spark, landing) if in_range(d)] if path_exists(spark, landing) else []
        loaded = ingest_days(spark, feed, landing, bronze, days, run_ts)
        if through is not None:
            lake.updates.append(Update(through, feed.name, [(feed.name, d, None) for d in loaded], time.perf_counter() - started))
        return loaded

    loaded = together(
        lambda: load(DELIVERY_FEED, lake.delivery_landing, lake.bronze_deliveries),
        lambda: load(CONSENT_FEED, lake.consent_landing, lake.bronze_consents),
    )
    return sorted({day for days in loaded for day in days})


def build_silver_and_report(spark: SparkSession, lake: Lake, deliveries: DataFrame, consents: DataFrame, day, run_ts) -> None:
    """Write every init table for snapshot ``day`` from valid rows, the report last."""
    together(
        lambda: lake.write(silver.init_first_delivery(deliveries, run_ts), FIRST_DELIVERY, day),
        lambda: lake.write(silver.init_locker_usage(deliveries, run_ts), LOCKER_USAGE, day),
        lambda: lake.write(silver.consent_history(consents), CONSENT_HISTORY, day),
    )
    firsts = lake.read(spark, FIRST_DELIVERY, day)
    history = lake.read(spark, CONSENT_HISTORY, day)
    lake.write(silver.init_consent_at_first(firsts, history, run_ts), CONSENT_AT_FIRST, day)
    usage = lake.read(spark, LOCKER_USAGE, day)
    at_first = lake.read(spark, CONSENT_AT_FIRST, day)
    top = top_items(usage.select("user_id", "parcel_locker_id", "count"), "user_id", "parcel_locker_id")
    report = assemble_report(firsts, top, at_first, silver.current_consent(history), silver.cohort_sizes(firsts))
    lake.write(report, USER_REPORT, day)
    lake.publish(spark, day)


def run_init(spark: SparkSession, lake: Lake, through: _dt.date | None, run_ts) -> _dt.date:
    """Init mode: load landing days up to ``through`` (all when None) and build every table.

    Returns the snapshot day written: ``through``, or the last landing day when
    it is None. With nothing to load the tables are empty and dated by the run.
    """
    loaded = ingest_range(spark, lake, None, through, run_ts)
    if through is None:
        through = loaded[-1] if loaded else (run_ts or _dt.datetime.now(_dt.timezone.utc)).date()
    deliveries = _valid_deliveries(bronze_between(lake.deliveries(spark), None, through))
    consents = _valid_consents(bronze_between(lake.consents(spark), None, through))
    build_silver_and_report(spark, lake, deliveries, consents, through, run_ts)
    return through


def apply_daily(spark: SparkSession, lake: Lake, after: _dt.date, through: _dt.date, run_ts) -> DataFrame:
    """Bring every table from snapshot ``after`` to snapshot ``through`` using loaded bronze rows.

    Returns the refreshed report rows (the upsert source's keys with their
    reason), which callers may use as a change list.
    """
    batch = _valid_deliveries(bronze_between(lake.deliveries(spark), after, through))
    consent_batch = _valid_consents(bronze_between(lake.consents(spark), after, through))
    batch.persist(StorageLevel.MEMORY_AND_DISK)
    consent_batch.persist(StorageLevel.MEMORY_AND_DISK)

    def update(table: str, build: Callable[..., DataFrame], reads: list[tuple], buckets: list[int] | None = None) -> None:
        """Store what ``build`` makes of the stored tables ``reads``."""
        started = time.perf_counter()
        lake.write(build(*[lake.read(spark, *read) for read in reads]), table, through, buckets)
        lake.updates.append(Update(through, table, reads, time.perf_counter() - started))

    def changed_firsts() -> DataFrame:
        state = lake.read(spark, FIRST_DELIVERY, after, delivered)
        return lake.keep(incremental.first_delivery_changes(state, batch), "first_delivery_changes", through)

    def to_refresh() -> DataFrame:
        firsts = lake.read(spark, FIRST_DELIVERY, through)
        return lake.keep(incremental.users_to_refresh(firsts, changes, batch, consent_batch), "users_to_refresh", through)

    try:
        touched = lake.state(FIRST_DELIVERY).touched
        delivered, consented = together(lambda: touched(batch), lambda: touched(consent_batch))
        either = sorted({*delivered, *consented})
        changes, *_ = together(
            changed_firsts,
            lambda: update(
                FIRST_DELIVERY,
                lambda state: incremental.daily_first_delivery(state, batch, run_ts),
                [(FIRST_DELIVERY, after, delivered)],
                delivered,
            ),
            lambda: update(
                LOCKER_USAGE,
                lambda state: incremental.daily_locker_usage(state, batch, run_ts),
                [(LOCKER_USAGE, after, delivered)],
                delivered,
            ),
            lambda: update(
                CONSENT_HISTORY,
                lambda state: incremental.daily_consent_history(state, consent_batch),
                [(CONSENT_HISTORY, after, consented)],
                consented,
            ),
        )
        refresh, _ = together(
            to_refresh,
            lambda: update(
                CONSENT_AT_FIRST,
                lambda state, firsts, history: incremental.daily_consent_at_first(
                    state, firsts, history, changes, consent_batch, run_ts
                ),
                [(CONSENT_AT_FIRST, after, either), (FIRST_DELIVERY, through, either), (CONSENT_HISTORY, through, either)],
                either,
            ),
        )
        update(
            USER_REPORT,
            lambda *stored: incremental.daily_user_report(*stored, refresh),
            [
                (USER_REPORT, after),
                (FIRST_DELIVERY, through),
                *[(table, through, either) for table in (LOCKER_USAGE, CONSENT_AT_FIRST, CONSENT_HISTORY)],
            ],
        )
        lake.publish(spark, through)
    finally:
        batch.unpersist()
        consent_batch.unpersist()
    return refresh


def run_daily(spark: SparkSession, lake: Lake, after: _dt.date, through: _dt.date, run_ts) -> None:
    """Daily mode: load landing days ``after < d <= through``, then update every table."""
    if through <= after:
        raise ValueError(f"a daily run needs a later day: {after} .. {through}")
    ingest_range(spark, lake, after, through, run_ts)
    apply_daily(spark, lake, after, through, run_ts)


def rerun_from(
    spark: SparkSession,
    lake: Lake,
    grown_day: _dt.date,
    through: _dt.date,
    run_ts_of: Callable[[_dt.date], _dt.datetime],
) -> list[_dt.date]:
    """Recover after landing day ``grown_day`` gained files: rerun every run day from it.

    The run days are those with a stored report snapshot. Runs restart from the
    snapshot of the last run day before ``grown_day`` (an init run when there is
    none) and replace the snapshots from ``grown_day`` through ``through``;
    earlier snapshots are left as they are. Returns the days rerun.
    """
    days = lake.snapshot_days(spark)
    before = [d for d in days if d < grown_day]
    again = [d for d in days if grown_day <= d <= through]
    if not again:
        return []
    if before:
        previous = before[-1]
        todo = again
    else:
        previous = run_init(spark, lake, again[0], run_ts_of(again[0]))
        todo = again[1:]
    for day in todo:
        run_daily(spark, lake, previous, day, run_ts_of(day))
        previous = day
    return again
