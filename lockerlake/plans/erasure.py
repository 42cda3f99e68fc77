"""Erasing users from everything that a lake stores.

A request names user ids. Their rows go from the landing folders, bronze,
quarantine, every snapshot of every table and the runs' key lists. Cohort sizes
in the stored reports then count the remaining users.

Only partitions that hold a listed id are written again, each by Spark's
partition overwrite: the old files are replaced once the new ones are complete.
Other partitions keep their files, so erasing the same users again writes
nothing. A run that was cut short is simply started again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lockerlake.functions.columns import landing_day_of_path
from lockerlake.plans.runs import SCHEMAS, USER_REPORT, Lake, partitions, stored_schema
from lockerlake.plans.silver import cohort_sizes
from lockerlake.plans.storage import new_run_dir, partition_folder, replace_partitions
from lockerlake.sources.files import list_dirs, path_exists, remove_own, writer
from lockerlake.sources.landing import CONSENT_FEED, DELIVERY_FEED, Feed, day_dir, landing_days, scan_landing

#: Landing folders replaced at a time.
PARALLEL = 8


def _holding(rows: DataFrame, users: DataFrame, part: Column) -> tuple[list, list]:
    """Values of ``part`` that hold a listed user, and those of them that hold nobody else."""
    listed = users.select("user_id", F.lit(True).alias("_listed"))
    marked = rows.select("user_id", part.alias("_part")).join(listed, "user_id", "left")
    found = marked.groupBy("_part").agg(F.count("_listed").alias("gone"), F.count(F.lit(1)).alias("all")).filter("gone > 0").collect()
    return [r["_part"] for r in found], [r["_part"] for r in found if r["gone"] == r["all"]]


def erase_from_table(
    spark: SparkSession, path: str, schema: T.StructType, parts: list[str], users: DataFrame, mend=lambda rows: rows
) -> list[str]:
    """Erase ``users`` (distinct ``user_id``) from the table at ``path``, partitioned by ``parts``.

    ``schema`` includes ``parts``. ``mend`` may correct the remaining rows of the
    partitions that are written again. Returns these partitions' folders.
    """
    if not path_exists(spark, path):
        return []
    rows = spark.read.schema(schema).parquet(path)
    folder = partition_folder(parts)
    held, emptied = _holding(rows, users, folder)
    if held:
        left = rows.filter(folder.isin(held)).join(users, "user_id", "left_anti")
        replace_partitions(mend(left).select(*schema.fieldNames()), path, parts, emptied)
    return sorted(held)


def erase_from_landing(spark: SparkSession, feed: Feed, root: str, users: DataFrame) -> list:
    """Erase ``users`` from a feed's landing folders; returns the days whose files were replaced.

    A folder cannot be read while it is replaced, so one job first writes the
    remaining rows of all these days elsewhere. That copy is removed once every
    folder is replaced; after a run that was cut short, it still has all rows.
    """
    days = landing_days(spark, root) if path_exists(spark, root) else []
    rows = scan_landing(spark, root, days, feed.schema)
    if rows is None:
        return []
    day = landing_day_of_path("source_file")
    held, _ = _holding(rows, users, day)
    if not held:
        return []
    left = scan_landing(spark, root, held, feed.schema).join(users, "user_id", "left_anti")
    copy = new_run_dir(spark, "erasure")
    writer(left.select(*feed.columns, day.alias("day")).hint("rebalance", "day")).partitionBy("day").parquet(copy)

    def replace(value) -> None:
        own = f"{copy}/day={value}"
        rest = spark.read.schema(feed.schema).parquet(own) if path_exists(spark, own) else spark.createDataFrame([], feed.schema)
        writer(rest).mode("overwrite").parquet(day_dir(root, value))

    with ThreadPoolExecutor(PARALLEL) as pool:
        list(pool.map(replace, held))
    remove_own(spark, copy)
    return sorted(held)


def erase_users(spark: SparkSession, lake: Lake, users: DataFrame) -> dict[str, list]:
    """Erase every row of ``users`` (``user_id``) from ``lake``; returns the partitions written per table.

    Ids compare byte for byte; rows without a ``user_id`` stay. ``users`` must
    not be read from the lake itself, and is computed once per table: persist it
    if that is costly. Files go in the order in which they are derived from each
    other, so that no run in between brings a user back.
    """
    users = users.select("user_id").filter("user_id IS NOT NULL").distinct()
    done = {
        "landing/deliveries": erase_from_landing(spark, DELIVERY_FEED, lake.delivery_landing, users),
        "landing/consents": erase_from_landing(spark, CONSENT_FEED, lake.consent_landing, users),
        "bronze/deliveries": erase_from_table(spark, lake.bronze_deliveries, DELIVERY_FEED.bronze_schema, ["ingest_date"], users),
        "bronze/consents": erase_from_table(spark, lake.bronze_consents, CONSENT_FEED.bronze_schema, ["ingest_date"], users),
    }
    if path_exists(spark, lake.quarantine):
        stored = spark.read.parquet(lake.quarantine).schema
        done["quarantine"] = erase_from_table(spark, lake.quarantine, stored, ["feed"], users)
    for path in list_dirs(spark, f"{lake.root}/work/*"):
        stored = spark.read.parquet(path).schema
        done[f"work/{path.rstrip('/').rsplit('/', 1)[1]}"] = erase_from_table(spark, path, stored, ["snapshot_date"], users)

    def resized(rows: DataFrame) -> DataFrame:
        """Reports with cohorts counted again: a report has one row for each user of a cohort."""
        keys = ["snapshot_date", "date_first_received_parcel"]
        return rows.drop("num_users_when_first_parcel").join(cohort_sizes(rows, keys), keys)

    for table in SCHEMAS:
        mend = resized if table == USER_REPORT else lambda rows: rows
        done[table] = erase_from_table(spark, lake.table_root(table), stored_schema(table), partitions(table), users, mend)
    return done
