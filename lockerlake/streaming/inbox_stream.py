"""Structured Streaming over the JSON inboxes.

Files dropped into an inbox are discovered by Spark's file source and read as
text lines. Each line is parsed with the fixed nullable schema of its feed
(``sources.inbox``); valid records and invalid lines go to separate sinks. Every
query keeps a checkpoint, so a restart takes only files it has not taken yet,
and ``availableNow`` drains what is there and stops, which suits a daily job.

Two kinds of sink are used:

- the Parquet file sink, append-only and exactly-once through its commit log,
  for bronze records and quarantined lines;
- a versioned table written from ``foreachBatch``: each micro-batch writes a new
  version of the key buckets it touches, named by its batch id, from their
  previous version, so a replayed batch rewrites the same files and the result
  stays exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lockerlake.functions.columns import source_file, utc_date, year_month
from lockerlake.plans.buckets import VersionedTable
from lockerlake.sources.files import path_exists
from lockerlake.sources.inbox import RecordSpec, parse_lines

#: Bytes of files taken per micro-batch; more files wait for the next one. Each
#: micro-batch writes the tables' buckets again, so many small files go together.
BYTES_PER_TRIGGER = 2 << 30
#: Groups of an inbox's file folders. Spark lists more than 32 folders in parallel.
FILE_GROUPS = 64
#: Files are taken however old they are; by default Spark skips those a week older than the newest.
MAX_FILE_AGE = "36500d"


def write_inbox_files(lines: DataFrame, inbox: str) -> None:
    """Write each ``file_name``'s lines, in ``line_no`` order, as one text file under ``inbox``.

    Lines of one file go to one task (``repartition`` on the name), which
    writes them in order into the file's own folder. These folders are grouped,
    so that a listing of the inbox takes a task per group, not one per file.
    """
    group = F.pmod(F.xxhash64("file_name"), F.lit(FILE_GROUPS)).alias("group")
    rows = lines.select(group, F.col("file_name").alias("file"), "line_no", "line")
    (
        rows.repartition("file")
        .sortWithinPartitions("group", "file", "line_no")
        .select("group", "file", "line")
        .write.mode("append")
        .partitionBy("group", "file")
        .text(inbox)
    )


def inbox_lines(spark: SparkSession, inbox: str) -> DataFrame:
    """A stream of every line of every file under ``inbox``, with the file's path."""
    stream = (
        spark.readStream.format("text")
        .schema("value string")
        .option("recursiveFileLookup", "true")
        .option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
        .option("maxFileAge", MAX_FILE_AGE)
        .load(inbox)
    )
    return stream.select(F.col("value").alias("line"), source_file().alias("source_file"))


def parsed_records(lines: DataFrame, spec: RecordSpec) -> DataFrame:
    """Valid records of a line stream with the event's UTC date and ``yyyyMM`` month."""
    date_col = spec.timestamp.replace("_timestamp", "_date")
    records = parse_lines(lines, spec).filter("is_valid").select(*spec.fields.keys())
    return records.withColumn(date_col, utc_date(spec.timestamp)).withColumn("year_month", year_month(date_col))


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_to_bronze(spark: SparkSession, inbox: str, spec: RecordSpec, table: str, quarantine: str, checkpoints: str) -> None:
    """Take the inbox's new files: records to ``table`` (by ``year_month``), bad lines to ``quarantine``.

    Two queries over the same inbox, each with its own checkpoint and file
    sink, so each is exactly-once on its own.
    """
    lines = inbox_lines(spark, inbox)
    good = (
        parsed_records(lines, spec)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("year_month")
        .option("checkpointLocation", f"{checkpoints}/records")
        .trigger(availableNow=True)
        .start(table)
    )
    bad = (
        parse_lines(lines, spec)
        .filter(~F.col("is_valid"))
        .select(F.lit(spec.feed).alias("feed"), "source_file", "line")
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{checkpoints}/quarantine")
        .trigger(availableNow=True)
        .start(quarantine)
    )
    _drain(good)
    _drain(bad)


def read_bronze_stream_table(spark: SparkSession, table: str, spec: RecordSpec) -> DataFrame:
    """The records a bronze stream sink holds, read through its commit log."""
    date_col = spec.timestamp.replace("_timestamp", "_date")
    schema = T.StructType(
        spec.schema.fields + [T.StructField(date_col, T.DateType()), T.StructField("year_month", T.StringType())]
    )
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table)


def versioned_sink(table: VersionedTable, step: Callable[[DataFrame, DataFrame], DataFrame]):
    """A ``foreachBatch`` function writing ``step(previous version, batch)`` as version ``batch_id``.

    ``step`` gets the buckets that the batch falls into and must keep every key
    that it is given. A replayed batch reads the same previous versions and
    overwrites the same folder, so replays change nothing.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            if buckets := table.touched(batch):
                table.write(step(table.read(spark, batch_id, buckets), batch), batch_id)
        finally:
            batch.unpersist()

    return sink


def run_foreach_batch(stream: DataFrame, sink, checkpoint: str) -> None:
    """Drain the available input through ``sink`` and stop."""
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)
