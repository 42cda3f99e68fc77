"""Every change of the report over all landing days, as one plan.

A user's own part of the report changes only on days on which rows of theirs
land. So the report is derived once per user and such day, from running
minima, maxima and counts. Cohort sizes change when first deliveries appear or
move; each change reaches the cohort's members through a join on the date.

Both feeds are shuffled once, by user, and every step on users works on that
partitioning. Only the cohorts' sizes are broadcast: at most one row for each
pair of a first-delivery date and a landing day, however many users there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lockerlake.functions.columns import utc_date
from lockerlake.plans.report import REPORT_COLUMNS

_COHORT, _SIZE = "date_first_received_parcel", "num_users_when_first_parcel"
_OWN = [c for c in REPORT_COLUMNS if c not in ("user_id", _SIZE)]

#: Deliveries that one task takes, so that its memory does not grow with the feed.
ROWS_PER_TASK = 500_000


def _deliveries_by_day(deliveries: DataFrame) -> DataFrame:
    """What each landing day's deliveries bring a user: ``first``, ``top`` and ``second``.

    ``top`` and ``second`` are (minus count, locker), so the smaller one leads.
    A locker's count only grows, so the smallest entry so far is the leader. An
    entry of another locker either fails to pass the leader or pushes it down:
    the larger of the two is beaten, and the smallest beaten entry so far is
    the runner-up. So no day looks at earlier rows again.
    """
    used = deliveries.groupBy("user_id", "day", "parcel_locker_id").agg(
        F.count("*").alias("n"), F.min("timestamp").alias("timestamp")
    )
    count = F.sum("n").over(Window.partitionBy("user_id", "parcel_locker_id").orderBy("day"))
    before = Window.partitionBy("user_id").orderBy("day", "parcel_locker_id").rowsBetween(Window.unboundedPreceding, -1)
    used = used.withColumn("entry", F.struct((-count).alias("n"), "parcel_locker_id"))
    used = used.withColumn("leader", F.min("entry").over(before))
    beaten = F.when(F.col("leader.parcel_locker_id") != F.col("parcel_locker_id"), F.greatest("leader", "entry"))
    return used.groupBy("user_id", "day").agg(
        F.min(F.struct("timestamp", "parcel_locker_id")).alias("first"), F.min("entry").alias("top"), F.min(beaten).alias("second")
    )


def _first_spans(deliveries: DataFrame) -> DataFrame:
    """Each user's first deliveries as they were known: ``first`` from day ``since`` up to day ``until``.

    A first delivery moves only when an earlier one lands, so users have few spans.
    """
    in_order = Window.partitionBy("user_id").orderBy("day")
    landed = deliveries.groupBy("user_id", "day").agg(F.min(F.struct("timestamp", "parcel_locker_id")).alias("first"))
    known = landed.select("user_id", "day", F.min("first").over(in_order).alias("first"))
    spans = known.groupBy("user_id", "first").agg(F.min("day").alias("since"))
    return spans.withColumn("until", F.lead("since").over(Window.partitionBy("user_id").orderBy("since")))


def _state_by_day(deliveries: DataFrame, consents: DataFrame, spans: DataFrame) -> DataFrame:
    """Each user's own report columns after every landing day that brought rows of theirs."""
    keys = ["user_id", "day"]
    change = F.struct("timestamp", (~F.col("marketing_consent")).alias("withdrawn"), "marketing_consent")
    last = consents.groupBy(*keys).agg(F.max(change).alias("now"))

    # Changes that count for a first delivery, from the day on which both are known.
    changes = consents.select("user_id", F.col("day").alias("landed"), change.alias("change"))
    known = (F.col("until").isNull() | (F.col("landed") < F.col("until"))) & (F.col("change.timestamp") <= F.col("first.timestamp"))
    new = spans.join(changes, "user_id").filter(known).groupBy("user_id", F.greatest("landed", "since").alias("day"))

    landed = _deliveries_by_day(deliveries).unionByName(last, allowMissingColumns=True)
    landed = landed.unionByName(new.agg(F.max("change").alias("new")), allowMissingColumns=True)
    smallest, largest = ("first", "top", "second"), ("now", "new")
    days = landed.groupBy(*keys).agg(*[F.min(c).alias(c) for c in smallest], *[F.max(c).alias(c) for c in largest])
    so_far = Window.partitionBy("user_id").orderBy("day")
    days = days.select(*keys, *[F.min(c).over(so_far).alias(c) for c in smallest], F.max("now").over(so_far).alias("now"), "new")
    in_span = Window.partitionBy("user_id", "first").orderBy("day")
    days = days.filter("first is not null").withColumn("at_first", F.max("new").over(in_span))

    return days.select(
        *keys,
        F.col("first.parcel_locker_id").alias("id_parcel_locker_first_used"),
        utc_date("first.timestamp").alias(_COHORT),
        F.col("top.parcel_locker_id").alias("most_frequent_pl"),
        F.col("second.parcel_locker_id").alias("second_most_frequent_pl"),
        F.coalesce("at_first.marketing_consent", F.lit(False)).alias("if_marketing_consent_when_first_parcel"),
        F.coalesce("now.marketing_consent", F.lit(False)).alias("if_marketing_consent_when_reporting"),
    )


def _cohort_sizes(spans: DataFrame) -> DataFrame:
    """Size of each cohort from one change (``since``) up to the next (``until``)."""
    cohort = utc_date("first.timestamp")
    joined = spans.select(cohort.alias("cohort"), "since", F.lit(1).alias("n"))
    left = spans.filter("until is not null").select(cohort.alias("cohort"), F.col("until").alias("since"), F.lit(-1).alias("n"))
    changes = joined.union(left).groupBy("cohort", "since").agg(F.sum("n").alias("n")).filter("n <> 0")
    in_order = Window.partitionBy("cohort").orderBy("since")
    return changes.select(
        "cohort", "since", F.lead("since").over(in_order).alias("until"), F.sum("n").over(in_order).alias(_SIZE)
    )


def changes_by_day(deliveries: DataFrame, consents: DataFrame) -> DataFrame:
    """Report rows that are new or differ after each landing day, with ``snapshot_date`` and ``change_kind``.

    Both inputs hold counting rows with their landing day as ``day``.
    """
    tasks = max(deliveries.sparkSession.sparkContext.defaultParallelism, deliveries.count() // ROWS_PER_TASK)
    deliveries = deliveries.select("user_id", "day", "parcel_locker_id", "timestamp").repartition(tasks, "user_id")
    consents = consents.select("user_id", "day", "marketing_consent", "timestamp").repartition(tasks, "user_id")
    spans = _first_spans(deliveries)
    in_order = Window.partitionBy("user_id").orderBy("day")
    state = _state_by_day(deliveries, consents, spans).withColumns(
        {"before": F.lag(F.struct(*_OWN)).over(in_order), "next_day": F.lead("day").over(in_order)}
    )
    sizes = _cohort_sizes(spans)
    earlier = sizes.select(*[F.col(c).alias(f"old_{c}") for c in sizes.columns])

    then = (F.col("old_cohort") == F.col(f"before.{_COHORT}")) & (F.col("old_since") < F.col("day"))
    then = then & (F.col("old_until").isNull() | (F.col("old_until") >= F.col("day")))
    # A user's row holds until their next day: with the size of its own day, then with each later one.
    holds = (F.col("cohort") == F.col(_COHORT)) & (F.col("until").isNull() | (F.col("until") > F.col("day")))
    holds = holds & (F.col("next_day").isNull() | (F.col("since") < F.col("next_day")))
    rows = state.join(F.broadcast(earlier), then, "left").join(F.broadcast(sizes), holds)

    later = F.col("since") > F.col("day")
    same = F.struct(*_OWN).eqNullSafe(F.col("before")) & F.col(_SIZE).eqNullSafe(F.col(f"old_{_SIZE}"))
    kind = F.when(F.col("before").isNull() & ~later, "append").otherwise("update").alias("change_kind")
    return rows.filter(later | ~same).select(F.greatest("day", "since").alias("snapshot_date"), *REPORT_COLUMNS, kind)
