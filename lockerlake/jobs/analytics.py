"""Locker and consent analytics over the feed tables.

All of these are aggregates whose partial results are combined map-side, so
the hub locker (about a tenth of all rows) sends one partial row per task
rather than its rows. Distinct counts are planned by Spark as a first
aggregate on ``(group, user)`` followed by a count, which spreads a hot group
over the user key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lockerlake.functions.columns import utc_date
from lockerlake.jobs.report import feed_ctes
from lockerlake.plans import silver
from lockerlake.plans.silver import non_empty_versions
from lockerlake.operators.history import version_in_force
from lockerlake.sources.feeds import read_consents, read_deliveries, valid_consents, valid_deliveries

#: Relative standard deviation asked of the distinct-user sketch.
SKETCH_RSD = 0.02
#: Lockers whose sketch estimate is at most this get an exact count instead.
#: At small cardinalities the sketch counts linearly and never overestimates by
#: more than rounding, so every locker with up to 100 users falls under it.
EXACT_BELOW = 150


def consent_at_each_delivery(spark, data_dir) -> DataFrame:
    """Every valid delivery with the consent version in force at its instant."""
    deliveries = valid_deliveries(read_deliveries(spark, data_dir))
    history = silver.consent_history(valid_consents(read_consents(spark, data_dir)))
    found = version_in_force(
        deliveries,
        non_empty_versions(history),
        "user_id",
        "timestamp",
        "start_timestamp",
        silver.withdrawal_last(),
        ["marketing_consent", "start_timestamp"],
    )
    return found.select(
        "user_id",
        "parcel_locker_id",
        "timestamp",
        F.col("marketing_consent").alias("consent_then"),
        F.col("start_timestamp").alias("version_start"),
    )


def locker_first_use_counts(spark, data_dir) -> DataFrame:
    """Per locker: users whose first delivery was there, and all deliveries there."""
    deliveries = valid_deliveries(read_deliveries(spark, data_dir))
    firsts = silver.first_deliveries(deliveries)
    first_users = firsts.groupBy(F.col("id_parcel_locker_first_used").alias("parcel_locker_id")).agg(
        F.count(F.lit(1)).alias("first_users")
    )
    per_locker = deliveries.groupBy("parcel_locker_id").agg(F.count(F.lit(1)).alias("deliveries"))
    return first_users.join(per_locker, "parcel_locker_id").select("parcel_locker_id", "first_users", "deliveries")


def _consent_of_users(spark, data_dir) -> DataFrame:
    """The report's consent columns and first-delivery date; lockers play no part in them."""
    firsts = silver.first_deliveries(valid_deliveries(read_deliveries(spark, data_dir)))
    history = silver.consent_history(valid_consents(read_consents(spark, data_dir)))
    now = silver.current_consent(history).withColumnRenamed("marketing_consent", "if_marketing_consent_when_reporting")
    at_first = silver.consent_at_first(firsts, history).select("user_id", "if_marketing_consent_when_first_parcel")
    users = firsts.select("user_id", "date_first_received_parcel")
    return users.join(at_first, "user_id", "left").join(now, "user_id", "left").fillna(False)


def consent_rate_by_cohort(spark, data_dir) -> DataFrame:
    """Per first-delivery date: cohort size, consent at first parcel and now."""
    report = _consent_of_users(spark, data_dir)

    def as_int(name: str):
        return F.col(name).cast("bigint")

    per_day = report.groupBy("date_first_received_parcel").agg(
        F.count(F.lit(1)).alias("cohort_users"),
        F.sum(as_int("if_marketing_consent_when_first_parcel")).alias("consent_at_first"),
        F.sum(as_int("if_marketing_consent_when_reporting")).alias("consent_now"),
    )
    return per_day.withColumn("share_at_first", F.col("consent_at_first") / F.col("cohort_users"))


def consent_transition_counts(spark, data_dir) -> DataFrame:
    """Report users by consent at first parcel versus consent now."""
    report = _consent_of_users(spark, data_dir)
    return report.groupBy(
        F.col("if_marketing_consent_when_first_parcel").alias("at_first"),
        F.col("if_marketing_consent_when_reporting").alias("now"),
    ).agg(F.count(F.lit(1)).alias("users"))


def busiest_lockers(spark, data_dir, top: int = 10) -> DataFrame:
    """The ``top`` lockers by valid deliveries (ties: smaller id), with distinct users."""
    deliveries = valid_deliveries(read_deliveries(spark, data_dir))
    per_locker = deliveries.groupBy("parcel_locker_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.countDistinct("user_id").alias("users")
    )
    ranked = per_locker.orderBy(F.col("deliveries").desc(), F.col("parcel_locker_id")).limit(top)
    order = Window.orderBy(F.col("deliveries").desc(), F.col("parcel_locker_id"))
    return ranked.select(
        F.row_number().over(order).alias("position"), "parcel_locker_id", "deliveries", "users"
    )


def locker_daily_load(spark, data_dir) -> DataFrame:
    """Deliveries and distinct users per locker and UTC delivery day."""
    deliveries = valid_deliveries(read_deliveries(spark, data_dir))
    return deliveries.groupBy("parcel_locker_id", utc_date("timestamp").alias("delivery_date")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.countDistinct("user_id").alias("users")
    )


def locker_zone_load(spark, data_dir) -> DataFrame:
    """Deliveries and distinct users per locker zone and week, for planning capacity.

    The zone is the letter in the locker id, whatever its case and the blanks
    around the id; NULL for ids of another form. Weeks start on Monday, in UTC.
    """
    deliveries = valid_deliveries(read_deliveries(spark, data_dir))
    letter = F.upper(F.regexp_extract("parcel_locker_id", r"\A *[Ll][Kk]([A-Za-z])[0-9]{5} *\z", 1))
    return deliveries.groupBy(F.nullif(letter, F.lit("")).alias("zone"), _week("timestamp").alias("week_start")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.countDistinct("user_id").alias("users")
    )


def _week(instant: str) -> Column:
    return F.trunc(utc_date(instant), "week")


def cohort_retention(spark, data_dir) -> DataFrame:
    """How many users of each first-delivery week receive parcels again in each later week.

    A user is reduced to the set of their active weeks in one shuffle. What
    follows has one row per pair of weeks, so its windows see no user rows.
    """
    deliveries = valid_deliveries(read_deliveries(spark, data_dir))
    users = deliveries.groupBy("user_id").agg(F.collect_set(_week("timestamp")).alias("weeks"))
    active = users.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    pairs = active.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("users"))
    cohorts = pairs.groupBy("cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "users"))).alias("active"), F.max("week").alias("last")
    )
    cohorts = cohorts.withColumn("last", F.max("last").over(Window.partitionBy()))
    weeks = F.sequence("cohort_week", "last", F.expr("INTERVAL 7 DAYS"))
    counted = cohorts.select("cohort_week", "active", F.posexplode(weeks).alias("weeks_since", "week"))
    return counted.select(
        "cohort_week",
        "weeks_since",
        F.col("active")[F.col("cohort_week")].alias("cohort_users"),
        F.coalesce(F.col("active")[F.col("week")], F.lit(0)).cast("bigint").alias("active_users"),
    ).withColumn("retention", F.col("active_users") / F.col("cohort_users"))


def consented_users_by_day(spark, data_dir) -> DataFrame:
    """Users who consent at the end of each UTC day, with those gained and lost since the day before.

    Changes are first reduced to one value per user and day (a withdrawal wins
    at equal instants), so even a user with very many changes has at most one
    row per day in the ordered step.
    """
    consents = valid_consents(read_consents(spark, data_dir))
    last = F.max(F.struct("timestamp", silver.withdrawal_last().alias("withdrawn")))
    ends = consents.groupBy("user_id", utc_date("timestamp").alias("day")).agg((~last["withdrawn"]).alias("consents"))
    before = F.coalesce(F.lag("consents").over(Window.partitionBy("user_id").orderBy("day")), F.lit(False))
    changes = ends.withColumn("before", before).groupBy("day").agg(
        F.count_if(F.col("consents") & ~F.col("before")).alias("gained"),
        F.count_if(~F.col("consents") & F.col("before")).alias("lost"),
    )
    # One row per day from here on.
    by_day = Window.orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.col("day"))
    total = F.sum(F.col("gained") - F.col("lost")).over(by_day)
    filled = changes.select("day", "gained", "lost", total.alias("consenting_users"), until.alias("until"))
    days = filled.select("*", F.posexplode(F.sequence("day", "until")).alias("after", "_day"))
    return days.select(
        F.col("_day").alias("day"),
        "consenting_users",
        *[F.when(F.col("after") == 0, F.col(c)).otherwise(0).cast("bigint").alias(c) for c in ("gained", "lost")],
    )


def approx_distinct_users_per_locker(spark, data_dir) -> DataFrame:
    """Distinct users per locker from a HyperLogLog++ sketch, exact for small lockers.

    The sketch is a fixed-size partial aggregate, so no locker's users are ever
    gathered in one place. Lockers the sketch puts at ``EXACT_BELOW`` users or
    fewer are counted exactly from their distinct ``(locker, user)`` pairs; those
    pairs are few by construction.
    """
    deliveries = valid_deliveries(read_deliveries(spark, data_dir)).select("parcel_locker_id", "user_id")
    sketch = deliveries.groupBy("parcel_locker_id").agg(
        F.approx_count_distinct("user_id", SKETCH_RSD).alias("approx_users")
    )
    small = sketch.filter(F.col("approx_users") <= EXACT_BELOW).select("parcel_locker_id")
    exact = (
        deliveries.join(small, "parcel_locker_id", "left_semi")
        .groupBy("parcel_locker_id")
        .agg(F.countDistinct("user_id").alias("exact_users"))
    )
    return sketch.join(exact, "parcel_locker_id", "left").select(
        "parcel_locker_id", F.coalesce("exact_users", "approx_users").alias("approx_users")
    )


def _lateness(df: DataFrame, feed: str) -> DataFrame:
    return df.select(
        F.lit(feed).alias("feed"),
        "landing_date",
        F.datediff("landing_date", utc_date("timestamp")).alias("lateness_days"),
    )


def feed_lateness(spark, data_dir) -> DataFrame:
    """``feed, landing_date, lateness_days`` for every row of both batch feeds."""
    return _lateness(read_deliveries(spark, data_dir), "deliveries").unionByName(
        _lateness(read_consents(spark, data_dir), "consents")
    )


QUANTILES = [0.5, 0.9, 0.99]


def approx_lateness_quantiles(spark, data_dir, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile arrival delay per feed.

    ``percentile_approx`` keeps a bounded summary per task and merges them, with
    rank error at most ``1 / accuracy`` of the row count.
    """
    late = feed_lateness(spark, data_dir).filter(F.col("lateness_days").isNotNull())
    per_feed = late.groupBy("feed").agg(
        F.percentile_approx("lateness_days", QUANTILES, accuracy).alias("_values")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("quantile"), F.col("_values").alias("value"))
    return per_feed.select("feed", F.explode(pairs).alias("_p")).select(
        "feed",
        F.col("_p.quantile").cast("double").alias("quantile"),
        F.col("_p.value").cast("int").alias("lateness_days"),
    )


CONSENT_AT_EACH_DELIVERY_SQL = (
    "WITH"
    + feed_ctes()
    + """SELECT d.user_id, d.parcel_locker_id, d.timestamp, h.marketing_consent AS consent_then,
       h.start_timestamp AS version_start
FROM d LEFT JOIN hist h
  ON h.user_id = d.user_id AND h.start_timestamp <= d.timestamp
 AND (h.end_timestamp IS NULL OR d.timestamp < h.end_timestamp)"""
)

LOCKER_FIRST_USE_COUNTS_SQL = (
    "WITH"
    + feed_ctes()
    + """SELECT f.parcel_locker_id, f.first_users, l.deliveries
FROM (SELECT parcel_locker_id, count(*) AS first_users FROM firsts GROUP BY 1) f
JOIN (SELECT parcel_locker_id, count(*) AS deliveries FROM d GROUP BY 1) l USING (parcel_locker_id)"""
)

CONSENT_RATE_BY_COHORT_SQL = (
    "WITH"
    + feed_ctes()
    + """SELECT date_first_received_parcel, count(*) AS cohort_users,
       CAST(sum(CAST(if_marketing_consent_when_first_parcel AS INT)) AS BIGINT) AS consent_at_first,
       CAST(sum(CAST(if_marketing_consent_when_reporting AS INT)) AS BIGINT) AS consent_now,
       sum(CAST(if_marketing_consent_when_first_parcel AS INT)) / count(*) AS share_at_first
FROM report GROUP BY 1"""
)

CONSENT_TRANSITION_COUNTS_SQL = (
    "WITH"
    + feed_ctes()
    + """SELECT if_marketing_consent_when_first_parcel AS at_first, if_marketing_consent_when_reporting AS now,
       count(*) AS users
FROM report GROUP BY 1, 2"""
)

BUSIEST_LOCKERS_SQL = (
    "WITH"
    + feed_ctes()
    + """SELECT CAST(row_number() OVER (ORDER BY deliveries DESC, parcel_locker_id) AS INT) AS position,
       parcel_locker_id, deliveries, users
FROM (SELECT parcel_locker_id, count(*) AS deliveries, count(DISTINCT user_id) AS users FROM d GROUP BY 1)
QUALIFY position <= 10"""
)

LOCKER_DAILY_LOAD_SQL = (
    "WITH"
    + feed_ctes()
    + """SELECT parcel_locker_id, CAST(timezone('UTC', timestamp) AS DATE) AS delivery_date,
       count(*) AS deliveries, count(DISTINCT user_id) AS users
FROM d GROUP BY 1, 2"""
)

LOCKER_ZONE_LOAD_SQL = (
    "WITH"
    + feed_ctes()
    + """SELECT nullif(upper(regexp_extract(parcel_locker_id, '^ *[Ll][Kk]([A-Za-z])[0-9]{5} *$', 1)), '') AS zone,
       CAST(date_trunc('week', timezone('UTC', timestamp)) AS DATE) AS week_start,
       count(*) AS deliveries, count(DISTINCT user_id) AS users
FROM d GROUP BY 1, 2"""
)

COHORT_RETENTION_SQL = (
    "WITH"
    + feed_ctes()
    + """, w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', timestamp)) AS DATE) AS week FROM d),
first_week AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY 1),
size AS (SELECT cohort_week, count(*) AS cohort_users FROM first_week GROUP BY 1),
weeks AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM w)
SELECT s.cohort_week, CAST((k.week - s.cohort_week) // 7 AS INT) AS weeks_since, s.cohort_users,
       count(w.user_id) AS active_users, count(w.user_id) / s.cohort_users AS retention
FROM size s JOIN weeks k ON k.week >= s.cohort_week
JOIN first_week f ON f.cohort_week = s.cohort_week
LEFT JOIN w ON w.user_id = f.user_id AND w.week = k.week
GROUP BY s.cohort_week, k.week, s.cohort_users"""
)

CONSENTED_USERS_BY_DAY_SQL = (
    "WITH"
    + feed_ctes()
    + """, days AS (
  SELECT CAST(unnest(generate_series(min(t), max(t), INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT CAST(timezone('UTC', timestamp) AS DATE) AS t FROM c)
), state AS (
  SELECT k.day, h.user_id FROM days k JOIN hist h
    ON CAST(timezone('UTC', h.start_timestamp) AS DATE) <= k.day
   AND (h.end_timestamp IS NULL OR CAST(timezone('UTC', h.end_timestamp) AS DATE) > k.day)
  WHERE h.marketing_consent
)
SELECT k.day,
       (SELECT count(*) FROM state s WHERE s.day = k.day) AS consenting_users,
       (SELECT count(*) FROM state s ANTI JOIN state p ON p.user_id = s.user_id AND p.day = s.day - 1
        WHERE s.day = k.day) AS gained,
       (SELECT count(*) FROM state p ANTI JOIN state s ON s.user_id = p.user_id AND s.day = p.day + 1
        WHERE p.day = k.day - 1) AS lost
FROM days k"""
)
