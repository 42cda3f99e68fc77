"""Silver and report tables built the way the original notebooks build them.

These keep the notebooks' behaviour where it differs from the stated
requirement, so that tables built by the old jobs can be reproduced and
compared with the corrected ones:

- consent at first parcel is one row per consent version, compared by calendar
  day with both ends inclusive, and open versions end on the run date;
- the report is an inner join of five parts, so a user appears once per
  consent version and users without any consent change are left out;
- both favourite lockers come from the top rank, so the runner-up is NULL
  unless the top count is tied;
- a late delivery corrects the first one only when its day is earlier.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockerlake.functions.columns import utc_date
from lockerlake.operators.usage import pivot_ranks, tied_top_pair, top_dense_ranks, usage_counts
from lockerlake.plans.report import with_cohort_sizes
from lockerlake.plans.silver import cohort_sizes, first_deliveries


def versions_flagged_by_day(history: DataFrame, firsts: DataFrame, run_date: _dt.date) -> DataFrame:
    """One row per consent version of users with a first delivery.

    The flag is the version's consent when the first-delivery date lies within
    ``[date(start), date(end) or run_date]``, else false. A user with several
    versions gets several rows; one without versions gets none.
    """
    holds = F.col("date_first_received_parcel").between(
        utc_date("start_timestamp"), F.coalesce(utc_date("end_timestamp"), F.lit(run_date))
    )
    joined = history.join(firsts.select("user_id", "date_first_received_parcel"), "user_id", "inner")
    return joined.select(
        "user_id",
        F.when(holds, F.col("marketing_consent")).otherwise(F.lit(False)).alias("if_marketing_consent_when_first_parcel"),
        "start_timestamp",
        "end_timestamp",
        "date_first_received_parcel",
    )


def top_pair_from_first_rank(counts: DataFrame) -> DataFrame:
    """Both favourites from dense rank 1 (see ``operators.usage.tied_top_pair``)."""
    ranked = top_dense_ranks(counts, "user_id", k=2)
    return tied_top_pair(pivot_ranks(ranked, "user_id", "parcel_locker_id"), "user_id")


def report_inner_join(deliveries: DataFrame, history: DataFrame, run_date: _dt.date) -> DataFrame:
    """The five-way inner-join report: one row per user and consent version."""
    firsts = first_deliveries(deliveries)
    top = top_pair_from_first_rank(usage_counts(deliveries, "user_id", "parcel_locker_id"))
    flagged = versions_flagged_by_day(history, firsts, run_date)
    current = history.filter(F.col("flag") == "current").select(
        "user_id", F.col("marketing_consent").alias("if_marketing_consent_when_reporting")
    )
    joined = (
        firsts.select("user_id", "id_parcel_locker_first_used", "date_first_received_parcel")
        .join(top, "user_id", "inner")
        .join(flagged.select("user_id", "if_marketing_consent_when_first_parcel"), "user_id", "inner")
        .join(current, "user_id", "inner")
    )
    return with_cohort_sizes(joined, cohort_sizes(firsts)).select(
        "user_id",
        "id_parcel_locker_first_used",
        "date_first_received_parcel",
        "most_frequent_pl",
        "second_most_frequent_pl",
        "if_marketing_consent_when_first_parcel",
        "num_users_when_first_parcel",
        "if_marketing_consent_when_reporting",
    )


def rows_before_stored_day(batch: DataFrame, stored_firsts: DataFrame) -> DataFrame:
    """Batch rows of known users whose UTC day is before their stored first day.

    A row earlier on the stored day itself is not caught: the comparison is by
    day, as the notebook's correction step does it.
    """
    stored = stored_firsts.select("user_id", F.col("date_first_received_parcel").alias("_stored_day"))
    return batch.join(
        stored, (batch["user_id"] == stored["user_id"]) & (utc_date(batch["timestamp"]) < stored["_stored_day"]), "left_semi"
    )

