"""Each delivery once, although its record may arrive by batch, by inbox or both ways."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["user_id", "parcel_locker_id", "timestamp"]
BATCH, INBOX = "batch", "inbox"


def deliveries_once(arrived: DataFrame) -> DataFrame:
    """One row per delivery from ``arrived`` (user, locker, instant, ``landed_on``, ``arrival``).

    Equal user, locker and instant make one delivery, however far apart its
    copies arrive. Records without one of the three are left out.
    """
    return arrived.dropna(subset=KEY).groupBy(*KEY).agg(
        F.min("landed_on").alias("first_landing"),
        F.count_if(F.col("arrival") == BATCH).alias("batch_rows"),
        F.count_if(F.col("arrival") == INBOX).alias("inbox_rows"),
    )


def later_copies(arrived: DataFrame) -> DataFrame:
    """Every record of a delivery but the first that arrived, numbered from 2; batch rows go first on a day."""
    copy = F.row_number().over(Window.partitionBy(*KEY).orderBy("landed_on", "arrival"))
    return arrived.dropna(subset=KEY).select(*KEY, "landed_on", "arrival", copy.alias("copy_no")).filter("copy_no > 1")
