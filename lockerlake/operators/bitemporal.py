"""Two time lines at once: when a value held, and from which day on that was known.

A change of a key's value holds from its instant up to the key's next change.
Changes arrive late, so what was known differs from day to day: a change that
arrives later ends its predecessor's interval from its arrival on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Result rows handed over at a time.
ROWS = 1 << 16
#: Stands for a day that never comes.
NEVER = (1 << 31) - 1


class _Later:
    """The later changes of one key that are still some earlier change's next one on some day.

    The nearest comes last. Each arrived before all that are nearer, so there are
    never more of them than days on which changes arrived.
    """

    def __init__(self) -> None:
        self.seen: list[tuple] = []

    def ends(self, instant, arrived) -> list[tuple]:
        """(first day, end) of the interval that starts at ``instant``, as known from ``arrived`` on."""
        nearer = []
        while self.seen and self.seen[-1][0] > arrived:
            nearer.append(self.seen.pop())
        found = [(arrived, self.seen[-1][1] if self.seen else None), *reversed(nearer)]
        if self.seen and self.seen[-1][0] == arrived:
            self.seen.pop()
        self.seen.append((arrived, instant))
        return found


def _day(number: int) -> int | None:
    return None if number == NEVER else number


def _frame(rows: list[tuple]) -> pd.DataFrame:
    found = pd.DataFrame(rows, columns=["key", "value", "valid_from", "valid_to", "known_from", "known_to"])
    return found.astype({"valid_to": "Int64", "known_to": "Int32"})


def _versions(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Versions of changes that come by key, the latest first."""
    key, later, out = None, _Later(), []
    for frame in frames:
        for own, instant, arrived, refused in zip(*(frame[c].tolist() for c in ("key", "instant", "arrived", "refused"))):
            if own != key:
                key, later = own, _Later()
            steps = later.ends(instant, arrived)
            for (day, end), until in zip(steps, [d for d, _ in steps[1:]] + [NEVER]):
                # The value turns false on the day on which a refusal arrives.
                if day < refused:
                    out.append((own, True, instant, end, day, _day(min(refused, until))))
                if refused < until:
                    out.append((own, False, instant, end, max(day, refused), _day(until)))
        if len(out) >= ROWS:
            yield _frame(out)
            out = []
    if out:
        yield _frame(out)


def known_versions(changes: DataFrame, key: str, ts: str, value: str, arrived: str) -> DataFrame:
    """Every version of a key's boolean value that was ever known.

    ``key, value, valid_from, valid_to, known_from, known_to``: the value held
    from ``valid_from`` up to, not including, ``valid_to``, as far as was known on
    the days from ``known_from`` up to, not including, ``known_to``. An open end
    is NULL. Changes at one instant that disagree give false from the day on which
    the false one is known. Repeated changes add nothing. No column may be NULL.

    Each key's changes are read once, from the latest to the earliest, with a
    memory of at most one entry per day of arrival, so a key with very many
    changes never has to fit in memory.
    """
    day = F.datediff(F.col(arrived), F.lit("1970-01-01").cast("date"))
    per_instant = changes.groupBy(F.col(key).alias("key"), F.unix_micros(ts).alias("instant")).agg(
        F.min(day).alias("arrived"), F.min(F.when(F.col(value), NEVER).otherwise(day)).alias("refused")
    )
    by_key = per_instant.repartition("key").sortWithinPartitions("key", F.desc("instant"))
    found = by_key.mapInPandas(
        _versions, "key string, value boolean, valid_from long, valid_to long, known_from int, known_to int"
    )
    return found.select(
        F.col("key").alias(key),
        F.col("value").alias(value),
        F.timestamp_micros("valid_from").alias("valid_from"),
        F.timestamp_micros("valid_to").alias("valid_to"),
        F.date_from_unix_date("known_from").alias("known_from"),
        F.date_from_unix_date("known_to").alias("known_to"),
    )

