"""Default parameters of the jobs when they are run without explicit ones.

Days are landing days. A daily batch holds the rows with
``BATCH_AFTER < landing_date <= BATCH_THROUGH``; the state it is applied to is
the one built from rows landed by ``BATCH_AFTER``. Run instants are fixed so
that the audit columns, and therefore results, are repeatable.
"""

from __future__ import annotations

import datetime as _dt

UTC = _dt.timezone.utc


def end_of_day(day: _dt.date) -> _dt.datetime:
    """23:59:59 UTC of ``day``: the run instant of the daily run of that day."""
    return _dt.datetime(day.year, day.month, day.day, 23, 59, 59, tzinfo=UTC)


#: Run instant of an init build over all rows.
RUN_TS = _dt.datetime(2025, 6, 1, 0, 0, 0, tzinfo=UTC)

#: Last landing day taken by the init state a daily batch is applied to.
BATCH_AFTER = _dt.date(2025, 2, 14)
#: Last landing day of the daily batch.
BATCH_THROUGH = _dt.date(2025, 2, 21)
#: Run instants of the init at ``BATCH_AFTER`` and the daily run through ``BATCH_THROUGH``.
RUN_TS_AFTER = end_of_day(BATCH_AFTER)
RUN_TS_THROUGH = end_of_day(BATCH_THROUGH)

#: Landing day of the report snapshot read by ``report_as_of``.
AS_OF_DAY = _dt.date(2025, 2, 28)
#: Last landing day taken by the init that starts a day-by-day replay.
FOLD_START = _dt.date(2025, 1, 12)
