"""Run parameters the stored-table jobs use when the caller gives none.

The archive covers 2026-03-02 .. 2026-04-12, so the default run date is a
day inside it; every job also accepts its own parameters.
"""

import datetime as dt

RUN_DAY = dt.datetime(2026, 3, 20)
# A run date after the archive ends: its baseline window holds no readings.
EMPTY_DAY = dt.datetime(2026, 5, 1)
NOTIFIED_AT = dt.datetime(2026, 4, 13, 9, 0, 0)
HOUR_RANGE = ("2026/03/10/00", "2026/03/12/23")
