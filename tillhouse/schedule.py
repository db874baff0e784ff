"""Run schedule for the 2024 reporting year.

Jobs take their run times as arguments instead of reading the system clock, so reruns are deterministic.
These values are the defaults for the functions in the ``queries`` modules.
"""

from datetime import date, datetime

YEAR_START = datetime(2024, 1, 1)
SECOND_QUARTER = datetime(2024, 4, 1)
THIRD_QUARTER = datetime(2024, 7, 1)
FOURTH_QUARTER = datetime(2024, 10, 1)
DECEMBER_RUN = datetime(2024, 12, 1)
MID_DECEMBER_RUN = datetime(2024, 12, 16)
YEAR_END_RUN = datetime(2025, 1, 1)

QUARTERLY_RUNS = (SECOND_QUARTER, THIRD_QUARTER, FOURTH_QUARTER, YEAR_END_RUN)
ORDER_LOAD_RUNS = (THIRD_QUARTER, DECEMBER_RUN, YEAR_END_RUN)
ALERT_RUNS = (datetime(2024, 1, 5), THIRD_QUARTER, YEAR_END_RUN, datetime(2025, 1, 3))
MONTHLY_CLOSES = (*(datetime(2024, month, 1) for month in range(2, 13)), YEAR_END_RUN)

FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2024, 12, 31)
BACKFILL_START = date(2024, 5, 15)
BACKFILL_END = date(2024, 7, 1)
