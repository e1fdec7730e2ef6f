"""Fixed parameters of the standard reports over the 2022-2023 transaction book.

The book closes on 2023-12-31; year-end reports are computed as of that day
and stamped with the first moment of the next year, so that reruns over the
same input give the same tables.
"""

import datetime as dt

CLOSE_DATE = dt.date(2023, 12, 31)
CLOSE_RUN_TS = dt.datetime(2024, 1, 1, 0, 0, 0)
# Mid-year date for point-in-time lookups of the lifetime-value history.
MID_YEAR_DATE = dt.date(2023, 6, 30)
# Minimum rows a daily load must have before it may land, unless the caller sets another.
MIN_BATCH_ROWS = 500_000
# Minimum for a single folder of tables, which may hold a sample of a day.
MIN_FOLDER_ROWS = 1_000

# Rows that one daily load of a folder of tables must have.
MIN_LOAD_ROWS = 10
