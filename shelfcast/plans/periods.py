"""Default dates for job parameters."""

from datetime import date

# Several stores opened on this date, so earlier sales are not representative of current levels.
BASELINE_START = date(2023, 12, 1)
HISTORY_END = date(2024, 9, 30)

# The last month of history, held out for model evaluation.
HOLDOUT_MONTH = date(2024, 9, 1)
