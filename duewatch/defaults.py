"""Default reporting dates, used when the caller doesn't provide any."""

from datetime import UTC, datetime

AS_OF = datetime(2024, 3, 15, tzinfo=UTC)

# Midnight boundaries of the quarter covered by portfolio reports.
QUARTER_START = datetime(2024, 1, 1, tzinfo=UTC)
QUARTER_END = datetime(2024, 4, 1, tzinfo=UTC)

# First and last nightly runs of the current month.
MONTH_START = datetime(2024, 3, 1, tzinfo=UTC)
MONTH_LAST_DAY = datetime(2024, 3, 31, tzinfo=UTC)

# First and last observation dates (Mondays) for model examples.
FIRST_EXAMPLE_TIME = datetime(2024, 1, 8, tzinfo=UTC)
LAST_EXAMPLE_TIME = datetime(2024, 3, 11, tzinfo=UTC)

# Latest midnight covered by the live feeds.
LIVE_AS_OF = datetime(2024, 4, 22, tzinfo=UTC)
