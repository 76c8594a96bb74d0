"""Default job settings."""

from datetime import date, datetime, timezone

# The register's main feed, and the start timestamp for a source without a cursor.
MAIN_SOURCE = "enheter"
FEED_START = datetime(2026, 8, 12, tzinfo=timezone.utc)
FEED_PAGE_SIZE = 200

# The group job defaults to the real estate industry. A trial run takes 20 seeds from the first 100 search hits.
GROUP_INDUSTRY = "68"
TRIAL_HITS = 100
TRIAL_SEEDS = 20
REPORT_HEAD_ROWS = 30

# The predefined queries use a fixed clock to keep their results reproducible.
RUN_TIME = datetime(2026, 9, 10, tzinfo=timezone.utc)
REPORT_DAY = date(2026, 8, 27)
