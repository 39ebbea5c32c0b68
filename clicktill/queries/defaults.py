"""Default periods and reference timestamps for the predefined queries."""

from datetime import UTC, date, datetime

from clicktill.period import Period

ATTRIBUTION_PERIOD = Period(date(2026, 5, 1), date(2026, 6, 21))
CONTACT_PERIOD = Period(date(2026, 6, 1), date(2026, 6, 21))
REFRESHED_PERIOD = Period(date(2026, 6, 1), date(2026, 7, 21))

AS_OF = datetime(2026, 6, 24, tzinfo=UTC)

TOPICS_TRAIN_BEFORE = datetime(2026, 6, 1, tzinfo=UTC)
FORECAST_CUTOFF = datetime(2026, 5, 20, tzinfo=UTC)

# Leave a two-week gap so that every training label is known before the test period begins.
PROPENSITY_TRAIN_BEFORE = date(2026, 5, 1)
PROPENSITY_TEST_PERIOD = Period(date(2026, 5, 15), date(2026, 6, 9), "UTC")
