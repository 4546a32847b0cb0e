"""Named parameters of the analytics, with their defaults.

Every threshold used by a formula lives here so that a job can override it
without touching the formula code.
"""

from __future__ import annotations

from datetime import datetime, timezone

# Report cut-off used when a caller gives none. Scheduled jobs pass the run's
# own time; the default is the end of the archived history the tools ship with.
REPORT_AS_OF = datetime(2026, 6, 30, 0, 0, 0, tzinfo=timezone.utc)

# League shown by the dashboard-style reports when none is given.
DEFAULT_LEAGUE = "Ember"

# Unit of account: its currency id, and the name of the larger rate currency.
CHAOS_CURRENCY_ID = 22
RATE_CURRENCY_NAME = "Divine Orb"

# Lookbacks used by the jobs and reports.
TRANSFORM_LOOKBACK = "2 hours"
DAY_LOOKBACK = "24 hours"
WEEK_LOOKBACK = "7 days"
HOUR_LOOKBACK = "1 hour"

# Page and board sizes.
PAGE_SIZE = 50
BOARD_SIZE = 100
CHART_SIZE = 20
OPPORTUNITIES_PER_POLL = 50

# Gem leveling: the level a gem is sold at, and profit per level as a share of value.
GEM_MAX_LEVEL = 20
GEM_PROFIT_PER_LEVEL = 0.1
# Listings at which an opportunity's confidence reaches 1.
OPPORTUNITY_FULL_CONFIDENCE_LISTINGS = 50

# Arbitrage confidence: minimum of the two listing counts -> base score.
CONFIDENCE_BASE = ((50, 90), (20, 70), (10, 50), (5, 30))
CONFIDENCE_FLOOR = 10
# Minimum spread percentage for an arbitrage signal.
MIN_SIGNAL_SPREAD_PCT = 0.01

# Price band thresholds (chaos) and summary thresholds.
HIGH_VALUE_CURRENCY = 100.0
HIGH_VALUE_CARD = 50.0

# Streaming lateness bound on poll time. A line is late beyond two hours, and a
# watermark also drops what lies exactly on it, hence the extra millisecond.
STREAM_LATENESS = "2 hours 1 millisecond"
