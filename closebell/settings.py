"""Defaults shared by the jobs."""

from datetime import datetime

MARKET_TIMEZONE = "America/New_York"
CLOSING_HOUR = 16
LOOK_BACK_DAYS = 180
MOVE_ALERT_PERCENT = 10

# Default as-of time for queries on a data directory, in the market time zone.
EXPORT_TIME = datetime(2024, 1, 17, 17)
EXPORT_DAY = EXPORT_TIME.date()
