"""Business constants and default dates for jobs.

No transformation reads the system clock, so any run can be replayed. The CLI passes in the current time.
"""

from datetime import date, datetime, timedelta

HOME_AIRPORT = "ICN"

# The dashboard date and the exchange rate date roll over at midnight UTC+9.
SERVICE_UTC_OFFSET = timedelta(hours=9)

# Number of records in a full page of the schedule and catalog feeds.
PAGE_SIZE = 100

# Minimum time a passenger needs to change planes.
MIN_CONNECTION_MINUTES = 60

# Run times are in UTC.
DEFAULT_MART_RUN_TIME = datetime(2024, 1, 15, 1)
DEFAULT_LOAD_RUN_TIME = datetime(2024, 1, 17, 1)
DEFAULT_JOURNEY_START = datetime(2024, 1, 1)
DEFAULT_FLIGHT_CUTOFF = date(2024, 1, 9)
DEFAULT_WEATHER_CUTOFF = date(2024, 1, 1)
