"""Functions for dates and timezone-naive timestamps."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import convert_timezone, floor, lit, substring, to_date, when

from farewind.schemas import TIMESTAMP
from farewind.settings import SERVICE_UTC_OFFSET

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)

_ISO_SECONDS_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
_EPOCH_SECONDS_RANGE = (
    (datetime.min - EPOCH).total_seconds(),
    (datetime.max - EPOCH).total_seconds() - 1,
)


def timestamp_literal(value: date | datetime) -> Column:
    """Create a timezone-naive timestamp literal. A date is treated as midnight.

    Passing a datetime directly to ``lit`` would shift it by the system time zone.
    """
    return lit(value.isoformat()).cast(TIMESTAMP)


def service_day(run_time: datetime) -> date:
    """Return the date of ``run_time`` in the dashboard's time zone. A naive ``run_time`` is treated as UTC."""
    utc_time = run_time.astimezone(UTC) if run_time.tzinfo else run_time
    return (utc_time + SERVICE_UTC_OFFSET).date()


def service_date(utc_time: Column) -> Column:
    """Convert a UTC timestamp column to dates in the dashboard's time zone."""
    return to_date(utc_time + lit(SERVICE_UTC_OFFSET))


def iso_prefix(text: Column) -> Column:
    """Parse the leading ``yyyy-MM-ddTHH:mm:ss`` of an ISO string as wall-clock time, or return null if it is invalid.

    The UTC offsets in the feeds are meaningless. Applying them would break the join between flights and fares.
    """
    prefix = substring(text, 1, 19)
    return when(prefix.rlike(_ISO_SECONDS_PATTERN), prefix.try_cast(TIMESTAMP))


def format_date(timestamp: Column) -> Column:
    """Format the date of a timestamp as ``yyyy-MM-dd``."""
    return to_date(timestamp).cast("string")


def time_text(timestamp: Column) -> Column:
    """Format the time of day as ``HH:mm:ss``. Avoids ``date_format``, which shifts times that fall in a DST gap."""
    return substring(timestamp.cast("string"), 12, 8)


def epoch_to_date(seconds: Column, zone: str = "UTC") -> Column:
    """Convert epoch seconds to a date in ``zone``, or return null outside the years 1 to 9999."""
    utc_time = timestamp_literal(EPOCH) + lit(timedelta(seconds=1)) * floor(seconds)
    local_time = convert_timezone(lit("UTC"), lit(zone), utc_time)
    return when(seconds.between(*_EPOCH_SECONDS_RANGE), to_date(local_time))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a naive timestamp to microseconds since the epoch, without time zone conversion."""
    return (
        (timestamp - timestamp_literal(EPOCH)).cast("decimal(18,6)") * 1_000_000
    ).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a naive timestamp to whole seconds since the epoch, without time zone conversion."""
    return (timestamp - timestamp_literal(EPOCH)).cast("bigint")


def epoch_hours(timestamp: Column) -> Column:
    """Convert a naive timestamp to hours since the epoch, rounded down."""
    return floor(epoch_seconds(timestamp) / 3600)
