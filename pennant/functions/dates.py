"""Expressions for dates and TIMESTAMP_NTZ values, which are always interpreted as UTC.

`date_trunc`, `timestamp_diff` and `unix_micros` first convert such timestamps using the session
time zone. These helpers avoid that conversion, so results are the same in every session.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from pennant.functions import ColumnOrName, as_column

_EPOCH = datetime(1970, 1, 1)


def moment(value: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def start_of_day(day: ColumnOrName) -> Column:
    """Convert a date to a TIMESTAMP_NTZ at 00:00:00."""
    return as_column(day).cast("timestamp_ntz")


def date_of(timestamp: ColumnOrName) -> Column:
    """Extract the date from a timestamp."""
    return as_column(timestamp).cast("date")


def start_of_month(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def seconds(duration: ColumnOrName) -> Column:
    """Convert an interval to seconds, keeping the fractional part."""
    return as_column(duration).cast("decimal(19,6)").cast("double")


def clamp_to_zero(duration: Column) -> Column:
    """Replace a negative or null interval with zero."""
    return F.greatest(duration, F.lit(timedelta(0)))


def time_bucket(
    timestamp: ColumnOrName, bucket_width: timedelta = timedelta(minutes=1)
) -> Column:
    """Return a timestamp's bucket index, counted from the Unix epoch. The index never decreases with time."""
    return F.floor(
        (as_column(timestamp) - moment(_EPOCH)).cast("long")
        / bucket_width.total_seconds()
    )


def as_instant(timestamp: ColumnOrName) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to TIMESTAMP_LTZ, the only type that supports watermarks."""
    return F.timestamp_seconds(
        (as_column(timestamp) - moment(_EPOCH)).cast("decimal(19,6)")
    )


def as_utc(instant: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_LTZ to a TIMESTAMP_NTZ in UTC."""
    return moment(_EPOCH) + (
        F.unix_micros(instant).cast("decimal(19,0)") / 1_000_000
    ).cast("interval second")


def to_epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to integer microseconds since the Unix epoch."""
    return F.unix_micros(as_instant(timestamp))


def date_from_parts(
    year: ColumnOrName, month: ColumnOrName, day: ColumnOrName
) -> Column:
    """Build a date from a four-digit year, a month and a day, or return null if it is invalid."""
    in_range = (
        as_column(year).between(1000, 9999)
        & (as_column(month) > 0)
        & (as_column(day) > 0)
    )
    return F.when(in_range, F.concat_ws("-", year, month, day).try_cast("date"))
