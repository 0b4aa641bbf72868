"""Time expressions: log time parsing and the 10-second and hourly grids."""

from pyspark.sql import Column, functions as F

# Access-log time text, e.g. 14/Mar/2025:01:06:43 -0500 (English month names).
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def log_timestamp(text: Column) -> Column:
    """Parse an access-log time as an instant; null when it is not a valid date."""
    return F.try_to_timestamp(F.regexp_replace(text, r"\s", " "), F.lit(LOG_TIME_FORMAT))


def epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def from_epoch(seconds: Column) -> Column:
    return F.timestamp_seconds(seconds)


def floor10_seconds(seconds: Column) -> Column:
    """Round epoch seconds down to a multiple of 10 (also for negatives)."""
    return seconds - F.pmod(seconds, F.lit(10))


def floor10(ts: Column, offset: Column | int = 0) -> Column:
    """Add ``offset`` seconds to ``ts``, then round down to the 10-second grid."""
    shifted = F.unix_seconds(ts) + (offset if isinstance(offset, Column) else F.lit(offset))
    return F.timestamp_seconds(floor10_seconds(shifted))


def floor_hour(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def floor_minute(ts: Column) -> Column:
    return F.date_trunc("minute", ts)
