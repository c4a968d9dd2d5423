"""UTC timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncating fractional seconds."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
    return F.substring(utc_ntz.cast("string"), 1, 19)


def format_utc_date(timestamp: Column | str) -> Column:
    return F.substring(format_utc_timestamp(timestamp), 1, 10)


def format_utc_month(timestamp: Column | str) -> Column:
    return F.substring(format_utc_timestamp(timestamp), 1, 7)


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, MICROS_PER_HOUR))
