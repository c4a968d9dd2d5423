"""Default options and log file names for check requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demarca.functions.times import format_utc_timestamp

DEFAULT_OPTIONS = {"check_meta": True, "check_boundary": True, "skip_download": False}
# Placeholders: release ID, the three options in the order above, and the request timestamp.
LOG_NAME_FORMAT = "%s_CB_%s_CB_%s_SD_%s_TI_%s.csv"


def with_default_options(requests: DataFrame) -> DataFrame:
    """Fill null request options with their defaults."""
    return requests.fillna(DEFAULT_OPTIONS)


def log_name() -> Column:
    options = (
        F.when(F.col(option), "True").otherwise("False") for option in DEFAULT_OPTIONS
    )
    timestamp = F.translate(format_utc_timestamp("requested_at"), " ", "_")
    return F.format_string(LOG_NAME_FORMAT, "release_id", *options, timestamp)
