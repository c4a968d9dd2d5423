"""HTTP status predicates. A null status means no response, and is neither OK nor transient."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = 200
# Status codes the drive returns for throttling or transient errors.
TRANSIENT_STATUSES = (403, 500, 503)


def is_ok(status_col: str = "http_status") -> Column:
    return F.col(status_col).eqNullSafe(OK)


def is_transient(status_col: str = "http_status") -> Column:
    return F.coalesce(F.col(status_col).isin(*TRANSIENT_STATUSES), F.lit(False))
