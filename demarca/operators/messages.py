"""Split the free-text columns of a file log into messages and pivot them into report columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG_KEY = ["release_id", "logged_at"]
SEPARATOR = " | "
# Fragments up to this length are treated as stray punctuation rather than messages.
TRIVIAL_LENGTH = 10


def split_messages(text_col: str, trivial_length: int = TRIVIAL_LENGTH) -> Column:
    """Split a text column into trimmed messages, preserving order and duplicates."""
    fragments = f"transform(split({text_col}, '[|]'), piece -> trim(piece))"
    return F.expr(f"filter({fragments}, piece -> length(piece) > {trivial_length})")


def distinct_messages(*text_cols: str, trivial_length: int = TRIVIAL_LENGTH) -> Column:
    """Return the sorted, distinct messages across the given text columns."""
    messages = split_messages(f"concat_ws('|', {', '.join(text_cols)})", trivial_length)
    return F.sort_array(F.array_distinct(messages))


def explode_messages(logs: DataFrame) -> DataFrame:
    """Return one row per occurrence of a ``message`` in a log, with its ``severity``."""
    return (
        logs.selectExpr(
            *LOG_KEY, "file_name", "error_text AS error", "warning_text AS warning"
        )
        .unpivot([*LOG_KEY, "file_name"], ["error", "warning"], "severity", "text")
        .withColumn("message", F.explode(split_messages("text")))
        .drop("text")
    )


def message_headers(df: DataFrame, log_key: Sequence[str]) -> DataFrame:
    """Compute each log's ``n_rows`` and ``header``, the sorted MD5 hashes of its ``messages``.

    The columns differ per log, so they are stored in an array; a pivot would give every log the
    union of all columns. ``collect_set`` holds one value per output column, regardless of row count.
    """
    return (
        df.select(*log_key, F.posexplode_outer("messages").alias("place", "message"))
        .groupBy(*log_key)
        .agg(
            F.sort_array(F.collect_set(F.md5("message"))).alias("header"),
            F.count_if(F.zeroifnull("place") == 0).alias("n_rows"),
        )
    )


def with_message_cells(df: DataFrame) -> DataFrame:
    """Add ``message_cells``: the row's message for each hash in ``header``, or an empty string."""
    messages_by_hash = (
        "map_from_arrays(transform(messages, message -> md5(message)), messages)"
    )
    cells = "transform(header, fingerprint -> coalesce(own[fingerprint], ''))"
    return df.selectExpr(
        "*", f"transform(array({messages_by_hash}), own -> {cells})[0] AS message_cells"
    )
