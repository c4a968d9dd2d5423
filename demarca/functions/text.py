"""String and path expressions. Case conversion is ASCII-only, so results are locale-independent."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column | str) -> Column:
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def last_segment(path: Column | str) -> Column:
    """Return the file or directory name at the end of a path."""
    return F.substring_index(path, "/", -1)


def second_segment(path: Column | str) -> Column:
    """Return the path segment directly under the release directory, or "" if there is none."""
    return F.coalesce(F.get(F.split(path, "/", 3), 1), F.lit(""))


def relative_path(path: Column | str) -> Column:
    """Strip the release directory so that paths can be compared across releases."""
    return F.element_at(F.split(path, "/", 2), -1)


def has_extension(path: Column | str, extension: str) -> Column:
    """Check whether the path has the given extension, ignoring case."""
    return F.regexp_like(path, F.lit(rf"(?i)\.{extension}\z"))


def country_prefix(file_name: Column | str) -> Column:
    """Return the first three characters of a file name, which should be its country code."""
    return F.substring(file_name, 1, 3)


def verdict(passed: Column) -> Column:
    return F.when(passed, "PASSED").otherwise("FAILED")


def sql_text(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
