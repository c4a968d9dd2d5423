"""Building blocks for metadata validation rules. Values and conditions are SQL expressions."""

from collections.abc import Iterable
from dataclasses import dataclass, field

from demarca.functions.text import sql_text


@dataclass(frozen=True)
class Lookup:
    """A check against a lookup ``table``, with failure reasons for missing and rejected values.

    A lookup table has one row per ``value`` and a boolean ``accepted`` column.
    """

    table: str
    if_absent: str
    if_refused: str = "refused"


@dataclass(frozen=True)
class Requirement:
    """A constraint that ``value`` is non-null, matches no ``faults`` and passes the ``lookup``.

    ``faults`` maps each failure reason to the condition that triggers it.
    """

    value: str
    faults: dict[str, str] = field(default_factory=dict)
    lookup: Lookup | None = None


def any_of_required(*values: str) -> Requirement:
    return Requirement(f"coalesce({', '.join(values)})")


def required_when(condition: str, value: str) -> Requirement:
    return Requirement(f"IF({condition}, {value}, '')")


def length_equals(value: str, length: int) -> Requirement:
    return Requirement(value, {"length": f"length({value}) != {length}"})


def in_set(value: str, allowed: Iterable[str]) -> Requirement:
    """Require a value from a short, fixed list. Use ``in_reference`` for reference data."""
    allowed_sql = ", ".join(map(sql_text, allowed))
    return Requirement(value, {"not_allowed": f"{value} NOT IN ({allowed_sql})"})


def in_reference(value: str, table: str, reason: str) -> Requirement:
    return Requirement(value, lookup=Lookup(table, reason))


def exists_in_inventory(path: str) -> Requirement:
    return in_reference(path, "paths", "not_found")


def link_ok(url: str) -> Requirement:
    """Require that the URL has been probed and that its latest probe succeeded."""
    return Requirement(url, lookup=Lookup("links", "unprobed", "bad_status"))
