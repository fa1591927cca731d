"""Parsers for the date formats that each layer accepts.

Each parser validates the format with a regex before casting. Spark's cast alone is too lenient (it
accepts ``2023-07``), and its pattern-based parser depends on the session's time parser policy.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, when

_YEAR = r"(?!0000)\d{4}"
_HYPHENATED = _YEAR + r"-\d\d?-\d\d?"
_MIDNIGHT = r"[ T]00?:00?(?::00?(?:\.0*+)?)?Z?"


def _parse_date_if_matches(text: Column, pattern: str, separators: str = "") -> Column:
    normalized = text
    for separator in separators:
        normalized = replace(normalized, lit(separator), lit("-"))
    return when(text.rlike(rf"^{pattern}\z"), normalized.try_cast("date"))


def iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, such as ``2023-07-01``."""
    return _parse_date_if_matches(text, _YEAR + r"-\d\d-\d\d")


def hyphenated_date(text: Column) -> Column:
    """Parse a date such as ``2023-07-01`` or ``2023-7-1``, with no leading or trailing characters."""
    return _parse_date_if_matches(text, _HYPHENATED)


def midnight_date(text: Column) -> Column:
    """Parse a hyphenated date, allowing surrounding whitespace. Any time component must be midnight."""
    return _parse_date_if_matches(text, rf"\s*+{_HYPHENATED}(?:{_MIDNIGHT})?\s*+")


def date_without_time(text: Column) -> Column:
    """Parse a hyphenated date, allowing surrounding whitespace. Any time component is dropped."""
    return _parse_date_if_matches(text, rf"\s*+{_HYPHENATED}(?:[ T].*+)?\s*+")


def normalized_date(text: Column) -> Column:
    """Parse a year-month-day date separated by any mix of hyphens, dots and slashes."""
    return _parse_date_if_matches(
        text, _YEAR + r"[-./]\d\d?[-./]\d\d?", separators="./"
    )


def key_date(text: Column) -> Column:
    """Parse a year-month-day date separated by either two hyphens or two slashes."""
    return _parse_date_if_matches(text, _YEAR + r"([-/])\d\d?\1\d\d?", separators="/")
