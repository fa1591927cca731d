"""Cleaning functions for text with encoding and export artifacts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, regexp_replace, trim, when

# Mojibake from incorrect decoding: a stray A-circumflex, a byte-order mark read as Latin-1, a no-break space.
ENCODING_ARTIFACTS = ("Â", "ï»¿", "\u00a0")

_SPACING = "(?:" + "|".join((" ", *ENCODING_ARTIFACTS)) + ")++"
_ASCII_WORD = "[!-^`-~]++"
_ALREADY_CLEAN = rf"^{_ASCII_WORD}(?:[ _]{_ASCII_WORD})*+(?<!_p)\z"


def null_unless(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return ``value`` if ``predicate`` holds, else null. Avoids the double evaluation of ``when`` and ``nullif``."""
    return get(F.filter(array(value), predicate), 0)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null, leaving other values unchanged."""
    return when(text != "", text)


def strip_encoding_artifacts(text: Column) -> Column:
    """Remove non-printable characters, collapse runs of encoding artifacts and spaces to one space, and trim."""
    printable = regexp_replace(text, r"\p{C}", "")
    return trim(regexp_replace(printable, _SPACING, " "))


def normalise_underscores(text: Column) -> Column:
    """Collapse and trim underscores, then drop one trailing ``_p`` export marker."""
    return regexp_replace(text, r"^_++|(?<=_)_++|_++(?:p_*+)?\z", "")


def clean_text(text: Column) -> Column:
    """Strip encoding artifacts and extra underscores; return null if the result is empty.

    Most values are plain ASCII words, so a single regex match serves as a fast path that skips the replacements.
    """
    cleaned = null_unless(
        normalise_underscores(strip_encoding_artifacts(text)), lambda value: value != ""
    )
    return when(text.rlike(_ALREADY_CLEAN), text).otherwise(cleaned)
