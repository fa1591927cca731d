"""Numeric parsing and null-aware arithmetic."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    lit,
    nanvl,
    regexp_replace,
    substring_index,
    when,
)

from loanlake.functions.text import (
    null_unless,
    strip_encoding_artifacts,
    normalise_underscores,
)

DECIMAL_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"

# Formatting characters to strip before parsing: percent, dollar, thousands separator, space.
NUMBER_FORMATTING_CHARS = "[%$, ]"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null so that they do not propagate through sums."""
    # Modulo infinity leaves a finite number unchanged and turns an infinite one into NaN.
    return nanvl(number % math.inf, lit(None))


def to_integer(text: Column) -> Column:
    """Parse text as an integer, truncating any fraction, so that ``6``, ``06`` and ``6.0`` are equal."""
    return text.try_cast("double").try_cast("int")


def to_money(text: Column, money_type: str = "float") -> Column:
    """An amount as a 32-bit float, or as another ``money_type`` such as ``decimal(18,2)``."""
    amount = text.try_cast(money_type)
    return (
        finite_or_null(amount).cast(money_type)
        if money_type in ("float", "double")
        else amount
    )


def to_cents(amount: Column) -> Column:
    """Round an amount half up to two decimals, so that sums are exact and independent of row order."""
    return amount.cast("double").try_cast("decimal(28,2)")


def total_cents(cents: Column) -> Column:
    """Sum two-decimal amounts across rows, treating nulls as 0."""
    return coalesce(F.sum(cents), lit(0)).try_cast("decimal(28,2)")


def is_plain_number(text: Column) -> Column:
    """Check whether a value is a number that needs no cleaning, which is the common case."""
    return text.rlike(r"^-?\d{1,300}+(?:\.\d*+)?\z")


def clean_number(text: Column) -> Column:
    """Parse a dirty feature value such as ``$1,200_`` as a double; return null if it is not a decimal number."""
    stripped = regexp_replace(
        normalise_underscores(strip_encoding_artifacts(text)),
        NUMBER_FORMATTING_CHARS,
        "",
    )
    validated = null_unless(
        stripped, lambda value: value.rlike(rf"^{DECIMAL_NUMBER}\z")
    )
    return when(is_plain_number(text), text.try_cast("double")).otherwise(
        finite_or_null(validated.cast("double"))
    )


def to_count(cleaned: Column) -> Column:
    """Parse cleaned text as an integer. Fractions are truncated; exponents and overflow return null."""
    stripped = regexp_replace(cleaned, NUMBER_FORMATTING_CHARS, "")
    number = null_unless(stripped, lambda value: value.rlike(r"^[+-]?\d++\.?\d*+\z"))
    return substring_index(number, ".", 1).try_cast("int")


def strict_sum(terms: Iterable[Column]) -> Column:
    """Sum across columns, returning null if any of them is null."""
    return reduce(operator.add, terms)


def array_sum(terms: Column) -> Column:
    """Sum a numeric array as a double, returning null if any element is null."""
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)
