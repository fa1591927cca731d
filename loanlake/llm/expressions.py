"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return transform(F.array(value), lambda bound: func(bound))[0]


def find_indexes(
    array: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return the zero-based indexes where ``predicate(element, index)`` is true."""
    return array_compact(
        transform(array, lambda element, index: when(predicate(element, index), index))
    )


def per_char_ratio(count: Column, text: Column) -> Column:
    """Return ``count`` per character of ``text``."""
    return count / greatest(length(text), lit(1))


def match_coverage(text: Column, pattern: str) -> Column:
    """Return the fraction of characters in ``text`` covered by matches of ``pattern``."""
    return per_char_ratio(
        length(text) - length(regexp_replace(text, pattern, "")), text
    )


def entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy of ``text`` in bits, or 0 if it is empty."""

    def compute_entropy(sorted_chars: Column) -> Column:
        run_ends = find_indexes(
            sorted_chars,
            lambda char, index: ~char.eqNullSafe(get(sorted_chars, index + 1)),
        )

        def add_run(acc: Column, end: Column) -> Column:
            probability = (end - acc["end"]) / size(sorted_chars)
            return struct(
                end.alias("end"),
                (acc["bits"] - probability * log2(probability)).alias("bits"),
            )

        return aggregate(
            run_ends, struct(lit(-1).alias("end"), lit(0.0).alias("bits")), add_run
        )["bits"]

    return bind(sort_array(split(text, "")), compute_entropy)
