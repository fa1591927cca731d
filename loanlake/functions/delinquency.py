"""Delinquency metrics derived from a loan's overdue amount and monthly instalment."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    ceil,
    coalesce,
    col,
    datediff,
    least,
    lit,
    month,
    when,
    year,
)

from loanlake.policy import BAD_DPD

# Minimum days past due for each delinquency bucket.
BUCKET_LOWER_BOUNDS = {"current": 0, "1-29": 1, "30-59": 30, "60-89": 60, "90+": 90}
UNKNOWN_BUCKET = "unknown"
BUCKETS = (*BUCKET_LOWER_BOUNDS, UNKNOWN_BUCKET)


def installments_missed(overdue_amount: Column, due_amount: Column) -> Column:
    """Return the number of missed instalments, rounded up, or 0 if the amount due is zero or null."""
    return when(
        due_amount != 0, ceil(overdue_amount / due_amount).try_cast("int")
    ).otherwise(0)


def first_missed_date(snapshot: Column, missed_count: Column) -> Column:
    """Return the due date of the oldest unpaid instalment, or null if there is none.

    Extreme arrears that would give a date before year 1 are clamped to January of year 1, so they count as bad.
    """
    max_months_back = (year(snapshot) - 1) * 12 + month(snapshot) - 1
    return when(
        missed_count > 0, add_months(snapshot, -least(missed_count, max_months_back))
    )


def days_past_due(
    snapshot: Column, overdue_amount: Column, missed_count: Column
) -> Column:
    """Return days since :func:`first_missed_date`: 0 if nothing is overdue, null if overdue with no such date."""
    return when(
        overdue_amount > 0,
        datediff(snapshot, first_missed_date(snapshot, missed_count)),
    ).otherwise(0)


def is_bad(min_dpd: int | Column = BAD_DPD) -> Column:
    """Return whether ``dpd`` is at least ``min_dpd``. A null ``dpd`` counts as good."""
    return coalesce(col("dpd") >= min_dpd, lit(False))


def bad_flag(min_dpd: int | Column = BAD_DPD) -> Column:
    """Return :func:`is_bad` as 1 or 0."""
    return is_bad(min_dpd).cast("int")


def delinquency_bucket(dpd: Column) -> Column:
    """Return the name of the delinquency bucket for ``dpd``."""
    bucket_cases = [
        when(dpd >= lower_bound, name)
        for name, lower_bound in reversed(BUCKET_LOWER_BOUNDS.items())
    ]
    return coalesce(*bucket_cases, lit(UNKNOWN_BUCKET))
