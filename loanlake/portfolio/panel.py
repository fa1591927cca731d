"""The loan panel: one row per loan and month, the basis for tracking loans over time.

Deduplicating to the panel first also protects per-loan windows from data skew: each loan id has at most
one row per month, however many rows the feed contains.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lead, when

from loanlake.functions.delinquency import delinquency_bucket
from loanlake.functions.names import named
from loanlake.months import MONTH
from loanlake.operators.dedup import first_row_per_key
from loanlake.sources.feeds import LOAN_MONTH


def build_loan_panel(loans: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate to the most delinquent row per loan and month, and add its delinquency ``bucket``.

    Selects the highest ``dpd`` (nulls last), breaking ties by sorting on the remaining columns. ``keep`` limits
    the output to the keys, ``dpd``, ``bucket`` and the listed columns, without changing which row is selected.
    """
    valid_loans = loans.filter(col("loan_id").isNotNull())
    output_cols = [
        name
        for name in loans.columns
        if keep is None or name in (*LOAN_MONTH, "dpd", *keep)
    ]
    if keep is not None and not keep:
        deduplicated = valid_loans.groupBy(*LOAN_MONTH).agg(F.max("dpd").alias("dpd"))
    else:
        # dpd is the primary sort key and mob duplicates installment_num. Moving them up allows column pruning.
        ordered_cols = [
            "dpd",
            *(name for name in loans.columns if name not in ("dpd", "mob")),
        ]
        ordered_cols.insert(ordered_cols.index("installment_num") + 1, "mob")
        value_cols = [name for name in output_cols if name not in LOAN_MONTH]
        deduplicated = first_row_per_key(
            valid_loans.select(*map(named, ordered_cols)),
            LOAN_MONTH,
            ["-dpd"],
            value_cols,
        )
    return deduplicated.select(
        *map(named, output_cols), delinquency_bucket(col("dpd")).alias("bucket")
    )


def loan_history_window() -> WindowSpec:
    """Return a window partitioned by loan and ordered by month."""
    return Window.partitionBy("loan_id").orderBy(MONTH)


def previous_month_value(column: str) -> Column:
    """Return the loan's value in the previous calendar month, or null if it has no row for that month."""
    return _adjacent_month_value(column, -1)


def next_month_value(column: str) -> Column:
    """Return the loan's value in the next calendar month, or null if it has no row for that month."""
    return _adjacent_month_value(column, 1)


def _adjacent_month_value(column: str, offset: int) -> Column:
    loan_window = loan_history_window()
    is_adjacent = lead(MONTH, offset).over(loan_window) == add_months(MONTH, offset)
    return when(is_adjacent, lead(column, offset).over(loan_window))
