"""Silver: typed loans with their days past due, and cleaned features with one row per customer and month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from loanlake.functions import delinquency
from loanlake.functions.dates import date_without_time, key_date
from loanlake.functions.numbers import clean_number, to_integer, to_money
from loanlake.functions.text import clean_text
from loanlake.months import MONTH
from loanlake.operators.columns import map_text_columns
from loanlake.operators.dedup import get_tiebreak_columns, first_row_per_key
from loanlake.plans.bronze import normalize_column_names
from loanlake.sources.feeds import (
    CUSTOMER_MONTH,
    LOAN_AMOUNT_COLUMNS,
    LOAN_COUNT_COLUMNS,
    LOANS,
    Feed,
)


def loan_casts(money_type: str = "float") -> dict[str, Column]:
    """Return cast expressions for the loan columns that can fail to parse, keyed by column name."""
    return {
        "loan_start_date": date_without_time(col("loan_start_date").cast("string")),
        **{name: to_integer(col(name)) for name in LOAN_COUNT_COLUMNS},
        **{name: to_money(col(name), money_type) for name in LOAN_AMOUNT_COLUMNS},
    }


def enforce_loan_schema(bronze: DataFrame, money_type: str = "float") -> DataFrame:
    """Enforce the loan schema. A missing column is an error; extra columns pass through."""
    key_casts = {name: col(name).cast("string") for name in ("loan_id", "customer_id")}
    key_casts[MONTH] = col(MONTH).try_cast("date")
    return normalize_column_names(bronze, LOANS).withColumns(
        key_casts | loan_casts(money_type)
    )


def loans(
    bronze: DataFrame, fill_missing: bool = False, money_type: str = "float"
) -> DataFrame:
    """Return typed loans with ``mob``, ``installments_missed``, ``first_missed_date`` and ``dpd``.

    Missing numeric values stay null unless ``fill_missing`` replaces them with 0. Amounts are 32-bit floats by
    default, which can overstate the instalments missed by one; ``money_type="decimal(18,2)"`` is exact.
    """
    snapshot = col(MONTH)
    overdue = col("overdue_amt")
    missed = col("installments_missed")
    typed_loans = enforce_loan_schema(bronze, money_type).withColumns(
        {
            "mob": col("installment_num"),
            "installments_missed": delinquency.installments_missed(
                overdue, col("due_amt")
            ),
        }
    )
    return (typed_loans.fillna(0) if fill_missing else typed_loans).withColumns(
        {
            "first_missed_date": delinquency.first_missed_date(snapshot, missed),
            "dpd": delinquency.days_past_due(snapshot, overdue, missed),
        }
    )


def clean_keys(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Normalize a feature feed's key column names, clean ``customer_id`` and parse ``snapshot_date``."""
    rows = normalize_column_names(bronze, feed)
    key_exprs = {"customer_id": clean_text(col("customer_id").cast("string"))}
    if (MONTH, "date") not in rows.dtypes:
        key_exprs[MONTH] = key_date(col(MONTH).cast("string"))
    return rows.withColumns(key_exprs)


def clean_values(rows: DataFrame, feed: Feed) -> DataFrame:
    """Parse the feed's numeric columns (matched by name) as doubles, and clean the other non-key string columns."""
    dtypes = {
        name: column_type
        for name, column_type in rows.dtypes
        if name not in CUSTOMER_MONTH
    }
    numeric_cols = feed.numeric.pick(dtypes)
    text_cols = [
        name for name in dtypes if name not in numeric_cols and dtypes[name] == "string"
    ]
    return map_text_columns(
        map_text_columns(rows, numeric_cols, clean_number), text_cols, clean_text
    )


def clean_features(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Clean and cast every bronze row of a feature feed, without deduplicating."""
    return clean_values(clean_keys(bronze, feed), feed)


def features(
    bronze: DataFrame, feed: Feed, keep: Sequence[str] | None = None
) -> DataFrame:
    """Clean a feature feed and deduplicate by customer and month, keeping the row whose values sort first.

    ``keep`` limits the result to the keys and these columns, without changing which row is chosen.
    """
    rows = normalize_column_names(bronze, feed)
    required_cols = {
        *CUSTOMER_MONTH,
        *get_tiebreak_columns(rows.columns, CUSTOMER_MONTH, keep),
    }
    pruned = rows.drop(*(name for name in rows.columns if name not in required_cols))
    return first_row_per_key(clean_features(pruned, feed), CUSTOMER_MONTH, keep=keep)
