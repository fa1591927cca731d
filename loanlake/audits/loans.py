"""Audits of loan records for missing data, precision errors and month-over-month inconsistencies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    greatest,
    lag,
    lit,
    months_between,
    when,
)

from loanlake.functions import delinquency
from loanlake.functions.numbers import to_cents, to_money
from loanlake.months import MONTH
from loanlake.policy import LABEL_MOB
from loanlake.portfolio.panel import (
    loan_history_window,
    build_loan_panel,
    previous_month_value,
)

MONEY_DECIMAL_TYPE = "decimal(18,2)"


def find_undated_arrears(loans: DataFrame, label_mob: int = LABEL_MOB) -> DataFrame:
    """Return rows in arrears with no positive ``due_amt``, which are treated as good because DPD cannot be derived."""
    due = col("due_amt")
    reason = (
        when(due.isNull(), "due_missing")
        .when(due == 0, "due_zero")
        .otherwise("due_negative")
    )
    return loans.filter((col("overdue_amt") > 0) & (coalesce(due, lit(0)) <= 0)).select(
        "loan_id",
        "customer_id",
        MONTH,
        "mob",
        "overdue_amt",
        reason.alias("reason"),
        col("mob").eqNullSafe(label_mob).alias("labelled_good"),
    )


def find_float_precision_errors(bronze_loans: DataFrame) -> DataFrame:
    """Return rows where decimal and 32-bit float amounts give different missed instalment counts."""
    due = col("due_amt")
    overdue = col("overdue_amt")
    amounts = bronze_loans.select(
        "loan_id",
        MONTH,
        to_money(due, MONEY_DECIMAL_TYPE).alias("due_amt"),
        to_money(overdue, MONEY_DECIMAL_TYPE).alias("overdue_amt"),
        delinquency.installments_missed(to_money(overdue), to_money(due)).alias(
            "missed_float"
        ),
    )
    missed_exact = col("missed_exact")
    missed_float = col("missed_float")
    return (
        amounts.filter((overdue > 0) & (due > 0))
        .withColumn("missed_exact", delinquency.installments_missed(overdue, due))
        .filter(missed_exact != missed_float)
        .select(
            "loan_id",
            MONTH,
            due,
            overdue,
            missed_exact,
            missed_float,
            delinquency.days_past_due(col(MONTH), overdue, missed_exact).alias(
                "dpd_exact"
            ),
            delinquency.days_past_due(col(MONTH), overdue, missed_float).alias(
                "dpd_float"
            ),
        )
    )


def find_ledger_breaks(loans: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Return loan-months whose arrears or balance do not reconcile with the prior month and amounts due and paid."""
    amount_cols = ["due_amt", "paid_amt", "overdue_amt", "balance"]
    due, paid, overdue, balance = map(to_cents, map(col, amount_cols))
    lag_cols = {
        "overdue_before": previous_month_value("overdue_amt"),
        "balance_before": previous_month_value("balance"),
    }
    discrepancies = {
        "overdue_gap": overdue - (to_cents(col("overdue_before")) + due - paid),
        "balance_gap": balance - (to_cents(col("balance_before")) - paid),
    }
    return (
        build_loan_panel(loans, amount_cols)
        .withColumns(lag_cols)
        .withColumns(discrepancies)
        .filter(greatest(*map(F.abs, discrepancies)) > to_cents(lit(tolerance)))
        .select(
            "loan_id",
            MONTH,
            *(
                col(name).try_cast(MONEY_DECIMAL_TYPE).alias(name)
                for name in discrepancies
            )
        )
    )


def find_snapshot_gaps(loans: DataFrame, label_mob: int = LABEL_MOB) -> DataFrame:
    """Return the gaps in each loan's monthly snapshots, flagging those that span the label month."""
    lag_cols = {
        "earlier": lag(MONTH).over(loan_history_window()),
        "earlier_mob": lag("mob").over(loan_history_window()),
    }
    months_missing = months_between(MONTH, "earlier").cast("int") - 1
    spans_label_month = (col("earlier_mob") < label_mob) & (col("mob") > label_mob)
    return (
        build_loan_panel(loans, ["mob"])
        .withColumns(lag_cols)
        .filter(months_missing > 0)
        .select(
            "loan_id",
            add_months("earlier", 1).alias("gap_start"),
            add_months(MONTH, -1).alias("gap_end"),
            months_missing.alias("months_missing"),
            coalesce(spans_label_month, lit(False)).alias("label_month_lost"),
        )
    )
