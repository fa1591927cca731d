"""Final loan outcomes, ever-bad labels and label rule backtesting."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, explode, lit, try_divide, when

from loanlake.functions.delinquency import bad_flag, is_bad
from loanlake.months import MONTH
from loanlake.operators.joins import lookup_join, source_partition
from loanlake.policy import (
    BAD_DPD,
    COMPLETED_BEFORE,
    FINAL_MOB,
    STANDARD_RULE,
    LabelRule,
)
from loanlake.portfolio.curves import filter_completed_loans

FINAL_OUTCOME = LabelRule(BAD_DPD, FINAL_MOB)


def final_outcomes(
    loans: DataFrame,
    outcome: LabelRule = FINAL_OUTCOME,
    started_before: date = COMPLETED_BEFORE,
) -> DataFrame:
    """Return the final-instalment rows of completed loans with a bad flag."""
    final_rows = filter_completed_loans(loans, started_before).filter(
        col("installment_num") == outcome.mob
    )
    dpd_flag = bad_flag(outcome.dpd).alias("dpd_flag")
    return final_rows.select(
        "loan_id",
        "customer_id",
        "loan_start_date",
        MONTH,
        "overdue_amt",
        "dpd",
        dpd_flag,
    )


def label_ever_bad(loans: DataFrame, rule: LabelRule = STANDARD_RULE) -> DataFrame:
    """Label each loan by whether it was bad at any time up to the rule's month on book, even if it later cured.

    The label is null if the loan was never bad and has no row for that month.
    """
    mob = col("mob")
    # Sum one flag per month to avoid the extra shuffle of a distinct count.
    distinct_mob_count = sum(
        bool_or(mob == month).cast("int") for month in range(1, rule.mob + 1)
    )
    first_bad_mob = F.min(when(is_bad(rule.dpd), mob))
    return (
        loans.filter(col("loan_id").isNotNull() & mob.between(1, rule.mob))
        .groupBy("loan_id")
        .agg(
            distinct_mob_count.alias("mobs_seen"),
            F.max("dpd").alias("worst_dpd"),
            first_bad_mob.alias("first_bad_mob"),
            when(first_bad_mob.isNotNull(), 1)
            .when(F.max(mob) == rule.mob, 0)
            .alias("label"),
        )
    )


def backtest_rules(
    loans: DataFrame,
    rules: DataFrame,
    outcome: LabelRule = FINAL_OUTCOME,
    started_before: date = COMPLETED_BEFORE,
) -> DataFrame:
    """Compute each rule's confusion matrix, precision and recall against the final outcome of completed loans.

    Loans are pre-aggregated into a histogram of month on book, days past due and outcome before the join
    with the rules, so additional rules add no per-loan work.
    """
    required_mobs = rules.select(
        explode(array("label_mob", lit(outcome.mob))).alias("mob")
    ).distinct()
    completed_loans = filter_completed_loans(loans, started_before).filter(
        col("loan_id").isNotNull()
    )
    bad_outcome = F.max(when(col("mob") == outcome.mob, is_bad(outcome.dpd))).over(
        Window.partitionBy("loan_id")
    )
    histogram = (
        lookup_join(completed_loans, required_mobs, ["mob"], source_partition(), "semi")
        .groupBy("loan_id", "mob")
        .agg(F.max("dpd").alias("dpd"))
        .withColumn("bad", bad_outcome)
        .groupBy("mob", "dpd", "bad")
        .count()
    )

    def count_loans_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    predicted_bad = is_bad(col("min_dpd"))
    actual_bad = col("bad")
    true_pos = col("true_pos")
    return (
        rules.join(histogram, col("label_mob") == col("mob"), "left")
        .groupBy("rule_id")
        .agg(
            count_loans_where(predicted_bad & actual_bad).alias("true_pos"),
            count_loans_where(predicted_bad & ~actual_bad).alias("false_pos"),
            count_loans_where(~predicted_bad & actual_bad).alias("false_neg"),
            count_loans_where(~predicted_bad & ~actual_bad).alias("true_neg"),
        )
        .withColumns(
            {
                "flag_precision": try_divide(true_pos, true_pos + col("false_pos")),
                "flag_recall": try_divide(true_pos, true_pos + col("false_neg")),
            }
        )
    )
