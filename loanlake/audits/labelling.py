"""Audits of loans missing from the label store, a potential source of selection bias in model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    trunc,
    when,
)

from loanlake.functions.dates import midnight_date, normalized_date
from loanlake.functions.delinquency import is_bad
from loanlake.months import MONTH, Months, Period, in_months
from loanlake.plans import bronze, silver
from loanlake.policy import STANDARD_RULE, LabelRule
from loanlake.sources.feeds import LOANS


def compute_label_coverage(
    loans: DataFrame, months: Months, rule: LabelRule = STANDARD_RULE
) -> DataFrame:
    """Count total and ever-bad loans by vintage and label ``status``.

    An unlabelled loan's label month may fall before ``months`` (``before_history``) or after them (``too_young``).
    Otherwise the loan's history either skips that month (``month_missing``) or ends before it (``history_ends``).
    """
    label_month = add_months("vintage", rule.mob)
    status = (
        when(col("labelled"), "labelled")
        .when(col("vintage").isNull(), "no_start_date")
        .when(label_month < min(months), "before_history")
        .when(label_month > max(months), "too_young")
        .when(col("last_mob") > rule.mob, "month_missing")
        .otherwise("history_ends")
    )
    return (
        loans.filter(col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(
            trunc(F.min("loan_start_date"), "month").alias("vintage"),
            bool_or(col("mob") == rule.mob).alias("labelled"),
            F.max("mob").alias("last_mob"),
            bool_or(is_bad(rule.dpd)).alias("ever_bad"),
        )
        .groupBy("vintage", status.alias("status"))
        .agg(
            count("*").alias("loan_count"), count_if("ever_bad").alias("ever_bad_count")
        )
    )


def reconcile_bronze_tables(
    source: DataFrame, months: Period, rule: LabelRule = STANDARD_RULE
) -> DataFrame:
    """Count loan feed rows per month that land in both the raw and normalized bronze tables, or in only one.

    Labels are built from the raw table, so a row whose date only parses after normalization loses its label.
    """
    date_str = col(MONTH).cast("string")
    in_raw = col("_raw").isNotNull()
    in_normalized = col("_normalized").isNotNull()
    is_label_lost = ~in_raw & (col("mob") == rule.mob)
    return (
        bronze.normalize_column_names(source, LOANS)
        .withColumns(
            {"_raw": midnight_date(date_str), "_normalized": normalized_date(date_str)}
        )
        .withColumn(MONTH, coalesce("_raw", "_normalized"))
        .filter(in_months(months))
        .transform(silver.loans)
        .groupBy(MONTH)
        .agg(
            count_if(in_raw & in_normalized).alias("in_both"),
            count_if(~in_normalized).alias("raw_only"),
            count_if(~in_raw).alias("normalized_only"),
            count_if(is_label_lost).alias("lost_labels"),
            count_if(is_label_lost & is_bad(rule.dpd)).alias("lost_defaults"),
        )
    )
