"""Transformations for upserting late-arriving loan corrections into the silver table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from loanlake.functions.dates import midnight_date
from loanlake.functions.text import empty_to_null
from loanlake.months import MONTH, Period, in_months
from loanlake.operators.dedup import latest_row_per_key
from loanlake.plans import bronze, silver
from loanlake.sources.feeds import LOAN_MONTH

# Stored on each corrected row, so that an older message cannot overwrite it later.
MESSAGE_VERSION = ("received_at", "restatement_id")


def get_latest_corrections(messages: DataFrame, months: Period) -> DataFrame:
    """Return the latest message per loan and month as a silver row, breaking ties by the highest id."""
    valid_messages = bronze.raw_loans(messages, months).filter(
        col("loan_id").isNotNull()
    )
    return silver.loans(latest_row_per_key(valid_messages, LOAN_MONTH, MESSAGE_VERSION))


def get_rejected_messages(messages: DataFrame, months: Period) -> DataFrame:
    """Return the distinct raw messages that lack a loan id or a valid date in ``months``, each with a ``reason``."""
    parsed = messages.select(
        struct("*").alias("sent"), "loan_id", midnight_date(col(MONTH)).alias(MONTH)
    )
    reason = (
        when(col(MONTH).isNull(), "unreadable_date")
        .when(~in_months(months), "not_a_kept_month")
        .when(empty_to_null(col("loan_id")).isNull(), "missing_loan_id")
    )
    return (
        parsed.select("sent.*", reason.alias("reason"))
        .filter(col("reason").isNotNull())
        .distinct()
    )


def prevailing(winners: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest row per key from the corrections in ``winners`` and the ``stored`` silver rows for their keys.

    Uncorrected rows are always replaced. Previously corrected rows are compared by version, which makes
    the merge idempotent and order-independent.
    """
    candidates = stored.filter(col("restatement_id").isNotNull()).unionByName(
        winners, allowMissingColumns=True
    )
    return latest_row_per_key(candidates, LOAN_MONTH, MESSAGE_VERSION)


def label_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the loan-months whose highest label was added, removed or flipped between two label sets."""
    old_rows = before.select(*LOAN_MONTH, col("label").alias("label_before"))
    new_rows = after.select(*LOAN_MONTH, col("label").alias("label_after"))
    old_label = col("label_before")
    new_label = col("label_after")
    change_type = (
        when(old_label.isNull(), "added")
        .when(new_label.isNull(), "removed")
        .otherwise("flipped")
    )
    return (
        old_rows.unionByName(new_rows, allowMissingColumns=True)
        .filter(col("loan_id").isNotNull())
        .groupBy(*LOAN_MONTH)
        .agg(
            F.max(old_label).alias("label_before"),
            F.max(new_label).alias("label_after"),
        )
        .filter(~old_label.eqNullSafe(new_label))
        .withColumn("change_type", change_type)
    )
