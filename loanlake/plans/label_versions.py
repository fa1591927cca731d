"""Label version history (SCD Type 2), used to rebuild a model's training set as of any point in time.

An event records a loan-month's label as of ``received_at``: 0, 1, or null for no label. The original feed rows yield
one event with a null timestamp, which precedes all messages. Events, unlike versions, can be merged in any order.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from loanlake.functions.delinquency import bad_flag
from loanlake.policy import STANDARD_RULE, LabelRule
from loanlake.sources.feeds import LOAN_MONTH


def feed_events(loans: DataFrame, rule: LabelRule = STANDARD_RULE) -> DataFrame:
    """Build label events from uncorrected silver loans."""
    null_version = {
        "received_at": lit(None).cast("timestamp_ntz"),
        "restatement_id": lit(None).cast("bigint"),
    }
    return message_events(
        loans.filter(col("mob") == rule.mob).withColumns(null_version), rule
    )


def message_events(
    restatements: DataFrame, rule: LabelRule = STANDARD_RULE
) -> DataFrame:
    """Build label events from restatements typed as silver loans. One at another month on book retracts the label."""
    label = when(col("mob") == rule.mob, bad_flag(rule.dpd)).alias("label")
    return restatements.dropna(subset="loan_id").select(
        *LOAN_MONTH, "received_at", "restatement_id", label
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep one event per loan, month and timestamp: the highest message id, or the highest label for feed events."""
    max_event = F.max(struct("restatement_id", "label")).alias("winner")
    return (
        events.groupBy(*LOAN_MONTH, "received_at")
        .agg(max_event)
        .select(*LOAN_MONTH, "received_at", "winner.*")
    )


def build_label_history(events: DataFrame) -> DataFrame:
    """Collapse :func:`deduplicate_events` output into one validity interval per label version. Open bounds are null.

    No-op events are first dropped within each day, which spreads a frequently restated loan across tasks.
    """
    history_window = Window.partitionBy(*LOAN_MONTH).orderBy("received_at")
    for window in (
        history_window.partitionBy(*LOAN_MONTH, to_date("received_at")),
        history_window,
    ):
        is_change = ~lag("label", default=-1).over(window).eqNullSafe(col("label"))
        events = events.withColumn("is_change", is_change).filter("is_change")
    intervals = events.withColumn(
        "known_to", lead("received_at").over(history_window)
    ).dropna(subset="label")
    version = row_number().over(history_window).alias("version")
    return intervals.select(
        *LOAN_MONTH,
        version,
        "label",
        col("received_at").alias("known_from"),
        "known_to"
    )


def get_labels_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each label valid at ``as_of``, including messages received at exactly that time."""
    as_of_ts = lit(as_of.isoformat()).cast("timestamp_ntz")
    has_started = col("known_from") <= as_of_ts
    has_ended = col("known_to") <= as_of_ts
    return history.filter(
        coalesce(has_started, lit(True)) & ~coalesce(has_ended, lit(False))
    )
