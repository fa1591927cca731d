"""Jobs that maintain the label history. Input may be batched arbitrarily, out of order or duplicated."""

from pyspark.sql import DataFrame

from loanlake.months import ALL_MONTHS, Period
from loanlake.plans import bronze, label_versions, silver
from loanlake.policy import STANDARD_RULE, LabelRule
from loanlake.sources.feeds import LOAN_MONTH
from loanlake.sources.lake import Lake
from loanlake.sources.storage import staged


def record_feed_labels(
    source: DataFrame,
    lake: Lake,
    months: Period = ALL_MONTHS,
    rule: LabelRule = STANDARD_RULE,
) -> None:
    """Record the original labels derived from the loan feed, before any restatement."""
    _update_label_history(
        label_versions.feed_events(
            silver.loans(bronze.raw_loans(source, months)), rule
        ),
        lake,
    )


def record_restatements(
    messages: DataFrame,
    lake: Lake,
    months: Period = ALL_MONTHS,
    rule: LabelRule = STANDARD_RULE,
) -> None:
    """Record label changes caused by restatements. A late message may split or merge closed validity intervals."""
    _update_label_history(
        label_versions.message_events(
            silver.loans(bronze.raw_loans(messages, months)), rule
        ),
        lake,
    )


def _update_label_history(events: DataFrame, lake: Lake) -> None:
    with staged(label_versions.deduplicate_events(events)) as incoming:
        keys = incoming.select(*LOAN_MONTH).distinct()
        lake.label_history.declare(
            label_versions.build_label_history(lake.label_events.declare(incoming))
        )
        lake.label_events.merge(
            keys,
            lambda existing: label_versions.deduplicate_events(
                existing.unionByName(incoming)
            ),
        )
        lake.label_history.merge(
            keys,
            lambda _: label_versions.build_label_history(
                lake.label_events.rows_of(keys)
            ),
        )
