"""Jobs that apply restatements and late-arriving rows to existing loans and labels."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanlake.jobs import steps
from loanlake.months import ALL_MONTHS, Day, Period, resolve_months, parse_month
from loanlake.operators.joins import filter_by_keys
from loanlake.parallel import run_concurrently
from loanlake.plans import bronze, gold, restatements, silver
from loanlake.policy import STANDARD_RULE, LabelRule
from loanlake.sources.feeds import LOAN_MONTH
from loanlake.sources.lake import Lake
from loanlake.sources.storage import staged
from loanlake.sources.tables import Batch, StagedKeys, Table, staged_keys

log = logging.getLogger(__name__)


def apply_restatements(
    messages: DataFrame,
    lake: Lake,
    months: Period = ALL_MONTHS,
    rule: LabelRule = STANDARD_RULE,
) -> None:
    """Merge ``messages`` into the silver loans and, if the lake has a label store, into their labels.

    Inserted, deleted and updated labels are recorded in ``label_changes``, and messages that cannot be applied are
    quarantined. The resulting loans and labels do not depend on message batching, ordering or duplication.
    """
    tasks = [
        partial(_merge_restatements, messages, lake, months, rule),
        partial(_quarantine_invalid_restatements, messages, lake, months),
    ]
    run_concurrently(lake.spark, tasks)


def add_loans(
    loans: DataFrame,
    lake: Lake,
    batch: Batch,
    rule: LabelRule = STANDARD_RULE,
    judged: DataFrame | None = None,
) -> None:
    """Append a batch of silver loans and their labels exactly once, skipping keys that were already restated.

    If the loans at the rule's month on book can be read separately, pass them as ``judged`` to avoid a full scan.
    """
    lake.loans.recover()
    rows_by_table = {
        lake.loans: loans,
        lake.labels: gold.labels(loans if judged is None else judged, rule),
    }
    if "restatement_id" not in lake.loans.declare(loans).columns:
        _append(rows_by_table, lake, batch)
        return
    restated = lake.loans.rows_near(loans, batch.partitions).filter(
        col("restatement_id").isNotNull()
    )
    with staged_keys(restated.select(*LOAN_MONTH), LOAN_MONTH) as (_, [restated_keys]):
        _append(
            {
                table: filter_by_keys(df, restated_keys, "anti")
                for table, df in rows_by_table.items()
            },
            lake,
            batch,
        )


def rerun_loan_month(
    source: DataFrame,
    messages: DataFrame,
    lake: Lake,
    snapshot_date: Day,
    rule: LabelRule = STANDARD_RULE,
) -> int:
    """Rebuild one month of silver loans from the feed and its restatements, and return its row count.

    If the lake has a label store, the month's labels are rebuilt too.
    """
    month = parse_month(snapshot_date)
    loans = silver.loans(bronze.raw_loans(source, [month]))
    with staged(restatements.get_latest_corrections(messages, [month])) as updates:
        unchanged = filter_by_keys(loans, updates.select(*LOAN_MONTH), "anti")
        count = lake.loans.replace_months(
            unchanged.unionByName(updates, allowMissingColumns=True), [month]
        )[month]
    if lake.labels.exists():
        steps.build_labels(lake, [month], rule)
    return count


def _append(rows_by_table: Mapping[Table, DataFrame], lake: Lake, batch: Batch) -> None:
    run_concurrently(
        lake.spark,
        [partial(table.append_once, df, batch) for table, df in rows_by_table.items()],
    )


def _merge_restatements(
    messages: DataFrame, lake: Lake, months: Period, rule: LabelRule
) -> None:
    corrections = restatements.get_latest_corrections(messages, months)
    lake.loans.declare(corrections)
    lake.loans.recover()
    with staged_keys(corrections, LOAN_MONTH, [lake.loans, lake.labels]) as (
        updates,
        [keys],
    ):
        if not lake.labels.exists():
            lake.loans.merge(keys, partial(restatements.prevailing, updates))
            return
        # Stage the corrected rows for reuse by the labels: they are far smaller than the buckets they are merged into.
        with staged(
            restatements.prevailing(updates, lake.loans.rows_of(keys))
        ) as corrected:
            lake.loans.merge(keys, lambda _: corrected)
            _relabel(keys, corrected, lake, rule)


def _relabel(
    keys: StagedKeys, corrected: DataFrame, lake: Lake, rule: LabelRule
) -> None:
    # Record each change with its source message first, because the merge overwrites the old labels.
    lake.labels.recover()
    labels = lake.labels.declare(gold.labels(corrected, rule))
    changes = restatements.label_changes(lake.labels.rows_of(keys), labels)
    message_versions = corrected.select(*LOAN_MONTH, *restatements.MESSAGE_VERSION)
    lake.label_changes.append_new(
        changes.join(message_versions, list(LOAN_MONTH)), "restatement_id"
    )
    # Never leave a month partially labelled: the feature jobs treat a month with any label as complete.
    if unlabelled_months := lake.labels.unwritten_months(
        resolve_months(ALL_MONTHS, labels)
    ):
        steps.build_labels(lake, unlabelled_months, rule)
    lake.labels.merge(keys, lambda _: labels)


def _quarantine_invalid_restatements(
    messages: DataFrame, lake: Lake, months: Period
) -> None:
    quarantine = lake.quarantine("restatements")
    if rejected_count := quarantine.append_new(
        restatements.get_rejected_messages(messages, months), "restatement_id"
    ):
        log.warning(
            "%d restatements were not applied; see %s", rejected_count, quarantine.path
        )
