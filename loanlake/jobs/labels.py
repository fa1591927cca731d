"""Jobs that build the label store from the loan feed."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from loanlake.jobs import steps
from loanlake.jobs.ledger import RunLedger
from loanlake.months import (
    Day,
    Months,
    Period,
    resolve_months,
    parse_month,
    make_period,
)
from loanlake.plans import bronze, gold
from loanlake.policy import STANDARD_RULE, LabelRule
from loanlake.sources.lake import Lake
from loanlake.sources.tables import RowCounts, describe_columns

log = logging.getLogger(__name__)


def ingest_snapshot(source: DataFrame, lake: Lake, snapshot_date: Day) -> int:
    """Ingest one snapshot of the loan feed into bronze and return its row count."""
    month = parse_month(snapshot_date)
    return steps.ingest_raw_loans(source, lake, [month])[month]


def backfill_labels(
    source: DataFrame,
    lake: Lake,
    start: Day | None = None,
    end: Day | None = None,
    rule: LabelRule = STANDARD_RULE,
) -> dict[str, RowCounts]:
    """Write bronze loans, silver loans and labels for a range of months; return the row counts per layer.

    An omitted ``start`` or ``end`` defaults to the feed's first or last month, which requires scanning its dates.
    """
    counts = _write_layers(source, lake, _months_to_run(source, start, end), rule)
    log.info("%s now holds %d rows", lake.labels.path, lake.labels.read().count())
    return counts


def build_label_month(
    lake: Lake, snapshot_date: Day, rule: LabelRule = STANDARD_RULE
) -> int:
    """Label one month of the existing silver loans and return the number of labels."""
    month = parse_month(snapshot_date)
    log.info(
        "%s: read %d rows of %s",
        lake.loans.path,
        lake.loans.read([month]).count(),
        month,
    )
    label_count = steps.build_labels(lake, [month], rule)[month]
    log.info(
        "%s has the columns %s",
        lake.labels.path,
        describe_columns(lake.labels.read([month])),
    )
    return label_count


def resume_label_backfill(
    source: DataFrame,
    lake: Lake,
    start: Day | None = None,
    end: Day | None = None,
    rule: LabelRule = STANDARD_RULE,
    months_per_step: int = 12,
    verify: Callable[[Months], None] | None = None,
) -> Months:
    """Backfill the months that the ledger does not list as finished, and return them.

    Each step writes a batch of months to all three layers, then checkpoints them in the ledger.
    An interruption therefore loses at most one step, whose partial output the next run overwrites. Each
    step reads the feed once. The optional ``verify`` callback receives a step's months before they are
    marked as finished, and may raise to abort the run.
    """
    ledger = RunLedger(lake)
    finished, run_id = ledger.progress(rule)
    remaining = [
        month for month in _months_to_run(source, start, end) if month not in finished
    ]
    log.info("run %d: %d months remain", run_id, len(remaining))
    for offset in range(0, len(remaining), months_per_step):
        months = remaining[offset : offset + months_per_step]
        ledger.begin(run_id, months)
        counts = _write_layers(source, lake, months, rule)
        if verify:
            verify(months)
        ledger.finish(run_id, rule, counts["gold"])
    return remaining


def backfill_labels_by_rule(
    loans: DataFrame, rules: DataFrame, lake: Lake, months: Period
) -> None:
    """Write labels for every rule in ``rules``, overwriting only those definitions and ``months``."""
    # Safe to collect: each definition is a partition directory, so this list is smaller than the table's file listing.
    definitions = [row.label_def for row in gold.rule_definitions(rules).collect()]
    lake.labels_by_rule.replace(
        gold.labels_for_rules(loans, rules), definitions, resolve_months(months, loans)
    )


def _months_to_run(source: DataFrame, start: Day | None, end: Day | None) -> Months:
    period = make_period(start, end)
    return resolve_months(period, bronze.raw_loans(source, period))


def _write_layers(
    source: DataFrame, lake: Lake, months: Months, rule: LabelRule
) -> dict[str, RowCounts]:
    return {
        "bronze": steps.ingest_raw_loans(source, lake, months),
        "silver": steps.build_loans(lake, months),
        "gold": steps.build_labels(lake, months, rule),
    }
