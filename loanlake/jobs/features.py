"""Jobs that build the feature store from the four feeds and a label store."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from loanlake.jobs import steps
from loanlake.months import Day, Months, resolve_months, parse_month, make_period
from loanlake.parallel import run_concurrently
from loanlake.plans import bronze, gold
from loanlake.sources.feeds import FEATURE_FEEDS, LOANS, Feed
from loanlake.sources.lake import Lake
from loanlake.sources.tables import MonthlyTable, RowCounts

log = logging.getLogger(__name__)


def backfill_features(
    sources: Mapping[Feed, DataFrame],
    labels: MonthlyTable,
    lake: Lake,
    start: Day | None = None,
    end: Day | None = None,
) -> RowCounts:
    """Ingest and clean the feeds concurrently, then build the feature store for the months with labels.

    Missing columns and column name collisions fail the job before anything is written. Returns the row
    count of each month built. An omitted ``start`` or ``end`` defaults to the feeds' first or last month.
    """
    validated = {
        feed: bronze.normalize_column_names(source, feed)
        for feed, source in sources.items()
    }
    gold.check_unique_column_names(
        {feed: validated[feed].columns for feed in FEATURE_FEEDS}
    )
    period = make_period(start, end)
    months = resolve_months(
        period, *(bronze.normalized(df, feed, period) for feed, df in validated.items())
    )
    run_concurrently(
        lake.spark,
        [
            partial(land_and_clean, df, feed, lake, months)
            for feed, df in validated.items()
        ],
    )
    return steps.build_feature_store(lake, labels, months)


def land_and_clean(
    source: DataFrame, feed: Feed, lake: Lake, months: Months
) -> RowCounts:
    """Write one feed's bronze and silver tables; return the silver row counts."""
    steps.ingest_feed(source, feed, lake, months)
    if feed == LOANS:
        return steps.build_filled_loans(lake, months)
    return steps.build_clean_features(feed, lake, months)


def build_feature_month(labels: MonthlyTable, lake: Lake, snapshot_date: Day) -> int:
    """Build one month of the feature store from the existing silver tables; return its row count."""
    month = parse_month(snapshot_date)
    return steps.build_feature_store(lake, labels, [month]).get(month, 0)


def catch_up_features(
    labels: MonthlyTable, lake: Lake, start: Day | None = None, end: Day | None = None
) -> RowCounts:
    """Build the months skipped by a backfill whose labels have since arrived. Existing months are not rebuilt."""
    months = (
        resolve_months(make_period(start, end), labels.read())
        if labels.exists()
        else []
    )
    missing = [
        month for month, count in lake.features.row_counts(months).items() if not count
    ]
    log.info("%s lacks %d months", lake.features.path, len(missing))
    return steps.build_feature_store(lake, labels, missing)
