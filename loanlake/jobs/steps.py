"""One step per table: read the given months from the upstream layer, overwrite them and return the row counts."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from loanlake.months import MONTH, Months, Period, parse_day
from loanlake.operators.joins import estimate_table_bytes, bloom_filter_by_keys
from loanlake.plans import bronze, gold, silver
from loanlake.policy import STANDARD_RULE, LabelRule
from loanlake.sources.feeds import CUSTOMER_MONTH, FEATURE_FEEDS, LOANS, Feed
from loanlake.sources.lake import Lake
from loanlake.sources.storage import observe_metric
from loanlake.sources.tables import MonthlyTable, RowCounts

log = logging.getLogger(__name__)


def ingest_raw_loans(source: DataFrame, lake: Lake, months: Months) -> RowCounts:
    """Ingest the loan feed as monthly CSV files, without normalising its dates."""
    return lake.raw_loans.replace_months(bronze.raw_loans(source, months), months)


def ingest_feed(source: DataFrame, feed: Feed, lake: Lake, months: Months) -> RowCounts:
    """Ingest any feed as monthly Parquet files, with normalised dates."""
    return lake.bronze(feed).replace_months(
        bronze.normalized(source, feed, months), months
    )


def quarantine_rejects(
    sources: Mapping[Feed, DataFrame], lake: Lake, months: Period
) -> DataFrame:
    """Overwrite the bronze quarantine table with the source rows that match none of ``months``, and return it."""
    quarantine = lake.quarantine("bronze")
    quarantine.overwrite(
        reduce(
            DataFrame.union,
            (bronze.rejects(sources[feed], feed, months) for feed in sources),
        )
    )
    log.info("the rejected source rows are in %s", quarantine.path)
    return quarantine.read()


def build_loans(lake: Lake, months: Months) -> RowCounts:
    """Cast the raw bronze loans and derive their days past due, preserving nulls."""
    return lake.loans.replace_months(
        silver.loans(lake.raw_loans.read(months)), months, by_month=True
    )


def build_filled_loans(lake: Lake, months: Months) -> RowCounts:
    """Cast the normalised bronze loans and derive their days past due, filling missing numbers with 0."""
    loans = silver.loans(lake.bronze(LOANS).read(months), fill_missing=True)
    return lake.filled_loans.replace_months(loans, months, by_month=True)


def build_clean_features(feed: Feed, lake: Lake, months: Months) -> RowCounts:
    """Clean a bronze feature table into one typed row per customer and month."""
    return lake.silver(feed).replace_months(
        silver.features(lake.bronze(feed).read(months), feed), months
    )


def build_labels(
    lake: Lake, months: Months, rule: LabelRule = STANDARD_RULE
) -> RowCounts:
    """Label the silver loans according to ``rule``."""
    return lake.labels.replace_months(
        gold.labels(lake.loans.read(months), rule), months
    )


def build_feature_store(lake: Lake, labels: MonthlyTable, months: Months) -> RowCounts:
    """Join the silver features to ``labels``. Months without labels are skipped and omitted from the row counts."""
    labels_df = labels.read(months) if labels.is_written() else _empty_labels(labels)
    label_keys, get_months = observe_metric(
        gold.customer_labels(labels_df).select(*CUSTOMER_MONTH), collect_set(MONTH)
    )
    key_bytes = estimate_table_bytes(label_keys)
    # The observed months match the store's only if its month column is a date, which external writers may not use.
    observed_months = (
        list(map(parse_day, get_months()))
        if (MONTH, "date") in labels_df.dtypes
        else None
    )
    labelled, loan_labels = select_labelled_months(labels, months, observed_months)
    for table in map(lake.silver, FEATURE_FEEDS):
        if missing := table.unwritten_months(labelled):
            log.warning(
                "%s has no rows for %s; its features will be null",
                table.path,
                ", ".join(map(str, missing)),
            )
    # Most customer-months have no label, so filter out their features before the join shuffle.
    # Duplicate keys set the same Bloom filter bits, so the keys do not need deduplicating.
    keys = loan_labels.select(*CUSTOMER_MONTH)
    tables = {
        feed: bloom_filter_by_keys(lake.silver(feed).read(labelled), keys, key_bytes)
        for feed in FEATURE_FEEDS
    }
    return lake.features.replace_months(
        gold.feature_store(loan_labels, tables), labelled
    )


def select_labelled_months(
    labels: MonthlyTable, months: Months, observed_months: Months | None = None
) -> tuple[Months, DataFrame]:
    """Return the subset of ``months`` that have labels, along with those labels. Log the other months as skipped.

    Labels are counted per month unless ``observed_months`` is supplied from an earlier scan.
    """
    if observed_months is None:
        observed_months = [
            month for month, count in labels.row_counts(months).items() if count
        ]
    labelled = [month for month in months if month in observed_months]
    if skipped := [month for month in months if month not in labelled]:
        log.warning(
            "%s has no labels for %s; skipped",
            labels.path,
            ", ".join(map(str, skipped)),
        )
    return labelled, labels.read(labelled) if labelled else _empty_labels(labels)


def _empty_labels(labels: MonthlyTable) -> DataFrame:
    return labels.spark.createDataFrame([], gold.LABEL_SCHEMA)
