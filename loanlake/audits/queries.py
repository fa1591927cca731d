"""Audit queries over a data directory containing either a lake or source extracts."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from loanlake.audits import cleaning, keys, labelling, loans, sketches, volumes
from loanlake.jobs.labels import backfill_labels
from loanlake.jobs.steps import quarantine_rejects
from loanlake.months import MONTH, Period
from loanlake.parallel import run_concurrently
from loanlake.plans.layers import Layers
from loanlake.sources.feeds import (
    FEATURE_FEEDS,
    FEEDS,
    FINANCIALS,
    LOANS,
    REQUESTS_TABLE,
    read_extract,
)
from loanlake.sources.lake import Lake
from loanlake.sources.tables import describe_columns

log = logging.getLogger(__name__)

MONITORED_FINANCIAL_COLUMNS = (
    "annual_income",
    "debt_amt",
    "utilization_ratio",
    "bureau_score",
)
MONITORED_PERCENTILES = (1, 25, 50, 75, 99)


def layer_row_counts(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Return monthly and total row counts for every bronze, silver and gold table, to reconcile a backfill."""
    layers = Layers(spark, data_dir, months)
    tables = {
        "bronze_loans_raw": layers.raw_loans(),
        **{f"bronze_{feed.name}": layers.bronze(feed) for feed in FEATURE_FEEDS},
        "silver_loans_guarded": layers.loans(),
        **{
            f"silver_{feed.name}": layers.silver(feed, keep=[])
            for feed in FEATURE_FEEDS
        },
        "label_store_backfill": layers.labels(),
        "feature_store_backfill": layers.feature_store(keep=[]),
    }
    return volumes.row_counts(tables, layers.calendar(*tables.values()))


def written_lake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, loan counts and bad rates per layer and written month.

    If ``data_dir`` contains source extracts, all their months are first backfilled into a new lake.
    """
    lake = Lake(spark, data_dir)
    if not lake.is_written():
        lake = Lake.fresh(spark)
        backfill_labels(read_extract(spark, data_dir, LOANS.table), lake)
    return volumes.build_lake_report(lake)


def label_store_preview(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Return the first 20 rows and total row count of the written label store, and log its schema."""
    labels = Layers(spark, data_dir, months).written_labels()
    log.info("the label store has the columns %s", describe_columns(labels))
    return volumes.preview(labels, [MONTH, "loan_id", "customer_id", "label"])


def store_column_report(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Report the name, type and non-null count of each column in the label store and feature store."""
    layers = Layers(spark, data_dir, months)
    label_report = volumes.build_column_report("label_store", layers.labels())
    return label_report.union(
        volumes.build_column_report("feature_store", layers.feature_store())
    )


def backfill_month_plan(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """List the months of each backfill request and whether they have labels. Invalid requests are quarantined."""
    layers = Layers(spark, data_dir, months)
    requests = layers.source(REQUESTS_TABLE)
    quarantine = Lake.fresh(spark).quarantine("requests")
    if invalid_count := quarantine.append(volumes.find_invalid_requests(requests)):
        log.warning(
            "%d backfill requests are invalid; see %s", invalid_count, quarantine.path
        )
    return volumes.plan_backfill_months(requests, layers.labels())


def bronze_reject_quarantine(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Quarantine source rows that cannot be assigned to a month, and count them by feed and raw date string."""
    layers = Layers(spark, data_dir, months)
    sources = {feed: layers.source(feed.table) for feed in FEEDS}
    return volumes.count_rejects(
        quarantine_rejects(sources, Lake.fresh(spark), layers.months)
    )


def loan_cast_failures(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Count loan values per month and column that are null or fail to cast during schema enforcement."""
    return cleaning.count_cast_failures(Layers(spark, data_dir, months).raw_loans())


def feature_cleaning_loss(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Count values per feature column that are changed by cleaning or lost to name-based numeric casting."""
    layers = Layers(spark, data_dir, months)
    return reduce(
        DataFrame.union,
        (
            cleaning.measure_cleaning_loss(layers.bronze(feed), feed)
            for feed in FEATURE_FEEDS
        ),
    )


def feature_key_conflicts(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Return duplicate customer-month keys in each feature feed, distinguishing exact duplicates from conflicts."""
    layers = Layers(spark, data_dir, months)
    audits = [
        partial(keys.key_conflicts, layers.bronze(feed), feed) for feed in FEATURE_FEEDS
    ]
    return reduce(DataFrame.union, run_concurrently(spark, audits))


def customer_label_conflicts(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Return customer-months with multiple labels, where feature store deduplication may hide a default."""
    return keys.find_label_conflicts(Layers(spark, data_dir, months).labels())


def feature_join_coverage(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Report monthly label-to-feature join coverage, including labels that would match after id cleaning."""
    layers = Layers(spark, data_dir, months)
    return keys.compute_join_coverage(
        layers.labels(), {feed: layers.silver(feed, keep=[]) for feed in FEATURE_FEEDS}
    )


def arrears_without_dpd(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Return loan rows that are in arrears but have no days past due, and so are treated as good."""
    return loans.find_undated_arrears(Layers(spark, data_dir, months).loans())


def exact_money_dpd_diff(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Return loan rows whose days past due are affected by storing amounts as 32-bit floats."""
    return loans.find_float_precision_errors(
        Layers(spark, data_dir, months).raw_loans()
    )


def loan_ledger_breaks(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Return loan-months whose arrears or balance do not reconcile with the prior month."""
    return loans.find_ledger_breaks(Layers(spark, data_dir, months).loans())


def loan_snapshot_gaps(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Return the gaps in each loan's monthly snapshots, flagging those that span the label month."""
    return loans.find_snapshot_gaps(Layers(spark, data_dir, months).loans())


def label_coverage_by_vintage(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Count total and ever-bad loans by vintage and label status, including the reasons for missing labels."""
    layers = Layers(spark, data_dir, months)
    silver_loans = layers.loans()
    return labelling.compute_label_coverage(silver_loans, layers.calendar(silver_loans))


def loan_route_differences(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Count loan rows per month that land in only one of the two bronze tables, and the labels lost as a result."""
    layers = Layers(spark, data_dir, months)
    return labelling.reconcile_bronze_tables(layers.source(LOANS.table), layers.months)


def approx_active_borrowers(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Estimate distinct borrowers and loans per month, per year and overall."""
    return sketches.estimate_active_borrowers(
        Layers(spark, data_dir, months).raw_loans()
    )


def approx_financial_quantiles(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Estimate monthly quantiles of the main financial features to monitor their ranges and outliers."""
    financials = Layers(spark, data_dir, months).silver(
        FINANCIALS, MONITORED_FINANCIAL_COLUMNS
    )
    return sketches.estimate_monthly_quantiles(
        financials, MONITORED_FINANCIAL_COLUMNS, MONITORED_PERCENTILES
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter customer ids in the loan feed, such as pooled accounts."""
    return sketches.find_heavy_hitter_customers(
        read_extract(spark, data_dir, LOANS.table)
    )
