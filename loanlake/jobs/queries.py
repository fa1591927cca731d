"""End-to-end trial runs: each loads a directory of source extracts into a fresh lake and returns a job's output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanlake.jobs import corrections, features, labels, steps
from loanlake.months import Day, Period, resolve_months, parse_month
from loanlake.parallel import run_concurrently
from loanlake.plans import bronze
from loanlake.plans.layers import Layers
from loanlake.plans.restatements import MESSAGE_VERSION
from loanlake.policy import FIRST_YEAR, HISTORY_MONTHS, STANDARD_RULE, LabelRule
from loanlake.sources.feeds import (
    ATTRIBUTES,
    CLICKSTREAM,
    FEATURE_FEEDS,
    FINANCIALS,
    LOANS,
    RESTATEMENTS_TABLE,
    RULES_TABLE,
    Feed,
    read_extract,
)
from loanlake.sources.lake import Lake


def silver_loans_guarded(
    spark: SparkSession, data_dir: str, months: Period = HISTORY_MONTHS
) -> DataFrame:
    """Build typed loans with days past due from bronze CSV files. Missing numbers stay null."""
    lake = Lake.fresh(spark)
    source = read_extract(spark, data_dir, LOANS.table)
    months = resolve_months(months, bronze.raw_loans(source, months))
    steps.ingest_raw_loans(source, lake, months)
    steps.build_loans(lake, months)
    return lake.loans.read()


def silver_loans_filled(
    spark: SparkSession, data_dir: str, months: Period = FIRST_YEAR
) -> DataFrame:
    """Build typed loans with days past due from normalised bronze. Missing numbers are filled with 0."""
    return _lake_with_clean_features(spark, data_dir, LOANS, months).filled_loans.read()


def silver_clickstream(
    spark: SparkSession, data_dir: str, months: Period = FIRST_YEAR
) -> DataFrame:
    """Return cleaned clickstream data, one row per customer and month."""
    return (
        _lake_with_clean_features(spark, data_dir, CLICKSTREAM, months)
        .silver(CLICKSTREAM)
        .read()
    )


def silver_attributes(
    spark: SparkSession, data_dir: str, months: Period = FIRST_YEAR
) -> DataFrame:
    """Return cleaned customer attributes, one row per customer and month."""
    return (
        _lake_with_clean_features(spark, data_dir, ATTRIBUTES, months)
        .silver(ATTRIBUTES)
        .read()
    )


def silver_financials(
    spark: SparkSession, data_dir: str, months: Period = FIRST_YEAR
) -> DataFrame:
    """Return cleaned financial data, one row per customer and month."""
    return (
        _lake_with_clean_features(spark, data_dir, FINANCIALS, months)
        .silver(FINANCIALS)
        .read()
    )


def gold_label_month(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: Day = "2024-12-01",
    rule: LabelRule = STANDARD_RULE,
) -> DataFrame:
    """Run the monthly label job on a materialized silver table and return that month's labels."""
    lake = _lake_with_loans(Layers(spark, data_dir))
    labels.build_label_month(lake, snapshot_date, rule)
    return lake.labels.read([parse_month(snapshot_date)])


def gold_feature_month(
    spark: SparkSession, data_dir: str, snapshot_date: Day = "2023-12-01"
) -> DataFrame:
    """Run the monthly feature job on materialized silver tables and labels, and return that month's features."""
    month = parse_month(snapshot_date)
    year_months = [month.replace(month=number) for number in range(1, 13)]
    lake = Lake.fresh(spark)

    def write_silver(feed: Feed) -> None:
        lake.silver(feed).replace_months(
            Layers(spark, data_dir, year_months).silver(feed), year_months
        )

    def write_labels() -> None:
        lake.labels.replace_months(
            Layers(spark, data_dir, year_months).labels(), year_months
        )

    run_concurrently(
        spark, [write_labels, *(partial(write_silver, feed) for feed in FEATURE_FEEDS)]
    )
    features.build_feature_month(lake.labels, lake, month)
    return lake.features.read([month])


def labels_by_rule(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Build the label store for every definition of default in the rules table."""
    layers = Layers(spark, data_dir, months)
    lake = Lake.fresh(spark)
    labels.backfill_labels_by_rule(
        layers.loans(), layers.source(RULES_TABLE), lake, layers.months
    )
    return lake.labels_by_rule.read()


def upsert_loan_restatements(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Return the silver loans after upserting all restatements, with the source message id on each corrected row."""
    layers = Layers(spark, data_dir, months)
    lake = _lake_with_loans(layers)
    corrections.apply_restatements(
        layers.source(RESTATEMENTS_TABLE), lake, layers.months
    )
    return lake.loans.read().drop("received_at")


def silver_month_rerun(
    spark: SparkSession, data_dir: str, snapshot_date: Day = "2024-03-01"
) -> DataFrame:
    """Return the silver loans after rebuilding only the given month from the corrected source."""
    layers = Layers(spark, data_dir)
    lake = _lake_with_loans(layers)
    source = layers.source(LOANS.table)
    messages = layers.source(RESTATEMENTS_TABLE)
    corrections.rerun_loan_month(source, messages, lake, snapshot_date)
    return lake.loans.read().drop(*MESSAGE_VERSION)


def restated_label_changes(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Return the labels inserted, deleted or updated when restatements are applied to the label store."""
    layers = Layers(spark, data_dir, months)
    lake = _lake_with_loans(layers)
    steps.build_labels(lake, layers.calendar(lake.loans.read()))
    corrections.apply_restatements(
        layers.source(RESTATEMENTS_TABLE), lake, layers.months
    )
    return lake.label_changes.read().drop(*MESSAGE_VERSION)


def _lake_with_clean_features(
    spark: SparkSession, data_dir: str, feed: Feed, months: Period
) -> Lake:
    lake = Lake.fresh(spark)
    source = read_extract(spark, data_dir, feed.table)
    features.land_and_clean(
        source,
        feed,
        lake,
        resolve_months(months, bronze.normalized(source, feed, months)),
    )
    return lake


def _lake_with_loans(layers: Layers) -> Lake:
    lake = Lake.fresh(layers.spark)
    loans = layers.loans()
    lake.loans.replace_months(loans, layers.calendar(loans))
    return lake
