"""Queries over the uploaded files in a data directory. Rejected files are quarantined in a work directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from loanlake.months import Period
from loanlake.plans.layers import Layers
from loanlake.sources.feeds import (
    FEATURE_FEEDS,
    MONTHLY_UPLOADS_TABLE,
    UPLOADS_TABLE,
    read_extract,
)
from loanlake.sources.lake import Lake
from loanlake.uploads import features, loans, profiles
from loanlake.uploads.backfill import backfill_features_from_uploads, extras_column
from loanlake.uploads.splitting import quarantine_rejected


def read_loan_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all accepted loan files into typed rows, flagging malformed lines."""
    checked = loans.check_loan_files(read_extract(spark, data_dir, UPLOADS_TABLE))
    quarantine_rejected(checked, Lake.fresh(spark), "loan_files")
    return loans.parse_loan_lines(checked)


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file to show where raw types vary between uploads."""
    return profiles.infer_column_types(read_extract(spark, data_dir, UPLOADS_TABLE))


def feed_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each file's header and its feed's declared columns."""
    return profiles.detect_header_drift(read_extract(spark, data_dir, UPLOADS_TABLE))


def standardize_feature_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the customer and date keys of every feature line, resolving header aliases."""
    checked = _read_feature_files(spark, data_dir)
    quarantine_rejected(checked, Lake.fresh(spark), "feature_files")
    return features.line_keys(checked)


def clean_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned cells of all feature files in long format, identifying numeric columns by name."""
    return features.clean_cells(_read_feature_files(spark, data_dir))


def click_sum_any_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each clickstream line, sum the click measures present in its file."""
    return features.click_sums(_read_feature_files(spark, data_dir))


def feature_store_any_schema(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Build a feature store from uploads with arbitrary schemas, serializing undeclared columns as JSON."""
    return _build_feature_store(UPLOADS_TABLE, Layers(spark, data_dir, months))


def feature_store_from_branches(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Build the feature store from monthly branch files, which have quoted line breaks and thousands of columns."""
    return _build_feature_store(MONTHLY_UPLOADS_TABLE, Layers(spark, data_dir, months))


def _build_feature_store(table_name: str, layers: Layers) -> DataFrame:
    lake = Lake.fresh(layers.spark)
    labels = layers.labels()
    months = layers.calendar(labels)
    lake.labels.replace_months(labels, months)
    backfill_features_from_uploads(
        layers.source(table_name), lake.labels, lake, months[0], months[-1]
    )
    return lake.features.read().withColumns(
        {name: to_json(name) for name in map(extras_column, FEATURE_FEEDS)}
    )


def _read_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.check_feature_files(read_extract(spark, data_dir, UPLOADS_TABLE))
