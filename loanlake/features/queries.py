"""Queries that compute feature tables and statistics from a lake or a directory of source extracts."""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanlake.features import application, history, links, power, serving, statistics
from loanlake.functions.numbers import to_count
from loanlake.months import Period
from loanlake.plans.layers import Layers
from loanlake.policy import RISK_FEATURES
from loanlake.sources.feeds import ATTRIBUTES, CLICKSTREAM, FINANCIALS
from loanlake.sources.lake import Lake

TRACKED_ATTRIBUTES = ("occupation", "dependents_count")


def application_time_features(
    spark: SparkSession,
    data_dir: str,
    months: Period | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return each labelled loan with its features as of origination, optionally limited to those in ``keep``."""
    layers = Layers(spark, data_dir, months)
    return application.build_application_features(
        layers.loans(), layers.silver_features(keep)
    )


def prior_loan_features(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Return the borrower's loan history with this lender as of each loan's start date."""
    return application.prior_loans(Layers(spark, data_dir, months).loans())


def coerce_account_counts(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Parse the bank account count as an integer, since the name-based typing rules leave it as a string."""
    accounts = Layers(spark, data_dir, months).silver(FINANCIALS, ["num_bank_accounts"])
    return accounts.withColumn("account_count", to_count(col("num_bank_accounts")))


def rolling_click_features(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Compute rolling three-month clickstream features for each customer."""
    return history.compute_click_trends(
        Layers(spark, data_dir, months).silver(CLICKSTREAM)
    )


def attribute_history(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each customer's occupation and number of dependents."""
    return history.build_scd2_history(
        Layers(spark, data_dir, months).silver(ATTRIBUTES, TRACKED_ATTRIBUTES),
        TRACKED_ATTRIBUTES,
    )


def latest_customer_features(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Build a serving table of each customer's latest features by upserting one year at a time."""
    layers = Layers(spark, data_dir, months)
    lake = Lake.fresh(spark)
    for _, year_months in groupby(
        layers.calendar(*layers.silver_features().values()), lambda month: month.year
    ):
        serving.update_serving_table(
            Layers(spark, data_dir, list(year_months)).silver_features(), lake
        )
    return lake.latest_features.read()


def linked_customer_groups(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Group customers linked directly or transitively by a shared tax number or device."""
    return links.group_linked_customers(
        Layers(spark, data_dir, months).silver(
            ATTRIBUTES, list(links.IDENTIFIER_PATTERNS)
        )
    )


def bad_rate_by_segment(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Compute bad rates by occupation, age band and credit mix at application time, with all subtotals."""
    applications = application_time_features(
        spark, data_dir, months, ["age", "occupation", "credit_mix"]
    )
    return power.compute_segment_bad_rates(applications)


def bureau_score_backtest(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Compute ROC AUC and the KS statistic of the application-time bureau score for each loan vintage."""
    return power.compute_auc_ks_by_vintage(
        application_time_features(spark, data_dir, months, ["bureau_score"]),
        "bureau_score",
    )


def feature_information_value(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Compute weight of evidence per decile and information value for each risk feature at application time."""
    return power.compute_information_value(
        application_time_features(spark, data_dir, months, RISK_FEATURES), RISK_FEATURES
    )


def same_month_leakage(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Measure target leakage as each risk feature's Gini gain from application time to the same-month store."""
    applications = application_time_features(spark, data_dir, months, RISK_FEATURES)
    return power.measure_target_leakage(
        applications,
        Layers(spark, data_dir, months).feature_store(RISK_FEATURES),
        RISK_FEATURES,
    )


def feature_correlations(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Compute pairwise correlations among the application-time risk features and the label."""
    applications = application_time_features(spark, data_dir, months, RISK_FEATURES)
    return statistics.compute_correlations(applications, ["label", *RISK_FEATURES])


def feature_store_profile(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Profile every numeric column in the feature store by month."""
    return statistics.compute_monthly_profile(
        Layers(spark, data_dir, months).feature_store()
    )


def feature_drift_by_month(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Compute each risk feature's monthly population stability index, with the first 12 months as the baseline."""
    layers = Layers(spark, data_dir, months)
    tables = layers.silver_features(RISK_FEATURES).values()
    return statistics.compute_psi(tables, layers.calendar(*tables)[:12])
