"""Portfolio reports over a data directory containing either a lake or source extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanlake.months import Period
from loanlake.plans.layers import Layers
from loanlake.portfolio import arrears, curves, outcomes, panel, rolls
from loanlake.sources.feeds import RULES_TABLE


def bad_rate_by_mob(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Return the bad-rate curve of completed loans by month on book, used to choose the label month."""
    return curves.bad_rate_curve(
        Layers(spark, data_dir, months).written_loans()
    ).orderBy("mob")


def vintage_bad_rates(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Return bad-rate curves by month on book for each monthly vintage."""
    return curves.vintage_curves(Layers(spark, data_dir, months).loans())


def time_to_default_curve(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Return the default-free survival rate by month on book, including loans that have not yet matured."""
    return curves.survival_curve(Layers(spark, data_dir, months).loans())


def final_installment_bads(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Return the tenth-instalment rows of completed loans with a bad flag."""
    return outcomes.final_outcomes(Layers(spark, data_dir, months).loans())


def ever_bad_labels(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Label each loan by whether it ever reached 30 days past due in its first six months."""
    return outcomes.label_ever_bad(Layers(spark, data_dir, months).loans())


def label_rule_backtest(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Backtest each definition of default against the final outcome of completed loans."""
    layers = Layers(spark, data_dir, months)
    return outcomes.backtest_rules(layers.loans(), layers.source(RULES_TABLE))


def loan_month_panel(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Return one silver row per loan and month, with its delinquency bucket."""
    return panel.build_loan_panel(Layers(spark, data_dir, months).loans())


def portfolio_ageing(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Return loan counts, customer counts and amounts by month and delinquency bucket, with monthly totals."""
    return arrears.compute_ageing(Layers(spark, data_dir, months).loans())


def top_overdue_customers(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Return each month's top 20 customers by total overdue amount."""
    return arrears.top_overdue(Layers(spark, data_dir, months).loans())


def delinquency_episodes(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Return each loan's arrears episodes, with their duration, severity and cure status."""
    return arrears.find_arrears_episodes(Layers(spark, data_dir, months).loans())


def roll_rate_matrix(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Return month-over-month transition rates between delinquency buckets."""
    return rolls.roll_rates(*_loans_and_last_month(Layers(spark, data_dir, months)))


def delinquency_forecast(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Project the latest month's portfolio twelve months ahead using the observed roll rates."""
    return rolls.forecast(*_loans_and_last_month(Layers(spark, data_dir, months)))


def provision_matrix(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Estimate how much of the latest month's balance will default within a year, by delinquency bucket."""
    return rolls.provisions(*_loans_and_last_month(Layers(spark, data_dir, months)))


def collection_rates(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Return the ratio of paid to billed amounts by month and opening delinquency bucket."""
    return arrears.collection_rates(Layers(spark, data_dir, months).loans())


def _loans_and_last_month(layers: Layers) -> tuple[DataFrame, date]:
    loans = layers.loans()
    return loans, layers.calendar(loans)[-1]
