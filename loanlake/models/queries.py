"""Train and apply the models on a data directory containing either a lake or raw source extracts."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from loanlake.features.queries import application_time_features
from loanlake.models import challenger, explain, income, scoring, segments, tuning
from loanlake.models.scorecard import Scorecard, fit_scorecard, scorecard_path
from loanlake.months import Period
from loanlake.plans.layers import Layers
from loanlake.policy import COMPLETED_BEFORE, RISK_FEATURES
from loanlake.sources.feeds import CLICKSTREAM, FINANCIALS
from loanlake.sources.storage import checkpoint, exists, new_temp_path

log = logging.getLogger(__name__)

CHALLENGER_NUMERIC_FEATURES = ("age", "annual_income")
CHALLENGER_CATEGORICAL_FEATURES = ("occupation", "credit_mix")

TUNING_CUTOFFS = (date(2023, 7, 1), date(2023, 10, 1), date(2024, 1, 1))
TUNING_PENALTIES = (0.001, 0.01, 0.1, 1.0)

_SCORE_COLUMNS = ("loan_id", "label", "in_training", "default_probability")


def default_scorecard(
    spark: SparkSession,
    data_dir: str,
    months: Period | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train the scorecard on completed loans, save it, and score every labelled loan with the saved model."""
    applications = _load_applications(spark, data_dir, months, RISK_FEATURES)
    scorecard = _train_and_save(
        applications, model_dir or new_temp_path(spark, "model")
    )
    return scorecard.score(applications).select(*_SCORE_COLUMNS)


def score_unlabelled_loans(
    spark: SparkSession,
    data_dir: str,
    months: Period | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score unlabelled loans with the saved scorecard, training one first if ``model_dir`` is not given."""
    if model_dir is None:
        model_dir = new_temp_path(spark, "model")
        _train_and_save(
            _load_applications(spark, data_dir, months, RISK_FEATURES), model_dir
        )
    return scoring.score_unlabelled(
        model_dir, Layers(spark, data_dir, months), new_temp_path(spark, "scores")
    )


def scorecard_calibration(
    spark: SparkSession,
    data_dir: str,
    months: Period | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compare the scorecard's predicted and observed default rates per risk grade, in-sample and out-of-sample."""
    applications = _load_applications(spark, data_dir, months, RISK_FEATURES)
    return explain.compute_calibration(
        _load_or_train_scorecard(applications, model_dir).score(applications)
    )


def score_reason_codes(
    spark: SparkSession,
    data_dir: str,
    months: Period | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the scorecard's top three reason codes for each loan."""
    applications = _load_applications(spark, data_dir, months, RISK_FEATURES)
    return explain.compute_reason_codes(
        applications, _load_or_train_scorecard(applications, model_dir)
    )


def default_model_tuning(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Evaluate the scorecard's log loss on the next quarter's loans, for three cutoff dates and four penalties."""
    applications = _load_applications(spark, data_dir, months, RISK_FEATURES)
    losses = tuning.compare_penalties(
        applications, RISK_FEATURES, TUNING_CUTOFFS, TUNING_PENALTIES
    )
    return losses.withColumn("penalty", col("penalty").cast("decimal(4,3)"))


def default_challenger_model(
    spark: SparkSession,
    data_dir: str,
    months: Period | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save the non-linear challenger on completed loans, and score every labelled loan."""
    applications = _load_applications(
        spark,
        data_dir,
        months,
        RISK_FEATURES + CHALLENGER_NUMERIC_FEATURES + CHALLENGER_CATEGORICAL_FEATURES,
    )
    training = applications.filter("in_training")
    challenger_dir = f"{model_dir or new_temp_path(spark, 'model')}/challenger"
    model = challenger.train_challenger(
        training,
        RISK_FEATURES,
        CHALLENGER_NUMERIC_FEATURES,
        CHALLENGER_CATEGORICAL_FEATURES,
        challenger_dir,
    )
    scored_df = checkpoint(model.score(applications).select(*_SCORE_COLUMNS))
    auc = challenger.area_under_roc(scored_df.filter(~col("in_training")))
    log.info(
        "saved the challenger in %s; its area under the ROC curve outside training is %s",
        challenger_dir,
        auc,
    )
    return scored_df


def click_behaviour_segments(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Cluster customers into five segments by clickstream behaviour."""
    return segments.segment_customers(
        Layers(spark, data_dir, months).silver(CLICKSTREAM)
    )


def income_estimate(
    spark: SparkSession, data_dir: str, months: Period | None = None
) -> DataFrame:
    """Return annual incomes, imputing missing values from expenses and credit limits."""
    return income.impute_incomes(
        Layers(spark, data_dir, months).silver(FINANCIALS, income.INCOME_COLUMNS)
    )


def _load_applications(
    spark: SparkSession, data_dir: str, months: Period | None, features: Sequence[str]
) -> DataFrame:
    df = application_time_features(spark, data_dir, months, features)
    in_training = coalesce(col("loan_start_date") < COMPLETED_BEFORE, lit(False)).alias(
        "in_training"
    )
    return checkpoint(
        df.select("loan_id", "loan_start_date", "label", in_training, *features)
    )


def _train_and_save(applications: DataFrame, model_dir: str) -> Scorecard:
    spark = applications.sparkSession
    path = scorecard_path(model_dir)
    fit_scorecard(applications.filter("in_training"), RISK_FEATURES).save(spark, path)
    log.info("saved the scorecard as %s", path)
    return Scorecard.load(spark, path)


def _load_or_train_scorecard(
    applications: DataFrame, model_dir: str | None
) -> Scorecard:
    """Load the saved scorecard so reports reflect the model in use. If none exists, fit one without saving it."""
    if model_dir and exists(applications.sparkSession, scorecard_path(model_dir)):
        return Scorecard.load(applications.sparkSession, scorecard_path(model_dir))
    log.info("no scorecard is saved, so one is fitted for this report alone")
    return fit_scorecard(applications.filter("in_training"), RISK_FEATURES)
