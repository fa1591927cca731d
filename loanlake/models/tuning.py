"""Scorecard penalty tuning with walk-forward validation, which mirrors how the model is used in production."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count_if,
    exp,
    greatest,
    inline,
    lit,
    log1p,
    struct,
    when,
)

from loanlake.models.scorecard import fit_scorecards


def compare_penalties(
    applications: DataFrame,
    features: Sequence[str],
    cutoffs: Sequence[date],
    penalties: Sequence[float],
    validation_months: int = 3,
) -> DataFrame:
    """For each cutoff and penalty, train on loans originated before the cutoff and return the out-of-time log loss.

    All models share their passes over ``applications``, which should be a materialised table or a checkpoint.
    """
    start_date = col("loan_start_date")
    training_filters = [start_date < cutoff for cutoff in cutoffs]
    validation_filters = [
        (start_date >= cutoff)
        & (start_date < add_months(lit(cutoff), validation_months))
        for cutoff in cutoffs
    ]
    scorecards = fit_scorecards(applications, features, training_filters, penalties)

    # Scorecards for the same cutoff share their scaling, so each loan is standardised only once per fold.
    inputs = [
        when(in_validation, scorecards[fold, penalties[0]].inputs())
        for fold, in_validation in enumerate(validation_filters)
    ]
    results = [
        struct(
            lit(cutoffs[fold]).alias("cutoff_date"),
            lit(float(penalty)).alias("penalty"),
            count_if(training_filters[fold]).alias("training_count"),
            count_if(validation_filters[fold]).alias("validation_count"),
            avg(_log_loss(scorecard.log_odds(col("inputs")[fold]))).alias("log_loss"),
        )
        for (fold, penalty), scorecard in scorecards.items()
    ]
    summary_df = applications.withColumn("inputs", array(*inputs)).agg(
        array(*results).alias("results")
    )
    return summary_df.select(inline("results"))


def _log_loss(log_odds: Column) -> Column:
    # Numerically stable softplus: a confident misprediction gives a large loss instead of overflowing.
    negative_margin = log_odds * (1 - 2 * col("label"))
    return greatest(negative_margin, lit(0.0)) + log1p(exp(-F.abs(negative_margin)))
