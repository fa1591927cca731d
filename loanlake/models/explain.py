"""Calibration reports and reason codes for default scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zip_with,
)

from loanlake.models.scorecard import Scorecard

# Minimum default probability for each risk grade.
GRADE_FLOORS = {"A": 0.0, "B": 0.025, "C": 0.05, "D": 0.1, "E": 0.2, "F": 0.4}


def compute_calibration(scored_df: DataFrame) -> DataFrame:
    """Compare predicted and observed default rates per risk grade, in-sample and out-of-sample.

    ``z_score`` is observed minus expected defaults, divided by the standard deviation implied by the scores.
    """
    probability = col("default_probability")
    grade = coalesce(
        *(
            when(probability >= lower_bound, name)
            for name, lower_bound in reversed(GRADE_FLOORS.items())
        )
    )
    excess_defaults = F.sum(col("label") - probability)
    variance = F.sum(probability * (1 - probability))
    return (
        scored_df.filter(probability.isNotNull())
        .groupBy("in_training", grade.alias("grade"))
        .agg(
            count("*").alias("loan_count"),
            F.sum("label").alias("bad_count"),
            avg(probability).alias("predicted_rate"),
            avg("label").alias("observed_rate"),
            try_divide(excess_defaults, sqrt(variance)).alias("z_score"),
        )
    )


def compute_reason_codes(
    applications: DataFrame, scorecard: Scorecard, places: int = 3
) -> DataFrame:
    """Return the features that increase each loan's default odds the most, as required for adverse action notices.

    ``odds_factor`` is the odds ratio relative to a loan at the feature's training mean. Only features that
    increase the odds are reported, so a loan may have fewer than ``places`` reasons.
    """
    feature_names = lit([term.feature for term in scorecard.terms])

    def build_reason(effect: Column, name: Column) -> Column:
        return when(
            effect > 0,
            struct(exp(effect).alias("odds_factor"), name.alias("feature_name")),
        )

    reasons = sort_array(
        array_compact(zip_with(scorecard.effects(), feature_names, build_reason)),
        asc=False,
    )
    exploded_df = applications.select(
        "loan_id", posexplode(F.slice(reasons, 1, places)).alias("index", "reason")
    )
    return exploded_df.select(
        "loan_id",
        (col("index") + 1).alias("place"),
        "reason.feature_name",
        "reason.odds_factor",
    )
