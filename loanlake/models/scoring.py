"""Batch scoring of unlabelled loans with a saved scorecard."""

from pyspark.sql import DataFrame

from loanlake.features.application import (
    ORIGINATION,
    get_unlabelled_loans,
    join_features_at_origination,
)
from loanlake.functions.names import named
from loanlake.models.scorecard import Scorecard, scorecard_path
from loanlake.plans.layers import Layers
from loanlake.sources.tables import Table


def score_unlabelled(model_dir: str, layers: Layers, output_dir: str) -> DataFrame:
    """Score unlabelled loans, overwrite the ``predictions`` table in ``output_dir``, and return the written table.

    The table has one row per unlabelled loan, with its default probability and the number of model features missing
    at origination. The model is never modified, and the job fails if it does not exist.
    """
    scorecard = Scorecard.load(layers.spark, scorecard_path(model_dir))
    features = [term.feature for term in scorecard.terms]
    applications = join_features_at_origination(
        get_unlabelled_loans(layers.loans()), layers.silver_features(features)
    )
    missing_count = sum(named(name).isNull().cast("int") for name in features)
    predictions = Table(layers.spark, f"{output_dir}/predictions")
    scored_df = scorecard.score(applications).withColumn(
        "missing_features", missing_count
    )
    predictions.rewrite(
        lambda _: scored_df.select(
            "loan_id", *ORIGINATION, "missing_features", "default_probability"
        )
    )
    return predictions.read()
