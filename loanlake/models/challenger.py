"""Random forest challenger to the scorecard, adding feature interactions and categorical features."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, lit

from loanlake.models.scorecard import Scorecard, fit_scorecard, scorecard_path
from loanlake.operators.joins import lookup_join
from loanlake.parallel import run_concurrently
from loanlake.sources import storage

# Minimum number of training loans per leaf node.
MIN_LOANS_PER_LEAF = 20

# Pseudo-count used to smooth each category's bad rate towards the global rate.
CATEGORY_PRIOR_LOANS = 20

# Lower than any real value, so a single split isolates the missing values.
_MISSING_SENTINEL = -1e30

# Further digits depend on floating-point summation order in the scorecard fit, and trees would split on that noise.
_LOG_ODDS_DECIMALS = 9

_ROWS_PER_TASK = 200_000


@dataclass(frozen=True)
class Challenger:
    """A random forest stacked on the scorecard, with its feature encodings.

    The scorecard's log odds are an input alongside the raw features, so the trees need not approximate a
    linear function and can use their splits for what the scorecard misses. Categorical features are target-encoded
    as ``risk``: the category's smoothed training bad rate minus the global rate. ``categories`` holds one lookup
    table per feature, regardless of cardinality. Unseen and null categories are encoded as 0.
    """

    scorecard: Scorecard
    numeric: Sequence[str]
    categories: dict[str, DataFrame]
    forest: RandomForestClassificationModel | None = None

    def with_inputs(self, applications: DataFrame) -> DataFrame:
        """Add the ``features`` vector column that the forest expects."""
        log_odds = F.round(self.scorecard.log_odds(), _LOG_ODDS_DECIMALS)
        features = [
            log_odds,
            *(coalesce(name, lit(_MISSING_SENTINEL)) for name in self.numeric),
        ]
        df = applications
        for name, encoding_df in self.categories.items():
            df = lookup_join(
                df,
                encoding_df.toDF(name, f"_{name}_risk"),
                [name],
                col("loan_id"),
                "left",
            )
            features.append(coalesce(f"_{name}_risk", lit(0.0)))
        return df.select(
            *applications.columns, array_to_vector(array(*features)).alias("features")
        )

    def score(self, applications: DataFrame) -> DataFrame:
        """Add ``default_probability``, which is null only if the training data lacked one of the classes."""
        if self.forest is None:
            return applications.withColumn(
                "default_probability", lit(None).cast("double")
            )
        scored_df = self.forest.transform(self.with_inputs(applications))
        probability = vector_to_array(col("probability"))[1]
        return scored_df.select(
            *applications.columns, probability.alias("default_probability")
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to a new directory."""
        if self.forest is not None:
            self.forest.save(f"{model_dir}/forest")
        for name, encoding_df in self.categories.items():
            encoding_df.write.parquet(f"{model_dir}/categories/{name}")
        self.scorecard.save(spark, scorecard_path(model_dir))
        storage.write_json(
            spark,
            f"{model_dir}/inputs.json",
            {"numeric": self.numeric, "categorical": [*self.categories]},
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        scorecard = Scorecard.load(spark, scorecard_path(model_dir))
        inputs = storage.read_json(spark, f"{model_dir}/inputs.json")
        categories = {
            name: spark.read.parquet(f"{model_dir}/categories/{name}")
            for name in inputs["categorical"]
        }
        forest = (
            None
            if scorecard.intercept is None
            else RandomForestClassificationModel.load(f"{model_dir}/forest")
        )
        return cls(scorecard, inputs["numeric"], categories, forest)


def train_challenger(
    training: DataFrame,
    linear_cols: Sequence[str],
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    model_dir: str,
    seed: int = 0,
    min_loans_per_leaf: int = MIN_LOANS_PER_LEAF,
) -> Challenger:
    """Fit a scorecard on ``linear_cols``, stack a random forest on it, and save both to ``model_dir``.

    The same data and seed produce the same forest on any cluster. The model is reloaded before being returned,
    because a freshly fitted forest references its Spark session, which cannot always be serialised to executors.
    """
    spark = training.sparkSession
    label_stats = training.agg(count("*"), coalesce(avg("label"), lit(0.0)))
    scorecard, (loan_count, bad_rate) = run_concurrently(
        spark, [partial(fit_scorecard, training, linear_cols), label_stats.first]
    )
    model = Challenger(
        scorecard,
        [*linear_cols, *numeric_cols],
        {
            name: _compute_target_encoding(training, name, bad_rate)
            for name in categorical_cols
        },
    )
    if scorecard.intercept is not None:
        model = replace(
            model,
            forest=_fit_random_forest(
                model.with_inputs(training), loan_count, min_loans_per_leaf, seed
            ),
        )
    model.save(spark, model_dir)
    return Challenger.load(spark, model_dir)


def area_under_roc(scored_df: DataFrame) -> float | None:
    """Return the ROC AUC of ``default_probability``, or ``None`` unless the scored rows contain both classes."""
    valid_df = scored_df.filter(col("default_probability").isNotNull())
    if not valid_df.agg(F.min("label") < F.max("label")).first()[0]:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="default_probability"
    ).evaluate(valid_df)


def _fit_random_forest(
    examples: DataFrame, loan_count: int, min_loans_per_leaf: int, seed: int
) -> RandomForestClassificationModel:
    # Bagging samples by row position, so deterministic partitioning and ordering make the forest reproducible.
    partitioned_df = examples.repartition(
        math.ceil(loan_count / _ROWS_PER_TASK), "loan_id"
    ).sortWithinPartitions("loan_id")
    estimator = RandomForestClassifier(
        numTrees=40,
        maxDepth=6,
        minInstancesPerNode=min_loans_per_leaf,
        featureSubsetStrategy="onethird",
        seed=seed,
    )
    return estimator.fit(storage.checkpoint(partitioned_df.select("label", "features")))


def _compute_target_encoding(
    training: DataFrame, col_name: str, bad_rate: float
) -> DataFrame:
    excess_rate = (F.sum("label") - bad_rate * count("*")) / (
        count("*") + CATEGORY_PRIOR_LOANS
    )
    return (
        training.dropna(subset=col_name)
        .groupBy(col_name)
        .agg(excess_rate.alias("risk"))
    )
