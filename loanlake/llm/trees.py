"""Fit MLlib tree ensembles on a bounded sample, with results that are reproducible across clusters."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, pmod, xxhash64

from loanlake.sources.storage import new_temp_path, materialize

_HASH_BUCKETS = 1 << 40


@dataclass(frozen=True)
class Classifier:
    """A fitted ensemble. If either class had no examples, ``trees`` is None and every row scores ``only_label``."""

    trees: Model | None
    only_label: float = 0.0

    def with_score(self, df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
        """Add a ``score`` column with the predicted probability of label 1."""
        if self.trees is None:
            return df.withColumn("score", lit(self.only_label))
        predictions = self.trees.transform(
            df.withColumn("features", _assemble_vector(features))
        )
        return predictions.select(
            *df.columns, vector_to_array("probability")[1].alias("score")
        )


def fit_classifier(
    estimator: Estimator, df: DataFrame, features: Mapping[str, Column], max_rows: int
) -> Classifier:
    """Fit a classifier on at most ``max_rows`` rows of ``df``, sampled by row hash. ``label`` must be 0 or 1.

    Sampling is stratified, with up to half the sample per class so that a minority class is not lost. Sample weights
    restore the original class distribution.
    """
    label_counts = dict(df.groupBy("label").count().collect())
    if len(label_counts) < 2:
        return Classifier(None, float(next(iter(label_counts), 0)))

    def sample_class(label: int) -> DataFrame:
        sample_size = min(label_counts[label], max_rows // 2)
        class_df = df.filter(col("label") == label).withColumn(
            "draw", pmod(xxhash64(*df.columns), lit(_HASH_BUCKETS))
        )
        candidates = class_df.filter(
            col("draw") <= _HASH_BUCKETS * (2 * sample_size + 100) / label_counts[label]
        )
        return (
            candidates.orderBy("draw")
            .limit(sample_size)
            .withColumn("weight", lit(label_counts[label] / sample_size))
        )

    # Bagging and binning sample per partition, so use a single sorted partition for the same result on any cluster.
    sample = (
        materialize(sample_class(0).union(sample_class(1)))
        .coalesce(1)
        .sortWithinPartitions("draw")
    )
    training_df = sample.select(
        _assemble_vector(features).alias("features"), "label", "weight"
    ).cache()
    try:
        model = estimator.copy().setWeightCol("weight").fit(training_df)
    finally:
        training_df.unpersist()
    # Save and reload: a newly fitted model may reference its session, which cannot always be serialized to executors.
    model_path = new_temp_path(df.sparkSession, "trees")
    model.save(model_path)
    return Classifier(type(model).load(model_path))


def _assemble_vector(features: Mapping[str, Column]) -> Column:
    return array_to_vector(
        array(*(feature.cast("double") for feature in features.values()))
    )
