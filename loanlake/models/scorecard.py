"""Default risk scorecard: an L2-regularised logistic regression on standardised features."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    exp,
    expr,
    lit,
    posexplode,
    stddev_samp,
    when,
    zip_with,
)

from loanlake.functions.names import quoted
from loanlake.functions.numbers import finite_or_null
from loanlake.models.logistic import FitSpec, fit_logistic
from loanlake.sources import storage

DEFAULT_PENALTY = 0.01


@dataclass(frozen=True)
class Term:
    """A feature with its training mean, standard deviation and weight. Constant features have no ``scale``."""

    feature: str
    mean: float | None = None
    scale: float | None = None
    weight: float = 0.0

    def standardized(self) -> Column:
        """Return the feature's z-score using the training statistics, imputing nulls with the mean."""
        if not self.scale:
            return lit(0.0)
        return expr(
            f"coalesce(({quoted(self.feature)} - {self.mean!r}D) / {self.scale!r}D, 0D)"
        )


@dataclass(frozen=True)
class Scorecard:
    """A fitted scorecard. If the training data lacked a class, ``intercept`` is ``None`` and scores are null."""

    terms: tuple[Term, ...]
    intercept: float | None = None

    def inputs(self) -> Column:
        """Return the standardised features as an array column."""
        return array(*(term.standardized() for term in self.terms))

    def effects(self, inputs: Column | None = None) -> Column:
        """Return each feature's contribution to the log odds, reusing precomputed ``inputs`` if given."""
        weights = lit([term.weight for term in self.terms])
        return zip_with(
            self.inputs() if inputs is None else inputs,
            weights,
            lambda value, weight: value * weight,
        )

    def log_odds(self, inputs: Column | None = None) -> Column:
        intercept = lit(self.intercept).cast("double")
        return aggregate(
            self.effects(inputs), intercept, lambda acc, effect: acc + effect
        )

    def probability(self) -> Column:
        """Return the predicted probability of default."""
        return 1 / (1 + exp(-self.log_odds()))

    def score(self, applications: DataFrame) -> DataFrame:
        """Add ``default_probability``."""
        return applications.withColumn("default_probability", self.probability())

    def with_weights(self, intercept: float, *weights: float) -> Self:
        terms = tuple(
            replace(term, weight=weight)
            for term, weight in zip(self.terms, weights, strict=True)
        )
        return replace(self, terms=terms, intercept=intercept)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the weights, means and scales as a single human-readable JSON file for risk review."""
        storage.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        params = storage.read_json(spark, path)
        if params is None:
            raise FileNotFoundError(f"no scorecard at {path}")
        return cls(tuple(Term(**term) for term in params["terms"]), params["intercept"])


def scorecard_path(model_dir: str) -> str:
    return f"{model_dir}/scorecard.json"


def fit_scorecard(
    training: DataFrame, features: Sequence[str], penalty: float = DEFAULT_PENALTY
) -> Scorecard:
    """Minimise the mean log loss plus ``penalty / 2`` times the squared weights; the intercept is not penalised."""
    return fit_scorecards(training, features, [lit(True)], [penalty])[
        FitSpec(0, penalty)
    ]


def fit_scorecards(
    applications: DataFrame,
    features: Sequence[str],
    sample_filters: Sequence[Column],
    penalties: Sequence[float],
) -> dict[FitSpec, Scorecard]:
    """Fit one scorecard per training sample and penalty. Each predicate in ``sample_filters`` selects a sample.

    All models share the same few passes over ``applications``, which should be a materialised table or a checkpoint.
    """
    membership = posexplode(array(*sample_filters)).alias("sample", "member")
    samples_df = applications.select(
        "label", *map(quoted, features), membership
    ).filter("member")
    base_scorecards, trainable_samples = _compute_scaling_stats(
        samples_df, features, len(sample_filters)
    )
    inputs = coalesce(
        *(
            when(col("sample") == sample, scorecard.inputs())
            for sample, scorecard in enumerate(base_scorecards)
        )
    )
    examples = samples_df.select("sample", "label", inputs.alias("inputs"))

    specs = [
        FitSpec(sample, penalty)
        for sample in range(len(sample_filters))
        for penalty in penalties
    ]
    fitted_weights = fit_logistic(
        examples,
        len(features),
        [spec for spec in specs if spec.sample in trainable_samples],
    )
    unfitted = {spec: base_scorecards[spec.sample] for spec in specs}
    return unfitted | {
        spec: unfitted[spec].with_weights(*weights)
        for spec, weights in fitted_weights.items()
    }


def _compute_scaling_stats(
    samples_df: DataFrame, features: Sequence[str], sample_count: int
) -> tuple[list[Scorecard], set[int]]:
    """Return an unfitted scorecard with each sample's means and scales, and the samples that contain both classes."""
    feature_stats = (
        samples_df.unpivot(
            ["sample", "label"], list(map(quoted, features)), "feature", "value"
        )
        .groupBy("sample", "feature")
        .agg(
            (F.min("label") < F.max("label")).alias("has_both_labels"),
            finite_or_null(avg("value")).alias("mean"),
            when(
                F.min("value") < F.max("value"), finite_or_null(stddev_samp("value"))
            ).alias("scale"),
        )
        .collect()
    )
    terms = {
        (row.sample, row.feature): Term(row.feature, row.mean, row.scale)
        for row in feature_stats
    }
    base_scorecards = [
        Scorecard(tuple(terms.get((sample, name), Term(name)) for name in features))
        for sample in range(sample_count)
    ]
    return base_scorecards, {row.sample for row in feature_stats if row.has_both_labels}
