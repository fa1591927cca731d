"""Measure how well features discriminate between good and bad loans.

Ranks are exact. They are computed from value counts with distributed running totals, so no feature
or cohort is ever sorted in a single task.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    grouping_id,
    lit,
    log,
    trunc,
    try_divide,
    when,
)

from loanlake.operators.running import with_running_totals

# Age bands as inclusive (min, max) ages in years.
AGE_BANDS = ((18, 29), (30, 44), (45, 59), (60, 99))

# Additive smoothing keeps the weight of evidence finite for bins with no good loans or no bad loans.
_SMOOTHING = 0.5


def compute_segment_bad_rates(applications: DataFrame) -> DataFrame:
    """Compute bad rates by occupation, age band and credit mix, with all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, which distinguishes subtotals from null groups.
    """
    age = col("age")
    bands = [
        when((age >= lower) & (age < upper + 1), f"{lower}-{upper}")
        for lower, upper in AGE_BANDS
    ]
    dimensions = ["occupation", "age_band", "credit_mix"]
    return (
        applications.withColumn("age_band", coalesce(*bands, lit("unknown")))
        .groupBy(*dimensions)
        .agg(count("*").alias("loans"), F.sum("label").alias("bads"))
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("loans").alias("loan_count"),
            F.sum("bads").alias("bad_count"),
        )
        .select("rolled_up", *dimensions, "loan_count", "bad_count")
        .withColumn("bad_rate", col("bad_count") / col("loan_count"))
    )


def compute_auc_ks_by_vintage(applications: DataFrame, score: str) -> DataFrame:
    """Compute ROC AUC and the KS statistic per vintage, where a higher score means lower risk."""
    return _compute_auc_ks(
        applications.withColumn("vintage", trunc("loan_start_date", "month")),
        ["vintage"],
        score,
    )


def measure_target_leakage(
    applications: DataFrame, feature_store: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compare each feature's Gini coefficient at application time and in the feature store at the label month.

    A large gain indicates target leakage, which would inflate the metrics of a model trained on that store.
    """
    datasets = {"gini_at_application": applications, "gini_at_label": feature_store}
    unpivoted = [
        df.unpivot("label", list(features), "feature_name", "value").withColumn(
            "timing", lit(timing)
        )
        for timing, df in datasets.items()
    ]
    return (
        _compute_auc_ks(
            reduce(DataFrame.union, unpivoted), ["feature_name", "timing"], "value"
        )
        .groupBy("feature_name")
        .pivot("timing", list(datasets))
        .agg(F.max(F.abs(2 * col("auc") - 1)))
        .withColumn("gini_gain", col("gini_at_label") - col("gini_at_application"))
    )


def compute_information_value(
    applications: DataFrame, features: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute each feature's weight of evidence per quantile bin and its information value. Nulls go in bin 0."""
    value = col("value")
    value_counts = (
        applications.unpivot("label", list(features), "feature_name", "value")
        .groupBy("feature_name", value)
        .agg(
            count("*").alias("loans"),
            count(value).alias("values"),
            F.sum("label").alias("bads"),
        )
    )
    quantile = 1 + floor(try_divide(bins * col("values_before"), "values_total"))
    bin_counts = (
        with_running_totals(value_counts, ["feature_name"], ["value"], ["values"])
        .groupBy(
            "feature_name",
            when(value.isNull(), 0).otherwise(quantile).cast("int").alias("bin"),
        )
        .agg(
            F.sum(col("loans") - col("bads")).alias("good_count"),
            F.sum("bads").alias("bad_count"),
        )
    )
    feature_window = Window.partitionBy("feature_name")
    shares = {
        f"{kind}_share": try_divide(
            col(f"{kind}_count") + _SMOOTHING,
            F.sum(f"{kind}_count").over(feature_window),
        )
        for kind in ("good", "bad")
    }
    good_share, bad_share = map(col, shares)
    return (
        bin_counts.withColumns(shares)
        .withColumn("woe", log(good_share / bad_share))
        .withColumn(
            "information_value",
            F.sum((good_share - bad_share) * col("woe")).over(feature_window),
        )
        .drop(*shares)
    )


def _compute_auc_ks(
    labelled_loans: DataFrame, group_columns: Sequence[str], score: str
) -> DataFrame:
    score_counts = (
        labelled_loans.filter(col(score).isNotNull())
        .groupBy(*group_columns, score)
        .agg(
            count_if(col("label") == 0).alias("good"),
            count_if(col("label") == 1).alias("bad"),
        )
    )
    good = col("good")
    bad = col("bad")
    bad_before = col("bad_before")
    auc_contribution = try_divide(good, "good_total") * try_divide(
        bad_before + bad / 2, "bad_total"
    )
    cdf_diff = try_divide(bad_before + bad, "bad_total") - try_divide(
        col("good_before") + good, "good_total"
    )
    return (
        with_running_totals(score_counts, group_columns, [score], ["good", "bad"])
        .groupBy(*group_columns)
        .agg(
            F.sum(good + bad).alias("loan_count"),
            F.sum(bad).alias("bad_count"),
            F.sum(auc_contribution).alias("auc"),
            F.max(F.abs(cdf_diff)).alias("ks"),
        )
    )
