"""Feature profiling, drift and correlation statistics."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    stddev_pop,
    stddev_samp,
    transform,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.types import NumericType

from loanlake.functions.names import named
from loanlake.functions.numbers import array_sum
from loanlake.months import MONTH, Months, in_months
from loanlake.operators.running import with_running_totals
from loanlake.sources.feeds import CUSTOMER_MONTH

# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
_MIN_SHARE = 0.0001


def compute_monthly_profile(df: DataFrame) -> DataFrame:
    """Compute row and null counts, min, max, mean and sample standard deviation per numeric column and month."""
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return (
        df.select(
            MONTH, *(named(name).cast("double").alias(name) for name in numeric_columns)
        )
        .unpivot(MONTH, None, "column_name", "value")
        .groupBy(MONTH, "column_name")
        .agg(
            count("*").alias("row_count"),
            count_if(col("value").isNull()).alias("null_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("std_value"),
        )
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for each pair of ``columns``, using rows where both are non-null.

    Each task computes one partial aggregate per column pair, and only those aggregates are shuffled.
    """
    sorted_columns = sorted(columns)
    pairs_sql = ", ".join(
        f"named_struct('i', {i}, 'j', {j})"
        for i, j in combinations(range(len(sorted_columns)), 2)
    )
    value_a = col("values")[col("i")]
    value_b = col("values")[col("j")]
    x = when(value_b.isNotNull(), value_a)
    y = when(value_a.isNotNull(), value_b)
    # Floating-point error can give a constant column a tiny variance, so compare min and max instead.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return (
        df.select(
            array(*(named(name).cast("double") for name in sorted_columns)).alias(
                "values"
            )
        )
        .select("values", inline(expr(f"array({pairs_sql})")))
        .groupBy("i", "j")
        .agg(
            count(x).alias("pair_count"),
            when(both_vary, coefficient).alias("correlation"),
        )
        .join(
            df.sparkSession.sql(f"SELECT inline(array({pairs_sql}))"),
            ["i", "j"],
            "right",
        )
        .select(
            lit(sorted_columns)[col("i")].alias("column_a"),
            lit(sorted_columns)[col("j")].alias("column_b"),
            coalesce("pair_count", lit(0)).alias("pair_count"),
            "correlation",
        )
    )


def compute_psi(
    tables: Iterable[DataFrame], baseline: Months, bins: int = 10
) -> DataFrame:
    """Compute the population stability index (PSI) of each non-key column for each month outside ``baseline``.

    Values are binned by the exact quantiles of the baseline, with an extra bin for nulls.
    """
    value = col("value")
    in_baseline = col("in_baseline")
    unpivoted = [
        df.unpivot(list(CUSTOMER_MONTH), None, "feature_name", "value") for df in tables
    ]
    value_counts = (
        reduce(DataFrame.union, unpivoted)
        .withColumn("in_baseline", in_months(baseline))
        .groupBy(
            "feature_name",
            value,
            in_baseline,
            when(~in_baseline, col(MONTH)).alias(MONTH),
        )
        .agg(
            count("*").alias("rows"), count(when(in_baseline, value)).alias("baseline")
        )
    )
    quantile = least(
        floor(try_divide(bins * col("baseline_before"), "baseline_total")),
        lit(bins - 1),
    )
    shares = [
        F.sum(when(col("bin") == bin_index, col("rows"))) / F.sum("rows")
        for bin_index in range(bins + 1)
    ]
    clipped_shares = transform(
        array(*shares), lambda share: greatest(share, lit(_MIN_SHARE))
    )
    expected_shares = F.max(when(in_baseline, col("shares"))).over(
        Window.partitionBy("feature_name")
    )
    psi = array_sum(
        zip_with(
            "shares",
            "expected",
            lambda actual, expected: (actual - expected) * log(actual / expected),
        )
    )
    # Baseline rows sort last on ties, so each row's running total counts only strictly smaller baseline values.
    return (
        with_running_totals(
            value_counts,
            ["feature_name"],
            ["value", "in_baseline", MONTH],
            ["baseline"],
        )
        .filter(col("baseline_total") > 0)
        .withColumn("bin", when(value.isNull(), bins).otherwise(quantile))
        .groupBy("feature_name", in_baseline, MONTH)
        .agg(F.sum("rows").alias("row_count"), clipped_shares.alias("shares"))
        .withColumn("expected", expected_shares)
        .filter(~in_baseline)
        .select("feature_name", MONTH, "row_count", psi.alias("psi"))
    )
