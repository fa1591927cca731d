"""Single-pass estimates from mergeable sketches, for monitoring large feeds without a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    date_format,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    struct,
)

from loanlake.months import MONTH

# 2**14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# Pre-aggregate sketches into this many groups so that no single task merges the sketches from all input tasks.
_MERGE_GROUPS = 512


def estimate_active_borrowers(loans: DataFrame) -> DataFrame:
    """Count rows and estimate distinct customers and loans per month, per year and overall.

    HyperLogLog sketches are built once, by month, then unioned for the yearly and overall estimates.
    """
    periods = array(
        date_format(MONTH, "yyyy-MM"), date_format(MONTH, "yyyy"), lit("all")
    )
    return (
        loans.select(MONTH, "customer_id", "loan_id", _merge_group())
        .groupBy(MONTH, "merge_group")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("customer_id", _HLL_LOG_REGISTERS).alias("customers"),
            hll_sketch_agg("loan_id", _HLL_LOG_REGISTERS).alias("loans"),
        )
        .withColumn("period_name", explode(periods))
        .groupBy("period_name")
        .agg(
            F.sum("rows").alias("row_count"),
            _distinct_estimate(hll_union_agg("customers")).alias("approx_customers"),
            _distinct_estimate(hll_union_agg("loans")).alias("approx_loans"),
        )
    )


def estimate_monthly_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return approximate percentiles per month and column. Each estimate is a value observed in the column."""
    quantiles = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        df.unpivot(MONTH, list(columns), "column_name", "value")
        .groupBy(MONTH, "column_name")
        .agg(count("value").alias("value_count"), quantiles.alias("quantiles"))
        .select(
            "*",
            explode(map_from_arrays(lit(list(percentiles)), "quantiles")).alias(
                "pct", "approx_value"
            ),
        )
        .select(MONTH, "column_name", "pct", "value_count", "approx_value")
    )


def find_heavy_hitter_customers(loans: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every customer id with at least ``min_share`` of the rows, and none with less than half that share.

    Each merge group selects top-k candidates from a frequent-items sketch, and only those are shuffled. The error
    in their summed counts is under a tenth of ``min_share``, so a threshold midway between the bounds satisfies both.
    """
    candidates = expr(
        f"approx_top_k(customer_id, {int(20 / min_share)}, {int(100 / min_share)})"
    )
    # Store the total row count under a null sentinel id, which therefore always ranks first.
    total_entry = struct(
        lit(None).cast("string").alias("item"), count("*").alias("count")
    )
    customer_id = col("customer_id")
    return (
        loans.filter(customer_id.isNotNull())
        .select(customer_id, _merge_group())
        .groupBy("merge_group")
        .agg(array_append(candidates, total_entry).alias("nominees"))
        .select(inline("nominees").alias("customer_id", "rows"))
        .groupBy(customer_id)
        .agg(F.sum("rows").alias("approx_rows"))
        .orderBy(desc("approx_rows"))
        .limit(int(2 / min_share) + 1)
        .withColumn("total_rows", F.max("approx_rows").over(Window.partitionBy()))
        .filter(
            customer_id.isNotNull()
            & (col("approx_rows") >= 0.75 * min_share * col("total_rows"))
        )
    )


def _merge_group() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def _distinct_estimate(sketch: Column) -> Column:
    # An unmerged sketch's estimate depends on its update history. Merging it with itself discards that history,
    # which makes the estimate independent of row order and duplicates.
    return hll_sketch_estimate(hll_union(sketch, sketch))
