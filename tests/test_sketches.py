"""Compare sketch estimates with exact counts and ranks on synthetic data large enough to force approximation."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, nullif, when

from loanlake.audits import sketches
from tests.rows import JULY, JUNE, collect_sorted, table


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    row_id = col("id")
    loans_df = spark.range(300_000).select(
        lit([JUNE, JULY, date(2024, 1, 1)])[(row_id / 100_000).cast("int")].alias(
            "snapshot_date"
        ),
        nullif(row_id % 120_000, lit(0)).cast("string").alias("customer_id"),
        row_id.cast("string").alias("loan_id"),
    )
    exact_counts = [
        ("2023", 200_000, 119_999, 200_000),
        ("2023-06", 100_000, 99_999, 100_000),
        ("2023-07", 100_000, 99_999, 100_000),
        ("2024", 100_000, 99_999, 100_000),
        ("2024-01", 100_000, 99_999, 100_000),
        ("all", 300_000, 119_999, 300_000),
    ]
    estimates = collect_sorted(sketches.estimate_active_borrowers(loans_df))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact_counts]
    assert [row[2:] for row in estimates] == [
        pytest.approx(row[2:], rel=0.03) for row in exact_counts
    ]
    estimates_with_duplicates = collect_sorted(
        sketches.estimate_active_borrowers(loans_df.union(loans_df).repartition(3))
    )
    assert [row[2:] for row in estimates_with_duplicates] == [
        row[2:] for row in estimates
    ]


def test_month_with_only_null_ids_has_zero_borrowers(spark):
    loans_df = table(
        spark,
        "snapshot_date date, customer_id string, loan_id string",
        [(JULY, None, None)],
    )
    assert collect_sorted(sketches.estimate_active_borrowers(loans_df)) == [
        (period, 1, 0, 0) for period in ("2023", "2023-07", "all")
    ]


def test_approx_quantiles_are_within_rank_tolerance(spark):
    row_count = 100_003
    percentiles = [1, 25, 50, 75, 99]
    permuted_ranks = (col("id") * 7919 % row_count + 1).cast("double")
    df = spark.range(row_count).select(
        lit(JULY), permuted_ranks, lit(None).cast("double")
    )
    result_df = sketches.estimate_monthly_quantiles(
        df.toDF("snapshot_date", "rank", "blank"), ["rank", "blank"], percentiles
    )
    assert collect_sorted(result_df) == [
        (
            JULY,
            "rank",
            pct,
            row_count,
            pytest.approx(row_count * pct / 100, abs=0.002 * row_count),
        )
        for pct in percentiles
    ]


def test_finds_heavy_hitter_customers_in_long_tail_distribution(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    per_mille = col("id") % 1000
    customer_id = (
        when(per_mille < 333, "pooled")
        .when(per_mille < 343, "one_percent")
        .when(per_mille < 347, "too_light")
        .otherwise(col("id").cast("string"))
    )
    loans_df = (
        spark.range(400_000)
        .select(customer_id.alias("customer_id"))
        .union(table(spark, "id string", [(None,)]))
    )
    assert collect_sorted(sketches.find_heavy_hitter_customers(loans_df)) == [
        ("one_percent", pytest.approx(4_000, abs=400), 400_000),
        ("pooled", pytest.approx(133_200, abs=400), 400_000),
    ]
