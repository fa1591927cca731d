"""Time-series features and attribute history per customer.

The inputs are silver tables with at most one row per customer and month, so per-customer window
partitions stay small even if the raw feed is skewed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, lead, month, struct, year

from loanlake.months import MONTH
from loanlake.plans.gold import with_click_sum
from loanlake.sources.feeds import CUSTOMER_MONTH


def compute_click_trends(clickstream: DataFrame, window_months: int = 3) -> DataFrame:
    """Compute monthly ``click_sum``, its month-over-month change and rolling statistics over ``window_months``.

    The window covers calendar months, so a missing month reduces its row count rather than extending it.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("month_number")
    rolling_window = customer_window.rangeBetween(1 - window_months, 0)
    clicks = col("click_sum")
    return (
        with_click_sum(clickstream.filter(col("customer_id").isNotNull()))
        .withColumn("month_number", year(MONTH) * 12 + month(MONTH))
        .select(
            *CUSTOMER_MONTH,
            clicks,
            (clicks - F.max(clicks).over(customer_window.rangeBetween(-1, -1))).alias(
                "click_change"
            ),
            count(clicks)
            .over(rolling_window)
            .cast("int")
            .alias(f"months_{window_months}m"),
            avg(clicks).over(rolling_window).alias(f"mean_{window_months}m"),
            F.max(clicks).over(rolling_window).alias(f"max_{window_months}m"),
        )
    )


def build_scd2_history(
    snapshots: DataFrame, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history from monthly snapshots, starting a new version when any tracked column changes."""
    customer_window = Window.partitionBy("customer_id").orderBy(MONTH)
    tracked_values = struct(*tracked_columns)
    remaining = col("remaining")
    return (
        snapshots.filter(col("customer_id").isNotNull())
        .withColumns(
            {
                "changed": ~tracked_values.eqNullSafe(
                    lag(tracked_values).over(customer_window)
                ),
                "remaining": count("*").over(
                    customer_window.rowsBetween(0, Window.unboundedFollowing)
                ),
            }
        )
        .filter("changed")
        .select(
            "customer_id",
            col(MONTH).alias("valid_from"),
            lead(MONTH).over(customer_window).alias("valid_to"),
            *tracked_columns,
            (remaining - lead(remaining, default=0).over(customer_window))
            .cast("int")
            .alias("snapshot_count"),
        )
    )
