"""Exact running totals over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from loanlake.sources.storage import checkpoint


def with_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    amount_cols: Sequence[str],
) -> DataFrame:
    """Add ``<amount>_before``, the sum over the group's preceding rows, and ``<amount>_total``.

    A plain window would sort each group in one task. Instead, the rows are range-partitioned, each
    partition is summed independently, and only the partition subtotals are accumulated across a group.
    Rows must be unique on ``group_cols`` plus ``order_cols``. Nulls sort first; group columns must be non-null.
    """
    # Range boundaries are sampled, so checkpoint to give both branches of the plan the same partitions.
    partitioned = checkpoint(
        rows.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*group_cols, "_range"]

    def sum_preceding(amount_col: str, window):
        return coalesce(
            F.sum(amount_col).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    group_window = Window.partitionBy(*group_cols)
    subtotals = partitioned.groupBy(*range_keys).agg(
        *(F.sum(name).alias(name) for name in amount_cols)
    )
    offsets = subtotals.select(
        *range_keys,
        *(
            sum_preceding(name, group_window.orderBy("_range")).alias(f"{name}_before")
            for name in amount_cols
        ),
        *(
            F.sum(name).over(group_window).alias(f"{name}_total")
            for name in amount_cols
        ),
    )
    range_window = Window.partitionBy(*range_keys).orderBy(*order_cols)
    running_totals = {
        f"{name}_before": col(f"{name}_before") + sum_preceding(name, range_window)
        for name in amount_cols
    }
    return (
        partitioned.join(offsets, range_keys).withColumns(running_totals).drop("_range")
    )
