"""Row counts, table profiling and backfill planning."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    grouping,
    lit,
    posexplode,
    row_number,
    sequence,
    trunc,
    try_divide,
    when,
)

from loanlake.functions.dates import hyphenated_date
from loanlake.functions.delinquency import bad_flag
from loanlake.functions.names import quoted
from loanlake.months import MONTH, Months, in_months
from loanlake.sources.lake import Lake


def row_counts(tables: Mapping[str, DataFrame], months: Months) -> DataFrame:
    """Count rows per table and month, with 0 for empty months and a total row per table with a null date."""
    spark = next(iter(tables.values())).sparkSession
    zero_counts = (
        spark.range(1, numPartitions=1)
        .select(explode(lit(list(tables))).alias("job_name"))
        .select(
            "job_name", explode(lit(list(months))).alias(MONTH), lit(0).alias("rows")
        )
    )
    tagged_dfs = (
        df.filter(in_months(months)).select(lit(name), MONTH, lit(1))
        for name, df in tables.items()
    )
    monthly = (
        reduce(DataFrame.union, tagged_dfs, zero_counts)
        .groupBy("job_name", MONTH)
        .agg(F.sum("rows").alias("rows"))
    )
    with_totals = monthly.groupingSets(
        [["job_name", MONTH], ["job_name"]], "job_name", MONTH
    )
    return with_totals.agg(F.sum("rows").alias("row_count"))


def build_lake_report(lake: Lake) -> DataFrame:
    """Count rows, distinct loans and bad rows per written month for the three layers of the label pipeline.

    Each layer also gets a total row with a null date, even if its table is empty or missing. Bronze has no days
    past due yet, so its bad counts are null.
    """
    layers = {
        "bronze": (lake.raw_loans, lit(0)),
        "silver": (lake.loans, bad_flag()),
        "labels": (lake.labels, col("label").eqNullSafe(1).cast("int")),
    }
    placeholder_cols = (
        lit(None).cast("date"),
        lit(None).cast("string"),
        lit(0),
        lit(0),
    )
    combined_df = lake.spark.range(1, numPartitions=1).select(
        explode(lit(list(layers))), *placeholder_cols
    )
    for layer, (table, bad_indicator) in layers.items():
        if table.exists():
            combined_df = combined_df.union(
                table.read().select(lit(layer), MONTH, "loan_id", lit(1), bad_indicator)
            )
    return (
        combined_df.toDF("layer", MONTH, "loan_id", "rows", "bad")
        .groupingSets([["layer", MONTH], ["layer"]], "layer", MONTH)
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct("loan_id").alias("loan_count"),
            F.sum("bad").alias("bad"),
        )
        .filter(col(MONTH).isNotNull() | (grouping(MONTH) == 1))
        .withColumn("bad_count", when(col("layer") != "bronze", col("bad")))
        .withColumn("bad_rate", try_divide("bad_count", "row_count"))
        .drop("bad")
    )


def build_column_report(table_name: str, df: DataFrame) -> DataFrame:
    """Return the position, name, type and non-null count of each column in a table."""
    non_null_counts = expr(
        "array(" + ", ".join(f"count({quoted(column)})" for column in df.columns) + ")"
    )
    column_names, column_types = (lit(list(values)) for values in zip(*df.dtypes))
    index = col("index")
    return (
        df.agg(count("*").alias("row_count"), non_null_counts.alias("filled"))
        .select("row_count", posexplode("filled").alias("index", "filled_count"))
        .select(
            lit(table_name).alias("table_name"),
            (index + 1).alias("column_index"),
            column_names[index].alias("column_name"),
            column_types[index].alias("column_type"),
            "row_count",
            "filled_count",
        )
    )


def preview(df: DataFrame, order_by: list[str], limit: int = 20) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by`` (nulls last), with a 1-based index and total row count."""
    sort_cols = [asc_nulls_last(name) for name in order_by]
    return (
        df.orderBy(*sort_cols)
        .limit(limit)
        .select(
            row_number().over(Window.orderBy(*sort_cols)).alias("row_index"),
            "*",
            df.select(count("*")).scalar().alias("total_rows"),
        )
    )


def find_invalid_requests(requests: DataFrame) -> DataFrame:
    """Return backfill requests with a missing or invalid start or end date."""
    return (
        _parse_request_dates(requests)
        .filter(col("first").isNull() | col("last").isNull())
        .select(*requests.columns)
    )


def plan_backfill_months(requests: DataFrame, labels: DataFrame) -> DataFrame:
    """Expand each valid request into months, marked ``build`` if they have labels and ``skip`` otherwise.

    Labels are aggregated first, so only one row per month is broadcast.
    """
    start_month = trunc("first", "month")
    end_date = col("last")
    months = when(
        start_month <= end_date,
        sequence(start_month, end_date, expr("INTERVAL 1 MONTH")),
    )
    label_counts = labels.groupBy(MONTH).count()
    return (
        _parse_request_dates(requests)
        .select("request_id", explode(months).alias(MONTH))
        .join(broadcast(label_counts), MONTH, "left")
        .select(
            "request_id",
            MONTH,
            coalesce("count", lit(0)).alias("label_count"),
            when(col("count") > 0, "build").otherwise("skip").alias("decision"),
        )
    )


def count_rejects(quarantined: DataFrame) -> DataFrame:
    """Count rejected rows by feed, raw date string and rejection reason."""
    return quarantined.groupBy("feed", "raw_date", "reason").agg(
        count("*").alias("row_count")
    )


def _parse_request_dates(requests: DataFrame) -> DataFrame:
    start_date = hyphenated_date(col("start_date"))
    end_date = hyphenated_date(col("end_date"))
    return requests.withColumns({"first": start_date, "last": end_date})
