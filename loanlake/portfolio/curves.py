"""Bad-rate, vintage and survival curves by month on book, used to choose the label month."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    product,
    trunc,
    when,
)

from loanlake.functions.delinquency import is_bad
from loanlake.policy import BAD_DPD, COMPLETED_BEFORE


def filter_completed_loans(
    loans: DataFrame, started_before: date = COMPLETED_BEFORE
) -> DataFrame:
    """Filter to loans that started early enough to have reached maturity."""
    return loans.filter(col("loan_start_date") < started_before)


def bad_rate_curve(
    loans: DataFrame, min_dpd: int = BAD_DPD, started_before: date = COMPLETED_BEFORE
) -> DataFrame:
    """Compute the row-level bad rate of completed loans by month on book. Also supports streaming DataFrames."""
    return (
        filter_completed_loans(loans, started_before)
        .filter(col("mob").isNotNull())
        .groupBy("mob")
        .agg(
            count("*").alias("row_count"), count_if(is_bad(min_dpd)).alias("bad_count")
        )
        .withColumn("bad_rate", col("bad_count") / col("row_count"))
    )


def vintage_curves(loans: DataFrame, min_dpd: int = BAD_DPD) -> DataFrame:
    """Compute bad and ever-bad loan counts and rates by monthly vintage and month on book."""
    loan_window = Window.partitionBy("loan_id").orderBy("mob")
    full_loan_window = loan_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    vintage = trunc(F.min("started").over(full_loan_window), "month")
    return (
        _filter_on_book(loans)
        .groupBy("loan_id", "mob")
        .agg(
            F.min("loan_start_date").alias("started"),
            bool_or(is_bad(min_dpd)).alias("bad"),
        )
        .withColumns({"vintage": vintage, "ever_bad": F.max("bad").over(loan_window)})
        .filter(col("vintage").isNotNull())
        .groupBy("vintage", "mob")
        .agg(
            count("*").alias("loan_count"),
            count_if("bad").alias("bad_count"),
            count_if("ever_bad").alias("ever_bad_count"),
        )
        .withColumns(
            {
                "bad_rate": col("bad_count") / col("loan_count"),
                "ever_bad_rate": col("ever_bad_count") / col("loan_count"),
            }
        )
    )


def survival_curve(loans: DataFrame, min_dpd: int = BAD_DPD) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for time to default. Each loan is at risk only while observed."""
    observation_periods = (
        _filter_on_book(loans)
        .groupBy("loan_id")
        .agg(
            F.min("mob").alias("first_mob"),
            F.min(when(is_bad(min_dpd), col("mob"))).alias("default_mob"),
            F.max("mob").alias("last_mob"),
        )
    )
    exit_kind = when(col("default_mob").isNull(), "censored").otherwise("default")
    events = create_map(
        lit("entry"), "first_mob", exit_kind, coalesce("default_mob", "last_mob")
    )
    event_counts = (
        observation_periods.select(explode(events).alias("event", "mob"))
        .groupBy("mob")
        .agg(
            *(
                count_if(col("event") == kind).alias(f"{kind}_count")
                for kind in ("entry", "default", "censored")
            )
        )
    )

    # An unpartitioned window is safe here: the data is already aggregated to one row per month on book.
    cumulative_window = Window.orderBy("mob")
    exits = col("default_count") + col("censored_count")
    survival = product(1 - col("default_count") / col("at_risk")).over(
        cumulative_window
    )
    return (
        event_counts.withColumn(
            "at_risk", F.sum(col("entry_count") - exits).over(cumulative_window) + exits
        )
        .filter(exits > 0)
        .select(
            "mob",
            "at_risk",
            "default_count",
            "censored_count",
            survival.alias("survival"),
        )
    )


def _filter_on_book(loans: DataFrame) -> DataFrame:
    return loans.filter(col("loan_id").isNotNull() & col("mob").isNotNull())
