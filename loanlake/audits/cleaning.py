"""Audits of values changed or lost during type casting and cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)

from loanlake.functions.names import quoted
from loanlake.functions.numbers import clean_number, is_plain_number
from loanlake.functions.text import clean_text
from loanlake.months import MONTH
from loanlake.operators.columns import map_text_columns
from loanlake.plans.silver import loan_casts
from loanlake.sources.feeds import Feed

# Cleaning outcomes are bit flags because a feature value can be both changed and unreadable.
_CLEANING_OUTCOME_BITS = {"missing": 1, "emptied": 2, "changed": 4, "unreadable": 8}


def count_cast_failures(bronze_loans: DataFrame) -> DataFrame:
    """Count null values and cast failures per month and typed loan column."""
    casts = loan_casts()
    column_structs = [
        struct(
            lit(name).alias("column_name"),
            col(f"{name}_missing").alias("missing"),
            col(f"{name}_unreadable").alias("unreadable"),
        )
        for name in casts
    ]
    # Most rows have no failures, so aggregating by failure pattern first leaves few rows to unpivot.
    failure_patterns = bronze_loans.groupBy(
        MONTH,
        *(col(name).isNull().alias(f"{name}_missing") for name in casts),
        *(
            when(cast_col.isNull(), col(name)).alias(f"{name}_unreadable")
            for name, cast_col in casts.items()
        ),
    ).count()
    row_count = col("count")
    return (
        failure_patterns.select(MONTH, row_count, inline(array(*column_structs)))
        .groupBy(MONTH, "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(col("missing"), row_count).otherwise(0)).alias("missing_count"),
            F.sum(when(col("unreadable").isNotNull(), row_count).otherwise(0)).alias(
                "unreadable_count"
            ),
            F.min("unreadable").alias("smallest_unreadable"),
        )
    )


def measure_cleaning_loss(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Count the values in each feature column that are missing, nulled or changed by cleaning, or invalid numbers."""
    features = bronze.drop(MONTH)
    numeric_cols = feed.numeric.pick(features.columns)
    text_cols = [name for name in features.columns if name not in numeric_cols]
    flags = map_text_columns(
        map_text_columns(features, numeric_cols, _numeric_cleaning_flags),
        text_cols,
        _text_cleaning_flags,
    )

    def count_outcomes(name: str) -> Column:
        count_exprs = (
            f"count_if(({quoted(name)} & {bit}) > 0) AS {outcome}_count"
            for outcome, bit in _CLEANING_OUTCOME_BITS.items()
        )
        return expr(f"struct(count(*) AS row_count, {', '.join(count_exprs)})")

    counts_by_column = map_from_arrays(
        lit(features.columns), array(*map(count_outcomes, features.columns))
    )
    return (
        flags.agg(counts_by_column.alias("by_column"))
        .select(explode("by_column").alias("column_name", "counts"))
        .select(lit(feed.name).alias("feed"), "column_name", "counts.*")
    )


def _text_cleaning_flags(sent: Column) -> Column:
    changed_flag = (clean_text(sent) != sent).cast("int") * _CLEANING_OUTCOME_BITS[
        "changed"
    ]
    return coalesce(
        changed_flag,
        when(sent.isNull(), _CLEANING_OUTCOME_BITS["missing"]).otherwise(
            _CLEANING_OUTCOME_BITS["emptied"]
        ),
    )


def _numeric_cleaning_flags(sent: Column) -> Column:
    unreadable_flag = (clean_text(sent).isNotNull() & clean_number(sent).isNull()).cast(
        "int"
    ) * _CLEANING_OUTCOME_BITS["unreadable"]
    return when(is_plain_number(sent), 0).otherwise(
        _text_cleaning_flags(sent) + unreadable_flag
    )
