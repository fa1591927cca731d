"""Audits of duplicate keys and unmatched join keys."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, count, count_if, lit, when

from loanlake.functions.names import named
from loanlake.functions.text import clean_text
from loanlake.months import MONTH
from loanlake.operators.dedup import ranking_struct
from loanlake.operators.joins import filter_by_keys
from loanlake.plans.gold import LABEL_DEDUP_ORDER
from loanlake.plans.silver import clean_keys, clean_values
from loanlake.sources.feeds import CUSTOMER_MONTH, Feed
from loanlake.sources.storage import checkpoint


def key_conflicts(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return the duplicate customer-month keys in a feature feed and the columns with conflicting values.

    Duplicates are detected from the key columns alone, so only their rows need to be cleaned and compared.
    """
    keyed_df = clean_keys(bronze, feed)
    duplicate_keys = checkpoint(
        keyed_df.groupBy(*CUSTOMER_MONTH).count().filter(col("count") > 1).drop("count")
    )
    duplicates = clean_values(filter_by_keys(keyed_df, duplicate_keys, "semi"), feed)

    def name_if_differs(name: str) -> Column:
        value = named(name)
        partly_null = count(value).between(1, count("*") - 1)
        return when(partly_null | (F.min(value) != F.max(value)), name)

    versions = duplicates.groupBy(*map(named, duplicates.columns)).agg(
        count("*").alias("_copies")
    )
    diff_cols = concat_ws(
        ",",
        *(
            name_if_differs(name)
            for name in duplicates.columns
            if name not in CUSTOMER_MONTH
        ),
    )
    return (
        versions.groupBy(*CUSTOMER_MONTH)
        .agg(
            F.sum("_copies").alias("row_count"),
            count("*").alias("version_count"),
            diff_cols.alias("differing_columns"),
        )
        .select(lit(feed.name).alias("feed"), "*")
    )


def find_label_conflicts(labels: DataFrame) -> DataFrame:
    """Return customer-months with multiple labels, flagging those where deduplication hides a default."""
    per_loan = labels.groupBy(*CUSTOMER_MONTH, "loan_id").agg(
        count("*").alias("labels"),
        F.sum("label").alias("bads"),
        F.max("label").alias("label"),
    )
    return (
        per_loan.groupBy(*CUSTOMER_MONTH)
        .agg(
            F.sum("labels").alias("label_count"),
            count("loan_id").alias("loan_count"),
            F.sum("bads").alias("bad_count"),
            F.min(ranking_struct(["label"], LABEL_DEDUP_ORDER))["label"].alias(
                "kept_label"
            ),
        )
        .filter(col("label_count") > 1)
        .withColumn("default_hidden", (col("kept_label") == 0) & (col("bad_count") > 0))
    )


def compute_join_coverage(
    labels: DataFrame, silver: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Count labelled customers per month that have matching features, and those that would match after id cleaning.

    Uses a union and two aggregations instead of joins. The first groups by the original customer id. The
    second regroups unmatched labels by their cleaned id to check for matching features.
    """
    tables = {"label": labels} | {feed.name: df for feed, df in silver.items()}
    tagged_dfs = [
        df.select(*CUSTOMER_MONTH, lit(side).alias("side"))
        for side, df in tables.items()
    ]
    key_presence = (
        reduce(DataFrame.union, tagged_dfs)
        .filter(col("customer_id").isNotNull() | (col("side") == "label"))
        .groupBy(*CUSTOMER_MONTH)
        .agg(*(bool_or(col("side") == side).alias(side) for side in tables))
    )

    has_label = col("label")
    match_count = sum(col(feed.name).cast("int") for feed in silver)
    metrics = {
        "row_count": has_label,
        **{f"with_{feed.name}": has_label & col(feed.name) for feed in silver},
        "with_all": has_label & (match_count == len(silver)),
        "with_none": has_label & (match_count == 0),
    }
    match_key = when(match_count == 0, clean_text(col("customer_id"))).otherwise(
        col("customer_id")
    )
    coverage_by_key = key_presence.groupBy(MONTH, match_key).agg(
        bool_or(match_count > 0).alias("has_features"),
        *(count_if(cond).alias(name) for name, cond in metrics.items()),
    )
    recoverable = when(col("has_features"), col("with_none")).otherwise(0)
    return (
        coverage_by_key.groupBy(MONTH)
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.sum(recoverable).alias("recoverable"),
        )
        .filter(col("row_count") > 0)
    )
