"""Streaming jobs that update the silver feature tables and the feature store.

Any customer-month can be revised at any time, so its state is stored in tables, where it can
scale with the lake, rather than in a state store on the executors.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from loanlake.functions.names import quoted
from loanlake.months import ALL_MONTHS, Period
from loanlake.operators.dedup import first_row_per_key, ranking_struct
from loanlake.operators.joins import KEY_ROW_COUNT_COLUMN, split_by_keys
from loanlake.plans import bronze, gold, silver
from loanlake.policy import STANDARD_RULE, LabelRule
from loanlake.sources.feeds import (
    CLICKSTREAM,
    CUSTOMER_MONTH,
    FEATURE_FEEDS,
    FEEDS,
    LOANS,
    Feed,
)
from loanlake.sources.lake import Lake
from loanlake.sources.tables import Batch, staged_keys
from loanlake.streaming.control import start


def stream_silver(
    source: DataFrame,
    lake: Lake,
    months: Period = ALL_MONTHS,
    every: str | None = None,
    feed: Feed = CLICKSTREAM,
) -> list[StreamingQuery]:
    """Upsert incoming feature rows into silver, rewriting only the buckets affected by each micro-batch.

    An incoming row replaces the existing row only if it sorts first, so replaying a batch is idempotent.
    """
    table = lake.silver(feed)

    def upsert(batch_df: DataFrame, _: Batch) -> None:
        table.merge(
            _distinct_keys(batch_df),
            lambda existing_df: first_row_per_key(
                _union_by_name(existing_df, batch_df), CUSTOMER_MONTH
            ),
        )

    return [
        start(
            table.declare(_clean_feed(source, feed, months)),
            upsert,
            lake,
            f"silver_{feed.name}",
            every,
        )
    ]


def stream_feature_store(
    sources: Mapping[Feed, DataFrame],
    lake: Lake,
    months: Period = ALL_MONTHS,
    every: str | None = None,
    rule: LabelRule = STANDARD_RULE,
) -> list[StreamingQuery]:
    """Update the feature store from the four feeds, whether a label or its features arrive first.

    The arrivals table holds the top-ranked row per feed, customer and month, so it grows with the number of keys rather
    than batches. Only keys with duplicates are ranked and merged; other rows are appended. The labelled
    customer-months in each batch are recomputed from that table and upserted into the feature store. Replaying a batch
    changes neither table. The feeds are unioned into one stream, so there is a single writer.
    """
    labels_df = gold.labels(
        silver.loans(bronze.raw_loans(sources[LOANS], months)), rule
    )
    feature_dfs = {
        feed: _clean_feed(sources[feed], feed, months).dropna(subset="customer_id")
        for feed in FEATURE_FEEDS
    }
    feature_columns = {
        feed: df.drop(*CUSTOMER_MONTH).columns for feed, df in feature_dfs.items()
    }
    lake.features.declare(gold.feature_store(labels_df, feature_dfs))
    tagged_dfs = [
        df.withColumn("_feed", lit(feed.name))
        for feed, df in {LOANS: labels_df, **feature_dfs}.items()
    ]
    deduplicate = partial(
        first_row_per_key,
        keys=[*CUSTOMER_MONTH, "_feed"],
        prefer=gold.LABEL_DEDUP_ORDER,
    )
    arrivals = lake.feature_arrivals

    def upsert(batch_df: DataFrame, batch: Batch) -> None:
        arrivals.recover()
        keys_df = _keys_to_recompute(
            arrivals.rows_near(batch_df, batch.partitions), batch_df
        )
        with staged_keys(
            keys_df,
            CUSTOMER_MONTH,
            [arrivals, lake.features],
            ["contested", "labelled"],
        ) as (_, key_sets):
            duplicate_keys, labelled_keys = key_sets
            duplicates_df, unique_df = split_by_keys(batch_df, duplicate_keys)
            arrivals.merge(
                duplicate_keys,
                lambda existing_df: deduplicate(
                    _union_by_name(existing_df, duplicates_df)
                ),
            )
            arrivals.append_once(unique_df, batch)
            lake.features.merge(
                labelled_keys,
                lambda _: _build_feature_store_rows(
                    arrivals.rows_of(labelled_keys), feature_columns
                ),
            )

    return [
        start(
            arrivals.declare(reduce(_union_by_name, tagged_dfs)),
            upsert,
            lake,
            "feature_store",
            every,
            target=arrivals,
        )
    ]


def _clean_feed(source: DataFrame, feed: Feed, months: Period) -> DataFrame:
    return silver.clean_features(bronze.normalized(source, feed, months), feed)


def _distinct_keys(df: DataFrame) -> DataFrame:
    return df.select(*CUSTOMER_MONTH).distinct()


def _keys_to_recompute(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the batch's customer-months that are ``labelled`` or have duplicates within a feed (``contested``).

    Each key includes its row count. Any other key has at most one row per feed, so it cannot cause join skew.
    """
    columns = (*CUSTOMER_MONTH, "_feed")
    combined_df = _union_by_name(
        existing_df.select(*columns),
        batch_df.select(*columns, lit(True).alias("arrived")),
    )
    counts = {feed: count_if(col("_feed") == feed.name) for feed in FEEDS}
    flags = (greatest(*counts.values()) > 1).alias("contested"), (
        counts[LOANS] > 0
    ).alias("labelled")
    row_count = reduce(operator.add, counts.values()).alias(KEY_ROW_COUNT_COLUMN)
    keys_df = combined_df.groupBy(*CUSTOMER_MONTH).agg(
        bool_or("arrived").alias("arrived"), *flags, row_count
    )
    return keys_df.filter("arrived AND (contested OR labelled)").drop("arrived")


def _union_by_name(first: DataFrame, second: DataFrame) -> DataFrame:
    return first.unionByName(second, allowMissingColumns=True)


def _build_feature_store_rows(
    arrivals_df: DataFrame, feature_columns: Mapping[Feed, Sequence[str]]
) -> DataFrame:
    """Build one row per customer-month, selecting its label and each feed's top-ranked row in a single aggregation."""
    rankings = {LOANS: ranking_struct(gold.LABEL_COLUMNS, gold.LABEL_DEDUP_ORDER)}
    rankings |= {
        feed: ranking_struct(names) for feed, names in feature_columns.items() if names
    }
    agg_exprs = [
        F.min(when(col("_feed") == feed.name, row)).alias(feed.name)
        for feed, row in rankings.items()
    ]
    fields = {LOANS: gold.LABEL_COLUMNS, **feature_columns}
    return (
        arrivals_df.groupBy(*CUSTOMER_MONTH)
        .agg(*agg_exprs)
        .selectExpr(
            *CUSTOMER_MONTH,
            *(
                f"{feed.name}.{quoted(name)}"
                for feed in fields
                for name in fields[feed]
            ),
        )
        .transform(gold.with_click_sum, feature_columns[CLICKSTREAM])
        .transform(gold.with_income_per_click)
    )
