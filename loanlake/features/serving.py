"""Maintain the serving table: one row per customer with the latest record from each feature feed."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from loanlake.features.application import rename_feed_date_column
from loanlake.functions.names import named
from loanlake.plans.gold import check_unique_column_names
from loanlake.sources.feeds import FEATURE_FEEDS, Feed
from loanlake.sources.lake import Lake


def newest_features(
    silver: Mapping[Feed, DataFrame], served: DataFrame | None = None
) -> DataFrame:
    """Return each customer's latest record per feed from ``silver`` and the existing serving table, ``served``.

    A feed's columns all come from one row, selected by that feed's date, so updating one feed preserves the others
    and replaying old or duplicate months is a no-op. Feeds are aggregated separately and then joined one-to-one,
    so no task sorts a feed's full history in rows widened to the combined schema of all feeds.
    """
    sources = [] if served is None else [served]
    sources += [rename_feed_date_column(df, feed) for feed, df in silver.items()]
    columns_by_feed = _group_columns_by_feed(sources)
    check_unique_column_names(columns_by_feed)
    latest_per_feed = (
        _get_latest_feed_values(sources, feed, columns)
        for feed, columns in columns_by_feed.items()
    )
    joined = reduce(
        lambda left, right: left.join(right, "customer_id", "full"), latest_per_feed
    )
    return joined.select("customer_id", *(f"{feed.name}.*" for feed in columns_by_feed))


def update_serving_table(silver: Mapping[Feed, DataFrame], lake: Lake) -> None:
    """Upsert silver rows from any feeds and months into the lake's serving table, creating it if needed."""
    lake.latest_features.rewrite(partial(newest_features, silver))


def _get_latest_feed_values(
    sources: list[DataFrame], feed: Feed, columns: list[str]
) -> DataFrame:
    """Return each customer's latest values of ``columns`` as a struct named after the feed."""
    projections = (
        df.select(
            "customer_id", *(named(name) for name in columns if name in df.columns)
        )
        for df in sources
        if feed.date_column in df.columns
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), projections)
        .filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(max_by(struct(*map(named, columns)), feed.date_column).alias(feed.name))
    )


def _group_columns_by_feed(sources: list[DataFrame]) -> dict[Feed, list[str]]:
    """Group column names by feed. In each source, a feed's columns run from its date column up to the next feed's."""
    feeds_by_date_column = {feed.date_column: feed for feed in FEATURE_FEEDS}
    columns_by_feed: dict[Feed, list[str]] = {feed: [] for feed in FEATURE_FEEDS}
    for df in sources:
        feed = None
        for name in df.columns:
            feed = feeds_by_date_column.get(name, feed)
            if feed and name not in columns_by_feed[feed]:
                columns_by_feed[feed].append(name)
    return {feed: columns for feed, columns in columns_by_feed.items() if columns}
