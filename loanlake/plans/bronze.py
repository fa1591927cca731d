"""Bronze: raw feed values with a parsed snapshot date, filtered to the months being processed."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    struct,
    to_json,
    trunc,
    when,
)

from loanlake.functions.dates import midnight_date, normalized_date
from loanlake.functions.names import require_columns
from loanlake.months import MONTH, OpenRange, Period, in_months
from loanlake.sources.feeds import CUSTOMER_KEY, DATE_KEY, LOANS, Feed


def normalize_column_names(source: DataFrame, feed: Feed) -> DataFrame:
    """Rename the feed's required columns to their canonical names, failing if one is missing.

    Loans require all eleven columns. A feature feed requires only its two keys, under any of their known aliases.
    """
    if feed == LOANS:
        return require_columns(source, LOANS.columns)
    renames = {
        key.resolve(source.columns): key.name for key in (CUSTOMER_KEY, DATE_KEY)
    }
    return source.toDF(*(renames.get(name, name) for name in source.columns))


def raw_loans(source: DataFrame, months: Period) -> DataFrame:
    """Return loan rows whose raw date is midnight on the first day of one of ``months``."""
    return _to_bronze(normalize_column_names(source, LOANS), midnight_date, months)


def raw_month(months: Period) -> Column:
    """Parse the snapshot date as :func:`raw_loans` does, whether or not it is in ``months``."""
    return _parse_snapshot_date(midnight_date, months)


def normalized(source: DataFrame, feed: Feed, months: Period) -> DataFrame:
    """Return rows dated on the first day of one of ``months``, accepting dots and slashes as date separators."""
    return _to_bronze(normalize_column_names(source, feed), normalized_date, months)


def raw_rejects(source: DataFrame, months: Period) -> DataFrame:
    """Return the rows rejected by :func:`raw_loans`, with the same schema as :func:`rejects`."""
    return rejects(source, LOANS, months, midnight_date)


def rejects(
    source: DataFrame,
    feed: Feed,
    months: Period,
    read_date: Callable[[Column], Column] = normalized_date,
) -> DataFrame:
    """Return the rows rejected by :func:`normalized`, each with its ``feed``, ``raw_date`` and ``reason``.

    ``record`` holds the whole row as JSON, which lets all feeds share one quarantine table.
    """
    source = normalize_column_names(source, feed)
    parsed = source.select(
        struct("*").alias("record"),
        nullif(_raw_date_string(), lit("")).alias("raw_date"),
        _parse_snapshot_date(read_date, months).alias(MONTH),
    )
    rejected = parsed.filter(~coalesce(in_months(months), lit(False))).withColumn(
        MONTH, trunc(MONTH, "month")
    )
    reason = (
        when(col("raw_date").isNull(), "missing")
        .when(col(MONTH).isNull(), "unreadable")
        .when(~in_months(months), "out_of_range")
        .otherwise("not_month_start")
    )
    return rejected.select(
        lit(feed.name).alias("feed"),
        "raw_date",
        reason.alias("reason"),
        to_json("record", {"ignoreNullFields": "false"}).alias("record"),
    )


def _raw_date_string() -> Column:
    return col(MONTH).cast("string")


def _parse_snapshot_date(
    read_date: Callable[[Column], Column], months: Period
) -> Column:
    """Parse the raw date with ``read_date``. Most values equal one of ``months`` exactly and skip pattern matching."""
    raw_date = _raw_date_string()
    if isinstance(months, OpenRange):
        return read_date(raw_date)
    return when(
        raw_date.isin(list(map(str, months))), raw_date.try_cast("date")
    ).otherwise(read_date(raw_date))


def _to_bronze(
    source: DataFrame, read_date: Callable[[Column], Column], months: Period
) -> DataFrame:
    return (
        source.withColumn(MONTH, _parse_snapshot_date(read_date, months))
        .filter(in_months(months))
        .replace("", None)
    )
