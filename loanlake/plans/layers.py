"""Unified access to the bronze, silver and gold tables, whether or not they have been materialized."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from loanlake.months import ALL_MONTHS, Months, Period, resolve_months
from loanlake.plans import bronze, gold, silver
from loanlake.policy import HISTORY_MONTHS
from loanlake.sources.feeds import (
    CUSTOMER_MONTH,
    FEATURE_FEEDS,
    LOANS,
    Feed,
    read_extract,
)
from loanlake.sources.lake import Lake
from loanlake.sources.tables import MonthlyTable

log = logging.getLogger(__name__)


class Layers:
    """Access to the tables in a data directory, filtered to ``months``.

    If the directory is a lake, its materialized tables are read. Any missing table is derived on the fly
    from the source extracts (``loan_daily.parquet`` and so on) in the same directory. Reports therefore
    run unchanged on a production lake and on raw extracts.

    ``months`` defaults to all available months for a lake, and to ``HISTORY_MONTHS`` for raw extracts.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, months: Period | None = None
    ):
        self.spark = spark
        self._lake = Lake(spark, data_dir)
        self._extracts: dict[str, DataFrame] = {}
        if months is None and not self._lake.is_written():
            months = HISTORY_MONTHS
            log.info(
                "%s is no lake; taking %s to %s from its extracts",
                data_dir,
                months[0],
                months[-1],
            )
        self.months = ALL_MONTHS if months is None else months

    def calendar(self, *tables: DataFrame) -> Months:
        """Return the reporting months: those requested, or else those present in ``tables``."""
        return resolve_months(self.months, *tables) or HISTORY_MONTHS

    def source(self, table: str) -> DataFrame:
        if table not in self._extracts:
            self._extracts[table] = read_extract(self.spark, self._lake.root, table)
        return self._extracts[table]

    def raw_loans(self) -> DataFrame:
        return self._read(
            self._lake.raw_loans,
            lambda: bronze.raw_loans(self.source(LOANS.table), self.months),
        )

    def bronze(self, feed: Feed) -> DataFrame:
        table = self._lake.bronze(feed)
        return self._read(
            table, lambda: bronze.normalized(self.source(feed.table), feed, self.months)
        )

    def loans(self) -> DataFrame:
        return self._read(self._lake.loans, lambda: silver.loans(self.raw_loans()))

    def silver(self, feed: Feed, keep: Sequence[str] | None = None) -> DataFrame:
        """Return a silver feature table, optionally limited to its keys and the ``keep`` columns."""
        rows = self._read(
            self._lake.silver(feed),
            lambda: silver.features(self.bronze(feed), feed, keep),
        )
        return rows if keep is None else rows.select(*CUSTOMER_MONTH, *keep)

    def silver_features(
        self, keep: Sequence[str] | None = None
    ) -> dict[Feed, DataFrame]:
        """Return the three silver feature tables, optionally limited to the ``keep`` columns and their tables."""
        if keep is None:
            return {feed: self.silver(feed) for feed in FEATURE_FEEDS}
        columns_by_feed = {
            feed: [name for name in feed.columns if name in keep]
            for feed in FEATURE_FEEDS
        }
        return {
            feed: self.silver(feed, names)
            for feed, names in columns_by_feed.items()
            if names
        }

    def labels(self) -> DataFrame:
        return self._read(self._lake.labels, lambda: gold.labels(self.loans()))

    def feature_store(self, keep: Sequence[str] | None = None) -> DataFrame:
        """Return the feature store, optionally limited to its keys, label columns and the feed columns in ``keep``."""
        rows = self._read(
            self._lake.features,
            lambda: gold.feature_store(self.labels(), self.silver_features(keep)),
        )
        return (
            rows
            if keep is None
            else rows.select(*CUSTOMER_MONTH, *gold.LABEL_COLUMNS, *keep)
        )

    def written_loans(self) -> DataFrame:
        """Read the silver loan table, first materializing it in a scratch directory if it does not exist."""
        return self._read(
            self._lake.loans,
            lambda: self._write(Lake.fresh(self.spark).loans, self.loans()),
        )

    def written_labels(self) -> DataFrame:
        """Read the label store, first materializing it in a scratch directory if it does not exist."""
        return self._read(
            self._lake.labels,
            lambda: self._write(Lake.fresh(self.spark).labels, self.labels()),
        )

    def _write(self, table: MonthlyTable, rows: DataFrame) -> DataFrame:
        table.replace_months(rows, self.calendar(rows))
        return table.read()

    def _read(
        self, table: MonthlyTable, fallback: Callable[[], DataFrame]
    ) -> DataFrame:
        return table.read(self.months) if table.exists() else fallback()
