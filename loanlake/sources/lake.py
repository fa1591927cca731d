"""Table layout under a data lake's root directory."""

from typing import Self

from pyspark.sql import SparkSession

from loanlake.sources.feeds import Feed
from loanlake.sources.storage import list_names, new_temp_path
from loanlake.sources.tables import BucketSpec, DefinitionTable, MonthlyTable, Table

# Sufficient for a small portfolio. For a large one, aim for about 1 GB per bucket per month.
DEFAULT_BUCKETS = 4


class Lake:
    """Catalog of a lake's tables. Creating a table reference performs no I/O.

    The loan feed goes through two pipelines. The label pipeline ingests it as is (``raw_loans``) and preserves
    numeric nulls (``loans``). The feature pipeline ingests it like the other feeds, with normalised dates
    (``bronze(LOANS)``), and fills numeric nulls with zero (``filled_loans``).

    Merge target tables are bucketed by loan or customer on creation; ``buckets`` sets the bucket count.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.raw_loans = MonthlyTable(spark, f"{self.root}/bronze/loans_raw", "csv")
        self.loans = self.monthly("silver/loans", "loan_id")
        self.filled_loans = self.monthly("silver/loans_filled")
        self.labels = self.monthly("gold/label_store", "loan_id")
        self.label_changes = self.monthly("gold/label_changes")
        self.label_events = self.monthly("silver/label_events", "loan_id")
        self.label_history = self.monthly("gold/label_history", "loan_id")
        self.labels_by_rule = DefinitionTable(spark, f"{self.root}/gold/labels_by_rule")
        self.features = self.monthly("gold/feature_store", "customer_id")
        self.latest_features = self.table("gold/latest_customer_features")
        self.feature_arrivals = self.monthly("silver/feature_arrivals", "customer_id")
        self.bad_rates = self.table("gold/bad_rate_by_mob")
        self.watchlist = self.table("gold/watchlist", "loan_id")

    @classmethod
    def fresh(cls, spark: SparkSession) -> Self:
        """Return an empty lake in the cluster's shared directory, for runs that must not affect existing tables."""
        return cls(spark, new_temp_path(spark, "lake"))

    def is_written(self) -> bool:
        """Return whether the root contains a bronze, silver or gold layer. Source extracts do not count."""
        return bool(list_names(self.spark, self.root) & {"bronze", "silver", "gold"})

    def table(self, name: str, bucket_key: str | None = None) -> Table:
        return Table(
            self.spark, f"{self.root}/{name}", buckets=self._buckets_by(bucket_key)
        )

    def monthly(self, name: str, bucket_key: str | None = None) -> MonthlyTable:
        return MonthlyTable(
            self.spark, f"{self.root}/{name}", buckets=self._buckets_by(bucket_key)
        )

    def bronze(self, feed: Feed) -> MonthlyTable:
        return self.monthly(f"bronze/{feed.name}")

    def silver(self, feed: Feed) -> MonthlyTable:
        return self.monthly(f"silver/{feed.name}", "customer_id")

    def quarantine(self, name: str) -> Table:
        return self.table(f"quarantine/{name}")

    def stream_state(self, name: str) -> str:
        """Return a stream's checkpoint location. It is stored in the lake because it is only valid for these tables."""
        return f"{self.root}/streams/{name}"

    def _buckets_by(self, key: str | None) -> BucketSpec | None:
        return BucketSpec(key, self.buckets) if key else None
