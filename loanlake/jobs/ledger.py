"""A persistent record of the months that a label backfill has finished.

Progress cannot be inferred from the output tables: an empty month writes no files, and an interrupted
run may leave partial output.
"""

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from loanlake.months import MONTH, Months
from loanlake.operators.dedup import latest_row_per_key
from loanlake.policy import LabelRule
from loanlake.sources.lake import Lake
from loanlake.sources.tables import RowCounts

_LEDGER_SCHEMA = pa.schema(
    {
        MONTH: pa.date32(),
        "run": pa.int32(),
        "finished": pa.bool_(),
        "label_def": pa.string(),
        "label_count": pa.int64(),
    }
)


class RunLedger:
    """An append-only progress table. Each append writes a single file with one row per month, so it is atomic."""

    def __init__(self, lake: Lake):
        self._table = lake.table("ledger/label_backfill")

    def entries(self) -> DataFrame:
        """Return the latest entry for each month."""
        return latest_row_per_key(self._table.read(), [MONTH], ["run", "finished"])

    def progress(self, rule: LabelRule) -> tuple[set[date], int]:
        """Return the months finished under ``rule`` and the next run id."""
        entries = self.entries().collect() if self._table.exists() else []
        finished = {
            entry[MONTH]
            for entry in entries
            if entry.finished and entry.label_def == rule.name
        }
        return finished, 1 + max((entry.run for entry in entries), default=0)

    def begin(self, run_id: int, months: Months) -> None:
        """Mark ``months`` as in progress, invalidating any completion recorded by an earlier run."""
        self._append(
            [{MONTH: month, "run": run_id, "finished": False} for month in months]
        )

    def finish(self, run_id: int, rule: LabelRule, label_counts: RowCounts) -> None:
        """Mark the months in ``label_counts``, including empty ones, as finished in all layers."""
        run_fields = {"run": run_id, "finished": True, "label_def": rule.name}
        self._append(
            [
                {MONTH: month, "label_count": count, **run_fields}
                for month, count in label_counts.items()
            ]
        )

    def with_run(self, df: DataFrame) -> DataFrame:
        """Add ``built_in_run``, the run that finished each row's month. The broadcast lookup has one row per month."""
        runs = (
            self.entries()
            .filter("finished")
            .select(MONTH, col("run").alias("built_in_run"))
        )
        return df.join(broadcast(runs), MONTH, "left").select(
            *df.columns, "built_in_run"
        )

    def _append(self, entries: list[dict]) -> None:
        df = self._table.spark.createDataFrame(
            pa.Table.from_pylist(entries, _LEDGER_SCHEMA)
        )
        self._table.append(df.coalesce(1))
