"""Test helpers for building synthetic feed rows and inspecting tables and query plans."""

import csv
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanlake.sources.feeds import LOANS, RESTATEMENT_SCHEMA, Feed

JUNE = date(2023, 6, 1)
JULY = date(2023, 7, 1)
AUGUST = date(2023, 8, 1)
SUMMER_MONTHS = (JUNE, JULY, AUGUST)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_feed_df(spark: SparkSession, feed: Feed, rows: Iterable[dict]) -> DataFrame:
    return table(spark, feed.schema, rows)


def make_loans_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_feed_df(spark, LOANS, rows)


def make_restatements_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, RESTATEMENT_SCHEMA, rows)


def loan_row(
    loan_id: str | None = "L1", month: date | str | None = JULY, **cells
) -> dict:
    """Build a raw loan feed row. Defaults to a loan at its sixth installment with nothing overdue."""
    defaults = {
        "customer_id": "C1",
        "loan_start_date": "2023-01-01",
        "tenure": 10,
        "installment_num": 6,
        "loan_amt": 1000,
        "due_amt": 100,
        "paid_amt": 100,
        "overdue_amt": 0,
        "balance": 400,
    }
    return _stringify_values(
        {"loan_id": loan_id, **defaults, "snapshot_date": month, **cells}
    )


def feature(
    customer_id: str | None = "C1", month: date | str | None = JULY, **cells
) -> dict:
    return _stringify_values(
        {"customer_id": customer_id, "snapshot_date": month, **cells}
    )


def clickstream_row(
    customer_id: str | None = "C1", month: date | str | None = JULY, **cells
) -> dict:
    """Build a clickstream row with every measure defaulting to 1."""
    return feature(customer_id, month, **{f"fe_{i}": 1 for i in range(1, 11)} | cells)


def restatement_row(restatement_id: int, day: int, row: dict) -> dict:
    """Build a restatement of ``row`` received on the given day of September 2023."""
    return {
        "restatement_id": restatement_id,
        "received_at": datetime(2023, 9, day),
        **row,
    }


def write_csv(path: Path, feed: Feed, rows: Iterable[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, feed.columns)
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def bag(rows: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, (rows.select(*columns) if columns else rows).collect()))


def collect_sorted(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order with nulls last, optionally selecting only ``columns``."""
    return sorted(
        bag(rows, *columns).elements(),
        key=lambda row: [(value is None, value) for value in row],
    )


def apply_to_texts(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> dict:
    """Apply a column function to each text and return a dict mapping inputs to results."""
    texts_df = table(spark, "text string", [(text,) for text in texts]).repartition(1)
    return dict(texts_df.select("text", column_fn(col("text"))).collect())


def list_data_files(
    table_path: str, month: date | None = None
) -> set[tuple[Path, int]]:
    """Return the path and modification time of each data file in a table or one of its monthly partitions."""
    root = Path(table_path, f"snapshot_date={month}" if month else "")
    return {(path, path.stat().st_mtime_ns) for path in root.rglob("part-*")}


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(
    spark: SparkSession, scan: str = "Scan parquet"
) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plans run in the block that contain ``scan``."""

    def get_executions() -> dict:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return {
            execution.executionId(): execution
            for execution in map(executions.apply, range(executions.size()))
        }

    plans, prior_executions = [], get_executions()
    yield plans
    new_plans = (
        execution.physicalPlanDescription()
        for execution_id, execution in get_executions().items()
        if execution_id not in prior_executions
    )
    plans += [plan for plan in new_plans if plan and scan in plan]


def rows_read_by_stage(spark: SparkSession) -> dict[int, int]:
    """Return the number of rows each recent stage read from files, keyed by stage ID."""
    context = spark._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
    return {
        stage.stageId(): stage.inputRecords()
        for stage in map(stages.apply, range(stages.size()))
    }


def _stringify_values(row: dict) -> dict:
    return {name: None if value is None else str(value) for name, value in row.items()}
