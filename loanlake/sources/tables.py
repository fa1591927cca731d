"""Output tables, stored as plain Parquet or CSV directories that any Spark job can read."""

import json
import logging
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from loanlake.functions.names import SchemaError, find_column
from loanlake.months import ALL_MONTHS, MONTH, Months, OpenRange, Period, in_months
from loanlake.operators.joins import (
    KEY_ROW_COUNT_COLUMN,
    SizedDataFrame,
    estimate_row_bytes,
    split_by_keys,
)
from loanlake.sources import storage
from loanlake.sources.feeds import CSV_DIALECT

log = logging.getLogger(__name__)

RowCounts = dict[date, int]

BUCKET = "key_bucket"

# A merge also compacts the affected partitions once they average more than this many small files.
MAX_SMALL_FILES = 6


class BucketSpec(NamedTuple):
    """Hash bucketing on column ``key`` into ``count`` directories, so that a merge can skip most of them."""

    key: str
    count: int


Layout = tuple[tuple[str, ...], BucketSpec | None]


@dataclass(frozen=True)
class StagedKeys(SizedDataFrame):
    """Keys with a size estimate and their target partitions per table layout; see :func:`staged_keys`."""

    partitions: Mapping[Layout, set[str]]


class Batch(NamedTuple):
    """A micro-batch's stream name and idempotency token (``mark``), which repeats only when the batch is replayed.

    If the stream has a target table, ``partitions`` lists the target partitions of the batch's rows.
    """

    stream: str
    mark: str
    partitions: Collection[str] | None = None


class Table:
    """A single-writer table that supports append, merge and overwrite.

    The schema is stored in ``_schema.json``. This keeps an empty table readable, preserves the position of
    partition columns, and allows schema evolution: later writes can add columns that older files lack.
    ``buckets`` applies only to a new table; an existing table keeps its original bucket spec.
    """

    partition_columns: tuple[str, ...] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        buckets: BucketSpec | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.file_format = file_format
        self._buckets_if_new = buckets
        self._options = CSV_DIALECT if file_format == "csv" else {}
        self._schema_note = f"{self.path}/_schema.json"
        self._buckets_note = f"{self.path}/_buckets.json"
        self._batches_note = f"{self.path}/_batches.json"
        self._pending_note = f"{self.path}.pending.json"
        self._staging_area = f"{self.path}.staging"

    def exists(self) -> bool:
        return storage.exists(self.spark, self.path)

    def is_written(self) -> bool:
        """Return whether the table has any data files, ignoring metadata files."""
        return self._has_files()

    def read(self) -> DataFrame:
        return self._load([self.path])

    def rows_of(self, keys: DataFrame | StagedKeys) -> DataFrame:
        """Return the rows matching the distinct ``keys``, scanning only the partitions that can contain them."""
        return split_by_keys(self.rows_near(keys), keys)[0]

    def rows_near(
        self, rows: DataFrame | StagedKeys, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the target partitions of ``rows`` in full. Passing ``partitions`` avoids a scan of ``rows``."""
        return self._load_partitions(
            self._partitions_of(rows) if partitions is None else partitions
        )

    def layout(self) -> Layout:
        """Return the partition columns and bucket spec, which together determine a row's partition."""
        return self.partition_columns, self._buckets()

    def with_partition(self, rows: DataFrame, column_name: str) -> DataFrame:
        """Add each row's partition path as the column ``column_name``."""
        bucketed_df = self._filed(rows)
        return bucketed_df.withColumn(column_name, self._partition(bucketed_df)).drop(
            BUCKET
        )

    def declare(self, rows: DataFrame) -> DataFrame:
        """Add any new columns of ``rows`` to the table schema, and return the rows in the table's column order."""
        if self._has_commit_log():
            raise RuntimeError(
                f"{self.path} belongs to a file sink, whose readers would ignore any other write"
            )
        existing_schema = self._schema()
        schema = StructType(list(existing_schema or ()))
        for field in rows.schema.toNullable():
            existing_name = find_column(schema.names, field.name)
            if existing_name is None:
                schema.add(field.name, field.dataType)
            elif schema[existing_name].dataType != field.dataType:
                raise SchemaError(
                    f"{self.path} holds {existing_name} as {schema[existing_name].dataType.simpleString()}"
                )
        if find_column(schema.names, BUCKET):
            raise SchemaError(
                f"the column name {BUCKET} is reserved for the folders of {self.path}"
            )
        if existing_schema is None and self._buckets_if_new and not self._has_files():
            storage.write_json(
                self.spark, self._buckets_note, self._buckets_if_new._asdict()
            )
        if schema != existing_schema:
            storage.write_json(self.spark, self._schema_note, schema.jsonValue())
        return rows if rows.columns == schema.names else rows.to(schema)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the data and schema, discarding any existing buckets."""
        self._writer(rows).save(self.path, mode="overwrite")
        self.declare(rows)

    def append(self, rows: DataFrame) -> int:
        """Append ``rows`` and return the number of rows written."""
        return self._write(
            self._gather(self._filed(self.declare(rows))), "append", rows=F.count("*")
        )["rows"]

    def append_new(self, rows: DataFrame, *key: str) -> int:
        """Append only the rows whose ``key`` is not yet in the table, so that reruns are idempotent."""
        new_df = (
            rows.join(self.read(), list(key), "anti") if self._has_files() else rows
        )
        return self.append(new_df)

    def append_once(self, rows: DataFrame, batch: Batch) -> None:
        """Append a micro-batch unless it is already committed. Its files are staged, then moved in one at a time."""
        self.recover()
        batch_tokens = self._marks()
        if batch_tokens.get(batch.stream) != batch.mark:
            self._move_in(rows, batch_tokens | {batch.stream: batch.mark})

    def merge(
        self, keys: DataFrame | StagedKeys, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace the rows matching the distinct ``keys`` with the result of ``merge_fn``, which must be idempotent.

        The table schema must be declared, and the keys must include its partition and bucket columns.
        Only the affected partitions are read and rewritten, and their unmatched rows are not shuffled.
        If those partitions have no files yet, key matching is skipped and the new rows are written only once.
        """
        self.recover()
        if partitions := self._partitions_of(keys):
            existing_df = self._load_partitions(partitions)
            if not self._file_count(existing_df, partitions):
                self._move_in(merge_fn(existing_df.limit(0)), self._marks())
                return
            matched_df, unmatched_df = split_by_keys(
                existing_df,
                keys,
                lambda rows: self._gather(self._filed(rows)).drop(BUCKET),
            )
            upserts_df = self._filed(self.declare(merge_fn(matched_df)))
            if self._is_fragmented(existing_df, partitions):
                merged_df = self._gather(
                    upserts_df.unionByName(
                        self._filed(unmatched_df), allowMissingColumns=True
                    )
                )
            else:
                merged_df = self._gather(upserts_df).unionByName(
                    self._filed(unmatched_df), allowMissingColumns=True
                )
            self._stage_and_publish(merged_df, partitions)

    def rewrite(self, update_fn: Callable[[DataFrame | None], DataFrame]) -> None:
        """Overwrite the table with ``update_fn`` applied to its current rows, or to ``None`` if it has none yet.

        ``update_fn`` must be idempotent, because it is run again after an interruption.
        """
        self.recover()
        if self._has_files():
            self._stage_and_publish(update_fn(self.read()), None)
        else:
            self.overwrite(update_fn(None))

    def recover(self) -> None:
        """Complete any pending commit that was interrupted while being published."""
        if pending_commit := storage.read_json(self.spark, self._pending_note):
            log.warning("%s: finishing an interrupted write", self.path)
            self._finish(pending_commit)

    def _marks(self) -> dict[str, str]:
        """Return the idempotency token of the last batch appended by each stream."""
        return storage.read_json(self.spark, self._batches_note) or {}

    def _move_in(self, rows: DataFrame, batch_tokens: dict[str, str]) -> None:
        rows = self._gather(self._filed(self.declare(rows)))
        with storage.staging_folder(self.spark, self._staging_area) as staging_dir:
            self._writer(rows).save(staging_dir)
            self._commit(staging_dir, marks=batch_tokens)

    def _stage_and_publish(
        self, rows: DataFrame, partitions: Collection[str] | None
    ) -> None:
        # An overwrite is not atomic, and these rows cannot be recomputed once it has started.
        # Stage them next to the table; a pending-commit file points to them until the overwrite completes.
        with storage.staging_folder(self.spark, self._staging_area) as staging_dir:
            rows.write.parquet(staging_dir)
            self._commit(
                staging_dir,
                schema=rows.schema.jsonValue(),
                partitions=partitions and sorted(partitions),
            )

    def _commit(self, staging_dir: str, **metadata) -> None:
        pending_commit = {
            "folder": staging_dir.removeprefix(self._staging_area),
            **metadata,
        }
        storage.write_json(self.spark, self._pending_note, pending_commit)
        self._finish(pending_commit)

    def _finish(self, pending_commit: dict) -> None:
        staging_dir = self._staging_area + pending_commit["folder"]
        if "marks" in pending_commit:
            storage.move_data_files(self.spark, staging_dir, self.path, self._depth())
            storage.write_json(self.spark, self._batches_note, pending_commit["marks"])
        else:
            staged_df = self.spark.read.schema(
                StructType.fromJson(pending_commit["schema"])
            ).parquet(staging_dir)
            self._publish(staged_df, pending_commit["partitions"])
        storage.write_json(self.spark, self._pending_note, None)

    def _publish(
        self, staged_df: DataFrame, partitions: Collection[str] | None
    ) -> None:
        if partitions is None:
            self.overwrite(staged_df)
        else:
            self._replace_partitions(
                staged_df,
                set(partitions)
                & self._stored_partitions(_top_level_partitions(partitions)),
            )

    def _schema(self) -> StructType | None:
        schema_json = storage.read_json(self.spark, self._schema_note)
        return StructType.fromJson(schema_json) if schema_json else None

    def _buckets(self) -> BucketSpec | None:
        spec_json = storage.read_json(self.spark, self._buckets_note)
        return BucketSpec(**spec_json) if spec_json else None

    def _depth(self) -> int:
        """Return the number of directory levels between the table root and its data files."""
        return len(self.partition_columns) + bool(self._buckets())

    def _has_files(self) -> bool:
        return any(
            not name.startswith((".", "_"))
            for name in storage.list_names(self.spark, self.path)
        )

    def _has_commit_log(self) -> bool:
        return storage.exists(self.spark, f"{self.path}/_spark_metadata")

    def _filed(self, rows: DataFrame) -> DataFrame:
        """Add the bucket column if the table is bucketed."""
        if buckets := self._buckets():
            return rows.withColumn(
                BUCKET, pmod(xxhash64(buckets.key), lit(buckets.count))
            )
        return rows

    def _folder_columns(self, df: DataFrame) -> list[str]:
        return [
            *self.partition_columns,
            *(name for name in df.columns if name == BUCKET),
        ]

    def _partition(self, df: DataFrame) -> Column:
        """Return an expression for each row's partition path, relative to the table root."""
        columns = self._folder_columns(df)
        return concat_ws(
            "/",
            *(concat(lit(f"{name}="), col(name).cast("string")) for name in columns),
        )

    def _partitions_of(self, rows: DataFrame | StagedKeys) -> set[str]:
        if isinstance(rows, StagedKeys):
            known_partitions = rows.partitions.get(self.layout())
            return (
                self._partitions_of(rows.rows)
                if known_partitions is None
                else known_partitions
            )
        bucketed_df = self._filed(rows)
        return {
            partition
            for (partition,) in bucketed_df.select(self._partition(bucketed_df))
            .distinct()
            .collect()
        }

    def _stored_partitions(self, top_level_dirs: Iterable[str]) -> set[str]:
        """List the existing partitions at or below the given top-level directories."""
        partitions = set(top_level_dirs) & storage.list_names(self.spark, self.path)
        for _ in range(self._depth() - 1):
            listings = (
                (parent, storage.list_names(self.spark, f"{self.path}/{parent}"))
                for parent in partitions
            )
            partitions = {
                f"{parent}/{name}"
                for parent, names in listings
                for name in names
                if "=" in name
            }
        return partitions

    def _file_count(self, existing_df: DataFrame, partitions: Collection[str]) -> int:
        depth = self._depth()
        return sum(
            "/".join(path.split("/")[-depth - 1 : -1]) in partitions
            for path in existing_df.inputFiles()
        )

    def _is_fragmented(
        self, existing_df: DataFrame, partitions: Collection[str]
    ) -> bool:
        file_count = self._file_count(existing_df, partitions)
        return (
            file_count > MAX_SMALL_FILES * len(partitions)
            and file_count > 2 * existing_df.rdd.getNumPartitions()
        )

    def _load(
        self, paths: list[str], partitions: Collection[str] | None = None
    ) -> DataFrame:
        if "partitions" in (storage.read_json(self.spark, self._pending_note) or {}):
            raise RuntimeError(
                f"{self.path} is half rewritten; wait for its writer, or rerun it if it has stopped"
            )
        reader = self.spark.read.format(self.file_format).options(
            **self._options, basePath=self.path
        )
        if schema := self._schema():
            df = reader.schema(schema).load(paths)
            return (
                df
                if partitions is None
                else df.filter(self._partition(df).isin(*partitions))
            ).to(schema)
        # Externally written table: it may use a plain directory per month, with the date stored in the files.
        is_partitioned = any(
            "=" in name for name in storage.list_names(self.spark, self.path)
        )
        return reader.load(paths, recursiveFileLookup=not is_partitioned)

    def _load_partitions(self, partitions: Collection[str]) -> DataFrame:
        return self._load(self._existing(_top_level_partitions(partitions)), partitions)

    def _existing(self, top_level_dirs: Iterable[str]) -> list[str]:
        """Return the paths of the directories that exist, or else the table root, which Spark can always load."""
        names = set(top_level_dirs) & storage.list_names(self.spark, self.path)
        return [f"{self.path}/{name}" for name in sorted(names)] or [self.path]

    def _gather(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by the partition columns to avoid writing small files.

        Adaptive query execution (AQE) splits a large partition across as many tasks as needed. Without AQE
        a single task would get a whole month, so the rebalance is skipped.
        """
        columns = self._folder_columns(df)
        if columns and df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            return df.hint("rebalance", *columns)
        return df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.write.format(self.file_format)
            .options(**self._options)
            .partitionBy(self._folder_columns(df))
        )

    def _write(self, df: DataFrame, mode: str, **metrics: Column) -> dict:
        """Append rows or dynamically overwrite their partitions, collecting ``metrics`` in the same pass."""
        observation = Observation()
        metrics_json = to_json(
            struct(*(metric.alias(name) for name, metric in metrics.items()))
        )
        writer = self._writer(
            df.observe(observation, metrics_json.alias("metrics")) if metrics else df
        )
        writer.option("partitionOverwriteMode", "dynamic").save(self.path, mode=mode)
        return json.loads(observation.get["metrics"]) if metrics else {}

    def _replace_partitions(
        self, df: DataFrame, target_partitions: set[str], **metrics: Column
    ) -> dict:
        """Write the rows and truncate any ``target_partitions`` that receive none, as dynamic overwrite skips them."""
        if target_partitions:
            metrics["partitions"] = collect_set(self._partition(df))
        write_metrics = self._write(df, "overwrite", **metrics)
        for partition in target_partitions.difference(
            write_metrics.get("partitions", ())
        ):
            empty_df = df.drop(*self._folder_columns(df)).limit(0)
            empty_df.write.options(**self._options).save(
                f"{self.path}/{partition}", self.file_format, "overwrite"
            )
        return write_metrics


class MonthlyTable(Table):
    """A table with one ``snapshot_date=...`` folder per month, in which months are replaced on their own."""

    partition_columns = (MONTH,)

    def read(self, months: Period = ALL_MONTHS) -> DataFrame:
        """Read all rows, or only those in ``months``. An explicit list also skips file listing for other months."""
        if isinstance(months, OpenRange) or self._has_commit_log():
            return (
                super().read()
                if months == ALL_MONTHS
                else super().read().filter(in_months(months))
            )
        return self._load(self._existing(map(_month_folder, months))).filter(
            in_months(months)
        )

    def unwritten_months(self, months: Months) -> Months:
        """Return the ``months`` that have never had rows, using one directory listing and no Spark job."""
        names = storage.list_names(self.spark, self.path)
        return [month for month in months if _month_folder(month) not in names]

    def row_counts(self, months: Months) -> RowCounts:
        """Return the number of stored rows for each of ``months``."""
        counts = (
            dict(self.read(months).groupBy(MONTH).count().collect())
            if self._has_files()
            else {}
        )
        return {month: counts.get(month, 0) for month in months}

    def replace_months(
        self, rows: DataFrame, months: Months, by_month: bool = False
    ) -> RowCounts:
        """Overwrite the partitions for ``months`` with the matching ``rows`` in one job, and return the row counts.

        Other months are unaffected. Set ``by_month`` if the rows come unshuffled from another monthly
        table; they then need no shuffle to avoid small files, unless this table is bucketed.
        """
        self.recover()
        df = self._filed(self.declare(rows).filter(in_months(months)))
        if not months:
            return {}
        if BUCKET in df.columns or not by_month:
            df = self._gather(df)
        # With capacity for every month this sketch is exact, and far cheaper than one count aggregate per month.
        counts_expr = expr(f"approx_top_k({MONTH}, {len(months)}, {4 * len(months)})")
        metrics = self._replace_partitions(
            df, self._stored_partitions(map(_month_folder, months)), tally=counts_expr
        )
        counts = dict.fromkeys(months, 0) | {
            date.fromisoformat(row["item"]): row["count"] for row in metrics["tally"]
        }
        log.info("%s: wrote %s", self.path, describe_counts(counts))
        return counts


class DefinitionTable(Table):
    """Labels for multiple definitions of default, partitioned by definition and month."""

    partition_columns = ("label_def", MONTH)

    def replace(
        self, rows: DataFrame, definitions: Iterable[str], months: Months
    ) -> None:
        """Overwrite ``months`` for the given ``definitions``, leaving all other partitions unchanged."""
        partitions = {
            f"label_def={name}/{_month_folder(month)}"
            for name in definitions
            for month in months
        }
        rows = self._gather(self.declare(rows).filter(in_months(months)))
        self._replace_partitions(
            rows,
            partitions & self._stored_partitions(_top_level_partitions(partitions)),
        )


@contextmanager
def staged_keys(
    rows: DataFrame,
    key: Sequence[str],
    tables: Iterable[Table] = (),
    where: Sequence[str] = ("true",),
) -> Iterator[tuple[DataFrame, list[StagedKeys]]]:
    """Stage ``rows`` and yield them with, for each condition in ``where``, the ``key`` columns of the matching rows.

    The staging write records the size of the keys and their partitions in ``tables``, so lookups need no extra scan.
    If the rows have ``KEY_ROW_COUNT_COLUMN``, the keys keep that column.
    """
    count_columns = [name for name in rows.columns if name == KEY_ROW_COUNT_COLUMN]
    tables_by_layout = {table.layout(): table for table in tables}
    path_columns = [f"_partition{index}" for index in range(len(tables_by_layout))]
    for name, table in zip(path_columns, tables_by_layout.values()):
        rows = table.with_partition(rows, name)

    def build_metrics(condition: str) -> Column:
        size_bytes = coalesce(
            F.sum(when(expr(condition), estimate_row_bytes(key))), lit(0)
        )
        partitions = (
            collect_set(when(expr(condition), col(name))).alias(name)
            for name in path_columns
        )
        return struct(size_bytes.alias("size"), *partitions)

    def build_keys(filtered_df: DataFrame, metrics: dict) -> StagedKeys:
        partitions = {
            layout: set(metrics[name])
            for layout, name in zip(tables_by_layout, path_columns)
        }
        return StagedKeys(
            filtered_df.select(*key, *count_columns), metrics["size"], partitions
        )

    rows, get_metrics = storage.observe_metric(rows, array(*map(build_metrics, where)))
    with storage.staged(rows.drop(*path_columns)) as staged_df:
        yield staged_df, [
            build_keys(staged_df.filter(condition), metrics)
            for condition, metrics in zip(where, get_metrics())
        ]


def describe_counts(counts: RowCounts) -> str:
    by_month = ", ".join(f"{month:%Y-%m}: {count}" for month, count in counts.items())
    return f"{sum(counts.values())} rows ({by_month})"


def describe_columns(rows: DataFrame) -> str:
    return ", ".join(f"{name} {column_type}" for name, column_type in rows.dtypes)


def _month_folder(month: date) -> str:
    return f"{MONTH}={month}"


def _top_level_partitions(partitions: Iterable[str]) -> set[str]:
    return {partition.partition("/")[0] for partition in partitions}
