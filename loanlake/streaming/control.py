"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.streaming import StreamingQuery

from loanlake.sources.lake import Lake
from loanlake.sources.storage import observe_metric, read_json, staged, staged_by
from loanlake.sources.tables import Batch, Table

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A task writes to this many partitions concurrently; beyond that, it falls back to sorting its remaining rows.
MAX_OPEN_FILES = 32
_MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def start(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, Batch], None],
    lake: Lake,
    name: str,
    every: str | None,
    output_mode: str = "append",
    target: Table | None = None,
    split_by: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``batch_handler`` and checkpoints in the lake under ``name``.

    Each batch is materialized once, however often the handler reads it. With a trigger interval ``every``, such as
    ``"10 minutes"``, the query runs until stopped. Otherwise it processes the available data and terminates, which
    suits scheduled runs. With a ``target`` table, the batch's target partitions are collected as it is materialized.
    ``split_by`` names a low-cardinality column to partition the staged batch by, so the handler's reads can be pruned.
    """
    checkpoint_dir = lake.stream_state(name)
    session = _batch_session(lake.spark)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The idempotency token includes the query ID, because batch IDs restart from 0 with a new checkpoint.
        query_id = read_json(lake.spark, f"{checkpoint_dir}/metadata")["id"]
        batch_df, get_partitions = _track_partitions(batch_df, target)
        if split_by:
            # A micro-batch uses its query's own session clone, so this setting does not affect other writes.
            batch_df.sparkSession.conf.set(
                _MAX_OPEN_FILES_KEY, session.conf.get(_MAX_OPEN_FILES_KEY)
            )
        with (
            staged_by(batch_df, split_by, session)
            if split_by
            else staged(batch_df, session)
        ) as staged_df:
            batch_handler(
                staged_df, Batch(name, f"{query_id}/{batch_id}", get_partitions())
            )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, as growing state would exhaust the heap.

    Existing session settings take precedence, and the configuration is restored on exit.
    """
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def await_queries(queries: list[StreamingQuery]) -> None:
    """Wait for all ``queries`` to terminate. If one fails, stop the others and raise its error."""
    active_queries = queries
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def _track_partitions(
    df: DataFrame, target: Table | None
) -> tuple[DataFrame, Callable[[], list[str] | None]]:
    if target is None:
        return df, lambda: None
    df, get_partitions = observe_metric(
        target.with_partition(df, "_partition"), collect_set("_partition")
    )
    return df.drop("_partition"), get_partitions


def _batch_session(spark: SparkSession) -> SparkSession:
    """Clone the session and enable concurrent output writers, so tasks need not sort rows before a partitioned write.

    An existing open-file limit takes precedence. The session is cloned rather than temporarily modified, because a
    write in another thread would fail if the setting were reverted between its planning and task execution.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set(
        _MAX_OPEN_FILES_KEY, spark.conf.get(_MAX_OPEN_FILES_KEY, str(MAX_OPEN_FILES))
    )
    return session
