"""Utilities for staging directories, checkpoints and JSON metadata on any Hadoop-compatible file system."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import to_json

_PATH_CLASS = "org.apache.hadoop.fs.Path"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, _PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of the entries directly under ``folder``, or an empty set if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return set()
    return {status.getPath().getName() for status in fs.listStatus(hadoop_path)}


def move_data_files(spark: SparkSession, source: str, target: str, depth: int) -> None:
    """Move the part files ``depth`` directory levels below ``source`` to ``target``, preserving relative paths."""
    fs, pattern = _resolve_hadoop_path(spark, source + "/*" * depth + "/part-*")
    path_class = getattr(spark._jvm, _PATH_CLASS)
    for status in fs.globStatus(pattern) or ():
        source_path = status.getPath()
        target_path = path_class(
            "/".join([target, *source_path.toString().split("/")[-depth - 1 :]])
        )
        if not (
            fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)
        ):
            raise OSError(f"could not move {source_path} to {target_path}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON file, returning ``None`` if it is missing or empty."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes() or "null")
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may do without the setting, as its executors share the machine's disk.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loanlake-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def staging_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Yield a unique staging path under ``parent`` or the shared directory, deleted on success and kept on failure."""
    folder = f"{parent or shared_folder(spark)}/staging-{uuid.uuid4().hex}"
    yield folder
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


@contextmanager
def staged(rows: DataFrame, reader: SparkSession | None = None) -> Iterator[DataFrame]:
    """Stage ``rows`` as Parquet for the duration of the block, reading them back in the ``reader`` session if given."""
    with staging_folder(rows.sparkSession) as folder:
        yield _write_and_reload(rows, folder, reader or rows.sparkSession)


@contextmanager
def staged_by(
    rows: DataFrame, column: str, reader: SparkSession
) -> Iterator[DataFrame]:
    """Like :func:`staged`, but partitioned by ``column`` to enable partition pruning."""
    with staging_folder(rows.sparkSession) as folder:
        rows.write.parquet(folder, partitionBy=column)
        yield reader.read.schema(rows.schema).parquet(folder)


def observe_metric(
    rows: DataFrame, metric: Column
) -> tuple[DataFrame, Callable[[], Any]]:
    """Return ``rows`` with an observation attached, and a function that fetches ``metric`` after they are written.

    ``metric`` must be an aggregate expression of array or struct type.
    """
    observation = Observation()
    return rows.observe(
        observation, to_json(metric).alias("metric")
    ), lambda: json.loads(observation.get["metric"])


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back.

    A checkpoint inherits its plan's size estimate, whereas a written table has accurate size statistics.
    Iterative joins need those: otherwise the estimates multiply until planning takes longer than execution.
    """
    return _write_and_reload(
        rows, new_temp_path(rows.sparkSession, "table"), rows.sparkSession
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that they survive executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


def _write_and_reload(rows: DataFrame, folder: str, reader: SparkSession) -> DataFrame:
    rows.write.parquet(folder)
    return reader.read.schema(rows.schema).parquet(folder)
