"""Helpers for reading documents and joining operator results back to them."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)

from loanlake.llm.arrays import ROW_BYTES, SLICE_BYTES
from loanlake.operators.joins import sparse_join

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def get_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def valid_utf8_or_empty(col_name: str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with columns an operator adds."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), valid_utf8_or_empty().alias("text")
    )


def select_texts_with_hash(docs: DataFrame) -> DataFrame:
    """Apply :func:`select_texts` and add a ``text_hash`` to distinguish rows with null or duplicate ids."""
    return select_texts(docs).withColumn("text_hash", xxhash64("text"))


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap Arrow batches at a few megabytes instead of 10,000 documents, and return ``df`` unchanged.

    Each batch is copied several times off-heap on its way to Python. The limit applies to the whole session and does
    not override an explicitly configured value.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)
    return df


def count_text_bytes(df: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes. Triggers a Spark job."""
    return df.agg(F.sum(octet_length("text"))).first()[0] or 0


def estimate_num_partitions(df: DataFrame, partition_bytes: int) -> int:
    """Return the number of partitions of about ``partition_bytes`` each, or more to keep the cluster busy."""
    total_bytes = df.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 1
    min_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, total_bytes >> 20
    )
    return max(-(-total_bytes // partition_bytes), min_partitions)


def join_document_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents, each packed into a ``doc`` struct, to results that are unique by ``doc_id`` and ``text_hash``.

    The join is null-safe on ids. No text is shuffled if the results are small enough to broadcast. Otherwise the
    shuffle is mostly limited to documents with a matching result.
    """
    join_key = struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(valid_utf8_or_empty()).alias("text_hash"),
    )
    keyed_docs = docs.select(join_key.alias("key"), struct("*").alias("doc"))
    keyed_results = results.withColumn("key", struct("doc_id", "text_hash")).drop(
        "doc_id", "text_hash"
    )
    return sparse_join(keyed_docs, keyed_results, "key", how)


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` and text hash match a row in ``rejected``, preserving all columns."""
    return join_document_results(
        docs, rejected.select("doc_id", "text_hash"), "anti"
    ).select("doc.*")
