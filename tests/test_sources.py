"""Tests for feed readers and table read/write guarantees. Corrupted text is synthetic."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, sqrt, when

from loanlake.functions.names import SchemaError
from loanlake.months import month_range
from loanlake.operators import joins
from loanlake.sources import storage
from loanlake.sources.feeds import read_csv
from loanlake.sources.tables import (
    MAX_SMALL_FILES,
    Batch,
    BucketSpec,
    MonthlyTable,
    Table,
    staged_keys,
)
from tests.rows import (
    AUGUST,
    JULY,
    JUNE,
    SUMMER_MONTHS,
    bag,
    list_data_files,
    collect_sorted,
    get_executed_plan,
    recorded_plans,
    table,
)

SCHEMA = "id string, snapshot_date date, size int"


@pytest.fixture
def stored(spark, tmp_path) -> MonthlyTable:
    monthly_table = MonthlyTable(spark, str(tmp_path / "table"))
    monthly_table.replace_months(
        table(spark, SCHEMA, [("a", JUNE, 1), ("b", JULY, 2), ("b", JULY, 2)]),
        SUMMER_MONTHS,
    )
    return monthly_table


def test_read_csv_preserves_raw_text(spark, tmp_path):
    (tmp_path / "feed.csv").write_bytes(
        '\ufeffid,note\r\n007," a,""b""\\\nc "\r\n 8 ,\r\n'.encode()
    )
    df = read_csv(spark, str(tmp_path))
    assert df.columns == ["id", "note"]
    assert collect_sorted(df) == [(" 8 ", None), ("007", ' a,"b"\\\nc ')]


def test_read_csv_infers_types_when_requested(spark, tmp_path):
    (tmp_path / "feed.csv").write_text("id,day\n007,2023-07-01\n")
    assert collect_sorted(
        read_csv(spark, str(tmp_path), multiline=False, infer_types=True)
    ) == [(7, JULY)]


@pytest.mark.parametrize(
    ("cell", "is_split"),
    [('"a,""b"""\r', True), ('"two\nlines"', False), ("bare\rend", False)],
)
def test_large_csv_is_split_unless_it_has_multiline_fields(
    spark, tmp_path, configure, cell, is_split
):
    configure("spark.sql.files.maxPartitionBytes", "2k")
    (tmp_path / "feed.csv").write_text(
        "id,note\n" + "".join(f"{n},plain\n" for n in range(2000)) + f"last,{cell}\n"
    )
    df = read_csv(spark, str(tmp_path))
    assert (df.rdd.getNumPartitions() > 5) == is_split
    assert (
        bag(df) == bag(read_csv(spark, str(tmp_path), multiline=True))
        and df.count() == 2001
    )


def test_read_csv_fails_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("id,note\n1,a\n")
    (tmp_path / "two.csv").write_text("note,id\nb,2\n")
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_round_trip_preserves_special_characters(spark, tmp_path, file_format):
    texts = [" x ", "a,b", '"', '""', '"a" b', "\\", '\\"', "\t", "#x", "\ufeffx", None]
    texts += ["a\nb", "a\r\nb", "a\rb", "a\r"]
    df = table(
        spark,
        "first string, snapshot_date date, last string",
        [(text, JULY, text) for text in texts],
    )
    monthly_table = MonthlyTable(spark, str(tmp_path / "table"), file_format)
    monthly_table.replace_months(df, [JULY])
    assert bag(monthly_table.read()) == bag(df)


def test_replace_months_overwrites_only_requested_partitions(spark, stored):
    june_files = list_data_files(stored.path, JUNE)
    df = table(
        spark, SCHEMA, [("ignored", JUNE, 0), ("c", JULY, 3), ("undated", None, 0)]
    )
    assert stored.replace_months(df, [JULY, AUGUST]) == {JULY: 1, AUGUST: 0}
    assert collect_sorted(stored.read()) == [("a", JUNE, 1), ("c", JULY, 3)]
    assert list_data_files(stored.path, JUNE) == june_files


def test_replace_months_clears_partition_with_no_input_rows(spark, stored):
    stored.replace_months(table(spark, SCHEMA, []), [JULY])
    assert stored.row_counts(SUMMER_MONTHS) == {JUNE: 1, JULY: 0, AUGUST: 0}


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_empty_table_preserves_schema(spark, tmp_path, file_format):
    monthly_table = MonthlyTable(spark, str(tmp_path / "table"), file_format)
    empty_df = table(spark, SCHEMA, [])
    monthly_table.replace_months(empty_df, SUMMER_MONTHS)
    assert (
        monthly_table.read().dtypes
        == monthly_table.read([JULY]).dtypes
        == empty_df.dtypes
    )
    assert monthly_table.read().isEmpty()


def test_read_lists_only_requested_partitions(stored):
    assert {Path(path).parent.name for path in stored.read([JULY]).inputFiles()} == {
        "snapshot_date=2023-07-01"
    }


def test_reads_external_table_with_partitioned_or_directory_per_month_layout(
    spark, tmp_path
):
    for month in (JUNE, JULY):
        df = table(spark, SCHEMA, [("a", month, month.month)])
        df.write.parquet(f"{tmp_path}/plain/delivery_{month:%Y_%m}.parquet")
        df.write.parquet(f"{tmp_path}/partitioned", "append", "snapshot_date")
    for layout in ("plain", "partitioned"):
        assert collect_sorted(
            MonthlyTable(spark, f"{tmp_path}/{layout}").read([JULY]),
            "snapshot_date",
            "size",
        ) == [(JULY, 7)]


def test_read_supports_predicate_pushdown_and_column_pruning(stored):
    plan = get_executed_plan(stored.read().filter("size = 2").select("size"))
    assert "EqualTo(size,2)" in plan and "ReadSchema: struct<size:int>" in plan


def test_writes_multiple_files_for_large_partition_and_one_for_small(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    month = when(col("id") % 100 == 0, lit(JUNE)).otherwise(lit(JULY))
    monthly_table = MonthlyTable(spark, str(tmp_path / "table"))
    monthly_table.replace_months(
        spark.range(0, 100_000, 1, 8).withColumn("snapshot_date", month), SUMMER_MONTHS
    )
    assert (
        len(list_data_files(monthly_table.path, JUNE)) == 1
        and len(list_data_files(monthly_table.path, JULY)) > 2
    )


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    df = spark.range(0, 1000, 1, 4).mapInArrow(fail_first_attempt, "id bigint")
    month = when(col("id") < 100, lit(JUNE)).otherwise(lit(JULY))
    monthly_table = MonthlyTable(spark, str(tmp_path / "table"))
    counts = monthly_table.replace_months(
        df.withColumn("snapshot_date", month), SUMMER_MONTHS, by_month=True
    )
    assert (
        counts
        == monthly_table.row_counts(SUMMER_MONTHS)
        == {JUNE: 100, JULY: 900, AUGUST: 0}
    )


def test_row_counts_stay_exact_over_many_months(spark, tmp_path):
    months = month_range("2015-01-01", "2024-12-01")
    df = spark.range(len(months) ** 2).withColumn(
        "snapshot_date", lit(list(months))[sqrt("id").cast("int")]
    )
    counts = MonthlyTable(spark, str(tmp_path / "table")).replace_months(df, months)
    assert counts == {month: 2 * i + 1 for i, month in enumerate(months)}


def test_added_column_is_null_in_older_partitions(spark, stored):
    stored.replace_months(
        table(spark, f"note string, {SCHEMA}", [("new", "c", JULY, 3)]), [JULY]
    )
    assert collect_sorted(stored.read()) == [
        ("a", JUNE, 1, None),
        ("c", JULY, 3, "new"),
    ]


def test_column_type_change_raises_schema_error(spark, stored):
    with pytest.raises(SchemaError, match="size as int"):
        stored.replace_months(
            table(spark, "id string, snapshot_date date, size string", []), [JULY]
        )
    assert stored.read().count() == 3


def make_key_df(spark, record_id: str | None):
    return table(spark, "id string, snapshot_date date", [(record_id, JULY)])


def test_merge_replaces_matched_rows_with_transform_result(spark, stored):
    stored.merge(make_key_df(spark, "b"), lambda df: df.distinct())
    assert collect_sorted(stored.read()) == [("a", JUNE, 1), ("b", JULY, 2)]
    stored.merge(make_key_df(spark, "b"), lambda df: df.filter("size < 0"))
    assert collect_sorted(stored.read()) == [("a", JUNE, 1)]


@pytest.fixture
def bucketed(spark, tmp_path) -> MonthlyTable:
    monthly_table = MonthlyTable(
        spark, str(tmp_path / "bucketed"), buckets=BucketSpec("id", 4)
    )
    monthly_table.replace_months(
        table(
            spark,
            SCHEMA,
            [(record_id, JULY, 0) for record_id in [None, *map(str, range(99))]],
        ),
        [JULY],
    )
    return monthly_table


def test_single_row_merge_rewrites_only_affected_bucket(spark, bucketed):
    files_before = list_data_files(bucketed.path)
    reopened_table = MonthlyTable(spark, bucketed.path, buckets=BucketSpec("id", 50))
    reopened_table.merge(
        make_key_df(spark, None), lambda df: df.withColumn("size", lit(1))
    )
    assert (
        len(files_before) == 4
        and len(files_before & list_data_files(bucketed.path)) == 3
    )
    assert bucketed.read().columns == ["id", "snapshot_date", "size"]
    assert bag(bucketed.read(), "size") == {(0,): 99, (1,): 1}


def test_replace_months_clears_buckets_with_no_input_rows(spark, bucketed):
    bucketed.replace_months(table(spark, SCHEMA, [("7", JULY, 1)]), [JULY])
    assert collect_sorted(bucketed.read()) == [("7", JULY, 1)]


def test_merge_compacts_bucket_with_many_small_files(spark, bucketed):
    for _ in range(MAX_SMALL_FILES + 1):
        bucketed.append(table(spark, SCHEMA, [("7", JULY, 1)]))
    bucketed.merge(make_key_df(spark, "7"), lambda df: df.distinct())
    assert len(list_data_files(bucketed.path)) <= 5 and bucketed.read().count() == 101


@pytest.mark.parametrize("bloom_words", [1, 4096])
def test_split_by_keys_shuffles_only_bloom_filter_hits_above_broadcast_limit(
    spark, tmp_path, monkeypatch, bloom_words
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "BLOOM_WORDS", bloom_words)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.range(20_000).selectExpr("nullif(id, 0) AS id").write.parquet(
        f"{tmp_path}/rows"
    )
    df = session.read.parquet(f"{tmp_path}/rows").withColumn("shuffled", lit(False))
    keys_df = session.range(0, 20_000, 100).selectExpr("nullif(id, 0) AS id")

    matched_df, unmatched_df = joins.split_by_keys(
        df,
        keys_df,
        lambda false_positives_df: false_positives_df.withColumn("shuffled", lit(True)),
    )
    assert bag(matched_df, "id") == bag(keys_df) and bag(unmatched_df, "id") == bag(
        df, "id"
    ) - bag(keys_df)
    assert "SortMergeJoin" in get_executed_plan(
        unmatched_df
    ) and "SortMergeJoin" not in get_executed_plan(unmatched_df.filter("NOT shuffled"))
    assert bloom_words == 1 or unmatched_df.filter("shuffled").count() < 20


def test_append_once_is_idempotent_after_interrupted_file_move(
    spark, bucketed, monkeypatch
):
    def move_one_partition_and_fail(session, source, target, depth):
        Path(source, f"snapshot_date={JUNE}").rename(
            Path(target, f"snapshot_date={JUNE}")
        )
        raise InterruptedError

    df = table(spark, SCHEMA, [("7", JUNE, 1), ("7", JULY, 1)])
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(storage, "move_data_files", move_one_partition_and_fail)
        bucketed.append_once(df, Batch("stream", "0"))
    for batch, expected_count in [
        (Batch("stream", "0"), 102),
        (Batch("other", "0"), 104),
        (Batch("stream", "0"), 104),
    ]:
        bucketed.append_once(df, batch)
        assert bucketed.read().count() == expected_count


def test_streaming_file_sink_table_is_read_only(spark, tmp_path, stored):
    sink = MonthlyTable(spark, str(tmp_path / "sink"))
    writer = (
        spark.readStream.schema(SCHEMA)
        .parquet(stored.path)
        .writeStream.partitionBy("snapshot_date")
    )
    writer.trigger(availableNow=True).start(
        sink.path, checkpointLocation=str(tmp_path / "state")
    ).awaitTermination()
    with pytest.raises(RuntimeError, match="belongs to a file sink"):
        sink.replace_months(stored.read(), SUMMER_MONTHS)
    assert sink.read([JULY]).count() == 2


def test_next_writer_recovers_interrupted_merge_after_shared_folder_changes(
    spark, tmp_path, stored, monkeypatch
):
    def truncate_partition_and_fail(staged_df, partitions):
        staged_df.drop("snapshot_date").limit(0).write.parquet(
            f"{stored.path}/snapshot_date={JULY}", "overwrite"
        )
        raise InterruptedError

    monkeypatch.setattr(stored, "_publish", truncate_partition_and_fail)
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path / "expired"))
    with pytest.raises(InterruptedError):
        stored.merge(make_key_df(spark, "b"), lambda df: df.distinct())
    assert (
        spark.read.parquet(stored.path).count() == 1
        and not (tmp_path / "expired").exists()
    )
    with pytest.raises(RuntimeError, match="half rewritten"):
        stored.read([JULY])

    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path / "new"))
    reopened_table = MonthlyTable(spark, stored.path)
    reopened_table.replace_months(table(spark, SCHEMA, [("c", AUGUST, 3)]), [AUGUST])
    assert collect_sorted(reopened_table.read()) == [
        ("a", JUNE, 1),
        ("b", JULY, 2),
        ("c", AUGUST, 3),
    ]


def test_rewrite_recovers_unpartitioned_table_after_interrupted_publish(
    spark, tmp_path, monkeypatch
):
    def truncate_table_and_fail(staged_df):
        staged_df.limit(0).write.parquet(target_table.path, "overwrite")
        raise InterruptedError

    target_table = Table(spark, str(tmp_path / "table"))
    target_table.rewrite(lambda _: spark.range(2))
    monkeypatch.setattr(target_table, "overwrite", truncate_table_and_fail)
    with pytest.raises(InterruptedError):
        target_table.rewrite(lambda df: df.union(spark.range(2, 3)))

    Table(spark, target_table.path).rewrite(lambda df: df.union(spark.range(3, 4)))
    assert collect_sorted(target_table.read()) == [(0,), (1,), (2,), (3,)]


def test_append_new_skips_existing_keys(spark, tmp_path):
    quarantine = Table(spark, str(tmp_path / "table"))
    assert quarantine.append_new(table(spark, "id int", [(1,)]), "id") == 1
    assert quarantine.append_new(table(spark, "id int", [(1,), (2,)]), "id") == 1
    assert collect_sorted(quarantine.read()) == [(1,), (2,)]


def test_staging_directory_is_removed_on_exit(spark):
    with storage.staged(spark.range(3)) as staged_df:
        staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file://")).parent
        assert staged_df.count() == 3 and staging_dir.exists()
    assert not staging_dir.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None), conf={}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert storage.new_temp_path(cluster_session, "lake").startswith(
        "hdfs:///shared/lake-"
    )


def test_merge_into_new_partition_skips_key_join_and_preserves_batch_history(
    spark, bucketed, monkeypatch
):
    append_df = table(spark, SCHEMA, [("7", JULY, 1)])
    merge_df = table(spark, SCHEMA, [("7", AUGUST, 2)])
    bucketed.append_once(append_df, Batch("stream", "0"))
    monkeypatch.setattr(F, "broadcast", Mock(wraps=broadcast))
    bucketed.merge(merge_df.drop("size"), lambda df: df.union(merge_df))
    broadcast.assert_not_called()
    bucketed.append_once(append_df, Batch("stream", "0"))
    assert bag(bucketed.read(), "snapshot_date", "size") == {
        (JULY, 0): 100,
        (JULY, 1): 1,
        (AUGUST, 2): 1,
    }


def test_bloom_filter_has_far_fewer_rows_than_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(F, "broadcast", Mock(wraps=broadcast))
    matched_df, unmatched_df = joins.split_by_keys(
        spark.range(100_000), spark.range(40_000)
    )
    assert (matched_df.count(), unmatched_df.count()) == (40_000, 60_000)
    assert max(call.args[0].count() for call in broadcast.call_args_list) < 10_000


@pytest.mark.parametrize("names", [[], [None, "", "7", "7", "b"]], ids=["empty", "odd"])
def test_staged_keys_provide_size_and_partitions_without_scan(
    spark, stored, bucketed, names
):
    df = table(
        spark,
        SCHEMA,
        [
            (record_id, month, month.month)
            for record_id in names
            for month in (JUNE, JULY)
        ],
    )
    with staged_keys(
        df, ["id", "snapshot_date"], [stored, bucketed], ["size = 7", "size < 0"]
    ) as (_, key_sets):
        for keys in key_sets:
            with recorded_plans(spark) as plans:
                size_bytes, matched_dfs = joins.estimate_table_bytes(keys), [
                    monthly_table.rows_of(keys) for monthly_table in (stored, bucketed)
                ]
            assert not plans and size_bytes == joins.estimate_table_bytes(keys.rows)
            assert list(map(bag, matched_dfs)) == [
                bag(monthly_table.rows_of(keys.rows))
                for monthly_table in (stored, bucketed)
            ]


def test_staged_keys_work_with_differently_bucketed_table(spark, stored, bucketed):
    with staged_keys(make_key_df(spark, "7"), ["id", "snapshot_date"], [stored]) as (
        _,
        [keys],
    ):
        assert collect_sorted(bucketed.rows_of(keys)) == [("7", JULY, 0)]


def test_split_by_keys_salts_skewed_keys_using_precomputed_row_counts(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    df = spark.range(50_000).selectExpr("if(id < 30000, NULL, id) AS id")
    keys_df = table(
        spark,
        f"id bigint, {joins.KEY_ROW_COUNT_COLUMN} bigint",
        [(None, 30_000), (40_000, 1), (-1, 50_000)],
    )
    matched_df, unmatched_df = joins.split_by_keys(df, keys_df)
    assert (
        bag(matched_df) == {(None,): 30_000, (40_000,): 1}
        and unmatched_df.count() == 19_999
    )
    assert "explode" in get_executed_plan(
        matched_df
    ) and "count(1)" not in get_executed_plan(matched_df)
