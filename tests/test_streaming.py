"""Test that streaming output matches batch output across restarts, late data and replayed micro-batches."""

from collections.abc import Callable
from datetime import date
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from loanlake.jobs import corrections, labels
from loanlake.operators import joins
from loanlake.plans import bronze, gold, silver
from loanlake.policy import LabelRule
from loanlake.portfolio.curves import bad_rate_curve
from loanlake.sources.feeds import (
    ATTRIBUTES,
    CLICKSTREAM,
    FEATURE_FEEDS,
    FEEDS,
    FINANCIALS,
    LOANS,
    RESTATEMENT_SCHEMA,
    Feed,
    read_file_stream,
    read_csv,
)
from loanlake.streaming import features, loans
from loanlake.streaming.control import await_queries
from tests.rows import (
    AUGUST,
    JULY,
    JUNE,
    SUMMER_MONTHS,
    bag,
    clickstream_row,
    feature,
    make_feed_df,
    list_data_files,
    collect_sorted,
    loan_row,
    make_loans_df,
    restatement_row,
    make_restatements_df,
    recorded_plans,
    rows_read_by_stage,
    write_csv,
)

EARLY_LOANS = [
    loan_row("L1", AUGUST, installment_num=7),
    loan_row("L2", overdue_amt=100),
    loan_row("L3"),
    loan_row("L4", "never"),
]
LATE_LOANS = [
    loan_row("L1", JULY, overdue_amt=200),
    loan_row("L2", overdue_amt=100),
    loan_row(None, "2023.6.1"),
    loan_row("L5", None),
]


class LandingDirectory:
    """A landing directory for one feed's CSV files."""

    def __init__(self, spark, base_dir: Path, feed: Feed):
        self.feed = feed
        self.folder = base_dir / feed.name
        self.rows = []
        self.folder.mkdir()
        self.stream = read_file_stream(spark, str(self.folder), feed.schema)

    def deliver(self, *rows: dict) -> None:
        write_csv(self.folder / f"{len(self.rows)}.csv", self.feed, rows)
        self.rows += rows

    def as_batch(self):
        return make_feed_df(self.stream.sparkSession, self.feed, self.rows)


def remove_last_checkpoint_commit(lake) -> None:
    """Simulate each stream stopping after writing its last micro-batch but before committing it to the checkpoint."""
    for commits_dir in Path(lake.root, "streams").glob("*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def get_write_plans(spark, table) -> list[str]:
    """Return the physical plans of writes to a table or its sibling staging directories."""
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    )
    return [plan for plan in plans if plan and f"Arguments: file:{table.path}" in plan]


@pytest.fixture
def inbox(spark, tmp_path) -> LandingDirectory:
    return LandingDirectory(spark, tmp_path, LOANS)


@pytest.fixture
def run_on_loans(inbox, lake) -> Callable:
    def run(job: Callable) -> None:
        inbox.deliver(*EARLY_LOANS)
        await_queries(job(inbox.stream, lake, SUMMER_MONTHS))
        remove_last_checkpoint_commit(lake)
        inbox.deliver(*LATE_LOANS)
        await_queries(job(inbox.stream, lake, SUMMER_MONTHS))

    return run


def test_each_row_is_ingested_or_quarantined_exactly_once(run_on_loans, inbox, lake):
    run_on_loans(loans.stream_bronze)
    assert bag(lake.bronze(LOANS).read()) == bag(
        bronze.normalized(inbox.as_batch(), LOANS, SUMMER_MONTHS)
    )
    assert bag(lake.quarantine("arriving_loans").read()) == bag(
        bronze.rejects(inbox.as_batch(), LOANS, SUMMER_MONTHS)
    )
    assert lake.bronze(LOANS).row_counts(SUMMER_MONTHS) == {JUNE: 1, JULY: 4, AUGUST: 1}


def test_streamed_loans_and_labels_match_batch_output(run_on_loans, inbox, lake):
    run_on_loans(loans.stream_labels)
    expected_df = silver.loans(bronze.raw_loans(inbox.as_batch(), SUMMER_MONTHS))
    assert bag(lake.loans.read()) == bag(expected_df)
    assert bag(lake.labels.read()) == bag(gold.labels(expected_df))
    assert collect_sorted(lake.quarantine("arriving_loans_raw").read(), "raw_date") == [
        ("2023.6.1",),
        ("never",),
        (None,),
    ]


def test_lake_supports_backfill_then_streaming_then_restatements_without_end_month(
    spark, inbox, lake
):
    later_month = date(2025, 7, 1)
    labels.backfill_labels(make_loans_df(spark, loan_row("L0")), lake)
    inbox.deliver(loan_row("L1", later_month), loan_row("L2", later_month))
    await_queries(loans.stream_labels(inbox.stream, lake))
    remove_last_checkpoint_commit(lake)
    corrections.apply_restatements(
        make_restatements_df(
            spark, restatement_row(1, 1, loan_row("L1", later_month, overdue_amt=100))
        ),
        lake,
    )
    inbox.deliver(loan_row("L1", later_month), loan_row("L2", later_month))
    await_queries(loans.stream_labels(inbox.stream, lake))
    assert collect_sorted(lake.loans.read(), "loan_id", "dpd") == [
        ("L0", 0),
        ("L1", 30),
        ("L2", 0),
        ("L2", 0),
    ]
    assert collect_sorted(lake.labels.read(), "loan_id", "label") == [
        ("L0", 0),
        ("L1", 1),
        ("L2", 0),
        ("L2", 0),
    ]


def test_restatement_overrides_snapshots_regardless_of_arrival_order(
    spark, tmp_path, inbox, lake
):
    def process_batch(snapshots: list[dict], restatements: list[dict]) -> None:
        inbox.deliver(*snapshots)
        make_restatements_df(spark, *restatements).write.parquet(
            f"{tmp_path}/messages", "append"
        )
        restatement_stream = read_file_stream(
            spark, f"{tmp_path}/messages", RESTATEMENT_SCHEMA, "parquet"
        )
        await_queries(
            loans.stream_corrected_labels(inbox.stream, restatement_stream, lake)
        )
        remove_last_checkpoint_commit(lake)

    early_restatement = restatement_row(1, 5, loan_row("before", overdue_amt=100))
    process_batch(
        [
            loan_row("after"),
            loan_row("withdrawn"),
            loan_row(None),
            loan_row("lost", "soon"),
        ],
        [early_restatement, restatement_row(9, 1, loan_row(None))],
    )
    late_restatements = [
        restatement_row(2, 1, loan_row("after", overdue_amt=100)),
        restatement_row(3, 1, loan_row("withdrawn", installment_num=5)),
    ]
    process_batch(
        [loan_row("before"), loan_row(None)],
        [
            *late_restatements,
            early_restatement,
            restatement_row(4, 4, loan_row("before")),
        ],
    )
    assert collect_sorted(lake.labels.read(), "loan_id", "label", "restatement_id") == [
        ("after", 1, 2),
        ("before", 1, 1),
        *[(None, 0, None)] * 2,
    ]
    assert [
        lake.quarantine(name).read().count()
        for name in ("arriving_loans_raw", "restatements")
    ] == [1, 1]


def test_bad_rate_curve_counts_each_row_once(run_on_loans, inbox, lake):
    run_on_loans(loans.stream_bad_rates)
    assert bag(lake.bad_rates.read()) == bag(
        bad_rate_curve(silver.loans(bronze.raw_loans(inbox.as_batch(), SUMMER_MONTHS)))
    )


def test_late_delinquent_snapshot_adds_cured_loan_to_watchlist(
    run_on_loans, inbox, lake
):
    run_on_loans(loans.stream_watchlist)
    assert collect_sorted(lake.watchlist.read()) == [
        ("L1", JULY, 61, AUGUST, 0, False),
        ("L2", JULY, 30, JULY, 30, True),
    ]
    assert (
        lake.spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
        is None
    )

    files_before = list_data_files(lake.watchlist.path)
    inbox.deliver(loan_row("L2", overdue_amt=100))
    await_queries(loans.stream_watchlist(inbox.stream, lake, SUMMER_MONTHS))
    assert list_data_files(lake.watchlist.path) == files_before


def test_clickstream_upsert_replaces_existing_row_only_if_new_row_sorts_first(
    spark, tmp_path, lake
):
    inbox = LandingDirectory(spark, tmp_path, CLICKSTREAM)
    silver_table = lake.silver(CLICKSTREAM)
    start_stream = partial(features.stream_silver, inbox.stream, lake, SUMMER_MONTHS)
    inbox.deliver(
        clickstream_row("A", fe_1=5),
        clickstream_row("B", fe_1=5),
        clickstream_row(None, fe_1=5),
        clickstream_row("A", JUNE),
    )
    await_queries(start_stream())
    june_files = list_data_files(silver_table.path, JUNE)
    inbox.deliver(
        clickstream_row("A_p", fe_1=4),
        clickstream_row("B", fe_1=None),
        clickstream_row("_", fe_1=3),
    )
    await_queries(start_stream())
    remove_last_checkpoint_commit(lake)
    await_queries(start_stream())
    assert collect_sorted(silver_table.read([JULY]), "customer_id", "fe_1") == [
        ("A", 4),
        ("B", 5),
        (None, 3),
    ]
    assert list_data_files(silver_table.path, JUNE) == june_files


def test_upsert_recovers_after_stopping_mid_batch(spark, tmp_path, lake):
    inbox = LandingDirectory(spark, tmp_path, CLICKSTREAM)
    start_stream = partial(features.stream_silver, inbox.stream, lake, SUMMER_MONTHS)
    inbox.deliver(clickstream_row("kept"), clickstream_row("replaced", fe_1=5))
    await_queries(start_stream())
    inbox.deliver(clickstream_row("added"), clickstream_row("replaced", fe_1=4))
    for timeout_seconds in (0.5, 1.0, 1.5):
        (query,) = start_stream()
        query.awaitTermination(timeout_seconds)
        query.stop()
    await_queries(start_stream())
    silver_df = lake.silver(CLICKSTREAM).read()
    assert collect_sorted(silver_df, "customer_id", "fe_1") == [
        ("added", 1),
        ("kept", 1),
        ("replaced", 4),
    ]


def test_older_restatement_does_not_overwrite_newer_one(spark, tmp_path, lake):
    labels.backfill_labels(
        make_loans_df(spark, loan_row("L1"), loan_row("L2"), loan_row("L2")),
        lake,
        JUNE,
        AUGUST,
    )
    restatements_dir = str(tmp_path / "messages")
    newer = restatement_row(1, 9, loan_row(balance=1))
    older = restatement_row(2, 8, loan_row(balance=2))
    invalid = restatement_row(3, 1, loan_row(None))
    for batch in ([newer, invalid], [older, invalid]):
        make_restatements_df(spark, *batch).write.parquet(restatements_dir, "append")
        await_queries(
            loans.stream_restatements(
                read_file_stream(
                    spark, restatements_dir, RESTATEMENT_SCHEMA, "parquet"
                ),
                lake,
                SUMMER_MONTHS,
            )
        )
        remove_last_checkpoint_commit(lake)
    assert collect_sorted(lake.loans.read(), "loan_id", "balance") == [
        ("L1", 1),
        ("L2", 400),
        ("L2", 400),
    ]
    assert collect_sorted(lake.quarantine("restatements").read(), "restatement_id") == [
        (3,)
    ]


def test_feature_store_is_independent_of_label_and_feature_arrival_order(
    spark, tmp_path, lake
):
    inboxes = {feed: LandingDirectory(spark, tmp_path, feed) for feed in FEEDS}
    start_stream = partial(
        features.stream_feature_store,
        {feed: inboxes[feed].stream for feed in FEEDS},
        lake,
        SUMMER_MONTHS,
    )

    inboxes[LOANS].deliver(
        *(
            loan_row("L5", customer_id=customer_id)
            for customer_id in ("label_first", "revised", "settled", None)
        )
    )
    inboxes[CLICKSTREAM].deliver(
        clickstream_row("features_first"),
        clickstream_row("revised", fe_1=9),
        clickstream_row("settled"),
        clickstream_row(None),
    )
    await_queries(start_stream())
    remove_last_checkpoint_commit(lake)
    late_customer_ids = ("features_first", "revised", None)
    inboxes[LOANS].deliver(
        *(
            loan_row("L1", customer_id=customer_id, overdue_amt=100)
            for customer_id in late_customer_ids
        )
    )
    inboxes[CLICKSTREAM].deliver(
        clickstream_row("label_first"),
        clickstream_row("revised", fe_1=2),
        clickstream_row("unlabelled", AUGUST),
    )
    inboxes[ATTRIBUTES].deliver(feature("revised", remarks='two\n"lines"'))
    inboxes[FINANCIALS].deliver(feature("label_first", annual_income=50))
    await_queries(start_stream())

    batch_dfs = {feed: inbox.as_batch() for feed, inbox in inboxes.items()}
    silver_dfs = {
        feed: silver.features(
            bronze.normalized(batch_dfs[feed], feed, SUMMER_MONTHS), feed
        )
        for feed in FEATURE_FEEDS
    }
    expected_df = gold.feature_store(
        gold.labels(silver.loans(bronze.raw_loans(batch_dfs[LOANS], SUMMER_MONTHS))),
        silver_dfs,
    )
    assert bag(lake.features.read()) == bag(expected_df)
    assert lake.features.read().count() == 5
    assert set(
        bag(
            lake.feature_arrivals.read(), "customer_id", "snapshot_date", "_feed"
        ).values()
    ) == {1}


def test_one_failing_stream_stops_the_others(inbox, tmp_path):
    def fail_batch(batch_df, batch_id):
        raise ValueError("made-up failure")

    inbox.deliver(loan_row())
    queries = [
        inbox.stream.writeStream.format("noop").start(
            checkpointLocation=str(tmp_path / "healthy")
        ),
        inbox.stream.writeStream.foreachBatch(fail_batch).start(
            checkpointLocation=str(tmp_path / "failing")
        ),
    ]
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        await_queries(queries)
    assert not any(query.isActive for query in queries)


def test_feature_row_with_new_key_updates_store_without_rewriting_arrivals(
    spark, tmp_path, lake
):
    inboxes = {feed: LandingDirectory(spark, tmp_path, feed) for feed in FEEDS}
    start_stream = partial(
        features.stream_feature_store,
        {feed: inboxes[feed].stream for feed in FEEDS},
        lake,
        SUMMER_MONTHS,
    )
    inboxes[LOANS].deliver(loan_row())
    await_queries(start_stream())
    files_before = list_data_files(lake.feature_arrivals.path)
    inboxes[CLICKSTREAM].deliver(clickstream_row(fe_1=7))
    await_queries(start_stream())
    assert files_before < list_data_files(lake.feature_arrivals.path)
    assert collect_sorted(lake.features.read(), "customer_id", "label", "fe_1") == [
        ("C1", 0, 7)
    ]


def test_restatements_in_same_batch_do_not_trigger_snapshot_rewrite(
    spark, tmp_path, inbox, lake, monkeypatch
):
    monkeypatch.setattr(lake.loans, "_publish", Mock(wraps=lake.loans._publish))
    inbox.deliver(loan_row("L1"), loan_row("L1"), loan_row("L2"))
    make_restatements_df(
        spark, restatement_row(1, 1, loan_row("L1", overdue_amt=100))
    ).write.parquet(f"{tmp_path}/messages")
    restatement_stream = read_file_stream(
        spark, f"{tmp_path}/messages", RESTATEMENT_SCHEMA, "parquet"
    )
    await_queries(loans.stream_corrected_labels(inbox.stream, restatement_stream, lake))
    assert collect_sorted(lake.labels.read(), "loan_id", "label", "restatement_id") == [
        ("L1", 1, 1),
        ("L2", 0, None),
    ]
    lake.loans._publish.assert_not_called()


def test_bronze_stream_writes_month_partitions_without_sort(spark, inbox, lake):
    inbox.deliver(
        *(loan_row(f"L{i // 2}", month) for i in range(20) for month in SUMMER_MONTHS)
    )
    await_queries(loans.stream_bronze(inbox.stream, lake, SUMMER_MONTHS))
    bronze_table = lake.bronze(LOANS)
    (plan,) = get_write_plans(spark, bronze_table)
    assert "Sort" not in plan
    assert bag(bronze_table.read()) == bag(
        bronze.normalized(inbox.as_batch(), LOANS, SUMMER_MONTHS)
    )
    assert len(list_data_files(bronze_table.path)) == len(SUMMER_MONTHS)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_loan_and_label_writes_skip_presort_and_support_more_partitions_than_open_writers(
    spark, inbox, lake
):
    months = [date(2023, month, 1) for month in range(1, 13)]
    loan_ids = [None, *(f"L{i // 2}" for i in range(60))]
    inbox.deliver(
        *(loan_row(loan_id, month) for loan_id in loan_ids for month in months)
    )
    await_queries(loans.stream_labels(inbox.stream, lake, months))
    expected_loans_df = silver.loans(bronze.raw_loans(inbox.as_batch(), months))
    for table, expected_df in (
        (lake.loans, expected_loans_df),
        (lake.labels, gold.labels(expected_loans_df)),
    ):
        (plan,) = get_write_plans(spark, table)
        assert "Sort" not in plan
        assert bag(table.read()) == bag(expected_df)
        assert len(list_data_files(table.path)) == len(months) * lake.buckets


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0], ids=["few_keys", "many_keys"]
)
def test_feature_batch_is_scanned_only_by_write_actions(
    spark, tmp_path, lake, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    inboxes = {feed: LandingDirectory(spark, tmp_path, feed) for feed in FEEDS}
    start_stream = partial(
        features.stream_feature_store,
        {feed: inboxes[feed].stream for feed in FEEDS},
        lake,
        SUMMER_MONTHS,
    )
    with recorded_plans(spark) as plans:
        inboxes[CLICKSTREAM].deliver(clickstream_row(month=None))
        await_queries(start_stream())
        inboxes[CLICKSTREAM].deliver(
            clickstream_row(fe_1=7),
            clickstream_row(None),
            clickstream_row("unlabelled", JUNE),
        )
        await_queries(start_stream())
        inboxes[LOANS].deliver(
            loan_row(), loan_row(), loan_row(None, customer_id=None, overdue_amt=100)
        )
        inboxes[CLICKSTREAM].deliver(
            clickstream_row(fe_1=None), clickstream_row(fe_1=3)
        )
        await_queries(start_stream())
    assert collect_sorted(lake.features.read(), "customer_id", "label", "fe_1") == [
        ("C1", 0, 3),
        (None, 1, None),
    ]
    assert lake.feature_arrivals.read().count() == 4
    assert plans and all("WriteFiles" in plan for plan in plans)
    assert not any("partial_count(1)" in plan for plan in plans)


def test_corrected_labels_stream_reads_only_required_rows_per_step(
    spark, tmp_path, inbox, lake
):
    def run_and_count_rows_read(*restatements: dict) -> int:
        make_restatements_df(spark, *restatements).write.parquet(
            f"{tmp_path}/messages", "append"
        )
        restatement_stream = read_file_stream(
            spark, f"{tmp_path}/messages", RESTATEMENT_SCHEMA, "parquet"
        )
        stages_before = rows_read_by_stage(spark)
        await_queries(
            loans.stream_corrected_labels(inbox.stream, restatement_stream, lake)
        )
        return sum(
            row_count
            for stage, row_count in rows_read_by_stage(spark).items()
            if stage not in stages_before
        )

    # Snapshots are read twice on insert (stage, append) and twice when a merge rewrites their bucket (stage, publish).
    inbox.deliver(*[loan_row(installment_num=2)] * 1000, loan_row("L2", AUGUST))
    with recorded_plans(spark, "Scan ExistingRDD") as staging_plans:
        assert 2000 <= run_and_count_rows_read() < 2100
    assert staging_plans and not any("Sort" in plan for plan in staging_plans)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
    assert (
        2000
        <= run_and_count_rows_read(
            *(restatement_row(i, 1, loan_row(f"N{i}")) for i in range(20))
        )
        < 2500
    )
    assert lake.labels.row_counts(SUMMER_MONTHS) == {JUNE: 0, JULY: 20, AUGUST: 1}


def test_streaming_matches_batch_output_for_malformed_snapshots_and_restatements(
    spark, tmp_path, inbox, lake
):
    # The malformed dates and installment numbers are synthetic test data.
    dates = [JULY, " 2023-7-1 00:00 ", "2023-07-02", "2023.7.1", "2020-01-01", "", None]
    installment_nums = ["5", "05", "5.9", " 5 ", "6", "five", None]
    rule = LabelRule(mob=5)
    edge_case_rows = [
        loan_row(loan_id, raw_date, installment_num=num)
        for loan_id in ("L1", None)
        for raw_date in dates
        for num in installment_nums
    ]
    inbox.deliver(*edge_case_rows, *edge_case_rows, {})
    make_restatements_df(spark, {}, restatement_row(1, 1, loan_row(""))).write.parquet(
        f"{tmp_path}/messages"
    )
    restatement_stream = read_file_stream(
        spark, f"{tmp_path}/messages", RESTATEMENT_SCHEMA, "parquet"
    )
    await_queries(
        loans.stream_corrected_labels(
            inbox.stream, restatement_stream, lake, SUMMER_MONTHS, rule=rule
        )
    )
    source_df = read_csv(spark, str(inbox.folder))
    expected_df = silver.loans(bronze.raw_loans(source_df, SUMMER_MONTHS))
    assert bag(lake.loans.read(), *expected_df.columns) == bag(expected_df)
    assert bag(lake.labels.read().drop("restatement_id")) == bag(
        gold.labels(expected_df, rule)
    )
    assert bag(lake.quarantine("arriving_loans_raw").read()) == bag(
        bronze.raw_rejects(source_df, SUMMER_MONTHS)
    )
    assert collect_sorted(lake.quarantine("restatements").read(), "reason") == [
        ("missing_loan_id",),
        ("unreadable_date",),
    ]
