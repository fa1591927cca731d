"""Tests for batch jobs on a small synthetic loan book: reruns, restarts and preservation of unaffected data."""

import logging
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from loanlake.catalog import QUERIES
from loanlake.functions.names import SchemaError
from loanlake.jobs import corrections, features, history, labels, steps
from loanlake.jobs.ledger import RunLedger
from loanlake.plans import gold
from loanlake.plans.label_versions import get_labels_as_of
from loanlake.plans.layers import Layers
from loanlake.policy import LabelRule
from loanlake.sources.feeds import ATTRIBUTES, CLICKSTREAM, FEEDS, FINANCIALS, LOANS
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
    rows_read_by_stage,
    table,
)

LOAN_ROWS = [
    loan_row("L1", JUNE, installment_num=5),
    loan_row("L1", JULY),
    loan_row("L1", JULY),
    loan_row("L2", AUGUST, customer_id="C2", overdue_amt=100),
    loan_row("L3", "2023/08/01", customer_id="C3"),
]
EXPECTED_LABELS = [("L1", JULY, 0), ("L1", JULY, 0), ("L2", AUGUST, 1)]


def read_labels(lake) -> list[tuple]:
    return collect_sorted(lake.labels.read(), "loan_id", "snapshot_date", "label")


@pytest.fixture
def book(spark):
    return make_loans_df(spark, *LOAN_ROWS)


@pytest.fixture
def labelled_lake(book, lake):
    labels.backfill_labels(book, lake, JUNE, AUGUST)
    return lake


@pytest.fixture
def feeds(spark, book):
    return {
        LOANS: book,
        CLICKSTREAM: make_feed_df(
            spark,
            CLICKSTREAM,
            [
                clickstream_row("C1_", "2023.7.1"),
                clickstream_row("C2", AUGUST, fe_1=11),
            ],
        ),
        ATTRIBUTES: make_feed_df(spark, ATTRIBUTES, []),
        FINANCIALS: make_feed_df(
            spark, FINANCIALS, [feature("C1", annual_income="$1,000")]
        ),
    }


def test_label_backfill_reports_counts_per_layer_and_is_idempotent(book, labelled_lake):
    ingested_counts = {JUNE: 1, JULY: 2, AUGUST: 1}
    counts = labels.backfill_labels(book, labelled_lake, "2023-06-15", "2023-08-01")
    assert counts == {
        "bronze": ingested_counts,
        "silver": ingested_counts,
        "gold": ingested_counts | {JUNE: 0},
    }
    assert read_labels(labelled_lake) == EXPECTED_LABELS


def test_single_month_runs_match_backfill(book, lake):
    for month in SUMMER_MONTHS:
        labels.ingest_snapshot(book, lake, month)
        steps.build_loans(lake, [month])
        labels.build_label_month(lake, month)
    assert read_labels(lake) == EXPECTED_LABELS


def test_invalid_arguments_and_schemas_fail_before_any_write(book, feeds, lake):
    with pytest.raises(ValueError):
        labels.ingest_snapshot(book, lake, "2023-07")
    with pytest.raises(SchemaError, match="due_amt"):
        labels.backfill_labels(book.drop("due_amt"), lake, JUNE, AUGUST)
    feeds[ATTRIBUTES] = feeds[ATTRIBUTES].withColumnRenamed("remarks", "Credit_Mix")
    with pytest.raises(SchemaError, match=r"credit_mix \(attributes, financials\)"):
        features.backfill_features(feeds, lake.labels, lake, JUNE, AUGUST)
    assert not Path(lake.root).exists()


def test_resume_overwrites_partial_output_and_skips_completed_months(spark, book, lake):
    def fail_on_august(months):
        if AUGUST in months:
            raise InterruptedError

    stale_loans_df = make_loans_df(spark, *LOAN_ROWS, loan_row("debris", AUGUST))
    with pytest.raises(InterruptedError):
        labels.resume_label_backfill(
            stale_loans_df, lake, JUNE, AUGUST, months_per_step=2, verify=fail_on_august
        )
    layers = [lake.raw_loans, lake.loans, lake.labels]
    july_files = [list_data_files(layer.path, JULY) for layer in layers]

    assert labels.resume_label_backfill(book, lake, JUNE, AUGUST) == [AUGUST]
    assert read_labels(lake) == EXPECTED_LABELS
    assert [list_data_files(layer.path, JULY) for layer in layers] == july_files
    assert collect_sorted(
        RunLedger(lake).entries(), "snapshot_date", "run", "label_count"
    ) == [
        (JUNE, 1, 0),
        (JULY, 1, 2),
        (AUGUST, 2, 1),
    ]

    all_files = list_data_files(lake.root)
    assert labels.resume_label_backfill(book, lake, JUNE, AUGUST) == []
    assert list_data_files(lake.root) == all_files


def test_resume_reprocesses_months_when_label_rule_changes(book, lake):
    labels.resume_label_backfill(book, lake, JUNE, JULY)
    assert labels.resume_label_backfill(book, lake, JUNE, JULY, LabelRule(mob=5)) == [
        JUNE,
        JULY,
    ]
    assert read_labels(lake) == [("L1", JUNE, 0)]


def test_labels_by_rule_overwrite_only_requested_definitions_and_months(
    spark, labelled_lake
):
    lake = labelled_lake
    loans_df = labelled_lake.loans.read()
    schema = "min_dpd int, label_mob int"
    labels.backfill_labels_by_rule(
        loans_df, table(spark, schema, [(30, 5), (60, 6), (60, 6)]), lake, SUMMER_MONTHS
    )
    labels.backfill_labels_by_rule(
        loans_df.limit(0), table(spark, schema, [(60, 6)]), lake, [JUNE, JULY]
    )
    stored_rows = collect_sorted(
        lake.labels_by_rule.read(), "label_def", "snapshot_date", "label"
    )
    assert stored_rows == [("30dpd_5mob", JUNE, 0), ("60dpd_6mob", AUGUST, 0)]


def test_months_without_labels_are_skipped_and_caught_up_later(
    book, feeds, lake, caplog
):
    labels.backfill_labels(book, lake, JUNE, JULY)
    with caplog.at_level(logging.WARNING):
        assert features.backfill_features(feeds, lake.labels, lake, JUNE, AUGUST) == {
            JULY: 1
        }
    assert "no labels for 2023-06-01, 2023-08-01" in caplog.text
    assert "silver/attributes has no rows for 2023-07-01" in caplog.text
    assert lake.filled_loans.read().count() == len(LOAN_ROWS)
    july_files = list_data_files(lake.features.path, JULY)

    labels.backfill_labels(book, lake, AUGUST, AUGUST)
    assert features.catch_up_features(lake.labels, lake, JUNE, AUGUST) == {AUGUST: 1}
    assert features.catch_up_features(lake.labels, lake, JUNE, AUGUST) == {}
    assert list_data_files(lake.features.path, JULY) == july_files

    assert [
        features.build_feature_month(lake.labels, lake, month) for month in (JUNE, JULY)
    ] == [0, 1]
    feature_store_df = Layers(lake.spark, lake.root, SUMMER_MONTHS).feature_store()
    assert collect_sorted(
        feature_store_df, "customer_id", "label", "click_sum", "income_per_click"
    ) == [
        ("C1", 0, 10, 100),
        ("C2", 1, 20, None),
    ]


def test_feature_backfill_without_labels_builds_empty_store(feeds, lake):
    assert features.backfill_features(feeds, lake.labels, lake, JUNE, AUGUST) == {}
    assert (
        lake.features.read().isEmpty()
        and "income_per_click" in lake.features.read().columns
    )


def test_materialized_layers_match_layers_derived_from_sources(spark, odd_dir, lake):
    derived = Layers(spark, odd_dir, SUMMER_MONTHS)
    materialized = Layers(spark, lake.root, SUMMER_MONTHS)
    sources = {feed: derived.source(feed.table) for feed in FEEDS}
    labels.backfill_labels(sources[LOANS], lake, JUNE, AUGUST)
    features.backfill_features(sources, lake.labels, lake, JUNE, AUGUST)
    for read_layer in (
        Layers.raw_loans,
        Layers.loans,
        Layers.labels,
        Layers.feature_store,
    ):
        assert bag(read_layer(materialized)) == bag(read_layer(derived))
    assert bag(materialized.silver(ATTRIBUTES, ["tax_ref", "age"])) == bag(
        derived.silver(ATTRIBUTES, ["tax_ref", "age"])
    )


MESSAGES = [
    restatement_row(9, 1, loan_row("L1", overdue_amt=900)),
    restatement_row(2, 5, loan_row("L1", overdue_amt=200)),
    restatement_row(3, 5, loan_row("L1", "2023-7-1", overdue_amt=300, balance=None)),
    restatement_row(4, 2, loan_row("L4")),
    restatement_row(5, 2, loan_row("L2", AUGUST, installment_num=7)),
    restatement_row(6, 2, loan_row(None)),
    restatement_row(7, 2, loan_row("L1", "soon")),
    restatement_row(8, 2, loan_row("L1", "2020-01-01")),
]


@pytest.mark.parametrize(
    "batches",
    [[MESSAGES * 2], [MESSAGES[2:6], MESSAGES[:2], MESSAGES[4:]]],
    ids=["one", "many"],
)
def test_restatement_merge_is_independent_of_batching(spark, labelled_lake, batches):
    lake = labelled_lake
    june_files = list_data_files(labelled_lake.loans.path, JUNE)
    for batch in batches:
        corrections.apply_restatements(
            make_restatements_df(spark, *batch), lake, SUMMER_MONTHS
        )
    assert collect_sorted(
        lake.loans.read(),
        "loan_id",
        "snapshot_date",
        "dpd",
        "balance",
        "restatement_id",
    ) == [
        ("L1", JUNE, 0, 400, None),
        ("L1", JULY, 91, None, 3),
        ("L2", AUGUST, 0, 400, 5),
        ("L4", JULY, 0, 400, 4),
    ]
    assert list_data_files(lake.loans.path, JUNE) == june_files
    assert collect_sorted(
        lake.quarantine("restatements").read(), "restatement_id", "reason"
    ) == [
        (6, "missing_loan_id"),
        (7, "unreadable_date"),
        (8, "not_a_kept_month"),
    ]


def test_restatements_update_labels_and_rerun_preserves_change_log(
    spark, labelled_lake
):
    lake = labelled_lake
    for _ in range(2):
        corrections.apply_restatements(
            make_restatements_df(spark, *MESSAGES), lake, SUMMER_MONTHS
        )
        assert read_labels(lake) == [("L1", JULY, 1), ("L4", JULY, 0)]
        assert collect_sorted(lake.label_changes.read().drop("received_at")) == [
            ("L1", JULY, 0, 1, "flipped", 3),
            ("L2", AUGUST, 1, None, "removed", 5),
            ("L4", JULY, None, 0, "added", 4),
        ]


def test_restatement_does_not_leave_month_partially_labelled(spark, book, lake):
    labels.backfill_labels(book, lake, AUGUST, AUGUST)
    labels.ingest_snapshot(book, lake, JULY)
    steps.build_loans(lake, [JULY])
    corrections.apply_restatements(
        make_restatements_df(spark, restatement_row(4, 2, loan_row("L4"))), lake
    )
    assert read_labels(lake) == [*EXPECTED_LABELS, ("L4", JULY, 0)]


def test_all_months_are_built_and_reported_without_date_range(spark, lake):
    first_month = date(2022, 9, 1)
    last_month = date(2025, 2, 1)
    rows = [
        loan_row("L1", first_month),
        loan_row("L1", last_month, overdue_amt=100),
        loan_row(None, last_month),
        loan_row("L2", last_month, installment_num=7),
    ]
    labels.backfill_labels(
        make_loans_df(spark, *rows, loan_row("L3", "2025-02-02")), lake
    )
    files_before = list_data_files(lake.root)

    assert (
        collect_sorted(QUERIES["label_store_preview"](spark, lake.root), "total_rows")
        == [(3,)] * 3
    )
    assert collect_sorted(
        QUERIES["bad_rate_by_mob"](spark, lake.root), "mob", "row_count"
    ) == [(6, 3), (7, 1)]
    assert collect_sorted(QUERIES["roll_rate_matrix"](spark, lake.root)) == [
        (first_month, "current", "exit", 1, 1.0)
    ]
    assert collect_sorted(QUERIES["written_lake_report"](spark, lake.root)) == [
        ("bronze", first_month, 1, 1, None, None),
        ("bronze", last_month, 3, 2, None, None),
        ("bronze", None, 4, 2, None, None),
        ("labels", first_month, 1, 1, 0, 0.0),
        ("labels", last_month, 2, 1, 1, 0.5),
        ("labels", None, 3, 1, 1, 1 / 3),
        ("silver", first_month, 1, 1, 0, 0.0),
        ("silver", last_month, 3, 2, 1, 1 / 3),
        ("silver", None, 4, 2, 1, 0.25),
    ]
    assert list_data_files(lake.root) == files_before


def test_label_history_is_order_independent_and_supports_as_of_queries(
    spark, book, lake
):
    def make_timestamp(day: int) -> datetime:
        return datetime(2023, 9, day)

    flipped = restatement_row(1, 2, loan_row(overdue_amt=100))
    unchanged = restatement_row(2, 3, loan_row(overdue_amt=200))
    superseded = restatement_row(3, 5, loan_row())
    removed = restatement_row(4, 5, loan_row(installment_num=7))
    restored = restatement_row(5, 8, loan_row(overdue_amt=100))
    history.record_restatements(
        make_restatements_df(
            spark,
            restored,
            superseded,
            unchanged,
            restatement_row(6, 1, loan_row(None)),
        ),
        lake,
    )
    history.record_feed_labels(book, lake)
    history.record_restatements(
        make_restatements_df(spark, removed, flipped, restored), lake
    )
    assert collect_sorted(lake.label_history.read()) == [
        ("L1", JULY, 1, 0, None, make_timestamp(2)),
        ("L1", JULY, 2, 1, make_timestamp(2), make_timestamp(5)),
        ("L1", JULY, 3, 1, make_timestamp(8), None),
        ("L2", AUGUST, 1, 1, None, None),
    ]
    july_history_df = lake.label_history.read([JULY])
    assert [
        collect_sorted(get_labels_as_of(july_history_df, make_timestamp(day)), "label")
        for day in (1, 2, 5, 9)
    ] == [[(0,)], [(1,)], [], [(1,)]]


def test_rerun_applies_restatements_to_target_month_only(spark, book, labelled_lake):
    lake = labelled_lake
    restatements_df = make_restatements_df(spark, *MESSAGES)
    august_files = list_data_files(lake.loans.path, AUGUST)
    assert corrections.rerun_loan_month(book, restatements_df, lake, JULY) == 2
    first_run_rows = bag(lake.loans.read())
    corrections.rerun_loan_month(book, restatements_df, lake, JULY)
    assert bag(lake.loans.read()) == first_run_rows
    assert collect_sorted(lake.loans.read([JULY]), "loan_id", "overdue_amt") == [
        ("L1", 300),
        ("L4", 0),
    ]
    assert read_labels(lake) == [("L1", JULY, 1), ("L2", AUGUST, 1), ("L4", JULY, 0)]
    assert list_data_files(lake.loans.path, AUGUST) == august_files


def test_unlabelled_feature_rows_are_filtered_before_join(spark, lake, monkeypatch):
    lake.labels.replace_months(
        table(spark, gold.LABEL_SCHEMA, [("L1", "C7", 1, "30dpd_6mob", JULY)]), [JULY]
    )
    for feed, column in {
        CLICKSTREAM: "fe_1",
        ATTRIBUTES: "age",
        FINANCIALS: "annual_income",
    }.items():
        schema = f"customer_id string, snapshot_date date, {column} double"
        feed_df = table(spark, schema, [(f"C{i}", JULY, float(i)) for i in range(100)])
        lake.silver(feed).replace_months(feed_df, [JULY])
    monkeypatch.setattr(gold, "feature_store", Mock(wraps=gold.feature_store))
    steps.build_feature_store(lake, lake.labels, [JULY])
    assert collect_sorted(
        lake.features.read(), "customer_id", "fe_1", "age", "annual_income"
    ) == [("C7", 7, 7, 7)]
    assert [
        feed_df.count() for feed_df in gold.feature_store.call_args.args[1].values()
    ] == [1, 1, 1]


def test_catch_up_scans_labels_only_for_sizing_filtering_and_joining(
    spark, feeds, lake
):
    features.backfill_features(feeds, lake.labels, lake, JUNE, AUGUST)
    edge_case_labels = [
        ("L2", "C1", 0),
        ("L1", "C1", 1),
        (None, None, 1),
        (None, "", None),
    ]
    lake.labels.replace_months(
        table(
            spark,
            gold.LABEL_SCHEMA,
            [(*row, "rule", JULY) for row in edge_case_labels] * 250,
        ),
        SUMMER_MONTHS,
    )
    previous_stages = rows_read_by_stage(spark)
    assert features.catch_up_features(lake.labels, lake, JUNE, AUGUST) == {JULY: 3}
    assert (
        3000
        <= sum(
            row_count
            for stage, row_count in rows_read_by_stage(spark).items()
            if stage not in previous_stages
        )
        < 3100
    )
    stored_rows = collect_sorted(
        lake.features.read(), "customer_id", "label", "click_sum"
    )
    assert stored_rows == [("", None, None), ("C1", 1, 10), (None, 1, None)]
    assert features.catch_up_features(lake.labels, lake, JULY, JULY) == {}
    lake.labels.replace_months(table(spark, gold.LABEL_SCHEMA, []), SUMMER_MONTHS)
    assert (
        features.build_feature_month(lake.labels, lake, JULY) == 0
        and lake.features.read().count() == 3
    )
