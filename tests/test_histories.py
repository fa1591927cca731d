"""Tests for loan and customer time-series reports, using histories small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from loanlake.audits import labelling
from loanlake.audits import loans as loan_audits
from loanlake.features import application, history, links, serving
from loanlake.months import month_range
from loanlake.plans import silver
from loanlake.portfolio import arrears, curves, outcomes, panel, rolls
from loanlake.sources.feeds import ATTRIBUTES, CLICKSTREAM, FINANCIALS
from tests.rows import (
    AUGUST,
    JULY,
    JUNE,
    collect_sorted,
    loan_row,
    make_loans_df,
    get_executed_plan,
    table,
)

KEY_SCHEMA = "customer_id string, snapshot_date date"
MONTHS_2023 = month_range("2023-01-01", "2023-12-01")
JANUARY, FEBRUARY, MARCH, APRIL, MAY = MONTHS_2023[:5]


def make_loan_history(
    loan_id: str, overdue_amounts: list[int | None], start_index: int = 0, **overrides
) -> list[dict]:
    """Build one monthly row per overdue amount, starting at ``MONTHS_2023[start_index]``; ``None`` skips a month."""
    return [
        loan_row(
            loan_id,
            MONTHS_2023[start_index + mob],
            loan_start_date=MONTHS_2023[start_index],
            installment_num=mob,
            overdue_amt=amount,
            **overrides,
        )
        for mob, amount in enumerate(overdue_amounts)
        if amount is not None
    ]


def build_silver_loans(spark, *rows: dict):
    return silver.loans(make_loans_df(spark, *rows))


@pytest.fixture
def book(spark):
    return build_silver_loans(
        spark,
        *make_loan_history("cured", [0, 100, 200, 0, 0, 0, 0]),
        *make_loan_history("gappy", [0, 0, 0, 100, None, 300, None, 500]),
        *make_loan_history("short", [0, 0, 0]),
    )


def test_loan_panel_keeps_worst_row_regardless_of_selected_columns(spark):
    duplicates = [
        loan_row(overdue_amt=5, due_amt=0),
        loan_row(overdue_amt=100, balance=2),
        loan_row(overdue_amt=50, balance=3),
    ]
    loans_df = build_silver_loans(spark, *duplicates, loan_row(None))
    assert collect_sorted(panel.build_loan_panel(loans_df), "balance", "bucket") == [
        (3, "30-59")
    ]
    assert collect_sorted(
        panel.build_loan_panel(loans_df, ["balance"]), "balance", "bucket"
    ) == [(3, "30-59")]


def test_missing_month_ends_arrears_episode_without_cure(book):
    assert collect_sorted(
        arrears.find_arrears_episodes(book),
        "loan_id",
        "first_month",
        "month_count",
        "cured",
    ) == [
        ("cured", FEBRUARY, 2, True),
        ("gappy", APRIL, 1, False),
        ("gappy", JUNE, 1, False),
        ("gappy", AUGUST, 1, False),
    ]


def test_snapshot_gap_in_label_month_leaves_loan_unlabelled(book):
    assert collect_sorted(loan_audits.find_snapshot_gaps(book)) == [
        ("gappy", MAY, MAY, 1, False),
        ("gappy", JULY, JULY, 1, True),
    ]
    assert collect_sorted(labelling.compute_label_coverage(book, MONTHS_2023)) == [
        (JANUARY, "history_ends", 1, 0),
        (JANUARY, "labelled", 1, 1),
        (JANUARY, "month_missing", 1, 1),
    ]


def test_ever_bad_flags_cured_loans_and_is_null_for_unknown_outcomes(book):
    assert collect_sorted(
        outcomes.label_ever_bad(book), "loan_id", "mobs_seen", "first_bad_mob", "label"
    ) == [
        ("cured", 6, 1, 1),
        ("gappy", 4, 3, 1),
        ("short", 2, None, None),
    ]


def test_survival_curve_counts_censored_loans_while_observed(book):
    assert collect_sorted(curves.survival_curve(book)) == [
        (1, 3, 1, 0, pytest.approx(2 / 3)),
        (2, 2, 0, 1, pytest.approx(2 / 3)),
        (3, 1, 1, 0, 0),
    ]


def test_forecast_applies_roll_rates_to_latest_snapshot(spark):
    loans_df = build_silver_loans(
        spark,
        *make_loan_history("steady", [0, 0]),
        *make_loan_history("slipping", [0, 100]),
    )
    forecast_df = rolls.forecast(loans_df, FEBRUARY, horizon=2).filter(
        "expected_loans > 0"
    )
    assert collect_sorted(forecast_df) == [
        (0, "30-59", 1),
        (0, "current", 1),
        (1, "30-59", 1.5),
        (1, "current", 0.5),
        (2, "30-59", 1.75),
        (2, "current", 0.25),
    ]


def test_provisions_apply_historical_default_rates_to_outstanding_balance(spark):
    loans_df = build_silver_loans(
        spark,
        *make_loan_history("sound", [0, 0, 0]),
        *make_loan_history("failing", [0, 0, 400]),
    )
    assert collect_sorted(rolls.provisions(loans_df, MARCH, horizon=1)) == [
        ("90+", 0, None, 1, Decimal(400), None),
        ("current", 4, 0.25, 1, Decimal(400), 100),
    ]


def test_application_features_exclude_snapshots_after_loan_start(spark):
    loans_df = build_silver_loans(
        spark,
        loan_row("known", loan_start_date=MARCH),
        loan_row("undated", loan_start_date=None),
    )
    scores = [("C1", JANUARY, 700.0), ("C1", MARCH, None), ("C1", APRIL, 300.0)]
    features_df = application.build_application_features(
        loans_df, {FINANCIALS: table(spark, f"{KEY_SCHEMA}, score double", scores)}
    )
    assert collect_sorted(features_df, "loan_id", "financials_date", "score") == [
        ("known", MARCH, None),
        ("undated", None, None),
    ]


def test_prior_loan_counts_as_bad_only_once_default_is_observed(spark):
    start_indexes = {"twin": 0, "before_it_showed": 1, "when_it_showed": 3}
    other_loan_rows = [
        row
        for loan_id, start_index in start_indexes.items()
        for row in make_loan_history(loan_id, [0], start_index)
    ]
    prior_loans_df = application.prior_loans(
        build_silver_loans(
            spark, *make_loan_history("bad", [0, 0, 0, 100]), *other_loan_rows
        )
    )
    assert collect_sorted(
        prior_loans_df, "loan_id", "prior_loans", "prior_bad_loans", "days_since_prior"
    ) == [
        ("bad", 0, 0, None),
        ("before_it_showed", 2, 0, 31),
        ("twin", 0, 0, None),
        ("when_it_showed", 3, 1, 59),
    ]


def test_missing_month_does_not_extend_trend_window(spark):
    clickstream_df = table(
        spark,
        f"{KEY_SCHEMA}, fe_1 double",
        [("C", JANUARY, 1.0), ("C", FEBRUARY, 3.0), ("C", APRIL, 7.0)],
    )
    assert collect_sorted(
        history.compute_click_trends(clickstream_df),
        "snapshot_date",
        "click_change",
        "months_3m",
        "mean_3m",
    ) == [
        (JANUARY, None, 1, 1),
        (FEBRUARY, 2, 2, 2),
        (APRIL, None, 2, 5),
    ]


def test_scd2_creates_new_version_when_value_reverts(spark):
    job_rows = [
        ("C", month, job)
        for month, job in zip((JANUARY, MARCH, MAY, JULY), (None, None, "cook", None))
    ]
    assert collect_sorted(
        history.build_scd2_history(
            table(spark, f"{KEY_SCHEMA}, job string", job_rows), ["job"]
        )
    ) == [
        ("C", JANUARY, MAY, None, 2),
        ("C", MAY, JULY, "cook", 1),
        ("C", JULY, None, None, 1),
    ]


def test_serving_table_upsert_ignores_stale_snapshots_and_preserves_other_feeds(
    spark, lake
):
    def upsert(feed, column: str, *rows: tuple[str | None, date, float | None]) -> None:
        serving.update_serving_table(
            {feed: table(spark, f"{KEY_SCHEMA}, {column} double", rows)}, lake
        )

    upsert(ATTRIBUTES, "age", ("A", JULY, None), (None, JULY, 1.0))
    upsert(CLICKSTREAM, "fe_1", ("A", JUNE, 2.0), ("B", JUNE, 3.0))
    upsert(ATTRIBUTES, "age", ("A", JUNE, 40.0))
    serving_df = lake.latest_features.read()
    assert serving_df.columns == [
        "customer_id",
        "clickstream_date",
        "fe_1",
        "attributes_date",
        "age",
    ]
    assert collect_sorted(serving_df) == [
        ("A", JUNE, 2, JULY, None),
        ("B", JUNE, 3, None, None),
    ]


def test_customers_link_transitively_but_not_through_placeholders(spark):
    # The tax and device identifiers are synthetic.
    rows = [
        ("C", "TX-1", None),
        ("B", "TX-1", "DV-1"),
        ("A", "unknown", "DV-1"),
        ("D", "unknown", "TX-1"),
        ("E", "TX-2", None),
        (None, "TX-2", "DV-1"),
    ]
    groups_df = links.group_linked_customers(
        table(spark, "customer_id string, tax_ref string, device_ref string", rows)
    )
    assert collect_sorted(groups_df) == [
        ("A", "A", 3),
        ("B", "A", 3),
        ("C", "A", 3),
        ("D", "D", 1),
        ("E", "E", 1),
    ]


def test_latest_features_are_aggregated_separately_per_feed(spark):
    key_schema = "customer_id string, snapshot_date date"
    clickstream_df = table(
        spark,
        f"{key_schema}, fe_1 int",
        [("A", JUNE, 1), ("A", JULY, None), ("B", JUNE, 2), (None, JULY, 3)],
    )
    attributes_df = table(
        spark, f"{key_schema}, age int", [("A", JUNE, 30), ("C", AUGUST, 40)]
    )
    latest_df = serving.newest_features(
        {CLICKSTREAM: clickstream_df, ATTRIBUTES: attributes_df}
    )
    assert (
        max(line.count("max_by(") for line in get_executed_plan(latest_df).splitlines())
        == 1
    )
    assert collect_sorted(latest_df) == [
        ("A", JULY, None, JUNE, 30),
        ("B", JUNE, 2, None, None),
        ("C", None, None, AUGUST, 40),
    ]
