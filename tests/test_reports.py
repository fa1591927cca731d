"""Report tests on small synthetic inputs. Expected results are calculated by hand, independently of the reference SQL.

Unless overridden, 100 is due each month, so in July overdue amounts of 100, 200 and 300 are 30, 61 and 91 days past due.
"""

import math
from datetime import date
from decimal import Decimal

import pytest
from pytest import approx

from loanlake.catalog import QUERIES
from tests.deliveries import write_rows
from tests.rows import (
    AUGUST,
    JULY,
    JUNE,
    clickstream_row,
    feature,
    collect_sorted,
    loan_row,
)

JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)
SEPTEMBER = date(2023, 9, 1)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, *loans: dict, **tables: list):
        return QUERIES[name](spark, write_rows(tmp_path, loans=loans, **tables))

    return run_report


def make_applicant_loans(*labels: int) -> list[dict]:
    """Build one January loan per label for customers C0, C1, etc. A label of 1 makes the loan bad in July."""
    return [
        loan_row(f"L{n}", customer_id=f"C{n}", overdue_amt=100 * label)
        for n, label in enumerate(labels)
    ]


def make_feature_rows(month: date, **columns: list) -> list[dict]:
    """Build one feature row per customer (C0, C1, etc.) from lists of column values."""
    return [
        feature(f"C{n}", month, **dict(zip(columns, values)))
        for n, values in enumerate(zip(*columns.values()))
    ]


def test_vintage_counts_distinct_loans_and_includes_cured_loans_in_ever_bad(report):
    cured_rows = [
        loan_row("L1", JUNE, installment_num=5, overdue_amt=100),
        loan_row("L1", loan_start_date="2023-02-01"),
    ]
    other_rows = [
        *[loan_row("L2", loan_start_date="2023-01-20", overdue_amt=100)] * 2,
        loan_row("L3"),
        loan_row("L4"),
        loan_row(None),
    ]
    assert collect_sorted(
        report(
            "vintage_bad_rates",
            *cured_rows,
            *other_rows,
            loan_row("L5", loan_start_date=None),
        )
    ) == [
        (JANUARY, 5, 1, 1, 1, 1.0, 1.0),
        (JANUARY, 6, 4, 1, 2, 0.25, 0.5),
    ]


def test_final_outcomes_use_tenth_installment_of_completed_loans(report):
    final = {"installment_num": 10}
    rows = [
        loan_row("L1", overdue_amt=100, **final),
        loan_row("L2", "2023-03-01", overdue_amt=100, **final),
        loan_row("L3"),
    ]
    rows += [
        loan_row("L4", loan_start_date="2024-01-01", **final),
        loan_row("L5", due_amt=0, overdue_amt=100, **final),
    ]
    result_df = report("final_installment_bads", *rows)
    assert collect_sorted(result_df, "loan_id", "dpd", "dpd_flag") == [
        ("L1", 30, 1),
        ("L2", 28, 0),
        ("L5", None, 0),
    ]


def test_label_rule_backtest_uses_only_loans_observed_in_both_months(report):
    arrears = {
        "hit": (200, 100),
        "alarm": (100, 0),
        "miss": (0, 100),
        "miss2": (0, 300),
        "fine": (0, 0),
    }
    rows = [
        loan_row(loan_id, overdue_amt=early_amt)
        for loan_id, (early_amt, _) in arrears.items()
    ]
    rows += [
        loan_row(loan_id, "2023-11-01", installment_num=10, overdue_amt=final_amt)
        for loan_id, (_, final_amt) in arrears.items()
    ]
    rows += [loan_row("hit"), loan_row("unfinished", overdue_amt=300)]
    assert collect_sorted(
        report("label_rule_backtest", *rows, rules=[(1, 30, 6), (2, 60, 6), (3, 30, 2)])
    ) == [
        (1, 1, 1, 2, 1, 0.5, approx(1 / 3)),
        (2, 1, 0, 2, 2, 1.0, approx(1 / 3)),
        (3, 0, 0, 0, 0, None, None),
    ]


def test_ageing_uses_most_delinquent_row_per_loan_and_counts_distinct_customers(report):
    rows = [
        loan_row("L1"),
        loan_row("L1", overdue_amt=100, balance=300),
        loan_row("L2", overdue_amt=-5, balance=100),
    ]
    assert collect_sorted(
        report(
            "portfolio_ageing", *rows, loan_row("L3", customer_id=None, balance=None)
        )
    ) == [
        (JULY, "30-59", 1, 1, 300, 100, 0.75),
        (JULY, "all", 3, 1, 400, 95, 1.0),
        (JULY, "current", 2, 1, 100, -5, 0.25),
    ]


def test_top_overdue_customers_sums_loans_and_breaks_ties_by_id(report):
    rows = [
        loan_row(f"L{n}", customer_id=f"C{n:02}", overdue_amt=100) for n in range(25)
    ]
    rows += [
        loan_row("extra", customer_id="C24", overdue_amt=200),
        loan_row("overpaid", customer_id="C24", overdue_amt=-900),
    ]
    actual = collect_sorted(
        report(
            "top_overdue_customers",
            *rows,
            loan_row("nobody", customer_id=None, overdue_amt=999),
        )
    )
    assert actual == [
        (JULY, 1, "C24", 300, 2, 61),
        *((JULY, n + 2, f"C{n:02}", 100, 1, 30) for n in range(19)),
    ]


def test_roll_rates_treat_gaps_as_exits_and_exclude_transitions_from_last_month(report):
    rows = [
        loan_row("L1", JUNE),
        loan_row("L1", JULY, overdue_amt=100),
        loan_row("L2", JUNE),
        loan_row("L2", AUGUST),
    ]
    assert collect_sorted(
        report("roll_rate_matrix", *rows, loan_row("L3", "2024-12-01"))
    ) == [
        (JUNE, "current", "30-59", 1, 0.5),
        (JUNE, "current", "exit", 1, 0.5),
        (JULY, "30-59", "exit", 1, 1.0),
        (AUGUST, "current", "exit", 1, 1.0),
    ]


def test_collection_rates_classify_loan_after_gap_as_unobserved_not_new(report):
    rows = [
        loan_row("L1", JUNE, overdue_amt=100, paid_amt=0),
        loan_row("L1", JULY, paid_amt=200),
    ]
    rows += [loan_row("L1", SEPTEMBER, overdue_amt=300, paid_amt=25)]
    rows += [
        loan_row(
            "L2",
            SEPTEMBER,
            loan_start_date=SEPTEMBER,
            installment_num=0,
            due_amt=0,
            paid_amt=0,
        )
    ]
    assert collect_sorted(report("collection_rates", *rows)) == [
        (JUNE, "unobserved", 1, 100, 0, 0.0),
        (JULY, "30-59", 1, 100, 200, 2.0),
        (SEPTEMBER, "new", 1, 0, 0, None),
        (SEPTEMBER, "unobserved", 1, 100, 25, 0.25),
    ]


def test_segments_distinguish_null_groups_from_subtotals(report):
    attributes = make_feature_rows(
        JANUARY, age=[29.9, 30, 17], occupation=["Clerk", "Clerk", None]
    )
    result_df = report(
        "bad_rate_by_segment", *make_applicant_loans(1, 0, 0), attributes=attributes
    )
    assert collect_sorted(
        result_df.filter("rolled_up IN (3, 5, 7)").drop("credit_mix")
    ) == [
        (3, "Clerk", None, 2, 1, 0.5),
        (3, None, None, 1, 0, 0.0),
        (5, None, "18-29", 1, 1, 1.0),
        (5, None, "30-44", 1, 0, 0.0),
        (5, None, "unknown", 1, 0, 0.0),
        (7, None, None, 3, 1, approx(1 / 3)),
    ]


def test_auc_gives_tied_scores_half_weight(report):
    scores = make_feature_rows(
        JANUARY, bureau_score=[500, 600, 600, 700, None]
    ) + make_feature_rows(FEBRUARY, bureau_score=[850])
    result_df = report(
        "bureau_score_backtest", *make_applicant_loans(1, 1, 0, 0, 1), financials=scores
    )
    assert collect_sorted(result_df) == [(JANUARY, 4, 2, 3.5 / 4, 0.5)]


def test_information_value_bins_ties_together_and_nulls_separately(report):
    scores = make_feature_rows(JANUARY, bureau_score=[500, 500, 700, 800, None])
    result_df = report(
        "feature_information_value",
        *make_applicant_loans(1, 1, 0, 0, 0),
        financials=scores,
    )
    good_bin_woe = math.log((1.5 / 3) / (0.5 / 2))
    bad_bin_woe = math.log((0.5 / 3) / (2.5 / 2))
    expected_iv = approx(
        3 * (1.5 / 3 - 0.5 / 2) * good_bin_woe + (0.5 / 3 - 2.5 / 2) * bad_bin_woe
    )
    assert collect_sorted(
        result_df.filter("feature_name = 'bureau_score'").drop("feature_name")
    ) == [
        (0, 1, 0, approx(good_bin_woe), expected_iv),
        (1, 0, 2, approx(bad_bin_woe), expected_iv),
        (6, 1, 0, approx(good_bin_woe), expected_iv),
        (8, 1, 0, approx(good_bin_woe), expected_iv),
    ]


def test_detects_target_leakage_in_same_month_scores(report):
    scores = make_feature_rows(
        JANUARY, bureau_score=[500, 700, 600, 800]
    ) + make_feature_rows(JULY, bureau_score=[300, 400, 600, 800])
    result_df = report(
        "same_month_leakage", *make_applicant_loans(1, 1, 0, 0), financials=scores
    )
    assert collect_sorted(result_df) == [("bureau_score", 0.5, 1.0, 0.5)]


def test_correlations_use_pairwise_complete_rows(report):
    financials = make_feature_rows(
        JANUARY,
        bureau_score=[1, 2, 3, None],
        interest_rate=[1, 3, 2, 99],
        utilization_ratio=[7, 7, 7, 7],
    )
    pairs = collect_sorted(
        report(
            "feature_correlations",
            *make_applicant_loans(1, 0, 0, 1),
            financials=financials,
        )
    )
    stats_by_pair = {row[:2]: row[2:] for row in pairs}
    assert len(stats_by_pair) == 16 * 15 // 2
    assert stats_by_pair["bureau_score", "interest_rate"] == (3, approx(0.5))
    assert stats_by_pair["bureau_score", "label"] == (3, approx(-math.sqrt(3) / 2))
    assert (
        stats_by_pair["label", "utilization_ratio"],
        stats_by_pair["fe_1", "label"],
    ) == ((4, None), (0, None))


def test_profile_computes_sample_stddev_over_labelled_customers(report):
    result_df = report(
        "feature_store_profile",
        *make_applicant_loans(0, 0, 0, 0),
        attributes=make_feature_rows(JULY, age=[20, 30, 40, None, 99]),
    )
    assert collect_sorted(result_df.filter("column_name = 'age'")) == [
        (JULY, "age", 4, 1, 20, 40, 30, 10)
    ]


def test_drift_uses_first_year_deciles_as_baseline(report):
    stable_month = date(2024, 1, 1)
    drifted_month = date(2024, 2, 1)
    scores = make_feature_rows(JULY, bureau_score=[500, 700]) + make_feature_rows(
        stable_month, bureau_score=[400, 600]
    )
    result_df = report(
        "feature_drift_by_month",
        financials=scores
        + make_feature_rows(drifted_month, bureau_score=[500, 500, 500, 700]),
    )
    assert collect_sorted(result_df) == [
        ("bureau_score", stable_month, 2, 0),
        ("bureau_score", drifted_month, 4, approx(0.25 * math.log(3))),
    ]


def test_layer_row_counts_reflect_dropped_duplicates_and_unparseable_dates(report):
    rows = [
        loan_row(),
        loan_row(),
        loan_row("L2", installment_num=5),
        loan_row("L3", "2023.07.01"),
    ]
    actual = report(
        "layer_row_counts",
        *rows,
        clickstream=[clickstream_row(), clickstream_row(month="2023.07.01")],
    ).collect()
    expected_counts = {
        "bronze_loans_raw": 3,
        "silver_loans_guarded": 3,
        "label_store_backfill": 2,
        "feature_store_backfill": 1,
    }
    expected_counts |= {"bronze_clickstream": 2, "silver_clickstream": 1}
    assert len(actual) == 250
    assert {row for row in actual if row.row_count} == {
        (job, m, n) for job, n in expected_counts.items() for m in (JULY, None)
    }


def test_preview_returns_twenty_rows_with_total_row_count(report):
    result_df = report(
        "label_store_preview",
        *(loan_row(f"L{n:02}") for n in range(22)),
        loan_row(None, JUNE),
        loan_row("Z", JUNE),
    )
    expected_ids = ["Z", None, *(f"L{n:02}" for n in range(18))]
    assert collect_sorted(result_df, "row_index", "loan_id", "total_rows") == [
        (n, loan_id, 24) for n, loan_id in enumerate(expected_ids, 1)
    ]


def test_column_report_counts_non_null_values(report):
    result_df = report(
        "store_column_report",
        loan_row(),
        loan_row(None, customer_id="C2"),
        attributes=[feature(age=30)],
    )
    assert collect_sorted(result_df.filter("column_name IN ('loan_id', 'age')")) == [
        ("feature_store", 17, "age", "double", 2, 1),
        ("label_store", 1, "loan_id", "string", 2, 1),
    ]


def test_backfill_plan_truncates_start_to_month_and_ignores_invalid_requests(report):
    requests = [
        (1, "2023-6-15", "2023-07-02"),
        (2, "2023-08-01", "2023-07-01"),
        (3, "2023-02-30", "2023-07-01"),
    ]
    result_df = report(
        "backfill_month_plan",
        loan_row(),
        loan_row(),
        requests=[*requests, (4, None, None)],
    )
    assert collect_sorted(result_df) == [(1, JUNE, 0, "skip"), (1, JULY, 2, "build")]


def test_cast_failures_are_counted_separately_from_nulls(report):
    result_df = report(
        "loan_cast_failures",
        *(loan_row(due_amt=value) for value in (None, "n/a", "$5", " 1e2 ")),
    )
    assert collect_sorted(result_df.filter("column_name IN ('due_amt', 'tenure')")) == [
        (JULY, "due_amt", 4, 1, 2, "$5"),
        (JULY, "tenure", 4, 0, 0, None),
    ]


def test_cleaning_losses_are_counted_by_outcome(report):
    financials = make_feature_rows(
        JULY, payment_of_min_amount=[None, "__", "Yes", "No_", "1"]
    )
    result_df = report("feature_cleaning_loss", financials=financials)
    assert collect_sorted(result_df.filter("column_name = 'payment_of_min_amount'"))[0][
        2:
    ] == (5, 1, 1, 1, 2)


def test_key_conflicts_distinguish_duplicates_from_conflicting_values(report):
    attributes = [
        feature("A", age=30),
        feature("A_p", age="30_"),
        feature("B", age=1),
        feature("B", occupation="Clerk"),
    ]
    assert collect_sorted(
        report("feature_key_conflicts", attributes=[*attributes, feature("C")])
    ) == [
        ("attributes", "A", JULY, 2, 1, ""),
        ("attributes", "B", JULY, 2, 2, "age,occupation"),
    ]


def test_label_conflicts_flag_default_masked_by_good_loan_with_smaller_id(report):
    rows = [
        loan_row("L1"),
        loan_row("L2", overdue_amt=100),
        loan_row("L5", customer_id="single"),
    ]
    rows += [
        loan_row("L3", customer_id="C2"),
        loan_row("L3", customer_id="C2", overdue_amt=100),
    ]
    result_df = report("customer_label_conflicts", *rows)
    assert collect_sorted(result_df) == [
        ("C1", JULY, 2, 2, 1, 0, True),
        ("C2", JULY, 2, 1, 1, 1, False),
    ]


def test_join_coverage_counts_dirty_ids_as_recoverable_but_not_null_ids(report):
    rows = [
        loan_row(f"L{n}", customer_id=customer_id)
        for n, customer_id in enumerate(["A", "B", "B_p", "stranger", None])
    ]
    tables = {
        "clickstream": [
            clickstream_row("A"),
            clickstream_row("B"),
            clickstream_row(None),
        ],
        "attributes": [feature("A")],
    }
    result_df = report(
        "feature_join_coverage",
        *rows,
        **tables,
        financials=[feature("A"), feature("B", JUNE)],
    )
    assert collect_sorted(result_df) == [(JULY, 5, 2, 1, 1, 1, 3, 1)]


def test_arrears_without_dpd_are_reported_with_reason(report):
    rows = [
        loan_row(f"L{n}", due_amt=due, overdue_amt=50)
        for n, due in enumerate([None, 0, 100])
    ]
    rows += [
        loan_row("L3", due_amt=-1, overdue_amt=50, installment_num=None),
        loan_row("L4", due_amt=0),
    ]
    assert collect_sorted(
        report("arrears_without_dpd", *rows), "loan_id", "reason", "labelled_good"
    ) == [
        ("L0", "due_missing", True),
        ("L1", "due_zero", True),
        ("L3", "due_negative", False),
    ]


def test_float_rounding_can_overstate_installments_missed(report):
    result_df = report(
        "exact_money_dpd_diff",
        loan_row(due_amt="0.02", overdue_amt="0.10"),
        loan_row("L2", overdue_amt=500),
    )
    assert collect_sorted(result_df) == [
        ("L1", JULY, Decimal("0.02"), Decimal("0.10"), 5, 6, 150, 181)
    ]


def test_ledger_breaks_use_five_cent_tolerance_and_skip_month_gaps(report):
    rows = [
        loan_row(loan_id, JUNE, balance=500)
        for loan_id in ("close", "off", "gap", "unknown")
    ]
    rows += [
        loan_row("close", balance=400.05),
        loan_row("off", balance=399.94),
        loan_row("gap", AUGUST, balance=1),
    ]
    assert collect_sorted(
        report(
            "loan_ledger_breaks", *rows, loan_row("unknown", paid_amt=60, balance=None)
        )
    ) == [
        ("off", JULY, 0, Decimal("-0.06")),
        ("unknown", JULY, -40, None),
    ]


def test_route_differences_count_labels_lost_to_unnormalized_dates(report):
    rows = [
        loan_row(),
        loan_row(month=" 2023-07-01 00:00"),
        loan_row(month="2023.07.01"),
        loan_row(month="2023/7/1", overdue_amt=100),
    ]
    result_df = report(
        "loan_route_differences",
        *rows,
        loan_row(month="2023/7/1", installment_num=5),
        loan_row(month="soon"),
    )
    assert collect_sorted(result_df) == [(JULY, 1, 1, 3, 2, 1)]


def test_key_standardization_uses_preferred_headers_and_nulls_dotted_dates(report):
    csv_text = "Date,customerId,Snapshot_Date,Customer_ID\n2020-01-01,other,2023/7/1,A_p\n2020-01-01,other,2023.07.01,B"
    result_df = report(
        "standardize_feature_keys",
        uploads=[("attributes", csv_text), ("attributes", "who,date\nC,2023-07-01")],
    )
    assert collect_sorted(result_df.drop("file_id", "feed")) == [
        ("A_p", JULY, "Customer_ID", "Snapshot_Date"),
        ("B", None, "Customer_ID", "Snapshot_Date"),
    ]


def test_numeric_columns_in_uploads_are_inferred_from_column_names(report):
    csv_text = (
        'customer_id,date,Card_Spend,branch,min_amount\nA_p,2023-07-01,"$1,200",007,Yes'
    )
    assert collect_sorted(
        report("clean_feature_files", uploads=[("financials", csv_text)]).drop(
            "file_id", "snapshot_date"
        )
    ) == [
        ("A", "Card_Spend", True, "$1,200", 1200),
        ("A", "branch", False, "007", None),
        ("A", "min_amount", True, "Yes", None),
    ]
