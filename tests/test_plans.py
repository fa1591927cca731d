"""Tests for the bronze, silver and gold transformations on hand-picked rows. Corrupted values are synthetic."""

import json
from datetime import date

import pytest

from loanlake.functions.names import SchemaError
from loanlake.plans import bronze, gold, silver
from loanlake.plans.layers import Layers
from loanlake.policy import LabelRule
from loanlake.sources.feeds import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LOANS
from tests.rows import (
    JULY,
    JUNE,
    SUMMER_MONTHS,
    feature,
    make_feed_df,
    collect_sorted,
    loan_row,
    make_loans_df,
    get_executed_plan,
    table,
)

DERIVED_COLUMNS = ("installments_missed", "first_missed_date", "dpd")
KEY_SCHEMA = "customer_id string, snapshot_date date"

# Input (due_amt, overdue_amt, snapshot_date) and expected (installments_missed, first_missed_date, dpd).
ARREARS_CASES = [
    (("1000", "0", "2023-07-01"), (0, None, 0)),
    (("1000", "100", "2023-07-01"), (1, JUNE, 30)),
    (("1000", "1000", "2023-03-01"), (1, date(2023, 2, 1), 28)),
    (("1000", "1000", "2023-03-31"), (1, date(2023, 2, 28), 31)),
    (("1000", "1500", "2023-05-01"), (2, date(2023, 3, 1), 61)),
    (("0.02", "0.10", "2023-07-01"), (6, date(2023, 1, 1), 181)),
    (("0", "500", "2023-07-01"), (0, None, None)),
    ((None, "500", "2023-07-01"), (0, None, None)),
    (("-100", "250", "2023-07-01"), (-2, None, None)),
    (("-100", "-50", "2023-07-01"), (1, JUNE, 0)),
    (("1000", "-5", "2023-07-01"), (0, None, 0)),
    (("1000", None, "2023-07-01"), (None, None, 0)),
]


@pytest.fixture
def dated(spark):
    date_strings = [
        "2023-7-1",
        "2023/07/01",
        " 2023-07-01 00:00",
        "2023-07-15",
        "2022-07-15",
        "July",
        "",
        None,
    ]
    return make_loans_df(
        spark, *(loan_row(f"L{i}", date_str) for i, date_str in enumerate(date_strings))
    )


def test_raw_and_normalized_bronze_accept_different_date_formats(dated):
    assert collect_sorted(
        bronze.raw_loans(dated, SUMMER_MONTHS), "loan_id", "snapshot_date"
    ) == [("L0", JULY), ("L2", JULY)]
    assert collect_sorted(
        bronze.normalized(dated, LOANS, SUMMER_MONTHS), "loan_id", "snapshot_date"
    ) == [("L0", JULY), ("L1", JULY)]


def test_rows_not_ingested_are_rejected_with_reason_and_full_record(dated):
    rejects = bronze.rejects(dated, LOANS, SUMMER_MONTHS).collect()
    assert {json.loads(row.record)["loan_id"]: row.reason for row in rejects} == {
        "L2": "unreadable",
        "L3": "not_month_start",
        "L4": "out_of_range",
        "L5": "unreadable",
        "L6": "missing",
        "L7": "missing",
    }
    assert loan_row("L7", None) in [json.loads(row.record) for row in rejects]


def test_loan_columns_resolve_case_insensitively_and_extra_columns_pass_through(spark):
    source_df = table(
        spark,
        f"{LOANS.schema}, branch string",
        [loan_row(customer_id="007", branch="north")],
    )
    loans_df = silver.loans(
        bronze.raw_loans(
            source_df.withColumnRenamed("customer_id", "Customer_ID"), SUMMER_MONTHS
        )
    )
    assert loans_df.columns == [*LOANS.columns, "branch", "mob", *DERIVED_COLUMNS]
    assert collect_sorted(loans_df, "customer_id", "branch") == [("007", "north")]


def test_schema_error_lists_missing_loan_columns(spark):
    with pytest.raises(SchemaError, match="tenure, balance"):
        silver.loans(make_loans_df(spark).drop("balance", "tenure"))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_days_past_due(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    rows = [
        loan_row(f"{i:02}", month, due_amt=due, overdue_amt=overdue)
        for i, ((due, overdue, month), _) in enumerate(ARREARS_CASES)
    ]
    actual = collect_sorted(
        silver.loans(make_loans_df(spark, *rows).repartition(2)),
        "loan_id",
        *DERIVED_COLUMNS,
    )
    assert [row[1:] for row in actual] == [expected for _, expected in ARREARS_CASES]


def test_extreme_arrears_clamp_first_missed_date_and_are_labelled_bad(spark):
    loans_df = silver.loans(
        make_loans_df(spark, loan_row(due_amt="0.01", overdue_amt="1e7"))
    )
    assert collect_sorted(loans_df, "first_missed_date", "dpd") == [
        (date.min, (JULY - date.min).days)
    ]
    assert collect_sorted(gold.labels(loans_df), "label") == [(1,)]


def test_fill_missing_zero_fills_numeric_columns_but_not_ids_or_dates(spark):
    null_row = dict.fromkeys(LOANS.columns) | {"snapshot_date": "2023-07-01"}
    filled_df = silver.loans(make_loans_df(spark, null_row), fill_missing=True)
    assert collect_sorted(filled_df) == [
        (None, None, None, 0, 0, 0, 0, 0, 0, 0, JULY, 0, 0, None, 0)
    ]


def test_decimal_amounts_do_not_overstate_installments_missed(spark):
    loans_df = silver.loans(
        make_loans_df(spark, loan_row(due_amt="0.02", overdue_amt="0.10")),
        money_type="decimal(18,2)",
    )
    assert collect_sorted(loans_df, "installments_missed") == [(5,)]


def test_features_are_deduplicated_on_cleaned_keys(spark):
    rows = [
        feature("C1_p", age="41"),
        feature(" C1", age="$9_"),
        feature("C1"),
        feature("__", age="2"),
        feature(None),
    ]
    cleaned_df = silver.features(make_feed_df(spark, ATTRIBUTES, rows), ATTRIBUTES)
    assert collect_sorted(cleaned_df, "customer_id", "snapshot_date", "age") == [
        ("C1", JULY, 9),
        (None, JULY, 2),
    ]


def test_features_accept_alternative_key_names_types_and_columns(spark):
    schema = "customerId int, Date string, `Risk.Score` string, `a b` string, kids_num int, flag boolean"
    cleaned_df = silver.features(
        table(spark, schema, [(7, "2023/7/1", "5%", "x__y", 2, True)]), ATTRIBUTES
    )
    assert cleaned_df.columns == [
        "customer_id",
        "snapshot_date",
        "Risk.Score",
        "a b",
        "kids_num",
        "flag",
    ]
    assert collect_sorted(cleaned_df) == [("7", JULY, 5.0, "x_y", 2.0, True)]


def test_labels_apply_rule_and_keep_duplicates(spark):
    rows = [
        loan_row("late", overdue_amt=200, installment_num=9),
        loan_row("late", overdue_amt=200, installment_num=9),
        loan_row("slightly", overdue_amt=100, installment_num=9),
        loan_row("undated", overdue_amt=900, installment_num=9, due_amt=0),
        loan_row("young", overdue_amt=900),
    ]
    labels_df = gold.labels(
        silver.loans(make_loans_df(spark, *rows)), LabelRule(dpd=60, mob=9)
    )
    assert collect_sorted(labels_df, "loan_id", "label") == [
        ("late", 1),
        ("late", 1),
        ("slightly", 0),
        ("undated", 0),
    ]
    assert labels_df.first().label_def == "60dpd_9mob"


def test_customer_labels_prefer_smallest_loan_id_then_highest_label(spark):
    rows = [
        ("L2", "A", 1),
        ("L1", "A", 0),
        (None, "A", 1),
        ("L3", None, 0),
        ("L3", None, 1),
    ]
    labels_df = table(spark, gold.LABEL_SCHEMA, [(*row, "rule", JULY) for row in rows])
    assert collect_sorted(gold.customer_labels(labels_df), "customer_id", "label") == [
        ("A", 0),
        (None, 1),
    ]


def test_feature_store_joins_do_not_add_or_drop_rows(spark):
    customer_ids = ["active", "holed", "idle", "other_month", None]
    labels_df = table(
        spark,
        gold.LABEL_SCHEMA,
        [("L", customer_id, 0, "rule", JULY) for customer_id in customer_ids],
    )
    clickstream_rows = [
        ("active", JULY, 1.0, 3.0),
        ("holed", JULY, 1.0, None),
        ("idle", JULY, 2.0, -2.0),
        ("other_month", JUNE, 1.0, 1.0),
        ("unlabelled", JULY, 1.0, 1.0),
        (None, JULY, 1.0, 1.0),
    ]
    feature_dfs = {
        CLICKSTREAM: table(
            spark, f"{KEY_SCHEMA}, fe_1 double, fe_2 double", clickstream_rows
        ),
        FINANCIALS: table(
            spark,
            f"{KEY_SCHEMA}, Annual_Income double",
            [(customer_id, JULY, 100.0) for customer_id in customer_ids],
        ),
    }
    assert collect_sorted(
        gold.feature_store(labels_df, feature_dfs),
        "customer_id",
        "click_sum",
        "income_per_click",
    ) == [
        ("active", 4, 25),
        ("holed", None, None),
        ("idle", 0, None),
        ("other_month", None, None),
        (None, None, None),
    ]


def test_derived_features_are_added_only_when_input_columns_exist(spark):
    labels_df = table(spark, gold.LABEL_SCHEMA, [])
    income_df = table(spark, f"{KEY_SCHEMA}, annual_income double", [])
    clicks_df = table(spark, f"{KEY_SCHEMA}, fe_1 double", [])
    visits_df = table(spark, f"{KEY_SCHEMA}, visits double", [])
    assert gold.feature_store(labels_df, {CLICKSTREAM: clicks_df}).columns[4:] == [
        "fe_1",
        "click_sum",
    ]
    store_df = gold.feature_store(
        labels_df, {CLICKSTREAM: visits_df, FINANCIALS: income_df}
    )
    assert store_df.columns[4:] == ["visits", "annual_income"]


def test_feature_store_shuffles_each_input_once_and_uses_no_python_udfs(
    spark, odd_dir, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_executed_plan(Layers(spark, odd_dir).feature_store())
    assert plan.count("Exchange") == plan.count("FileScan") == 4
    assert "Python" not in plan


def test_silver_projection_prunes_unneeded_columns(spark, odd_dir):
    plan = get_executed_plan(Layers(spark, odd_dir).silver(ATTRIBUTES, keep=["age"]))
    assert (
        "ReadSchema: struct<customer_id:string,full_name:string,age:string,snapshot_date:string>"
        in plan
    )
