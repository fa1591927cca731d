"""Tests for upload processing, using synthetic, deliberately malformed file contents."""

import csv
import io
import itertools
from collections import Counter

import pytest
from pyspark.sql.functions import regexp_replace

from loanlake.plans.gold import LABEL_SCHEMA
from loanlake.plans.layers import Layers
from loanlake.sources.feeds import MONTHLY_UPLOADS_TABLE, UPLOADS_TABLE
from loanlake.uploads import backfill, features, loans, profiles, queries, splitting
from tests.rows import JULY, apply_to_texts, bag, collect_sorted, table

LOAN_HEADER = (
    "Snapshot_Date,LOAN_ID,customer_id,loan_start_date,tenure,installment_num,"
    "loan_amt,due_amt,paid_amt,overdue_amt,balance"
)


def uploads(spark, *files: tuple[str, str | None]):
    rows = [
        (file_id, feed, "upload.csv", body)
        for file_id, (feed, body) in enumerate(files)
    ]
    return table(
        spark, "file_id bigint, feed string, file_name string, body string", rows
    )


def test_split_cells_matches_csv_reader(spark):
    cells = ["", "a", " a ", '"a,b"', '""', '"say ""hi"""', '","']
    lines = [",".join(parts) for parts in itertools.product(cells, repeat=3)]
    expected = {
        line: [cell or None for cell in next(csv.reader([line]))] for line in lines
    }
    assert apply_to_texts(spark, splitting.split_cells, lines) == expected


def test_header_is_first_non_empty_line(spark):
    bodies = ["\ufeff\r\n\na,b\r\n1,2\r\n\r\n3\n", "a", "\ufeff", "\n\r\n", "", None]
    files_df = splitting.with_header(
        uploads(spark, *(("loans", body) for body in bodies))
    )
    assert [row.header for row in files_df.orderBy("file_id").collect()] == [
        ["a", "b"],
        ["a"],
        None,
        None,
        None,
        None,
    ]
    assert [row.cells for row in splitting.split_data_lines(files_df).collect()] == [
        ["1", "2"],
        ["3"],
    ]


@pytest.mark.parametrize("chunk_lines", [1, 2, 3, 4, 17])
def test_lines_and_quoted_newlines_are_preserved_across_chunk_boundaries(
    spark, chunk_lines
):
    body = '"n\nm",note\n' + "\r\n".join(
        f'{i},"one\r\n\n""two"",{i}"' for i in range(25)
    )
    lines = splitting.split_data_lines(
        splitting.with_header(uploads(spark, ("loans", body))), chunk_lines
    ).collect()
    assert sorted(row.cells for row in lines) == sorted(
        [str(i), f'one\r\n\n"two",{i}'] for i in range(25)
    )
    assert lines[0].header == ["n\nm", "note"]


def test_unclosed_quote_does_not_consume_following_lines(spark):
    lines = splitting.split_data_lines(
        uploads(spark, ("loans", 'a,b\n1,"cut\n2,"x,y"\n3,5" disk\n4,z'))
    ).collect()
    assert sorted(row.cells for row in lines) == [
        ["1", '"cut'],
        ["2", "x,y"],
        ["3", '5" disk'],
        ["4", "z"],
    ]


def test_loan_files_are_parsed_by_header_and_invalid_files_quarantined(spark, lake):
    line = "2023/7/1,L1,007,2023-1-1,10,6.0,1000,100,100,$5,400"
    files_df = uploads(
        spark,
        ("loans", f"{LOAN_HEADER}\n{line}\n{line},surplus\nsoon,L2"),
        ("loans", LOAN_HEADER.replace("tenure", "term") + f"\n{line}"),
        ("loans", None),
        ("attributes", "customer_id"),
    )
    checked_df = loans.check_loan_files(files_df)
    columns = (
        "loan_id",
        "customer_id",
        "installment_num",
        "overdue_amt",
        "snapshot_date",
        "well_formed",
    )
    assert collect_sorted(loans.parse_loan_lines(checked_df), *columns) == [
        ("L1", "007", 6, None, JULY, False),
        ("L1", "007", 6, None, JULY, True),
        ("L2", None, None, None, None, False),
    ]
    assert [
        splitting.quarantine_rejected(checked_df, lake, "files") for _ in range(2)
    ] == [2, 0]
    rejected_df = lake.quarantine("files").read()
    assert collect_sorted(rejected_df, "file_id", "reason") == [
        (1, "missing columns: tenure"),
        (2, "no header"),
    ]


def test_infers_narrowest_type_that_fits_all_column_values(spark):
    values_by_type = {
        "int": ("-2147483648", "+007"),
        "bigint": ("1", "2147483648"),
        "double": ("9223372036854775808", " 1e3\t"),
        "date": ("2023-07-01", ""),
        "string": ("2023-07-01", "1"),
    }
    body = "\n".join(
        map(",".join, [[*values_by_type, "string"], *zip(*values_by_type.values())])
    )
    column_types = (
        profiles.infer_column_types(uploads(spark, ("anything", body)))
        .orderBy("column_index")
        .collect()
    )
    assert [row.inferred_type for row in column_types] == [
        row.column_name for row in column_types
    ]
    assert [row.value_count for row in column_types] == [2, 2, 2, 1, 2, 0]


def test_header_drift_reports_column_differences(spark):
    measure_header = ",".join(f"fe_{i}" for i in range(1, 10))
    files_df = uploads(
        spark,
        ("clickstream", f"snapshot_date,Customer_ID,{measure_header},zone,Age,age"),
        ("other", "x"),
    )
    assert collect_sorted(profiles.detect_header_drift(files_df)) == [
        (0, "clickstream", "fe_10", "age,zone", "age", True)
    ]


def test_click_sum_uses_measure_columns_of_each_file(spark):
    files_df = uploads(
        spark,
        (
            "clickstream",
            "CustomerId,Date,fe_2,FE_3,fe_11\nA_p,2023/7/1,$1,50,2\nB,2023.7.1,1,50",
        ),
        ("clickstream", "customer_id,date\nC,2023-07-01"),
        ("clickstream", "who,date,fe_1\nD,2023-07-01,1"),
    )
    click_sums_df = features.click_sums(features.check_feature_files(files_df))
    assert collect_sorted(click_sums_df) == [
        (0, "A", JULY, 2, 3),
        (0, "B", None, 2, None),
        (1, "C", JULY, 0, None),
    ]


@pytest.fixture
def build_store(spark, lake):
    lake.labels.replace_months(
        table(
            spark,
            LABEL_SCHEMA,
            [("L", customer_id, 0, "rule", JULY) for customer_id in "AB"],
        ),
        [JULY],
    )

    def build(*files):
        backfill.backfill_features_from_uploads(
            uploads(spark, *files), lake.labels, lake, JULY, JULY
        )
        return lake.features.read().drop("snapshot_date", "label", "label_def")

    return build


def make_extra_cells(*cells: tuple) -> list[dict]:
    return [dict(zip(("name", "text", "number"), cell)) for cell in cells]


def test_feature_store_preserves_all_cells_regardless_of_column_name(build_store):
    nonstandard_header = (
        "customer_id,snapshot_date,Date,label,Annual_Income,Risk.Score,age,Age"
    )
    store_df = build_store(
        ("clickstream", "Customer_ID,snapshot_date,fe_1,fe_new\nA,2023-07-01,1,3"),
        ("clickstream", "fe_1,CustomerId,Date\n5,B,2023/7/1"),
        (
            "attributes",
            f"{nonstandard_header}\nA,2023-07-01,yesterday,gold,lots,7%,30,31,surplus",
        ),
        ("financials", 'customer_id,date,ANNUAL_INCOME\nA,2023.07.01,"$1,000"'),
    )
    extra_cells = [
        (None, "surplus", None),
        ("Age", "31", 31),
        ("Annual_Income", "lots", None),
    ]
    extra_cells += [
        ("Date", "yesterday", None),
        ("Risk.Score", "7%", 7),
        ("label", "gold", None),
    ]
    assert store_df.orderBy("customer_id").toArrow().to_pydict() == {
        "customer_id": ["A", "B"],
        "fe_1": [1, 5],
        "click_sum": [4, 5],
        "clickstream_extras": [make_extra_cells(("fe_new", "3", 3)), []],
        "age": [30, None],
        "attributes_extras": [make_extra_cells(*extra_cells), None],
        "annual_income": [1000, None],
        "financials_extras": [[], None],
        "income_per_click": [250, None],
    }


def test_derived_columns_are_omitted_when_inputs_are_missing(build_store):
    store_df = build_store(
        ("financials", "customer_id,date,annual_income\nA,2023-07-01,9")
    )
    assert [name for name in store_df.columns if not name.endswith("_extras")] == [
        "customer_id",
        "annual_income",
    ]


def test_file_with_thousands_of_columns_loads_without_data_loss(build_store):
    cells = [(f"q{i:04}_score", str(i), i) for i in range(3_000)]
    column_names, raw_values, _ = zip(*cells)
    wide_body = f"customer_id,date,{','.join(column_names)}\nA,2023-07-01,{','.join(raw_values)}"
    store_df = build_store(
        ("attributes", wide_body),
        ("attributes", "customer_id,date,age\nB,2023-07-01,40"),
    )
    actual = store_df.orderBy("customer_id").toArrow().to_pydict()
    assert (actual["attributes_extras"], actual["age"]) == (
        [make_extra_cells(*cells), []],
        [None, 40],
    )


def test_lines_with_missing_or_invalid_dates_are_quarantined_once(build_store, lake):
    body = "customer_id,date,age\nA,2023.07.01,1\nB,soon,2\nB,,3\nB,2023-07-15,4\nB,2020-01-01,5"
    for _ in range(2):
        build_store(("attributes", body))
    quarantined_df = lake.quarantine("feature_lines").read()
    assert collect_sorted(quarantined_df, "reason") == [
        ("missing",),
        ("not_month_start",),
        ("unreadable",),
    ]
    assert collect_sorted(lake.features.read(), "customer_id", "age") == [
        ("A", 1),
        ("B", None),
    ]


@pytest.mark.parametrize(
    ("query", "source"),
    [
        (queries.feature_store_any_schema, UPLOADS_TABLE),
        (queries.feature_store_from_branches, MONTHLY_UPLOADS_TABLE),
    ],
)
def test_feature_store_from_uploads_left_joins_each_label_to_one_matching_line(
    spark, odd_dir, query, source
):
    store_df = query(spark, odd_dir)
    layers = Layers(spark, odd_dir)
    labels_df = layers.feature_store(keep=[])
    assert bag(store_df, *labels_df.columns) == bag(labels_df)

    normalized_body = regexp_replace(
        "body", r"(\d{4})[-./](\d\d?)[-./](\d\d?)", "$1-$2-$3"
    )
    click_sums_df = features.click_sums(
        features.check_feature_files(
            layers.source(source).withColumn("body", normalized_body)
        )
    )
    columns = "customer_id", "snapshot_date", "click_sum"
    source_rows = {row for row in bag(click_sums_df, *columns) if row[0] is not None}
    source_keys = {row[:2] for row in source_rows}
    assert all(
        row in source_rows if row[:2] in source_keys else row[2] is None
        for row in bag(store_df, *columns)
    )


def test_split_data_lines_matches_csv_reader_on_branch_uploads(spark, data_root):
    files_df = (
        Layers(spark, f"{data_root}/sf0.01")
        .source(MONTHLY_UPLOADS_TABLE)
        .select("file_id", "body")
    )
    expected = Counter(
        (file_id, *(cell or None for cell in cells))
        for file_id, body in files_df.collect()
        for cells in list(
            filter(
                None,
                csv.reader(
                    io.StringIO((body or "").removeprefix("\ufeff"), newline="\n")
                ),
            )
        )[1:]
    )
    assert (
        Counter(
            (row.file_id, *row.cells)
            for row in splitting.split_data_lines(files_df).collect()
        )
        == expected
    )
