"""End-to-end CLI tests, from CSV ingestion to reports."""

from functools import partial

import pytest

from loanlake import cli
from loanlake.catalog import QUERIES
from loanlake.models.scorecard import Scorecard, Term, scorecard_path
from loanlake.sources.feeds import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LOANS
from loanlake.sources.lake import Lake
from tests.rows import (
    AUGUST,
    JULY,
    clickstream_row,
    feature,
    collect_sorted,
    loan_row,
    restatement_row,
    make_restatements_df,
    table,
    write_csv,
)


def run(lake: Lake, command: str, *arguments: str) -> None:
    cli.run(lake.spark, cli.parse_args([command, f"--lake={lake.root}", *arguments]))


@pytest.fixture
def folders(tmp_path) -> dict[str, str]:
    feeds = {
        LOANS: [
            loan_row("L1", overdue_amt=100),
            loan_row("L2", AUGUST, customer_id="C2"),
            loan_row("L3", "never"),
        ],
        CLICKSTREAM: [clickstream_row()],
        ATTRIBUTES: [feature(age=30, remarks="two\nlines")],
        FINANCIALS: [feature(annual_income=500)],
    }
    for feed, rows in feeds.items():
        write_csv(tmp_path / feed.name / "feed.csv", feed, rows)
    return {feed.name: str(tmp_path / feed.name) for feed in feeds}


@pytest.fixture
def feed_options(folders) -> list[str]:
    return [f"--{name}={folder}" for name, folder in folders.items()]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["land-snapshot"], "required: --snapshot-date"),
        (["land-snapshot", "--snapshot-date=01/07/2023"], "expected a date"),
        (["land-snapshot", "--snapshot-date=2023-07-15"], "first day"),
        (
            ["backfill-labels", "--start=2024-01-01", "--end=2023-01-01"],
            "no month lies between",
        ),
    ],
)
def test_rejects_invalid_dates_before_execution(tmp_path, capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main([*arguments, f"--lake={tmp_path}", "--loans=loans.csv"])
    assert complaint in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_help_describes_each_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["report", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in QUERIES.items()
    )


def test_label_commands(spark, tmp_path, lake, feed_options):
    loans_option = feed_options[0]
    run_command = partial(run, lake)
    run_command(
        "land-snapshot", loans_option, "--single-line", "--snapshot-date=2023-8-1"
    )
    run_command("silver-month", "--snapshot-date=2023-08-01")
    assert (
        collect_sorted(lake.raw_loans.read(), "loan_id")
        == collect_sorted(lake.loans.read(), "loan_id")
        == [("L2",)]
    )

    run_command("backfill-labels", loans_option, "--end=2023-12-01", "--resume")
    run_command("label-month", "--snapshot-date=2023-07-01", "--dpd=60")
    assert collect_sorted(lake.labels.read(), "label", "label_def") == [
        (0, "30dpd_6mob"),
        (0, "60dpd_6mob"),
    ]

    table(spark, "min_dpd int, label_mob int", [(1, 6)]).write.parquet(
        f"{tmp_path}/rules"
    )
    run_command("labels-by-rule", f"--rules={tmp_path}/rules")
    assert collect_sorted(lake.labels_by_rule.read(), "loan_id", "label") == [
        ("L1", 1),
        ("L2", 0),
    ]

    make_restatements_df(
        spark, restatement_row(1, 1, loan_row("L2", AUGUST, overdue_amt=100))
    ).write.parquet(f"{tmp_path}/messages")
    restatements_option = f"--restatements={tmp_path}/messages"
    run_command("stream-restatements", restatements_option)
    run_command("apply-restatements", restatements_option)
    run_command(
        "rerun-month", loans_option, restatements_option, "--snapshot-date=2023-08-01"
    )
    assert collect_sorted(lake.label_changes.read(), "loan_id", "change_type") == [
        ("L2", "flipped")
    ]

    run_command("record-labels", loans_option)
    run_command("record-restatements", restatements_option)
    run_command(
        "labels-as-of", "--moment=2023-08-31T23:59", f"--output={tmp_path}/then"
    )
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/then"), "loan_id", "label"
    ) == [("L1", 1), ("L2", 0)]

    run_command(
        "report", "bad_rate_by_mob", "--start=2023-08-01", f"--output={tmp_path}/curve"
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/curve")) == [(6, 1, 1, 1.0)]


def test_feature_commands_read_external_label_store(
    spark, tmp_path, lake, feed_options, capsys
):
    external_lake = Lake(spark, str(tmp_path / "elsewhere"))
    run_command = partial(run, lake)
    store_option = f"--label-store={external_lake.labels.path}"
    run(external_lake, "backfill-labels", feed_options[0])
    run_command(
        "backfill-features",
        *feed_options,
        store_option,
        "--single-line",
        "loans",
        "clickstream",
    )
    run_command("feature-month", store_option, "--snapshot-date=2023-07-01")
    run_command("catch-up-features", store_option)
    assert collect_sorted(
        lake.features.read(), "snapshot_date", "income_per_click"
    ) == [(JULY, 50), (AUGUST, None)]

    run_command("update-serving")
    assert collect_sorted(lake.latest_features.read(), "customer_id", "age") == [
        ("C1", 30)
    ]
    run_command("quarantine-rejects", *feed_options)
    assert collect_sorted(lake.quarantine("bronze").read(), "feed", "raw_date") == [
        ("loans", "never")
    ]
    run_command("report", "attribute_history")
    assert "2023-07-01" in capsys.readouterr().out

    upload = (1, "attributes", "branch.csv", "CustomerId,Date,pet_count\nC2,2023/8/1,3")
    table(
        spark, "file_id int, feed string, file_name string, body string", [upload]
    ).write.parquet(f"{tmp_path}/files")
    run(external_lake, "backfill-uploads", f"--uploads={tmp_path}/files")
    extras_df = external_lake.features.read().selectExpr(
        "customer_id", "inline(attributes_extras)"
    )
    assert collect_sorted(extras_df) == [("C2", "pet_count", "3", 3)]


def test_stream_commands(lake, folders, feed_options):
    run_command = partial(run, lake)
    loans_option = f"--inbox={folders['loans']}"
    run_command("stream-bronze", "attributes", f"--inbox={folders['attributes']}")
    run_command("stream-silver", "financials", f"--inbox={folders['financials']}")
    run_command("stream-labels", loans_option, "--single-line", "--buckets=2")
    run_command("stream-bad-rates", loans_option)
    run_command("stream-watchlist", loans_option)
    run_command("stream-features", *feed_options)
    sinks = [
        lake.bronze(ATTRIBUTES),
        lake.silver(FINANCIALS),
        lake.bad_rates,
        lake.watchlist,
    ]
    assert [sink.read().count() for sink in [*sinks, lake.labels, lake.features]] == [
        1,
        1,
        1,
        1,
        2,
        2,
    ]


def test_loan_is_scored_after_stream_retracts_its_label(spark, tmp_path, lake, folders):
    run_command = partial(run, lake)
    model_dir = f"{tmp_path}/model"
    retraction = restatement_row(
        1, 1, loan_row("L1", installment_num=0, loan_start_date=JULY)
    )
    make_restatements_df(spark, retraction).write.parquet(f"{tmp_path}/messages")
    run_command(
        "stream-corrected-labels",
        f"--inbox={folders['loans']}",
        f"--restatements={tmp_path}/messages",
    )
    run_command("stream-silver", "financials", f"--inbox={folders['financials']}")
    Scorecard((Term("annual_income", 400.0, 100.0, 1.0),), -1.0).save(
        spark, scorecard_path(model_dir)
    )
    run_command(
        "score-loans", f"--model={model_dir}", f"--predictions={tmp_path}/scores"
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/scores/predictions")) == [
        ("L1", "C1", JULY, 0, 0.5)
    ]
