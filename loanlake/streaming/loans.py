"""Streaming jobs that consume loan snapshots and their restatements."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from loanlake.functions.delinquency import is_bad
from loanlake.functions.text import empty_to_null
from loanlake.jobs.corrections import add_loans, apply_restatements
from loanlake.months import ALL_MONTHS, MONTH, Period, in_months
from loanlake.parallel import run_concurrently
from loanlake.plans import bronze, gold, restatements, silver
from loanlake.policy import BAD_DPD, STANDARD_RULE, LabelRule
from loanlake.portfolio.curves import bad_rate_curve
from loanlake.sources.feeds import LOANS, Feed
from loanlake.sources.lake import Lake
from loanlake.sources.storage import staged
from loanlake.sources.tables import Batch
from loanlake.streaming.control import start, state_on_disk


def stream_bronze(
    source: DataFrame,
    lake: Lake,
    months: Period = ALL_MONTHS,
    every: str | None = None,
    feed: Feed = LOANS,
) -> list[StreamingQuery]:
    """Append each incoming row exactly once to its bronze partition, or to quarantine if it has no valid month."""
    transforms = {
        lake.bronze(feed): bronze.normalized,
        lake.quarantine(f"arriving_{feed.name}"): bronze.rejects,
    }
    for table, transform in transforms.items():
        table.declare(transform(source, feed, months))

    def append_batch(arrived: DataFrame, batch: Batch) -> None:
        dfs_by_table = {
            table: transform(arrived, feed, months)
            for table, transform in transforms.items()
        }
        run_concurrently(
            lake.spark,
            [
                partial(table.append_once, df, batch)
                for table, df in dfs_by_table.items()
            ],
        )

    return [start(source, append_batch, lake, f"bronze_{feed.name}", every)]


def stream_labels(
    source: DataFrame,
    lake: Lake,
    months: Period = ALL_MONTHS,
    every: str | None = None,
    rule: LabelRule = STANDARD_RULE,
) -> list[StreamingQuery]:
    """Append each incoming loan row exactly once to silver and, if at the rule's month on book, to the label store.

    Rows with no valid month are quarantined. Between runs the tables can be corrected or backfilled like any others.
    """
    lake.labels.declare(
        gold.labels(lake.loans.declare(_to_silver_loans(source, months)), rule)
    )
    return [
        start(
            source,
            partial(_add_snapshots, lake, months, rule),
            lake,
            "silver_loans",
            every,
        )
    ]


def stream_corrected_labels(
    source: DataFrame,
    messages: DataFrame,
    lake: Lake,
    months: Period = ALL_MONTHS,
    every: str | None = None,
    rule: LabelRule = STANDARD_RULE,
) -> list[StreamingQuery]:
    """Update silver loans and labels from streams of both snapshots and restatements.

    A restatement replaces the rows for its loan and month regardless of arrival order. The sources are unioned into
    one stream, so there is a single writer. Each batch is partitioned by route, so each step reads only its own rows.
    """
    lake.loans.declare(_to_silver_loans(source, months))
    lake.labels.declare(
        gold.labels(
            lake.loans.declare(restatements.get_latest_corrections(messages, months)),
            rule,
        )
    )
    snapshots_df = source.select(struct("*").alias("snapshot"))
    restatements_df = messages.select(struct("*").alias("message"))

    def process_batch(arrived: DataFrame, batch: Batch) -> None:
        def select_snapshots(*routes: str) -> DataFrame:
            return arrived.filter(col("route").isin(*routes)).select("snapshot.*")

        # Apply restatements first, as their merge would otherwise rewrite the newly appended snapshots.
        apply_restatements(
            arrived.filter(col("route") == "message").select("message.*"),
            lake,
            months,
            rule,
        )
        _add_snapshots(
            lake,
            months,
            rule,
            select_snapshots("judged", "unjudged"),
            batch,
            select_snapshots("judged"),
            select_snapshots("rejected"),
        )

    routed_df = _route_records(
        snapshots_df.unionByName(restatements_df, allowMissingColumns=True),
        months,
        rule,
    )
    return [
        start(
            routed_df,
            process_batch,
            lake,
            "corrected_labels",
            every,
            target=lake.loans,
            split_by="route",
        )
    ]


def stream_restatements(
    messages: DataFrame,
    lake: Lake,
    months: Period = ALL_MONTHS,
    every: str | None = None,
    rule: LabelRule = STANDARD_RULE,
) -> list[StreamingQuery]:
    """Merge each micro-batch of restatements into the loan and label tables. Replaying a batch is idempotent."""
    lake.loans.declare(restatements.get_latest_corrections(messages, months))
    return [
        start(
            messages,
            lambda df, _: apply_restatements(df, lake, months, rule),
            lake,
            "restatements",
            every,
        )
    ]


def stream_bad_rates(
    source: DataFrame, lake: Lake, months: Period = ALL_MONTHS, every: str | None = None
) -> list[StreamingQuery]:
    """Overwrite the full bad-rate curve after each micro-batch. The state holds two counters per month on book."""
    curve_df = lake.bad_rates.declare(bad_rate_curve(_to_silver_loans(source, months)))
    return [
        start(
            curve_df,
            lambda df, _: lake.bad_rates.overwrite(df),
            lake,
            "bad_rates",
            every,
            "complete",
        )
    ]


def stream_watchlist(
    source: DataFrame,
    lake: Lake,
    months: Period = ALL_MONTHS,
    every: str | None = None,
    min_dpd: int = BAD_DPD,
) -> list[StreamingQuery]:
    """Maintain one row per loan that has ever reached ``min_dpd``. Each micro-batch upserts only the changed loans.

    The state holds four values per loan, including good loans: a late delinquent row can put any loan on the watchlist.
    """
    watchlist_df = (
        _to_silver_loans(source, months)
        .dropna(subset=["loan_id", "dpd"])
        .groupBy("loan_id")
        .agg(
            F.min(when(is_bad(min_dpd), col(MONTH))).alias("first_bad_date"),
            F.max("dpd").alias("worst_dpd"),
            F.max(
                struct(col(MONTH).alias("latest_date"), col("dpd").alias("latest_dpd"))
            ).alias("latest"),
        )
        .filter(col("worst_dpd") >= min_dpd)
        .select("loan_id", "first_bad_date", "worst_dpd", "latest.*")
        .withColumn("still_bad", col("latest_dpd") >= min_dpd)
    )

    def upsert(batch_df: DataFrame, _: Batch) -> None:
        lake.watchlist.recover()
        with staged(
            batch_df.join(
                lake.watchlist.rows_of(batch_df.select("loan_id")),
                batch_df.columns,
                "anti",
            )
        ) as changed_df:
            lake.watchlist.merge(changed_df.select("loan_id"), lambda _: changed_df)

    with state_on_disk(source.sparkSession):
        return [
            start(
                lake.watchlist.declare(watchlist_df),
                upsert,
                lake,
                "watchlist",
                every,
                "update",
            )
        ]


def _to_silver_loans(source: DataFrame, months: Period) -> DataFrame:
    return silver.loans(bronze.raw_loans(source, months))


def _route_records(records_df: DataFrame, months: Period, rule: LabelRule) -> DataFrame:
    """Tag each message or snapshot with its ``route``, and add the silver key columns to snapshots."""
    normalized_df = bronze.normalize_column_names(
        records_df.select(struct("*").alias("_arrival"), "snapshot.*"), LOANS
    )
    dated_df = normalized_df.withColumn(MONTH, bronze.raw_month(months)).withColumn(
        MONTH, when(in_months(months), col(MONTH))
    )
    route = (
        when(col("_arrival.message").isNotNull(), "message")
        .when(col(MONTH).isNull(), "rejected")
        .when(silver.loan_casts()["installment_num"] == rule.mob, "judged")
        .otherwise("unjudged")
    )
    loan_id = empty_to_null(col("loan_id").cast("string"))
    return dated_df.select(
        "_arrival.*", loan_id.alias("loan_id"), MONTH, route.alias("route")
    )


def _add_snapshots(
    lake: Lake,
    months: Period,
    rule: LabelRule,
    arrived: DataFrame,
    batch: Batch,
    judged: DataFrame | None = None,
    rejected: DataFrame | None = None,
) -> None:
    """Append ``arrived`` to silver. The label (``judged``) and quarantine (``rejected``) inputs default to it."""
    judged, rejected = (arrived if df is None else df for df in (judged, rejected))
    append_loans = partial(
        add_loans,
        _to_silver_loans(arrived, months),
        lake,
        batch,
        rule,
        _to_silver_loans(judged, months),
    )
    append_rejects = partial(
        lake.quarantine("arriving_loans_raw").append_once,
        bronze.raw_rejects(rejected, months),
        batch,
    )
    run_concurrently(lake.spark, [append_loans, append_rejects])
