"""Point-in-time borrower features, computed as of loan origination to prevent target leakage."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    create_map,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    min_by,
    struct,
    when,
)

from loanlake.functions.delinquency import bad_flag, is_bad
from loanlake.functions.names import named
from loanlake.months import MONTH
from loanlake.operators.joins import as_of_join, salted_join
from loanlake.plans import gold
from loanlake.policy import BAD_DPD, STANDARD_RULE, LabelRule
from loanlake.portfolio.panel import build_loan_panel
from loanlake.sources.feeds import CLICKSTREAM, CUSTOMER_MONTH, Feed
from loanlake.sources.storage import checkpoint

ORIGINATION = ("customer_id", "loan_start_date")


def get_labelled_loans(loans: DataFrame, rule: LabelRule = STANDARD_RULE) -> DataFrame:
    """Return each loan's borrower, start date and label from its earliest panel row at the rule's month on book."""
    loan_fields = struct(*ORIGINATION, bad_flag(rule.dpd).alias("label"))
    return (
        build_loan_panel(loans, [*ORIGINATION, "mob"])
        .filter(col("mob") == rule.mob)
        .groupBy("loan_id")
        .agg(min_by(loan_fields, MONTH).alias("facts"))
        .select("loan_id", "facts.*")
    )


def get_unlabelled_loans(
    loans: DataFrame, rule: LabelRule = STANDARD_RULE
) -> DataFrame:
    """Return loans that have no panel row at the rule's month on book, with borrower and start date if known."""
    return (
        build_loan_panel(loans, [*ORIGINATION, "mob"])
        .groupBy("loan_id")
        .agg(
            _first_known_origination(),
            bool_or(col("mob").eqNullSafe(rule.mob)).alias("labelled"),
        )
        .filter(~col("labelled"))
        .select("loan_id", "origin.*")
    )


def rename_feed_date_column(df: DataFrame, feed: Feed) -> DataFrame:
    """Rename a silver feature table's date column to ``feed.date_column`` to avoid name collisions in joins."""
    feature_columns = [named(name) for name in df.columns if name not in CUSTOMER_MONTH]
    return df.select(
        "customer_id", col(MONTH).alias(feed.date_column), *feature_columns
    )


def build_application_features(
    loans: DataFrame, silver: Mapping[Feed, DataFrame], rule: LabelRule = STANDARD_RULE
) -> DataFrame:
    """Join each labelled loan to its borrower's latest row from each feed on or before the loan start date."""
    return join_features_at_origination(get_labelled_loans(loans, rule), silver)


def join_features_at_origination(
    originations: DataFrame, silver: Mapping[Feed, DataFrame]
) -> DataFrame:
    """As-of join each feed to ``originations`` (one row per loan) by borrower, on or before the loan start date."""
    gold.check_unique_column_names({feed: df.columns for feed, df in silver.items()})
    histories = {
        feed.date_column: rename_feed_date_column(
            gold.with_click_sum(df) if feed == CLICKSTREAM else df, feed
        )
        for feed, df in silver.items()
    }
    # Checkpoint the loans: they are expensive to compute and the join reads them twice, first to detect skewed keys.
    joined = as_of_join(
        checkpoint(originations),
        histories,
        "customer_id",
        "loan_start_date",
        col("loan_id"),
    )
    return gold.with_income_per_click(joined)


def prior_loans(loans: DataFrame, min_dpd: int = BAD_DPD) -> DataFrame:
    """For each loan, count the borrower's prior loans and those known to be bad at its origination.

    To avoid a pairwise self-join, loans are converted to dated events and counted per customer and day.
    The running totals are then joined back to each loan on its customer and start date.
    """
    customer_id, start_date = map(col, ORIGINATION)
    originations = checkpoint(
        build_loan_panel(loans, ORIGINATION)
        .groupBy("loan_id")
        .agg(
            _first_known_origination(),
            F.min(when(is_bad(min_dpd), col(MONTH))).alias("first_bad"),
        )
        .filter(col("origin").isNotNull())
        .select("loan_id", "origin.*", "first_bad")
    )

    # A bad loan counts only towards loans that start after it, and only from its first bad snapshot.
    bad_effective_date = when(
        col("first_bad").isNotNull(), greatest("first_bad", date_add(start_date, 1))
    )
    events = create_map(lit("start"), start_date, lit("bad"), bad_effective_date)
    daily_counts = (
        originations.select(customer_id, explode(events).alias("event", "day"))
        .filter(col("day").isNotNull())
        .groupBy(customer_id, "day")
        .agg(
            count_if(col("event") == "start").alias("starts"),
            count_if(col("event") == "bad").alias("bads"),
        )
    )
    cumulative_window = (
        Window.partitionBy(customer_id)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_start_date = F.max(when(col("starts") > 0, col("day"))).over(
        preceding_window
    )
    prior_loan_stats = daily_counts.select(
        customer_id,
        col("day").alias("loan_start_date"),
        (F.sum("starts").over(cumulative_window) - col("starts")).alias("prior_loans"),
        F.sum("bads").over(cumulative_window).alias("prior_bad_loans"),
        datediff("day", previous_start_date).alias("days_since_prior"),
    )
    joined = salted_join(originations, prior_loan_stats, ORIGINATION, col("loan_id"))
    return joined.select("loan_id", *prior_loan_stats.columns)


def _first_known_origination() -> Column:
    """Return the borrower and start date from a loan's earliest row that has both, or null if there is none."""
    month_if_known = when(
        col("customer_id").isNotNull() & col("loan_start_date").isNotNull(), col(MONTH)
    )
    return min_by(struct(*ORIGINATION), month_if_known).alias("origin")
