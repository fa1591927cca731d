"""Arrears reports: ageing, top overdue customers, delinquency episodes and collection rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    trunc,
    try_divide,
    when,
)

from loanlake.functions.numbers import to_cents, total_cents
from loanlake.months import MONTH
from loanlake.portfolio.panel import (
    loan_history_window,
    build_loan_panel,
    next_month_value,
    previous_month_value,
)

ALL_BUCKETS = "all"


def compute_ageing(loans: DataFrame) -> DataFrame:
    """Aggregate loan counts, customer counts and amounts by month and delinquency bucket, with monthly totals."""
    all_buckets_balance = when(col("bucket") == ALL_BUCKETS, col("balance_total"))
    month_balance = F.max(all_buckets_balance).over(Window.partitionBy(MONTH))
    return (
        build_loan_panel(loans, ["customer_id", "overdue_amt", "balance"])
        .withColumns({name: to_cents(col(name)) for name in ("balance", "overdue_amt")})
        .withColumn("bucket", explode(array("bucket", lit(ALL_BUCKETS))))
        .groupBy(MONTH, "bucket")
        .agg(
            count("*").alias("loan_count"),
            count_distinct("customer_id").alias("customer_count"),
            total_cents(col("balance")).alias("balance_total"),
            total_cents(col("overdue_amt")).alias("overdue_total"),
        )
        .withColumn(
            "balance_share",
            try_divide(col("balance_total").cast("double"), month_balance),
        )
    )


def top_overdue(loans: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each month's ``top_n`` customers by total overdue amount across all their loans.

    Spark applies the rank limit in every task before the shuffle, so no task sorts a whole month.
    """
    rank_window = Window.partitionBy(MONTH).orderBy(
        desc("overdue_total"), "customer_id"
    )
    return (
        build_loan_panel(loans, ["customer_id", "overdue_amt"])
        .filter(col("customer_id").isNotNull() & (col("overdue_amt") > 0))
        .groupBy(MONTH, "customer_id")
        .agg(
            total_cents(to_cents(col("overdue_amt"))).alias("overdue_total"),
            count("*").alias("loan_count"),
            F.max("dpd").alias("worst_dpd"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            MONTH, "place", "customer_id", "overdue_total", "loan_count", "worst_dpd"
        )
    )


def find_arrears_episodes(loans: DataFrame) -> DataFrame:
    """Find each loan's episodes of consecutive months in arrears, with their duration, severity and cure status."""
    # Gaps and islands: the month minus its row number is constant across consecutive months.
    episode_key = add_months(MONTH, -row_number().over(loan_history_window()))
    return (
        build_loan_panel(loans, ["overdue_amt"])
        .withColumn("settled", next_month_value("overdue_amt") <= 0)
        .filter(col("overdue_amt") > 0)
        .withColumn("episode", episode_key)
        .groupBy("loan_id", "episode")
        .agg(
            F.min(MONTH).alias("first_month"),
            F.max(MONTH).alias("last_month"),
            count("*").cast("int").alias("month_count"),
            F.max("dpd").alias("worst_dpd"),
            F.max("overdue_amt").alias("peak_overdue"),
            (count_if("settled") > 0).alias("cured"),
        )
        .drop("episode")
    )


def collection_rates(loans: DataFrame) -> DataFrame:
    """Compute billed and paid totals and the collection rate by month and opening (previous month's) bucket.

    A loan with no row in the previous month is ``new`` if it has just originated, and otherwise ``unobserved``:
    its history has a gap or predates the table. A rate above 1 means that arrears are being repaid.
    """
    is_new_loan = coalesce(
        trunc("loan_start_date", "month") == col(MONTH), col("mob") == 0
    )
    opening_bucket = coalesce(
        previous_month_value("bucket"), when(is_new_loan, "new"), lit("unobserved")
    )
    return (
        build_loan_panel(loans, ["loan_start_date", "mob", "due_amt", "paid_amt"])
        .withColumn("opening_bucket", opening_bucket)
        .groupBy(MONTH, "opening_bucket")
        .agg(
            count("*").alias("loan_count"),
            total_cents(to_cents(col("due_amt"))).alias("billed_total"),
            total_cents(to_cents(col("paid_amt"))).alias("paid_total"),
        )
        .withColumn(
            "collection_rate",
            try_divide(col("paid_total").cast("double"), "billed_total"),
        )
    )
