"""Roll rates between delinquency buckets, delinquency forecasts and provisions."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
)

from loanlake.functions.delinquency import BUCKETS, is_bad
from loanlake.functions.numbers import array_sum, to_cents, total_cents
from loanlake.months import MONTH, shift_month
from loanlake.policy import DEFAULTED_DPD
from loanlake.portfolio.panel import build_loan_panel, next_month_value

EXIT = "exit"
STATES = (*BUCKETS, EXIT)


def roll_rates(loans: DataFrame, last_month: date) -> DataFrame:
    """Compute transition rates between delinquency buckets for each month before ``last_month``."""
    bucket_total = F.sum("loan_count").over(Window.partitionBy(MONTH, "from_bucket"))
    return (
        _count_transitions(loans)
        .filter(col(MONTH) < last_month)
        .withColumn("roll_rate", col("loan_count") / bucket_total)
    )


def forecast(loans: DataFrame, last_month: date, horizon: int = 12) -> DataFrame:
    """Forecast loan counts per state for up to ``horizon`` months, starting from the ``last_month`` portfolio.

    Uses a Markov chain with the roll rates of all earlier months. A state with no observed transitions is
    absorbing. A single pass yields both the transition counts and the initial counts, as one row per state.
    """
    is_observed = col(MONTH) < last_month
    counts = struct(
        _count_loans_where(col(MONTH) == last_month).alias("opening"),
        array(
            *(
                _count_loans_where(is_observed & (col("to_bucket") == state))
                for state in STATES
            )
        ).alias("moved"),
    )
    counts_by_state = map_from_entries(collect_list(struct("from_bucket", "counts")))
    initial_counts = _map_states(
        lambda state: coalesce(col("seen")[state]["opening"], lit(0.0))
    )
    projections = aggregate(
        array_repeat(lit(0), horizon),
        array(initial_counts),
        lambda acc, _: array_append(
            acc, _apply_transitions(element_at(acc, -1), col("seen"))
        ),
    )
    projection_by_state = map_from_arrays(lit(list(STATES)), "book")
    return (
        _count_transitions(loans)
        .groupBy("from_bucket")
        .agg(counts.alias("counts"))
        .agg(counts_by_state.alias("seen"))
        .select(posexplode(projections).alias("months_ahead", "book"))
        .select(
            "months_ahead",
            explode(projection_by_state).alias("bucket", "expected_loans"),
        )
    )


def provisions(
    loans: DataFrame, last_month: date, horizon: int = 12, min_dpd: int = DEFAULTED_DPD
) -> DataFrame:
    """Estimate how much of each bucket's ``last_month`` balance will be in default within ``horizon`` months.

    A bucket's default rate is the share of its loan-months that reached ``min_dpd`` in that month or within
    the horizon. Only months whose horizon has fully elapsed are counted.
    """
    # Descending order makes this a running minimum, which Spark computes in a single pass.
    descending_window = Window.partitionBy("loan_id").orderBy(desc(MONTH))
    next_default = F.min(when(is_bad(min_dpd), col(MONTH))).over(descending_window)
    is_observed = col(MONTH) <= shift_month(last_month, -horizon)
    is_open = col(MONTH) == last_month
    default_count = count_if(
        is_observed & (col("next_default") <= add_months(MONTH, horizon))
    )
    return (
        build_loan_panel(loans, ["balance"])
        .withColumn("next_default", next_default)
        .groupBy("bucket")
        .agg(
            count_if(is_observed).alias("observed_count"),
            try_divide(default_count, count_if(is_observed)).alias("default_rate"),
            count_if(is_open).alias("open_loans"),
            total_cents(to_cents(when(is_open, col("balance")))).alias("open_balance"),
        )
        .withColumn(
            "expected_default_balance", col("default_rate") * col("open_balance")
        )
    )


def _count_transitions(loans: DataFrame) -> DataFrame:
    return (
        build_loan_panel(loans, keep=[])
        .withColumns(
            {
                "from_bucket": col("bucket"),
                "to_bucket": coalesce(next_month_value("bucket"), lit(EXIT)),
            }
        )
        .groupBy(MONTH, "from_bucket", "to_bucket")
        .agg(count("*").alias("loan_count"))
    )


def _count_loans_where(condition: Column) -> Column:
    return F.sum(when(condition, col("loan_count")).otherwise(0)).cast("double")


def _map_states(func: Callable[..., Column]) -> Column:
    return transform(lit(list(STATES)), func)


def _apply_transitions(loan_counts: Column, transitions: Column) -> Column:
    """Advance the per-state ``loan_counts`` by one month using the observed ``transitions`` from each state."""

    def transition_prob(source: Column, target: Column, target_index: Column) -> Column:
        outflows = transitions[source]["moved"]
        return coalesce(
            try_divide(outflows[target_index], array_sum(outflows)),
            (source == target).cast("double"),
        )

    def expected_count(target: Column, target_index: Column) -> Column:
        return array_sum(
            _map_states(
                lambda source, i: loan_counts[i]
                * transition_prob(source, target, target_index)
            )
        )

    return _map_states(expected_count)
