"""Imputation of missing annual incomes by log-log regression on expenses and credit limits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    exp,
    lit,
    log,
    try_divide,
    var_pop,
    when,
)

from loanlake.sources.feeds import CUSTOMER_MONTH
from loanlake.sources.storage import checkpoint

INCOME_COLUMNS = ("annual_income", "monthly_expense", "credit_limit")

# Predictors whose squared correlation is this close to 1 are collinear up to floating-point error.
_COLLINEARITY_TOLERANCE = 1e-12


def impute_incomes(financials: DataFrame) -> DataFrame:
    """Return ``income_filled`` for every row: the reported income, or an estimate if it is missing.

    No value is imputed if a predictor is not positive or if least squares has no unique solution.
    The fit needs only means and covariances, which are computed in a single aggregation.
    """
    df = checkpoint(financials.select(*CUSTOMER_MONTH, *INCOME_COLUMNS))
    log_income, log_expense, log_limit = (log(name) for name in INCOME_COLUMNS)

    var_expense = var_pop(log_expense)
    var_limit = var_pop(log_limit)
    cov_expense_limit = covar_pop(log_expense, log_limit)
    cov_income_expense = covar_pop(log_income, log_expense)
    cov_income_limit = covar_pop(log_income, log_limit)
    determinant = var_expense * var_limit - cov_expense_limit * cov_expense_limit
    predictors_vary = (F.min(log_expense) < F.max(log_expense)) & (
        F.min(log_limit) < F.max(log_limit)
    )
    safe_determinant = when(
        predictors_vary
        & (determinant > _COLLINEARITY_TOLERANCE * var_expense * var_limit),
        determinant,
    )
    expense_weight = try_divide(
        var_limit * cov_income_expense - cov_expense_limit * cov_income_limit,
        safe_determinant,
    )
    limit_weight = try_divide(
        var_expense * cov_income_limit - cov_expense_limit * cov_income_expense,
        safe_determinant,
    )
    coefs = (
        df.filter((log_income + log_expense + log_limit).isNotNull())
        .agg(
            expense_weight.alias("expense"),
            limit_weight.alias("limit"),
            (
                avg(log_income)
                - expense_weight * avg(log_expense)
                - limit_weight * avg(log_limit)
            ).alias("intercept"),
        )
        .first()
    )

    estimate = exp(
        log_expense * lit(coefs.expense)
        + log_limit * lit(coefs.limit)
        + lit(coefs.intercept)
    )
    return df.select(
        *CUSTOMER_MONTH,
        coalesce("annual_income", estimate).alias("income_filled"),
        (col("annual_income").isNull() & estimate.isNotNull()).alias("is_estimated"),
    )
