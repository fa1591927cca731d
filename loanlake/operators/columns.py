"""Helpers for applying one expression to multiple columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, transform

from loanlake.functions.names import quoted


def map_text_columns(
    df: DataFrame, col_names: Sequence[str], func: Callable[[Column], Column]
) -> DataFrame:
    """Cast each column in ``col_names`` to string and replace it with the result of ``func``.

    The values are packed into one array, so the expression is planned and compiled once regardless of table
    width. Spark cannot prune individual columns from that array, so drop unneeded columns first.
    """
    if not col_names:
        return df
    values = expr(
        "array(" + ", ".join(f"string({quoted(name)})" for name in col_names) + ")"
    )
    mapped_exprs = {
        name: f"_mapped[{index}] AS {quoted(name)}"
        for index, name in enumerate(col_names)
    }
    select_exprs = [mapped_exprs.get(name, quoted(name)) for name in df.columns]
    return df.withColumn("_mapped", transform(values, func)).selectExpr(*select_exprs)
