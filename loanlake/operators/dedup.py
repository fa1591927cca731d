"""Deterministic deduplication: keep one whole row per key, chosen by value rather than input order.

Both operators are aggregations. Partial aggregation reduces each key to one row per task before the
shuffle, so even a key with billions of duplicates causes no skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct

from loanlake.functions.names import quoted


def ranking_struct(columns: Sequence[str], prefer: Sequence[str] = ()) -> Column:
    """Build a struct that sorts by the SQL expressions in ``prefer``, then by ``columns``: ascending, nulls last."""
    sort_exprs = [(expr, f"_prefer{i}") for i, expr in enumerate(prefer)]
    sort_exprs += [(quoted(name), quoted(name)) for name in columns]
    fields = (
        f"isnull({expr}) AS _null{i}, {expr} AS {name}"
        for i, (expr, name) in enumerate(sort_exprs)
    )
    return F.expr(f"struct({', '.join(fields)})")


def get_tiebreak_columns(
    columns: Sequence[str], keys: Sequence[str], keep: Sequence[str] | None
) -> list[str]:
    """Return the non-key columns that determine the ``keep`` values of each key's first row.

    Columns after the last ``keep`` column only break ties between rows with identical output, so they are omitted.
    """
    value_cols = [name for name in columns if name not in keys]
    return (
        value_cols
        if keep is None
        else value_cols[: max(map(value_cols.index, keep), default=-1) + 1]
    )


def first_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    prefer: Sequence[str] = (),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the first row per key, ordered by ``prefer`` and then by the non-key columns in schema order.

    Null keys form their own group. ``keep`` lists the non-key columns to return; columns that cannot affect
    them are neither read nor shuffled.
    """
    tiebreak_cols = get_tiebreak_columns(rows.columns, keys, keep)
    output_cols = [
        quoted(name)
        for name in rows.columns
        if name in keys or keep is None or name in keep
    ]
    if not tiebreak_cols:
        return rows.selectExpr(*output_cols).distinct()
    first_rows = rows.groupBy(*keys).agg(
        F.min(ranking_struct(tiebreak_cols, prefer)).alias("_best")
    )
    return first_rows.selectExpr(*keys, "_best.*").selectExpr(*output_cols)


def latest_row_per_key(
    rows: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``version_cols`` per key. Rows that tie on version must be exact duplicates."""
    fields = ", ".join(quoted(name) for name in rows.columns if name not in keys)
    latest = rows.groupBy(*keys).agg(
        max_by(F.expr(f"struct({fields})"), struct(*version_cols)).alias("_latest")
    )
    return latest.selectExpr(*keys, "_latest.*").selectExpr(*map(quoted, rows.columns))
