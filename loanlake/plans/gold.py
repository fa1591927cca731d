"""Gold: loan default labels, and the feature store that joins each customer's features to them."""

from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, lit, try_divide

from loanlake.functions.delinquency import bad_flag
from loanlake.functions.names import SchemaError, find_column, named, require_columns
from loanlake.functions.numbers import strict_sum
from loanlake.months import MONTH
from loanlake.operators.dedup import first_row_per_key
from loanlake.operators.joins import lookup_join, source_partition
from loanlake.policy import LABEL_NAME_FORMAT, STANDARD_RULE, LabelRule
from loanlake.sources.feeds import CLICK_MEASURES, CLICKSTREAM, CUSTOMER_MONTH, Feed

LABEL_SCHEMA = "loan_id string, customer_id string, label int, label_def string, snapshot_date date"
LABEL_COLUMNS = ("label", "label_def")
DERIVED_COLUMNS = ("click_sum", "income_per_click")

# When deduplicating a customer's labels within a month, prefer the smallest loan id, then the highest label.
LABEL_DEDUP_ORDER = ("loan_id", "-label")


def labels(loans: DataFrame, rule: LabelRule = STANDARD_RULE) -> DataFrame:
    """Label each silver loan row at the rule's month on book: 1 if it is bad under the rule, else 0.

    If the loans have been corrected, each label includes the ``restatement_id`` of its row.
    """
    return _label_loans(
        loans.filter(col("mob") == rule.mob), lit(rule.dpd), lit(rule.name)
    )


def rule_definitions(rules: DataFrame) -> DataFrame:
    """Return the distinct ``min_dpd`` and ``label_mob`` pairs in ``rules``, each with its ``label_def``."""
    name = format_string(LABEL_NAME_FORMAT, "min_dpd", "label_mob")
    return rules.select("min_dpd", "label_mob").distinct().withColumn("label_def", name)


def labels_for_rules(loans: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute labels for every distinct rule in ``rules`` in one pass over the loans."""
    definitions = rule_definitions(rules).withColumnRenamed("label_mob", "mob")
    loans_with_rules = lookup_join(loans, definitions, ["mob"], source_partition())
    return _label_loans(loans_with_rules, col("min_dpd"), col("label_def"))


def customer_labels(loan_labels: DataFrame) -> DataFrame:
    """Deduplicate labels to one per customer and month. Null ids are treated as one customer."""
    rows = _cast_keys(loan_labels).select(*CUSTOMER_MONTH, *LABEL_COLUMNS, "loan_id")
    return first_row_per_key(
        rows, CUSTOMER_MONTH, LABEL_DEDUP_ORDER, keep=LABEL_COLUMNS
    )


def check_unique_column_names(columns_by_feed: Mapping[Feed, Iterable[str]]) -> None:
    """Raise ``SchemaError`` if non-key column names would collide in the feature store."""
    sources_by_column = defaultdict(
        list, {name: ["feature store"] for name in LABEL_COLUMNS + DERIVED_COLUMNS}
    )
    for feed, names in columns_by_feed.items():
        for name in names:
            if name.lower() not in CUSTOMER_MONTH:
                sources_by_column[name.lower()].append(feed.name)
    if collisions := [
        f"{name} ({', '.join(feeds)})"
        for name, feeds in sources_by_column.items()
        if len(feeds) > 1
    ]:
        raise SchemaError(
            f"columns would collide in the feature store: {'; '.join(collisions)}"
        )


def with_click_sum(rows: DataFrame, among: Iterable[str] | None = None) -> DataFrame:
    """Add ``click_sum``, the sum of the click measures in ``among`` (default: all columns), if there are any."""
    measures = CLICK_MEASURES.pick(rows.columns if among is None else among)
    if not measures:
        return rows
    return rows.withColumn("click_sum", strict_sum(map(named, measures)).cast("double"))


def with_income_per_click(rows: DataFrame) -> DataFrame:
    """Add ``income_per_click`` if both input columns exist. It is null when ``click_sum`` is 0."""
    income_col = find_column(rows.columns, "annual_income")
    if income_col is None or "click_sum" not in rows.columns:
        return rows
    return rows.withColumn(
        "income_per_click", try_divide(col(income_col).try_cast("double"), "click_sum")
    )


def attach_features(loan_labels: DataFrame, tables: Iterable[DataFrame]) -> DataFrame:
    """Left-join feature tables, each unique per customer and month, to the customer labels.

    Labels are deduplicated first. All joins are then one-to-one on the same join key, so no
    customer can skew them and they share one partitioning.
    """
    joined = customer_labels(loan_labels)
    for table in tables:
        joined = joined.join(_cast_keys(table), list(CUSTOMER_MONTH), "left")
    return with_income_per_click(joined)


def feature_store(
    loan_labels: DataFrame, silver: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Build one row per labelled customer and month, with that same month's features.

    Features are observed at label time, so they suit monitoring. A model that scores applications
    needs :func:`loanlake.features.application.build_application_features` instead.
    """
    check_unique_column_names({feed: table.columns for feed, table in silver.items()})
    tables = (
        with_click_sum(table) if feed == CLICKSTREAM else table
        for feed, table in silver.items()
    )
    return attach_features(loan_labels, tables)


def _label_loans(loans: DataFrame, min_dpd: Column, name: Column) -> DataFrame:
    label = bad_flag(min_dpd).alias("label")
    lineage_cols = [column for column in loans.columns if column == "restatement_id"]
    return loans.select(
        "loan_id", "customer_id", label, name.alias("label_def"), MONTH, *lineage_cols
    )


def _cast_keys(rows: DataFrame) -> DataFrame:
    key_casts = {
        "customer_id": col("customer_id").cast("string"),
        MONTH: col(MONTH).try_cast("date"),
    }
    return require_columns(rows, CUSTOMER_MONTH).withColumns(key_casts)
