"""Parse uploaded feature files with aliased key columns and a variable set of value columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    element_at,
    inline,
    struct,
    transform,
    when,
)

from loanlake.functions.dates import key_date
from loanlake.functions.numbers import array_sum, clean_number
from loanlake.functions.text import clean_text
from loanlake.months import MONTH
from loanlake.sources.feeds import (
    CLICK_MEASURES,
    CLICKSTREAM,
    CUSTOMER_KEY,
    DATE_KEY,
    FEATURE_FEEDS,
)
from loanlake.uploads.splitting import (
    filter_accepted_files,
    cell_at,
    split_data_lines,
    with_header,
)


def check_feature_files(files: DataFrame) -> DataFrame:
    """Validate feature file headers, adding the header, both key positions and a rejection ``reason`` if invalid."""
    header = col("header")
    reason = (
        when(header.isNull(), "no header")
        .when(col("id_position").isNull(), "no customer column")
        .when(col("date_position").isNull(), "no date column")
    )
    return (
        with_header(
            files.filter(col("feed").isin([feed.name for feed in FEATURE_FEEDS]))
        )
        .withColumns(
            {
                "id_position": CUSTOMER_KEY.position(header),
                "date_position": DATE_KEY.position(header),
            }
        )
        .withColumn("reason", reason)
    )


def parse_keyed_lines(files: DataFrame) -> DataFrame:
    """Parse accepted files into data lines with a raw ``customer_id`` and a typed ``snapshot_date``."""
    key_columns = {
        "customer_id": cell_at(col("id_position")),
        MONTH: key_date(cell_at(col("date_position"))),
    }
    return split_data_lines(files).withColumns(key_columns)


def line_keys(checked: DataFrame) -> DataFrame:
    """Return each line's keys and their source column names."""
    key_headers = {
        "id_header": element_at("header", col("id_position")),
        "date_header": element_at("header", col("date_position")),
    }
    lines = parse_keyed_lines(filter_accepted_files(checked).withColumns(key_headers))
    return lines.select("file_id", "feed", "customer_id", MONTH, *key_headers)


def value_columns() -> Column:
    """Return ``position``, ``column_name`` and ``is_numeric`` for every column except the two resolved keys."""

    def describe_column(name: Column, index: Column) -> Column:
        numeric_by_feed = [
            when(col("feed") == feed.name, feed.numeric.matches(name))
            for feed in FEATURE_FEEDS
        ]
        is_numeric = coalesce(*numeric_by_feed).alias("is_numeric")
        return struct(
            (index + 1).alias("position"), name.alias("column_name"), is_numeric
        )

    key_positions = col("id_position"), col("date_position")
    return F.filter(
        transform("header", describe_column),
        lambda column: ~column["position"].isin(*key_positions),
    )


def clean_cells(checked: DataFrame) -> DataFrame:
    """Unpivot to one row per line and non-key column, with cleaned text and, for numeric columns, a number."""
    lines = parse_keyed_lines(
        filter_accepted_files(checked).withColumn("columns", value_columns())
    )
    raw_value = cell_at(col("position"))
    return (
        lines.withColumn("customer_id", clean_text(col("customer_id")))
        .select("file_id", "customer_id", MONTH, "cells", inline("columns"))
        .withColumns(
            {
                "text_value": clean_text(raw_value),
                "number_value": clean_number(when(col("is_numeric"), raw_value)),
            }
        )
        .drop("cells", "position")
    )


def measure_positions() -> Column:
    """Return the 1-based positions of the click measures in a file's header."""
    return array_compact(
        transform(
            "header", lambda name, index: when(CLICK_MEASURES.matches(name), index + 1)
        )
    )


def line_click_sum(positions: Column) -> Column:
    """Sum a line's cells at ``positions``; return null if any is non-numeric or ``positions`` is empty."""
    total = array_sum(
        transform(positions, lambda position: clean_number(cell_at(position)))
    )
    return when(array_size(positions) > 0, total)


def click_sums(checked: DataFrame) -> DataFrame:
    """For each clickstream line, sum the measure columns present in its file."""
    files = (
        filter_accepted_files(checked)
        .filter(col("feed") == CLICKSTREAM.name)
        .withColumn("measures", measure_positions())
    )
    return parse_keyed_lines(files).select(
        "file_id",
        clean_text(col("customer_id")).alias("customer_id"),
        MONTH,
        array_size("measures").alias("measure_count"),
        line_click_sum(col("measures")).alias("click_sum"),
    )
