"""Validate and parse uploaded loan files against the declared schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_size,
    col,
    concat,
    lit,
    transform,
    when,
)

from loanlake.functions.dates import normalized_date
from loanlake.months import MONTH
from loanlake.plans.silver import enforce_loan_schema
from loanlake.sources.feeds import LOANS
from loanlake.uploads.splitting import (
    filter_accepted_files,
    cell_at,
    split_data_lines,
    lower_header,
    with_header,
)


def check_loan_files(files: DataFrame) -> DataFrame:
    """Validate loan file headers, adding declared column ``positions`` and a rejection ``reason`` if invalid."""
    declared_columns = lit(list(LOANS.columns))
    missing = array_except(declared_columns, "names")
    error_msg = concat(lit("missing columns: "), array_join(missing, ","))
    return (
        with_header(files.filter(col("feed") == LOANS.name))
        .withColumn("names", lower_header())
        .withColumn(
            "positions",
            transform(declared_columns, lambda name: array_position("names", name)),
        )
        .withColumn(
            "reason",
            when(col("header").isNull(), "no header").when(
                array_size(missing) > 0, error_msg
            ),
        )
    )


def parse_loan_lines(checked: DataFrame) -> DataFrame:
    """Parse accepted files into one typed row per data line, ``well_formed`` if its cell count matches the header."""
    files = filter_accepted_files(checked).select(
        "file_id", "positions", array_size("header").alias("width"), "body"
    )
    raw_loans = split_data_lines(files).select(
        "file_id",
        *(
            cell_at(col("positions")[index]).alias(name)
            for index, name in enumerate(LOANS.columns)
        ),
        (array_size("cells") == col("width")).alias("well_formed"),
    )
    return enforce_loan_schema(raw_loans.withColumn(MONTH, normalized_date(col(MONTH))))
