"""Type inference and schema drift detection for uploaded files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    bit_and,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    when,
)

from loanlake.functions.dates import iso_date
from loanlake.functions.numbers import DECIMAL_NUMBER
from loanlake.sources.feeds import FEATURE_FEEDS, FEEDS, LOANS
from loanlake.uploads.splitting import split_data_lines, lower_header, with_header

# Candidate types, narrowest first, mapped to their flags in a cell's compatible-type bitmask.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8}


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest compatible type and count the non-null values for each column of each file."""
    join_keys = ["file_id", "index"]
    columns = with_header(files).select(
        "file_id", "feed", posexplode("header").alias("index", "column_name")
    )
    # Use an outer explode: otherwise Spark infers a non-empty array filter and splits every line twice.
    column_stats = (
        split_data_lines(files.select("file_id", "body"))
        .select("file_id", posexplode_outer("cells").alias("index", "cell"))
        .filter(col("cell").isNotNull())
        .groupBy(*join_keys)
        .agg(
            count("*").alias("value_count"),
            bit_and(_compatible_type_mask(col("cell"))).alias("fits"),
        )
    )
    compatible_types = [
        when(col("fits").bitwiseAND(bit) > 0, name) for name, bit in _TYPE_BITS.items()
    ]
    return columns.join(column_stats, join_keys, "left").select(
        "file_id",
        (col("index") + 1).alias("column_index"),
        "feed",
        "column_name",
        coalesce(*compatible_types, lit("string")).alias("inferred_type"),
        coalesce("value_count", lit(0)).alias("value_count"),
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Report each file's missing, extra and reordered columns, and extras that collide with another feature feed."""
    declared_columns = coalesce(
        *(when(col("feed") == feed.name, lit(list(feed.columns))) for feed in FEEDS)
    )
    feature_names = lit(
        sorted({name for feed in FEATURE_FEEDS for name in feed.columns})
    )
    extra = array_except("names", "declared")

    def format_names(names: Column) -> Column:
        return array_join(sort_array(names), ",")

    colliding = when(col("feed") == LOANS.name, "").otherwise(
        format_names(array_intersect(extra, feature_names))
    )
    return (
        with_header(files.filter(col("feed").isin([feed.name for feed in FEEDS])))
        .withColumns({"names": lower_header(), "declared": declared_columns})
        .select(
            "file_id",
            "feed",
            format_names(array_except("declared", "names")).alias("missing_columns"),
            format_names(extra).alias("extra_columns"),
            colliding.alias("colliding_columns"),
            (
                array_intersect("names", "declared")
                != array_intersect("declared", "names")
            ).alias("reordered"),
        )
    )


def _compatible_type_mask(cell: Column) -> Column:
    int_bit, bigint_bit, double_bit, date_bit = _TYPE_BITS.values()
    integer_value = cell.try_cast("bigint")
    integer_mask = (
        when(
            integer_value.between(-(2**31), 2**31 - 1),
            int_bit | bigint_bit | double_bit,
        )
        .when(integer_value.isNotNull(), bigint_bit | double_bit)
        .otherwise(double_bit)
    )
    return (
        when(cell.rlike(r"^[+-]?\d++\z"), integer_mask)
        .when(cell.rlike(rf"^[ \t]*+{DECIMAL_NUMBER}[ \t]*+\z"), double_bit)
        .when(iso_date(cell).isNotNull(), date_bit)
        .otherwise(0)
    )
