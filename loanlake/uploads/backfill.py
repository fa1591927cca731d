"""Feature backfill from uploaded files, whose schemas are unknown until their headers are read.

A feed's declared columns become table columns. All other cells are stored in a ``<feed>_extras`` array,
so unexpected columns cannot fail the job or widen the table schemas, regardless of their number or names.
"""

import logging
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_contains,
    array_intersect,
    array_position,
    array_size,
    col,
    concat,
    explode,
    get_json_object,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from loanlake.functions.numbers import clean_number
from loanlake.functions.text import clean_text
from loanlake.jobs.steps import select_labelled_months
from loanlake.months import ALL_MONTHS, MONTH, Day, Months, resolve_months, make_period
from loanlake.parallel import run_concurrently
from loanlake.plans import bronze, gold, silver
from loanlake.sources.feeds import CLICKSTREAM, CUSTOMER_MONTH, FEATURE_FEEDS, Feed
from loanlake.sources.lake import Lake
from loanlake.sources.tables import MonthlyTable, RowCounts
from loanlake.uploads.features import (
    check_feature_files,
    line_click_sum,
    measure_positions,
    value_columns,
)
from loanlake.uploads.splitting import (
    filter_accepted_files,
    cell_at,
    split_data_lines,
    lower_header,
    quarantine_rejected,
)

log = logging.getLogger(__name__)


def backfill_features_from_uploads(
    files_df: DataFrame,
    labels: MonthlyTable,
    lake: Lake,
    start: Day | None = None,
    end: Day | None = None,
) -> RowCounts:
    """Build bronze, silver and the feature store from every cell of the uploaded files.

    Dates are parsed as in the feature backfill. Files missing either key column, and lines not dated on the first of
    a month, are quarantined. ``click_sum`` sums the measure columns of a row's source file and is present only if
    at least one file has a measure; ``income_per_click`` also requires an income column.
    """
    validated_df = check_feature_files(files_df)
    period = make_period(start, end)
    accepted_df = filter_accepted_files(validated_df)
    lines = {
        feed: feed_lines(accepted_df, feed, columns)
        for feed, columns in get_uploaded_columns(accepted_df).items()
    }
    bronze_dfs = {
        feed: bronze.normalized(df.drop("file_id"), feed, period)
        for feed, df in lines.items()
    }
    months = resolve_months(period, *bronze_dfs.values())

    tasks = [
        partial(_write_bronze_and_silver, df, feed, lake, months)
        for feed, df in bronze_dfs.items()
    ]
    tasks += [
        partial(quarantine_rejected, validated_df, lake, "feature_files"),
        partial(_quarantine_undated, lines, lake),
    ]
    run_concurrently(lake.spark, tasks)

    labelled_months, labels_df = select_labelled_months(labels, months)
    silver_dfs = [lake.silver(feed).read(labelled_months) for feed in FEATURE_FEEDS]
    return lake.features.replace_months(
        gold.attach_features(labels_df, silver_dfs), labelled_months
    )


def get_uploaded_columns(accepted_df: DataFrame) -> dict[Feed, list[str]]:
    """Return each feed's declared value columns found in any file (ignoring case), plus ``click_sum`` if any has a measure."""
    declared_columns = sorted(
        {name for feed in FEATURE_FEEDS for name in feed.columns} - set(CUSTOMER_MONTH)
    )
    click_sum_name = when(
        (col("feed") == CLICKSTREAM.name) & (array_size(measure_positions()) > 0),
        "click_sum",
    )
    column_names = array_append(
        array_intersect(lit(declared_columns), lower_header()), click_sum_name
    )
    uploaded = set(
        map(
            tuple,
            accepted_df.select("feed", explode(column_names)).distinct().collect(),
        )
    )
    return {
        feed: [
            name
            for name in (*feed.columns, "click_sum")
            if (feed.name, name) in uploaded
        ]
        for feed in FEATURE_FEEDS
    }


def feed_lines(accepted_df: DataFrame, feed: Feed, columns: list[str]) -> DataFrame:
    """Parse a feed's files into one row per line, with ``file_id``, the raw keys, ``columns`` and the extras.

    Duplicate headers resolve to the leftmost column, and missing columns are null. The extras hold the line's other
    non-empty cells, each with its header as ``name``, which is null for cells beyond the end of the header.
    """
    declared_columns = [name for name in columns if name != "click_sum"]
    positions = transform(
        lit(declared_columns).cast("array<string>"),
        lambda name: array_position("names", name),
    )
    undeclared_columns = F.filter(
        value_columns(), lambda column: ~array_contains("positions", column["position"])
    )
    files_df = (
        accepted_df.filter(col("feed") == feed.name)
        .withColumn("names", lower_header())
        .withColumn("positions", positions)
        .withColumns(
            {
                "undeclared": undeclared_columns,
                "measures": measure_positions(),
                "width": array_size("header"),
            }
        )
        .drop("names", "header")
    )

    def build_extra(name: Column, text: Column) -> Column:
        return when(text.isNotNull(), struct(name.alias("name"), text.alias("text")))

    named_extras = transform(
        "undeclared",
        lambda column: build_extra(column["column_name"], cell_at(column["position"])),
    )
    overflow_cells = F.slice("cells", col("width") + 1, array_size("cells"))
    extras = concat(
        named_extras,
        transform(
            overflow_cells, lambda text: build_extra(lit(None).cast("string"), text)
        ),
    )
    value_exprs = {
        name: cell_at(col("positions")[index])
        for index, name in enumerate(declared_columns)
    }
    value_exprs["click_sum"] = line_click_sum(col("measures"))
    return split_data_lines(files_df).select(
        "file_id",
        cell_at(col("id_position")).alias("customer_id"),
        *(value_exprs[name].alias(name) for name in columns),
        array_compact(extras).alias(extras_column(feed)),
        cell_at(col("date_position")).alias(MONTH),
    )


def extras_column(feed: Feed) -> str:
    return f"{feed.name}_extras"


def _write_bronze_and_silver(
    landed: DataFrame, feed: Feed, lake: Lake, months: Months
) -> None:
    """Write both layers. Silver extras are sorted, with cleaned ``text`` and a ``number`` if the name marks them numeric."""

    def clean_extra(extra: Column) -> Column:
        number = clean_number(when(feed.numeric.matches(extra["name"]), extra["text"]))
        return struct(
            extra["name"].alias("name"),
            clean_text(extra["text"]).alias("text"),
            number.alias("number"),
        )

    lake.bronze(feed).replace_months(landed, months)
    extras_name = extras_column(feed)
    df = (
        lake.bronze(feed)
        .read(months)
        .withColumn(extras_name, sort_array(transform(extras_name, clean_extra)))
    )
    lake.silver(feed).replace_months(silver.features(df, feed), months)


def _quarantine_undated(lines: dict[Feed, DataFrame], lake: Lake) -> None:
    rejected_df = reduce(
        DataFrame.union,
        (bronze.rejects(df, feed, ALL_MONTHS) for feed, df in lines.items()),
    )
    file_id = get_json_object("record", "$.file_id").cast("bigint")
    quarantine = lake.quarantine("feature_lines")
    if row_count := quarantine.append_new(
        rejected_df.select(file_id.alias("file_id"), "*"), "file_id"
    ):
        log.warning(
            "%d uploaded lines are not dated on the first day of a month; see %s",
            row_count,
            quarantine.path,
        )
