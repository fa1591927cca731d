"""Parse uploaded CSV file bodies into a header, lines and cells.

Spark's CSV reader requires the same header for all files and does not expose per-line cell counts, so uploads
are parsed with string and array functions instead.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from loanlake.functions.text import empty_to_null
from loanlake.sources.lake import Lake

log = logging.getLogger(__name__)

CHUNK_LINES = 1_000

_QUOTED = r'"(?:[^"]++|"")*+"'
_CELL_AND_COMMA = rf"({_QUOTED}|[^,]*+),"
_BYTE_ORDER_MARK = r"^\x{FEFF}"
_LINE_END = r"\r?\n"

# Line breaks inside a fully quoted cell do not end the line. Any other quotes are treated as literal text.
_LINE = rf'(?:[^"\r\n]++|(?<![^,\n\x{{FEFF}}]){_QUOTED}(?![^,\r\n])|"|\r(?!\n))++'
_FIRST_LINE = rf"{_BYTE_ORDER_MARK}?+(?:{_LINE_END})*+({_LINE})?"


def split_cells(line: Column) -> Column:
    """Split a line into unquoted cells, preserving whitespace and converting empty cells to null."""

    def unquote(cell: Column) -> Column:
        unescaped = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
        return when(cell.rlike(rf"^{_QUOTED}\z"), unescaped).otherwise(cell)

    raw_cells = regexp_extract_all(concat(line, lit(",")), lit(_CELL_AND_COMMA))
    cells = when(line.contains('"'), transform(raw_cells, unquote)).otherwise(
        split(line, ",")
    )
    return transform(cells, empty_to_null)


def with_header(files: DataFrame) -> DataFrame:
    """Add a ``header`` array parsed from each file's first non-empty line, or null if there is none."""
    # The generator blocks predicate pushdown, which would inline the whole split into every header filter.
    header = explode(array(split_cells(empty_to_null(col("first_line")))))
    return (
        files.withColumn("first_line", regexp_extract("body", _FIRST_LINE, 1))
        .withColumn("header", header)
        .drop("first_line")
    )


def split_data_lines(files: DataFrame, lines_per_chunk: int = CHUNK_LINES) -> DataFrame:
    """Explode files into one row per non-empty data line, replacing ``body`` with the line's ``cells``.

    Bodies are chunked on line boundaries and repartitioned before parsing, so that a single large upload is
    distributed across tasks. Per-file metadata, such as column positions, is shuffled only once per chunk.
    """
    data_text = regexp_replace("body", _FIRST_LINE, "")
    chunks = regexp_extract_all(
        data_text, lit(rf"(?:{_LINE}(?:{_LINE_END})*+){{1,{lines_per_chunk}}}+"), 0
    )
    metadata_columns = [name for name in files.columns if name != "body"]
    return (
        files.select(*metadata_columns, posexplode(chunks).alias("chunk", "text"))
        .repartition("file_id", "chunk")
        .select(
            *metadata_columns,
            explode(regexp_extract_all("text", lit(_LINE), 0)).alias("line"),
        )
        .select(*metadata_columns, split_cells(col("line")).alias("cells"))
    )


def cell_at(position: Column) -> Column:
    """Return the cell at a 1-based position, or null if the position is null or out of bounds."""
    return get("cells", position - 1)


def lower_header() -> Column:
    """Return the lowercased header, or an empty array if the file has no header."""
    return coalesce(transform("header", lower), array().cast("array<string>"))


def filter_accepted_files(checked: DataFrame) -> DataFrame:
    """Return the files that passed header validation, dropping the ``reason`` column."""
    return checked.filter(col("reason").isNull()).drop("reason")


def quarantine_rejected(checked: DataFrame, lake: Lake, name: str) -> int:
    """Idempotently append rejected files and their ``reason`` to a quarantine table; return the number added."""
    rejected = checked.select("file_id", "feed", "file_name", "reason", "body").dropna(
        subset="reason"
    )
    table = lake.quarantine(name)
    if added_count := table.append_new(rejected, "file_id"):
        log.warning("%d files were rejected; see %s", added_count, table.path)
    return added_count
