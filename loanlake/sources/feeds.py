"""Schemas and readers for the four monthly feeds.

Values are read as strings and cast later, in the silver layer. Schema inference here would cost an extra
pass over the data, strip leading zeros from ids and let column types drift between deliveries.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loanlake.functions.names import KeyColumn, NameRule
from loanlake.months import MONTH

# Accepted header aliases for the two key columns of a feature feed, in order of preference.
CUSTOMER_KEY = KeyColumn(
    "customer_id", ("Customer_ID", "customer_id", "CustomerId", "customerId")
)
DATE_KEY = KeyColumn(MONTH, ("snapshot_date", "Snapshot_Date", "date", "Date"))

CUSTOMER_MONTH = ("customer_id", MONTH)
LOAN_MONTH = ("loan_id", MONTH)

# Column name patterns that identify numeric features.
CLICK_MEASURES = NameRule(prefixes=("fe_",))
ATTRIBUTE_NUMERIC_RULE = NameRule(endings=("age", "num", "count", "score"))
FINANCIAL_NUMERIC_RULE = NameRule(
    endings=tuple(
        "amount amt income expense spend balance ratio rate limit num count score".split()
    )
)

LOAN_COUNT_COLUMNS = ("tenure", "installment_num")
LOAN_AMOUNT_COLUMNS = ("loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance")

# Standard CSV (quotes are escaped by doubling), with field values preserved exactly.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_COMPLETE_RECORD_PATTERN = r'^(?:(?:"(?:[^"]++|"")*+"|[^",]*+)(?:,|\r?\z))++\z'


@dataclass(frozen=True)
class Feed:
    """A feed definition: short name, source table, declared columns and the rule identifying numeric columns."""

    name: str
    table: str
    columns: tuple[str, ...]
    numeric: NameRule = NameRule()

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} string" for column in self.columns)

    @property
    def date_column(self) -> str:
        """The name of this feed's snapshot date column in a table that combines feeds from different months."""
        return f"{self.name}_date"


LOANS = Feed(
    "loans",
    "loan_daily",
    (
        "loan_id",
        "customer_id",
        "loan_start_date",
        *LOAN_COUNT_COLUMNS,
        *LOAN_AMOUNT_COLUMNS,
        MONTH,
    ),
)
CLICKSTREAM = Feed(
    "clickstream",
    "feature_clickstream",
    ("customer_id", *(f"fe_{number}" for number in range(1, 11)), MONTH),
    CLICK_MEASURES,
)
ATTRIBUTES = Feed(
    "attributes",
    "feature_attributes",
    (
        "customer_id",
        "full_name",
        "age",
        "occupation",
        "dependents_count",
        "stability_score",
        "tax_ref",
        "device_ref",
        "remarks",
        MONTH,
    ),
    ATTRIBUTE_NUMERIC_RULE,
)
FINANCIALS = Feed(
    "financials",
    "feature_financials",
    (
        "customer_id",
        "annual_income",
        "monthly_expense",
        "credit_limit",
        "debt_amt",
        "savings_balance",
        "interest_rate",
        "utilization_ratio",
        "late_payment_count",
        "bureau_score",
        "num_bank_accounts",
        "payment_of_min_amount",
        "credit_mix",
        "loan_types",
        MONTH,
    ),
    FINANCIAL_NUMERIC_RULE,
)

FEATURE_FEEDS = (CLICKSTREAM, ATTRIBUTES, FINANCIALS)
FEEDS = (LOANS, *FEATURE_FEEDS)

# Source tables besides the monthly feeds.
RESTATEMENTS_TABLE = "loan_restatements"
UPLOADS_TABLE = "feed_files"
MONTHLY_UPLOADS_TABLE = "feature_uploads"
RULES_TABLE = "label_rules"
REQUESTS_TABLE = "backfill_requests"

RESTATEMENT_SCHEMA = f"restatement_id bigint, received_at timestamp_ntz, {LOANS.schema}"


def read_csv(
    spark: SparkSession,
    path: str,
    multiline: bool | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Read a CSV file or directory, taking column names from the header.

    A header mismatch between files fails the job rather than misaligning columns.
    Spark cannot split files in multiline mode. If ``multiline`` is not set and the files are large enough to
    split, a quick parallel scan first checks for fields containing line breaks.
    ``infer_types`` is intended for exploring unfamiliar files.
    """
    if multiline is None:
        multiline = not _should_split_files(spark.read.text(path, lineSep="\n"))
    options = {
        **CSV_DIALECT,
        "multiLine": multiline,
        "inferSchema": infer_types,
        "enforceSchema": False,
    }
    return spark.read.options(**options).csv(path)


def read_extract(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a source extract from ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    file_format: str = "csv",
    max_files_per_trigger: int | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Stream files from ``input_dir`` and its subdirectories using the given schema.

    Pass ``multiline=False`` for a CSV feed whose fields never contain line breaks, so Spark can split large files.
    """
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("recursiveFileLookup", True)
    )
    if file_format == "csv":
        reader = reader.options(
            **CSV_DIALECT | {"multiLine": multiline}, enforceSchema=False
        )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(input_dir)


def _should_split_files(lines: DataFrame) -> bool:
    """Return whether splitting yields more partitions than files and every line is a complete record."""
    if lines.rdd.getNumPartitions() <= len(lines.inputFiles()):
        return False
    has_unclosed_quote = lines.value.contains('"') & ~lines.value.rlike(
        _COMPLETE_RECORD_PATTERN
    )
    has_embedded_cr = lines.value.contains("\r") & lines.value.rlike(r"\r(?!\z)")
    return lines.filter(has_unclosed_quote | has_embedded_cr).isEmpty()
