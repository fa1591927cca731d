"""Skew-resistant joins between a large table and a smaller lookup table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    last,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from loanlake.functions.names import named, quoted

# Target rows per salt bucket, and the maximum number of buckets for one skewed key.
ROWS_PER_SALT_BUCKET = 10_000
MAX_SALT_BUCKETS = 10_000

# Only the most frequent keys are salted. Any other holds under 1 / MAX_SKEWED_KEYS of the rows and joins unsalted.
MAX_SKEWED_KEYS = 10_000

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
ROW_OVERHEAD_BYTES = 80

# Maximum number of 64-bit words in a Bloom filter table. With 8 million keys, the false positive rate is 0.5%.
BLOOM_WORDS = 1 << 21

# The filter passes through the driver, so scale it down for fewer keys. About four keys per word gives the same rate.
KEY_BYTES_PER_BLOOM_WORD = 512
MIN_BLOOM_WORDS = 1 << 12

# Optional column in a table of keys that holds an upper bound on each key's row count. It is not part of the key.
KEY_ROW_COUNT_COLUMN = "_key_rows"

_PIECE = "_piece"
_PIECES = "_pieces"
_ROWS = "_rows"


@dataclass(frozen=True)
class SizedDataFrame:
    """A DataFrame with its precomputed :func:`estimate_row_bytes` total, which avoids a job to measure it."""

    rows: DataFrame
    size: int


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: Column,
    how: str = "inner",
    rows_per_piece: int = ROWS_PER_SALT_BUCKET,
    counted_in: str | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the skewed keys of ``rows``.

    ``row_id`` distributes a key's rows across its salt buckets and must be deterministic across task retries.
    Only the lookup rows of skewed keys are replicated. If a lookup column already holds each key's row
    count, pass its name as ``counted_in`` to save a scan of ``rows``.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join would return the copies made of lookup rows")
    counts = lookup.select(*keys, col(counted_in).alias(_ROWS)) if counted_in else None
    with_salt_count = _make_salt_count_transform(rows, keys, rows_per_piece, counts)
    salted_rows = (
        with_salt_count(rows).withColumn(_PIECE, _row_salt(row_id)).drop(_PIECES)
    )
    replicated_lookup = (
        with_salt_count(lookup).withColumn(_PIECE, explode(_all_salts())).drop(_PIECES)
    )
    return salted_rows.join(replicated_lookup, [*keys, _PIECE], how).drop(_PIECE)


def estimate_row_bytes(columns: Sequence[str]) -> Column:
    """Estimate the memory used by a row of flat ``columns`` on the build side of a join."""
    concatenated = concat_ws("", *(named(name).cast("string") for name in columns))
    return octet_length(concatenated) + (ROW_OVERHEAD_BYTES + 16 * len(columns))


def estimate_table_bytes(rows: DataFrame | SizedDataFrame) -> int:
    """Estimate the memory used by a flat table as the build side of a join. Runs a job unless the size is known."""
    if isinstance(rows, SizedDataFrame):
        return rows.size
    return rows.agg(F.sum(estimate_row_bytes(rows.columns))).first()[0] or 0


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: Column,
    how: str = "inner",
    lookup_bytes: int | None = None,
    counted_in: str | None = None,
) -> DataFrame:
    """Join to a lookup table, using a broadcast join if it is small enough and a salted join otherwise.

    The lookup is measured first, unless ``lookup_bytes`` provides a known upper bound on its size.
    """
    size = estimate_table_bytes(lookup) if lookup_bytes is None else lookup_bytes
    if size <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, row_id, how, counted_in=counted_in)


def sparse_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Perform a :func:`lookup_join` for wide, file-backed ``rows``, most of which have no match.

    If the lookup is too large to broadcast, only the rows that pass a Bloom filter of its keys are shuffled.
    ``key`` must have the same type in both tables.
    """
    size = estimate_table_bytes(lookup)
    if size <= MAX_BROADCAST_BYTES:
        return lookup_join(rows, lookup, [key], source_partition(), how, size)
    candidates, unmatched = _split_by_bloom_filter(rows, lookup, key, size)
    joined = lookup_join(candidates, lookup, [key], source_partition(), how, size)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "anti")
        else joined
    )


def source_partition() -> Column:
    """Return the partition id as a ``row_id`` that suits exact duplicates and ignores order within a partition."""
    return spark_partition_id()


def filter_by_keys(
    rows: DataFrame, keys: DataFrame | SizedDataFrame, how: str
) -> DataFrame:
    """Return the ``rows`` whose key is (``"semi"``) or is not (``"anti"``) in ``keys``; see :func:`split_by_keys`."""
    return split_by_keys(rows, keys)[("semi", "anti").index(how)]


def bloom_filter_by_keys(rows: DataFrame, keys: DataFrame, key_bytes: int) -> DataFrame:
    """Filter ``rows`` to ``keys`` plus false positives, without a shuffle. ``key_bytes`` is the keys' measured size."""
    return _split_by_bloom_filter(*_with_key_struct(rows, keys), "_key", key_bytes)[
        0
    ].drop("_key")


def split_by_keys(
    rows: DataFrame,
    keys: DataFrame | SizedDataFrame,
    repartition: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> tuple[DataFrame, DataFrame]:
    """Split file-backed ``rows`` into ``(matched, unmatched)`` by a null-safe match against the distinct ``keys``.

    Keys too large to broadcast are first matched through a Bloom filter of bounded size, and only the rows that
    pass it are shuffled. ``repartition`` is applied to the false positives; other unmatched rows keep their partitions.
    If ``keys`` has ``KEY_ROW_COUNT_COLUMN``, ``rows`` is not scanned to detect skewed keys.
    """
    keyed_rows, lookup = _with_key_struct(
        rows, keys.rows if isinstance(keys, SizedDataFrame) else keys
    )
    size = estimate_table_bytes(keys)
    counted_in = (
        KEY_ROW_COUNT_COLUMN if KEY_ROW_COUNT_COLUMN in lookup.columns else None
    )

    def join_exact(candidates: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            candidates, lookup, ["_key"], source_partition(), how, size, counted_in
        ).drop("_key")

    if size <= MAX_BROADCAST_BYTES:
        return join_exact(keyed_rows, "semi"), join_exact(keyed_rows, "anti")
    candidates, unmatched = _split_by_bloom_filter(keyed_rows, lookup, "_key", size)
    return join_exact(candidates, "semi"), unmatched.drop("_key").unionByName(
        repartition(join_exact(candidates, "anti"))
    )


def as_of_join(
    rows: DataFrame,
    histories: Mapping[str, DataFrame],
    key: str,
    as_of_col: str,
    row_id: Column,
    rows_per_piece: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Join each row to the latest record for its ``key`` in each history table, as of the date in ``as_of_col``.

    ``histories`` maps each history table's date column name to the table, which has one row per key
    and date. Instead of pairing rows, all tables are unioned and each history's latest record is
    forward-filled over a window per key, so any number of histories costs a single shuffle. Skewed keys
    are salted as in :func:`salted_join`.
    """
    struct_cols = [f"_history{i}" for i in range(len(histories))]
    events = rows.select(
        key,
        col(as_of_col).alias("_day"),
        row_id.alias("_row_id"),
        struct("*").alias("_row"),
    )
    for struct_col, (date_col, history) in zip(struct_cols, histories.items()):
        values = struct(
            *(quoted(name) for name in history.columns if name != key)
        ).alias(struct_col)
        history_events = history.select(
            key, col(date_col).alias("_day"), values
        ).dropna(subset=[key, "_day"])
        events = events.unionByName(history_events, allowMissingColumns=True)

    is_left_row = col("_row").isNotNull()
    salts = when(is_left_row, array(_row_salt(col("_row_id")))).otherwise(_all_salts())
    window = (
        Window.partitionBy(key, _PIECE)
        .orderBy("_day", is_left_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        events.transform(_make_salt_count_transform(rows, [key], rows_per_piece))
        .withColumn(_PIECE, explode(salts))
        .select(
            "_row",
            *(
                last(name, ignorenulls=True).over(window).alias(name)
                for name in struct_cols
            ),
        )
        .filter(is_left_row)
        .select(*(f"{name}.*" for name in ("_row", *struct_cols)))
    )


def _with_key_struct(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add the join key to ``rows`` as a single ``_key`` struct, and convert ``keys`` to the same form."""
    key_cols = [name for name in keys.columns if name != KEY_ROW_COUNT_COLUMN]
    key = struct(
        *(named(name).cast(rows.schema[name].dataType).alias(name) for name in key_cols)
    ).alias("_key")
    return rows.select("*", key), keys.select(
        key, *(name for name in keys.columns if name == KEY_ROW_COUNT_COLUMN)
    )


def _split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str, key_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches on ``key``. Each key sets four bits of one word."""
    num_words = min(
        max(key_bytes // KEY_BYTES_PER_BLOOM_WORD, MIN_BLOOM_WORDS), BLOOM_WORDS
    )
    word_index = pmod(xxhash64(key), lit(num_words))
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
            for shift in (40, 46, 52, 58)
        )
    )
    bloom = keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    probed = rows.withColumn("_word", word_index).join(
        broadcast(bloom), "_word", "left"
    )
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(may_match).drop("_word", "_bits"), probed.filter(
        ~may_match
    ).drop("_word", "_bits")


def _make_salt_count_transform(
    rows: DataFrame,
    keys: Sequence[str],
    rows_per_piece: int,
    counts: DataFrame | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that adds each key's salt bucket count to a table, based on its frequency in ``rows``.

    Skewed keys are broadcast as 64-bit hashes, so the broadcast is at most ``MAX_SKEWED_KEYS`` fixed-width
    rows regardless of the data. A hash collision with a skewed key only causes unnecessary salting.
    """
    # Spark rejects a cast to a struct with a non-nullable field unless the source field is also non-nullable.
    nullable_schema = rows.schema.toNullable()
    key_hash = xxhash64(*(col(key).cast(nullable_schema[key].dataType) for key in keys))
    if counts is None:
        counts = rows.groupBy(key_hash.alias("_key_hash")).agg(count("*").alias(_ROWS))
    else:
        counts = counts.withColumn("_key_hash", key_hash)
    skewed_keys = (
        counts.select("_key_hash", ceil(col(_ROWS) / rows_per_piece).alias(_PIECES))
        .filter(col(_PIECES) > 1)
        .orderBy(desc(_PIECES), "_key_hash")
        .limit(MAX_SKEWED_KEYS)
    )

    def with_salt_count(table: DataFrame) -> DataFrame:
        joined = table.withColumn("_key_hash", key_hash).join(
            broadcast(skewed_keys), "_key_hash", "left"
        )
        return joined.withColumn(
            _PIECES, least(coalesce(_PIECES, lit(1)), lit(MAX_SALT_BUCKETS))
        ).drop("_key_hash")

    return with_salt_count


def _row_salt(row_id: Column) -> Column:
    return pmod(xxhash64(row_id), _PIECES)


def _all_salts() -> Column:
    return sequence(lit(0), col(_PIECES) - 1)
