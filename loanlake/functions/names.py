"""Column name resolution for feeds whose headers are not under our control."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    expr,
    get,
    lit,
    lower,
    transform,
)


class SchemaError(ValueError):
    """Raised when a table's schema is incompatible with the requested operation."""


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return a reference to the column with this literal name."""
    return expr(quoted(name))


def find_column(columns: Iterable[str], name: str) -> str | None:
    """Return the first case-insensitive match for ``name`` in ``columns``, or None."""
    return next((column for column in columns if column.lower() == name.lower()), None)


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rename the ``required`` columns to their declared casing, raising ``SchemaError`` if any is missing."""
    resolved = {name: find_column(df.columns, name) for name in required}
    if missing := [name for name, column in resolved.items() if column is None]:
        raise SchemaError(f"missing columns: {', '.join(missing)}")
    renames = {column: name for name, column in resolved.items() if column != name}
    return df.withColumnsRenamed(renames) if renames else df


@dataclass(frozen=True)
class NameRule:
    """Selects columns by name prefix (case-sensitive) or suffix (case-insensitive)."""

    prefixes: tuple[str, ...] = ()
    endings: tuple[str, ...] = ()

    def pick(self, columns: Iterable[str]) -> list[str]:
        return [
            c
            for c in columns
            if c.startswith(self.prefixes) or c.lower().endswith(self.endings)
        ]

    def matches(self, name: Column) -> Column:
        """Apply the rule to names stored as column values, such as the header cells of uploaded files."""
        patterns = [rf"^\Q{prefix}\E" for prefix in self.prefixes]
        patterns += [rf"(?i:\Q{suffix}\E)\z" for suffix in self.endings]
        return (
            coalesce(name.rlike("|".join(patterns)), lit(False))
            if patterns
            else lit(False)
        )


@dataclass(frozen=True)
class KeyColumn:
    """A key column and its header aliases. Falls back to a case-insensitive name match if no alias is present."""

    name: str
    aliases: tuple[str, ...]

    def resolve(self, columns: Sequence[str]) -> str:
        resolved = next(
            (alias for alias in self.aliases if alias in columns),
            find_column(columns, self.name),
        )
        if resolved is None:
            raise SchemaError(f"no {self.name} column among: {', '.join(columns)}")
        return resolved

    def position(self, header: Column) -> Column:
        """Return the key's 1-based position in an array of header names, or null if it is absent."""
        positions = [array_position(header, alias) for alias in self.aliases]
        positions.append(array_position(transform(header, lower), self.name))
        return get(array_remove(array(*positions), 0), 0).cast("int")
