"""Helpers for referencing columns safely. Names come from the portal and may contain dots, spaces or backticks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

ColumnOrName = Column | str

# By default, JSON serialization truncates timestamps to milliseconds.
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def quoted(name: str) -> str:
    """Quote ``name`` with backticks so that Spark treats it as a literal identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Convert a literal column name to a Column, or return an existing Column unchanged."""
    return col(quoted(value)) if isinstance(value, str) else value


def named_struct(**fields: ColumnOrName) -> Column:
    """Build a struct from the given fields, preserving their order."""
    return struct(*(column(value).alias(name) for name, value in fields.items()))


def string_schema(column_names: Iterable[str]) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in column_names])


def fingerprint(column_names: Iterable[str]) -> Column:
    """Compute a null-safe, 32-byte SHA-256 hash of the given columns."""
    return unhex(
        sha2(
            to_json(struct(*map(quoted, column_names)), _MICROSECOND_TIMESTAMP_OPTIONS),
            256,
        )
    )


def serialize_row(column_names: Iterable[str]) -> Column:
    """Serialize columns to one JSON string. In rows where it is left null, it is far cheaper than separate columns."""
    return to_json(
        array(struct(*map(quoted, column_names))), _MICROSECOND_TIMESTAMP_OPTIONS
    )


def deserialize_rows(json_column: str, schema: StructType) -> Column:
    """Expand the output of ``serialize_row`` back into columns. Null input produces no row."""
    return inline(
        from_json(json_column, ArrayType(schema), _MICROSECOND_TIMESTAMP_OPTIONS)
    )
