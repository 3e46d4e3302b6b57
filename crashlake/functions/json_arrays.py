"""Strict parsing of strings that must contain exactly one JSON array of objects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    concat,
    flatten,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    map_keys,
    map_values,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from crashlake.functions.columns import ColumnOrName, column

GENERIC_RECORD_TYPE = MapType(StringType(), StringType())

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def parse_records(
    text: ColumnOrName, record_type: DataType = GENERIC_RECORD_TYPE
) -> Column:
    """Parse a JSON array of objects, returning null unless the entire string is one valid array of objects.

    ``from_json`` stops after the first value and would accept trailing content after ``[...]``. To detect this,
    the input is wrapped with two sentinel keys derived from its own hash, and is valid only if the parsed
    result has exactly those two keys.
    """
    text = column(text)
    text_hash = xxhash64(text).cast("string")
    start_key = concat(lit("open "), text_hash)
    end_key = concat(lit("close "), text_hash)
    wrapped_json = concat(
        lit('{"page":{"'), start_key, lit('":'), text, lit(',"'), end_key, lit('":[]}}')
    )
    schema = (
        StructType()
        .add("page", MapType(StringType(), ArrayType(record_type)))
        .add("damaged", "string")
    )

    def extract_records(parsed: Column) -> Column:
        records = get(map_values(parsed["page"]), 0)
        is_valid = parsed["damaged"].isNull() & (
            map_keys(parsed["page"]) == array(start_key, end_key)
        )
        return when(is_valid & forall(records, isnotnull), records)

    # Passing the parsed value to a lambda keeps the optimizer from repeating the parse for each use.
    return get(
        transform(
            array(from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)),
            extract_records,
        ),
        0,
    )


def count_records(text: ColumnOrName) -> Column:
    """Count the records in a JSON array without materializing their values. Invalid input returns null."""
    return array_size(parse_records(text, StructType()))


def parse_record_keys(text: ColumnOrName) -> Column:
    """Return the distinct keys across the objects in a JSON array, or null if the input is invalid."""
    return distinct_keys(parse_records(text))


def distinct_keys(records: ColumnOrName) -> Column:
    """Return the distinct keys across an array of parsed records."""
    return array_distinct(flatten(transform(records, map_keys)))
