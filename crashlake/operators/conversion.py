"""Null filling and type conversion for string columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    raise_error,
    when,
)

from crashlake.functions.columns import column
from crashlake.functions.parsing import MISSING_NUMBER, as_integer, as_number
from crashlake.operators.columns import require_columns

FillValues = Mapping[str, str | int]


@dataclass(frozen=True)
class ValueType:
    """A target type, with its string parser, its nullability and whether unparseable input is an error."""

    name: str
    parse: Callable[[Column], Column]
    nullable: bool
    strict: bool = True

    def accepts(self, text: Column) -> Column:
        """Return whether ``text`` is valid input for this type. The result is never null."""
        if not self.strict:
            return lit(True)
        is_parseable = self.parse(text).isNotNull()
        return (
            text.isNull() | (text == MISSING_NUMBER) | is_parseable
            if self.nullable
            else is_parseable
        )


INTEGER = ValueType("integer", as_integer, nullable=False)
NUMBER = ValueType("number", as_number, nullable=True)
LENIENT_NUMBER = ValueType("number", as_number, nullable=True, strict=False)


def filled(name: str, fill_values: FillValues) -> Column:
    """Replace nulls in a string column with its fill value, if any. Numeric fill values are converted to strings."""
    return (
        coalesce(column(name), lit(str(fill_values[name])))
        if name in fill_values
        else column(name)
    )


def fill_nulls(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Replace nulls in string columns with a constant per column. Empty strings are left unchanged."""
    require_columns(df, fill_values)
    return df.withColumns({name: filled(name, fill_values) for name in fill_values})


def convert_or_fail(df: DataFrame, types: Mapping[str, ValueType]) -> DataFrame:
    """Convert the given columns, failing the job on the first invalid value."""
    require_columns(df, types)

    def convert_column(name: str, value_type: ValueType) -> Column:
        text = column(name)
        error = raise_error(_conversion_error_message(name, value_type))
        return when(value_type.accepts(text), value_type.parse(text)).otherwise(error)

    return df.withColumns(
        {name: convert_column(name, value_type) for name, value_type in types.items()}
    )


def convert_or_report(df: DataFrame, types: Mapping[str, ValueType]) -> DataFrame:
    """Convert the given columns in every row. Invalid values become null and are listed in ``conversion_error``."""
    require_columns(df, types)
    errors = (
        when(
            ~value_type.accepts(column(name)),
            _conversion_error_message(name, value_type),
        )
        for name, value_type in types.items()
    )
    validated_df = df.withColumn(
        "conversion_error", nullif(concat_ws("; ", *errors), lit(""))
    )
    return validated_df.withColumns(
        {name: value_type.parse(column(name)) for name, value_type in types.items()}
    )


def _conversion_error_message(name: str, value_type: ValueType) -> Column:
    return concat(
        lit(f"{name} is no {value_type.name}: "), coalesce(column(name), lit("null"))
    )
