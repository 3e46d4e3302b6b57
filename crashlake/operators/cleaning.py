"""Declarative data cleaning. One rule set produces the clean rows, the rejected rows and each row's outcome."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, when

from crashlake.functions.predicates import all_of
from crashlake.operators.columns import drop_columns, require_columns
from crashlake.operators.conversion import FillValues, ValueType, filled

KEPT = "kept"
BAD_VALUE = "bad_value"
QUARANTINE_REASON_COLUMN = "quarantine_reason"


@dataclass(frozen=True)
class RowFilter:
    """Keeps rows whose ``column`` satisfies the ``keeps`` predicate. Other rows are reported under ``outcome``."""

    outcome: str
    column: str
    keeps: Callable[[Column], Column]


@dataclass(frozen=True)
class CleaningRules:
    """Drop columns, fill nulls, filter rows and convert types, in that order and without a shuffle.

    Columns without a rule pass through unchanged. A row that passes the filters but fails type conversion
    is rejected rather than silently dropped: see ``rejected``.
    """

    drop: tuple[str, ...]
    fills: FillValues
    types: Mapping[str, ValueType]
    filters: tuple[RowFilter, ...] = ()
    dropped_must_exist: bool = True

    @property
    def columns(self) -> list[str]:
        """The columns that the rules fill, filter by or convert."""
        return list(
            dict.fromkeys(
                [
                    *self.fills,
                    *self.types,
                    *(row_filter.column for row_filter in self.filters),
                ]
            )
        )

    def check_columns(self, raw_df: DataFrame) -> None:
        """Raise ``SchemaError`` if ``raw_df`` is missing a column that the rules require."""
        require_columns(
            raw_df,
            [*self.columns, *self.drop] if self.dropped_must_exist else self.columns,
        )

    def passes_filters(self) -> Column:
        """Return a predicate matching raw rows that pass every filter."""
        return all_of(map(self._passes, self.filters))

    def convertible(self) -> dict[str, Column]:
        """Map each strictly typed column to a predicate that checks whether its value converts after null filling."""
        return {
            name: value_type.accepts(filled(name, self.fills))
            for name, value_type in self.types.items()
            if value_type.strict
        }

    def is_kept(self) -> Column:
        """Return a predicate matching raw rows that pass every filter and conversion check."""
        return self.passes_filters() & all_of(self.convertible().values())

    def outcome(self) -> Column:
        """Label each raw row with the outcome of the first filter it fails, otherwise ``bad_value`` or ``kept``."""
        outcome = when(all_of(self.convertible().values()), KEPT).otherwise(BAD_VALUE)
        for row_filter in reversed(self.filters):
            outcome = when(self._passes(row_filter), outcome).otherwise(
                row_filter.outcome
            )
        return outcome

    @property
    def outcomes(self) -> list[str]:
        """All possible values of ``outcome``."""
        return [
            *dict.fromkeys(row_filter.outcome for row_filter in self.filters),
            BAD_VALUE,
            KEPT,
        ]

    def clean_value(self, name: str) -> Column:
        """Fill nulls in a raw column and convert its type. Values that fail conversion become null."""
        value = filled(name, self.fills)
        return self.types[name].parse(value) if name in self.types else value

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Return the valid rows with nulls filled and types converted. Supports batch and streaming input."""
        self.check_columns(raw_df)
        return self.converted(raw_df.filter(self.is_kept()))

    def converted(self, raw_df: DataFrame) -> DataFrame:
        """Convert all rows to the clean table's schema, regardless of their outcome."""
        clean_columns = {
            name: self.clean_value(name) for name in {**self.fills, **self.types}
        }
        return drop_columns(
            raw_df.withColumns(clean_columns),
            self.drop,
            must_exist=self.dropped_must_exist,
        )

    def rejected(self, raw_df: DataFrame) -> DataFrame:
        """Return the full raw rows that pass the filters but fail conversion, with a column listing every failure."""
        self.check_columns(raw_df)
        rejected_df = raw_df.filter(
            ~all_of(self.convertible().values()) & self.passes_filters()
        )
        return rejected_df.withColumn(QUARANTINE_REASON_COLUMN, self.reason())

    def reason(self) -> Column:
        """Build a message listing every conversion that a raw row fails."""
        checks = self.convertible().items()
        return concat_ws(
            "; ",
            *(
                when(~is_valid, f"{name} is no {self.types[name].name}")
                for name, is_valid in checks
            ),
        )

    def _passes(self, row_filter: RowFilter) -> Column:
        return row_filter.keeps(filled(row_filter.column, self.fills))
