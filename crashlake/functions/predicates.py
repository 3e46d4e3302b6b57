"""Row predicates with explicit null handling, where SQL's three-valued logic would silently drop nulls."""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import lit

from crashlake.functions.columns import ColumnOrName, column
from crashlake.functions.parsing import as_number


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Empty input evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def is_present(value: ColumnOrName) -> Column:
    """Match non-null values, including the empty string."""
    return column(value).isNotNull()


def is_at_most(text: ColumnOrName, bound: float) -> Column:
    """Match numeric strings less than or equal to ``bound``. Null and unparseable values do not match."""
    return as_number(text) <= bound


def is_none_of(value: ColumnOrName, excluded: Collection[str]) -> Column:
    """Match values that are not exactly equal to any of ``excluded``. Nulls always match."""
    value = column(value)
    return value.isNull() | ~value.isin(*excluded) if excluded else lit(True)


def matches_selection(
    value: ColumnOrName, choices: Collection[str | None] | None
) -> Column:
    """Build a multi-select filter. An empty selection matches all rows, and a ``None`` choice matches nulls."""
    if not choices:
        return lit(True)
    value = column(value)
    is_selected = value.isin([choice for choice in choices if choice is not None])
    return is_selected | value.isNull() if None in choices else is_selected
