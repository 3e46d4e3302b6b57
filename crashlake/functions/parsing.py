"""Parse the portal's strings into integers, doubles and timestamps.

Spark's casts are too permissive (they accept ``12d``, ``Infinity``, tabs and bare dates), so each parser first
validates its input against a regex. Invalid input returns null.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl, nullif, substring, trim, upper, when

from crashlake.functions.columns import ColumnOrName, column

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\z"

# The portal's sentinel value for a missing number.
MISSING_NUMBER = "NaN"


def as_integer(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer, allowing an optional sign and surrounding spaces. ``30.0`` is rejected."""
    text = column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def as_number(text: ColumnOrName) -> Column:
    """Parse a finite double, allowing an optional decimal point and exponent."""
    text = column(text)
    # Modulo infinity preserves finite values and turns overflow into NaN without parsing twice. Adding
    # zero normalises -0.0 to 0.0, so that equal numbers also print and hash identically.
    return when(
        text.rlike(_NUMBER_PATTERN),
        nanvl(text.try_cast("double") % math.inf + 0.0, lit(None)),
    )


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS`` with up to six fractional digits as ``timestamp_ntz``."""
    text = column(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_year_month(text: ColumnOrName) -> Column:
    """Extract ``YYYY-MM`` from a valid timestamp string."""
    return when(parse_timestamp(text).isNotNull(), substring(column(text), 1, 7))


def normalise_name(text: ColumnOrName) -> Column:
    """Trim and uppercase a free-text name, returning null if the result is empty."""
    return nullif(upper(trim(column(text))), lit(""))
