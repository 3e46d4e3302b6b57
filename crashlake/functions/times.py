"""Arithmetic on timezone-naive local timestamps.

The portal's timestamps have no time zone. Several built-in functions convert them through the session time
zone, which shifts values that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, make_dt_interval

from crashlake.functions.columns import ColumnOrName, column
from crashlake.functions.parsing import parse_timestamp

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def timestamp_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Microseconds on the clock since 1970-01-01T00:00:00."""
    seconds = (column(timestamp) - timestamp_literal(datetime(1970, 1, 1))).cast(
        "decimal(18, 6)"
    )
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def start_of_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    timestamp = column(timestamp)
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


@dataclass(frozen=True)
class Period:
    """A local time range with inclusive start and end bounds."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo or self.end.tzinfo:
            raise ValueError(
                "Crash times are local clock times; give the period without a zone"
            )
        if self.end < self.start:
            raise ValueError(
                f"The period ends at {self.end}, before it starts at {self.start}"
            )

    @classmethod
    def year(cls, year: int) -> Self:
        """Return the period from the first to the last whole second of a calendar year."""
        return cls(datetime(year, 1, 1), datetime(year, 12, 31, 23, 59, 59))

    def contains(self, text: ColumnOrName) -> Column:
        """Match valid timestamp strings that fall within the period."""
        # Valid timestamps sort lexicographically. Unlike the exact check, a string range can be pushed down to the scan.
        lower_bound, upper_bound = (
            bound.isoformat(timespec="seconds") for bound in (self.start, self.end)
        )
        in_string_range = column(text).between(lower_bound, f"{upper_bound}.999999")
        return in_string_range & parse_timestamp(text).between(
            timestamp_literal(self.start), timestamp_literal(self.end)
        )
