"""Helpers for selecting training examples."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, struct

from crashlake.functions.columns import fingerprint
from crashlake.functions.parsing import parse_timestamp
from crashlake.functions.times import timestamp_literal

STANDARD_CUTOFF = datetime(2023, 7, 1)


def drop_conflicting_records(
    df: DataFrame, id_column: str, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``id_column`` and select ``columns``, dropping ids whose rows differ in any input column."""
    fingerprinted = df.select(
        id_column,
        struct(*columns).alias("record"),
        fingerprint(df.columns).alias("variant"),
    )
    records = fingerprinted.groupBy(id_column).agg(
        any_value("record").alias("record"),
        (F.min("variant") == F.max("variant")).alias("undisputed"),
    )
    return records.filter("undisputed").select(id_column, "record.*")


def is_before(cutoff: datetime) -> Column:
    """Return whether ``crash_date`` is before the cutoff, or null if it cannot be parsed."""
    return parse_timestamp("crash_date") < timestamp_literal(cutoff)
