"""Select, drop and rename columns, failing fast with a clear error on schema problems that Spark would ignore."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from crashlake.functions.columns import quoted


class SchemaError(ValueError):
    """Raised when required columns are missing or column names collide."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``SchemaError`` listing all missing columns, if there are any."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise SchemaError(f"Missing columns: {', '.join(missing)}")


def require_distinct_names(*dfs: DataFrame) -> None:
    """Raise ``SchemaError`` if any column names collide, ignoring case. Spark would only fail at write time."""
    name_counts = Counter(name.lower() for df in dfs for name in df.columns)
    duplicates = sorted(name for name, count in name_counts.items() if count > 1)
    if duplicates:
        raise SchemaError(f"Column names would collide: {', '.join(duplicates)}")


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns in order."""
    require_columns(df, columns)
    return df.selectExpr(*map(quoted, columns))


def drop_columns(
    df: DataFrame, columns: Sequence[str], *, must_exist: bool
) -> DataFrame:
    """Drop the given columns. With ``must_exist``, fail on a missing column, as it suggests the wrong input."""
    if must_exist:
        require_columns(df, columns)
    return df.drop(*columns)


def rename(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns, preserving their order. Fail if a column is missing or the resulting names collide."""
    require_columns(df, new_names)
    renamed_df = df.withColumnsRenamed(dict(new_names))
    require_distinct_names(renamed_df)
    return renamed_df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same column names."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending ``label_column`` with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
