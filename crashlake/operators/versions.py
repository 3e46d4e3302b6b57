"""Record versioning and upserts. Versions are ordered by ``updated_at``, then ``update_id``."""

from __future__ import annotations

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from crashlake.functions.columns import quoted
from crashlake.functions.times import timestamp_literal
from crashlake.operators.skew import distinct_for_join

VERSION_COLUMNS = ("updated_at", "update_id")
UPDATE_METADATA_COLUMNS = (*VERSION_COLUMNS, "landed_at")


def get_latest_versions(updates_df: DataFrame, id_column: str) -> DataFrame:
    """Return the latest update per record. Partial aggregation avoids skew from frequently updated records."""
    latest_row = max_by(
        struct(*map(quoted, updates_df.columns)), struct(*VERSION_COLUMNS)
    )
    return (
        updates_df.groupBy(id_column).agg(latest_row.alias("newest")).select("newest.*")
    )


def get_unapplied_versions(
    updates_df: DataFrame, applied_df: DataFrame, id_column: str
) -> DataFrame:
    """Return the latest update per record, unless ``applied_df`` already has that version or a newer one."""
    applied_versions_df = applied_df.filter(col("update_id").isNotNull()).select(
        col(id_column).alias("_applied_id"),
        struct(*VERSION_COLUMNS).alias("_applied_version"),
    )
    is_stale = (col(id_column) == col("_applied_id")) & (
        struct(*VERSION_COLUMNS) <= col("_applied_version")
    )
    return get_latest_versions(updates_df, id_column).join(
        applied_versions_df, is_stale, "left_anti"
    )


def upsert(
    target_df: DataFrame,
    updates_df: DataFrame,
    key: str,
    replaced: DataFrame | None = None,
) -> DataFrame:
    """Remove target rows whose key is in ``replaced`` (default: ``updates_df``), then append ``updates_df``."""
    keys_df = distinct_for_join(updates_df if replaced is None else replaced, key)
    unchanged_df = target_df.join(keys_df, key, "left_anti").select(
        *map(quoted, target_df.columns)
    )
    return unchanged_df.unionByName(updates_df, allowMissingColumns=True)


def split_by_time(
    df: DataFrame, timestamp_column: str, num_batches: int
) -> dict[str, DataFrame]:
    """Split rows into batches covering equal time ranges, keyed by range in chronological order."""
    if num_batches < 1:
        raise ValueError(f"Cannot cut rows into {num_batches} batches")
    min_time, max_time = df.agg(
        F.min(timestamp_column), F.max(timestamp_column)
    ).first()
    if min_time is None:
        return {"empty": df}
    step = (max_time - min_time) // num_batches + timedelta(microseconds=1)
    return {
        f"{start:%Y%m%dT%H%M%S.%f}-{end:%Y%m%dT%H%M%S.%f}": df.filter(
            (col(timestamp_column) >= timestamp_literal(start))
            & (col(timestamp_column) < timestamp_literal(end))
        )
        for start, end in pairwise(
            min_time + step * index for index in range(num_batches + 1)
        )
    }
