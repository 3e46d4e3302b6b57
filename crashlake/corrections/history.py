"""Change history and column-level change counts across record versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    max_by,
    struct,
)

from crashlake.datasets import CRASH, CRASH_ID, union_by_dataset, read_updates
from crashlake.functions.columns import quoted
from crashlake.lake import Lake
from crashlake.operators.sequences import Sequences
from crashlake.operators.versions import UPDATE_METADATA_COLUMNS, VERSION_COLUMNS

SEVERITY_COLUMNS = ("most_severe_injury", "injuries_total")


def build_scd2_history(
    updates: DataFrame, record_id: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a record's ``tracked_columns`` are unchanged.

    Ties on ``updated_at`` are resolved by the highest ``update_id``. A record's periods are contiguous and
    numbered by ``version_no``; the current one has a null ``valid_to``.
    """
    sequences = Sequences(updates, record_id, ["updated_at"])
    states = updates.groupBy(record_id, "updated_at").agg(
        max_by(struct(*tracked_columns), "update_id").alias("state")
    )
    with_previous = sequences.with_previous(states, col("state"), "earlier_state")
    changes = with_previous.filter(~col("state").eqNullSafe(col("earlier_state")))
    periods = sequences.with_position(
        sequences.with_next(changes, col("updated_at"), "valid_to"), "version_no"
    )
    return periods.select(
        record_id,
        col("version_no").cast("int"),
        "state.*",
        col("updated_at").alias("valid_from"),
        "valid_to",
    )


def count_changes(updates: DataFrame, record_id: str) -> DataFrame:
    """Count how often each column was ``filled``, ``cleared`` or ``changed``, and the distinct records affected."""
    data_columns = [
        name
        for name in updates.columns
        if name not in (record_id, *UPDATE_METADATA_COLUMNS)
    ]
    versions = updates.select(
        record_id, *VERSION_COLUMNS, array(*map(quoted, data_columns)).alias("new")
    )
    with_previous = Sequences(updates, record_id, VERSION_COLUMNS).with_previous(
        versions, col("new"), "old"
    )
    unpivoted = with_previous.select(
        record_id,
        inline(arrays_zip(lit(data_columns).alias("column_name"), "old", "new")),
    )
    old, new = col("old"), col("new")
    return (
        unpivoted.filter(~old.eqNullSafe(new))
        .groupBy("column_name")
        .agg(
            count_if(old.isNull()).alias("filled"),
            count_if(new.isNull()).alias("cleared"),
            count_if(old != new).alias("changed"),
            count_distinct(record_id).alias("record_count"),
        )
    )


def crash_severity_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each corrected crash's severity and injury count."""
    history = build_scd2_history(
        read_updates(spark, data_dir, CRASH), CRASH_ID, SEVERITY_COLUMNS
    )
    return Lake.at(spark, output).report("crash_severity_history").replace(history)


def update_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the portal's corrections per column between successive versions of a record."""
    return union_by_dataset(
        spark,
        lambda dataset: count_changes(
            read_updates(spark, data_dir, dataset), dataset.record_id
        ),
    )
