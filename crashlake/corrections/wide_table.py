"""Propagate corrections to the clean and wide tables, rewriting only the rows of affected people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crashlake.datasets import (
    CRASH,
    DATASETS,
    PEOPLE,
    VEHICLE,
    Dataset,
    DatasetFrames,
    read_all_updates,
)
from crashlake.lake import UNIT_ID_TEXT, Lake, get_clean_key_column
from crashlake.operators.columns import select_columns, union_all
from crashlake.operators.membership import null_safe_semi_join, split_by_bloom_filter
from crashlake.operators.skew import salted_join
from crashlake.operators.versions import (
    UPDATE_METADATA_COLUMNS,
    VERSION_COLUMNS,
    get_latest_versions,
    upsert,
    get_unapplied_versions,
)
from crashlake.plans.clean import clean_for_storage
from crashlake.plans.merge import WIDE_COLUMNS, ensure_lake_tables, wide_rows
from crashlake.plans.rules import STANDARD_RULES, Rules
from crashlake.session import materialize, map_concurrently, run_concurrently
from crashlake.sources.tables import Table


class _PendingUpdates:
    """The unapplied updates of one dataset and the resulting changes to its clean table."""

    def __init__(
        self, updates: DataFrame, dataset: Dataset, lake: Lake, rules: Rules
    ) -> None:
        self._table = lake.clean(dataset)
        self._quarantine = lake.rejected_updates(dataset)
        self._applied = lake.applied_updates(dataset)
        self._rules = rules[dataset]
        if self._applied.exists():
            self._updates = materialize(
                get_unapplied_versions(updates, self._applied.read(), dataset.record_id)
            )
        else:
            self._updates = materialize(get_latest_versions(updates, dataset.record_id))

        self.key = get_clean_key_column(dataset)
        self.keys = self._updates.select(col(dataset.record_id).alias(self.key))
        self.old_rows = self._table.read()
        self.new_rows = clean_for_storage(
            self._updates.drop(*UPDATE_METADATA_COLUMNS), dataset, rules
        )

    def applied_to(self, df: DataFrame) -> DataFrame:
        """Upsert the updates into the clean rows ``df``, dropping records whose latest version fails cleaning."""
        return upsert(df, self.new_rows, self.key, replaced=self.keys)

    def corrected_rows(self) -> DataFrame:
        """Return the full clean table with the updates applied. Only rows that may match an update are shuffled."""
        candidate_df, unchanged_df = split_by_bloom_filter(
            self.old_rows, self.keys, [self.key]
        )
        return unchanged_df.unionByName(
            self.applied_to(candidate_df), allowMissingColumns=True
        )

    def store(self) -> None:
        """Merge into the clean and rejected-updates tables, and only then mark the updates as applied."""
        run_concurrently(
            self._table.spark,
            lambda: self._table.merge(self.new_rows, removed=self.keys),
            lambda: self._quarantine.merge(
                self._rules.rejected(self._updates), removed=self._updates
            ),
        )
        self._applied.merge(self._updates.select(*self._applied.key, *VERSION_COLUMNS))


def apply_corrections(
    updates: DatasetFrames, lake: Lake, rules: Rules = STANDARD_RULES
) -> None:
    """Apply the updates of all three datasets to the lake's clean and wide tables.

    The wide table is updated first, while the clean tables still hold the previous join keys of updated vehicles.
    Every step is an idempotent merge by key, so an interrupted refresh is safe to rerun.
    """
    pending_updates = map_concurrently(
        lake.spark,
        lambda dataset: _PendingUpdates(updates[dataset], dataset, lake, rules),
        DATASETS,
    )
    crash_updates = pending_updates[CRASH]
    vehicle_updates = pending_updates[VEHICLE]
    people_updates = pending_updates[PEOPLE]

    occupants = _get_affected_people(
        people_updates.old_rows,
        _get_affected_vehicle_ids(crash_updates, vehicle_updates),
    )
    affected_people = materialize(people_updates.applied_to(occupants))
    rebuilt_df = _build_wide_rows_for_people(
        affected_people,
        vehicle_updates.corrected_rows(),
        crash_updates.corrected_rows(),
    )
    lake.wide.merge(rebuilt_df, removed=people_updates.keys)
    map_concurrently(lake.spark, _PendingUpdates.store, pending_updates.values())


def correct_clean_tables(
    updates: DatasetFrames, lake: Lake, rules: Rules = STANDARD_RULES
) -> None:
    """Apply updates to the clean tables only. The wide table is stale until it is rebuilt."""
    map_concurrently(
        lake.spark,
        lambda dataset: _PendingUpdates(updates[dataset], dataset, lake, rules).store(),
        updates,
    )


def propagate_inserts_to_wide_table(inserts: DatasetFrames, lake: Lake) -> None:
    """Rebuild the wide rows of all people affected by inserts into the clean tables."""
    clean_dfs = lake.read_clean()
    new_crash_vehicles = null_safe_semi_join(
        clean_dfs[VEHICLE], inserts[CRASH], CRASH.record_id
    )
    vehicle_ids = union_all(
        df.select("vehicle_id") for df in (inserts[VEHICLE], new_crash_vehicles)
    ).distinct()
    affected_people = materialize(
        _get_affected_people(
            clean_dfs[PEOPLE], materialize(vehicle_ids), inserts[PEOPLE]
        )
    )
    lake.wide.merge(
        _build_wide_rows_for_people(
            affected_people, clean_dfs[VEHICLE], clean_dfs[CRASH]
        )
    )


def compact_corrected_tables(lake: Lake) -> None:
    """Compact the clean, wide and rejected-updates tables to plain Parquet, so external tools see the changes."""
    tables = [
        lake.wide,
        *map(lake.clean, DATASETS),
        *map(lake.rejected_updates, DATASETS),
    ]
    map_concurrently(
        lake.spark, Table.fold, [table for table in tables if not table.is_plain()]
    )


def _get_affected_people(
    people: DataFrame, vehicle_ids: DataFrame, *extra_people: DataFrame
) -> DataFrame:
    """Return all rows of each affected person, regardless of vehicle, because wide rows are replaced by person id."""
    lookup_keys = vehicle_ids.select(
        col("vehicle_id").cast(people.schema["vehicle_id"].dataType)
    )
    candidate_df, _ = split_by_bloom_filter(
        people.select(PEOPLE.record_id, "vehicle_id"), lookup_keys, ["vehicle_id"]
    )
    occupants = salted_join(
        materialize(candidate_df), vehicle_ids, "vehicle_id", "left_semi"
    )
    person_ids = union_all(
        df.select(PEOPLE.record_id) for df in (occupants, *extra_people)
    )
    return null_safe_semi_join(people, materialize(person_ids), PEOPLE.record_id)


def _build_wide_rows_for_people(
    people: DataFrame, vehicles: DataFrame, crashes: DataFrame
) -> DataFrame:
    vehicle_ids = people.filter(col("vehicle_id").isNotNull())
    matched_vehicles = materialize(
        null_safe_semi_join(vehicles, vehicle_ids, "vehicle_id").drop(UNIT_ID_TEXT)
    )
    matched_crashes = null_safe_semi_join(crashes, matched_vehicles, CRASH.record_id)
    return wide_rows(
        {CRASH: matched_crashes, VEHICLE: matched_vehicles, PEOPLE: people}
    )


def _get_affected_vehicle_ids(
    crash_updates: _PendingUpdates, vehicle_updates: _PendingUpdates
) -> DataFrame:
    """Return the old and new ids of updated vehicles, plus the ids of vehicles in updated crashes."""
    affected_dfs = (
        vehicle_updates.new_rows,
        vehicle_updates.old_rows.join(
            vehicle_updates.keys, vehicle_updates.key, "left_semi"
        ),
        vehicle_updates.old_rows.join(
            crash_updates.keys, crash_updates.key, "left_semi"
        ),
    )
    return materialize(
        union_all(df.select("vehicle_id") for df in affected_dfs).distinct()
    )


def refresh_wide_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Rules = STANDARD_RULES,
    fold: bool = True,
) -> DataFrame:
    """Apply the three update tables to the lake's clean and wide tables, and return the wide table.

    Missing lake tables are first built from the raw tables. Without ``fold``, only the changed rows are
    written, and external readers do not see them until the next automatic compaction.
    """
    lake = ensure_lake_tables(spark, data_dir, output)
    apply_corrections(read_all_updates(spark, data_dir), lake, rules)
    if fold:
        compact_corrected_tables(lake)
    return select_columns(lake.wide.read(), WIDE_COLUMNS)
