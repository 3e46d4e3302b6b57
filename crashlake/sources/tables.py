"""Parquet tables with atomic overwrite, append and merge operations."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from crashlake.operators.membership import split_by_bloom_filter
from crashlake.sources import folders

log = logging.getLogger(__name__)

# A table is compacted into plain Parquet files once it has this many pending changes.
MAX_CHANGES = 16

_WRITTEN = "_SUCCESS"
_MARK_WRITTEN = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_BATCHES = "_batches"
_INCOMING = "_incoming"
_CHANGES = "_changes"
_CHANGE = "_change"
_REMOVED = "_removed"
_FIRST_FILES = "*part-00000-*"
_BATCH_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")

Transform = Callable[[DataFrame], DataFrame]


class IncompleteTableError(RuntimeError):
    """The table was never written, or its first write did not finish."""


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files. An interrupted write leaves either the old rows or all the new ones.

    New rows are always staged in a separate directory and are committed once Spark writes its success marker. An
    append then moves its files into the table, as does a replacement after the overwrite. A merge stays in
    ``_changes`` and is not visible to other Parquet readers until the table is compacted. ``key`` lists the columns
    that ``merge`` matches on. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    key: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether a complete table exists at this path."""
        return self._has(_WRITTEN) or bool(
            self._backups() or self._incoming() or self.changes()
        )

    def is_plain(self) -> bool:
        """Return whether the table is plain Parquet, with no pending backups, staged appends or changes."""
        return not (self._backups() or self._incoming() or self.changes())

    def read(self) -> DataFrame:
        """Read the current rows. Batch schemas are merged, and missing columns are null."""
        if backups := self._backups():
            moved_glob = f"{self._moved_prefix(backups[-1])}*"
            return self.spark.read.parquet(
                backups[-1], *[moved_glob] * bool(folders.count(self.spark, moved_glob))
            )
        paths = [self.path] * self._has(_WRITTEN)
        base_df = (
            self.spark.read.parquet(self.path)
            if paths and not self._has(_BATCHES)
            else None
        )
        if base_df is None and (paths := paths + self._incoming()):
            base_df = self.spark.read.schema(self._columns(paths)).parquet(*paths)
        if change_paths := self.changes():
            return self._with_changes(base_df, change_paths)
        if base_df is None:
            raise IncompleteTableError(f"No complete table at {self.path}")
        return base_df

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        return (
            self._replace_from_backup(df)
            if self.exists()
            else self._write(df, self.path)
        )

    def replace_with_part(
        self,
        df: DataFrame,
        flag_column: str,
        on_rejected: Callable[[DataFrame], object],
    ) -> DataFrame:
        """Overwrite the table with the rows where ``flag_column`` is true, and pass the rest to ``on_rejected``.

        Both sets come from a single write partitioned by that column. The accepted files are moved into a new table.
        """
        schema = df.drop(flag_column).schema
        backup = folders.ManagedFolder(self.spark, f"{self.path}.backup")
        accepted_path, rejected_path = (
            f"{backup.path}/split/{flag_column}={flag}" for flag in ("true", "false")
        )
        with self._unless_finished(backup, "rows"):
            df.write.partitionBy(flag_column).parquet(f"{backup.path}/split")
            folders.make(self.spark, rejected_path)
            on_rejected(self.spark.read.schema(schema).parquet(rejected_path))
            if not folders.count(self.spark, f"{accepted_path}/{_FIRST_FILES}"):
                df.drop(flag_column).limit(0).write.mode("append").parquet(
                    accepted_path
                )
            folders.touch(self.spark, f"{accepted_path}/{_WRITTEN}")
            if not (folders.exists(self.spark, self.path) or self._backups()):
                folders.move(self.spark, accepted_path, self.path)
                return self.spark.read.schema(schema).parquet(self.path)
            folders.move(self.spark, accepted_path, f"{backup.path}/rows")
        stored_df = self._move_over(schema, backup.path)
        backup.remove()
        return stored_df

    def create_if_absent(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored rows, building and writing them first if no complete table exists."""
        return self.read() if self.exists() else self.replace(build())

    def rewrite(self, transform: Transform | None = None) -> DataFrame:
        """Rewrite the table as plain Parquet, applying ``transform`` if given. Batch markers are preserved."""
        self._finish_stopped_writes()
        return self._replace_from_backup(self.read(), transform, keep_batches=True)

    def fold(self) -> DataFrame:
        """Compact the table if needed, so that any Parquet reader can read it, and return its rows."""
        return self.read() if self.is_plain() else self.rewrite()

    def append(self, df: DataFrame, batch_name: str) -> None:
        """Append a named batch idempotently, writing only the new rows."""
        if not _BATCH_NAME.fullmatch(batch_name):
            raise ValueError(
                f"A batch name has only letters, digits, '_', '.' and '-', unlike {batch_name!r}"
            )
        self._prepare_to_add()
        if self._has(f"{_BATCHES}/{batch_name}"):
            log.info("%s already has batch %s", self.path, batch_name)
            return
        folders.make(self.spark, f"{self.path}/{_BATCHES}")
        staging = folders.ManagedFolder(self.spark, f"{self.path}/{_INCOMING}/append")
        self._write_own(df, staging, batch_name)
        self._move_in(f"{staging.path}/{batch_name}")
        staging.remove()
        self._fold_if_due()

    def merge(self, df: DataFrame, removed: DataFrame | None = None) -> None:
        """Upsert ``df``, replacing all stored rows for each of its keys, and delete the keys in ``removed``."""
        self._require_key()
        change_df = df.withColumn(_REMOVED, lit(False))
        if removed is not None:
            tombstones_df = removed.select(*self.key, lit(True).alias(_REMOVED))
            change_df = change_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._prepare_to_add()
        self._write(change_df, self._next_change("merge"))
        self._fold_if_due()

    def changes(self) -> list[str]:
        """List the directories of uncompacted merges and subsequent appends, oldest first."""
        return folders.list_completed_outputs(self.spark, f"{self.path}/{_CHANGES}/*")

    def _incoming(self) -> list[str]:
        return folders.list_completed_outputs(
            self.spark, f"{self.path}/{_INCOMING}/*/*"
        )

    def _backups(self) -> list[str]:
        return folders.list_completed_outputs(self.spark, f"{self.path}.backup-*/rows")

    def _has(self, name: str) -> bool:
        return folders.exists(self.spark, f"{self.path}/{name}")

    def _require_key(self) -> None:
        if not self.key:
            raise ValueError(
                f"Merged rows are found by key, and {self.path} was opened without one"
            )

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _write_own(
        self, df: DataFrame, folder: folders.ManagedFolder, name: str
    ) -> DataFrame:
        with self._unless_finished(folder, name):
            return self._write(df, f"{folder.path}/{name}")

    @contextmanager
    def _unless_finished(
        self, folder: folders.ManagedFolder, name: str
    ) -> Iterator[None]:
        """Remove ``folder`` on exit unless its ``name`` subdirectory has a success marker."""
        try:
            yield
        finally:
            if not folders.exists(self.spark, f"{folder.path}/{name}/{_WRITTEN}"):
                folder.remove()

    def _next_change(self, operation: str) -> str:
        return f"{self.path}/{_CHANGES}/{_CHANGE}={len(self.changes()) + 1:08d}-{operation}"

    def _fold_if_due(self) -> None:
        if len(self.changes()) >= MAX_CHANGES:
            self.rewrite()

    def _prepare_to_add(self) -> None:
        self._finish_stopped_writes()
        if folders.exists(self.spark, self.path) and not any(
            map(self._has, (_WRITTEN, _BATCHES, _CHANGES))
        ):
            raise IncompleteTableError(
                f"Replace the half-written table at {self.path} before adding to it"
            )

    def _finish_stopped_writes(self) -> None:
        if backups := self._backups():
            log.warning(
                "Restoring %s from %s, which can be removed afterwards",
                self.path,
                backups[-1],
            )
            for name in folders.names(
                self.spark, f"{self._moved_prefix(backups[-1])}*"
            ):
                folders.move(self.spark, f"{self.path}/{name}", f"{backups[-1]}/{name}")
            self._copy_over(
                self.spark.read.parquet(backups[-1]), backups[-1].removesuffix("/rows")
            )
        for staging_path in self._incoming():
            self._move_in(staging_path)

    def _move_in(self, staging_path: str) -> None:
        *_, write_id, batch_name = staging_path.split("/")
        if self.changes():
            folders.touch(self.spark, f"{self.path}/{_BATCHES}/{batch_name}")
            folders.move(self.spark, staging_path, self._next_change("append"))
            return
        folders.touch(self.spark, f"{self.path}/{_WRITTEN}")
        # New file names sort chronologically after those of the initial write, so added columns keep that order too.
        for name in folders.names(self.spark, f"{staging_path}/part-*"):
            folders.move(
                self.spark,
                f"{staging_path}/{name}",
                f"{self.path}/part-{write_id}-{name}",
            )
        folders.move(
            self.spark,
            f"{staging_path}/{_WRITTEN}",
            f"{self.path}/{_BATCHES}/{batch_name}",
        )

    def _replace_from_backup(
        self,
        df: DataFrame,
        transform: Transform | None = None,
        keep_batches: bool = False,
    ) -> DataFrame:
        """Overwrite via a committed backup, which serves reads until the overwrite completes and is then deleted."""
        backup = folders.ManagedFolder(self.spark, f"{self.path}.backup")
        if keep_batches:
            self._copy_batch_names(self.path, backup.path)
        backup_df = self._write_own(df, backup, "rows")
        if transform:
            stored_df = self._copy_over(transform(backup_df), backup.path)
        else:
            stored_df = self._move_over(backup_df.schema, backup.path)
        backup.remove()
        return stored_df

    def _copy_over(self, df: DataFrame, backup_path: str) -> DataFrame:
        stored_df = self._write(df, self.path)
        self._retire(backup_path)
        return stored_df

    def _move_over(self, columns: StructType, backup_path: str) -> DataFrame:
        """Overwrite the table with the backup's smallest file via Spark, then move the rest to avoid rewriting them."""
        backup_data_path = f"{backup_path}/rows"
        smallest_file, *other_files = folders.list_names_by_size(
            self.spark, f"{backup_data_path}/part-*"
        )
        smallest_df = self.spark.read.schema(columns).parquet(
            f"{backup_data_path}/{smallest_file}"
        )
        smallest_df.write.mode("overwrite").option(_MARK_WRITTEN, False).parquet(
            self.path
        )
        for name in other_files:
            folders.move(
                self.spark,
                f"{backup_data_path}/{name}",
                f"{self._moved_prefix(backup_data_path)}{name}",
            )
        folders.touch(self.spark, f"{self.path}/{_WRITTEN}")
        self._retire(backup_path)
        return self.spark.read.schema(columns).parquet(self.path)

    def _moved_prefix(self, backup_data_path: str) -> str:
        """Return the path prefix that identifies moved files as part of their backup after an interrupted write."""
        return f"{self.path}/part-{backup_data_path.removesuffix('/rows').rpartition('.backup-')[2]}-"

    def _retire(self, backup_path: str) -> None:
        self._copy_batch_names(backup_path, self.path)
        for stale_backup in self._backups():
            folders.move(
                self.spark, f"{stale_backup}/{_WRITTEN}", f"{stale_backup}/_REPLACED"
            )

    def _copy_batch_names(self, source: str, target: str) -> None:
        for name in folders.names(self.spark, f"{source}/{_BATCHES}/*"):
            folders.touch(self.spark, f"{target}/{_BATCHES}/{name}")

    def _columns(self, paths: list[str]) -> StructType:
        # Files from the same write share a schema, so reading one footer per write is enough.
        return self.spark.read.parquet(
            *paths, mergeSchema=True, pathGlobFilter=_FIRST_FILES
        ).schema

    def _with_changes(
        self, base_df: DataFrame | None, change_paths: list[str]
    ) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*self._columns(change_paths)]).add(_CHANGE, "string")
        )
        df = changes_df = reader.option("basePath", f"{self.path}/{_CHANGES}").parquet(
            *change_paths
        )
        if base_df is not None:
            df = base_df.withColumn(_CHANGE, lit("")).unionByName(
                changes_df, allowMissingColumns=True
            )
        if _REMOVED in changes_df.columns:
            df = self._without_replaced(df, df.filter(col(_REMOVED).isNotNull()))
        return df.drop(_CHANGE, _REMOVED)

    def _without_replaced(self, df: DataFrame, merged: DataFrame) -> DataFrame:
        """Drop superseded and deleted rows. A Bloom filter limits the shuffle to rows whose key may be in a merge."""
        self._require_key()
        latest_merge_df = merged.groupBy(*self.key).agg(F.max(_CHANGE).alias(_CHANGE))
        key_conditions = [
            col(f"stored.{name}").eqNullSafe(col(f"merged.{name}")) for name in self.key
        ]
        is_older = col(f"stored.{_CHANGE}") < col(f"merged.{_CHANGE}")
        candidate_df, unmatched_df = split_by_bloom_filter(
            df.filter(~col(_REMOVED).eqNullSafe(True)), merged, self.key
        )
        merges_df = latest_merge_df.hint("merge").alias("merged")
        return unmatched_df.union(
            candidate_df.alias("stored").join(
                merges_df, [*key_conditions, is_older], "left_anti"
            )
        )


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` as a ``Table`` if it is one, and as plain Parquet otherwise."""
    table = Table(spark, path)
    return (
        table.read()
        if not folders.is_file(spark, path) and table.exists()
        else spark.read.parquet(path)
    )
