"""Table and directory layout of the data lake."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from crashlake.datasets import DATASETS, PEOPLE, VEHICLE, Dataset, DatasetFrames
from crashlake.session import (
    map_concurrently,
    get_shared_folder,
    create_small_dataframe,
)
from crashlake.sources.folders import ManagedFolder
from crashlake.sources.tables import Table

log = logging.getLogger(__name__)

# Cleaning casts crash_unit_id to a number, but corrections match on the original string, where "07" and "7" differ.
UNIT_ID_TEXT = "_crash_unit_id_text"


def get_clean_key_column(dataset: Dataset) -> str:
    """Return the name of the clean table column that holds the source record ID."""
    return UNIT_ID_TEXT if dataset == VEHICLE else dataset.record_id


@dataclass(frozen=True)
class Lake:
    """Provides access to all job outputs stored under one root directory."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, location: str | None = None) -> Self:
        """Return the lake at ``location``, defaulting to a new one in the session's shared folder."""
        if location is None:
            location = ManagedFolder(spark, f"{get_shared_folder(spark)}/lake").path
            log.info("Writing to %s", location)
        return cls(spark, location.rstrip("/"))

    def folder(self, *segments: str) -> str:
        """Return a path under the root, e.g. for downloads, exports, models or streaming checkpoints."""
        return "/".join((self.root, *segments))

    def staging(self, dataset: Dataset) -> Table:
        """Return the table holding the latest batch staged for the raw zone."""
        return Table(self.spark, self.folder("staging", dataset.name))

    def raw(self, dataset: Dataset) -> Table:
        """Return the table of unmodified source records. Any job can use the ``raw`` folder as its input."""
        return Table(self.spark, self.folder("raw", f"{dataset.table}.parquet"))

    def clean(self, dataset: Dataset) -> Table:
        """Return the table of cleaned records."""
        return Table(
            self.spark,
            self.folder("clean", dataset.name),
            (get_clean_key_column(dataset),),
        )

    def applied_updates(self, dataset: Dataset) -> Table:
        """Return the state table that tracks the version of each corrected record in the clean table."""
        return self.state(f"applied_{dataset.updates_table}", dataset.record_id)

    def rejected_updates(self, dataset: Dataset) -> Table:
        """Return the table holding the latest version of each record that fails conversion, with the reason."""
        return self.quarantine(dataset.updates_table, dataset.record_id)

    def replace_clean(self, dataset: Dataset, df: DataFrame) -> DataFrame:
        """Overwrite a clean table, discarding any applied corrections."""
        self.forget_corrections(dataset)
        return self.clean(dataset).replace(df)

    def forget_corrections(self, dataset: Dataset) -> None:
        """Clear the applied-updates state before the clean table is overwritten."""
        applied_table = self.applied_updates(dataset)
        if applied_table.exists():
            applied_table.replace(
                create_small_dataframe(
                    self.spark, [], applied_table.read().schema.toDDL()
                )
            )

    @property
    def wide(self) -> Table:
        """The denormalized table of cleaned person records joined to their vehicle and crash."""
        return Table(self.spark, self.folder("wide"), (PEOPLE.record_id,))

    def quarantine(self, name: str, *key_columns: str) -> Table:
        """Return a quarantine table, which stores rejected input in full so that it can be corrected."""
        return Table(self.spark, self.folder("quarantine", name), key_columns)

    def report(self, name: str, *key_columns: str) -> Table:
        """Return a report table for analysts or dashboards."""
        return Table(self.spark, self.folder("reports", name), key_columns)

    def state(self, name: str, *key_columns: str) -> Table:
        """Return a table that persists an incremental job's state between runs."""
        return Table(self.spark, self.folder("state", name), key_columns)

    def read_clean(self, datasets: tuple[Dataset, ...] = DATASETS) -> DatasetFrames:
        """Read the clean table for each dataset."""
        return map_concurrently(
            self.spark,
            lambda dataset: self.clean(dataset).read().drop(UNIT_ID_TEXT),
            datasets,
        )
