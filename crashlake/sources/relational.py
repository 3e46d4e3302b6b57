"""Relational stores for SQL users, backed by a JDBC database or the Spark catalog."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from crashlake.functions.columns import quoted
from crashlake.session import materialized
from crashlake.sources import folders

JDBC_SETTINGS_PREFIX = "spark.crashlake.jdbc."

_DROPPED = "_DROPPED"


@dataclass(frozen=True)
class JdbcPartitioning:
    """Range partitioning on ``column`` for parallel JDBC reads, with one connection per range.

    ``cuts`` are the partition boundaries in ascending order. Nulls and values outside the boundaries are
    also read, so poorly chosen boundaries only affect performance.
    """

    column: str
    cuts: Sequence[int] | Sequence[str]


class RelationalStore(Protocol):
    """Interface for writing, dropping and querying named tables."""

    def sql_name(self, table: str) -> str:
        """Return the SQL identifier for a table."""

    def sql_column(self, name: str) -> str:
        """Return the SQL identifier for a column."""

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table's data and schema with ``df``."""

    def create_if_absent(self, table: str, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not exist."""

    def copy(
        self,
        table: str,
        target_table: str,
        partitioning: JdbcPartitioning | None = None,
    ) -> None:
        """Copy a table to ``target_table``, which must not already exist."""

    def drop(self, table: str) -> None:
        """Drop the table if it exists."""

    def staging(self, table: str, df: DataFrame) -> AbstractContextManager[None]:
        """Create a staging table that is dropped when the context exits."""

    def read(
        self, table: str, partitioning: JdbcPartitioning | None = None
    ) -> DataFrame:
        """Read the entire table."""

    def query(
        self, sql: str, partitioning: JdbcPartitioning | None = None
    ) -> DataFrame:
        """Run a query and return its result. Pass ``partitioning`` unless the result is small."""


@dataclass(frozen=True)
class JdbcStore:
    """A relational store backed by a JDBC database.

    ``options`` are Spark's JDBC options and must include ``url``. They contain credentials, so they are
    omitted from ``repr`` and never logged.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    connections: int = 16
    rows_per_trip: int = 10_000

    def sql_name(self, table: str) -> str:
        """Return the table name unchanged. The caller must quote it if the database requires that."""
        return table

    def sql_column(self, name: str) -> str:
        """Quote the column name with ANSI double quotes, since Spark preserves case when creating columns."""
        return '"' + name.replace('"', '""') + '"'

    def replace(self, table: str, df: DataFrame) -> None:
        """Drop and recreate the table, then load it over parallel connections."""
        self._write(table, df, "overwrite")

    def create_if_absent(self, table: str, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not exist. Otherwise ``df`` is not evaluated."""
        self._writer(df).jdbc(self.options["url"], table, "ignore", dict(self.options))

    def copy(
        self,
        table: str,
        target_table: str,
        partitioning: JdbcPartitioning | None = None,
    ) -> None:
        """Copy a table to ``target_table``, which must not already exist."""
        self._write(target_table, self.read(table, partitioning), "errorifexists")

    def drop(self, table: str) -> None:
        """Drop the table if it exists. Some databases lack ``IF EXISTS``, so a missing table is created first."""
        self.create_if_absent(table, self.spark.range(0))
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        with closing(
            self.spark._jvm.java.sql.DriverManager.getConnection(
                self.options["url"], properties
            )
        ) as conn:
            conn.createStatement().executeUpdate(f"DROP TABLE {table}")

    @contextmanager
    def staging(self, table: str, df: DataFrame) -> Iterator[None]:
        """Create a staging table that is dropped when the context exits."""
        try:
            self.replace(table, df)
            yield
        finally:
            self.drop(table)

    def read(
        self, table: str, partitioning: JdbcPartitioning | None = None
    ) -> DataFrame:
        """Read the entire table."""
        reader = self.spark.read.option("fetchsize", self.rows_per_trip)
        predicates = self._ranges(partitioning) if partitioning else None
        return reader.jdbc(
            self.options["url"],
            table,
            predicates=predicates,
            properties=dict(self.options),
        )

    def query(
        self, sql: str, partitioning: JdbcPartitioning | None = None
    ) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self.read(f"({sql}) query_result", partitioning)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.coalesce(self.connections).write.option(
            "batchsize", self.rows_per_trip
        )

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        """Write to a table over parallel connections and verify the row count.

        Each task is one transaction, but a task lost just after its commit would be retried and insert its rows
        again. The row count check fails the write so that such duplicates do not go unnoticed.
        """
        # Materialize first so that coalescing to the connection count does not reduce upstream parallelism.
        with materialized(df) as output_df:
            self._writer(output_df).jdbc(
                self.options["url"], table, mode, dict(self.options)
            )
            sent_count = output_df.count()
        (stored_count,) = self.query(
            f"SELECT COUNT(*) AS stored_rows FROM {table}"
        ).first()
        if stored_count != sent_count:
            raise RuntimeError(
                f"Table {table} has {stored_count} rows where {sent_count} were sent; publish it again"
            )

    def _ranges(self, partitioning: JdbcPartitioning) -> list[str]:
        column = self.sql_column(partitioning.column)
        bounds = [str(bound) for bound in partitioning.cuts]
        if isinstance(partitioning.cuts[0], str):
            # Spark writes strings as an unbounded text type, which some databases cannot compare.
            column, bounds = f"CAST({column} AS VARCHAR(255))", [
                "'" + bound.replace("'", "''") + "'" for bound in bounds
            ]
        inner_predicates = [
            f"{column} >= {lower} AND {column} < {upper}"
            for lower, upper in pairwise(bounds)
        ]
        return [
            f"{column} IS NULL OR {column} < {bounds[0]}",
            *inner_predicates,
            f"{column} >= {bounds[-1]}",
        ]


@dataclass(frozen=True)
class CatalogStore:
    """A database of external Parquet tables in the session's catalog, with their files under ``location``."""

    spark: SparkSession
    database: str
    location: str

    def sql_name(self, table: str) -> str:
        """Return the qualified and quoted table name."""
        if not (table.isascii() and table.isidentifier()):
            raise ValueError(
                f"A table name has only letters, digits and '_', unlike {table!r}"
            )
        return f"{quoted(self.database)}.{quoted(table)}"

    def sql_column(self, name: str) -> str:
        """Quote the column name with backticks."""
        return quoted(name)

    def exists(self, table: str) -> bool:
        """Return whether the table is fully written and not dropped, regardless of which application wrote it."""
        success_path, dropped_path = (
            f"{self.location}/{table}/{marker}" for marker in ("_SUCCESS", _DROPPED)
        )
        return folders.exists(self.spark, success_path) and not folders.exists(
            self.spark, dropped_path
        )

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table's files and catalog entry."""
        self._save(table, df.write, f"{self.location}/{table}")

    def replace_bucketed(
        self, table: str, df: DataFrame, join_key: str, num_buckets: int
    ) -> None:
        """Overwrite the table, bucketed and sorted by ``join_key`` so that joins on that key avoid a shuffle."""
        writer = (
            df.repartition(num_buckets, join_key)
            .write.bucketBy(num_buckets, join_key)
            .sortBy(join_key)
        )
        self._save(table, writer, f"{self.location}/{table}")

    @contextmanager
    def staging(self, table: str, df: DataFrame) -> Iterator[None]:
        """Create a staging table whose catalog entry and files are deleted when the context exits."""
        folder = folders.ManagedFolder(self.spark, f"{self.location}/staging")
        try:
            self._save(table, df.write, f"{folder.path}/{table}")
            yield
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name(table)}")
            folder.remove()

    def create_if_absent(self, table: str, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not exist. Otherwise ``df`` is not evaluated."""
        if self.exists(table):
            self._register(table)
        else:
            self.replace(table, df)

    def copy(
        self,
        table: str,
        target_table: str,
        partitioning: JdbcPartitioning | None = None,
    ) -> None:
        """Copy a table to ``target_table``, which must not already exist."""
        if self.exists(target_table):
            raise FileExistsError(f"Table {target_table} exists already")
        self.replace(target_table, self.read(table))

    def drop(self, table: str) -> None:
        """Drop the table from the catalog if it exists. The table is external, so its files are kept."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name(table)}")
        if self.exists(table):
            folders.touch(self.spark, f"{self.location}/{table}/{_DROPPED}")

    def read(
        self, table: str, partitioning: JdbcPartitioning | None = None
    ) -> DataFrame:
        """Read the entire table. ``partitioning`` is ignored because Spark partitions file scans automatically."""
        self._register(table)
        return self.spark.table(self.sql_name(table))

    def query(
        self, sql: str, partitioning: JdbcPartitioning | None = None
    ) -> DataFrame:
        """Run a query with Spark SQL and return its result."""
        return self.spark.sql(sql)

    def _create_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION :at",
            {"at": self.location},
        )

    def _save(self, table: str, writer: DataFrameWriter, path: str) -> None:
        qualified_name = self.sql_name(table)
        self._create_database()
        writer.saveAsTable(
            qualified_name, format="parquet", mode="overwrite", path=path
        )

    def _register(self, table: str) -> None:
        """Register the table if it exists in storage but is missing from the catalog.

        Without a metastore, catalog entries do not persist across applications.
        """
        if not self.spark.catalog.tableExists(self.sql_name(table)) and self.exists(
            table
        ):
            self._create_database()
            self.spark.catalog.createTable(
                self.sql_name(table), f"{self.location}/{table}", "parquet"
            )


def get_configured_store(spark: SparkSession, location: str) -> RelationalStore:
    """Return the JDBC store configured by ``spark.crashlake.jdbc.*``, or else the catalog store at ``location``."""
    if spark.conf.get(f"{JDBC_SETTINGS_PREFIX}url", None) is None:
        return get_catalog_store(spark, location)
    options = {
        name.removeprefix(JDBC_SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(JDBC_SETTINGS_PREFIX)
    }
    return JdbcStore(spark, options)


def get_catalog_store(spark: SparkSession, location: str) -> CatalogStore:
    """Return a catalog store whose database name is derived from ``location``, so two lakes never share a table."""
    return CatalogStore(
        spark,
        f"crashlake_{uuid.uuid5(uuid.NAMESPACE_URL, location).hex[:12]}",
        location,
    )
