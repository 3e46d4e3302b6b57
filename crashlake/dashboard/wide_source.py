"""Count wide rows by a subset of columns, either from the stored wide table or without materializing it."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from crashlake.dashboard.charts import PERSON_COUNT
from crashlake.datasets import CRASH, CRASH_ID, PEOPLE, VEHICLE, DatasetFrames
from crashlake.functions.predicates import is_present
from crashlake.lake import Lake
from crashlake.operators.columns import rename
from crashlake.operators.skew import aggregate_for_join
from crashlake.plans.clean import read_and_clean_all
from crashlake.plans.merge import WIDE_CRASH_KEYS, WIDE_VEHICLE_KEYS

PAIR_COUNT = "pair_count"


class WideSource(Protocol):
    """A source of wide row counts for aggregation."""

    def counts(self, columns: Iterable[str], skip_nulls: bool = False) -> DataFrame:
        """Return the given columns, with each row representing ``person_count`` wide rows. Rows may be duplicated.

        ``skip_nulls`` allows the implementation to omit rows in which all the given columns are null.
        """


@dataclass(frozen=True)
class MaterializedWideSource:
    """A source backed by existing wide rows. If given clean crashes instead, charts count each crash row once."""

    rows: DataFrame

    def counts(self, columns: Iterable[str], skip_nulls: bool = False) -> DataFrame:
        """Select only the given columns, with a ``person_count`` of 1 per row."""
        return self.rows.select(*dict.fromkeys(columns), lit(1).alias(PERSON_COUNT))


@dataclass(frozen=True)
class JoinedWideSource:
    """A source that counts wide rows from the three clean tables without materializing the wide table.

    Tables are pre-aggregated to counts before joining, and the counts are multiplied. Even a heavily skewed
    vehicle id therefore shuffles only a few rows per task.

    These joins are never broadcast. Spark estimates scan size from the fraction of columns selected, so it
    underestimates the id columns, which account for most of the bytes and grow with the table.
    """

    clean: DatasetFrames

    def counts(self, columns: Iterable[str], skip_nulls: bool = False) -> DataFrame:
        """Compute counts using two pre-aggregated joins that carry only the given columns."""
        columns = list(dict.fromkeys(columns))
        if skip_nulls and set(columns) <= set(self.clean[CRASH].columns) - {CRASH_ID}:
            counts_per_crash = count_wide_rows_per_crash(
                self.clean[VEHICLE], self.clean[PEOPLE]
            )
            matched_crashes = self.clean[CRASH].join(
                counts_per_crash.hint("merge"), CRASH_ID
            )
            return matched_crashes.select(*columns, col("heads").alias(PERSON_COUNT))
        pair_counts = count_vehicle_crash_pairs(
            self.clean[CRASH], self.clean[VEHICLE], columns
        )
        return count_people(self.clean[PEOPLE], pair_counts, columns)

    def by_crash(self, columns: Iterable[str]) -> DataFrame:
        """Return ``person_count`` by clean crash id and the given crash columns, or null if no people match.

        Where applicable this shuffles less data, since no crash columns pass through the vehicle and people join.
        """
        crash_counts = (
            self.clean[CRASH]
            .groupBy(CRASH_ID, *columns)
            .agg(count("*").alias("copies"))
        )
        joined = crash_counts.join(
            count_wide_rows_per_crash(self.clean[VEHICLE], self.clean[PEOPLE]).hint(
                "merge"
            ),
            CRASH_ID,
            "left",
        )
        return joined.withColumn(PERSON_COUNT, col("copies") * col("heads")).drop(
            "copies", "heads"
        )


def count_wide_rows_per_crash(vehicles: DataFrame, people: DataFrame) -> DataFrame:
    """Count the wide rows (``heads``) that one crash row would produce per crash id, even if that crash is missing."""
    people_per_vehicle = aggregate_for_join(
        people, ["vehicle_id"], count("*").alias("heads")
    )
    return (
        vehicles.join(people_per_vehicle.hint("merge"), "vehicle_id")
        .groupBy(CRASH_ID)
        .agg(F.sum("heads").alias("heads"))
    )


def count_vehicle_crash_pairs(
    crashes: DataFrame, vehicles: DataFrame, columns: list[str]
) -> DataFrame:
    """Count vehicle-crash pairs (``pair_count``) by ``vehicle_id_cv`` and any requested crash or vehicle columns."""
    crashes = rename(crashes, WIDE_CRASH_KEYS)
    vehicles = rename(vehicles, WIDE_VEHICLE_KEYS)
    crash_keys = _get_matching_columns(crashes, ["crash_record_id_cv", *columns])
    crash_counts = aggregate_for_join(crashes, crash_keys, count("*").alias(PAIR_COUNT))
    pairs = vehicles.filter(is_present("vehicle_id_cv")).join(
        crash_counts.hint("merge"),
        col("crash_record_id_v") == col("crash_record_id_cv"),
    )
    return pairs.groupBy(_get_matching_columns(pairs, ["vehicle_id_cv", *columns])).agg(
        F.sum(PAIR_COUNT).alias(PAIR_COUNT)
    )


def count_people(
    people: DataFrame, pair_counts: DataFrame, columns: list[str]
) -> DataFrame:
    """Return ``columns`` and ``person_count``. Unmatched people count once, with null crash and vehicle columns."""
    person_counts = people.groupBy(
        _get_matching_columns(people, ["vehicle_id", *columns])
    ).agg(count("*").alias("heads"))
    joined = person_counts.join(
        pair_counts.hint("merge"), col("vehicle_id") == col("vehicle_id_cv"), "left"
    )
    return joined.select(
        *columns, (col("heads") * coalesce(PAIR_COUNT, lit(1))).alias(PERSON_COUNT)
    )


def build_wide_source_from_raw(spark: SparkSession, data_dir: str) -> JoinedWideSource:
    """Build a wide source by reading and cleaning the raw tables in ``data_dir``."""
    return JoinedWideSource(read_and_clean_all(spark, data_dir))


def resolve_wide_source(
    spark: SparkSession, data_dir: str, output: str | None
) -> WideSource:
    """Use the stored wide table at ``output``, with its corrections, or fall back to ``build_wide_source_from_raw``."""
    if output and (table := Lake.at(spark, output).wide).exists():
        return MaterializedWideSource(table.read())
    return build_wide_source_from_raw(spark, data_dir)


def _get_matching_columns(df: DataFrame, names: list[str]) -> list[str]:
    return [name for name in df.columns if name in names]
