"""Raw crashes partitioned by month, with support for reloading a single year in isolation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    substring_index,
)

from crashlake.datasets import CRASH, CRASH_ID, read_raw, read_updates
from crashlake.functions.parsing import as_integer, parse_year_month
from crashlake.lake import Lake
from crashlake.operators.columns import select_columns
from crashlake.operators.versions import get_latest_versions, upsert
from crashlake.plans.extract import STANDARD_YEAR
from crashlake.sources import folders

UNKNOWN_DATE_PARTITION = "unknown"


@dataclass(frozen=True)
class MonthlyZone:
    """Crashes partitioned as ``year=YYYY/year_month=YYYY-MM``, each with its source ``update_id``, if any.

    Rows without a parseable date go to the ``unknown`` partition. Months are nested under their year, so overwriting
    the year directory also drops months that are now empty, which a dynamic partition overwrite would keep.
    """

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether the initial load has completed."""
        return folders.exists(self.spark, f"{self.path}/_SUCCESS")

    def load(self, crashes: DataFrame) -> None:
        """Overwrite the entire zone with uncorrected crashes."""
        monthly_df = _with_year_month(
            crashes.withColumn("update_id", lit(None).cast("bigint"))
        )
        year = substring_index("year_month", "-", 1)
        _write_month_partitions(
            monthly_df.withColumn("year", year), self.path, "year", "year_month"
        )

    def reload_year(self, crashes: DataFrame, year: int) -> None:
        """Overwrite the partitions for ``year`` with the rows of ``crashes`` dated in that year."""
        monthly_df = _with_year_month(
            crashes.filter(col("crash_date").startswith(f"{year:04d}-"))
        )
        _write_month_partitions(
            monthly_df.filter(col("year_month") != UNKNOWN_DATE_PARTITION),
            f"{self.path}/year={year:04d}",
            "year_month",
        )

    def read(self) -> DataFrame:
        """Read all stored rows. Filters on ``year`` or ``year_month`` use partition pruning."""
        schema = (
            CRASH.schema.add("update_id", "long")
            .add("year", "string")
            .add("year_month", "string")
        )
        return self.spark.read.schema(schema).parquet(self.path)


def _with_year_month(crashes: DataFrame) -> DataFrame:
    year_month = coalesce(parse_year_month("crash_date"), lit(UNKNOWN_DATE_PARTITION))
    return select_columns(crashes, [*CRASH.columns, "update_id"]).withColumn(
        "year_month", year_month
    )


def _write_month_partitions(df: DataFrame, path: str, *partition_columns: str) -> None:
    # Rebalance so that a small month is written as one file and a large month is split across tasks.
    writer = df.hint("rebalance", "year_month").write.partitionBy(*partition_columns)
    writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(path)


def summarise_months(stored_df: DataFrame) -> DataFrame:
    """Return the row count, distinct crash count, updated row count and injury total for each stored month."""
    return stored_df.groupBy("year_month").agg(
        count("*").alias("row_count"),
        count_distinct(CRASH_ID).alias("crash_count"),
        count("update_id").alias("updated_rows"),
        coalesce(F.sum(as_integer("injuries_total")), lit(0)).alias("injuries_total"),
    )


def reload_year_partitions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = STANDARD_YEAR,
) -> DataFrame:
    """Reload one year of the monthly crash zone from the corrected crashes, and summarise every stored month.

    If the zone does not exist yet, it is first initialised from the raw crashes.
    """
    zone = MonthlyZone(spark, Lake.at(spark, output).folder("raw_by_month"))
    crashes = read_raw(spark, data_dir, CRASH)
    if not zone.exists():
        zone.load(crashes)
    corrections = get_latest_versions(read_updates(spark, data_dir, CRASH), CRASH_ID)
    zone.reload_year(upsert(crashes, corrections, CRASH_ID), year)
    return summarise_months(zone.read())
