"""Export raw records as one nested document per crash, for loading into a document store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    count_distinct,
    sort_array,
    struct,
)

from crashlake.datasets import (
    CRASH,
    CRASH_ID,
    PEOPLE,
    VEHICLE,
    DatasetFrames,
    read_all_raw,
)
from crashlake.functions.parsing import as_number
from crashlake.lake import Lake
from crashlake.operators.skew import aggregate_for_join, skew_safe_semi_join

UNIT_FIELDS = ("crash_unit_id", "unit_type", "vehicle_id")


def nest_crashes(raw_dfs: DatasetFrames) -> DataFrame:
    """Return one row per crash ID with its distinct person count and sorted, distinct ``units`` with ``occupants``.

    People are aggregated to counts, so the catch-all crash ID does not produce an oversized document. Units with
    no matching crash are filtered out before being collected into arrays.
    """
    people_df = raw_dfs[PEOPLE].select(
        CRASH_ID, as_number("vehicle_id").alias("vehicle_id"), PEOPLE.record_id
    )
    person_count = count_distinct(PEOPLE.record_id)
    person_counts_df = people_df.groupBy(CRASH_ID).agg(
        person_count.alias("person_count")
    )
    occupant_counts_df = aggregate_for_join(
        people_df, [CRASH_ID, "vehicle_id"], person_count.alias("occupants")
    )

    vehicles_df = (
        raw_dfs[VEHICLE]
        .withColumn("vehicle_id", as_number("vehicle_id"))
        .select(CRASH_ID, *UNIT_FIELDS)
    )
    units_df = (
        skew_safe_semi_join(vehicles_df, raw_dfs[CRASH], CRASH_ID)
        .join(occupant_counts_df, [CRASH_ID, "vehicle_id"], "left")
        .fillna(0, "occupants")
        .groupBy(CRASH_ID)
        .agg(sort_array(collect_set(struct(*UNIT_FIELDS, "occupants"))).alias("units"))
    )
    crash_ids_df = raw_dfs[CRASH].select(CRASH_ID).distinct()
    nested_df = crash_ids_df.join(person_counts_df, CRASH_ID, "left").join(
        units_df, CRASH_ID, "left"
    )
    return nested_df.fillna(0, "person_count").withColumn(
        "units", coalesce("units", array())
    )


def crash_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export one document per crash, with its units and their occupant counts, as UTF-8 JSON Lines."""
    path = Lake.at(spark, output).folder("exports", "crash_documents")
    documents_df = nest_crashes(read_all_raw(spark, data_dir))
    documents_df.write.json(path, mode="overwrite", ignoreNullFields=False)
    return spark.read.json(path, documents_df.schema, mode="FAILFAST")
