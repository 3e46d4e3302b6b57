"""Audits across the three datasets: referential integrity and reconciliation of totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    get,
    inline,
    lit,
    when,
)

from crashlake.datasets import (
    CRASH,
    CRASH_ID,
    INJURED,
    PEOPLE,
    VEHICLE,
    DatasetFrames,
    read_all_raw,
)
from crashlake.functions.columns import named_struct
from crashlake.functions.parsing import as_integer, as_number
from crashlake.functions.predicates import is_present
from crashlake.operators.aggregates import sum_if
from crashlake.operators.columns import union_with_label
from crashlake.operators.skew import aggregate_for_join
from crashlake.plans.rules import STANDARD_RULES, Rules

# Outcomes of resolving a vehicle id to a clean crash, ordered from no match to a full match.
MATCH_STAGES = (
    "vehicle_missing",
    "vehicle_removed",
    "crash_missing",
    "crash_removed",
    "matched",
)


def count_links(
    tables: Mapping[str, DataFrame], join_key: Column, links: Sequence[tuple[str, str]]
) -> DataFrame:
    """For each (source, target) link, count the source rows whose ``join_key`` is null, dangling or matched.

    All links are computed from a single aggregation of row counts per key and table, with no join.
    """
    keys_df = union_with_label(
        "table", {name: df.select(join_key.alias("key")) for name, df in tables.items()}
    )
    key_counts = keys_df.groupBy("key").agg(
        *(count_if(col("table") == name).alias(name) for name in tables)
    )
    has_key = is_present("key")

    def summarize_link(source: str, target: str) -> Column:
        is_dangling = has_key & (col(source) > 0) & (col(target) == 0)
        return named_struct(
            link_name=lit(f"{source}_to_{target}"),
            row_count=sum_if(lit(True), source),
            null_keys=sum_if(~has_key, source),
            dangling=sum_if(is_dangling, source),
            linked=sum_if(has_key & ~is_dangling, source),
            dangling_keys=count_if(is_dangling),
        )

    return key_counts.agg(
        array(*(summarize_link(*link) for link in links)).alias("links")
    ).select(inline("links"))


def count_people_by_match_stage(
    raw: DatasetFrames, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Count clean people by person type and the highest match stage among the vehicles with their vehicle id."""
    stage_ranks = {name: lit(rank) for rank, name in enumerate(MATCH_STAGES)}
    crash_stage = when(rules[CRASH].is_kept(), stage_ranks["matched"]).otherwise(
        stage_ranks["crash_removed"]
    )
    crashes = aggregate_for_join(
        raw[CRASH], [CRASH_ID], F.max(crash_stage).alias("stage")
    )

    units = raw[VEHICLE].withColumns(
        {"vehicle_id": as_number("vehicle_id"), "kept": rules[VEHICLE].is_kept()}
    )
    unit_stage = when(
        col("kept"), coalesce("stage", stage_ranks["crash_missing"])
    ).otherwise(stage_ranks["vehicle_removed"])
    vehicles = (
        units.select(CRASH_ID, "vehicle_id", "kept")
        .join(crashes, CRASH_ID, "left")
        .groupBy("vehicle_id")
        .agg(F.max(unit_stage).alias("stage"))
    )

    people_counts = (
        rules[PEOPLE].clean(raw[PEOPLE]).groupBy("vehicle_id", "person_type").count()
    )
    stage_name = get(
        lit(list(MATCH_STAGES)), coalesce("stage", stage_ranks["vehicle_missing"])
    )
    reason = when(is_present("vehicle_id"), stage_name).otherwise("no_vehicle_id")
    return (
        people_counts.join(vehicles, "vehicle_id", "left")
        .groupBy("person_type", reason.alias("reason"))
        .agg(F.sum("count").alias("person_count"))
    )


def find_mismatched_totals(raw: DatasetFrames) -> DataFrame:
    """Return crashes whose reported totals differ from the distinct counts of their units or injured people."""
    reported_totals = (
        raw[CRASH]
        .groupBy(CRASH_ID)
        .agg(
            F.max(as_integer("num_units")).alias("stated_units"),
            F.max(as_integer("injuries_total")).alias("stated_injuries"),
        )
    )
    unit_counts = (
        raw[VEHICLE]
        .groupBy(CRASH_ID)
        .agg(count_distinct(VEHICLE.record_id).alias("found_units"))
    )
    injured_people = raw[PEOPLE].filter(col("injury_classification").isin(*INJURED))
    injury_counts = injured_people.groupBy(CRASH_ID).agg(
        count_distinct(PEOPLE.record_id).alias("found_injuries")
    )
    return (
        reported_totals.join(unit_counts, CRASH_ID, "left")
        .join(injury_counts, CRASH_ID, "left")
        .fillna(0, ["found_units", "found_injuries"])
        .filter("stated_units != found_units OR stated_injuries != found_injuries")
        .select(
            CRASH_ID, "stated_units", "found_units", "stated_injuries", "found_injuries"
        )
    )


def link_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity between the raw datasets by counting unmatched records in both directions."""
    raw = read_all_raw(spark, data_dir)
    by_crash_id = count_links(
        {"crash": raw[CRASH], "vehicle": raw[VEHICLE], "person": raw[PEOPLE]},
        col(CRASH_ID),
        [
            ("vehicle", "crash"),
            ("person", "crash"),
            ("crash", "vehicle"),
            ("crash", "person"),
        ],
    )
    by_vehicle_id = count_links(
        {"vehicle": raw[VEHICLE], "person": raw[PEOPLE]},
        as_number("vehicle_id"),
        [("person", "vehicle"), ("vehicle", "person")],
    )
    return by_crash_id.unionByName(by_vehicle_id)


def unmatched_people_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why people have no matching crash in the wide table, which excludes them from the charts."""
    return count_people_by_match_stage(read_all_raw(spark, data_dir))


def reconcile_crash_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crashes whose reported unit or injury totals do not match the vehicle and people records."""
    return find_mismatched_totals(read_all_raw(spark, data_dir))
