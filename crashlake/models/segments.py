"""Cluster crashes into segments with k-means and generate a readable profile for each segment."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    format_string,
    lit,
    sort_array,
    struct,
    when,
)

from crashlake.datasets import (
    CRASH,
    CRASH_ID,
    PEOPLE,
    VEHICLE,
    VULNERABLE_ROLES,
    DatasetFrames,
)
from crashlake.functions.parsing import normalise_name
from crashlake.lake import Lake
from crashlake.plans.clean import read_and_clean_all
from crashlake.session import materialize

ENVIRONMENT_COLUMNS = (
    "weather_condition",
    "lighting_condition",
    "roadway_surface_cond",
    "traffic_control_device",
    "trafficway_type",
    "first_crash_type",
)
UNINFORMATIVE_VALUES = ("UNKNOWN", "OTHER")

# Feature hashing encodes every feature, regardless of the cardinality of the categorical columns.
_FEATURE_DIMENSIONS = 1 << 14
_NUM_TOP_FEATURES = 4
_MIN_FEATURE_SHARE = 0.25
_MIN_FEATURE_LIFT = 1.2


def build_crash_features(clean_dfs: DatasetFrames) -> DataFrame:
    """Return one row per cleaned crash with its text features in ``traits``, plus ``injuries`` (not a feature)."""
    environment_features = [
        when(
            ~normalise_name(name).isin(*UNINFORMATIVE_VALUES),
            concat(lit(f"{name}="), normalise_name(name)),
        )
        for name in ENVIRONMENT_COLUMNS
    ]
    speed_limit = col("posted_speed_limit")
    hour = col("crash_hour")
    environment_features += [
        when(speed_limit <= 20, "slow road").when(speed_limit >= 40, "fast road"),
        when((hour >= 22) | (hour < 5), "at night"),
    ]
    most_severe_report = F.max(
        struct(
            col("injuries_total").alias("injuries"),
            array(*environment_features).alias("setting"),
        )
    )
    crashes = (
        clean_dfs[CRASH]
        .groupBy(CRASH_ID)
        .agg(most_severe_report.alias("report"))
        .select(CRASH_ID, "report.*")
    )

    vehicle_features = _aggregate_features_by_crash(
        clean_dfs[VEHICLE],
        "vehicles",
        {
            "parked vehicle": col("unit_type") == "PARKED",
            "commercial vehicle": col("cmrc_veh_i") == "Y",
            "vehicle built before 2005": col("vehicle_year") < 2005,
            "speeding vehicle": col("exceed_speed_limit_i") == "Y",
        },
    )
    people_features = _aggregate_features_by_crash(
        clean_dfs[PEOPLE],
        "people",
        {
            "pedestrian or cyclist": col("person_type").isin(*VULNERABLE_ROLES),
            "passengers": col("person_type") == "PASSENGER",
            "child": col("age").between(0, 15),
            "senior": col("age").between(65, 110),
            "no safety equipment": col("safety_equipment") == "NOT USED",
        },
    )
    joined_df = crashes.join(vehicle_features, CRASH_ID, "left").join(
        people_features, CRASH_ID, "left"
    )
    features = concat(
        *(coalesce(name, array()) for name in ("setting", "vehicles", "people"))
    )
    return joined_df.select(
        CRASH_ID, array_compact(features).alias("traits"), "injuries"
    )


def assign_segments(crashes: DataFrame, segments: int, seed: int) -> DataFrame:
    """Add ``segment_no`` to each crash, fitting k-means on distinct feature combinations weighted by count."""
    combination_counts = materialize(crashes.groupBy("traits").count())
    if len(combination_counts.take(2)) < 2:
        return crashes.withColumn("segment_no", lit(0))
    encoder = HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=_FEATURE_DIMENSIONS,
        binary=True,
    )
    k_means = KMeans(
        k=segments, weightCol="count", predictionCol="segment_no", seed=seed
    )
    return (
        Pipeline(stages=[encoder, k_means])
        .fit(combination_counts)
        .transform(crashes)
        .drop("features")
    )


def describe_segments(segmented_df: DataFrame) -> DataFrame:
    """Return each segment's size, injury statistics and frequent features with the highest lift over all crashes."""
    segments = segmented_df.groupBy("segment_no").agg(
        count("*").alias("crash_count"),
        avg((col("injuries") > 0).cast("int")).alias("injury_crash_share"),
        avg("injuries").alias("injuries_per_crash"),
    )
    segments = segments.withColumn(
        "crash_share", col("crash_count") / segmented_df.agg(count("*")).scalar()
    )

    counts = (
        segmented_df.select("segment_no", explode("traits").alias("trait"))
        .groupBy("segment_no", "trait")
        .count()
    )
    share_of_feature = col("count") / F.sum("count").over(Window.partitionBy("trait"))
    feature_stats = counts.join(segments, "segment_no").withColumns(
        {
            "share": col("count") / col("crash_count"),
            "lift": share_of_feature / col("crash_share"),
        }
    )
    distinctive_features = feature_stats.filter(
        (col("share") >= _MIN_FEATURE_SHARE) & (col("lift") >= _MIN_FEATURE_LIFT)
    )
    description = format_string(
        "%s (%.0f%%, %.1f times the usual)", "trait", col("share") * 100, "lift"
    )
    features_by_lift = sort_array(
        collect_list(struct("lift", description.alias("wording"))), asc=False
    )
    profiles = distinctive_features.groupBy("segment_no").agg(
        array_join(
            F.slice(features_by_lift, 1, _NUM_TOP_FEATURES)["wording"], "; "
        ).alias("profile")
    )
    summary_df = segments.join(profiles, "segment_no", "left").fillna(
        "nothing stands out", "profile"
    )
    return summary_df.select(
        "segment_no",
        "profile",
        "crash_count",
        "crash_share",
        "injury_crash_share",
        "injuries_per_crash",
    )


def _aggregate_features_by_crash(
    df: DataFrame, output_column: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Build an array per crash with each feature's name if any row meets its condition, and null otherwise."""
    matched_features = (
        when(bool_or(condition), feature) for feature, condition in conditions.items()
    )
    return df.groupBy(CRASH_ID).agg(array(*matched_features).alias(output_column))


def crash_profile_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    segments: int = 8,
    seed: int = 1,
) -> DataFrame:
    """Cluster crashes by road, weather, vehicle and occupant attributes, and describe each segment.

    Writes each crash's segment assignment to the ``crash_segments`` report.
    """
    crashes = materialize(build_crash_features(read_and_clean_all(spark, data_dir)))
    segmented_df = (
        Lake.at(spark, output)
        .report("crash_segments")
        .replace(assign_segments(crashes, segments, seed))
    )
    return describe_segments(segmented_df)
