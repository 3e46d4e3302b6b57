"""Impute a vehicle's type from its make, model and use, instead of filling in a constant.

The model is a lookup table of the most frequent type in each context (a combination of feature values).
Prediction uses the most specific context in the model, backing off as far as the global mode.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    get,
    lit,
    min_by,
    posexplode,
    struct,
    to_json,
)

from crashlake.datasets import VEHICLE, read_raw
from crashlake.lake import Lake
from crashlake.models.examples import (
    STANDARD_CUTOFF,
    is_before,
    drop_conflicting_records,
)
from crashlake.operators.skew import salted_join
from crashlake.session import materialize
from crashlake.sources.tables import Table

FEATURES = ("make", "model", "vehicle_use")
UNKNOWN_TYPE = "UNKNOWN/NA"

# Ordered from most to least specific, each with its minimum support (number of units with the same type).
BACKOFF_CONTEXTS = (
    (FEATURES, 5),
    (("make", "model"), 1),
    (("make",), 1),
    (("vehicle_use",), 1),
    ((), 1),
)


def has_known_type() -> Column:
    """Return whether the reported vehicle type is known. The result is never null."""
    return coalesce(col("vehicle_type") != UNKNOWN_TYPE, lit(False))


def fit_type_model(training_df: DataFrame) -> DataFrame:
    """Return the modal type per ``level`` and ``context`` as ``predicted_type``, breaking ties alphabetically."""
    counts = (
        training_df.groupBy(*FEATURES, "vehicle_type")
        .count()
        .select(_explode_contexts(), "vehicle_type", "count")
    )
    type_counts = counts.groupBy("level", "context", "vehicle_type").agg(
        F.sum("count").alias("units")
    )
    min_support = get(
        lit([min_units for _, min_units in BACKOFF_CONTEXTS]), col("level")
    )
    modal_type = F.min(struct(-col("units"), "vehicle_type"))["vehicle_type"]
    return (
        type_counts.filter(col("units") >= min_support)
        .groupBy("level", "context")
        .agg(modal_type.alias("predicted_type"))
    )


def predict_types(model: DataFrame, units: DataFrame) -> DataFrame:
    """Return each unit's reported and predicted type, looking up each distinct feature combination once."""
    units = units.withColumn("features", _context_key(FEATURES))
    contexts = (
        units.select("features", *FEATURES)
        .distinct()
        .select("features", _explode_contexts())
    )
    predictions = (
        contexts.join(model, ["level", "context"])
        .groupBy("features")
        .agg(min_by("predicted_type", "level").alias("predicted_type"))
    )
    reported_types = units.select(VEHICLE.record_id, "vehicle_type", "features")
    return salted_join(reported_types, predictions, "features", "left").drop("features")


def type_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the number of units of known type and the prediction accuracy on them."""
    is_correct = col("vehicle_type").eqNullSafe(col("predicted_type")).cast("int")
    return predictions.filter(has_known_type()).agg(
        count("*").alias("known_units"), avg(is_correct).alias("accuracy")
    )


def _context_key(features: tuple[str, ...]) -> Column:
    """Encode the feature values as a JSON string for use as a null-safe join key."""
    return to_json(struct(*features)) if features else lit("{}")


def _explode_contexts() -> Column:
    return posexplode(
        array(*(_context_key(features) for features, _ in BACKOFF_CONTEXTS))
    ).alias("level", "context")


def impute_vehicle_type(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = STANDARD_CUTOFF,
) -> DataFrame:
    """Train on vehicles of known type before the cutoff, save the model, and predict the remaining vehicles.

    Writes the accuracy on held-out vehicles of known type to the ``vehicle_type_accuracy`` report.
    """
    lake = Lake.at(spark, output)
    vehicles = read_raw(spark, data_dir, VEHICLE)
    records = drop_conflicting_records(
        vehicles, VEHICLE.record_id, [*FEATURES, "vehicle_type", "crash_date"]
    )
    is_training_example = has_known_type() & is_before(cutoff).eqNullSafe(True)
    units = materialize(
        records.withColumn("is_example", is_training_example).drop("crash_date")
    )

    model = Table(spark, lake.folder("models", "vehicle_type")).replace(
        fit_type_model(units.filter("is_example"))
    )
    predictions = lake.report("vehicle_types").replace(
        predict_types(model, units.filter("NOT is_example"))
    )
    lake.report("vehicle_type_accuracy").replace(type_accuracy(predictions))
    return predictions
