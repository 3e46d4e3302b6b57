"""Predict injury risk from crash conditions using logistic regression on categorical features."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, try_divide

from crashlake.datasets import CRASH, CRASH_ID, read_raw
from crashlake.functions.parsing import as_integer, normalise_name
from crashlake.lake import Lake
from crashlake.models.examples import (
    STANDARD_CUTOFF,
    is_before,
    drop_conflicting_records,
)
from crashlake.session import materialize

NUMERIC_FEATURES = ("posted_speed_limit", "crash_hour")
TEXT_FEATURES = (
    "first_crash_type",
    "lighting_condition",
    "weather_condition",
    "roadway_surface_cond",
    "device_condition",
    "road_defect",
)
FEATURES = [*NUMERIC_FEATURES, *TEXT_FEATURES]

_HASHED_DIMENSIONS = 2**16
# Precision of the Gaussian prior on each coefficient. Its influence decreases as the training set grows.
_PRIOR_PRECISION = 10.0
_NUM_RISK_BINS = 10_000


def label_crashes(crashes: DataFrame, cutoff: datetime) -> DataFrame:
    """Return non-conflicting crashes with string features, an ``injured`` label and a pre-cutoff flag, ``earlier``."""
    records = drop_conflicting_records(
        crashes, CRASH_ID, [*FEATURES, "crash_date", "injuries_total"]
    )
    features = {name: as_integer(name).cast("string") for name in NUMERIC_FEATURES}
    features |= {name: normalise_name(name) for name in TEXT_FEATURES}
    labels = {"injured": as_integer("injuries_total") > 0, "earlier": is_before(cutoff)}
    return (
        records.withColumns(features | labels)
        .dropna(subset=list(labels))
        .drop("crash_date", "injuries_total")
    )


def fit_risk_model(train_df: DataFrame) -> PipelineModel:
    """Fit on one weighted row per combination of features and label, which gives the same model at lower cost.

    Feature hashing needs no vocabulary, and null and unseen values have no effect. If either class is missing from
    the training data, the model predicts a constant risk.
    """
    combinations = materialize(
        train_df.groupBy(
            *FEATURES, col("injured").cast("double").alias("label")
        ).count()
    )
    class_counts = dict(combinations.groupBy("label").agg(F.sum("count")).collect())
    total = sum(class_counts.values())
    if len(class_counts) < 2:
        risk = (class_counts.get(1.0, 0) + 0.5) / (total + 1)
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, DOUBLE({risk}) AS risk FROM __THIS__"
                )
            ]
        )
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=_HASHED_DIMENSIONS
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_PRECISION / total,
        standardization=False,
        tol=1e-5,
    )
    return Pipeline(stages=[hasher, regression]).fit(combinations)


def score(model: PipelineModel, crashes: DataFrame) -> DataFrame:
    """Return the id, ``injured`` label and predicted ``risk`` for each labelled crash."""
    predictions = model.transform(crashes)
    risk = (
        col("risk")
        if "risk" in predictions.columns
        else vector_to_array(col("probability"))[1]
    )
    return predictions.select(CRASH_ID, "injured", risk.alias("risk"))


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the crash count, observed injury rate, mean predicted risk, Brier score and ROC AUC."""
    label = col("injured").cast("int")
    risk_bins = predictions.groupBy(
        floor(col("risk") * _NUM_RISK_BINS).alias("band")
    ).agg(
        F.sum(label).alias("hurt"),
        F.sum(1 - label).alias("unhurt"),
        F.sum("risk").alias("risk"),
        F.sum((col("risk") - label) ** 2).alias("squared_error"),
    )
    lower_ranked_negatives = (
        F.sum("unhurt").over(Window.orderBy("band")) - col("unhurt") / 2
    )
    crash_count = F.sum(col("hurt") + col("unhurt"))
    pair_count = F.sum("hurt").cast("double") * F.sum("unhurt")
    return risk_bins.withColumn("outranked", lower_ranked_negatives).agg(
        coalesce(crash_count, lit(0)).alias("crash_count"),
        (F.sum("hurt") / crash_count).alias("injured_share"),
        (F.sum("risk") / crash_count).alias("mean_risk"),
        (F.sum("squared_error") / crash_count).alias("brier_score"),
        try_divide(F.sum(col("hurt") * col("outranked")), pair_count).alias(
            "area_under_roc"
        ),
    )


def injury_risk_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = STANDARD_CUTOFF,
) -> DataFrame:
    """Train an injury risk model on crashes before the cutoff, save it, and score the remaining crashes.

    Evaluation metrics for the scored crashes are written to the ``injury_risk_quality`` report.
    """
    lake = Lake.at(spark, output)
    crashes = materialize(label_crashes(read_raw(spark, data_dir, CRASH), cutoff))
    path = lake.folder("models", "injury_risk")
    fit_risk_model(crashes.filter("earlier")).write().overwrite().save(path)
    predictions = lake.report("injury_risk").replace(
        score(PipelineModel.load(path), crashes.filter("NOT earlier"))
    )
    lake.report("injury_risk_quality").replace(evaluate_predictions(predictions))
    return predictions
