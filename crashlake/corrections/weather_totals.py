"""Incrementally update the injury totals by weather from crash corrections, without rescanning people."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from crashlake.corrections.upsert import with_null_version
from crashlake.dashboard.charts import INJURIES, PERSON_COUNT
from crashlake.dashboard.wide_source import count_wide_rows_per_crash
from crashlake.datasets import (
    CRASH,
    CRASH_ID,
    PEOPLE,
    VEHICLE,
    DatasetFrames,
    read_updates,
)
from crashlake.functions.predicates import is_present
from crashlake.lake import Lake
from crashlake.operators.versions import VERSION_COLUMNS, get_unapplied_versions
from crashlake.plans.clean import read_and_clean_all
from crashlake.plans.rules import STANDARD_RULES
from crashlake.session import materialize, run_concurrently

WEATHER_COLUMN = "weather_condition"

_CORRECTION_NO = "correction_no"


class WeatherTotals:
    """The ``weather_totals`` report and the per-crash state used to update it incrementally.

    A crash contributes its injuries once per person joined to it. Crash corrections never change those person
    counts, so the delta for each correction is the crash's new contribution minus its previous one.
    """

    def __init__(self, lake: Lake) -> None:
        self.totals = lake.report("weather_totals")
        self._head_counts = lake.state("weather_head_counts")
        self._crashes = lake.state("weather_crashes", CRASH_ID)
        self._movements = lake.state("weather_movements", _CORRECTION_NO)

    def is_started(self) -> bool:
        """Return whether the initial totals have been computed."""
        return self._movements.exists()

    def start(self, clean_dfs: DatasetFrames) -> None:
        """Initialise the state and totals from the given clean tables."""
        person_counts, crashes = run_concurrently(
            self.totals.spark,
            lambda: self._head_counts.replace(
                count_wide_rows_per_crash(clean_dfs[VEHICLE], clean_dfs[PEOPLE])
            ),
            lambda: self._crashes.replace(
                _with_correction_no(
                    with_null_version(_aggregate_injuries_per_crash(clean_dfs[CRASH])),
                    0,
                )
            ),
        )
        self._store_totals(
            self._movements.replace(
                _with_correction_no(
                    _compute_weather_contribution(
                        crashes, person_counts, is_correction=False
                    ),
                    0,
                )
            )
        )

    def correct(self, updates: DataFrame) -> DataFrame:
        """Apply crash updates and return the new totals. Previously applied updates are ignored."""
        state_df = self._crashes.read()
        corrections = materialize(_build_correction_rows(updates, state_df))
        retractions = state_df.drop(_CORRECTION_NO).join(
            corrections, CRASH_ID, "left_semi"
        )
        signed_changes = corrections.withColumn("sign", lit(1)).unionByName(
            retractions.withColumn("sign", lit(-1))
        )
        # Derive the number from the stored state, so a retry after a failure between the merges overwrites its deltas.
        correction_no = (state_df.agg(F.max(_CORRECTION_NO)).first()[0] or 0) + 1
        deltas = _with_correction_no(
            _compute_weather_contribution(
                signed_changes, self._head_counts.read(), is_correction=True
            ),
            correction_no,
        )
        self._movements.merge(
            deltas,
            removed=_with_correction_no(self.totals.spark.range(1), correction_no),
        )
        self._crashes.merge(_with_correction_no(corrections, correction_no))
        return self._store_totals(self._movements.read())

    def _store_totals(self, deltas: DataFrame) -> DataFrame:
        def sum_baseline(measure: str) -> Column:
            return F.sum(when(col("is_correction"), 0).otherwise(col(measure)))

        totals = deltas.groupBy(WEATHER_COLUMN).agg(
            sum_baseline(INJURIES).alias("total_before"),
            F.sum(INJURIES).alias("total_after"),
            ((sum_baseline(PERSON_COUNT) > 0) | (F.sum(PERSON_COUNT) > 0)).alias(
                "occurs"
            ),
        )
        difference = col("total_after") - col("total_before")
        return self.totals.replace(
            totals.filter("occurs").drop("occurs").withColumn("difference", difference)
        )


def _with_correction_no(df: DataFrame, correction_no: int) -> DataFrame:
    return df.withColumn(_CORRECTION_NO, lit(correction_no))


def _aggregate_injuries_per_crash(crashes: DataFrame) -> DataFrame:
    return crashes.groupBy(CRASH_ID, WEATHER_COLUMN).agg(
        count("*").alias("copies"), F.sum(INJURIES).alias(INJURIES)
    )


def _build_correction_rows(updates: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return the new state of each corrected crash. A crash that now fails cleaning only tracks its version."""
    rules = STANDARD_RULES[CRASH]
    projected_updates = updates.select(
        CRASH_ID,
        when(rules.is_kept(), col(WEATHER_COLUMN)).alias(WEATHER_COLUMN),
        lit(1).cast("bigint").alias("copies"),
        rules.clean_value(INJURIES).alias(INJURIES),
        *VERSION_COLUMNS,
    )
    return get_unapplied_versions(projected_updates, state_df, CRASH_ID)


def _compute_weather_contribution(
    crashes: DataFrame, person_counts: DataFrame, is_correction: bool
) -> DataFrame:
    weight = col("heads") * col("sign") if is_correction else col("heads")
    matched_df = crashes.filter(is_present(WEATHER_COLUMN)).join(
        person_counts, CRASH_ID
    )
    return matched_df.groupBy(WEATHER_COLUMN).agg(
        F.sum(weight * col(INJURIES)).alias(INJURIES),
        F.sum(weight * col("copies")).alias(PERSON_COUNT),
        lit(is_correction).alias("is_correction"),
    )


def refresh_report_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the crash updates to the stored injury totals by weather, and return the totals before and after.

    If the totals do not exist yet, they are first initialised from the raw tables.
    """
    weather_totals = WeatherTotals(Lake.at(spark, output))
    if not weather_totals.is_started():
        weather_totals.start(read_and_clean_all(spark, data_dir))
    return weather_totals.correct(read_updates(spark, data_dir, CRASH))
