"""Cleaning stage: convert raw records into the three typed tables and track filtered and rejected rows."""

from __future__ import annotations

import logging
from itertools import chain

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    when,
)
from pyspark.sql.types import StructType

from crashlake.datasets import (
    CRASH,
    DATASETS,
    PEOPLE,
    STORAGE_COLUMNS,
    VEHICLE,
    Dataset,
    DatasetFrames,
    union_by_dataset,
    read_all_raw,
    read_raw,
)
from crashlake.functions.columns import serialize_row, deserialize_rows
from crashlake.lake import UNIT_ID_TEXT, Lake, get_clean_key_column
from crashlake.operators.cleaning import (
    BAD_VALUE,
    KEPT,
    QUARANTINE_REASON_COLUMN,
    CleaningRules,
)
from crashlake.operators.columns import require_columns
from crashlake.plans.rules import STANDARD_RULES, Rules
from crashlake.session import map_concurrently, create_small_dataframe

log = logging.getLogger(__name__)

_OUTCOME_COLUMN = "_outcome"
_REJECTED_COLUMN = "_rejected"
_IS_KEPT_COLUMN = "_is_kept"


def read_and_clean(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read an input table and apply the standard cleaning rules, for jobs that do not write a clean table."""
    return STANDARD_RULES[dataset].clean(read_raw(spark, data_dir, dataset))


def read_and_clean_all(spark: SparkSession, data_dir: str) -> DatasetFrames:
    """Read and clean all three input tables without writing the results."""
    return map_concurrently(
        spark, lambda dataset: read_and_clean(spark, data_dir, dataset), DATASETS
    )


def clean_for_storage(
    raw_df: DataFrame, dataset: Dataset, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Clean raw rows and include the upsert key used to apply corrections to the stored table."""
    return rules[dataset].clean(_add_upsert_key(raw_df, dataset))


def write_clean_table(
    raw_df: DataFrame,
    dataset: Dataset,
    lake: Lake,
    rules: Rules = STANDARD_RULES,
    observation: Observation | None = None,
) -> DataFrame:
    """Overwrite a dataset's clean and quarantine tables, and return the stored clean rows.

    The raw rows are scanned once. The same pass records row counts per outcome in ``observation``, if given.
    """
    dataset_rules = rules[dataset]
    outcome = col(_OUTCOME_COLUMN)
    dataset_rules.check_columns(raw_df)
    counts = (count_if(outcome == name).alias(name) for name in dataset_rules.outcomes)
    classified_df = raw_df.withColumn(_OUTCOME_COLUMN, dataset_rules.outcome()).observe(
        observation or "outcomes", *counts
    )
    is_rejected = outcome == BAD_VALUE
    quarantine_schema = StructType([*raw_df.schema]).add(
        QUARANTINE_REASON_COLUMN, "string"
    )
    filtered_df = classified_df.filter(outcome.isin(KEPT, BAD_VALUE)).withColumn(
        QUARANTINE_REASON_COLUMN, when(is_rejected, dataset_rules.reason())
    )
    filtered_df = filtered_df.withColumn(
        _REJECTED_COLUMN, when(is_rejected, serialize_row(quarantine_schema.names))
    ).drop(QUARANTINE_REASON_COLUMN)

    # Serialize rejected rows into the key column so one write with the clean schema can hold valid and rejected rows.
    key = get_clean_key_column(dataset)
    flagged_df = dataset_rules.converted(
        _add_upsert_key(filtered_df, dataset)
    ).withColumns(
        {key: coalesce(_REJECTED_COLUMN, key), _IS_KEPT_COLUMN: outcome == KEPT}
    )

    def write_quarantine(rejected_df: DataFrame) -> None:
        lake.quarantine(dataset.name).replace(
            rejected_df.select(deserialize_rows(key, quarantine_schema))
        )
        lake.forget_corrections(dataset)

    stored_df = lake.clean(dataset).replace_with_part(
        flagged_df.drop(_OUTCOME_COLUMN, _REJECTED_COLUMN),
        _IS_KEPT_COLUMN,
        write_quarantine,
    )
    return stored_df.drop(UNIT_ID_TEXT)


def _add_upsert_key(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    return raw_df.drop(*STORAGE_COLUMNS).withColumn(
        get_clean_key_column(dataset), col(dataset.record_id)
    )


def validate_input_schemas(raw_dfs: DatasetFrames, rules: Rules) -> None:
    """Raise if any dataset is missing a column required by its cleaning rules or its clean table."""
    for dataset, df in raw_dfs.items():
        rules[dataset].check_columns(df)
        require_columns(df, set(dataset.columns) - set(rules[dataset].drop))


def write_clean_tables(
    raw_dfs: DatasetFrames, lake: Lake, rules: Rules = STANDARD_RULES
) -> DatasetFrames:
    """Overwrite the clean tables of the given datasets. Nothing is written if any input is missing a column."""
    validate_input_schemas(raw_dfs, rules)
    return map_concurrently(
        lake.spark,
        lambda dataset: write_clean_table(raw_dfs[dataset], dataset, lake, rules),
        raw_dfs,
    )


def read_raw_for_missing_tables(lake: Lake, data_dir: str) -> DatasetFrames:
    """Read the input tables for datasets that have no clean table in the lake yet."""
    missing_datasets = [
        dataset for dataset in DATASETS if not lake.clean(dataset).exists()
    ]
    return map_concurrently(
        lake.spark,
        lambda dataset: read_raw(lake.spark, data_dir, dataset),
        missing_datasets,
    )


def count_conversion_failures(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Count conversion failures per column in rows that pass the filters; ``published`` is true if no column has any."""
    checks = rules.convertible()
    failure_counts = array(
        *(count_if(~is_convertible) for is_convertible in checks.values())
    )
    totals_df = raw_df.filter(rules.passes_filters()).agg(
        count("*").alias("checked_rows"), failure_counts.alias("failing")
    )
    return totals_df.select(
        explode(map_from_arrays(lit(list(checks)), "failing")).alias(
            "column_name", "failing_rows"
        ),
        "checked_rows",
        (array_max("failing") == 0).alias("published"),
    ).select("column_name", "checked_rows", "failing_rows", "published")


def clean_crashes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the clean crash table with crashes that have a street direction, casting counts to integers."""
    return write_clean_table(
        read_raw(spark, data_dir, CRASH), CRASH, Lake.at(spark, output)
    )


def clean_vehicles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the clean vehicle table with motor vehicles that have a plate state and a valid model year."""
    return write_clean_table(
        read_raw(spark, data_dir, VEHICLE), VEHICLE, Lake.at(spark, output)
    )


def clean_people(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the clean people table with rows whose vehicle ID and age are numeric or missing."""
    return write_clean_table(
        read_raw(spark, data_dir, PEOPLE), PEOPLE, Lake.at(spark, output)
    )


def clean_all_datasets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Overwrite all three clean tables and return raw row counts by dataset and cleaning outcome."""
    lake = Lake.at(spark, output)
    raw_dfs = read_all_raw(spark, data_dir)
    validate_input_schemas(raw_dfs, rules)

    def clean_and_count(dataset: Dataset) -> list[tuple[str, str, int]]:
        observation = Observation()
        write_clean_table(raw_dfs[dataset], dataset, lake, rules, observation)
        return [
            (dataset.name, outcome, row_count)
            for outcome, row_count in observation.get.items()
            if row_count
        ]

    counts = chain.from_iterable(
        map_concurrently(spark, clean_and_count, DATASETS).values()
    )
    return create_small_dataframe(
        spark, counts, "dataset string, outcome string, row_count long"
    )


def strict_load_gate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Overwrite each clean table only if its dataset has no conversion failures; otherwise leave it unchanged.

    Returns the failure counts per column and writes them to the ``load_gate_<dataset>`` reports.
    """
    lake = Lake.at(spark, output)
    raw_dfs = read_all_raw(spark, data_dir)
    validate_input_schemas(raw_dfs, rules)

    def load_if_valid(dataset: Dataset) -> DataFrame:
        report_df = lake.report(f"load_gate_{dataset.name}").replace(
            count_conversion_failures(raw_dfs[dataset], rules[dataset])
        )
        if report_df.first().published:
            lake.replace_clean(
                dataset, clean_for_storage(raw_dfs[dataset], dataset, rules)
            )
        else:
            log.warning(
                "Dataset %s has values that do not convert and was not loaded",
                dataset.name,
            )
        return report_df

    return union_by_dataset(spark, load_if_valid)
