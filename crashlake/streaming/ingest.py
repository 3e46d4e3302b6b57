"""Streaming ingestion: land responses, clean vehicles and append to the wide table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from crashlake.datasets import (
    CRASH,
    DATASETS,
    FEED_TABLE,
    PEOPLE,
    RECORD_NO,
    RESPONSE_ID,
    VEHICLE,
    Dataset,
    union_by_dataset,
)
from crashlake.functions.columns import named_struct, serialize_row, deserialize_rows
from crashlake.functions.json_arrays import parse_records
from crashlake.lake import UNIT_ID_TEXT, Lake
from crashlake.operators.columns import select_columns
from crashlake.operators.skew import estimate_hot_keys, skew_safe_semi_join
from crashlake.plans.clean import read_and_clean
from crashlake.plans.merge import (
    WIDE_COLUMNS,
    vehicle_crash_pairs,
    join_people_to_crash_vehicle_pairs,
)
from crashlake.plans.rules import STANDARD_RULES, Rules
from crashlake.session import materialized, run_concurrently
from crashlake.sources.json_files import (
    inspect_bodies,
    get_invalid_rows,
    build_record_schema,
    filter_valid_rows,
)
from crashlake.sources.portal import RESPONSE_SCHEMA, is_http_ok
from crashlake.sources.relational import get_catalog_store
from crashlake.streaming.copies import deduplicate_stream
from crashlake.streaming.runner import (
    DEFAULT_NUM_BATCHES,
    batch_name,
    start_stream,
    stream_input,
    extend_input_schema,
)

# Maximum number of vehicle ids per batch to push into the scan of the stored pairs for bucket pruning.
MAX_LOOKUP_IDS = 1000

_VEHICLE_HASH = "_vehicle_hash"


def land_responses(
    responses: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append the records of every valid response to the raw zone, with all their fields and lineage columns.

    Invalid responses are written to the ``responses`` quarantine table.
    """

    def land_dataset(
        valid_df: DataFrame, inspected_df: DataFrame, name: str, dataset: Dataset
    ) -> None:
        dataset_filter = col("dataset") == dataset.name
        schema = build_record_schema(
            inspected_df.filter(dataset_filter), dataset.columns
        )
        records = valid_df.filter(dataset_filter & is_http_ok()).select(
            col("response_id").alias(RESPONSE_ID),
            posexplode(parse_records("body", schema)).alias(RECORD_NO, "record"),
        )
        lake.raw(dataset).append(
            records.select("record.*", RESPONSE_ID, RECORD_NO), name
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        name = batch_name(batch_id)
        with materialized(
            inspect_bodies(batch_df, by=["dataset"], is_usable=is_http_ok())
        ) as inspected_df:
            valid_df = filter_valid_rows(batch_df, inspected_df, "response_id")
            run_concurrently(
                lake.spark,
                *(
                    partial(land_dataset, valid_df, inspected_df, name, dataset)
                    for dataset in DATASETS
                ),
                lambda: lake.quarantine("responses").append(
                    get_invalid_rows(inspected_df), name
                ),
            )

    return start_stream(
        responses, lake, "land_responses", write_batch, trigger_interval
    )


def start_vehicle_cleaning_stream(
    vehicles: DataFrame,
    lake: Lake,
    rules: Rules = STANDARD_RULES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Clean vehicle rows and append them to the clean table, dropping duplicates however late they arrive.

    Rows that fail a type conversion are also deduplicated, then quarantined.
    """
    vehicle_rules = rules[VEHICLE]
    flagged_df = vehicles.filter(vehicle_rules.passes_filters()).withColumn(
        "_is_kept", vehicle_rules.is_kept()
    )
    is_valid = col("_is_kept")
    clean_row = named_struct(
        **{
            name: vehicle_rules.clean_value(name)
            for name in vehicle_rules.clean(vehicles).columns
        }
    )
    # Serialize the few rejected rows into one JSON column so that valid rows need not carry every raw column.
    classified_df = flagged_df.select(
        when(is_valid, clean_row).alias("clean"),
        when(~is_valid, serialize_row(vehicles.columns)).alias("rejected"),
        col(VEHICLE.record_id).alias(UNIT_ID_TEXT),
    )
    deduplicated_df = deduplicate_stream(classified_df, ["clean", "rejected"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        name = batch_name(batch_id)
        with materialized(batch_df) as new_rows:
            clean_df = new_rows.dropna(subset="clean").select("clean.*", UNIT_ID_TEXT)
            rejected_df = new_rows.select(deserialize_rows("rejected", vehicles.schema))
            run_concurrently(
                lake.spark,
                lambda: lake.clean(VEHICLE).append(clean_df, name),
                lambda: lake.quarantine(VEHICLE.name).append(
                    vehicle_rules.rejected(rejected_df), name
                ),
            )

    return start_stream(
        deduplicated_df, lake, "clean_vehicles", write_batch, trigger_interval
    )


def write_bucketed_pairs(pairs: DataFrame, lake: Lake, table_name: str) -> DataFrame:
    """Write the vehicle-crash pairs that people are joined to, bucketed by ``vehicle_id_cv``.

    The bucket column is a hash of the id, because Spark does not use bucketing on a floating-point key.
    """
    catalog = get_catalog_store(lake.spark, lake.folder("state"))
    num_buckets = lake.spark.conf.get("spark.sql.shuffle.partitions")
    hashed_df = pairs.withColumn(_VEHICLE_HASH, xxhash64("vehicle_id_cv"))
    catalog.replace_bucketed(table_name, hashed_df, _VEHICLE_HASH, int(num_buckets))
    return catalog.read(table_name)


def lookup_pairs(people: DataFrame, pairs: DataFrame) -> DataFrame:
    """Filter the output of ``write_bucketed_pairs`` to the rows that can join to ``people``.

    Small inputs scan only the buckets that hold their ids. At any input size, only the ids are shuffled or broadcast.
    """
    hashes_df = people.select(xxhash64("vehicle_id").alias(_VEHICLE_HASH))
    lookup_hashes = [
        value for (value,) in hashes_df.distinct().take(MAX_LOOKUP_IDS + 1)
    ]
    if len(lookup_hashes) <= MAX_LOOKUP_IDS:
        pairs = pairs.filter(col(_VEHICLE_HASH).isin(lookup_hashes))
    return skew_safe_semi_join(pairs, hashes_df, _VEHICLE_HASH).drop(_VEHICLE_HASH)


def read_current_clean_table(lake: Lake, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read the lake's clean table with corrections applied, falling back to cleaning the input table on the fly."""
    has_table = lake.clean(dataset).exists()
    return (
        lake.read_clean((dataset,))[dataset]
        if has_table
        else read_and_clean(lake.spark, data_dir, dataset)
    )


def extend_wide_table(
    people: DataFrame,
    pairs: DataFrame,
    lake: Lake,
    rules: Rules = STANDARD_RULES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Clean incoming people, join them to the pairs from ``write_bucketed_pairs`` and append to the wide table."""
    hot_keys = estimate_hot_keys(pairs, "vehicle_id_cv")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        name = batch_name(batch_id)
        with materialized(rules[PEOPLE].clean(batch_df)) as clean_df:
            run_concurrently(
                lake.spark,
                lambda: lake.clean(PEOPLE).append(clean_df, name),
                lambda: lake.wide.append(
                    join_people_to_crash_vehicle_pairs(
                        clean_df, lookup_pairs(clean_df, pairs), hot_keys
                    ),
                    name,
                ),
                lambda: lake.quarantine(PEOPLE.name).append(
                    rules[PEOPLE].rejected(batch_df), name
                ),
            )

    return start_stream(people, lake, "wide_table", write_batch, trigger_interval)


def stream_land_pages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream the recorded portal responses into the raw zone exactly once, and return one row per landed record."""
    lake = Lake.at(spark, output)
    responses = stream_input(
        lake, "land_responses", data_dir, FEED_TABLE, RESPONSE_SCHEMA, batches
    )
    land_responses(responses, lake).awaitTermination()

    def read_landed_records(dataset: Dataset) -> DataFrame:
        lineage_df = (
            lake.raw(dataset)
            .read()
            .select(RESPONSE_ID, RECORD_NO, dataset.record_id, "crash_date")
        )
        return lineage_df.toDF("response_id", "record_no", "record_id", "crash_date")

    return union_by_dataset(spark, read_landed_records).select(
        "response_id", "record_no", "dataset", "record_id", "crash_date"
    )


def stream_clean_vehicles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Clean the raw vehicles as a stream, dropping redelivered duplicates, and return the clean table."""
    lake = Lake.at(spark, output)
    schema = extend_input_schema(spark, data_dir, VEHICLE.table, VEHICLE.schema)
    vehicles = stream_input(
        lake,
        "clean_vehicles",
        data_dir,
        VEHICLE.table,
        schema,
        batches,
        ignores_repeats=True,
    )
    start_vehicle_cleaning_stream(vehicles, lake).awaitTermination()
    return lake.clean(VEHICLE).read().drop(UNIT_ID_TEXT)


def stream_wide_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Join a stream of raw people to the lake's clean crashes and vehicles, and append to the wide table."""
    lake = Lake.at(spark, output)
    crashes, vehicles = (
        read_current_clean_table(lake, data_dir, dataset)
        for dataset in (CRASH, VEHICLE)
    )
    pairs = write_bucketed_pairs(
        vehicle_crash_pairs(crashes, vehicles), lake, "vehicle_crash_pairs"
    )
    schema = extend_input_schema(spark, data_dir, PEOPLE.table, PEOPLE.schema)
    people = stream_input(lake, "wide_table", data_dir, PEOPLE.table, schema, batches)
    extend_wide_table(people, pairs, lake).awaitTermination()
    return select_columns(lake.wide.read(), WIDE_COLUMNS)
