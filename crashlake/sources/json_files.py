"""Read and write UTF-8 files that each contain one JSON array of flat objects.

These files are not splittable, so parallelism comes from having many files of bounded size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    btrim,
    coalesce,
    col,
    concat,
    explode_outer,
    floor,
    inline,
    length,
    lit,
    raise_error,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from crashlake.functions.columns import string_schema
from crashlake.functions.json_arrays import (
    count_records,
    parse_records,
    parse_record_keys,
)
from crashlake.operators.columns import SchemaError
from crashlake.session import materialize, create_small_dataframe
from crashlake.sources import folders
from crashlake.sources.portal import Download

# A body with more distinct keys than this is not tabular data and is treated as invalid.
MAX_KEYS_PER_BODY = 1000
MAX_COLUMNS = 5000

_JSON_WHITESPACE = " \t\r\n"


class InvalidFileError(ValueError):
    """Raised when a file is not one complete JSON array of objects."""


@dataclass(frozen=True)
class FileScan:
    """Scan result: ``records`` from valid files as string columns, and ``invalid`` files as ``file`` and ``body``."""

    records: DataFrame
    invalid: DataFrame

    def records_or_fail(self) -> DataFrame:
        """Return the records, or raise ``InvalidFileError`` if any file is invalid."""
        first_invalid = self.invalid.select("file").first()
        if first_invalid:
            raise InvalidFileError(
                f"Not one JSON array of objects: {first_invalid.file}"
            )
        return self.records


@dataclass(frozen=True)
class DownloadFolder:
    """Downloaded files, partitioned as ``dataset=<name>/shelf=<number>``. Each write overwrites all partitions.

    Each task packs its own records into files, which avoids a shuffle. A ``shelf`` partition holds the output of a
    bounded number of tasks, and ingestion lists one such partition at a time.
    """

    spark: SparkSession
    path: str
    bytes_per_file: int = 32 * 2**20
    tasks_per_shelf: int = 2000

    def write_responses(self, responses: DataFrame) -> None:
        """Write raw response bodies, merging valid, non-empty ones and writing the rest to one file each.

        One file per response would mean creating, listing and opening millions of small files.
        """
        json_array = btrim("body", lit(_JSON_WHITESPACE))
        elements = json_array.substr(lit(2), length(json_array) - 2)
        flagged_df = responses.withColumn(
            "shared", coalesce(count_records("body") > 0, lit(False))
        )
        text = when(col("shared"), elements).otherwise(coalesce("body", lit("")))
        self._write(flagged_df.select("dataset", "shared", text.alias("text")))

    def write_records(self, download: Download) -> None:
        """Write the downloaded records to files of bounded size, regardless of page size."""
        self._write(
            download.records.select(
                "dataset", lit(True).alias("shared"), to_json("record").alias("text")
            )
        )

    def shelves(self, dataset: str) -> Iterator[DataFrame]:
        """Yield a DataFrame of ``file`` and ``body`` for each ``shelf`` partition of a dataset.

        Yields a single empty DataFrame if the dataset has no files.
        """
        if not folders.exists(self.spark, f"{self.path}/_SUCCESS"):
            raise FileNotFoundError(f"No finished download at {self.path}")
        dataset_path = f"{self.path}/dataset={dataset}"
        if not folders.exists(self.spark, dataset_path):
            yield create_small_dataframe(self.spark, [], "file string, body string")
        for partition_name in folders.names(self.spark, f"{dataset_path}/shelf=*"):
            yield _read_whole_files(self.spark, f"{dataset_path}/{partition_name}")

    def _write(self, fragments: DataFrame) -> None:
        target_bytes = self.bytes_per_file

        # Nested so that it is pickled by value and the executors do not need this package installed.
        def pack_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def build_file_batch(dataset: str, body: bytes) -> pa.RecordBatch:
                return pa.record_batch(
                    {"dataset": [dataset], "body": pa.array([body], pa.string())}
                )

            buffers = defaultdict(bytearray)
            for batch in batches:
                columns = (
                    batch["dataset"],
                    batch["shared"],
                    batch["text"].cast(pa.binary()),
                )
                for dataset, is_mergeable, text in zip(
                    *(column.to_pylist() for column in columns), strict=True
                ):
                    if not is_mergeable:
                        yield build_file_batch(dataset, text)
                        continue
                    buffers[dataset] += (b",\n" if buffers[dataset] else b"[") + text
                    if len(buffers[dataset]) >= target_bytes:
                        yield build_file_batch(
                            dataset, bytes(buffers.pop(dataset) + b"]")
                        )
            yield from (
                build_file_batch(dataset, bytes(body + b"]"))
                for dataset, body in buffers.items()
            )

        files = fragments.mapInArrow(pack_files, "dataset string, body string")
        output_df = files.withColumn(
            "shelf", floor(spark_partition_id() / self.tasks_per_shelf)
        )
        writer = output_df.write.partitionBy("dataset", "shelf").mode("overwrite")
        writer.options(maxRecordsPerFile=1, partitionOverwriteMode="static").text(
            self.path
        )


def scan_json_arrays(
    spark: SparkSession, path: str, known_columns: Sequence[str] = ()
) -> FileScan:
    """Read single-line or multiline JSON arrays from a file, folder or glob pattern."""
    return scan_files(_read_whole_files(spark, path), known_columns)


def scan_files(files: DataFrame, known_columns: Sequence[str]) -> FileScan:
    """Validate the files and infer their schema in one pass, then parse the records directly into columns."""
    inspection_df = materialize(inspect_bodies(files))
    schema = build_record_schema(inspection_df, known_columns)
    return FileScan(
        records=filter_valid_rows(files, inspection_df, "file").select(
            inline(parse_records("body", schema))
        ),
        invalid=get_invalid_rows(inspection_df),
    )


def read_records(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse files with a known schema in a single pass. An invalid file fails the job."""
    parse_error = raise_error(concat(lit("Not one JSON array of objects: "), "file"))
    return files.select(inline(coalesce(parse_records("body", schema), parse_error)))


def inspect_bodies(
    df: DataFrame, by: Sequence[str] = (), is_usable: Column | None = None
) -> DataFrame:
    """Scan the ``body`` column once and return each distinct record ``key`` and each ``invalid`` row.

    Keys are listed per group of the ``by`` columns. Rows that fail ``is_usable`` are treated as invalid.
    """
    keys = (
        parse_record_keys("body")
        if is_usable is None
        else when(is_usable, parse_record_keys("body"))
    )
    parsed_df = df.select(*by, struct("*").alias("row"), keys.alias("keys"))
    exceeds_key_limit = array_size("keys") > MAX_KEYS_PER_BODY
    inspection_df = parsed_df.select(
        *by,
        when(~exceeds_key_limit, col("keys")).alias("keys"),
        when(col("keys").isNull() | exceeds_key_limit, col("row")).alias("invalid"),
        exceeds_key_limit.alias("too_wide"),
    )
    return inspection_df.select(
        *by, explode_outer("keys").alias("key"), "invalid", "too_wide"
    ).distinct()


def filter_valid_rows(
    df: DataFrame, inspection_df: DataFrame, join_key: str
) -> DataFrame:
    """Drop rows whose body exceeds the key limit. Unparseable bodies are kept, since they produce no records."""
    too_wide_df = inspection_df.filter("too_wide").select(f"invalid.{join_key}")
    return df if too_wide_df.isEmpty() else df.join(too_wide_df, join_key, "left_anti")


def get_invalid_rows(inspection_df: DataFrame) -> DataFrame:
    """Return the rows that ``inspect_bodies`` flagged as invalid, with all their original columns."""
    return inspection_df.dropna(subset="invalid").select("invalid.*")


def build_record_schema(
    inspection_df: DataFrame, known_columns: Sequence[str]
) -> StructType:
    """Build an all-string schema of the known columns followed by any other keys found by ``inspect_bodies``."""
    key_rows = inspection_df.select("key").dropna().take(MAX_COLUMNS + 1)
    if len(key_rows) > MAX_COLUMNS:
        raise SchemaError(
            f"The records have over {MAX_COLUMNS} different keys, too many for a column each"
        )
    return string_schema(
        [*known_columns, *sorted({row.key for row in key_rows} - set(known_columns))]
    )


def _read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.text(path, wholetext=True)
    return files.select(
        col("_metadata.file_path").alias("file"), col("value").alias("body")
    )
