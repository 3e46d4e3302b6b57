"""Deduplication of redelivered rows in a stream."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from crashlake.functions.columns import fingerprint

_VARIANT = "_variant"


def deduplicate_stream(df: DataFrame, dedup_columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``dedup_columns``, keeping one fingerprint per distinct row in state.

    Streaming ``dropDuplicates`` has no partial aggregation and would shuffle all duplicates of a hot key to one
    task. To limit this skew, each task first deduplicates its own Arrow batches.
    """

    # Nested so that it is serialized with the task and executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[_VARIANT]), batch[_VARIANT]))

    fingerprinted_df = df.withColumn(_VARIANT, fingerprint(dedup_columns))
    return (
        fingerprinted_df.mapInArrow(deduplicate_batches, fingerprinted_df.schema)
        .dropDuplicates([_VARIANT])
        .drop(_VARIANT)
    )
