"""Build a training mix from raw documents: language filtering, deduplication, decontamination and source weighting.

Each stage consumes the output of the previous stage. All stages except the last preserve the input schema, regardless
of column names. Long texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlake.datasets import read_input
from crashlake.llm.decontamination import drop_contaminated
from crashlake.llm.exact_dedup import drop_exact_duplicates
from crashlake.llm.jaccard_join import drop_near_duplicates
from crashlake.llm.jobs import train_corpus_language_model, rotating_weights
from crashlake.llm.language_id import drop_unidentified
from crashlake.llm.mixing import mix_sources
from crashlake.session import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty or in no identifiable language. A null ``lang`` or id is allowed."""
    return drop_unidentified(docs, train_corpus_language_model(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the smallest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, with the smallest id. Rows with no words or a null id are retained."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark. Null or empty texts and uncontaminated duplicates are retained."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the weighted mix as chunks in shard order. Null counts as a source; texts with no words are skipped."""
    return mix_sources(docs, rotating_weights).texts()


PIPELINE_STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each output as Parquet in the shared directory."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
