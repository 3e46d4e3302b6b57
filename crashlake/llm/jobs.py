"""Jobs that run each corpus operator with its production settings on the full tables in an input directory."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from crashlake.datasets import read_input
from crashlake.llm.chat_format import format_conversations
from crashlake.llm.decontamination import flag_contaminated
from crashlake.llm.exact_dedup import find_exact_duplicates
from crashlake.llm.jaccard_join import jaccard_join
from crashlake.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from crashlake.llm.licenses import scan_licenses
from crashlake.llm.mixing import Source, mix_sources
from crashlake.llm.pii import bootstrap_pii, find_pii
from crashlake.llm.pii_patterns import PATTERN_KINDS
from crashlake.llm.quality import fit_quality, score_quality
from crashlake.llm.toxicity import fit_toxicity, score_toxicity

# Documents scoring at or above this threshold are predicted as label 1.
DECISION_THRESHOLD = 0.3


def rotating_weights(sources: list[Source]) -> dict[Source, float]:
    """Assign the weights 1, 2, 3, 1, 2, 3, ... to the sources in order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def train_corpus_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language identification model on the corpus, excluding a 25% holdout set."""
    return fit_language_model(docs.filter(~_is_held_out(4, 2)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with at most three epochs per source."""
    return mix_sources(_read_documents(spark, data_dir), rotating_weights).usage()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-gram with a benchmark item, allowing up to two changed words."""
    return flag_contaminated(
        _read_documents(spark, data_dir), read_input(spark, data_dir, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a Jaccard threshold of 0.8."""
    return jaccard_join(_read_documents(spark, data_dir)).components().drop("row_key")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of a 20% holdout set."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _is_held_out(5, 0)
    model = fit_quality(
        docs, _read_labels(spark, data_dir, "quality").filter(~is_held_out)
    )
    return _scores_to_predictions(score_quality(docs, model), is_held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of a 25% holdout set."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _is_held_out(4, 2)
    model = fit_toxicity(
        docs, _read_labels(spark, data_dir, "toxic").filter(~is_held_out)
    )
    return _scores_to_predictions(score_toxicity(docs, model), is_held_out)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, returning counts and a digest of the pattern matches, and all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    docs = _read_documents(spark, data_dir)
    return find_pii(docs, bootstrap_pii(docs)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(serialize_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and mark which one to keep."""
    return (
        find_exact_duplicates(_read_documents(spark, data_dir))
        .drop("row_key")
        .withColumnRenamed("digest", "text_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but a 25% holdout set."""
    docs = _read_documents(spark, data_dir)
    predictions = identify_languages(docs, train_corpus_language_model(docs))
    return predictions.select(
        "doc_id", _is_held_out(4, 2).alias("held_out"), "lang_pred", "score", "rejected"
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as training texts, with a loss mask that selects the assistant's words."""
    return format_conversations(read_input(spark, data_dir, "conversations"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document, whether it is a license text or declares a license."""
    return scan_licenses(_read_documents(spark, data_dir)).withColumn(
        "licenses", array_join("licenses", ",")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "documents")


def _read_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_input(spark, data_dir, "labels").select(
        "doc_id", col(name).alias("label")
    )


def _is_held_out(num_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _scores_to_predictions(scores: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
