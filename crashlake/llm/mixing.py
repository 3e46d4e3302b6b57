"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents are concatenated in a seeded order and split into blocks of words. The source's target sets an
exact block quota. A binary tree over the output shards splits all quotas at each node with a multivariate
hypergeometric draw, which matches the distribution of a global shuffle of all blocks. Each shard reads its allocation
from a keyed permutation of the source's blocks, so allocations are disjoint within an epoch, and then shuffles locally.

All randomness is determined by the seed and the position in the tree. A task computes its shards' quotas by traversing
the tree from the root, so reruns and task retries produce the same mix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    struct,
    xxhash64,
)

from crashlake.llm.documents import ROW_KEY_TYPE, row_key, make_unique_column_name
from crashlake.llm.text_arrays import combine_hashes, positions_in_runs
from crashlake.session import materialize, create_small_dataframe

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

# Every task holds the quotas of all sources in memory, so a corpus with more sources than this is rejected.
MAX_SOURCES = 100_000

_DOCUMENTS_PER_RUN = 256
_MAX_RUNS_PER_SOURCE = 1 << 16
_WORD = r"[^\x20\x09-\x0D]+"
_WORD_WITH_SPACING = r"\G[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"


@dataclass(frozen=True)
class MixSettings:
    """Mix configuration. ``budget`` is a multiple of the corpus word count; ``max_epochs`` caps the uses of each word."""

    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    blocks_per_shard: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """A sampled mix. ``layout`` holds each document's word offset in its source; ``blocks`` lists the sampled blocks."""

    docs: DataFrame
    layout: DataFrame
    blocks: DataFrame
    block_words: int

    def pieces(self) -> DataFrame:
        """Return one row per sampled block and overlapping document, with the overlap's ``first_word`` and ``n_words``.

        Within a ``shard``, ascending ``position`` gives the training order.
        """
        start = col("start")
        end = col("start") + col("size")
        block_ids = expr(
            f"sequence(start DIV {self.block_words}, (start + size - 1) DIV {self.block_words})"
        )
        doc_blocks_df = self.layout.filter(col("size") > 0).withColumn(
            "block", explode(block_ids)
        )
        block_start = col("block") * self.block_words
        overlap_start = greatest(start, block_start)
        overlap_end = least(end, block_start + col("length"))
        # Force a sort-merge join: Spark estimates the size of the blocks table from the shard count and would
        # broadcast it, even though it grows with the corpus.
        sampled_df = doc_blocks_df.join(
            self.blocks.hint("merge"), ["source_no", "block"]
        ).filter(overlap_end > overlap_start)
        return sampled_df.select(
            "shard",
            (col("slot") * self.block_words + overlap_start - block_start).alias(
                "position"
            ),
            "row_key.doc_id",
            (overlap_start - start).alias("first_word"),
            (overlap_end - overlap_start).alias("n_words"),
            *self.layout.columns,
        )

    def usage(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source``."""
        join_keys = ["source_no", "start", "size"]
        word_counts_df = (
            self.pieces().groupBy(*join_keys).agg(F.sum("n_words").alias("taken"))
        )
        return self.layout.join(word_counts_df, join_keys, "left").select(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )

    def texts(self) -> DataFrame:
        """Return each piece with its slice of the document as ``text``, partitioned by shard and in training order.

        The output has the document columns, with ``n_chars`` recomputed if present, followed by ``shard``,
        ``position``, ``first_word`` and ``n_words``. Added columns get a leading underscore on a name collision.
        """
        piece = struct("shard", "position", "first_word", "n_words")
        doc_pieces_df = (
            self.pieces()
            .groupBy(_document_key(col("row_key")), "start")
            .agg(collect_list(piece).alias("pieces"))
        )
        unique_docs_df = self.docs.select(
            _document_key(row_key()), struct("*").alias("document")
        ).dropDuplicates(["owner"])

        words = regexp_extract_all("document.text", lit(_WORD_WITH_SPACING), 0).alias(
            "words"
        )
        pieces_df = (
            unique_docs_df.join(doc_pieces_df, "owner")
            .select("document", "pieces", words)
            .select("*", inline("pieces"))
        )
        text = array_join(F.slice("words", col("first_word") + 1, col("n_words")), "")
        pieces_df = pieces_df.withColumn(
            "document", col("document").withField("text", text)
        )
        if "n_chars" in self.docs.columns:
            length = F.length("document.text").cast("long")
            pieces_df = pieces_df.withColumn(
                "document", col("document").withField("n_chars", length)
            )

        piece_columns = ["shard", "position", "first_word", "n_words"]
        num_partitions = int(
            self.docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        sharded_df = pieces_df.select("document", *piece_columns).repartitionById(
            num_partitions, col("shard").cast("int")
        )
        sorted_df = sharded_df.sortWithinPartitions("shard", "position")
        return sorted_df.select(
            "document.*",
            *(
                col(name).alias(make_unique_column_name(self.docs, name))
                for name in piece_columns
            ),
        )


def mix_sources(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> Mix:
    """Sample each source to its target from ``compute_capped_targets``. ``docs`` must also have a ``source`` column.

    ``weights`` maps sources to weights, or is a function that builds that mapping from the sources present, sorted by
    code point with null last. Sources without a weight are excluded. Words are delimited by ASCII whitespace, and each
    source contributes its target rounded to whole words.

    A null source is treated as its own source, and null ids are preserved. Null and empty texts have size 0 and are
    never sampled; long texts span multiple blocks. Duplicate rows count separately. Empty input returns an empty mix.
    """
    word_count = coalesce(regexp_count("text", lit(_WORD)), lit(0)).cast("long")
    doc_sizes_df = materialize(
        docs.select(
            row_key().alias("row_key"),
            col("source").cast("string"),
            word_count.alias("size"),
        )
    )
    source_totals = (
        doc_sizes_df.groupBy("source")
        .agg(F.sum("size"), count("*"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(source_totals) > MAX_SOURCES:
        raise ValueError(
            f"Cannot mix more than {MAX_SOURCES} sources; group them into coarser ones first"
        )
    source_totals.sort(key=lambda row: (row.source is None, row.source or ""))
    sources = [source for source, _, _ in source_totals]
    sizes = [num_words for _, num_words, _ in source_totals]

    source_weights = weights(sources) if callable(weights) else weights
    targets = compute_capped_targets(
        sizes, [source_weights.get(source, 0) for source in sources], settings
    )
    plan_df = create_small_dataframe(
        docs.sparkSession,
        [
            (index, *row, float(target))
            for index, (row, target) in enumerate(
                zip(source_totals, targets, strict=True)
            )
        ],
        "source_no long, planned_source string, source_size long, documents long, target double",
    )
    layout_df = materialize(
        _add_word_offsets(
            doc_sizes_df.join(broadcast(plan_df), expr("source <=> planned_source"))
        )
    )
    blocks_df = _sample_blocks(
        docs.sparkSession, sizes, [round(target) for target in targets], settings
    )
    return Mix(docs, layout_df, blocks_df, settings.block_words)


def compute_capped_targets(
    sizes: list[int], weights: list[float], settings: MixSettings
) -> list[Fraction]:
    """Allocate the budget by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    if any(weight < 0 for weight in weights):
        raise ValueError("Weights must not be negative")
    nonzero_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight
    }
    remaining_words = Fraction(settings.budget) * sum(sizes)
    remaining_weight = sum(nonzero_weights.values())
    targets = [Fraction(0)] * len(sizes)
    for index in sorted(
        nonzero_weights, key=lambda index: sizes[index] / nonzero_weights[index]
    ):
        uncapped_target = remaining_words * nonzero_weights[index] / remaining_weight
        targets[index] = min(
            uncapped_target, Fraction(settings.max_epochs * sizes[index])
        )
        remaining_words -= targets[index]
        remaining_weight -= nonzero_weights[index]
    return targets


def multivariate_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, num_draws: int
) -> np.ndarray:
    """Return per-category counts for ``num_draws`` draws without replacement. Unlike NumPy's, this has no size limit.

    Bernoulli sampling gives a uniform subset of approximately the right size. Adding or removing items the same way
    keeps the subset uniform and reduces the size error to about its square root on each iteration.
    """
    sampled = np.zeros_like(population)
    while size_error := num_draws - int(sampled.sum()):
        pool = population - sampled if size_error > 0 else sampled
        sampled = sampled + np.sign(size_error) * rng.binomial(
            pool, abs(size_error) / pool.sum()
        )
    return sampled


def compute_shard_allocation(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per source, the number of draws allocated to all earlier shards and the number allocated to ``shard``."""
    offsets, counts = np.zeros_like(quotas), quotas
    low, high = 0, num_shards
    while high - low > 1:
        middle = (low + high) // 2
        num_draws = int(counts.sum()) * (middle - low) // (high - low)
        left_counts = multivariate_hypergeometric(
            np.random.default_rng([seed, low, high]), counts, num_draws
        )
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            offsets = offsets + left_counts
            counts = counts - left_counts
    return offsets, counts


def permute_indices(
    indices: np.ndarray, counts: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(count)``, using a Feistel network with cycle walking."""
    values = indices.astype(np.uint64)
    counts = counts.astype(np.uint64)
    half_bits = ((np.frexp(counts.astype(float))[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(6):
            left, right = right, left ^ (
                combine_hashes(keys[pending] + np.uint64(round_index), right) & mask
            )
        values[pending] = (left << bits) | right
        pending = pending[values[pending] >= counts[pending]]
    return values.astype(np.int64)


def _document_key(key: Column) -> Column:
    return (
        struct(key, "source")
        .cast(f"struct<row_key: {ROW_KEY_TYPE}, source: string>")
        .alias("owner")
    )


def _add_word_offsets(doc_sizes_df: DataFrame) -> DataFrame:
    """Add ``start``, each document's word offset in its source, using a two-level prefix sum over hash buckets."""
    num_buckets = least(
        ceil(col("documents") / _DOCUMENTS_PER_RUN), lit(_MAX_RUNS_PER_SOURCE)
    )
    bucketed_df = doc_sizes_df.withColumn("run", pmod(xxhash64("row_key"), num_buckets))
    preceding_buckets = (
        Window.partitionBy("source_no")
        .orderBy("run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_totals_df = bucketed_df.groupBy("source_no", "run").agg(
        F.sum("size").alias("words")
    )
    offsets_df = bucket_totals_df.select(
        "source_no", "run", F.sum("words").over(preceding_buckets).alias("offset")
    )
    preceding_rows = (
        Window.partitionBy("source_no", "run")
        .orderBy("row_key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = coalesce("offset", lit(0)) + coalesce(
        F.sum("size").over(preceding_rows), lit(0)
    )
    return bucketed_df.join(offsets_df, ["source_no", "run"]).select(
        "row_key",
        "source",
        "source_no",
        "source_size",
        "target",
        "size",
        start.alias("start"),
    )


def _sample_blocks(
    spark: SparkSession, sizes: list[int], targets: list[int], settings: MixSettings
) -> DataFrame:
    """Return one row per sampled block: ``shard``, ``slot`` in the shard, ``source_no``, ``block`` and word ``length``."""
    block_words = settings.block_words
    seed = settings.seed
    sizes, targets = np.array(sizes, np.int64), np.array(targets, np.int64)
    blocks_per_epoch = -(-sizes // block_words)
    full_epochs, remaining_words = np.divmod(targets, np.maximum(sizes, 1))
    quotas = full_epochs * blocks_per_epoch - (-remaining_words // block_words)
    num_shards = -(-int(quotas.sum()) // settings.blocks_per_shard)

    def sample_shard(shard: int) -> pa.RecordBatch:
        offsets, counts = compute_shard_allocation(quotas, num_shards, shard, seed)
        source = np.repeat(np.arange(len(counts)), counts)
        epoch, position = np.divmod(
            offsets[source] + positions_in_runs(counts), blocks_per_epoch[source]
        )

        # A source's partial block stays last in each epoch, and its final draw is truncated to meet the target exactly.
        block = position.copy()
        num_full_blocks = sizes[source] // block_words
        is_full = position < num_full_blocks
        keys = combine_hashes(
            combine_hashes(source.astype(np.uint64), seed), epoch.astype(np.uint64)
        )
        block[is_full] = permute_indices(
            position[is_full], num_full_blocks[is_full], keys[is_full]
        )
        epoch_words = np.minimum(sizes[source], targets[source] - epoch * sizes[source])
        return pa.record_batch(
            {
                "shard": np.full(len(block), shard),
                "slot": np.random.default_rng([seed, shard, shard + 1]).permutation(
                    len(block)
                ),
                "source_no": source,
                "block": block,
                "length": np.minimum(block_words, epoch_words - position * block_words),
            }
        )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(sample_shard, batch["id"].to_pylist())

    return spark.range(num_shards).mapInArrow(
        sample_partition,
        "shard long, slot long, source_no long, block long, length long",
    )
