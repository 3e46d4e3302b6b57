"""Detect benchmark contamination in training documents with spaced seeds, using only DataFrame functions.

A spaced seed hashes the words at a mask's ``#`` positions and skips its ``-`` positions (Ma, Tromp and Li, 2002).
The masks are chosen so that at least one avoids the allowed substitutions, wherever they fall in a window. The hash
join therefore has no false negatives, and comparing the words around each candidate removes false positives.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from crashlake.llm.documents import row_key, drop_documents_by_key
from crashlake.session import materialize

# Maximum number of 64-bit blocks in the broadcast Bloom filter, regardless of benchmark size.
BLOOM_FILTER_BLOCKS = 1 << 22

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks for detecting overlaps of ``window`` words with at most ``substitutions`` mismatches."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("####-##", "##--#-###")

    def __post_init__(self) -> None:
        if not self.catches(self.window, self.substitutions):
            raise ValueError(f"The masks would miss some overlaps: {self}")

    @property
    def shortest(self) -> int:
        """The length of the shortest mask, in words."""
        return min(map(len, self.masks))

    @property
    def reach(self) -> int:
        """The maximum offset of a seed from the start of its window, in words."""
        return self.window - self.shortest

    def catches(self, n_words: int, n_substitutions: int) -> bool:
        """Return whether some mask matches for every placement of ``n_substitutions`` in ``n_words`` words."""
        placements = [
            {start + offset for offset in _get_mask_offsets(mask)}
            for mask in self.masks
            for start in range(n_words - len(mask) + 1)
        ]
        mismatch_sets = combinations(range(n_words), n_substitutions)
        return all(
            any(placement.isdisjoint(mismatches) for placement in placements)
            for mismatches in mismatch_sets
        )

    def tolerance(self, n_words: int) -> int:
        """Return the substitution limit for an item of ``n_words`` words, capped to guarantee detection."""
        counts = range(min(self.substitutions, n_words) + 1)
        return max(
            (count for count in counts if self.catches(n_words, count)), default=0
        )


def find_benchmark_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item (``item_id``, ``text``).

    Text is tokenized into lowercase runs of letters and digits. Items shorter than the window must match over their
    full length, with a lower tolerance. Items shorter than every mask are too common to indicate contamination, so
    they only match documents consisting of exactly those words. Returns ``doc_id``, ``item_id``, the document word
    range ``first_word`` to ``end_word`` (exclusive) covering all overlaps, the minimum ``substitutions`` across those
    overlaps, and ``row_key``.

    Null and empty texts never match, and long texts are searched in full. Null IDs are preserved. Duplicate rows in
    either input count once. The result is empty if either input is empty.
    """
    item_seeds_df = _extract_seeds(
        benchmark_df.select("item_id", "text"), "item_id", seeds
    )
    window_size = least("n_words", lit(seeds.window)).alias("window")
    seed_index_df = materialize(
        item_seeds_df.select(
            "seed", "item_id", window_size, col("context").alias("expected")
        ).distinct()
    )

    # Only the few positions that pass the Bloom filter are shuffled, and only if the benchmark is too large to broadcast.
    bloom_df = seed_index_df.groupBy(_cell()).agg(
        bit_or(_bloom_block_mask()).alias("bits")
    )
    candidates_df = _extract_seeds(
        docs_df.select(row_key().alias("row_key"), "text"),
        "row_key",
        seeds,
        broadcast(bloom_df),
    )
    windows_df = _verify_candidate_windows(
        candidates_df.join(seed_index_df, "seed"), seeds
    )
    overlaps_df = windows_df.groupBy("row_key", "item_id").agg(
        F.min("start").alias("first_word"),
        F.max(least(col("start") + col("window"), "n_words")).alias("end_word"),
        F.min("substitutions").alias("substitutions"),
    )
    return overlaps_df.select(
        "row_key.doc_id",
        "item_id",
        "first_word",
        "end_word",
        "substitutions",
        "row_key",
    )


def flag_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return a contamination result for each input row, based on ``find_benchmark_overlaps``.

    Returns ``doc_id``, ``contaminated``, ``n_items``, and the ``item_id``, ``first_word``, ``end_word`` and
    ``substitutions`` of the longest overlap (null if there is none). Ties are broken by the smallest item ID.
    """
    details = struct("item_id", "first_word", "end_word", "substitutions")
    longest_overlap = min_by(
        details, struct(col("first_word") - col("end_word"), "item_id")
    )
    overlaps_df = find_benchmark_overlaps(docs_df, benchmark_df, seeds)
    summary_df = overlaps_df.groupBy("row_key").agg(
        F.count("*").alias("n_items"), longest_overlap.alias("longest")
    )
    results_df = docs_df.select(row_key().alias("row_key")).join(
        summary_df, "row_key", "left"
    )
    return results_df.select(
        "row_key.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "longest.*",
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop documents matched by ``find_benchmark_overlaps``, preserving all columns and duplicates in the rest."""
    return drop_documents_by_key(
        docs_df, find_benchmark_overlaps(docs_df, benchmark_df, seeds)
    )


def _cell() -> Column:
    return col("seed").bitwiseAND(BLOOM_FILTER_BLOCKS - 1).alias("cell")


def _bloom_block_mask() -> Column:
    """Set three bits in a block, chosen by seed bits outside the block index. Shift distances are taken modulo 64."""
    return expr(
        " | ".join(
            f"shiftleft(1L, int(seed >> {bit_offset}))" for bit_offset in (40, 48, 56)
        )
    )


def _extract_seeds(
    texts_df: DataFrame,
    key_column: str,
    seeds: SpacedSeeds,
    bloom_df: DataFrame | None = None,
) -> DataFrame:
    """Return the ``seed`` and ``context`` word hashes per ``position`` and mask, optionally filtered by ``bloom_df``."""
    words = regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)
    hashed_df = texts_df.select(
        key_column, transform(words, lambda word: xxhash64(word)).alias("words")
    )
    padding = array_repeat(lit(0).cast("long"), seeds.shortest - size("words"))
    padded_df = hashed_df.select(
        key_column,
        size("words").alias("n_words"),
        concat("words", padding).alias("words"),
    )
    positions = when(
        col("n_words") > 0, sequence(lit(0), size("words") - seeds.shortest)
    )
    positions_df = padded_df.select("*", explode(positions).alias("position"))

    def get_word(offset: int) -> Column:
        return get("words", col("position") + offset)

    hashes = [
        xxhash64(lit(index), *map(get_word, _get_mask_offsets(mask)))
        for index, mask in enumerate(seeds.masks)
    ]
    seeds_df = positions_df.select("*", explode(array(*hashes)).alias("seed"))
    if bloom_df is not None:
        seeds_df = seeds_df.select("*", _cell()).join(bloom_df, "cell")
        seeds_df = seeds_df.filter(
            col("bits").bitwiseAND(_bloom_block_mask()) == _bloom_block_mask()
        )
    context = array(*map(get_word, range(-seeds.reach, seeds.window)))
    return seeds_df.select(
        key_column, "n_words", "position", "seed", context.alias("context")
    )


def _verify_candidate_windows(
    candidates_df: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Keep windows within the substitution limit. Those out of bounds in either text sum to null and are dropped."""
    mismatches = zip_with(
        "context", "expected", lambda actual, expected: (actual != expected).cast("int")
    )
    shifted_df = candidates_df.withColumn("changed", mismatches).withColumn(
        "shift", explode(lit(list(range(seeds.reach + 1))))
    )
    length = greatest("window", lit(seeds.shortest))
    shift = col("shift")
    mismatch_flags = (
        when(length > i, get("changed", shift + i)).otherwise(0)
        for i in range(seeds.window)
    )
    windows_df = shifted_df.withColumns(
        {
            "start": col("position") - seeds.reach + shift,
            "substitutions": sum(mismatch_flags),
        }
    )
    tolerances = lit([seeds.tolerance(n_words) for n_words in range(seeds.window + 1)])
    return windows_df.filter(col("substitutions") <= get(tolerances, col("window")))
