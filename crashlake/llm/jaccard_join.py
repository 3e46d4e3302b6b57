"""Exact Jaccard self-join on word shingles using vertical partitioning, based on Rong et al. (ICDE 2017).

Shingles are range-partitioned into fragments by their 64-bit hash. Each shingle of each document goes to one fragment,
and each fragment computes its partial overlaps independently. Enumerating pairs would be quadratic for a common
passage, so shingles are instead counted per posting list (the ``circle`` column), the exact set of documents that
contain them. A single count is then the partial overlap of every pair in that posting list. A pair's overlap is the
sum of the partial counts, across all fragments, of the posting lists that contain both documents.

That sum is computed only for pairs that pass the prefix, position and bitmap filters, which have no false negatives,
and that are not yet known to be connected. A near-duplicate cluster therefore costs about one comparison per member.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    max_by,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from crashlake.llm.documents import (
    ROW_KEY_TYPE,
    WHITESPACE,
    filter_and_deduplicate,
    sanitised_text,
    row_key,
)
from crashlake.llm.text_arrays import (
    HashIndex,
    TextArray,
    combine_hashes,
    list_column,
    mix,
    positions_in_runs,
    release_memory,
    run_starts,
    iter_text_slices,
)
from crashlake.operators.components import connected_components
from crashlake.operators.skew import aggregate_for_join
from crashlake.session import materialize, run_concurrently

MIN_FRAGMENTS = 128
SHINGLES_PER_FRAGMENT = 2_000_000
# Caps the broadcast list of hot shingles, which are distributed across all fragments instead of going to one.
MAX_HOT_SHINGLES = 500_000
# Caps the broadcast list of duplicates to skip. Any others still emit their shingles, which does not affect overlaps.
MAX_SILENT_COPIES = 4_000_000
MEMBERS_PER_BLOCK = 1000

_SHINGLES_AT_ONCE = 300_000
_MIN_DOCUMENTS_AT_ONCE = 16
_MIN_SIGHTINGS = 3
_BUCKETS_PER_TASK = 4
_BITMAP_WORDS = 16

_COUNT_COLUMNS = ("node", "circle", "holders", "partial")
_PACKED_COUNTS = (
    "bucket int, node binary, circle binary, holders binary, partial binary"
)
_PROFILE = """
    node long, size long, unshared long, centrality double, bitmap array<long>,
    circles array<struct<circle: long, n: long>>, prefix array<struct<circle: long, rest: long>>
"""


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity, checked with integer arithmetic so that pairs exactly at the threshold match."""

    ratio: Fraction

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets with the given sizes and overlap meet the threshold."""
        return (
            overlap * self.ratio.denominator
            >= (size + other_size - overlap) * self.ratio.numerator
        )


@dataclass(frozen=True)
class JaccardJoin:
    """Overlap counts for a corpus, from which similar pairs and connected components are derived.

    Documents with identical shingle sets form an equivalence class, represented by its smallest id (``node``).
    """

    rows: DataFrame
    classes: DataFrame
    profiles: DataFrame
    similar: JaccardThreshold

    def membership(self) -> DataFrame:
        """Return ``doc_id`` and ``representative`` for each document with a non-null id and at least one word."""
        return self.classes.select("doc_id", col("node").alias("representative"))

    def pairs(self) -> DataFrame:
        """Return all similar pairs of representatives as ``a`` < ``b``, ``overlap`` and ``jaccard``.

        The number of pairs is quadratic in cluster size. To group or drop documents, use ``components`` instead.
        """
        singletons = _build_prefix_index(self.profiles).withColumn(
            "component", col("node")
        )
        return _links(
            _find_cross_component_candidates(singletons, self.profiles, self.similar),
            self.profiles,
            self.similar,
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` (smallest connected id) and ``row_key`` per input row."""
        labelled = self.classes.join(
            _find_connected_components(self.profiles, self.similar), "node", "left"
        )
        component_ids = labelled.select(
            "doc_id", coalesce("component", "node").alias("least")
        )
        return self.rows.join(component_ids, "doc_id", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("least", "doc_id").alias("component_id"),
            "row_key",
        )


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    hot_shingle_min_docs: int = 20_000,
) -> JaccardJoin:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words
    is a single shingle. ``hot_shingle_min_docs`` only affects partitioning, not the result.

    Null, empty and blank texts have no shingles and no matches; long texts are not truncated. A row with a null id
    has no matches and a null component. Duplicate rows get the same result. Different texts with the same id count
    as one document whose size is the sum of their sizes. Empty input yields empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    similar = JaccardThreshold(Fraction(threshold).limit_denominator(1_000_000))
    texts = docs.select(row_key().alias("row_key"), sanitised_text())

    stats = materialize(_compute_shingle_stats(texts, shingle_words))
    doc_stats = stats.filter(col("size").isNotNull()).select(
        "row_key.doc_id", "row_key", "size", "fingerprint"
    )
    classes, num_fragments, hot_stats = run_concurrently(
        docs.sparkSession,
        lambda: materialize(_group_identical_sets(doc_stats)),
        lambda: _compute_fragment_count(doc_stats),
        lambda: _find_hot_shingles(stats, hot_shingle_min_docs),
    )
    representatives = classes.filter(col("doc_id") == col("node")).select(
        "node", "size"
    )
    partial_counts = _compute_partial_overlaps(
        texts,
        shingle_words,
        num_fragments,
        hot_stats,
        _get_largest_duplicate_hashes(classes),
    )
    profiles = _build_profiles(partial_counts, representatives, num_fragments, similar)
    return JaccardJoin(doc_stats, classes, materialize(profiles), similar)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, with all columns.

    Documents with no words or a null id are retained. Fully duplicated rows are kept once.
    """
    components = jaccard_join(docs, threshold, shingle_words).components()
    return filter_and_deduplicate(
        docs, components, col("component_id") != col("doc_id")
    )


def _encode_word_char(character: str) -> int:
    if character in WHITESPACE:
        return 0
    return 1 + ord(character.lower() if character.isascii() else character)


def _compute_shingle_sets(texts: TextArray, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = texts.tokens(texts.mapped(_encode_word_char))
    shingles, text_indices = words.grams(range(width))
    shingle_sets = np.split(
        shingles, np.searchsorted(text_indices, np.arange(1, len(texts)))
    )
    ends = np.cumsum(words.per_text)
    for short_idx in np.flatnonzero((words.per_text > 0) & (words.per_text < width)):
        hashes = words.hashes[
            ends[short_idx] - words.per_text[short_idx] : ends[short_idx]
        ]
        shingle_sets[short_idx] = mix(
            combine_hashes(hashes, np.arange(len(hashes), dtype=np.uint64)).sum(
                keepdims=True
            )
        )
    return [
        sorted_hashes[run_starts(sorted_hashes)]
        for sorted_hashes in map(np.sort, shingle_sets)
    ]


def _iter_shingle_set_chunks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Yield row keys and shingle sets in chunks that span several documents, even very long ones."""
    keys, shingle_sets, chunk_size = [], [], 0
    for rows, texts in iter_text_slices(batches):
        slice_sets = _compute_shingle_sets(texts, width)
        keys.append(rows["row_key"])
        shingle_sets += slice_sets
        chunk_size += len(slice_sets) + sum(map(len, slice_sets))
        if (
            chunk_size >= _SHINGLES_AT_ONCE
            and len(shingle_sets) >= _MIN_DOCUMENTS_AT_ONCE
        ):
            yield pa.concat_arrays(keys), shingle_sets
            keys, shingle_sets, chunk_size = [], [], 0
    if shingle_sets:
        yield pa.concat_arrays(keys), shingle_sets


def _compute_shingle_stats(texts: DataFrame, width: int) -> DataFrame:
    """Emit two row types in one pass: each set's size and fingerprint, and per-chunk counts of frequent shingles."""
    schema = f"row_key {ROW_KEY_TYPE}, size long, fingerprint binary, shingle long, sightings long"

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, shingle_sets in _iter_shingle_set_chunks(batches, width):
            per_text = {
                "row_key": keys,
                "size": [len(shingles) for shingles in shingle_sets],
                "fingerprint": [
                    blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ],
            }
            shingles, doc_freqs = np.unique(
                np.concatenate(shingle_sets), return_counts=True
            )
            frequent_indices = np.flatnonzero(doc_freqs >= _MIN_SIGHTINGS)
            per_shingle = {
                "row_key": keys.take(np.zeros_like(frequent_indices)),
                "shingle": shingles[frequent_indices].view(np.int64),
                "sightings": doc_freqs[frequent_indices],
            }
            stats = pa.concat_tables(
                [pa.table(per_text), pa.table(per_shingle)], promote_options="default"
            )
            yield from stats.combine_chunks().to_batches()

    return texts.mapInArrow(compute_stats, schema)


def _group_identical_sets(doc_stats: DataFrame) -> DataFrame:
    """Return each non-null id that has shingles, with its ``size`` and the smallest id with the same set (``node``)."""
    sets = (
        doc_stats.filter(col("doc_id").isNotNull() & (col("size") > 0))
        .drop("row_key")
        .distinct()
    )
    set_key = when(count("*") == 1, F.min("fingerprint")).otherwise(
        col("doc_id").cast("string").cast("binary")
    )
    per_id = sets.groupBy("doc_id").agg(
        F.sum("size").alias("size"), set_key.alias("fingerprint")
    )
    representatives = aggregate_for_join(
        per_id, ["fingerprint"], F.min("doc_id").alias("node")
    )
    return per_id.join(representatives, "fingerprint").drop("fingerprint")


def _compute_fragment_count(doc_stats: DataFrame) -> int:
    total_shingles = doc_stats.agg(F.sum("size")).first()[0] or 0
    return max(MIN_FRAGMENTS, math.ceil(total_shingles / SHINGLES_PER_FRAGMENT))


def _find_hot_shingles(
    stats: DataFrame, min_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent shingles, sorted by hash, and a lower bound on each one's document frequency."""
    doc_freqs = (
        stats.filter(col("shingle").isNotNull())
        .groupBy("shingle")
        .agg(F.sum("sightings").alias("holders"))
    )
    hot_shingles = doc_freqs.filter(col("holders") >= min_docs).orderBy(
        desc("holders"), "shingle"
    )
    table = hot_shingles.limit(MAX_HOT_SHINGLES).toArrow()
    shingles = table["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], table["holders"].to_numpy()[order]


def _get_largest_duplicate_hashes(classes: DataFrame) -> np.ndarray:
    """Return the sorted id hashes of non-representative documents, capped at the ``MAX_SILENT_COPIES`` largest."""
    duplicates = classes.filter(col("doc_id") != col("node"))
    if duplicates.count() > MAX_SILENT_COPIES:
        duplicates = duplicates.orderBy(desc("size"), "doc_id").limit(MAX_SILENT_COPIES)
    return np.sort(
        mix(duplicates.select("doc_id").toArrow()["doc_id"].to_numpy().view(np.uint64))
    )


def _pack_by_hash(
    hashes: np.ndarray, num_buckets: int, columns: dict[str, np.ndarray]
) -> pa.RecordBatch:
    """Partition values into equal hash ranges and return one row per ``bucket``, with each column packed as binary."""
    bucket = ((hashes >> np.uint64(32)) * np.uint64(num_buckets)) >> np.uint64(32)
    order = np.argsort(bucket.astype(np.min_scalar_type(num_buckets)), kind="stable")
    starts = np.flatnonzero(run_starts(bucket[order]))
    packed = {"bucket": bucket[order[starts]].astype(np.int32)}
    for name, values in columns.items():
        offsets = np.append(starts, len(order)) * values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values[order])]
        packed[name] = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).cast(pa.binary())
    return pa.record_batch(packed)


def _pack_by_node(
    counts: pa.Table | pa.RecordBatch, num_buckets: int
) -> pa.RecordBatch:
    columns = {name: counts[name].to_numpy() for name in _COUNT_COLUMNS}
    return _pack_by_hash(mix(columns["node"].view(np.uint64)), num_buckets, columns)


def _unpack_column(packed: pa.Table, name: str, dtype: type = np.int64) -> np.ndarray:
    return np.frombuffer(b"".join(packed[name].to_pylist()), dtype)


def _group_by_bucket(packed: DataFrame, num_buckets: int) -> GroupedData:
    """Group by bucket, assigning the equally sized buckets to partitions round-robin because hashing would skew."""
    min_partitions = 2 * packed.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        num_buckets, max(min_partitions, num_buckets // _BUCKETS_PER_TASK)
    )
    return packed.repartitionById(num_partitions, "bucket").groupBy("bucket")


def _compute_partial_overlaps(
    texts: DataFrame,
    width: int,
    num_fragments: int,
    hot_stats: tuple[np.ndarray, np.ndarray],
    duplicate_hashes: np.ndarray,
) -> DataFrame:
    """Return each member, the length (``holders``) and the ``partial`` overlap per fragment and shared posting list.

    The larger the corpus, the more of each text's shingles occur elsewhere by chance. The counts are therefore
    shuffled in packed form rather than one row each, bucketed by member into as many buckets as there are fragments.

    A hot shingle would skew its fragment, so its documents are distributed across all fragments by id. It gets its
    own posting list, which no fragment needs to see in full.
    """
    sc = texts.sparkSession.sparkContext
    hot_broadcast = sc.broadcast(hot_stats)
    duplicates_broadcast = sc.broadcast(duplicate_hashes)

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hot_index = HashIndex(hot_broadcast.value[0])
        duplicate_index = HashIndex(duplicates_broadcast.value)
        for keys, shingle_sets in _iter_shingle_set_chunks(
            _drop_known_duplicates(batches, duplicate_index), width
        ):
            shingles = np.concatenate(shingle_sets)
            doc_ids = np.repeat(
                keys.field("doc_id").to_numpy(),
                [len(shingle_set) for shingle_set in shingle_sets],
            )
            partition_keys = shingles.copy()
            hot_positions, _ = hot_index.find(shingles)
            partition_keys[hot_positions] = mix(doc_ids[hot_positions].view(np.uint64))
            yield _pack_by_hash(
                partition_keys, num_fragments, {"shingles": shingles, "owners": doc_ids}
            )

    def count_overlaps(segments: pa.Table) -> pa.Table:
        shingles = _unpack_column(segments, "shingles", np.uint64)
        doc_ids = _unpack_column(segments, "owners")
        counts = _pack_by_node(
            _count_by_posting_list(shingles, doc_ids, *hot_broadcast.value),
            num_fragments,
        )
        del shingles, doc_ids
        release_memory()
        return pa.table(counts)

    texts_with_id = texts.filter(~col("row_key.unnamed"))
    segments = texts_with_id.mapInArrow(
        partition_shingles, "bucket int, shingles binary, owners binary"
    )
    return _group_by_bucket(segments, num_fragments).applyInArrow(
        count_overlaps, _PACKED_COUNTS
    )


def _drop_known_duplicates(
    batches: Iterator[pa.RecordBatch], duplicate_index: HashIndex
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        duplicate_positions, _ = duplicate_index.find(
            mix(batch["row_key"].field("doc_id").to_numpy().view(np.uint64))
        )
        yield batch.take(np.delete(np.arange(batch.num_rows), duplicate_positions))


def _count_by_posting_list(
    shingles: np.ndarray,
    owners: np.ndarray,
    hot_shingles: np.ndarray,
    hot_doc_freqs: np.ndarray,
) -> pa.Table:
    """Compute one fragment's partial overlaps from its shingles and their document ids (``owners``)."""
    hot_index = HashIndex(hot_shingles)
    order = np.argsort(shingles)
    is_run_start = run_starts(shingles[order])
    keep_mask = ~(is_run_start & np.append(is_run_start[1:], True))
    keep_mask[hot_index.find(shingles[order])[0]] = True
    order = order[keep_mask]
    order = order[np.lexsort((owners[order], shingles[order]))]
    order = order[run_starts(shingles[order], owners[order])]
    shingles, owners = shingles[order], owners[order]

    starts = np.flatnonzero(run_starts(shingles))
    run_lengths = np.diff(starts, append=len(shingles))
    posting_list_ids = np.add.reduceat(mix(owners.view(np.uint64)), starts)
    doc_freqs = run_lengths.copy()
    hot_positions, slots = hot_index.find(shingles[starts])
    posting_list_ids[hot_positions], doc_freqs[hot_positions] = (
        hot_shingles[slots],
        hot_doc_freqs[slots],
    )

    _, first_indices, partial_overlaps = np.unique(
        posting_list_ids, return_index=True, return_counts=True
    )
    sizes = run_lengths[first_indices]
    return pa.table(
        {
            "node": owners[
                np.repeat(starts[first_indices], sizes) + positions_in_runs(sizes)
            ],
            "circle": np.repeat(posting_list_ids[first_indices].view(np.int64), sizes),
            "holders": np.repeat(doc_freqs[first_indices], sizes),
            "partial": np.repeat(partial_overlaps, sizes),
        }
    )


def _build_profiles(
    partial_counts: DataFrame,
    representatives: DataFrame,
    num_buckets: int,
    similar: JaccardThreshold,
) -> DataFrame:
    """Sum the counts per posting list, shortest list first, for each document that shares enough shingles to match.

    Each representative's size is sent to its bucket as the count of a sentinel posting list with zero ``holders``.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _pack_by_node(batch, num_buckets)

    def aggregate_bucket(counts: pa.Table) -> pa.Table:
        profiles = _build_bucket_profiles(
            *(_unpack_column(counts, name) for name in _COUNT_COLUMNS), similar
        )
        release_memory()
        return profiles

    zero = lit(0).cast("long")
    sizes = representatives.select("node", zero, zero, "size").toDF(*_COUNT_COLUMNS)
    counts_and_sizes = partial_counts.union(
        sizes.mapInArrow(pack_batches, _PACKED_COUNTS)
    )
    return _group_by_bucket(counts_and_sizes, num_buckets).applyInArrow(
        aggregate_bucket, _PROFILE
    )


def _build_bucket_profiles(
    doc_ids: np.ndarray,
    circles: np.ndarray,
    holders: np.ndarray,
    partial: np.ndarray,
    similar: JaccardThreshold,
) -> pa.Table:
    """Build the profiles for one bucket of documents from all their partial counts."""
    nodes, node_idx = np.unique(doc_ids, return_inverse=True)
    is_overlap = holders > 0
    sizes, shared = (
        np.bincount(node_idx, partial * mask).astype(np.int64)
        for mask in (~is_overlap, is_overlap)
    )
    can_match = (sizes > 0) & similar.reached(shared, sizes, shared)
    nodes, sizes, shared = nodes[can_match], sizes[can_match], shared[can_match]

    order = np.flatnonzero(can_match[node_idx] & is_overlap)
    order = order[np.lexsort((circles[order], holders[order], node_idx[order]))]
    starts = np.flatnonzero(run_starts(node_idx[order], circles[order]))
    sums = np.add.reduceat(partial[order], starts)
    order = order[starts]
    node_idx, circles, holders = (
        (np.cumsum(can_match) - 1)[node_idx[order]],
        circles[order],
        holders[order],
    )

    suffix_sums = np.cumsum(shared)[node_idx] - np.cumsum(sums) + sums
    in_prefix = similar.reached(suffix_sums, sizes[node_idx], suffix_sums)
    bitmaps = np.zeros(len(nodes) * _BITMAP_WORDS, np.int64)
    np.bitwise_xor.at(
        bitmaps,
        node_idx * _BITMAP_WORDS + (circles >> 6) % _BITMAP_WORDS,
        1 << (circles & 63),
    )

    def collect_per_node(
        selection: np.ndarray | slice, **fields: np.ndarray
    ) -> pa.ListArray:
        entries = pa.StructArray.from_arrays(
            [values[selection] for values in fields.values()], list(fields)
        )
        return list_column(
            entries, np.bincount(node_idx[selection], minlength=len(nodes))
        )

    return pa.table(
        {
            "node": nodes,
            "size": sizes,
            "unshared": sizes - shared,
            "centrality": np.bincount(node_idx, sums * np.log(holders), len(nodes))
            / sizes,
            "bitmap": list_column(bitmaps, np.full(len(nodes), _BITMAP_WORDS)),
            "circles": collect_per_node(slice(None), circle=circles, n=sums),
            "prefix": collect_per_node(in_prefix, circle=circles, rest=suffix_sums),
        }
    )


def _build_prefix_index(profiles: DataFrame) -> DataFrame:
    """Return each document's prefix: the posting lists that could be the shortest one it shares with a match.

    ``rest`` counts its shingles in that posting list and all longer ones, which bounds the overlap with such a match.
    """
    return profiles.select("node", "size", "centrality", inline("prefix"))


def _find_connected_components(
    profiles: DataFrame, similar: JaccardThreshold
) -> DataFrame:
    """Compare each posting list's members with its most central one, then check the pairs still disconnected."""
    prefixes = materialize(_build_prefix_index(profiles))
    member = struct("node", "size", "rest")
    hubs = aggregate_for_join(
        prefixes,
        ["circle"],
        max_by(member, struct("centrality", "node")).alias("other"),
    )
    components = materialize(
        connected_components(_links(prefixes.join(hubs, "circle"), profiles, similar))
    )

    labelled = prefixes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    new_edges = materialize(
        _links(
            _find_cross_component_candidates(labelled, profiles, similar),
            profiles,
            similar,
        ).select("a", "b")
    )
    if not new_edges.isEmpty():
        components = connected_components(
            new_edges.union(components.select("node", "component"))
        )
    return components.select("node", "component")


def _find_cross_component_candidates(
    labelled: DataFrame, profiles: DataFrame, similar: JaccardThreshold
) -> DataFrame:
    """Return pairs from different components that share a posting list and pass the size and bitmap filters.

    Every such pair has a member outside the list's largest component, which probes only members of a compatible size.
    """
    component_stats = labelled.groupBy("circle", "component").agg(
        count("*").alias("members"), F.min("size").alias("least")
    )
    posting_list_stats = aggregate_for_join(
        component_stats,
        ["circle"],
        max_by("component", struct("members", "component")).alias("largest"),
        count("*").alias("parts"),
        F.min("least").alias("least"),
    )
    unresolved = labelled.join(posting_list_stats.filter(col("parts") > 1), "circle")
    unresolved = unresolved.filter(
        similar.reached(col("rest"), col("size"), col("least"))
    )
    unresolved = materialize(
        unresolved.join(
            profiles.select("node", "unshared", "bitmap").hint("merge"), "node"
        )
    )

    num_blocks = ceil(count("*") / MEMBERS_PER_BLOCK).alias("blocks")
    sizes = aggregate_for_join(
        unresolved, ["circle", "size"], F.max("rest").alias("most"), num_blocks
    ).hint("merge")
    member = struct("node", "size", "rest", "component", "unshared", "bitmap")
    probe_nodes = unresolved.filter(col("component") != col("largest")).select(
        "circle", member.alias("other")
    )
    probes = (
        probe_nodes.join(sizes, "circle")
        .filter(
            similar.reached(least("most", "other.rest"), col("size"), col("other.size"))
        )
        .select(
            "circle",
            "size",
            "other",
            explode(sequence(lit(0), col("blocks") - 1)).alias("block"),
        )
    )
    blocked = unresolved.join(sizes, ["circle", "size"]).withColumn(
        "block", pmod(xxhash64("node"), col("blocks"))
    )

    # A small input expands into many pairs here. An explicit partition count stops AQE from coalescing to one task.
    num_partitions = int(profiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = ["circle", "size", "block"]
    candidates = blocked.repartition(num_partitions, *join_keys).join(
        probes.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    can_match = similar.reached(_overlap_upper_bound(), col("size"), col("other.size"))
    return candidates.filter((col("component") != col("other.component")) & can_match)


def _overlap_upper_bound() -> Column:
    """Return an upper bound on the overlap with ``other``, per Sandes, Teodoro and Melo (Information Systems, 2020).

    Each of a document's posting lists flips one bit of its bitmap. Every bit that differs between two bitmaps thus
    implies at least one shingle in the symmetric difference, in addition to shingles that no other document has.
    """
    xor_words = (
        col("bitmap")[word].bitwiseXOR(col("other.bitmap")[word])
        for word in range(_BITMAP_WORDS)
    )
    min_symmetric_diff = sum(
        map(bit_count, xor_words), col("unshared") + col("other.unshared")
    )
    return shiftright(col("size") + col("other.size") - min_symmetric_diff, 1)


def _links(
    meetings: DataFrame, profiles: DataFrame, similar: JaccardThreshold
) -> DataFrame:
    """Verify the candidates in ``meetings`` and return the pairs ``a``, ``b`` that meet the similarity threshold."""
    can_match = similar.reached(
        least("rest", "other.rest"), col("size"), col("other.size")
    )
    pairs = meetings.filter(can_match & (col("node") != col("other.node")))
    pairs = pairs.select(
        least("node", "other.node").alias("a"),
        greatest("node", "other.node").alias("b"),
    )

    counts = profiles.select(
        "node", "size", map_from_arrays("circles.circle", "circles.n")
    ).hint("merge")
    joined = (
        pairs.distinct()
        .join(counts.toDF("a", "size_a", "in_a"), "a")
        .join(counts.toDF("b", "size_b", "in_b"), "b")
    )
    shared_counts = map_zip_with(
        "in_a", "in_b", lambda _, n_a, n_b: when(n_a == n_b, n_a).otherwise(0)
    )
    overlap = aggregate(
        map_values(shared_counts), lit(0).cast("long"), lambda acc, x: acc + x
    )
    passing_overlap = F.filter(
        array(overlap),
        lambda total: similar.reached(total, col("size_a"), col("size_b")),
    )
    matches = joined.select(
        "a", "b", "size_a", "size_b", explode(passing_overlap).alias("overlap")
    )
    return matches.select(
        "a",
        "b",
        "overlap",
        expr("overlap / (size_a + size_b - overlap)").alias("jaccard"),
    )
