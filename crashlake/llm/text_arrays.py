"""Vectorised tokenisation and hashing for batches of texts stored as a single array of code points."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for the working arrays to fit in the CPU cache.
_BYTES_PER_SLICE = 1 << 18
_ASCII = 128


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine each pair of hashes into one order-sensitive hash."""
    return mix(first * np.uint64(0x100000001B3) + second)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and each row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the lengths of consecutive runs."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * logits))


class HashIndex:
    """Index over sorted, uniformly distributed hashes. A low-bit lookup table filters out most misses early."""

    _LOW_BITS = (1 << 20) - 1

    def __init__(self, keys: np.ndarray) -> None:
        self._keys = keys
        self._possible = np.zeros(self._LOW_BITS + 1, bool)
        self._possible[keys.view(np.int64) & self._LOW_BITS] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in ``hashes`` and their corresponding indices in the sorted keys."""
        candidates = np.flatnonzero(
            self._possible[hashes.view(np.int64) & self._LOW_BITS]
        )
        key_indices = np.minimum(
            np.searchsorted(self._keys, hashes[candidates]), len(self._keys) - 1
        )
        is_match = self._keys[key_indices] == hashes[candidates]
        return candidates[is_match], key_indices[is_match]


@dataclass(frozen=True)
class Tokens:
    """Ordered tokens of a ``TextArray``, with start and end offsets, text indices (``owners``) and hashes."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    hashes: np.ndarray
    per_text: np.ndarray

    def grams(self, offsets: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes and text indices of each text's n-grams or skip-grams. ``offsets`` must ascend from 0."""
        count = max(len(self.hashes) - offsets[-1], 0)
        hashes = self.hashes[:count]
        for offset in offsets[1:]:
            hashes = combine_hashes(
                hashes, self.hashes[offset : offset + count] + np.uint64(offset)
            )
        is_same_text = self.owners[:count] == self.owners[offsets[-1] :]
        return hashes[is_same_text], self.owners[:count][is_same_text]


class TextArray:
    """Texts concatenated into one array of code points, with a line feed before and after each text."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.texts = texts
        self.points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.lengths = np.array([len(text) for text in texts], np.int64)
        self.starts = np.cumsum(self.lengths + 1) - self.lengths
        self._alphabet = [
            *range(_ASCII),
            *np.unique(self.points[self.points >= _ASCII]).tolist(),
        ]

    def __len__(self) -> int:
        return len(self.texts)

    def mapped(self, func: Callable[[str], int], dtype: type = np.uint32) -> np.ndarray:
        """Map each character to an integer, calling ``func`` once per distinct character."""
        lookup = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup[self._alphabet] = [
            func(chr(code_point)) for code_point in self._alphabet
        ]
        return lookup.take(self.points)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by ``mask`` in each text, including its trailing line feed."""
        return np.add.reduceat(mask, self.starts, dtype=np.int64)

    def tokens(self, codes: np.ndarray) -> Tokens:
        """Tokenise into runs of non-zero character codes and hash each run's codes. Line feeds must have code 0."""
        in_token = codes != 0
        boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        lengths = ends - starts
        positional_codes = (
            positions_in_runs(lengths).view(np.uint64) << np.uint64(32)
        ) | codes[in_token]
        hashes = mix(
            np.add.reduceat(mix(positional_codes), np.cumsum(lengths) - lengths)
        )
        token_counts = np.diff(np.searchsorted(starts, self.starts), append=len(starts))
        return Tokens(
            starts,
            ends,
            np.repeat(np.arange(len(self)), token_counts),
            hashes,
            token_counts,
        )


def folded_alphanumeric(character: str) -> int:
    """Return the lower-case code point of a letter or digit, otherwise 0, for case-insensitive tokenisation."""
    return ord(character.lower()[0]) if character.isalnum() else 0


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TextArray]]:
    """Split batches into small row slices and yield each with its ``text`` column as a ``TextArray``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        offsets = np.flatnonzero(
            run_starts((np.cumsum(sizes) - sizes) // _BYTES_PER_SLICE)
        )
        for offset, n_rows in zip(
            offsets, np.diff(offsets, append=batch.num_rows), strict=True
        ):
            batch_slice = batch.slice(offset, n_rows)
            yield batch_slice, TextArray(batch_slice["text"].to_pylist())
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Python workers are reused across tasks and would otherwise stay at peak size."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def list_column(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column by splitting ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )
