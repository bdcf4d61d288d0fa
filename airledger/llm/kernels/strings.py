"""Batches of byte strings in Arrow's layout: one flat data buffer plus offsets."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from airledger.llm.kernels.arrays import lengths_to_bounds, concat_ranges

SPACE = 0x20

# Approximate chunk size that keeps the working set in the CPU cache.
CHUNK_BYTES = 1 << 17

_HASH_BASE = 0xD6E8FEB86659FD93


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def _powers(base: int, count: int) -> np.ndarray:
    """Return ``count`` consecutive powers of ``base`` modulo 2**64. The first exponent is the same for every base."""
    low_powers = np.cumprod(np.full(1024, base, np.uint64))
    block_powers = np.cumprod(
        np.full(count // 1024 + 1, pow(base, 1024, 2**64), np.uint64)
    )
    return np.outer(block_powers, low_powers).ravel()[:count]


class RangeHashes:
    """Polynomial hashes of arbitrary ranges of a byte array. Equal content has equal hashes; collisions are rare."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_powers(_HASH_BASE, len(data)) * data, out=self._sums[1:])
        self._inverses = _powers(pow(_HASH_BASE, -1, 2**64), len(data) + 1)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each half-open range."""
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]


@dataclass(frozen=True)
class Strings:
    """A batch of byte strings spanning all of ``data``, where string ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(column: pa.Array | pa.ChunkedArray) -> "Strings":
        """Build a batch from an Arrow string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        if not len(column):
            return Strings(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return Strings(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @staticmethod
    def pack(records: np.ndarray, bounds: np.ndarray) -> "Strings":
        """Serialize each group of fixed-width records to one byte string, so Spark transfers it as a single value."""
        return Strings(
            np.ascontiguousarray(records).view(np.uint8),
            bounds.astype(np.int64) * records.itemsize,
        )

    def unpack(self, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
        """Deserialize the records and bounds that were passed to `pack`."""
        return self.data.view(dtype), self.bounds // np.dtype(dtype).itemsize

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each string in bytes."""
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.Array:
        """Convert the strings to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(self.bounds)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def chunks(self, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, "Strings"]]:
        """Yield ``(start index, chunk)`` pairs, grouping whole strings that start in the same ``chunk_bytes`` block."""
        split_indices = np.searchsorted(
            self.bounds[:-1], np.arange(0, self.bounds[-1] + 1, chunk_bytes)
        )
        for start, end in pairwise(np.unique([*split_indices, len(self)]).tolist()):
            bounds = self.bounds[start : end + 1]
            yield start, Strings(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> "Strings":
        """Extract the given ranges of ``data`` as a new batch of strings."""
        return Strings(
            self.data[concat_ranges(starts, lengths)], lengths_to_bounds(lengths)
        )

    def terminated(self, terminator: int) -> "Strings":
        """Return a copy with the ``terminator`` byte appended to each string."""
        return Strings(
            np.insert(self.data, self.bounds[1:], terminator),
            self.bounds + np.arange(len(self) + 1),
        )


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words, with each word followed by exactly one space.

    Word ``w`` starts at ``data[starts[w]]``, and text ``i`` contains words ``bounds[i]:bounds[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(texts: Strings) -> "Words":
        """Split texts on whitespace."""
        texts = texts.terminated(SPACE)
        is_space = is_white_space(texts.data)
        is_word_end = is_space & ~np.roll(is_space, 1)
        data = np.where(is_space, np.uint8(SPACE), texts.data)[is_word_end | ~is_space]
        starts = np.concatenate(([0], np.flatnonzero(data == SPACE) + 1))
        return Words(
            data, starts, np.searchsorted(np.flatnonzero(is_word_end), texts.bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index of every n-gram within a text, and the number of n-grams per text."""
        counts = np.maximum(self.counts - ngram_size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts

    def phrases(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> Iterator[bytes]:
        """Return each range of words as a space-separated byte string. Ranges must be non-empty."""
        slices = map(
            slice,
            self.starts[start_indices].tolist(),
            (self.starts[end_indices] - 1).tolist(),
        )
        return map(self.data.tobytes().__getitem__, slices)
