"""Distributed sort of billions of 128-bit keys to find the minimum value per key.

With one row per key, row overhead would exceed the payload. Instead, each block sorts and pre-aggregates
its keys and emits one packed run per shard. Spark shuffles the runs, then each shard sorts its entries and
returns a result for every run in that run's original order. A hot key costs only one entry per block.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airledger.llm.kernels.arrays import splitmix64, concat_ranges, run_bounds
from airledger.llm.kernels.strings import Strings

RUNS_SCHEMA = "shard long, block long, entries binary"

_ENTRY = np.dtype([("left", "<u8"), ("right", "<u8"), ("value", "<i8")])
_SHARD_ENTRIES = 1 << 20
_BLOCK_SEED, _SHARD_SEED = 1, 2
_ODD_FACTOR = np.uint64(0xD1342543DE82EF95)


def get_shard_count(num_entries: int) -> int:
    """Return the number of shards needed for each shard's sort to fit in task memory."""
    return max(ceil(num_entries / _SHARD_ENTRIES), 1)


@dataclass(frozen=True)
class Pairs:
    """Key-value pairs, each with a key stored as two unsigned 64-bit halves and a signed 64-bit value."""

    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def _digests(self, seed: int) -> np.ndarray:
        return splitmix64(self.left * _ODD_FACTOR + self.right, seed) >> 32

    def _sorted(
        self, digests: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``indices`` sorted by digest and key, and the bounds of each run of equal keys."""
        packed = np.sort(digests[indices] << 32 | indices.view(np.uint64))
        order = (packed & 0xFFFFFFFF).view(np.int64)
        digests = packed >> 32
        left, right = self.left[order], self.right[order]
        # Resolve the rare hash collisions by sorting the affected entries on the full key.
        inner_bounds = run_bounds(left, right)[1:-1]
        colliding_digests = np.unique(
            digests[inner_bounds[digests[inner_bounds] == digests[inner_bounds - 1]]]
        )
        starts = np.searchsorted(digests, colliding_digests)
        ties = concat_ranges(
            starts, np.searchsorted(digests, colliding_digests, side="right") - starts
        )
        sorted_ties = ties[np.lexsort((right[ties], left[ties], digests[ties]))]
        order[ties], left[ties], right[ties] = (
            order[sorted_ties],
            left[sorted_ties],
            right[sorted_ties],
        )
        return order, run_bounds(left, right)

    def _least(self, seed: int, deltas: np.ndarray | int = 0) -> np.ndarray:
        order, bounds = self._sorted(self._digests(seed), np.arange(len(self.value)))
        min_values = np.empty(len(order), np.int64)
        min_values[order] = np.repeat(
            np.minimum.reduceat(self.value[order], bounds[:-1]) - deltas,
            np.diff(bounds),
        )
        return min_values

    def runs(
        self, block_id: int, shards: int, shard_range: range | None = None
    ) -> pa.Table:
        """Pack a block's distinct keys and their minimum values into one run per shard (in ``shard_range``, if given)."""
        shard_range = range(shards) if shard_range is None else shard_range
        digests = self._digests(_BLOCK_SEED)
        shard_ids = (digests * np.uint64(shards) >> 32).view(np.int64)
        order, bounds = self._sorted(
            digests,
            np.flatnonzero(
                (shard_ids >= shard_range.start) & (shard_ids < shard_range.stop)
            ),
        )
        first_indices = order[bounds[:-1]]
        entries = np.empty(len(first_indices), _ENTRY)
        entries["left"], entries["right"] = (
            self.left[first_indices],
            self.right[first_indices],
        )
        entries["value"] = np.minimum.reduceat(self.value[order], bounds[:-1])
        shard_bounds = run_bounds(shard_ids[first_indices])
        packed = Strings.pack(entries, shard_bounds).to_arrow()
        return pa.table(
            {
                "shard": shard_ids[first_indices[shard_bounds[:-1]]],
                "block": np.full(len(packed), block_id),
                "entries": packed,
            }
        )

    def least_values(self, reduced_runs: pa.Table) -> np.ndarray:
        """Return the global minimum value for each entry's key, given the reduced results for all of `runs`."""
        deltas, _ = Strings.of(reduced_runs.sort_by("shard")["entries"]).unpack(
            np.int64
        )
        return self._least(_BLOCK_SEED, deltas)


def _reduce_shard(runs: pa.Table) -> pa.Table:
    entries, bounds = Strings.of(runs["entries"]).unpack(_ENTRY)
    pairs = Pairs(*(np.ascontiguousarray(entries[name]) for name in _ENTRY.names))
    # Deltas from the minimum are mostly zero or one of a few values, so they compress well.
    deltas = pairs.value - pairs._least(_SHARD_SEED)
    return runs.select(["shard", "block"]).append_column(
        "entries", Strings.pack(deltas, bounds).to_arrow()
    )


def reduce_runs(runs: DataFrame) -> DataFrame:
    """Group all blocks' runs by shard and return, for each run, its entries' deltas from the minimum per key."""
    return runs.groupBy("shard").applyInArrow(_reduce_shard, RUNS_SCHEMA)
