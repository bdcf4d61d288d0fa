"""A distributed count-min sketch that scales with the corpus and is never collected on one node.

Each block of documents builds a local sketch. The sketches are summed per shard, and each block
receives the counters it updated whose total exceeds 1. Nothing is broadcast, so the sketch maintains
its error rate at any scale, and a hot key costs only one counter per block in each sketch row.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airledger.llm.kernels.arrays import lengths_to_bounds, splitmix64, run_bounds
from airledger.llm.kernels.strings import Strings

# Each counter is serialized as three bytes: its offset within the shard and a flag for count > 1.
_SHARD_BITS = 23
_COUNTER = np.dtype([("low", "<u2"), ("high", "u1")])
_MESSAGE_SCHEMA = "shard long, block long, counters binary"


def _encode(offsets: np.ndarray, exceeds_one: np.ndarray) -> np.ndarray:
    counters = np.empty(len(offsets), _COUNTER)
    codes = offsets << 1 | exceeds_one
    counters["low"], counters["high"] = codes & 0xFFFF, codes >> 16
    return counters


def _decode(counters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes = counters["high"].astype(np.int32) << 16 | counters["low"]
    return codes >> 1, (codes & 1) + 1


def _merge_shard(sketches: pa.Table) -> pa.Table:
    """Sum a shard's counters across blocks and return each block's counters whose total exceeds 1."""
    counters, bounds = Strings.of(sketches["counters"]).unpack(_COUNTER)
    offsets, counts = _decode(counters)
    totals = np.zeros(1 << _SHARD_BITS, np.int32)
    np.add.at(totals, offsets, counts)
    exceeds_one = totals[offsets] > 1
    packed = Strings.pack(counters[exceeds_one], lengths_to_bounds(exceeds_one)[bounds])
    return (
        sketches.select(["shard", "block"])
        .append_column("counters", packed.to_arrow())
        .filter(packed.lengths > 0)
    )


@dataclass(frozen=True)
class CountMin:
    """A sketch with ``depth`` rows of ``width`` counters. An item's minimum counter never underestimates its count."""

    width: int
    depth: int = 2

    @staticmethod
    def for_items(expected_items: float, counters_per_item: float = 16) -> "CountMin":
        """Size a sketch to detect duplicates with a false positive rate of about ``1 / counters_per_item ** 2``."""
        return CountMin(max(1, round(expected_items * counters_per_item)))

    def _cells(self, hashes: np.ndarray, row: int) -> np.ndarray:
        return (splitmix64(hashes, row) % np.uint64(self.width)).view(
            np.int64
        ) + row * self.width

    def _sketch(self, block_id: int, hashes: np.ndarray) -> pa.Table:
        """Build a block's sketch and return its non-zero counters as one message per shard."""
        cells = np.concatenate(
            [np.sort(self._cells(hashes, row)) for row in range(self.depth)]
        )
        cell_bounds = run_bounds(cells)
        shards, offsets = np.divmod(cells[cell_bounds[:-1]], 1 << _SHARD_BITS)
        bounds = run_bounds(shards)
        counters = Strings.pack(
            _encode(offsets, np.diff(cell_bounds) > 1), bounds
        ).to_arrow()
        return pa.table(
            {
                "shard": shards[bounds[:-1]],
                "block": np.full(len(counters), block_id),
                "counters": counters,
            }
        )

    def _estimator(self, merged: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
        """Build a predicate from a block's merged counters that flags items with an estimated count above 1.

        The counters are hashed into a bitmap that fits in the CPU cache. Collisions can only add false positives.
        """
        counters, bounds = Strings.of(merged["counters"]).unpack(_COUNTER)
        cells = (
            np.repeat(merged["shard"].to_numpy(), np.diff(bounds)) << _SHARD_BITS
            | _decode(counters)[0]
        )
        bitmap = np.zeros(1 << (16 * len(cells)).bit_length(), np.uint8)
        np.bitwise_or.at(
            bitmap, cells >> 3 & len(bitmap) - 1, (1 << (cells & 7)).astype(np.uint8)
        )

        def is_repeated(hashes: np.ndarray) -> np.ndarray:
            rows = (self._cells(hashes, row) for row in range(self.depth))
            return np.logical_and.reduce(
                [bitmap[row >> 3 & len(bitmap) - 1] >> (row & 7) & 1 for row in rows]
            )

        return is_repeated

    def two_passes(
        self, blocks: DataFrame, hash_fn: Callable, select_fn: Callable, schema: str
    ) -> DataFrame:
        """Count items across all document blocks, then process the blocks again using the estimated counts.

        ``hash_fn(texts)`` returns the 64-bit hashes of the items in a chunk of texts. The result is
        the union of the tables that ``select_fn(documents, texts, is_repeated)`` returns for each chunk.
        ``is_repeated(hashes)`` flags every item that occurs more than once in the corpus, plus a few false positives.
        """

        def first_pass(documents: pa.Table) -> pa.Table:
            hashes = [
                hash_fn(texts) for _, texts in Strings.of(documents["text"]).chunks()
            ]
            return self._sketch(documents["block"][0].as_py(), np.concatenate(hashes))

        def second_pass(documents: pa.Table, merged: pa.Table) -> pa.Table:
            is_repeated = self._estimator(merged)
            keys = documents.drop_columns("text").combine_chunks()
            chunks = Strings.of(documents["text"]).chunks()
            results = [
                select_fn(keys.slice(offset, len(texts)), texts, is_repeated)
                for offset, texts in chunks
            ]
            return pa.concat_tables(results).combine_chunks()

        # Spark reuses the exchange across both passes, so the texts are shuffled only once.
        sketches = blocks.groupBy("block").applyInArrow(first_pass, _MESSAGE_SCHEMA)
        merged = sketches.groupBy("shard").applyInArrow(_merge_shard, _MESSAGE_SCHEMA)
        return (
            blocks.groupBy("block")
            .cogroup(merged.groupBy("block"))
            .applyInArrow(second_pass, schema)
        )
