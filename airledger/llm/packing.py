"""Bin-pack tokenized documents into training sequences, splitting only those that exceed the capacity.

Spark tokenizes the documents, splits them into pieces and counts the pieces by length. A linear program
(`airledger.llm.kernels.bin_packing`) packs this global histogram, so the result is as dense as packing
every piece on a single machine. The n-th piece of each length is then assigned to the plan's n-th slot
for that length.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.common.documents import text_bytes
from airledger.llm.common.prefix_sums import with_prefix_sum
from airledger.llm.kernels.arrays import lengths_to_bounds, concat_ranges
from airledger.llm.kernels.bin_packing import pack_histogram
from airledger.llm.kernels.strings import Strings
from airledger.llm.tokens import SharedTokenizer
from airledger.operators.joins import broadcast_if_small
from airledger.sources.scratch import Workspace

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, task long, ordinal long"
# Larger chunks let the tokenizer benefit from more repeated words, but need more memory per task.
_CHUNK_BYTES = 1 << 22


@dataclass(frozen=True)
class _DocumentSplitter:
    """Tokenizes and splits the documents in one partition, numbering the pieces of each length."""

    tokenizer: SharedTokenizer
    capacity: int
    end_id: int

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_counts = np.zeros(self.capacity + 1, np.int64)
        for batch in batches:
            for start, texts in Strings.of(batch["text"]).chunks(_CHUNK_BYTES):
                yield self._pieces(batch.slice(start, len(texts)), running_counts)
        pa.default_memory_pool().release_unused()

    def _pieces(
        self, batch: pa.RecordBatch, running_counts: np.ndarray
    ) -> pa.RecordBatch:
        encoded = self.tokenizer.encode(batch["text"])
        token_counts = np.array([len(token_ids) for token_ids in encoded])
        token_ids = np.insert(
            np.concatenate(encoded), lengths_to_bounds(token_counts)[1:], self.end_id
        )
        num_pieces = token_counts // self.capacity + 1
        row_idx = np.repeat(np.arange(len(num_pieces)), num_pieces)
        piece_idx = concat_ranges(0 * num_pieces, num_pieces)
        ends = token_counts[row_idx] % self.capacity + 1 + piece_idx * self.capacity
        lengths = np.minimum(ends, self.capacity)

        ordinals = np.empty_like(lengths)
        batch_counts = np.bincount(lengths, minlength=len(running_counts))
        ordinals[np.argsort(lengths, kind="stable")] = concat_ranges(
            running_counts, batch_counts
        )
        running_counts += batch_counts
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": Strings.pack(token_ids, lengths_to_bounds(lengths)).to_arrow(),
                "task": np.full(len(row_idx), TaskContext.get().partitionId()),
                "ordinal": ordinals,
            }
        )


def _slot_runs(bins: Counter) -> np.ndarray:
    """Run-length encode the plan's slots, ordered by piece length, as start ranks, start sequence IDs and offsets.

    There is one run per item in each configuration, so the number of runs has a bound set by the capacity.
    """
    runs, sequence_id = [], 0
    for config, count in sorted(bins.items(), reverse=True):
        runs += [
            (length, sequence_id, offset, count)
            for length, offset in zip(config, lengths_to_bounds(config).tolist())
        ]
        sequence_id += count
    _, sequence_ids, offsets, counts = np.array(sorted(runs), np.int64).reshape(-1, 4).T
    return np.stack([lengths_to_bounds(counts)[:-1], sequence_ids, offsets])


def _lookup_slot(rank: Column, bins: Counter, pieces_df: DataFrame) -> Column:
    broadcast_runs = pieces_df.sparkSession.sparkContext.broadcast(_slot_runs(bins))

    def resolve_slots(column: pa.Array) -> pa.Array:
        (start_ranks, sequence_ids, offsets), ranks = (
            broadcast_runs.value,
            column.to_numpy(),
        )
        run_idx = np.searchsorted(start_ranks, ranks, side="right") - 1
        fields = [
            pa.array(sequence_ids[run_idx] + ranks - start_ranks[run_idx]),
            pa.array(offsets[run_idx]),
        ]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    return F.arrow_udf(resolve_slots, "sequence_id long, offset long")(rank)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2
) -> DataFrame:
    """Pack each document's tokens, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Longer documents are split into pieces of ``capacity`` tokens, except that the first may be shorter.
    The result has one row per piece: ``doc_id``, ``piece`` index, ``start`` within the document, ``length``,
    token ``ids`` as little-endian unsigned 32-bit integers, ``sequence_id`` and ``offset`` within that sequence.

    Null or empty text produces only the end token. Rows are not deduplicated by ID, so every copy of
    an upsampled row is packed. Pieces of equal length are interchangeable, and their slot assignment
    depends on the input partitioning. Empty input produces empty output, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one token: {capacity}")
    splitter = _DocumentSplitter(
        SharedTokenizer.load(docs.sparkSession, tokenizer_path), capacity, end_id
    )
    texts_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")
    )
    with Workspace(docs.sparkSession, "packing") as workspace:
        pieces_df = workspace.keep(
            texts_df.mapInArrow(splitter.__call__, _PIECES_SCHEMA)
        )
        counts_df = workspace.stage(pieces_df.groupBy("length", "task").count())
        demand = np.zeros(capacity + 1, np.int64)
        for length, count in counts_df.groupBy("length").agg(F.sum("count")).collect():
            demand[length] = count
        first_ranks_df = with_prefix_sum(
            counts_df, "first_rank", F.col("count"), [], ["length", "task"], workspace
        )
        rank_map = F.map_from_entries(
            F.collect_list(F.struct("length", "first_rank"))
        ).alias("first_ranks")
        ranked_df = pieces_df.join(
            broadcast_if_small(
                workspace.keep(first_ranks_df.groupBy("task").agg(rank_map))
            ),
            "task",
        )
    # The explode forces the rank to be computed first, so the maps are not buffered with rows queued for the Python UDF.
    ranked_df = ranked_df.withColumn(
        "rank", F.expr("explode(array(first_ranks[length] + ordinal))")
    )
    assigned_df = ranked_df.withColumn(
        "slot", _lookup_slot(F.col("rank"), pack_histogram(demand), ranked_df)
    )
    return assigned_df.select("doc_id", "piece", "start", "length", "ids", "slot.*")


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output into each sequence's ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    ).alias("ids")
    boundary_cols = F.col("pieces.doc_id").alias("doc_ids"), F.col(
        "pieces.offset"
    ).alias("offsets")
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", token_ids, *boundary_cols)
    )
