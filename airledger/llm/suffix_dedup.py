"""Remove byte strings that occur earlier in the corpus, using distributed prefix doubling.

Every suffix has a global position, ordered by document id and offset. Its *rank* at length ``h`` is
the position of the first suffix that starts with the same ``h`` bytes. At length 8 the bytes serve as
their own rank. Sorting the pairs (rank at ``p``, rank at ``p + offset``) gives the ranks at length
``h + offset``, and the length doubles until all suffixes are unique or the threshold is reached. A
suffix whose final rank differs from its own position starts a duplicate substring.

Four optimizations reduce the cost of sorting without changing the result:

* Among documents with identical text, only the first is sorted (`_find_duplicate_document_spans`).
* Suffixes that are provably unique at the threshold are filtered out first (`_Prefilter`).
* A pair is not sorted if its two ranks already determine the next one (`_Step.pairs`).
* Ranks are stored as distances back to the first occurrence, which are constant along a duplicate.
"""

from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.common import pair_sort
from airledger.llm.common.count_min import CountMin
from airledger.llm.common.documents import (
    VARIANT,
    document_key,
    in_blocks,
    alias_columns,
    text_bytes,
)
from airledger.llm.common.pair_sort import Pairs
from airledger.llm.common.prefix_sums import with_prefix_sum
from airledger.llm.common.spans import (
    SPAN_SCHEMA,
    span_mask,
    span_rows,
    with_removed_spans,
)
from airledger.llm.kernels.arrays import (
    segment_indices,
    concat_ranges,
    run_bounds,
    sliding_extreme,
    true_runs,
)
from airledger.llm.kernels.strings import RangeHashes, Strings
from airledger.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    prepare_for_skew_join,
)
from airledger.sources.scratch import Workspace

_WORD_BYTES = 8
# Longer passages are split into overlapping chunks so that no document is too large for a task.
_PASSAGE_SUFFIXES = 1 << 14
_PASSAGE_SCHEMA = f"doc_id long, {VARIANT} long, start long, content binary"
_RANKED_SCHEMA = (
    f"{_PASSAGE_SCHEMA}, position long, block long, unsettled long, is_unique boolean"
)
_DISTANCE_RUN_DTYPE = np.dtype([("count", "<i4"), ("distance", "<i8")])
_PAIR_BYTES = 24
_MIN_WAVE_BYTES = 1 << 28


def _read_unaligned_ints(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read an integer at every byte offset, zero-padding past the end of the data."""
    padded = np.concatenate((data, np.zeros(_WORD_BYTES, np.uint8)))
    return np.ndarray(len(data), dtype, padded, strides=(1,))


@dataclass(frozen=True)
class _Prefilter:
    """Finds candidate passages that cover every duplicated substring of ``length`` bytes.

    A substring's anchor is the slice that starts at its minimizer: the smallest 4-byte hash among its
    first ``choices`` positions. Equal substrings have equal anchors, so a unique anchor implies a
    unique substring.
    """

    length: int

    @property
    def choices(self) -> int:
        return self.length // 4

    def _anchors(self, texts: Strings) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds of each run of consecutive substrings that share an anchor, and that anchor's hash."""
        num_substrings = max(len(texts.data) - self.length + 1, 0)
        hashes = (
            _read_unaligned_ints(texts.data, "<u4") * np.uint32(0x9E3779B1)
        ).astype(np.uint64)
        indexed_hashes = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
        positions = (
            sliding_extreme(np.minimum, indexed_hashes, self.choices)[:num_substrings]
            & 0xFFFFFFFF
        ).view(np.int64)
        bounds = run_bounds(positions)
        starts = positions[bounds[:-1]]
        return bounds, RangeHashes(texts.data).between(
            starts, starts + self.length - self.choices + 1
        )

    def hashes(self, texts: Strings) -> np.ndarray:
        """Return the hash of every anchor, for the sketch."""
        return self._anchors(texts)[1]

    def passages(self, documents: pa.Table, texts: Strings, is_repeated) -> pa.Table:
        """Return the bytes of each run of substrings whose anchors may repeat, plus one padding byte."""
        bounds, hashes = self._anchors(texts)
        may_repeat = np.zeros(len(texts.data), bool)
        may_repeat[: bounds[-1]] = np.repeat(is_repeated(hashes), np.diff(bounds))
        tail_lengths = np.minimum(texts.lengths, self.length - 1)
        may_repeat[concat_ranges(texts.bounds[1:] - tail_lengths, tail_lengths)] = False

        run_starts, run_ends = true_runs(may_repeat)
        chunk_counts = -((run_starts - run_ends) // _PASSAGE_SUFFIXES)
        starts = (
            np.repeat(run_starts, chunk_counts)
            + concat_ranges(0 * chunk_counts, chunk_counts) * _PASSAGE_SUFFIXES
        )
        suffix_counts = np.minimum(
            np.repeat(run_ends, chunk_counts) - starts, _PASSAGE_SUFFIXES
        )
        rows = segment_indices(texts.bounds, starts)
        content = texts.cut(starts, suffix_counts + self.length - 1).terminated(0)
        doc_keys = documents.select(["doc_id", VARIANT]).take(rows)
        return doc_keys.append_column(
            "start", [starts - texts.bounds[rows]]
        ).append_column("content", content.to_arrow())


def _decode_rank_distances(content: Strings) -> tuple[np.ndarray, np.ndarray]:
    """Decode each position's run-length-encoded distance to its rank; return the distances and passage bounds."""
    runs, bounds = content.unpack(_DISTANCE_RUN_DTYPE)
    return (
        np.repeat(runs["distance"], runs["count"]),
        np.append(0, np.cumsum(runs["count"]))[bounds],
    )


def _find_unresolved_positions(distances: np.ndarray, offset: int) -> np.ndarray:
    """Return the positions whose two prefix halves first occur at different distances."""
    return np.flatnonzero(distances[: len(distances) - offset] != distances[offset:])


@dataclass(frozen=True)
class _Step:
    """One prefix-doubling step on a block of consecutive positions, extending ``length`` towards ``threshold``."""

    length: int
    threshold: int

    @property
    def offset(self) -> int:
        return min(self.length, self.threshold - self.length)

    def following(self) -> "_Step":
        return _Step(self.length + self.offset, self.threshold)

    def pairs(self, block: pa.Table) -> tuple[Pairs, np.ndarray, np.ndarray]:
        """Return the rank pairs to sort, the new distances of all other positions, and the passage bounds.

        If both halves first occur at the same distance, the full prefix occurs there too, and it
        cannot occur before its first half does. A suffix shorter than the prefix length, such as the
        padding byte, has its own position as a unique rank, so matches never cross passage boundaries.
        """
        block_start = block["position"][0].as_py()
        content = Strings.of(block["content"])
        if self.length == _WORD_BYTES:
            words = _read_unaligned_ints(content.data, "<u8")
            positions = concat_ranges(
                content.bounds[:-1], content.lengths - self.length - self.offset
            )
            pairs = Pairs(
                words[positions],
                words[positions + self.offset],
                block_start + positions,
            )
            return pairs, np.zeros(len(words), np.int64), content.bounds
        distances, bounds = _decode_rank_distances(content)
        positions = _find_unresolved_positions(distances, self.offset)
        left_ranks, right_ranks = (
            block_start + pos - distances[pos]
            for pos in (positions, positions + self.offset)
        )
        pairs = Pairs(
            left_ranks.view(np.uint64),
            right_ranks.view(np.uint64),
            block_start + positions,
        )
        distances[: -self.offset] *= (
            distances[: -self.offset] == distances[self.offset :]
        )
        distances[-self.offset :] = 0
        return pairs, distances, bounds

    def rerank(self, block: pa.Table, min_positions: pa.Table) -> pa.Table:
        """Return the block's passages with their ranks updated by this step."""
        block = block.sort_by("position")
        pairs, distances, bounds = self.pairs(block)
        distances[pairs.value - block["position"][0].as_py()] = (
            pairs.value - pairs.least_values(min_positions)
        )
        split_points = np.union1d(run_bounds(distances), bounds)
        runs = np.empty(len(split_points) - 1, _DISTANCE_RUN_DTYPE)
        runs["count"], runs["distance"] = (
            np.diff(split_points),
            distances[split_points[:-1]],
        )
        unresolved_counts = np.diff(
            np.searchsorted(
                _find_unresolved_positions(distances, self.following().offset), bounds
            )
        )
        ranked = block.select(
            ["doc_id", VARIANT, "start", "position", "block"]
        ).append_column("unsettled", [unresolved_counts])
        run_offsets = np.searchsorted(split_points, bounds)
        ranked = ranked.append_column(
            "is_unique", [np.maximum.reduceat(runs["distance"], run_offsets[:-1]) == 0]
        )
        return ranked.append_column(
            "content", Strings.pack(runs, run_offsets).to_arrow()
        )


def _find_duplicate_document_spans(
    docs: DataFrame, min_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return a full-text span for each document of at least ``min_bytes`` that duplicates an earlier one.

    Any substring that matches the duplicate also matches the earlier document, so the duplicate need not be searched.
    """
    size = F.octet_length(text_bytes()).cast("long")
    digest = F.unhex(F.sha2(text_bytes(), 256))
    doc_digests = workspace.stage(
        docs.select(*alias_columns({**document_key(), "end": size, "digest": digest}))
    )
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", VARIANT)
    eligible_docs = doc_digests.filter(F.col("end") >= min_bytes)
    first_occurrences = prepare_for_skew_join(
        eligible_docs.groupBy("digest").agg(F.min(sort_key).alias("first"))
    )
    duplicates = eligible_docs.join(first_occurrences, "digest").filter(
        sort_key > F.col("first")
    )
    return workspace.stage(
        duplicates.selectExpr("doc_id", VARIANT, "0L AS start", "end").distinct()
    )


def _build_suffix_blocks(
    blocks: DataFrame,
    total_bytes: int,
    min_bytes: int,
    block_bytes: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the candidate passages in contiguous blocks, each with the ``position`` of its first suffix."""
    prefilter = _Prefilter(min_bytes)
    sketch = CountMin.for_items(
        2 * total_bytes / prefilter.choices, counters_per_item=32
    )
    passages = workspace.stage(
        sketch.two_passes(blocks, prefilter.hashes, prefilter.passages, _PASSAGE_SCHEMA)
    )
    size = F.octet_length("content").cast("long")
    with Workspace(blocks.sparkSession, "suffix-order") as sort_workspace:
        flagged = passages.withColumn("no_id", F.isnull("doc_id"))
        sort_columns = ["no_id", "doc_id", VARIANT, "start"]
        with_positions = with_prefix_sum(
            flagged, "position", size, [], sort_columns, sort_workspace
        ).drop("no_id")
        block_id = F.expr(f"position div {block_bytes}")
        suffixes = workspace.stage(
            with_positions.withColumns({"block": block_id, "unsettled": size})
        )
    workspace.release(passages)
    return suffixes


def _run_prefix_doubling_step(
    suffixes: DataFrame, step: _Step, wave_bytes: int, workspace: Workspace
) -> DataFrame:
    """Sort the unresolved pairs in waves of shards that each shuffle at most ``wave_bytes``, then update the ranks."""
    num_unresolved = suffixes.agg(F.sum("unsettled")).first()[0] or 0
    num_waves = max(1, ceil(num_unresolved * _PAIR_BYTES / wave_bytes))
    shards_per_wave = pair_sort.get_shard_count(num_unresolved // num_waves)

    def compute_min_positions(wave: int) -> DataFrame:
        def shard_pairs(block: pa.Table) -> pa.Table:
            shard_ids = range(wave * shards_per_wave, (wave + 1) * shards_per_wave)
            return step.pairs(block.sort_by("position"))[0].runs(
                block["block"][0].as_py(), num_waves * shards_per_wave, shard_ids
            )

        min_positions = pair_sort.reduce_runs(
            suffixes.groupBy("block").applyInArrow(shard_pairs, pair_sort.RUNS_SCHEMA)
        )
        return min_positions if num_waves == 1 else workspace.stage(min_positions)

    def rerank(block: pa.Table, min_positions: pa.Table) -> pa.Table:
        return step.rerank(block, min_positions)

    wave_results = [compute_min_positions(wave) for wave in range(num_waves)]
    results_by_block = reduce(DataFrame.union, wave_results).groupBy("block")
    ranked = workspace.stage(
        suffixes.groupBy("block")
        .cogroup(results_by_block)
        .applyInArrow(rerank, _RANKED_SCHEMA)
    )
    workspace.release(suffixes, *wave_results)
    return ranked


def _find_repeated_spans(suffixes: DataFrame, length: int) -> DataFrame:
    """Return spans covering the first ``length`` bytes of every suffix whose rank is an earlier position."""

    def extract_spans(batches):
        for batch in batches:
            runs, bounds = Strings.of(batch["content"]).unpack(_DISTANCE_RUN_DTYPE)
            run_starts = np.append(0, np.cumsum(runs["count"]))
            duplicate_runs = np.flatnonzero(runs["distance"])
            rows = segment_indices(bounds, duplicate_runs)
            starts = (
                batch["start"].to_numpy()[rows]
                + run_starts[duplicate_runs]
                - run_starts[bounds[rows]]
            )
            yield from span_rows(
                pa.table(batch),
                rows,
                starts,
                runs["count"][duplicate_runs] + length - 1,
            ).to_batches()

    return suffixes.select("doc_id", VARIANT, "start", "content").mapInArrow(
        extract_spans, SPAN_SCHEMA
    )


def _remove_byte_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
    parts = []
    for row_offset, texts in Strings.of(column).chunks():
        is_removed = span_mask(texts.bounds, spans.slice(row_offset, len(texts)))
        cumulative_removed = np.searchsorted(np.flatnonzero(is_removed), texts.bounds)
        parts.append(
            Strings(
                texts.data[~is_removed], texts.bounds - cumulative_removed
            ).to_arrow()
        )
    return pa.concat_arrays(parts)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    block_bytes: int = 1 << 20,
    wave_bytes: int | None = None,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Matches may overlap, never cross documents, and are computed on the original input. Each row gets
    ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal ranges of UTF-8 offsets, end-exclusive) and
    ``kept_bytes``, which is binary because a span boundary may split a multibyte character.

    ``block_bytes`` is the number of suffixes a task holds at once. ``wave_bytes`` limits the size of a
    sort's shuffle files, by default to twice the total text size. Neither affects the result.

    Null texts are treated as empty, and nothing is removed from texts shorter than ``min_bytes``.
    Null ids sort last, and texts that share an id are ordered by hash. Duplicate rows count as one
    document and get the same result. Texts are never truncated, and empty input gives empty output.
    The four result columns overwrite input columns with the same names; all other columns pass
    through, regardless of name.
    """
    if min_bytes <= _WORD_BYTES:
        raise ValueError(
            f"repeats must be longer than {_WORD_BYTES} bytes: {min_bytes}"
        )
    blocks, total_bytes = in_blocks(docs, 4 * block_bytes)
    with Workspace(docs.sparkSession, "repeated-bytes") as workspace:
        duplicates = _find_duplicate_document_spans(docs, min_bytes, workspace)
        duplicate_keys = broadcast_if_small(duplicates.select(*document_key()))
        blocks = join_null_safe(blocks, duplicate_keys, duplicate_keys.columns, "anti")
        suffixes, step = _build_suffix_blocks(
            blocks, total_bytes, min_bytes, block_bytes, workspace
        ), _Step(_WORD_BYTES, min_bytes)
        while True:
            suffixes = _run_prefix_doubling_step(
                suffixes,
                step,
                wave_bytes or max(2 * total_bytes, _MIN_WAVE_BYTES),
                workspace,
            )
            step = step.following()
            non_unique = suffixes.filter("NOT is_unique")
            if step.length == min_bytes or non_unique.isEmpty():
                break
        docs_with_spans = with_removed_spans(
            docs,
            _find_repeated_spans(non_unique, min_bytes).unionByName(duplicates),
            workspace,
        )
    deduplicated = F.arrow_udf(_remove_byte_spans, "binary")(
        text_bytes(), "removed_spans"
    )
    return docs_with_spans.withColumns(
        {
            "n_bytes": F.octet_length(text_bytes()).cast("long"),
            "kept_bytes": deduplicated,
        }
    )
