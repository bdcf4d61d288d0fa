"""Remove word sequences that occur in an earlier document, using a count-min sketch as a prefilter.

The first pass counts every word window in a count-min sketch. The sketch never underestimates,
so a window with an estimate of 1 is guaranteed unique. The second pass groups only the remaining
windows, by a 128-bit cryptographic digest of their words, to find the first document containing each.
"""

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.common import pair_sort
from airledger.llm.common.count_min import CountMin
from airledger.llm.common.documents import in_blocks, text_bytes, with_struct_fields
from airledger.llm.common.pair_sort import Pairs
from airledger.llm.common.spans import (
    SPAN_SCHEMA,
    span_mask,
    span_rows,
    with_removed_spans,
)
from airledger.llm.kernels.arrays import lengths_to_bounds, segment_indices, run_bounds
from airledger.llm.kernels.strings import RangeHashes, Strings, Words
from airledger.sources.scratch import Workspace

_CANDIDATE_SCHEMA = "doc_id long, variant long, block long, start long, passage binary"
# Only used to size the sketch. Shorter words increase its load and send a few more windows to the second pass.
_BYTES_PER_WORD = 6


@dataclass(frozen=True)
class _WindowProcessor:
    """Executor-side operations on sliding windows of ``width`` words."""

    width: int

    def _hashed(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        starts, _ = words.windows(self.width)
        return starts, RangeHashes(words.data).between(
            words.starts[starts], words.starts[starts + self.width]
        )

    def hashes(self, texts: Strings) -> np.ndarray:
        """Return a cheap hash of every window, for the sketch."""
        return self._hashed(Words.of(texts))[1]

    def candidates(self, documents: pa.Table, texts: Strings, is_repeated) -> pa.Table:
        """Return the ``start`` index and ``passage`` text of each run of potentially duplicated windows."""
        words = Words.of(texts)
        window_starts, hashes = self._hashed(words)
        window_starts = window_starts[is_repeated(hashes)]
        runs = run_bounds(
            window_starts - np.arange(len(window_starts)),
            segment_indices(words.bounds, window_starts),
        )
        starts = window_starts[runs[:-1]]
        ends = window_starts[runs[1:] - 1] + self.width
        rows = segment_indices(words.bounds, starts)
        passages = pa.array(words.phrases(starts, ends), pa.binary())
        candidate_rows = documents.take(rows).append_column(
            "start", [starts - words.bounds[rows]]
        )
        return candidate_rows.append_column("passage", passages)

    def digests(self, candidates: pa.Table) -> tuple[Pairs, np.ndarray]:
        """Return each candidate window's digest and document id, plus each passage's offsets into those windows."""
        digests, counts = [], [np.empty(0, np.int64)]
        for _, passages in Strings.of(candidates["passage"]).chunks():
            words = Words.of(passages)
            starts, window_counts = words.windows(self.width)
            digests.append(
                b"".join(
                    [
                        sha256(window).digest()
                        for window in words.phrases(starts, starts + self.width)
                    ]
                )
            )
            counts.append(window_counts)
        left, right = (
            np.frombuffer(b"".join(digests), "<u8").reshape(-1, 4).T[:2].copy()
        )
        doc_ids = candidates["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        counts = np.concatenate(counts)
        return Pairs(left, right, np.repeat(doc_ids, counts)), lengths_to_bounds(counts)

    def late_spans(self, candidates: pa.Table, min_doc_ids: pa.Table) -> pa.Table:
        """Return the word spans covered by windows that also occur in a document with a smaller id."""
        pairs, bounds = self.digests(candidates)
        duplicates = np.flatnonzero(pairs.least_values(min_doc_ids) < pairs.value)
        rows = segment_indices(bounds, duplicates)
        return span_rows(
            candidates,
            rows,
            candidates["start"].to_numpy()[rows] + duplicates - bounds[rows],
            self.width,
        )


def _remove_word_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
    parts = []
    for row_offset, texts in Strings.of(column).chunks():
        words = Words.of(texts)
        keep_mask = ~span_mask(words.bounds, spans.slice(row_offset, len(texts)))
        lengths = np.diff(words.starts)
        padded = Strings(
            words.data[np.repeat(keep_mask, lengths)],
            lengths_to_bounds(lengths * keep_mask)[words.bounds],
        )
        has_words = padded.lengths > 0
        trimmed = Strings(
            np.delete(padded.data, padded.bounds[1:][has_words] - 1),
            padded.bounds - lengths_to_bounds(has_words),
        )
        parts.append(
            pa.StructArray.from_arrays(
                [pa.array(words.counts), trimmed.to_arrow()], ["n_words", "kept_text"]
            )
        )
    return pa.concat_arrays(parts)


def remove_repeated_windows(
    docs: DataFrame,
    window_words: int = 50,
    counters_per_window: float = 16,
    block_bytes: int = 1 << 22,
) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched on
    the original input, and duplicates within a single id are kept. Each row gets ``n_words``,
    ``n_removed``, ``removed_spans`` (maximal ranges of word indices, end-exclusive) and ``kept_text``,
    the remaining words joined by single spaces. ``counters_per_window`` and ``block_bytes`` only
    affect performance.

    Null and empty texts have no words, and nothing is removed from texts shorter than a window.
    Null ids sort last. Duplicate rows get the same result, and empty input gives empty output.
    Texts are never truncated. The four result columns overwrite input columns with the same names;
    all other columns pass through, regardless of name.
    """
    if window_words < 1:
        raise ValueError(f"a window must have at least one word: {window_words}")
    processor, (blocks, total_bytes) = _WindowProcessor(window_words), in_blocks(
        docs, block_bytes
    )
    sketch = CountMin.for_items(total_bytes / _BYTES_PER_WORD, counters_per_window)
    with Workspace(docs.sparkSession, "repeated-windows") as workspace:
        candidates = workspace.stage(
            sketch.two_passes(
                blocks, processor.hashes, processor.candidates, _CANDIDATE_SCHEMA
            )
        )
        word_count = (
            F.octet_length("passage")
            - F.octet_length(F.replace(F.col("passage").cast("string"), F.lit(" ")))
            + 1
        )
        num_shards = pair_sort.get_shard_count(
            candidates.agg(F.sum(word_count - window_words + 1)).first()[0] or 0
        )

        def shard_digests(block: pa.Table) -> pa.Table:
            return processor.digests(block)[0].runs(
                block["block"][0].as_py(), num_shards
            )

        def find_duplicate_spans(block: pa.Table, min_doc_ids: pa.Table) -> pa.Table:
            return processor.late_spans(block, min_doc_ids)

        min_doc_ids = pair_sort.reduce_runs(
            candidates.groupBy("block").applyInArrow(
                shard_digests, pair_sort.RUNS_SCHEMA
            )
        )
        spans = (
            candidates.groupBy("block")
            .cogroup(min_doc_ids.groupBy("block"))
            .applyInArrow(find_duplicate_spans, SPAN_SCHEMA)
        )
        docs_with_spans = with_removed_spans(docs, spans, workspace)
    deduplicated = F.arrow_udf(_remove_word_spans, "n_words long, kept_text binary")(
        text_bytes(), "removed_spans"
    )
    return with_struct_fields(docs_with_spans, deduplicated).withColumn(
        "kept_text", F.col("kept_text").cast("string")
    )
