"""Byte or word spans to remove from documents. Offsets are zero-based and end-exclusive."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.common.documents import VARIANT, join_results, document_key
from airledger.llm.kernels.arrays import merge_spans, concat_ranges
from airledger.sources.scratch import Workspace

SPAN_SCHEMA = f"doc_id long, {VARIANT} long, start long, end long"

_OFFSET_BITS = 32


def span_rows(
    documents: pa.Table,
    row_indices: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
) -> pa.Table:
    """Merge the spans within each indexed row of ``documents`` and return them with their document keys."""
    packed_starts = row_indices << _OFFSET_BITS | starts
    starts, ends = merge_spans(packed_starts, packed_starts + lengths)
    row_indices = starts >> _OFFSET_BITS
    keys = documents.select(["doc_id", VARIANT]).take(row_indices)
    offsets = row_indices << _OFFSET_BITS
    return keys.append_column("start", pa.array(starts - offsets)).append_column(
        "end", pa.array(ends - offsets)
    )


def span_mask(bounds: np.ndarray, spans: pa.ListArray) -> np.ndarray:
    """Return a mask over concatenated documents that marks the bytes or words covered by each document's spans."""
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    offsets = np.repeat(bounds[:-1], pc.list_value_length(spans).to_numpy())
    mask = np.zeros(bounds[-1], bool)
    mask[concat_ranges(offsets + starts, ends - starts)] = True
    return mask


def with_removed_spans(
    docs: DataFrame, spans: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add each document's merged and sorted ``removed_spans``, and their total length ``n_removed``."""
    key_cols = list(document_key())
    window = Window.partitionBy(*key_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_run_ids = spans.withColumn("opens", F.col("start") > prev_max_end).withColumn(
        "run", F.count_if("opens").over(window)
    )
    merged_spans = with_run_ids.groupBy(*key_cols, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    spans_per_doc = merged_spans.groupBy(*key_cols).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed_spans"),
        F.sum(F.col("end") - F.col("start")).alias("n_removed"),
    )
    joined = join_results(docs, workspace.keep(spans_per_doc), document_key())
    defaults = {
        "removed_spans": F.coalesce("removed_spans", F.array()),
        "n_removed": F.zeroifnull("n_removed"),
    }
    return joined.withColumns(defaults)
