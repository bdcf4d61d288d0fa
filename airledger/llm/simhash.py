"""Near-duplicate detection with SimHash, using an inverted index of fingerprint bytes.

Two 64-bit fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight
bytes. The index maps (position, byte) to a posting list of fingerprints. The lists give each pair's
count of matching bytes, and only pairs that reach that minimum have their distance verified.

One posting list would hold 1/256 of the corpus, so the index is partitioned first. With positions
split into ``d + 2`` groups, a near-duplicate pair matches exactly in at least two. Each pair of
groups forms an LSH *band*, whose id is stored in the ``route`` column. Fingerprints that match on a
band share a bucket, whose index covers the other positions. There are no false negatives.

Many near duplicates of one text skew a bucket. Its members are rebucketed by *extended* bands, which
grow the base band to ``8 - d`` positions in every possible way. These buckets have only ``d`` free
bytes, so their size, and the work per member, is bounded regardless of the number of duplicates.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from airledger.llm.common.components import connected_components
from airledger.llm.common.documents import (
    VARIANT,
    document_key,
    alias_columns,
    text_bytes,
    unique_column_name,
)
from airledger.llm.common.tiles import (
    assign_tiles,
    map_tiles,
    drop_singleton_buckets,
    tile_bounds,
)
from airledger.llm.kernels.arrays import (
    lengths_to_bounds,
    label_components,
    segment_indices,
    concat_ranges,
    run_bounds,
)
from airledger.llm.kernels.strings import Strings, Words
from airledger.operators.joins import prepare_for_skew_join
from airledger.sources.scratch import Workspace

SHINGLE_SEED = 42

_BYTES = 8
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def _majority_bits(hashes: np.ndarray) -> np.ndarray:
    """Return eight bytes in which a bit is set if it is set in more than half of the hashes."""
    bins = hashes.view(np.uint8).reshape(-1, _BYTES) + np.arange(
        0, 256 * _BYTES, 256, dtype=np.uint16
    )
    bit_counts = (
        np.bincount(bins.ravel(), minlength=256 * _BYTES).reshape(_BYTES, 256)
        @ _BITS_OF_BYTE
    )
    return np.packbits(2 * bit_counts > len(hashes), bitorder="little")


def _compute_fingerprints(texts: Strings, shingle_words: int) -> np.ndarray:
    is_upper = texts.data - np.uint8(ord("A")) < 26
    words = Words.of(
        Strings(texts.data + is_upper * np.uint8(ord("a") - ord("A")), texts.bounds)
    )
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    shingles = words.phrases(starts, starts + np.repeat(widths, counts))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8", len(starts)
    )
    return np.concatenate(
        [
            _majority_bits(doc_hashes)
            for doc_hashes in np.split(hashes, lengths_to_bounds(counts)[1:-1])
        ]
    ).view("<i8")


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the text's SimHash as a long: the bitwise majority of the XXH64 hashes of its word shingles.

    ASCII letters are lowercased. A text shorter than ``shingle_words`` is one shingle, and one without words gives 0.
    """

    def fingerprint_batch(column: pa.Array) -> pa.Array:
        chunks = Strings.of(column).chunks()
        return pa.array(
            np.concatenate(
                [_compute_fingerprints(texts, shingle_words) for _, texts in chunks]
            )
        )

    return F.arrow_udf(fingerprint_batch, "long")(text_bytes())


def _routes(max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks of the byte positions covered by each base band and each extended band."""
    positions = np.arange(_BYTES)
    num_groups = max_distance + 2
    base_bands = [
        np.isin(positions % num_groups, pair)
        for pair in combinations(range(num_groups), 2)
    ]
    return np.array(base_bands), np.array(
        [~np.isin(positions, free) for free in combinations(positions, max_distance)]
    )


def _find_tile_edges(rows: pa.Table, bands: np.ndarray, max_distance: int) -> pa.Table:
    """Return a spanning forest of the near-duplicate pairs in a batch of tiles."""
    # Band bytes match without a lookup. Count fewer than the required minimum this way, so that every
    # near-duplicate pair still shares at least one posting list.
    implied_masks = bands & (bands.cumsum(axis=1) < _BYTES - max_distance)
    simhashes = rows["fingerprint"].to_numpy()
    is_implied = implied_masks[rows["route"].to_numpy()]
    row_idx, positions = np.nonzero(~is_implied)
    values = (
        simhashes.astype("<i8").view(np.uint8).reshape(-1, _BYTES)[row_idx, positions]
    )
    terms = (
        segment_indices(tile_bounds(rows), row_idx) * _BYTES + positions
    ) * 256 + values
    order = np.argsort(terms, kind="stable")
    postings = row_idx[order]
    list_bounds = run_bounds(terms[order])

    offsets = np.arange(len(postings))
    pair_counts = np.repeat(list_bounds[1:], np.diff(list_bounds)) - offsets - 1
    pair_keys = (
        np.repeat(postings, pair_counts) * len(simhashes)
        + postings[concat_ranges(offsets + 1, pair_counts)]
    )
    pairs, match_counts = np.unique(pair_keys, return_counts=True)
    shared_bytes = match_counts + is_implied.sum(axis=1)[pairs // len(simhashes)]
    left, right = np.divmod(
        pairs[shared_bytes >= _BYTES - max_distance], len(simhashes)
    )

    is_match = (
        np.bitwise_count((simhashes[left] ^ simhashes[right]).view(np.uint64))
        <= max_distance
    )
    roots = simhashes[label_components(len(simhashes), left[is_match], right[is_match])]
    return pa.table({"fingerprint": simhashes, "linked": roots}).filter(
        simhashes != roots
    )


def _build_candidate_buckets(postings_df: DataFrame, bands: np.ndarray) -> DataFrame:
    """Bucket fingerprints by their bytes in the band given by ``route``, and drop singleton buckets."""
    masks = F.lit((bands * np.uint8(0xFF)).view("<i8").ravel())
    keyed_df = postings_df.withColumn(
        "routed_bytes", F.col("fingerprint").bitwiseAND(F.get(masks, "route"))
    )
    return drop_singleton_buckets(keyed_df, ["routed_bytes"], "fingerprint").drop(
        "routed_bytes"
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, part_rows: int = 128
) -> DataFrame:
    """Return edges connecting distinct fingerprints within ``max_distance`` bits, without listing every pair."""
    if not 0 <= max_distance <= _BYTES - 3:
        raise ValueError(
            f"the distance must lie between 0 and {_BYTES - 3} bits: {max_distance}"
        )
    base_bands, extended_bands = _routes(max_distance)
    bands = np.vstack((base_bands, extended_bands))
    extensions = [
        (len(base_bands) + np.flatnonzero(extended_bands[:, band].all(axis=1))).tolist()
        for band in base_bands
    ]
    base_band_id = F.explode(F.lit(list(range(len(base_bands))))).alias("route")
    buckets_df = _build_candidate_buckets(
        fingerprints.select("fingerprint", base_band_id), bands
    )

    # Above this bucket size, tiling would replicate each row more often than the extended bands do.
    is_skewed = F.col("members") > part_rows * max(map(len, extensions))
    extended_band_id = F.explode(F.get(F.lit(extensions), "route")).alias("route")
    rebucketed_df = _build_candidate_buckets(
        buckets_df.filter(is_skewed).select("fingerprint", extended_band_id).distinct(),
        bands,
    )
    tiles_df = assign_tiles(
        buckets_df.filter(~is_skewed).unionByName(rebucketed_df),
        "fingerprint",
        part_rows,
    )
    return map_tiles(
        tiles_df,
        lambda rows: _find_tile_edges(rows, bands, max_distance),
        "fingerprint long, linked long",
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's key, ``fingerprint``, ``component_id`` and an ``is_first`` flag for the canonical document.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Fingerprints are deduplicated
    before the search.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Rows with a null id
    join their component, but ``component_id`` is null only if all its ids are. If several texts share
    the component's id, the one with the smallest hash is canonical. Duplicate rows get the same result.
    Texts are never truncated, empty input gives empty output, and all other columns are ignored.
    """
    with Workspace(docs.sparkSession, "simhash") as workspace:
        fingerprints_df = workspace.keep(
            docs.select(
                *alias_columns(document_key()),
                fingerprint(shingle_words).alias("fingerprint"),
            )
        )
        min_key = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", VARIANT))
        distinct_df = workspace.stage(
            fingerprints_df.groupBy("fingerprint").agg(min_key.alias("first"))
        )
        roots_df = connected_components(
            build_fingerprint_edges(distinct_df, max_distance), workspace
        ).toDF("fingerprint", "root")
        components_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
        canonical_df = prepare_for_skew_join(
            components_df.groupBy("root").agg(F.min("first").alias("first"))
        )
        groups_df = workspace.keep(
            components_df.drop("first").join(canonical_df, "root").drop("root")
        )
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
        F.col(VARIANT) == F.col("first")[VARIANT]
    )
    output_cols = {
        "fingerprint": F.col("fingerprint"),
        "component_id": F.col("first.doc_id"),
        "is_first": is_first,
    }
    return fingerprints_df.join(groups_df, "fingerprint").select(
        "doc_id", VARIANT, *alias_columns(output_cols)
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one canonical row, with all its columns, for each group found by `find_near_duplicate_groups`."""
    join_key = unique_column_name(docs, "document_key")
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_df = (
        groups_df.filter("is_first")
        .select(F.concat_ws("/", "doc_id", VARIANT).alias(join_key))
        .distinct()
    )
    # A single-column key lets the join and the deduplication share one shuffle of the texts.
    keyed_df = docs.withColumn(join_key, F.concat_ws("/", *document_key().values()))
    return (
        keyed_df.join(canonical_df.hint("merge"), join_key)
        .dropDuplicates([join_key])
        .drop(join_key)
    )
