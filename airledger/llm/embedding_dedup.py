"""Near-duplicate embedding detection using binary quantization after a random rotation (Gao and Long, 2024).

A unit vector is encoded as the signs of its rotated components. Its correction factor is the inner
product of the normalized code and the rotated vector. The inner product of a code and another
rotated vector, divided by this factor, is an unbiased estimate of their cosine similarity, with an
error bound determined by the factor. Only candidate pairs whose upper confidence bound reaches the
threshold are verified exactly, and only their vectors are shuffled again.

To avoid comparing all pairs within a label, vectors are bucketed by bands of sign bits (LSH). Larger
tables use longer bands, and the number of bands is chosen to meet the target recall.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.common.components import connected_components
from airledger.llm.common.tiles import (
    TILE_KEY,
    TILE_SCHEMA,
    assign_tiles,
    map_tiles,
    drop_singleton_buckets,
    tile_bounds,
)
from airledger.llm.common.vectors import as_matrix, is_finite
from airledger.llm.kernels.arrays import label_components, splitmix64
from airledger.llm.kernels.strings import Strings
from airledger.sources.scratch import Workspace

# The query side of an estimate is the rotated vector, stochastically rounded to this many levels on each side of 0.
_QUERY_STEPS = 127
# Target number of vectors per bucket, used to choose the band length.
_BUCKET_ROWS = 64
_SCREENED_SCHEMA = f"{TILE_SCHEMA}, node long, place int, partners binary"
_VERIFIED_SCHEMA = "node long, links long, first_id long, linked long"


@dataclass(frozen=True)
class BinaryCodes:
    """Binary quantizer and cosine similarity estimator. ``confidence`` is in standard deviations."""

    threshold: float
    bands: int
    band_bits: int
    confidence: float = 4.0
    seed: int = 0

    @staticmethod
    def for_table(
        num_rows: int, threshold: float, recall: float, confidence: float, seed: int
    ) -> "BinaryCodes":
        """Choose LSH bands that keep buckets small for ``num_rows`` vectors and achieve ``recall`` at the threshold."""
        bit_match_prob = 1 - acos(threshold) / pi
        band_bits = int(np.clip(ceil(log2(max(num_rows, 1) / _BUCKET_ROWS)), 4, 32))
        num_bands = ceil(
            log(1 - recall) / log(max(1 - bit_match_prob**band_bits, 1e-9))
        )
        return BinaryCodes(threshold, num_bands, band_bits, confidence, seed)

    def layout(self, dims: int) -> np.dtype:
        """Return the dtype of an encoded vector. Short vectors are padded, as the error bounds need many dimensions."""
        width = 64 * ceil(dims / 64)
        fields = [
            ("signs", "u1", (width // 8,)),
            ("factor", "<f4"),
            ("query", "i1", (width,)),
            ("step", "<f4"),
        ]
        return np.dtype([*fields, ("keys", "<u4", (self.bands,))])

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode non-zero vectors of the same dimension as structured records."""
        records = np.empty(len(vectors), self.layout(vectors.shape[1]))
        normalized = _l2_normalize(vectors)
        rng = np.random.default_rng([self.seed, vectors.shape[1]])
        rotation, _ = np.linalg.qr(
            rng.standard_normal((records["query"].shape[1], vectors.shape[1]))
        )
        rotated = normalized @ rotation.T
        records["signs"] = np.packbits(rotated > 0, axis=1)
        records["factor"] = np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])
        records["step"] = steps = np.abs(rotated).max(axis=1) / (_QUERY_STEPS - 1)
        records["query"] = np.floor(
            rotated / steps[:, None] + splitmix64(rotated.view(np.uint64)) / 2.0**64
        )
        hash_bits = (
            normalized
            @ rng.standard_normal((vectors.shape[1], self.bands * self.band_bits))
            > 0
        )
        records["keys"] = hash_bits.reshape(len(normalized), self.bands, -1) @ (
            1 << np.arange(self.band_bits)
        )
        return records

    def estimate(
        self, records: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return estimated pairwise cosine similarities, and error margins valid for pairs that reach the threshold."""
        width = records["query"].shape[1]
        factors = records["factor"][:, None]
        signs = np.unpackbits(records["signs"], axis=1) * np.float32(2) - 1
        estimates = (
            signs
            @ (queries["query"] * queries["step"][:, None]).T
            / (factors * np.float32(np.sqrt(width)))
        )
        code_variance = np.maximum(1 - factors**2, 0) * np.float32(
            (1 - self.threshold**2) / (width - 1)
        )
        return (
            estimates,
            self.confidence
            * np.sqrt(code_variance + queries["step"].max(initial=0) ** 2 / 4)
            / factors,
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _encode_vectors(unique_vectors: DataFrame, quantizer: BinaryCodes) -> DataFrame:
    """Return each ``node`` with its ``label``, ``dims``, binary ``code`` and LSH bucket ``keys``."""

    def encode_batches(batches):
        for batch in batches:
            for dims in batch["dims"].unique().to_pylist():
                rows = batch.filter(batch["dims"].to_numpy() == dims)
                records = quantizer.encode(as_matrix(rows["vector"], dims))
                offsets = np.arange(len(records) + 1)
                keys = pa.ListArray.from_arrays(
                    offsets * quantizer.bands, records["keys"].ravel().astype(np.int64)
                )
                encoded = rows.drop_columns("vector").append_column(
                    "code", Strings.pack(records, offsets).to_arrow()
                )
                yield encoded.append_column("keys", keys)

    with_dims = unique_vectors.select(
        "node", "label", F.size("vector").alias("dims"), "vector"
    )
    return with_dims.mapInArrow(
        encode_batches,
        "node long, label string, dims int, code binary, keys array<long>",
    )


def _screen_candidates(table: pa.Table, quantizer: BinaryCodes) -> pa.Table:
    """Return the rows that belong to a candidate pair, with their index among the tile's candidates as ``place``.

    ``partners`` is a bitmap indexed by ``place``. To avoid double counting, each pair is emitted in one
    direction, in one tile, and only for the first band in which it collides.
    """
    part, row_part, dims, band = (
        table[name].to_numpy() for name in ("part", "row_part", "dims", "route")
    )
    codes = Strings.of(table["code"])
    is_diagonal = row_part == table["column_part"].to_numpy()
    row_indices, positions, partners = [], [], []
    for start, end in pairwise(tile_bounds(table).tolist()):
        records = codes.data[codes.bounds[start] : codes.bounds[end]].view(
            quantizer.layout(dims[start])
        )
        split = np.count_nonzero(part[start:end] == row_part[start])
        left, right = (
            (slice(None), slice(None))
            if is_diagonal[start]
            else (slice(split), slice(split, None))
        )
        estimates, margins = quantizer.estimate(records[left], records[right])
        pair_mask = estimates >= quantizer.threshold - margins
        for keys in records["keys"].T[: band[start]].copy():
            pair_mask &= keys[left, None] != keys[right]
        is_candidate = np.zeros((end - start, end - start), bool)
        is_candidate[left, right] = (
            np.triu(pair_mask, 1) if is_diagonal[start] else pair_mask
        )
        candidate_indices = np.flatnonzero(
            is_candidate.any(axis=0) | is_candidate.any(axis=1)
        )
        row_indices += (start + candidate_indices).tolist()
        positions += range(len(candidate_indices))
        partners += map(
            bytes,
            np.packbits(
                is_candidate[np.ix_(candidate_indices, candidate_indices)], axis=1
            ),
        )
    candidates = table.select([*TILE_KEY, "part", "node"]).take(
        pa.array(row_indices, pa.int64())
    )
    candidates = candidates.append_column("place", pa.array(positions, pa.int32()))
    return candidates.append_column("partners", pa.array(partners, pa.binary()))


def _verify_candidates(table: pa.Table, threshold: float) -> pa.Table:
    """Verify candidate pairs exactly. Return each matched ``node``, its ``links`` count and per-tile root id ``linked``."""
    table = table.sort_by(
        [(name, "ascending") for name in (*TILE_KEY, "place")]
    ).combine_chunks()
    nodes = table["node"].to_numpy()
    copies = table["copies"].to_numpy()
    partners = Strings.of(table["partners"])
    normalized = _l2_normalize(as_matrix(table["vector"]))
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for start, end in pairwise(tile_bounds(table).tolist()):
        bits = partners.data[partners.bounds[start] : partners.bounds[end]].reshape(
            end - start, -1
        )
        is_linked = np.unpackbits(bits, axis=1, count=end - start).view(bool)
        left = np.flatnonzero(is_linked.any(axis=1))
        right = np.flatnonzero(is_linked.any(axis=0))
        is_linked[np.ix_(left, right)] &= (
            normalized[start + left] @ normalized[start + right].T >= threshold
        )
        link_counts[start:end] = (is_linked | is_linked.T) @ copies[start:end]
        roots[start:end] = start + label_components(end - start, *np.nonzero(is_linked))
    ids = table["first_id"].to_numpy()
    return pa.table(
        {"node": nodes, "links": link_counts, "first_id": ids, "linked": ids[roots]}
    ).filter(link_counts > 0)


def _find_links(
    unique_vectors: DataFrame,
    quantizer: BinaryCodes,
    part_rows: int,
    workspace: Workspace,
) -> DataFrame:
    encoded = workspace.stage(_encode_vectors(unique_vectors, quantizer))
    postings = encoded.select(
        "node", "label", "dims", F.posexplode("keys").alias("route", "key")
    )
    tiles = assign_tiles(
        drop_singleton_buckets(postings, ["label", "dims", "key"], "node"),
        "node",
        part_rows,
    ).drop("label", "key")
    candidates = map_tiles(
        tiles.join(encoded.select("node", "code"), "node"),
        lambda table: _screen_candidates(table, quantizer),
        _SCREENED_SCHEMA,
    )
    with_vectors = candidates.join(unique_vectors.drop("label"), "node")
    return workspace.stage(
        map_tiles(
            with_vectors,
            lambda table: _verify_candidates(table, quantizer.threshold),
            _VERIFIED_SCHEMA,
        )
    )


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.999,
    confidence: float = 4.0,
    seed: int = 0,
    part_rows: int = 256,
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns each row's ``vec_id``, ``n_links``, ``component_id`` (the minimum id in its connected
    component) and ``kept`` (whether the row has that id). Every link is verified in double
    precision. Pairs at the threshold are found with probability ``recall``, more similar pairs with higher
    probability, and exact duplicates always. Counting links within a cluster of distinct near-duplicates
    is quadratic in the cluster size; that work is distributed over tiles of ``part_rows`` by ``part_rows``.

    A row has no links if its id or label is null, or if its vector is null, empty, all zeros or has
    a null or non-finite component. Vectors of different dimensions are never linked. Duplicate rows link to
    each other, and linked rows with the same id belong to the same component. Empty input produces empty
    output, and other columns are ignored regardless of their names.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            f"need 0 < threshold <= 1 and 0 < recall < 1: {threshold}, {recall}"
        )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite("embedding")
        & F.exists("embedding", lambda x: x != 0)
    )
    prepared = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(is_valid, F.col("label").cast("string")).alias("label"),
        F.col("embedding").alias("vector"),
    )
    with Workspace(vectors.sparkSession, "near-vectors") as workspace:
        grouped = prepared.filter("label IS NOT NULL").groupBy("label", "vector")
        vector_counts = grouped.agg(
            F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
        )
        unique_vectors = workspace.stage(
            vector_counts.withColumn("node", F.monotonically_increasing_id())
        )
        max_rows_per_label = (
            unique_vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 0
        )
        quantizer = BinaryCodes.for_table(
            max_rows_per_label, threshold, recall, confidence, seed
        )

        links = _find_links(unique_vectors, quantizer, part_rows, workspace)
        link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        roots = connected_components(
            links.select("first_id", "linked"), workspace
        ).toDF("first_id", "root")
        linked_nodes = (
            unique_vectors.select("node", "first_id")
            .join(link_counts, "node")
            .join(roots, "first_id", "left")
        )
        vector_results = unique_vectors.join(
            linked_nodes.drop("first_id"), "node", "left"
        )
        component_id = F.coalesce("root", "first_id", "vec_id")
        return workspace.keep(
            prepared.join(vector_results, ["label", "vector"], "left").select(
                "vec_id",
                (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias(
                    "n_links"
                ),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
            )
        )
