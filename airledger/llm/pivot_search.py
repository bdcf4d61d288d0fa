"""Exact top-k inner-product search over a pivot-distance index (based on iDistance, Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to it. Sorted by that key, a pivot's
vectors form annuli around it, stored in pages of bounded size. By the triangle inequality, a query
at distance ``d`` from the pivot is at least ``|d - r|`` from any vector at distance ``r``, which
gives an upper bound on their inner product. A query first probes the page containing its own key,
then only the pages and annuli whose upper bound is at least its k-th best score.

Queries are shuffled in blocks and never broadcast, so their number is not limited.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.common.prefix_sums import with_prefix_sum
from airledger.llm.common.vectors import as_matrix, is_finite
from airledger.operators.joins import broadcast_if_small
from airledger.operators.sampling import sample_by_key
from airledger.sources.scratch import Workspace

# Limit the number of pivots broadcast to every task and the size of the sample they are fitted on.
MAX_PIVOTS = 1024
SAMPLE_PER_PIVOT = 16

_ROWS_PER_PIVOT = 1024
_ANNULUS_ROWS = 128
_CLUSTERING_PASSES = 8
_NO_SCORE = -np.iinfo(np.int64).max
# Relative tolerance added to the upper bounds so that floating-point rounding cannot prune a valid result.
_SLACK = 1e-6
_HITS_SCHEMA = "query long, query_id long, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return each ``vec_id`` with its ``embedding`` quantized to an integer ``vector`` as ``floor(scale * x)``.

    Rows are dropped if the id or the embedding is null, if a component is null or not finite, or
    if the scaled norm exceeds 2**31, as scores could then overflow 64 bits. All other columns are
    dropped.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    is_in_range = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x) <= 2.0**62
    valid_df = embeddings.filter(
        F.col("vec_id").isNotNull() & is_finite("embedding") & is_in_range
    )
    vector = F.transform(scaled, lambda x: F.floor(x))
    return valid_df.select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum(
            _squared_norms(vectors)[:, None]
            + _squared_norms(pivots)
            - 2 * vectors @ pivots.T,
            0,
        )
    )


def _score_upper_bound(
    square, distance, inner_radius, outer_radius, max_square, max_fn
):
    """Return an upper bound on a query's score in an annulus. Accepts arrays or columns, with a matching ``max_fn``."""
    gap = max_fn(max_fn(inner_radius - distance, distance - outer_radius), distance * 0)
    return (square + max_square - gap * gap) / 2 + (
        square + max_square + distance * distance
    ) * _SLACK


def _fit_pivots(vectors: DataFrame, rows: int, width: int, seed: int) -> np.ndarray:
    """Fit k-means centroids on a sample of at most ``SAMPLE_PER_PIVOT`` rows per pivot."""
    num_pivots = int(np.clip(ceil(rows / _ROWS_PER_PIVOT), 8, MAX_PIVOTS))
    oversampled_df = sample_by_key(
        vectors,
        ["vec_id"],
        min(1, 2 * num_pivots * SAMPLE_PER_PIVOT / max(rows, 1)),
        seed,
    )
    sample_df = oversampled_df.orderBy(F.xxhash64("vec_id")).limit(
        num_pivots * SAMPLE_PER_PIVOT
    )
    sample = as_matrix(sample_df.select("vector").toArrow()["vector"], width)
    pivots = (
        np.unique(sample[:num_pivots], axis=0) if sample.size else np.zeros((1, width))
    )
    for _ in range(_CLUSTERING_PASSES):
        labels = _distances(sample, pivots).argmin(axis=1)
        sums = np.zeros_like(pivots)
        sizes = np.bincount(labels, minlength=len(pivots))[:, None]
        np.add.at(sums, labels, sample)
        pivots = np.where(sizes > 0, sums / np.maximum(sizes, 1), pivots)
    return pivots


def _with_nearest_pivot(
    vectors: DataFrame, pivots: np.ndarray, with_distances: bool = False
) -> DataFrame:
    """Add the nearest ``pivot``, its ``distance``, the squared norm (``square``) and optionally all ``distances``."""
    pivots_bc = vectors.sparkSession.sparkContext.broadcast(pivots)

    def assign_pivots(column: pa.Array) -> pa.Array:
        rows = as_matrix(column, pivots_bc.value.shape[1])
        distances = _distances(rows, pivots_bc.value)
        key = {
            "pivot": distances.argmin(axis=1),
            "distance": distances.min(axis=1),
            "square": _squared_norms(rows),
        }
        if with_distances:
            key["distances"] = pa.ListArray.from_arrays(
                np.arange(len(rows) + 1) * len(pivots_bc.value), distances.ravel()
            )
        return pa.record_batch(key).to_struct_array()

    schema = (
        "pivot long, distance double, square double"
        + ", distances array<double>" * with_distances
    )
    return vectors.withColumn(
        "key", F.arrow_udf(assign_pivots, schema)("vector")
    ).select(*vectors.columns, "key.*")


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact integer inner products, using the much faster float64 path when it loses no precision."""
    if _squared_norms(queries).max() * _squared_norms(vectors).max() < 2.0**104:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(
            np.int64
        )
    return queries @ vectors.T


def _search_page(probes: pa.Table, page: pa.Table, k: int, width: int) -> pa.Table:
    """Return one page's top k rows for each query in a block, excluding scores below the query's ``floor``."""
    page = page.sort_by("distance")
    queries, vectors = (
        as_matrix(table["vector"], width, np.int64) for table in (probes, page)
    )
    query_ids = probes["query_id"].to_numpy()
    ids = page["vec_id"].to_numpy()
    radii = page["distance"].to_numpy()
    starts = np.arange(0, len(ids), _ANNULUS_ROWS)
    annuli = (
        radii[starts],
        np.maximum.reduceat(radii, starts),
        np.maximum.reduceat(_squared_norms(vectors), starts),
    )
    bounds = _score_upper_bound(
        _squared_norms(queries)[:, None],
        probes["distance"].to_numpy()[:, None],
        *annuli,
        np.maximum,
    )

    thresholds = probes["floor"].fill_null(_NO_SCORE + 1).to_numpy().copy()
    best_scores = np.full((len(queries), k), _NO_SCORE)
    best_ids = np.zeros((len(queries), k), np.int64)
    # Scan each query's annuli by descending upper bound, and stop once no query can improve its top k.
    for next_annuli in np.argsort(-bounds, axis=1).T:
        active = np.flatnonzero(
            bounds[np.arange(len(queries)), next_annuli] >= thresholds
        )
        if not len(active):
            break
        for annulus in np.unique(next_annuli[active]):
            query_idx = active[next_annuli[active] == annulus]
            span = slice(starts[annulus], starts[annulus] + _ANNULUS_ROWS)
            scores = _products(queries[query_idx], vectors[span])
            scores[query_ids[query_idx, None] == ids[span]] = _NO_SCORE
            may_improve = scores.max(axis=1) >= thresholds[query_idx]
            query_idx = query_idx[may_improve]
            scores = scores[may_improve]
            all_ids = np.hstack(
                (best_ids[query_idx], np.broadcast_to(ids[span], scores.shape))
            )
            all_scores = np.hstack((best_scores[query_idx], scores))
            top = np.lexsort((all_ids, -all_scores))[:, :k]
            best_scores[query_idx], best_ids[query_idx] = (
                np.take_along_axis(x, top, 1) for x in (all_scores, all_ids)
            )
            thresholds[query_idx] = np.maximum(
                thresholds[query_idx], best_scores[query_idx, -1]
            )

    rows, ranks = np.nonzero(best_scores >= thresholds[:, None])
    hits = probes.select(["query", "query_id"]).take(rows)
    return hits.append_column("vec_id", [best_ids[rows, ranks]]).append_column(
        "score", [best_scores[rows, ranks]]
    )


@dataclass(frozen=True)
class PivotIndex:
    """A reusable index of materialized ``entries`` in key order, with per-page statistics in ``pages``."""

    pivots: np.ndarray
    entries: DataFrame
    pages: DataFrame

    @staticmethod
    def build(vectors: DataFrame, page_rows: int = 8192, seed: int = 0) -> "PivotIndex":
        """Index every row of a DataFrame with the output schema of `quantize`. Only pivot fitting uses a sample."""
        num_rows, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
        pivots = _fit_pivots(vectors, num_rows, max(width or 0, 1), seed)
        keyed_df = _with_nearest_pivot(vectors.select("vec_id", "vector"), pivots)
        with Workspace(vectors.sparkSession, "pivot-index") as workspace:
            sort_cols = ["distance", "vec_id"]
            ranked_df = with_prefix_sum(
                workspace.stage(keyed_df),
                "place",
                F.lit(1),
                ["pivot"],
                sort_cols,
                workspace,
            )
            entries_df = workspace.keep(
                ranked_df.withColumn("page", F.expr(f"place div {page_rows}")).drop(
                    "place"
                )
            )
            page_stats_df = entries_df.groupBy("pivot", "page").agg(
                F.min("distance").alias("inner"),
                F.max("distance").alias("outer"),
                F.max("square").alias("largest"),
            )
            return PivotIndex(pivots, entries_df, workspace.keep(page_stats_df))

    def _visit(self, requests_df: DataFrame, k: int) -> DataFrame:
        """Search the requested pages for each query. A page is replicated only to the query blocks that probe it."""
        group_cols = ["pivot", "page", "query_block"]
        width = self.pivots.shape[1]
        # Cogroup hash-partitions on the keys, so both sides must have the same key types.
        keys = [F.col(name).cast("long").alias(name) for name in group_cols]
        probes_df = requests_df.select(
            *keys, "query", "query_id", "vector", "distance", "floor"
        )
        page_keys_df = requests_df.select(*keys).distinct()
        pages_df = self.entries.join(page_keys_df, ["pivot", "page"]).select(
            *group_cols, "vec_id", "vector", "distance"
        )

        def search(block: pa.Table, page: pa.Table) -> pa.Table:
            return _search_page(block, page, k, width)

        return (
            probes_df.groupBy(*group_cols)
            .cogroup(pages_df.groupBy(*group_cols))
            .applyInArrow(search, _HITS_SCHEMA)
        )

    def top_k(self, queries: DataFrame, k: int, block_queries: int = 4096) -> DataFrame:
        """Return the 1-based ``rank``, ``vec_id`` and ``score`` of the k largest inner products per ``query_id``.

        Queries have the same schema as the indexed vectors. Ties go to the smaller id, and a query
        returns fewer than k rows only if there are fewer candidates. Rows with the query's own id
        are excluded; other duplicate rows each count as a candidate. Identical queries are
        deduplicated, and different ones that share an id are ranked separately. Missing components
        count as 0. The result is empty if there are no queries or the index is empty.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1: {k}")
        # Truncate to the index dimension, as extra components add nothing to any score.
        vector = F.slice("vector", 1, self.pivots.shape[1]).alias("vector")
        distinct_df = queries.select(
            F.col("vec_id").alias("query_id"), vector
        ).distinct()
        pages_df = broadcast_if_small(self.pages)
        with Workspace(queries.sparkSession, "pivot-search") as workspace:
            keyed_df = _with_nearest_pivot(
                distinct_df, self.pivots, with_distances=True
            )
            query_df = workspace.stage(
                keyed_df.withColumn("query", F.monotonically_increasing_id())
            )
            num_blocks = max(1, ceil(query_df.count() / block_queries))
            query_df = query_df.withColumn(
                "query_block", F.pmod(F.xxhash64("query"), F.lit(num_blocks))
            )

            start_page = F.zeroifnull(
                F.max(F.when(F.col("inner") <= F.col("distance"), F.col("page")))
            )
            start_pages_df = (
                query_df.select("query", "pivot", "distance")
                .join(pages_df, "pivot")
                .groupBy("query")
                .agg(start_page)
            )
            query_df = workspace.stage(
                query_df.join(start_pages_df.toDF("query", "page"), "query", "left")
            )
            initial_probes_df = query_df.filter("page IS NOT NULL").withColumn(
                "floor", F.lit(None).cast("long")
            )
            initial_hits_df = workspace.stage(self._visit(initial_probes_df, k))
            thresholds_df = initial_hits_df.groupBy("query").agg(
                F.when(F.count("*") == k, F.min("score")).alias("floor")
            )

            page_key = F.struct("pivot", "page")
            bounded_df = (
                query_df.join(thresholds_df, "query", "left")
                .withColumn("home", page_key)
                .drop("pivot", "page", "distance")
            )
            per_pivot_df = bounded_df.select(
                "*", F.posexplode("distances").alias("pivot", "distance")
            ).drop("distances")
            upper_bound = _score_upper_bound(
                *map(F.col, ("square", "distance", "inner", "outer", "largest")),
                F.greatest,
            )
            may_improve = (F.col("home") != page_key) & (
                F.isnull("floor") | (upper_bound >= F.col("floor"))
            )
            hits_df = initial_hits_df.union(
                self._visit(per_pivot_df.join(pages_df, "pivot").filter(may_improve), k)
            )

            rank = F.row_number().over(
                Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
            )
            ranked_df = hits_df.select(
                "query_id", rank.alias("rank"), "vec_id", "score"
            )
            return workspace.keep(ranked_df.filter(F.col("rank") <= k))
