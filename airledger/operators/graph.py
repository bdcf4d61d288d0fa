"""Iterative graph algorithms using joins and aggregations over an edge table with ``src`` and ``dst``.

Each iteration references the previous one only once, so the query plan grows linearly between
checkpoints. Messages to a node are partially aggregated before each shuffle, which prevents skew
from high-degree nodes. Adaptive query execution (AQE) sizes the task count for each iteration.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from math import inf

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.operators.columns import union_by_name
from airledger.operators.joins import broadcast_if_small
from airledger.sources.scratch import checkpoint_table, staged

_PROPAGATION_STEPS = 4
_PAGE_RANK_STEPS = 12


def propagate_min_label(
    edges: DataFrame,
    seeds: DataFrame,
    offer: Column,
    scope: Sequence[str] = (),
    usable: Column | None = None,
) -> DataFrame:
    """Return the minimum ``label`` propagated to each ``node`` per ``scope``, omitting unreachable nodes.

    ``seeds`` provides the initial labels. Nodes send the candidate label ``offer`` along edges that
    satisfy ``usable``; both are expressions over the node's ``label`` and the edge's columns. Only
    nodes whose label just improved send messages, and iteration stops when no label improves.
    ``edges`` is re-read after every checkpoint, so it should be materialized.
    """
    scoped_edges = edges.withColumnsRenamed({name: f"_edge_{name}" for name in scope})
    outgoing_conditions = [
        F.col("src") == F.col("node"),
        *[F.col(f"_edge_{name}") == F.col(name) for name in scope],
    ]
    join_conditions = [
        *outgoing_conditions,
        F.col("improved"),
        F.lit(True) if usable is None else usable,
    ]

    # Each node sends a candidate label along each edge, and its current label (``held``) to itself.
    node, label = F.col("node"), F.col("label")
    messages = F.stack(
        F.lit(2), node, label, label, F.col("dst"), offer, F.lit(None)
    ).alias("node", "label", "held")
    agg_exprs = [
        F.min("label").alias("label"),
        (~F.min("label").eqNullSafe(F.min("held"))).alias("improved"),
    ]

    state = seeds.withColumn("improved", F.lit(True))
    while True:
        for _ in range(_PROPAGATION_STEPS):
            # A shuffle hash join built on the state (one row per node) avoids sorting the edges every iteration.
            joined_df = state.hint("shuffle_hash").join(
                scoped_edges, join_conditions, "left"
            )
            state = (
                joined_df.select(*scope, messages)
                .filter(node.isNotNull())
                .groupBy(*scope, "node")
                .agg(*agg_exprs)
            )
        state = checkpoint_table(state)
        if state.filter("improved").isEmpty():
            return state.drop("improved")


def _with_self_loops(edges: DataFrame) -> DataFrame:
    """Stage the edges with a self-loop per node, flagged ``own``, that carries score history between iterations."""
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("src")).distinct()
    self_loops = nodes.withColumns({"dst": F.col("src"), "own": F.lit(True)})
    return staged(
        union_by_name([edges.withColumn("own", F.lit(False)), self_loops]), "edges"
    )


def _iterate_scores(scores: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Run power iterations from the scores in ``x0``, keeping each result as ``x1``, ``x2`` and so on."""
    receiver = F.col("dst").alias("src")
    history_exprs = []
    for step in range(_PAGE_RANK_STEPS):
        history_exprs.append(F.expr(f"max(if(own, x{step}, null)) AS x{step}"))
        next_score = F.expr(
            f"1 + {damping}D * sum(if(own, 0D, x{step} * share)) AS x{step + 1}"
        )
        scores = (
            scores.join(edges, "src").groupBy(receiver).agg(*history_exprs, next_score)
        )
    return checkpoint_table(scores)


def _measure_convergence(history: DataFrame) -> tuple[float, float, np.ndarray]:
    """Return the last iteration's maximum relative delta and L1 delta, and the Gram matrix of all deltas."""
    deltas = [f"(x{step + 1} - x{step})" for step in range(_PAGE_RANK_STEPS)]
    max_relative_delta, l1_delta, *inner_products = history.selectExpr(
        f"max(abs({deltas[-1]} / x{_PAGE_RANK_STEPS}))",
        f"sum(abs({deltas[-1]}))",
        *[
            f"sum({left} * {right})"
            for left, right in combinations_with_replacement(deltas, 2)
        ],
    ).first()
    gram = np.zeros((_PAGE_RANK_STEPS, _PAGE_RANK_STEPS))
    gram[np.triu_indices(_PAGE_RANK_STEPS)] = inner_products
    return max_relative_delta or 0.0, l1_delta or 0.0, gram + np.triu(gram, 1).T


def _extrapolated_score(gram: np.ndarray) -> Column:
    """Return the weighted combination of iterates that minimizes the residual (reduced rank extrapolation)."""
    scale = 1 / np.sqrt(np.diag(gram))
    weights = scale * np.linalg.solve(
        gram * np.outer(scale, scale) + 1e-13 * np.eye(len(gram)), scale
    )
    weighted_sum = " + ".join(
        f"{weight:.17e}D * x{step + 1}"
        for step, weight in enumerate(weights / weights.sum())
    )
    return F.expr(f"greatest({weighted_sum}, 1D)")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges with a positive ``weight``. Scores sum to 1.

    Iterates ``x = 1 + damping * incoming`` until no score's relative change exceeds ``tolerance``.
    Normalizing the solution to sum to 1 is equivalent to redistributing the scores of dangling nodes
    across all nodes. Extrapolation saves about two thirds of the iterations; if it stalls, the
    algorithm falls back to plain power iteration, which always converges.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1: {damping}")
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("sent"))
    normalized_edges = edges.join(out_weights, "src").select(
        "src", "dst", (F.col("weight") / F.col("sent")).alias("share")
    )
    staged_edges = _with_self_loops(normalized_edges)
    hinted_edges = broadcast_if_small(staged_edges)

    latest_score = F.col(f"x{_PAGE_RANK_STEPS}")
    scores = staged_edges.filter("own").select("src", F.lit(1.0).alias("x0"))
    extrapolate, previous_l1_delta = True, inf
    while True:
        history = _iterate_scores(scores, hinted_edges, damping)
        max_relative_delta, l1_delta, gram = _measure_convergence(history)
        if max_relative_delta <= tolerance:
            total_score = history.agg(F.sum(latest_score)).scalar()
            return history.select(
                F.col("src").alias("node"), (latest_score / total_score).alias("score")
            )
        extrapolate = extrapolate and l1_delta < previous_l1_delta * damping
        previous_l1_delta = l1_delta
        scores = history.select(
            "src",
            (_extrapolated_score(gram) if extrapolate else latest_score).alias("x0"),
        )
