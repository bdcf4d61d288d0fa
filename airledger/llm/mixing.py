"""Mix sources to target weights using systematic sampling.

Every document in a source has the same expected number of copies: the source's target divided by its
size. These values are accumulated into a per-source prefix sum and shifted by one random offset. A
document is emitted once for each integer in its interval of that sum, so its copy count is the expected
value rounded up or down. Ordering documents by size keeps the difference between the sampled word
count and the target below the size of the largest document.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.common.documents import (
    VARIANT,
    join_results,
    document_key,
    alias_columns,
    unique_column_name,
    word_count,
)
from airledger.llm.common.prefix_sums import with_prefix_sum
from airledger.operators.joins import broadcast_if_small, join_null_safe
from airledger.sources.scratch import Workspace

Weights = Sequence[float] | Mapping[str | None, float]

# Decimal sums are exact, so rounding error cannot change a document's copy count.
_COPIES_TYPE = "decimal(24, 15)"


def _with_weights(
    sources_df: DataFrame, weights: Weights, workspace: Workspace
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources_df.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        return join_null_safe(sources_df, weights_df, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    flagged_df = sources_df.withColumn("no_source", F.isnull("source"))
    ranked_df = with_prefix_sum(
        flagged_df, "rank", F.lit(1), [], ["no_source", "source"], workspace
    )
    idx = (F.col("rank") % len(weights)).cast("int")
    return ranked_df.select(
        *sources_df.columns,
        F.get(F.lit([float(weight) for weight in weights]), idx).alias("weight")
    )


def _with_targets(sources_df: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its ``max_epochs`` cap."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_epochs)
    scale = 0.0
    prev_num_capped = None
    while True:
        is_capped = weight * scale > cap
        remaining = F.sum(size) * float(budget) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        words, uncapped_weight, num_capped = sources_df.agg(
            remaining, F.sum(F.when(~is_capped, weight)), F.count_if(is_capped)
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources_df.withColumn("target", F.least(weight * scale, cap)).drop(
                "weight"
            )
        scale = max(scale, words / uncapped_weight)
        prev_num_capped = num_capped


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``weights`` is either a mapping from source to weight (0 if unlisted) or a sequence assigned
    round-robin to the sources in code point order. The total allocation is ``budget`` times the
    corpus word count, with each source capped at ``max_epochs`` times its own word count. The result
    contains each document's key, ``source``, number of ``rows``, ``size`` in words, ``source_size``,
    source ``target``, and number of ``copies`` per row. It depends only on the input rows and ``seed``.

    Null or empty text has size 0, and sources with no words are not sampled. Null is treated as a
    separate source that sorts last. Duplicate rows are all counted and are sampled together. Empty
    input produces empty output. Ties in size are broken by a hash, and documents are never truncated,
    regardless of length. Other columns are ignored, regardless of their names.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_epochs) < 0:
        raise ValueError(
            "give at least one weight, and no negative weight, budget or limit"
        )
    key_cols = ["source", "doc_id", VARIANT]
    doc_sizes_df = docs.select(
        *alias_columns(
            {
                "source": F.col("source").cast("string"),
                **document_key(),
                "size": word_count(),
            }
        )
    )
    with Workspace(docs.sparkSession, "mix") as workspace:
        counts_df = workspace.stage(
            doc_sizes_df.groupBy(*key_cols, "size").agg(F.count("*").alias("rows"))
        )
        counts_df = counts_df.withColumns(
            {
                "words": F.col("size") * F.col("rows"),
                "draw": F.xxhash64(F.lit(seed), *key_cols),
            }
        )
        source_sizes_df = counts_df.groupBy("source").agg(
            F.sum("words").alias("source_size")
        )
        sources_df = _with_targets(
            workspace.stage(_with_weights(source_sizes_df, weights, workspace)),
            budget,
            max_epochs,
        )
        rate = F.zeroifnull(F.try_divide("target", "source_size")).cast(_COPIES_TYPE)
        doc_rates_df = join_null_safe(
            counts_df,
            broadcast_if_small(sources_df.withColumn("expected", rate)),
            ["source"],
        )

        order_cols = ["words", "draw", "doc_id", VARIANT]
        cumulative_df = with_prefix_sum(
            doc_rates_df, "before", F.col("expected"), ["source"], order_cols, workspace
        )
        offset = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source"), 24) / 2.0**40
        ).cast(_COPIES_TYPE)
        start = F.col("before").cast("decimal(34, 15)") + offset
        copies = (F.floor(start + F.col("expected")) - F.floor(start)).cast("long")
        return workspace.keep(
            cumulative_df.select(
                *key_cols,
                "rows",
                "size",
                "source_size",
                "target",
                copies.alias("copies")
            )
        )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column."""
    copy_col = unique_column_name(df, "copy")
    return df.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), F.col(count_col).cast("int")))
    ).drop(copy_col, count_col)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Build the mixed dataset by repeating each row according to `plan_mix`, preserving its columns and ID."""
    join_keys = {"source": F.col("source").cast("string"), **document_key()}
    count_col = unique_column_name(docs, "times")
    plan_df = plan_mix(docs, weights, budget, max_epochs, seed).select(
        *join_keys, F.col("copies").alias(count_col)
    )
    return repeat_rows(join_results(docs, plan_df, join_keys), count_col)
