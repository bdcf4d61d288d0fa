"""Estimate the effects of carrier, origin and hour on departure delay, each controlling for the others."""

from collections import Counter

import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.columns import union_by_name
from airledger.sources.scratch import staged

# The single-pass normal equation solver is fastest up to this many levels; L-BFGS is faster beyond that.
MAX_DIRECT_LEVELS = 2000


def _balance_effects(effects: dict[str, float]) -> dict[str, float]:
    """Shift each factor's effects by a constant so that all factors have the same sum.

    This minimizes the L2 penalty without changing predictions. On very large datasets the penalty
    is too small a part of the objective for the solver to find these offsets itself.
    """
    factor_by_level = {level: level.partition("=")[0] for level in effects}
    level_counts = Counter(factor_by_level.values())
    sums = Counter()
    for level, effect in effects.items():
        sums[factor_by_level[level]] += effect
    target_sum = sum(
        sums[factor] / count for factor, count in level_counts.items()
    ) / sum(1 / count for count in level_counts.values())
    return {
        level: effects[level] + (target_sum - sums[factor]) / level_counts[factor]
        for level, factor in factor_by_level.items()
    }


def _fit(observations: DataFrame, max_direct_levels: int) -> DataFrame:
    encoder = CountVectorizer(
        inputCol="levels", outputCol="features", vocabSize=2**31 - 1
    ).fit(observations)
    solver = "normal" if len(encoder.vocabulary) <= max_direct_levels else "l-bfgs"
    estimator = LinearRegression(
        weightCol="weight", fitIntercept=False, solver=solver, maxIter=10_000, tol=1e-12
    )
    model = estimator.fit(encoder.transform(observations))
    effects = _balance_effects(
        dict(zip(encoder.vocabulary, model.coefficients.toArray(), strict=True))
    )
    table = pa.table({"level": list(effects), "effect_minutes": list(effects.values())})
    return observations.sparkSession.createDataFrame(table)


def estimate_departure_delay_effects(
    flights: DataFrame, penalty: float = 10, max_direct_levels: int = MAX_DIRECT_LEVELS
) -> DataFrame:
    """Return each carrier's, origin's and hour's raw mean delay and ``effect_minutes`` relative to the overall mean.

    Fits a ridge regression that minimizes the squared errors plus ``penalty`` times the squared effects.
    Flights that share all three levels are aggregated into one weighted row, which gives the same solution.
    """
    factors = {
        "carrier": F.col("Carrier"),
        "origin": F.col("Origin"),
        "hour": F.lpad(F.col("hour"), 2, "0"),
    }
    levels = F.array(
        *[F.concat(F.lit(f"{factor}="), value) for factor, value in factors.items()]
    )
    weighted_df = staged(
        flights.dropna(subset=["Carrier", "Origin", "DepDelay"])
        .groupBy("Carrier", "Origin", F.hour("ScheduledDepTime").alias("hour"))
        .agg(F.count("*").alias("weight"), F.sum("DepDelay").alias("minutes"))
        .select(levels.alias("levels"), "weight", "minutes"),
        "cells",
    )
    mean_delay = F.sum("minutes") / F.sum("weight")
    level_stats = (
        weighted_df.withColumn("level", F.explode("levels"))
        .groupBy("level")
        .agg(F.sum("weight").alias("flights"), mean_delay.alias("mean_dep_delay"))
    )
    overall_mean = weighted_df.agg(mean_delay).first()[0]
    if overall_mean is None:
        effects_df = level_stats.withColumn("effect_minutes", F.lit(0.0))
    else:
        observations = weighted_df.select(
            "levels",
            "weight",
            (F.col("minutes") / F.col("weight") - overall_mean).alias("label"),
        )
        # One zero-label pseudo-observation per level gives the exact L2 penalty, regardless of MLlib's scaling.
        penalty_df = level_stats.selectExpr(
            "array(level) AS levels", "0D AS label"
        ).withColumn("weight", F.lit(penalty))
        effects_df = level_stats.join(
            _fit(union_by_name([observations, penalty_df]), max_direct_levels), "level"
        )
    level_parts = F.split("level", "=", 2)
    return effects_df.select(
        level_parts[0].alias("factor"),
        level_parts[1].alias("factor_value"),
        "flights",
        "mean_dep_delay",
        "effect_minutes",
    )
