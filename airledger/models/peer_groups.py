"""Cluster airports by traffic volume and punctuality for peer comparison."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.analytics.common import DEP
from airledger.operators.histograms import histogram, summarize
from airledger.schema import ON_TIME_MINUTES
from airledger.session import run_concurrently
from airledger.sources.scratch import staged


def cluster_airports(
    flights: DataFrame, num_clusters: int = 5, min_flights: int = 20, num_runs: int = 4
) -> DataFrame:
    """Assign a ``peer_group`` to each airport with at least ``min_flights`` non-null departure delays.

    Runs k-means on three standardized features: log flight count, median delay and late share.
    K-means can converge to a poor local optimum, so the lowest-cost model of ``num_runs`` is used.
    """
    airport_stats = summarize(
        histogram(
            flights.dropna(subset=["Origin", "DepDelay"]), ["Origin"], [DEP.name]
        ),
        ["Origin"],
        flights=DEP.rows(),
        median_dep_delay=DEP.median(),
        late_share=DEP.share_above(ON_TIME_MINUTES),
    )
    airports = staged(airport_stats.filter(F.col("flights") >= min_flights), "airports")
    if airports.isEmpty():
        return airports.withColumn("peer_group", F.lit(0))

    airports_with_size = airports.withColumn("size", F.log("flights"))
    assembler = VectorAssembler(
        inputCols=["size", "median_dep_delay", "late_share"], outputCol="unscaled"
    )
    scaler = StandardScaler(inputCol="unscaled", outputCol="features", withMean=True)
    features_df = (
        Pipeline(stages=[assembler, scaler])
        .fit(airports_with_size)
        .transform(airports_with_size)
    )
    # The default solver fails when there are fewer distinct feature vectors than clusters.
    kmeans_params = {
        "k": num_clusters,
        "maxIter": 300,
        "solver": "row",
        "predictionCol": "peer_group",
    }
    estimators = [KMeans(seed=seed, **kmeans_params) for seed in range(num_runs)]
    models = run_concurrently(
        flights.sparkSession, lambda estimator: estimator.fit(features_df), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select(*airports.columns, "peer_group")
