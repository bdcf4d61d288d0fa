"""Models for predicting late-arrival risk and imputing missing arrival delays.

Both are linear models over hashed categorical features, so model size is independent of cardinality
and null or unseen codes need no special handling. Flights with identical features and labels are
pre-aggregated into one weighted row, so the training set grows slowly with the number of flights.
"""

from datetime import date

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.analytics.common import is_late
from airledger.functions.clock import date_literal
from airledger.functions.numbers import div_floor, floor_to
from airledger.operators.columns import union_by_name
from airledger.schema import FLIGHT_KEY
from airledger.sources.scratch import staged
from airledger.sources.versions import VersionStore

_NUM_HASH_FEATURES = 2**15

# L2 penalties, which shrink the coefficients of rare categories toward zero.
_RISK_PENALTY = 20.0
_GAIN_PENALTY = 30.0

# Train until the relative improvement in loss falls below this tolerance, with no iteration limit.
_TOLERANCE = 1e-4
_UNLIMITED_ITERATIONS = 2**31 - 1


def _risk_categories() -> dict[str, Column]:
    return {
        "_carrier": F.col("Carrier"),
        "_origin": F.col("Origin"),
        "_dest": F.col("Dest"),
        "_hour": F.hour("ScheduledDepTime"),
        "_weekday": F.dayofweek("FlightDate"),
    }


def _gain_categories() -> dict[str, Column]:
    return {
        "_carrier": F.col("Carrier"),
        "_origin": F.col("Origin"),
        "_dest": F.col("Dest"),
        "_hours_aloft": div_floor(F.col("ScheduledElapsedTime"), 60),
        "_delay_digits": F.ceil(F.log10(F.greatest("DepDelay", F.lit(1)))),
    }


def _with_features(df: DataFrame, feature_cols: list[str]) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=feature_cols, categoricalCols=feature_cols, outputCol="features"
    )
    return hasher.setNumFeatures(_NUM_HASH_FEATURES).transform(df)


def _fit(
    estimator: LogisticRegression | LinearRegression,
    weighted_df: DataFrame,
    feature_cols: list[str],
    penalty: float,
    prior_labels: list[float],
) -> Model:
    """Fit an L2-regularized regression on categorical features with ``label`` and ``weight`` columns.

    Adds a pseudo-observation with null features for each of ``prior_labels``, so the fit is
    well-defined even if the input is empty or all labels are identical.
    """
    prior_df = weighted_df.sparkSession.range(1).select(
        F.explode(F.lit(prior_labels)).alias("label"), F.lit(1).alias("weight")
    )
    training_df = staged(union_by_name([weighted_df, prior_df]), "training")
    # MLlib regularizes the mean loss, so divide by the total weight to keep the effective penalty constant.
    reg_param = penalty / training_df.agg(F.sum("weight")).first()[0]
    estimator.setParams(
        weightCol="weight", regParam=reg_param, standardization=False, tol=_TOLERANCE
    )
    return estimator.setMaxIter(_UNLIMITED_ITERATIONS).fit(
        _with_features(training_df, feature_cols)
    )


def train_risk_model(flights: DataFrame) -> LogisticRegressionModel:
    """Train a late-arrival classifier on carrier, airports, hour and weekday."""
    features = _risk_categories()
    labeled_flights = flights.filter(F.isnotnull("ArrDelay")).withColumns(features)
    label = is_late("ArrDelay").cast("double").alias("label")
    weighted_df = labeled_flights.groupBy(*features, label).agg(
        F.count("*").alias("weight")
    )
    return _fit(
        LogisticRegression(),
        weighted_df,
        list(features),
        _RISK_PENALTY,
        prior_labels=[0.0, 1.0],
    )


def with_late_probability(
    flights: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Add each flight's ``late_probability``, predicted from schedule features only."""
    features = _risk_categories()
    predictions = model.transform(
        _with_features(flights.withColumns(features), list(features))
    )
    return predictions.select(
        *flights.columns, vector_to_array("probability")[1].alias("late_probability")
    )


def compute_risk_calibration(
    predictions: DataFrame, bin_width_percent: int = 5
) -> DataFrame:
    """Compute calibration metrics per ``late_probability`` bin for flights with a non-null ``is_late``.

    For a well-calibrated model, ``late_share`` is close to ``mean_probability``. ``drift`` is their difference
    in standard errors, assuming independent flights; it is positive if the model underestimates risk.
    """
    probability = F.col("late_probability")
    residual = F.col("is_late").cast("double") - probability
    bin_start = (
        floor_to(F.floor(probability * 100), bin_width_percent)
        .cast("int")
        .alias("percent_from")
    )
    return (
        predictions.filter(F.isnotnull("is_late"))
        .groupBy(bin_start)
        .agg(
            F.count("*").alias("flights"),
            F.avg(probability).alias("mean_probability"),
            (F.count_if("is_late") / F.count("*")).alias("late_share"),
            F.avg(residual * residual).alias("mean_squared_error"),
            F.try_divide(
                F.sum(residual), F.sqrt(F.sum(probability * (1 - probability)))
            ).alias("drift"),
        )
    )


def save_risk_model(
    spark: SparkSession, model: LogisticRegressionModel, path: str
) -> None:
    """Publish a model as the next version at ``path``."""
    store = VersionStore(spark, path)
    base_version = store.current()
    run = store.new_run(base_version)
    model.save(run.draft.path)
    store.commit(run, base_version.get("parts", []), parts=run.draft.glob("[!_]*"))


def has_risk_model(spark: SparkSession, path: str) -> bool:
    """Return whether a model has been published at ``path``."""
    return bool(VersionStore(spark, path).current())


def load_risk_model(spark: SparkSession, path: str) -> LogisticRegressionModel:
    """Load the latest model published at ``path``."""
    VersionStore(spark, path).require_current()
    return LogisticRegressionModel.load(path)


def impute_arrival_delay(flights: DataFrame, holdout_start: date) -> DataFrame:
    """Estimate arrival delays as the departure delay plus the time typically gained or lost in the air.

    Trains on flights before ``holdout_start``. Returns estimates for flights with a null arrival
    delay (``subset`` is ``missing``) and, for evaluation, all others from that date on (``holdout``).
    """
    features = _gain_categories()
    departed_flights = flights.filter(F.isnotnull("DepDelay")).withColumns(features)
    is_training = F.isnotnull("ArrDelay") & (
        F.col("FlightDate") < date_literal(holdout_start)
    )

    delay_change = F.col("ArrDelay").cast("bigint") - F.col("DepDelay")
    weighted_df = (
        departed_flights.filter(is_training)
        .groupBy(*features, delay_change.alias("label"))
        .agg(F.count("*").alias("weight"))
    )
    # Huber loss limits the influence of outliers.
    model = _fit(
        LinearRegression(loss="huber"),
        weighted_df,
        list(features),
        _GAIN_PENALTY,
        prior_labels=[-1.0, 1.0],
    )

    return model.transform(
        _with_features(departed_flights.filter(~is_training), list(features))
    ).select(
        *FLIGHT_KEY,
        F.when(F.isnull("ArrDelay"), "missing").otherwise("holdout").alias("subset"),
        "DepDelay",
        "ArrDelay",
        (F.col("DepDelay") + F.col("prediction")).alias("estimated_arr_delay"),
    )
