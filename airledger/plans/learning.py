"""Jobs that train and apply models."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from airledger.analytics.common import is_late
from airledger.models import arrivals, delay_effects, peer_groups
from airledger.plans.layers import Layers, Outputs
from airledger.schema import FLIGHT_KEY

# Flights before this date are used for training; flights on or after it are scored.
HOLDOUT_FROM = date(2024, 10, 1)

RISK_MODEL = "late_arrival_model"


def predict_late_arrival(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_from: date = HOLDOUT_FROM,
    train: bool = True,
) -> DataFrame:
    """Predict each flight's late-arrival probability with a model trained on earlier flights.

    The model is saved to ``output_dir``. If ``train`` is false, it is loaded from there instead.
    """
    layers = Layers(spark, data_dir)
    model_path = f"{Outputs(spark, output_dir).path}/{RISK_MODEL}"
    if train:
        model = arrivals.train_risk_model(
            layers.flights(last_date=score_from - timedelta(days=1))
        )
        arrivals.save_risk_model(spark, model, model_path)
    else:
        model = arrivals.load_risk_model(spark, model_path)
    scored = arrivals.with_late_probability(
        layers.flights(first_date=score_from), model
    )
    return scored.select(
        *FLIGHT_KEY, is_late("ArrDelay").alias("is_late"), "late_probability"
    )


def late_risk_calibration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_from: date = HOLDOUT_FROM,
    band_percent: int = 5,
) -> DataFrame:
    """Compare predicted late-arrival risk with observed outcomes, to detect when the model needs retraining.

    Uses the saved model in ``output_dir``, falling back to ``data_dir``, and leaves it unchanged.
    A new model is trained only if neither directory has one.
    """
    search_dirs = filter(None, (output_dir, data_dir))
    model_dir = next(
        (
            path
            for path in search_dirs
            if arrivals.has_risk_model(spark, f"{path}/{RISK_MODEL}")
        ),
        None,
    )
    scored = predict_late_arrival(
        spark, data_dir, model_dir or output_dir, score_from, train=model_dir is None
    )
    return arrivals.compute_risk_calibration(scored, band_percent)


def impute_arrival_delay(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Impute missing arrival delays for departed flights, and score a holdout set for evaluation."""
    flights = Layers(spark, data_dir).narrow_flights(
        "DepDelay", "ArrDelay", "ScheduledElapsedTime", stored=True
    )
    return arrivals.impute_arrival_delay(flights, holdout_from)


def cluster_airports(spark: SparkSession, data_dir: str, groups: int = 5) -> DataFrame:
    """Cluster airports into peer groups by size and on-time performance."""
    return peer_groups.cluster_airports(
        Layers(spark, data_dir).narrow_flights("DepDelay"), groups
    )


def departure_delay_effects(
    spark: SparkSession, data_dir: str, penalty: float = 10
) -> DataFrame:
    """Estimate the separate effects of carrier, airport and hour on departure delay."""
    departures = Layers(spark, data_dir).narrow_flights("ScheduledDepTime", "DepDelay")
    return delay_effects.estimate_departure_delay_effects(departures, penalty)
