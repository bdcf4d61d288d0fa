"""Tests that evaluate models on holdout flights or against closed-form solutions."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from airledger.models import arrivals, delay_effects
from airledger.plans import learning, routes
from airledger.plans.layers import Layers
from airledger.schema import FLIGHT_KEY
from tests.checks import collect_sorted_rows, run_statement
from tests.tables import report, write_tables
from tests.test_operators import solve_page_rank


@pytest.fixture(scope="module")
def flights(sample_dir):
    return run_statement("clean_flights", sample_dir).to_pandas()


def area_under_curve(labels, scores):
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def collect_by_flight_key(df, column):
    return {row[:-1]: row[-1] for row in collect_sorted_rows(df, *FLIGHT_KEY, column)}


def test_late_arrival_model_beats_baseline_and_saved_model_reproduces_scores(
    spark, sample_dir, flights, tmp_path
):
    scored_df = learning.predict_late_arrival(spark, sample_dir, tmp_path)
    scored_pdf = scored_df.toArrow().to_pandas()
    is_train = flights.FlightDate < learning.HOLDOUT_FROM
    assert (
        len(scored_pdf) == (~is_train).sum()
        and scored_pdf.late_probability.between(0, 1).all()
    )

    labeled_pdf = scored_pdf.dropna(subset="is_late").astype({"is_late": bool})
    base_rate = (flights[is_train].ArrDelay.dropna() > 15).mean()
    assert area_under_curve(labeled_pdf.is_late, labeled_pdf.late_probability) >= 0.62
    assert ((labeled_pdf.late_probability - labeled_pdf.is_late) ** 2).mean() < (
        (base_rate - labeled_pdf.is_late) ** 2
    ).mean()

    rescored_df = learning.predict_late_arrival(
        spark, sample_dir, tmp_path, train=False
    )
    assert collect_by_flight_key(
        rescored_df, "late_probability"
    ) == collect_by_flight_key(scored_df, "late_probability")


def test_risk_scoring_requires_only_schedule_columns(spark, awkward_dir):
    flights_df = Layers(spark, awkward_dir).flights()
    model = arrivals.train_risk_model(flights_df.where("Carrier = 'Q7'"))
    scored_df = arrivals.with_late_probability(
        flights_df.select(*FLIGHT_KEY, "ScheduledDepTime"), model
    )
    assert (
        scored_df.where("late_probability > 0 AND late_probability < 1").count()
        == flights_df.count()
    )


def test_calibration_compares_scores_with_outcomes(spark, awkward_dir, tmp_path):
    calibration_df = learning.late_risk_calibration(
        spark, awkward_dir, tmp_path, band_percent=2
    )
    scored_pdf = (
        learning.predict_late_arrival(spark, awkward_dir, tmp_path, train=False)
        .toArrow()
        .to_pandas()
    )
    labeled_pdf = scored_pdf.dropna(subset="is_late")
    expected = []
    for band, band_pdf in labeled_pdf.groupby(
        np.floor(labeled_pdf.late_probability * 100) // 2 * 2
    ):
        probs = band_pdf.late_probability
        labels = band_pdf.is_late.astype(float)
        drift = (labels - probs).sum() / (probs * (1 - probs)).sum() ** 0.5
        expected.append(
            (
                band,
                len(band_pdf),
                probs.mean(),
                labels.mean(),
                ((labels - probs) ** 2).mean(),
                drift,
            )
        )
    assert len(labeled_pdf) < len(scored_pdf) and len(expected) > 1
    assert np.array(collect_sorted_rows(calibration_df)) == pytest.approx(
        np.array(expected)
    )


def test_calibration_evaluates_saved_model_without_retraining(spark, tmp_path):
    def write_flights_with_delay(delay):
        rows = [
            report(day, FlightNum=n, ArrDelay=delay)
            for day in ("2024-03-01", "2024-11-01")
            for n in range(40)
        ]
        return write_tables(tmp_path / delay, raw_flights=rows)

    learning.predict_late_arrival(spark, write_flights_with_delay("0"), tmp_path)
    model_files = sorted((tmp_path / learning.RISK_MODEL).rglob("*"))
    (band,) = learning.late_risk_calibration(
        spark, write_flights_with_delay("60"), tmp_path
    ).collect()
    assert band.mean_probability < 0.1 and band.late_share == 1 and band.drift > 10
    assert sorted((tmp_path / learning.RISK_MODEL).rglob("*")) == model_files
    learning.predict_late_arrival(spark, write_flights_with_delay("60"), tmp_path)
    assert (
        learning.late_risk_calibration(spark, write_flights_with_delay("60"), tmp_path)
        .first()
        .mean_probability
        > 0.9
    )


def test_imputation_learns_large_delay_recovery_and_is_robust_to_outliers(
    spark, tmp_path
):
    train_rows = [
        report(FlightNum=n, DepDelay="5", ArrDelay=str(-42 + n % 5)) for n in range(200)
    ]
    rows = [
        *train_rows,
        report(FlightNum=-1, ArrDelay="90000"),
        report("2024-11-01", DepDelay="5", ArrDelay=None),
    ]
    (estimate,) = learning.impute_arrival_delay(
        spark, write_tables(tmp_path, raw_flights=rows)
    ).collect()
    assert estimate.estimated_arr_delay == pytest.approx(-40, abs=2)


def test_imputation_beats_departure_delay_baseline(spark, sample_dir, flights):
    estimates_pdf = (
        learning.impute_arrival_delay(spark, sample_dir).toArrow().to_pandas()
    )
    departed_pdf = flights.dropna(subset="DepDelay")
    assert estimates_pdf.subset.value_counts().to_dict() == {
        "missing": departed_pdf.ArrDelay.isna().sum(),
        "holdout": (
            departed_pdf.ArrDelay.notna()
            & (departed_pdf.FlightDate >= learning.HOLDOUT_FROM)
        ).sum(),
    }
    assert np.isfinite(estimates_pdf.estimated_arr_delay).all()
    holdout_pdf = estimates_pdf[estimates_pdf.subset == "holdout"]
    mae = (
        holdout_pdf[["estimated_arr_delay", "DepDelay"]]
        .sub(holdout_pdf.ArrDelay, axis=0)
        .abs()
        .mean()
    )
    assert mae.estimated_arr_delay <= 0.97 * mae.DepDelay


def test_holdout_delays_do_not_leak_into_estimates(spark, awkward_dir):
    flights_df = Layers(spark, awkward_dir).flights()
    is_holdout = (F.col("FlightDate") >= "2024-10-01") & F.isnotnull("ArrDelay")
    altered_df = flights_df.withColumn(
        "ArrDelay", F.when(is_holdout, 500).otherwise(F.col("ArrDelay"))
    )
    estimate_dfs = (
        arrivals.impute_arrival_delay(df, date(2024, 10, 1))
        for df in (flights_df, altered_df)
    )
    before, after = (
        collect_by_flight_key(df, "estimated_arr_delay") for df in estimate_dfs
    )
    assert before and after == pytest.approx(before, rel=1e-9)


def test_airport_clusters_are_compact(spark, sample_dir, flights):
    clusters_pdf = (
        learning.cluster_airports(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .set_index("Origin")
        .sort_index()
    )
    delays = flights.dropna(subset="DepDelay").groupby("Origin").DepDelay
    expected_pdf = delays.agg(["count", "median", lambda d: (d > 15).mean()])
    expected_pdf = expected_pdf[expected_pdf["count"] >= 20]
    assert list(clusters_pdf.index) == list(expected_pdf.index)
    assert clusters_pdf[
        ["flights", "median_dep_delay", "late_share"]
    ].to_numpy() == pytest.approx(expected_pdf.to_numpy())

    features = np.column_stack(
        [
            np.log(clusters_pdf.flights),
            clusters_pdf.median_dep_delay,
            clusters_pdf.late_share,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(clusters_pdf.peer_group) == set(range(5))
    centroids = np.array(
        [
            features[clusters_pdf.peer_group == cluster_id].mean(axis=0)
            for cluster_id in range(5)
        ]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters_pdf.peer_group).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(clusters_pdf)), clusters_pdf.peer_group].sum()
        <= (features**2).sum() / 2
    )


@pytest.mark.parametrize("max_direct_levels", [10_000, 0])
@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_delay_effects_match_closed_form_ridge_solution(
    spark, request, folder, max_direct_levels
):
    data_dir = request.getfixturevalue(folder)
    flights_pdf = (
        run_statement("clean_flights", data_dir)
        .to_pandas()
        .dropna(subset=["Carrier", "Origin", "DepDelay"])
    )
    hours = flights_pdf.ScheduledDepTime.dt.strftime("%H")
    factors_pdf = pd.DataFrame(
        {"carrier": flights_pdf.Carrier, "origin": flights_pdf.Origin, "hour": hours}
    )
    design = pd.get_dummies(factors_pdf, prefix_sep="=", dtype=float)
    centered_delays = flights_pdf.DepDelay - flights_pdf.DepDelay.mean()
    coefficients = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]), design.T @ centered_delays
    )

    result_df = delay_effects.estimate_departure_delay_effects(
        Layers(spark, data_dir).flights(), 10, max_direct_levels
    )
    rows_by_level = {
        f"{row.factor}={row.factor_value}": row for row in result_df.collect()
    }
    effects = {level: row.effect_minutes for level, row in rows_by_level.items()}
    assert effects == pytest.approx(dict(zip(design, coefficients)), abs=0.05)
    assert {
        level: row.flights for level, row in rows_by_level.items()
    } == design.sum().to_dict()
    means = design.T @ flights_pdf.DepDelay / design.sum()
    assert {
        level: row.mean_dep_delay for level, row in rows_by_level.items()
    } == pytest.approx(means.to_dict())


def test_hub_scores_match_page_rank_on_realistic_network(spark, sample_dir):
    network_pdf = run_statement("network_flights", sample_dir).to_pandas()
    ranked = routes.airport_hub_rank(spark, sample_dir).collect()
    expected = solve_page_rank(
        [
            (*route, count)
            for route, count in network_pdf.value_counts(["Origin", "Dest"]).items()
        ]
    )
    assert {row.airport: row.hub_score for row in ranked} == pytest.approx(
        expected, rel=1e-9
    )
    assert {
        row.airport: row.departures for row in ranked if row.departures
    } == network_pdf.Origin.value_counts().to_dict()
    assert {
        row.airport: row.arrivals for row in ranked if row.arrivals
    } == network_pdf.Dest.value_counts().to_dict()


def test_models_handle_zero_variance_input(spark, tmp_path):
    dates = ("2024-03-01", "2024-11-01")
    rows = [
        report(day, FlightNum=flight_num, DepDelay="7", ArrDelay="7")
        for day in dates
        for flight_num in range(20)
    ]
    data_dir = write_tables(tmp_path, raw_flights=rows)
    assert (
        learning.predict_late_arrival(spark, data_dir)
        .where("late_probability < 0.2")
        .count()
        == 20
    )
    assert (
        learning.impute_arrival_delay(spark, data_dir)
        .where("abs(estimated_arr_delay - 7) < 0.01")
        .count()
        == 20
    )
    assert collect_sorted_rows(learning.cluster_airports(spark, data_dir)) == [
        ("AAA", 40, 7.0, 0.0, 0)
    ]
    assert (
        collect_sorted_rows(
            learning.departure_delay_effects(spark, data_dir), "effect_minutes"
        )
        == [(0.0,)] * 3
    )
