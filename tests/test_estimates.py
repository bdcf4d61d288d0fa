"""Test that samples and sketches stay within their error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from airledger.analytics.estimates import QUANTILES, aircraft_sketches
from airledger.plans import clean, reports
from tests.checks import run_statement


@pytest.fixture(scope="module")
def flights(sample_dir):
    flights_pdf = run_statement("clean_flights", sample_dir).to_pandas()
    return flights_pdf.assign(
        month_start=[day.replace(day=1) for day in flights_pdf.FlightDate]
    )


def as_tuples(table):
    return [tuple(row.values()) for row in table.to_pylist()]


def test_key_sample_selects_ten_percent_uniformly(spark, sample_dir, flights):
    sample_table = clean.flights_key_sample(spark, sample_dir).toArrow()
    assert set(as_tuples(sample_table)) <= set(
        as_tuples(run_statement("clean_flights", sample_dir))
    )
    sample_pdf = sample_table.to_pandas()
    sample_pdf["month_start"] = [day.replace(day=1) for day in sample_pdf.FlightDate]
    sizes = [(len(flights), len(sample_pdf))]
    for column in ("Carrier", "Origin", "month_start"):
        counts = flights[column].value_counts()
        sizes += [
            (size, (sample_pdf[column] == value).sum())
            for value, size in counts.items()
            if size >= 1000
        ]
    assert all(
        abs(sample_size - 0.1 * size) <= 1.5 * size**0.5 + 1
        for size, sample_size in sizes
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, sample_dir, flights):
    non_null_pdf = flights.dropna(subset=["Origin", "DepDelay"])
    delays = {
        origin: sorted(group)
        for origin, group in non_null_pdf.groupby("Origin").DepDelay
    }
    delays[None] = sorted(non_null_pdf.DepDelay)
    estimates = reports.median_delay_approx(spark, sample_dir).collect()
    assert {row.Origin: row.delay_count for row in estimates} == {
        origin: len(delays[origin]) for origin in delays
    }
    for row in estimates:
        values = delays[row.Origin]
        for name, quantile in QUANTILES.items():
            lower_rank = bisect_left(values, row[name])
            upper_rank = bisect_right(values, row[name])
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.001) * len(values) + 1
                and upper_rank >= (quantile - 0.001) * len(values) - 1
            )


def test_estimates_distinct_aircraft_from_stored_sketches(
    spark, sample_dir, flights, tmp_path
):
    estimates = {
        row[:2]: row[2:]
        for row in reports.distinct_aircraft_approx(
            spark, sample_dir, tmp_path
        ).collect()
    }
    seen_tails = {}
    for (origin, month), tails in flights.groupby(["Origin", "month_start"]).TailNum:
        seen_tails.setdefault(origin, set()).update(tails)
        flight_count, monthly, cumulative = estimates.pop((origin, month))
        assert flight_count == len(tails)
        assert (monthly, cumulative) == pytest.approx(
            (tails.nunique(), len(seen_tails[origin])), rel=0.05, abs=2
        )
    assert not estimates

    spring_pdf = flights[
        flights.month_start.between(date(2024, 3, 1), date(2024, 5, 1))
    ]
    for month_range, period_pdf in (
        ([date(2024, 3, 1), date(2024, 5, 1)], spring_pdf),
        ([], flights),
    ):
        rows = reports.period_aircraft_approx(spark, tmp_path, *month_range).collect()
        tails = period_pdf.groupby("Origin").TailNum
        assert {row.Origin: row.flights for row in rows} == tails.size().to_dict()
        assert {row.Origin: row.aircraft for row in rows} == pytest.approx(
            tails.nunique().to_dict(), rel=0.05, abs=2
        )


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    fleet_df = spark.sql(
        "SELECT 'AAA' Origin, DATE '2024-03-01' FlightDate, string(id) TailNum FROM range(300000)"
    )
    size, estimate = (
        aircraft_sketches(fleet_df)
        .selectExpr("length(tails)", "hll_sketch_estimate(tails)")
        .first()
    )
    assert size < 17_000 and estimate == pytest.approx(300_000, rel=0.03)
