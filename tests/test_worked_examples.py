"""End-to-end job tests on small synthetic inputs with hand-calculated expected values."""

import time
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from airledger.plans.catalog import JOBS
from airledger.schema import AUDIT_COLUMN
from tests.checks import collect_sorted_rows
from tests.tables import report, write_tables
from tests.test_analytics import make_leg

MARCH = date(2024, 3, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner that assigns sequential flight numbers from 0 unless ``numbered`` is true."""

    def run_job(name, records, numbered=False, **tables):
        flights = (
            records
            if numbered
            else [row | {"FlightNum": number} for number, row in enumerate(records)]
        )
        return JOBS[name](spark, write_tables(tmp_path, raw_flights=flights, **tables))

    return run_job


def test_market_share_includes_null_and_unmatched_carriers(run):
    records = [report(UniqueCarrier=carrier) for carrier in ("Q7", " q7", "X2", None)]
    shares_df = run(
        "carrier_market_share",
        records,
        raw_carriers=[{"Code": "Q7", "Description": "Quill"}],
    )
    assert collect_sorted_rows(shares_df) == [
        (None, None, 1, 0.25),
        ("Q7", "Quill", 2, 0.5),
        ("X2", None, 1, 0.25),
    ]


def test_prior_share_is_zero_for_absent_carrier_and_null_for_empty_month(run):
    carriers_by_date = {
        "2023-03-09": ["X2"],
        "2024-02-09": ["Q7"],
        "2024-03-09": ["Q7", "Q7", "X2", "X2", "K9"],
    }
    trend_df = run(
        "market_share_trend",
        [
            report(day, UniqueCarrier=code)
            for day in carriers_by_date
            for code in carriers_by_date[day]
        ],
    )
    assert collect_sorted_rows(trend_df) == [
        (date(2023, 3, 1), "X2", 1, 1.0, 1, None, None),
        (date(2024, 2, 1), "Q7", 1, 1.0, 1, None, None),
        (MARCH, "K9", 1, 0.2, 3, 0.0, 0.0),
        (MARCH, "Q7", 2, 0.4, 1, 1.0, 0.0),
        (MARCH, "X2", 2, 0.4, 1, 0.0, 1.0),
    ]


def test_route_competition_combines_directions_and_breaks_ties_by_lowest_carrier_code(
    run,
):
    round_trip_legs = [
        make_leg(*route, UniqueCarrier=code)
        for route in ("AB", "BA")
        for code in ("X2", "Q7")
    ]
    markets_df = run(
        "route_competition",
        [*round_trip_legs, make_leg("B", "A", UniqueCarrier="K9"), make_leg("A", "A")],
    )
    assert collect_sorted_rows(markets_df) == [("A", "B", 5, 3, "Q7", 0.4, 9 / 25)]


def test_missing_delay_is_neither_on_time_nor_late(run):
    operated_flights = [
        report(DepDelay=delay, ArrDelay="NA") for delay in ("-5", "15", "16", "34")
    ]
    summary_df = run(
        "punctuality_summary",
        [*operated_flights, report(DepTime=None, DepDelay=None, ArrDelay=None)],
    )
    assert collect_sorted_rows(summary_df) == [
        (MARCH, "Q7", 5, 1, 1, 15.0, 15.5, 0.5, 5, None, None, None)
    ]


def test_fleet_usage_lists_idle_and_unregistered_aircraft(run):
    records = [
        report(),
        report(Distance=None),
        report("2024-03-02", Distance=-50),
        report("2024-03-07"),
    ]
    assert collect_sorted_rows(
        run("fleet_usage", records, raw_planes=[{"tailnum": "T2", "year": "2000"}] * 2)
    ) == [
        ("T1", False, 4, 550, 240, 3, MARCH, date(2024, 3, 7), 4),
        ("T2", True, 0, 0, 0, 0, None, None, None),
    ]


def test_drilldown_computes_median_and_aircraft_count_per_level(run):
    records = [
        make_leg("A", "B", DepDelay="2"),
        make_leg("A", "C", DepDelay="10", ArrDelay="16", TailNum="T2"),
    ]
    records += [
        make_leg("A", "B", UniqueCarrier=None, DepDelay="50", ArrDelay=None),
        make_leg("A", "B", on="2023-12-31"),
    ]
    assert collect_sorted_rows(run("dashboard_drilldown", records)) == [
        (0, None, None, None, 3, 1.0, 2, 10.0, 8.0, 0.5),
        (1, None, None, None, 1, 1 / 3, 1, 50.0, None, None),
        (1, "Q7", None, None, 2, 2 / 3, 2, 6.0, 8.0, 0.5),
        (2, None, "A", None, 1, 1.0, 1, 50.0, None, None),
        (2, "Q7", "A", None, 2, 1.0, 2, 6.0, 8.0, 0.5),
        (3, None, "A", "B", 1, 1.0, 1, 50.0, None, None),
        (3, "Q7", "A", "B", 1, 0.5, 1, 2.0, 0.0, 1.0),
        (3, "Q7", "A", "C", 1, 0.5, 1, 10.0, 16.0, 0.0),
    ]


def test_connections_require_40_to_180_minute_layover_and_exclude_return_legs(run):
    onward_legs = [
        make_leg("H", "C", dep_time, CRSElapsedTime=None)
        for dep_time in ("09:39", "09:40", "12:00", "12:01")
    ]
    ineligible_legs = [
        make_leg("H", "A", "10:00", CRSElapsedTime=0),
        make_leg("H", "C", "10:00", UniqueCarrier="X2", CRSElapsedTime=0),
    ]
    connections_df = run(
        "hub_connections",
        [
            make_leg("A", "H", "08:00"),
            make_leg("A", "H", "20:00"),
            *onward_legs,
            *ineligible_legs,
        ],
    )
    assert collect_sorted_rows(connections_df) == [("H", "Q7", 2, 1, 2)]


def test_connection_is_missed_when_layover_is_under_40_minutes(run):
    outcomes = [
        {"DepDelay": "9"},
        {"DepDelay": "10"},
        {"DepDelay": "900"},
        {"DepDelay": "NA"},
        {"DepTime": None},
    ]
    onward_legs = [
        make_leg("H", "C", "10:00", CRSElapsedTime=None, **outcome)
        for outcome in outcomes
    ]
    connections_df = run(
        "missed_connections",
        [
            make_leg("A", "H", "08:00", ArrDelay="30"),
            *onward_legs,
            make_leg("H", "A", "10:00"),
        ],
    )
    assert collect_sorted_rows(connections_df) == [("H", "Q7", 5, 1, 1, 1, 2, 0.5)]


def test_rebooking_selects_earliest_arrival_and_prefers_direct_flight_on_tie(run):
    cancelled_legs = [make_leg("A", dest, "08:00", DepTime=None) for dest in "BCD"]
    legs_to_b = [
        make_leg("A", "B", "07:59"),
        make_leg("A", "B", "12:00"),
        make_leg("A", "V"),
    ]
    legs_to_b += [make_leg("V", "B", "09:39"), make_leg("V", "B", "09:40")]
    other_legs = [
        make_leg("V", "C", "10:00"),
        make_leg("A", "C", "10:00"),
        make_leg("A", "D", "08:01", "2024-03-02"),
    ]
    rebooked_df = run(
        "rebook_cancelled_flights", [*cancelled_legs, *legs_to_b, *other_legs]
    )
    assert collect_sorted_rows(
        rebooked_df, "Dest", "legs", "via", "new_arrival", "minutes_lost"
    ) == [
        ("B", 2, "V", datetime(2024, 3, 1, 10, 40), 100),
        ("C", 1, None, datetime(2024, 3, 1, 11), 120),
        ("D", None, None, None, None),
    ]


def test_peak_hour_window_spans_month_boundary_and_is_end_exclusive(run):
    departures = [
        ("2024-02-29", "23:30", "10"),
        ("2024-03-01", "00:29", "20"),
        ("2024-03-01", "00:30", "NA"),
    ]
    assert collect_sorted_rows(
        run(
            "airport_peak_hour",
            [
                report(day, dep_time, DepDelay=delay)
                for day, dep_time, delay in departures
            ],
        )
    ) == [
        ("AAA", date(2024, 2, 1), datetime(2024, 2, 29, 23, 30), 2, 15.0),
        ("AAA", MARCH, datetime(2024, 3, 1, 0, 29), 2, 20.0),
    ]


def test_outliers_deviate_from_route_median_by_over_ten_times_the_spread(run):
    route_flights = [
        report(ArrDelay=str(delay)) for delay in (-17, 24, 25, 4, 4, *[2] * 8, *[6] * 7)
    ]
    outliers_df = run(
        "delay_outliers", [*route_flights, report(Dest="C", ArrDelay="999")]
    )
    assert collect_sorted_rows(
        outliers_df, "ArrDelay", "route_median", "route_spread", "score"
    ) == [(-17, 4, 2, -10.5), (25, 4, 2, 10.5)]


def test_only_on_time_arrival_ends_late_streak(run):
    delays = {1: "16", 2: "NA", 5: "20", 6: "30", 7: "15", 8: "40", 9: "40"}
    records = [
        report(f"2024-03-0{day}", ArrDelay=delay) for day, delay in delays.items()
    ]
    streaks_df = run("chronically_late_services", records, numbered=True)
    assert collect_sorted_rows(streaks_df) == [
        ("Q7", 1, "AAA", "BBB", MARCH, date(2024, 3, 6), 3, 66)
    ]


def test_delay_propagates_until_leg_arrives_on_time(run):
    rotation = [
        ("AB", "30", "25"),
        ("BC", "20", "16"),
        ("CD", "18", "15"),
        ("DE", "40", "40"),
        ("XY", "50", "0"),
    ]
    legs = [
        make_leg(*route, f"{8 + n}:00", DepDelay=dep_delay, ArrDelay=arr_delay)
        for n, (route, dep_delay, arr_delay) in enumerate(rotation)
    ]
    chains = collect_sorted_rows(
        run("knock_on_delay_chains", legs),
        "Origin",
        "knock_on_flights",
        "knock_on_minutes",
    )
    assert chains == [("A", 2, 38), ("D", 0, 0), ("X", 0, 0)]


def test_audit_stamp_uses_same_run_timestamp_for_all_rows(run):
    start_time = time.time()
    stamped_df = run("audit_stamp", [], raw_planes=[{"tailnum": "T1"}] * 2)
    first, second = collect_sorted_rows(stamped_df, F.col(AUDIT_COLUMN).cast("double"))
    assert first == second and start_time <= first[0] <= time.time()
