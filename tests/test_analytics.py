"""Test the analytics on small synthetic flight datasets with hand-computed expected results."""

from datetime import date, datetime
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from airledger.analytics import (
    cube,
    fleet,
    health,
    history,
    hotspots,
    punctuality,
    rotations,
    schedule,
)
from airledger.cleaning.airports import clean_airports
from airledger.cleaning.flights import clean_flights
from airledger.maintenance.updates import get_valid_messages
from tests.checks import collect_sorted_rows
from tests.tables import DAY_MICROS, frame, make_message, report


def make_clean_flights(spark, *rows):
    return clean_flights(frame(spark, "raw_flights", rows))


def make_leg(origin, dest, leaves="08:00", on="2024-03-01", **overrides):
    return report(on, leaves, Origin=origin, Dest=dest, **overrides)


def test_rolling_window_spans_seven_calendar_days(spark):
    delays = {
        "2024-02-24": ["100", "200"],
        "2024-02-25": ["NA"],
        "2024-03-01": ["0"],
        "2024-03-02": ["10"],
    }
    rows = [
        report(day, FlightNum=n, DepDelay=delay)
        for day, day_delays in delays.items()
        for n, delay in enumerate(day_delays)
    ]
    rolling_df = punctuality.rolling_airport_punctuality(
        make_clean_flights(spark, *rows)
    )
    assert collect_sorted_rows(rolling_df.drop("Origin")) == [
        (date(2024, 2, 24), 2, 2, 150.0, 0.0),
        (date(2024, 2, 25), 1, 3, 150.0, 0.0),
        (date(2024, 3, 1), 1, 4, 100.0, 1 / 3),
        (date(2024, 3, 2), 1, 3, 5.0, 1.0),
    ]


def test_disruption_flag_requires_enough_flights(spark):
    baseline = [
        make_leg(origin, "ZZZ", FlightNum=n, DepDelay="20" if n < 9 else "0")
        for origin in "AB"
        for n in range(98)
    ]
    cancelled = [
        make_leg("A", "ZZZ", on="2024-03-29", FlightNum=n, DepTime=None)
        for n in range(9)
    ]
    single_delay = make_leg("B", "ZZZ", on="2024-03-29", DepDelay="90")
    outside_window = make_leg("B", "ZZZ", on="2024-04-27", DepDelay="90")
    daily_df = hotspots.airport_daily_disruption(
        make_clean_flights(spark, *baseline, *cancelled, single_delay, outside_window)
    )
    assert collect_sorted_rows(
        daily_df.filter("FlightDate > '2024-03-01'").drop("FlightDate")
    ) == [
        ("A", 9, 9, 0, 0.1, pytest.approx(9), True),
        ("B", 1, 0, 1, None, None, False),
        ("B", 1, 0, 1, 0.1, pytest.approx(3), False),
    ]


def test_route_changes_only_consider_months_in_feed(spark):
    legs = [
        make_leg("AAA", "BBB", on=f"2024-{month}-15")
        for month in ("01", "02", "05", "07")
    ]
    legs += [
        make_leg("BBB", "AAA", on="2024-02-01"),
        make_leg("AAA", "BBB", on="1970-01-01"),
    ]
    other_legs = [
        make_leg("AAA", "CCC", on=day, UniqueCarrier="X2")
        for day in ("2024-03-01", "2099-01-01")
    ]
    changes_df = schedule.route_changes(
        make_clean_flights(spark, *legs, *other_legs)
    ).filter("Carrier = 'Q7'")
    assert collect_sorted_rows(changes_df.drop("Carrier")) == [
        (date(1970, 1, 1), 1, 1, 0, 0, True),
        (date(2024, 1, 1), 1, 1, 0, 0, False),
        (date(2024, 2, 1), 2, 1, 0, 0, False),
        (date(2024, 3, 1), 0, 0, 0, 2, False),
        (date(2024, 5, 1), 1, 0, 1, 0, False),
        (date(2024, 7, 1), 1, 0, 0, 0, False),
    ]


def test_connecting_legs_with_same_flight_number_form_one_trip(spark):
    legs = [
        make_leg("AAA", "BBB", "06:00", DepDelay="3"),
        make_leg("BBB", "CCC", "08:00", TailNum="T2"),
        make_leg("CCC", "DDD", "10:00", TailNum="T2", Distance=None, ArrDelay=None),
        make_leg("EEE", "AAA", "12:00"),
        make_leg("DDD", "FFF", "14:00", FlightNum=2),
    ]
    trips_df = schedule.multi_stop_trips(make_clean_flights(spark, *legs)).drop(
        "FlightDate", "Carrier"
    )
    assert collect_sorted_rows(trips_df) == [
        (1, datetime(2024, 3, 1, 6), "AAA", "DDD", 3, 1, 600, 3, None)
    ]


def test_schedule_padding_measures_delay_recovered_en_route(spark):
    delays = [("30", "20"), ("0", "-12"), ("5", "9"), ("NA", "500")]
    rows = [
        report(FlightNum=n, DepDelay=dep_delay, ArrDelay=arr_delay)
        for n, (dep_delay, arr_delay) in enumerate(delays)
    ]
    assert collect_sorted_rows(
        schedule.schedule_padding(make_clean_flights(spark, *rows))
    ) == [("Q7", "AAA", "BBB", 3, 60.0, -10.0, 2 / 3)]


def test_single_outlier_carrier_code_does_not_end_operator_period(spark):
    carriers_by_day = {
        1: ["Q7"],
        2: ["Q7", "K9", "Q7"],
        9: ["Q7", None],
        10: ["X2"],
        11: ["Q7", "X2"],
    }
    rows = [
        report(f"2024-03-{day:02d}", UniqueCarrier=carrier, FlightNum=number)
        for day, carriers in carriers_by_day.items()
        for number, carrier in enumerate(carriers)
    ]
    periods_df = fleet.aircraft_operator_history(make_clean_flights(spark, *rows))
    assert collect_sorted_rows(
        periods_df,
        "spell",
        "Carrier",
        F.day("first_date"),
        F.day("last_date"),
        "active_days",
        "flights",
    ) == [
        (1, "Q7", 1, 9, 3, 5),
        (2, "X2", 10, 10, 1, 1),
        (3, "Q7", 11, 11, 1, 2),
    ]


def test_ground_time_handles_extreme_dates(spark):
    days = 100_000_000
    outlier_rows = [
        report(Year_Month_Day_Micros=sign * days * DAY_MICROS) for sign in (-1, 1)
    ]
    turnarounds_df = rotations.aircraft_turnarounds(
        make_clean_flights(spark, *outlier_rows)
    )
    assert collect_sorted_rows(turnarounds_df, "planned_ground_minutes") == [
        (None,),
        (2 * days * 24 * 60 - 60,),
    ]


def test_parked_aircraft_carry_over_from_day_to_day(spark):
    schedule_by_tail = {
        "T1": ("08:00", "2024-03-03", "09:00"),
        "T2": ("09:00", "2024-03-01", "12:00"),
    }
    schedule_by_tail["T3"] = ("11:00", "2024-03-02", "00:00")
    legs = []
    for number, (
        tail,
        (inbound_dep_time, outbound_date, outbound_dep_time),
    ) in enumerate(schedule_by_tail.items()):
        legs.append(
            make_leg("AAA", "HUB", inbound_dep_time, TailNum=tail, FlightNum=number)
        )
        legs.append(
            make_leg(
                "HUB",
                "AAA",
                outbound_dep_time,
                outbound_date,
                TailNum=tail,
                FlightNum=number,
            )
        )
    parked_df = rotations.aircraft_on_ground(make_clean_flights(spark, *legs))
    assert collect_sorted_rows(
        parked_df, "airport", F.day("day"), "peak_aircraft", "overnight_aircraft"
    ) == [
        ("HUB", 1, 2, 2),
        ("HUB", 2, 1, 1),
        ("HUB", 3, 1, 0),
    ]


def test_parked_aircraft_are_counted_only_on_dates_in_feed(spark):
    legs = [
        make_leg("AAA", "HUB"),
        make_leg("HUB", "AAA", on="2024-03-05"),
        make_leg("AAA", "HUB", on="2099-01-01"),
    ]
    other_legs = [
        make_leg("CCC", "DDD", on=f"2024-03-0{day}", TailNum=f"T{day}")
        for day in (2, 4, 7)
    ]
    assert collect_sorted_rows(
        rotations.aircraft_on_ground(make_clean_flights(spark, *legs, *other_legs))
    ) == [
        *[
            ("AAA", date(2024, 3, 5), 1, 1),
            ("AAA", date(2024, 3, 7), 1, 1),
            ("AAA", date(2099, 1, 1), 1, 0),
        ],
        *[("HUB", date(2024, 3, day), 1, 1) for day in (1, 2, 4)],
        ("HUB", date(2024, 3, 5), 1, 0),
    ]


def test_position_audit_detects_bad_coordinates_from_reported_distances(spark):
    # Along a meridian, one degree of latitude is about 69 miles.
    true_latitudes = {code: 40 + index for index, code in enumerate("ABCDEFGH")}
    coordinates = {
        code: (latitude, -100.0) for code, latitude in true_latitudes.items()
    }
    coordinates |= {"F": (-100.0, 45.0), "G": (0.0, 0.0), "H": (float("nan"), None)}
    airport_rows = [
        {"iata": code, "lat": latitude, "long": longitude}
        for code, (latitude, longitude) in coordinates.items()
    ]
    airports_df = clean_airports(frame(spark, "raw_airports", airport_rows))
    pairs = permutations(true_latitudes.items(), 2)
    legs = [
        make_leg(origin, dest, Distance=69 * abs(origin_lat - dest_lat))
        for (origin, origin_lat), (dest, dest_lat) in pairs
    ]
    flights_df = make_clean_flights(spark, *legs)
    verdicts = dict(
        collect_sorted_rows(
            health.airport_position_audit(flights_df, airports_df), "iata", "verdict"
        )
    )
    assert verdicts == dict.fromkeys("ABCDE", "confirmed") | {
        "F": "swapped",
        "G": "contradicted",
        "H": "no_position",
    }


def test_null_expectation_result_counts_as_failure(spark):
    df = spark.createDataFrame([(1,), (0,), (None,)], "n int")
    failures_df = health.count_failures(df, "numbers", {"positive": F.col("n") > 0})
    assert collect_sorted_rows(failures_df) == [("numbers", "positive", 3, 2)]


def test_cube_rollup_computes_exact_median_across_months(spark):
    delays_by_date = {"2024-01-05": ["0", "0", "9"], "2024-02-05": ["100"]}
    rows = [
        report(day, FlightNum=n, DepDelay=delay)
        for day, delays in delays_by_date.items()
        for n, delay in enumerate(delays)
    ]
    histograms_df = cube.delay_cube(make_clean_flights(spark, *rows))
    assert collect_sorted_rows(
        cube.roll_up(histograms_df, ["Carrier"]), "flights", "median_dep_delay"
    ) == [(4, 4.5)]
    with pytest.raises(ValueError, match="cannot group by"):
        cube.roll_up(histograms_df, ["TailNum"])


def test_status_history_has_no_gaps_or_overlaps(spark):
    departed = make_message(9, "2024-03-01 08:00", ArrTime=None)
    arrived = make_message(2, "2024-03-01 09:00")
    messages = [
        arrived,
        arrived,
        departed,
        make_message(3, "2024-03-01 09:00"),
        make_message(4, None),
    ]
    history_df = history.status_history(
        get_valid_messages(frame(spark, "raw_flight_updates", messages))
    )
    assert collect_sorted_rows(
        history_df, "update_id", "status", F.hour("valid_from"), F.hour("valid_to")
    ) == [
        (2, "arrived", 9, 9),
        (3, "arrived", 9, None),
        (9, "departed", 8, 9),
    ]
