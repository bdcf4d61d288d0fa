"""Test the cleaning rules against hand-computed expected results."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from airledger.cleaning.airports import clean_airports
from airledger.cleaning.carriers import clean_carriers
from airledger.cleaning.enrich import Dimensions, enrich_flights
from airledger.cleaning.flights import (
    clean_flights,
    consolidate_feeds,
    rejected_reports,
    standardize_flights,
)
from airledger.cleaning.planes import clean_planes
from airledger.cleaning.repair import (
    backfill_missing_delays,
    recover_tails,
    repair_overnight_times,
)
from airledger.operators.columns import SchemaError, rename_aliases
from airledger.schema import AUDIT_COLUMN, FLIGHT_COLUMNS
from airledger.sources.raw import read_raw
from tests.checks import assert_same_rows, collect_sorted_rows, settings, run_statement
from tests.tables import clock_micros, date_micros, frame, report


def make_main_feed(spark, *rows):
    return frame(spark, "raw_flights", rows)


def test_standardizes_legacy_feed(spark):
    valid_row = report(
        "1987-10-13",
        "14:45",
        Carrier="q7",
        Origin=" AAA ",
        DepTime=clock_micros("14:55"),
        ArrDelay=5,
    )
    (row,) = standardize_flights(
        frame(spark, "raw_flights_legacy", [valid_row, valid_row | {"TailNum": None}])
    ).collect()
    assert (row.Carrier, row.Origin, row.FlightDate) == (
        "Q7",
        "AAA",
        date(1987, 10, 13),
    )
    assert (row.Year, row.Month, row.DayOfMonth, row.DayOfWeek) == (1987, 10, 13, 3)
    assert (row.ScheduledDepTime, row.ScheduledArrTime) == (
        datetime(1987, 10, 13, 14, 45),
        None,
    )
    assert (row.DepDelay, row.ArrDelay) == (10, 5)


def test_computed_delays_are_truncated_and_ignore_midnight_rollover(spark):
    past_midnight = report(leaves="23:50", DepTime=clock_micros("00:10"))
    raw_df = make_main_feed(
        spark, past_midnight, report(FlightNum=2, DepTime=clock_micros("07:59:30"))
    )
    assert collect_sorted_rows(
        clean_flights(raw_df.drop("DepDelay")), "FlightNumber", "DepDelay"
    ) == [(1, -1420), (2, 0)]


def test_delay_source_is_chosen_per_table(spark):
    raw_df = make_main_feed(
        spark, report(DepDelay="NA", DepTime=clock_micros("08:05"))
    ).withColumn("DEP_DELAY", F.lit("9.00"))
    feeds = [raw_df, raw_df.drop("DepDelay"), raw_df.drop("DepDelay", "DEP_DELAY")]
    assert [standardize_flights(feed).first().DepDelay for feed in feeds] == [
        None,
        9,
        5,
    ]


@pytest.mark.parametrize("name", ["FL_DATE", "FlightDate", "Year", "date.of `flight`"])
def test_first_column_is_used_as_date_regardless_of_name(spark, name):
    raw_df = make_main_feed(spark, report())
    assert collect_sorted_rows(
        clean_flights(raw_df.toDF(name, *raw_df.columns[1:])), "FlightDate"
    ) == [(date(2024, 3, 1),)]


def test_date_column_can_be_overridden(spark):
    raw_df = make_main_feed(spark, report()).withColumn(
        "true_date", F.lit(date_micros("2020-01-02"))
    )
    assert clean_flights(raw_df, date_column="true_date").first().FlightDate == date(
        2020, 1, 2
    )


def test_column_names_are_case_insensitive(spark):
    raw_df = make_main_feed(spark, report(DepDelay="4"))
    cleaned_df = clean_flights(raw_df.toDF(*map(str.lower, raw_df.columns)))
    assert cleaned_df.columns == [*FLIGHT_COLUMNS, AUDIT_COLUMN]
    assert collect_sorted_rows(cleaned_df, *FLIGHT_COLUMNS) == collect_sorted_rows(
        clean_flights(raw_df), *FLIGHT_COLUMNS
    )


def test_schema_error_lists_all_missing_flight_columns(spark):
    with pytest.raises(SchemaError, match="UniqueCarrier or Carrier.*TailNum.*Dest"):
        clean_flights(make_main_feed(spark).drop("UniqueCarrier", "TailNum", "Dest"))


def test_missing_date_column_raises_schema_error(spark):
    with pytest.raises(SchemaError, match="missing date column"):
        clean_flights(make_main_feed(spark).drop("Year_Month_Day_Micros"))


def test_missing_scheduled_departure_column_rejects_all_rows(spark):
    raw_df = make_main_feed(spark, report()).drop("CRSDepTime")
    assert clean_flights(raw_df).isEmpty()
    assert collect_sorted_rows(rejected_reports(raw_df), "reason") == [
        ("no_scheduled_departure",)
    ]


def test_deduplication_keeps_entire_first_row_in_sort_order(spark):
    raw_df = make_main_feed(
        spark,
        report(UniqueCarrier=None, TailNum="T2", DepDelay="1"),
        report(UniqueCarrier=None, TailNum=" t1", DepDelay="9"),
        report(UniqueCarrier="", Distance=5, DepDelay="2"),
        report(UniqueCarrier=" ", Distance=None, DepDelay="8"),
    )
    assert collect_sorted_rows(
        clean_flights(raw_df), "Carrier", "TailNum", "DepDelay"
    ) == [(None, "T1", 9), ("", "T1", 8)]


@pytest.mark.parametrize(
    "zone, ansi, partitions", [("UTC", "false", 1), ("Europe/Paris", "true", 13)]
)
def test_clean_flights_is_independent_of_session_config_and_row_order(
    spark, awkward_dir, zone, ansi, partitions
):
    with settings(
        spark, {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    ):
        raw_df = read_raw(spark, awkward_dir, "raw_flights")
        assert_same_rows(
            clean_flights(raw_df.union(raw_df).repartition(partitions)),
            run_statement("clean_flights", awkward_dir),
        )


def test_audit_timestamp_is_constant_and_can_be_overridden(spark):
    raw_df = make_main_feed(spark, *[report(FlightNum=number) for number in range(20)])
    ((timestamp,),) = set(collect_sorted_rows(clean_flights(raw_df), AUDIT_COLUMN))
    assert abs((datetime.now() - timestamp).total_seconds()) < 600
    overridden_df = clean_flights(raw_df, ingested_at=datetime(1970, 1, 2))
    assert set(collect_sorted_rows(overridden_df, F.unix_seconds(AUDIT_COLUMN))) == {
        (86_400,)
    }


def test_consolidation_takes_each_row_from_a_single_feed(spark):
    legacy_df = frame(
        spark, "raw_flights_legacy", [report(Carrier="Q7", TailNum="T9", ArrDelay=None)]
    )
    merged_df = consolidate_feeds(
        {"old": legacy_df, "new": make_main_feed(spark, report(), report(FlightNum=2))}
    )
    assert collect_sorted_rows(
        merged_df, "TailNum", "Distance", "feed", "feed_count"
    ) == [
        ("T1", 300, "new", 1),
        ("T9", None, "old", 2),
    ]


def test_overnight_times_are_shifted_to_correct_date(spark):
    times = {
        "DepTime": clock_micros("00:10"),
        "CRSArrTime": clock_micros("01:00"),
        "ArrTime": clock_micros("01:20"),
    }
    raw_df = make_main_feed(
        spark,
        report(leaves="23:50", DepDelay=None, ArrDelay=None, **times),
        report(leaves="23:50", FlightNum=2, DepDelay="1460", ArrDelay=None, **times),
        report(
            leaves="00:05",
            FlightNum=3,
            DepTime=clock_micros("23:58"),
            DepDelay="-7",
            ArrTime=None,
            ArrDelay=None,
        ),
    )
    flights_df = clean_flights(raw_df)
    assert collect_sorted_rows(
        repair_overnight_times(flights_df),
        "FlightNumber",
        "ActualDepTime",
        "ActualArrTime",
    ) == [
        (1, datetime(2024, 3, 2, 0, 10), datetime(2024, 3, 2, 1, 20)),
        (2, datetime(2024, 3, 3, 0, 10), datetime(2024, 3, 3, 1, 20)),
        (3, datetime(2024, 2, 29, 23, 58), None),
    ]
    assert collect_sorted_rows(
        backfill_missing_delays(flights_df),
        "FlightNumber",
        "DepDelay",
        "dep_source",
        "arr_source",
    ) == [
        (1, 20, "computed", "computed"),
        (2, 1460, "reported", "computed"),
        (3, -7, "reported", "missing"),
    ]


def test_recovers_tail_number_only_when_other_feeds_agree(spark):
    unknown_tail_rows = [
        report(FlightNum=number, TailNum=" unknow", DepDelay="7")
        for number in (1, 2, 3, 4)
    ]
    raw_df = make_main_feed(
        spark,
        *unknown_tail_rows,
        report(FlightNum=3),
        report(FlightNum=5, CRSDepTime=None, TailNum=None),
    )
    feed_a_df = make_main_feed(
        spark, *[report(FlightNum=number, TailNum="T8") for number in (1, 2, 3, 5)]
    )
    feed_b_df = make_main_feed(
        spark, report(FlightNum=1, TailNum="t8 "), report(FlightNum=2, TailNum="T9")
    )
    assert collect_sorted_rows(
        recover_tails(raw_df, [feed_a_df, feed_b_df]),
        "FlightNumber",
        "TailNum",
        "DepDelay",
    ) == [(1, "T8", 7)]


@pytest.mark.parametrize(
    "code, name",
    [
        ("Code", "Description"),
        ("CARRIER", "CARRIER_NAME"),
        ("carrier", "name"),
        ("CarrierCode", "CarrierName"),
        ("carrier_code", "Carrier_Name"),
    ],
)
def test_clean_carriers_keeps_longest_name_for_each_source_schema(spark, code, name):
    rows = [
        ("Q7", "Quill"),
        ("Q7*", "Quoin Air"),
        ("Q7", "Quill Air"),
        ("Q7", None),
        ("X2", "N/A"),
        ("Z", "Too Short"),
    ]
    cleaned_df = clean_carriers(spark.createDataFrame(rows, [code, name]))
    assert cleaned_df.columns == ["carrier_code", "carrier_name", AUDIT_COLUMN]
    assert collect_sorted_rows(cleaned_df.drop(AUDIT_COLUMN)) == [
        ("Q7", "Quill Air"),
        ("X2", None),
    ]


def test_missing_carrier_columns_default_to_null(spark):
    assert collect_sorted_rows(
        clean_carriers(spark.createDataFrame([("Q7",)], ["Code"])), "carrier_name"
    ) == [(None,)]
    assert clean_carriers(spark.createDataFrame([("Quill Air",)], ["name"])).isEmpty()


def test_resolves_multiple_aliases_of_one_column(spark):
    df = spark.createDataFrame([("second", 1, None)], "b string, other int, a string")
    assert rename_aliases(df, {"x": ["a", "b"]}).first().asDict() == {
        "other": 1,
        "x": None,
    }
    assert rename_aliases(df, {"x": ["a", "b"]}, coalesce=True).first().x == "second"
    with pytest.raises(SchemaError, match="differ only by case"):
        rename_aliases(df.toDF("A", "other", "a"), {"x": ["a"]})


def test_clean_planes_drops_rows_with_invalid_manufacture_year(spark):
    years = [None, "NA", "0", "1899", "1900", "1999.7", "2020", "2021"]
    rows = [{"tailnum": " t1", "year": year} for year in years]
    raw_df = frame(spark, "raw_planes", [*rows, {"tailnum": " ", "year": "2000"}])
    assert collect_sorted_rows(
        clean_planes(raw_df, as_of=date(2020, 1, 1)), "YearManufactured"
    ) == [(1900,), (1999,), (2020,)]
    no_year_df = clean_planes(raw_df.select("tailnum", "model"))
    assert (no_year_df.columns, no_year_df.count()) == (
        ["TailNum", "Model", AUDIT_COLUMN],
        len(years),
    )
    with pytest.raises(SchemaError, match="tailnum"):
        clean_planes(raw_df.drop("tailnum"))


def test_clean_airports_requires_non_null_code_and_all_columns(spark):
    raw_df = frame(
        spark, "raw_airports", [{"iata": code} for code in (None, "", " a", " a")]
    )
    assert collect_sorted_rows(clean_airports(raw_df), "iata") == [
        ("",),
        (" A",),
        (" A",),
    ]
    with pytest.raises(SchemaError, match="state.*long"):
        clean_airports(raw_df.drop("state", "long"))


def test_duplicate_dimension_keys_fan_out_flights_unless_deduplicated(spark):
    dimensions = Dimensions(
        clean_airports(
            frame(
                spark,
                "raw_airports",
                [{"iata": "aaa ", "airport": name} for name in (None, "Alder")],
            )
        ),
        clean_carriers(frame(spark, "raw_carriers", [])),
        clean_planes(frame(spark, "raw_planes", [{"tailnum": "T1"}]).select("tailnum")),
    )
    flights_df = standardize_flights(
        make_main_feed(spark, report(Dest="AAA"), report(Origin=None))
    )
    enriched_df = enrich_flights(flights_df, dimensions)
    assert enriched_df.count() == 4 + 1
    assert not {"Year", "Month", "DayOfMonth", "DayOfWeek"} & set(enriched_df.columns)
    no_fanout_df = enrich_flights(flights_df, dimensions.as_objects())
    assert collect_sorted_rows(
        no_fanout_df, "Origin", "OriginAirportName", "PlaneModel"
    ) == [(None, None, None), ("AAA", "Alder", None)]
