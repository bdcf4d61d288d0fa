"""Tests for how much data jobs shuffle, sort and write, using synthetic flights."""

import re
from contextlib import contextmanager
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from airledger.analytics import rotations, timetables, travellers
from airledger.cleaning.flights import clean_flights
from airledger.operators.joins import split_by_keys
from airledger.operators.sizing import BROADCAST_LIMIT_SETTING
from airledger.plans.catalog import JOBS
from airledger.plans.layers import Layers
from airledger.schema import RAW_SCHEMAS
from airledger.sources.csv_lines import validate_files
from airledger.sources.datasets import BY_MONTH, Dataset
from tests.checks import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    run_statement,
)
from tests.tables import frame, report, write_tables


@contextmanager
def plans_of_writes(name):
    """Capture the physical plan of every Parquet write whose path contains ``name``."""
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path, **options):
        if name in path:
            plans.append(get_physical_plan(writer._df))
        original_write(writer, path, **options)

    with mock.patch.object(DataFrameWriter, "parquet", write_spy):
        yield plans


def flight_shuffles(plan):
    return len(
        re.findall(
            r"Exchange \w+partitioning\([^\n]*(?:FlightDate|Year|flight_id)#", plan
        )
    )


def shuffles_per_write(spark, data_dir, job, dataset):
    with plans_of_writes(f"/{dataset}/") as plans:
        assert_same_rows(JOBS[job](spark, data_dir), run_statement(job, data_dir))
    return list(map(flight_shuffles, plans))


@pytest.mark.parametrize("max_tile_flights", [travellers.MAX_TILE_FLIGHTS, 40])
def test_rebooking_does_not_join_or_shuffle_on_connecting_airport(
    spark, awkward_dir, max_tile_flights
):
    with mock.patch.object(timetables, "_STOPS_AT_ONCE", 3):
        result_df = travellers.rebook_cancelled_flights(
            Layers(spark, awkward_dir).flights(), 40, max_tile_flights
        )
    assert not re.search(r"(Join|Exchange)[^\n]*via#", get_physical_plan(result_df))
    assert_same_rows(result_df, run_statement("rebook_cancelled_flights", awkward_dir))


def test_transfer_events_are_sorted_once_and_can_span_arrow_batches(spark, awkward_dir):
    result_df = travellers.missed_connections(Layers(spark, awkward_dir).flights())
    assert len(re.findall(r"Sort \[[^\n]*block#", get_physical_plan(result_df))) == 1
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(result_df, run_statement("missed_connections", awkward_dir))


def test_monthly_flights_are_shuffled_once(spark, awkward_dir):
    assert shuffles_per_write(
        spark, awkward_dir, "publish_flights_by_month", "flights_by_month"
    ) == [1]


def test_skewed_flight_is_partially_deduplicated_before_date_shuffle(spark):
    duplicates_df = (
        frame(spark, "raw_flights", [report(TailNum="T2")])
        .crossJoin(spark.range(30_000))
        .drop("id")
    )
    raw_df = duplicates_df.union(
        frame(spark, "raw_flights", [report(), report(FlightNum=2, TailNum="T3")])
    )
    flights_df = clean_flights(raw_df, by_date=True)
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
        get_physical_plan(flights_df),
    )
    assert collect_sorted_rows(flights_df, "FlightNumber", "TailNum") == [
        (1, "T1"),
        (2, "T3"),
    ]


def test_partitioned_write_uses_concurrent_writers_to_avoid_sort(spark, tmp_path):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = DataFrameWriter.parquet
    writer_limits = []
    original_limit = spark.conf.get(conf_key)
    df = spark.range(2000, numPartitions=1).selectExpr(
        "id", "date_from_unix_date(int(id * 31 % 2000)) AS FlightDate"
    )

    def write_spy(*args, **options):
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_write(*args, **options)

    with mock.patch.object(DataFrameWriter, "parquet", write_spy):
        dataset = Dataset(spark, tmp_path, BY_MONTH).publish(df, regroup=False)
    assert writer_limits[0] > 12 and spark.conf.get(conf_key) == original_limit
    assert (
        collect_sorted_rows(dataset.read()) == collect_sorted_rows(df)
        and len(dataset.periods()) > writer_limits[0]
    )


def test_medallion_build_shuffles_full_flight_rows_once(spark, awkward_dir):
    assert shuffles_per_write(
        spark, awkward_dir, "medallion_build", "clean_flights"
    ) == [1]


def test_links_are_sorted_within_partitions_without_shuffle(
    spark, awkward_dir, tmp_path
):
    with plans_of_writes("/object_links/") as plans:
        JOBS["publish_object_links"](spark, awkward_dir, tmp_path)
    assert list(map(flight_shuffles, plans)) == [0]
    files = tmp_path.glob("object_links/Year=*/*/*/*.parquet")
    keys_per_file = [
        pq.ParquetFile(path).read(["object_key"])["object_key"].to_pylist()
        for path in files
    ]
    assert keys_per_file and all(keys == sorted(keys) for keys in keys_per_file)


def test_traversal_publishes_flights_with_one_shuffle(spark, awkward_dir):
    assert shuffles_per_write(
        spark, awkward_dir, "traverse_stored_links", "flight_objects"
    ) == [1]


def write_fleet_tables(data_dir, unlisted):
    """Write 600 registered aircraft, with flights for half of them and for ``unlisted`` unregistered aircraft."""
    tail_numbers = [
        *(f"T{number}" for number in range(300)),
        *(f"U{number}" for number in range(unlisted)),
    ]
    return write_tables(
        data_dir,
        raw_flights=[
            report(FlightNum=number, TailNum=tail_number, Dest="V1X")
            for number, tail_number in enumerate(tail_numbers * 2)
        ],
        raw_planes=[{"tailnum": f"T{number}", "year": "2000"} for number in range(600)],
        raw_airports=[{"iata": "V1X"}],
    )


def test_links_are_not_shuffled_when_aircraft_registry_exceeds_broadcast_limit(
    spark, tmp_path
):
    data_dir = write_fleet_tables(tmp_path, unlisted=5)
    with settings(spark, {BROADCAST_LIMIT_SETTING: "2000"}), plans_of_writes(
        "/object_links/"
    ) as plans:
        with plans_of_writes("/unlisted-") as lookup_plans:
            reachable_df = JOBS["traverse_stored_links"](spark, data_dir)
    assert len(plans) == 1 and not re.search(r"Exchange \w+partitioning", plans[0])
    assert lookup_plans and not any("stack(" in plan for plan in lookup_plans)
    assert reachable_df.filter("hop = 1").count() == 300
    assert_same_rows(reachable_df, run_statement("traverse_stored_links", data_dir))


def test_links_are_prefiltered_when_unregistered_aircraft_also_exceed_broadcast_limit(
    spark, tmp_path
):
    data_dir = write_fleet_tables(tmp_path / "data", unlisted=300)
    with settings(spark, {BROADCAST_LIMIT_SETTING: "2000"}), plans_of_writes(
        "/object_links/"
    ) as plans:
        JOBS["publish_object_links"](spark, data_dir, tmp_path)
    assert re.search(r"BroadcastHashJoin[^\n]*_word[^\n]*LeftAnti", plans[0])
    links_df = (
        Dataset(spark, tmp_path / "object_links").read().filter("link = 'aircraft'")
    )
    assert sorted(collect_sorted_rows(links_df, "object_key")) == sorted(
        [(f"T{number}",) for number in range(300)] * 2
    )


@pytest.mark.parametrize("flights", [50_000, 200_000])
def test_date_range_partition_size_stays_bounded_as_input_grows(spark, flights):
    numbers_df = spark.range(flights, numPartitions=4).toDF("number")
    copies_df = numbers_df.crossJoin(
        frame(spark, "raw_flights", [report()]).hint("broadcast")
    )
    raw_df = copies_df.withColumn("FlightNum", copies_df.number).drop("number")
    with mock.patch("airledger.cleaning.flights.RANGE_RECORDS", 10_000, create=True):
        with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            partition_ids_df = clean_flights(raw_df, by_date=True).selectExpr(
                "spark_partition_id() AS task"
            )
            partition_sizes = [
                size for _, size in partition_ids_df.groupBy("task").count().collect()
            ]
    assert sum(partition_sizes) == flights and max(partition_sizes) < 20_000


def test_split_by_keys_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr(
        "nullif(id, 0) AS k", "nullif(string(id % 3), '0') AS code"
    )
    keys_df = df.filter("k IS NULL OR k % 20 = 0").selectExpr("int(k) AS k", "code")
    with settings(spark, {BROADCAST_LIMIT_SETTING: "40000"}):
        candidates, unmatched = (
            set(collect_sorted_rows(split_df))
            for split_df in split_by_keys(df, keys_df)
        )
    assert set(collect_sorted_rows(keys_df)) <= candidates and len(candidates) < 1500
    assert not candidates & unmatched and len(candidates | unmatched) == 20_000


def test_large_upsert_does_not_shuffle_unaffected_flights(spark, awkward_dir):
    job = "upsert_flight_updates"
    with settings(spark, {BROADCAST_LIMIT_SETTING: "2000"}), plans_of_writes(
        "/current_flights/"
    ) as plans:
        assert_same_rows(JOBS[job](spark, awkward_dir), run_statement(job, awkward_dir))
    assert flight_shuffles(plans[0]) == 1
    passthrough_plan = re.search(r"\n   \+- .*?FileScan", plans[1], re.DOTALL)[0]
    assert (
        re.search("BroadcastHashJoin.*_word.*LeftAnti", passthrough_plan)
        and "Exchange" not in passthrough_plan
    )


def test_link_refresh_compares_only_updated_flights(spark, awkward_dir):
    job = "refresh_object_links"
    with settings(spark, {BROADCAST_LIMIT_SETTING: "4000"}), plans_of_writes(
        "/link-changes-"
    ) as plans:
        assert shuffles_per_write(spark, awkward_dir, job, "object_links") == [0, 0]
    assert re.search(r"BroadcastHashJoin[^\n]*flight_id[^\n]*LeftSemi", plans[0])


def test_refreshed_months_are_shuffled_once(spark, awkward_dir):
    assert shuffles_per_write(
        spark, awkward_dir, "refresh_enriched_months", "flights_by_month"
    ) == [1, 1]


def test_micro_batch_is_shuffled_once(spark, awkward_dir):
    assert shuffles_per_write(
        spark, awkward_dir, "stream_flights_enriched", "live_flights_enriched"
    ) == [1]


def test_rebuilt_months_are_shuffled_once(spark, awkward_dir):
    assert shuffles_per_write(
        spark, awkward_dir, "rebuild_enriched_months", "flights_by_month"
    ) == [1, 1]


def test_skewed_tail_number_does_not_recompute_flight_cleaning(spark, awkward_dir):
    layers = Layers(spark, awkward_dir)
    with plans_of_writes("/") as plans:
        result_df = rotations.aircraft_turnarounds(
            layers.flights(), 30, layers.tail_census()
        )
    assert (
        sum(
            "WindowGroupLimit" in plan
            for plan in [*plans, get_physical_plan(result_df)]
        )
        == 1
    )


def test_ground_movements_are_shuffled_once_by_hour(spark, awkward_dir):
    with plans_of_writes("/stands-") as plans:
        assert_same_rows(
            JOBS["aircraft_on_ground"](spark, awkward_dir),
            run_statement("aircraft_on_ground", awkward_dir),
        )
    assert re.findall(
        r"Exchange hashpartitioning\(airport#\d+, ([a-z]+)", plans[0]
    ) == ["day", "hour"]


def test_csv_validation_codegen_fits_jit_method_size_limit(spark, tmp_path, capsys):
    schema = RAW_SCHEMAS["raw_flights"]
    (tmp_path / "flights.csv").write_text(",".join(schema) + "\n")
    validate_files(spark, str(tmp_path / "flights.csv"), schema).explain("codegen")
    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )
