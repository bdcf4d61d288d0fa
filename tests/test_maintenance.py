"""Tests for builds, upserts and refreshes: stored output, incremental rewrites and failure recovery."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest

from airledger.cleaning.carriers import merge_carrier_dumps
from airledger.cleaning.enrich import Dimensions, enrich_flights
from airledger.maintenance import medallion, updates
from airledger.operators.columns import SchemaError
from airledger.plans import clean, enriched, explore, live, reports
from airledger.plans.catalog import JOBS
from airledger.plans.clean import CARRIER_DUMPS
from airledger.plans.layers import WITH_UPDATES_SETTING, Layers
from airledger.schema import AUDIT_COLUMN
from airledger.sources.datasets import BY_MONTH, Dataset
from tests import awkward
from tests.checks import (
    NO_BROADCASTS,
    assert_same_rows,
    collect_sorted_rows,
    settings,
    run_statement,
)
from tests.stops import stopped_before_publishing
from tests.tables import (
    make_arrow_table,
    append_raw_file,
    make_message,
    report,
    write_tables,
)


def get_built_versions(spark, output_dir):
    return {
        name: Dataset(spark, output_dir / name).version() for name in medallion.KEYS
    }


def files_by_period(dataset):
    return {
        period: tuple(dataset.read([period]).inputFiles())
        for period in dataset.periods()
    }


def test_resumed_build_skips_completed_datasets(spark, awkward_dir, tmp_path):
    with stopped_before_publishing("clean_flights"):
        enriched.medallion_build(spark, awkward_dir, tmp_path)
    completed = {
        name: version
        for name, version in get_built_versions(spark, tmp_path).items()
        if version
    }
    assert set(completed) == {"clean_airports", "clean_carriers", "clean_planes"}

    assert_same_rows(
        enriched.medallion_build(spark, awkward_dir, tmp_path),
        run_statement("medallion_build", awkward_dir),
    )
    assert completed.items() <= get_built_versions(spark, tmp_path).items()
    for name in medallion.KEYS:
        assert_same_rows(
            Dataset(spark, tmp_path / name).read(), run_statement(name, awkward_dir)
        )


def test_changed_input_rebuilds_only_downstream_datasets(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", raw_flights=[report()])
    output_dir = tmp_path / "out"
    enriched.medallion_build(spark, data_dir, output_dir)
    before = get_built_versions(spark, output_dir)
    enriched.medallion_build(spark, data_dir, output_dir)
    assert get_built_versions(spark, output_dir) == before

    carriers = make_arrow_table(
        "raw_carriers", [{"Code": "Q7", "Description": "Quill"}]
    )
    pq.write_table(carriers, f"{data_dir}/raw_carriers.parquet")
    enriched.medallion_build(spark, data_dir, output_dir)
    rebuilt = {
        name
        for name, version in get_built_versions(spark, output_dir).items()
        if version != before[name]
    }
    assert rebuilt == {"clean_carriers", "flights_enriched"}
    assert (
        Dataset(spark, output_dir / "flights_enriched").read().first().CarrierName
        == "Quill"
    )


def test_build_validates_all_input_schemas_before_writing(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    pq.write_table(
        make_arrow_table("raw_planes", []).drop_columns("tailnum"),
        f"{data_dir}/raw_planes.parquet",
    )
    with pytest.raises(SchemaError, match="tailnum"):
        enriched.medallion_build(spark, data_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


@pytest.fixture(scope="module")
def built_dir(spark, awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("built")
    enriched.medallion_build(spark, awkward_dir, output_dir)
    return output_dir


@pytest.mark.parametrize(
    "name",
    [
        "flights_enriched",
        "carrier_market_share",
        "dashboard_filter",
        "dashboard_drilldown",
        "delay_outliers",
        "aircraft_turnarounds",
    ],
)
def test_jobs_run_on_built_datasets_without_raw_tables(
    spark, awkward_dir, built_dir, name
):
    assert_same_rows(JOBS[name](spark, built_dir), run_statement(name, awkward_dir))


def message_batches(tmp_path):
    """Randomly split the edge-case update messages into two batches and return a data directory for each."""
    tables = awkward.generate_tables()
    messages = tables["raw_flight_updates"]
    random.Random(5).shuffle(messages)
    batches = [tables | {"raw_flight_updates": messages[i::2]} for i in range(2)]
    return [
        write_tables(tmp_path / f"batch{i}", **batch) for i, batch in enumerate(batches)
    ]


def test_upserts_are_idempotent_and_independent_of_batching(
    spark, awkward_dir, tmp_path
):
    first_dir, second_dir = message_batches(tmp_path)
    enriched.upsert_flight_updates(spark, first_dir, tmp_path / "out")
    with stopped_before_publishing("current_flights"):
        enriched.upsert_flight_updates(spark, second_dir, tmp_path / "out")
    for batch_dir in (second_dir, first_dir):
        result_df = enriched.upsert_flight_updates(spark, batch_dir, tmp_path / "out")
    assert_same_rows(result_df, run_statement("upsert_flight_updates", awkward_dir))


def test_reports_include_updates_when_enabled_and_rebuild_preserves_updates(
    spark, tmp_path
):
    def collect_delay_stats(with_updates):
        with settings(spark, {WITH_UPDATES_SETTING: str(with_updates)}):
            return collect_sorted_rows(
                reports.median_delay_by_carrier(spark, output_dir),
                "flights",
                "median_dep_delay",
            )

    output_dir = tmp_path / "built"
    correction = make_message(1, None, DepDelay="30")
    first_dir = write_tables(
        tmp_path / "first", raw_flights=[report()], raw_flight_updates=[correction]
    )
    enriched.medallion_build(spark, first_dir, output_dir)
    enriched.upsert_flight_updates(spark, first_dir, output_dir)
    assert (collect_delay_stats(False), collect_delay_stats(True)) == (
        [(1, 0.0)],
        [(1, 30.0)],
    )
    assert collect_sorted_rows(
        enriched.flights_enriched(spark, output_dir), "DepDelay"
    ) == [(0,)]

    second_dir = write_tables(
        tmp_path / "second", raw_flights=[report(), report(FlightNum=2)]
    )
    enriched.medallion_build(spark, second_dir, output_dir)
    with pytest.raises(FileNotFoundError, match="upsert_flight_updates"):
        collect_delay_stats(True)
    enriched.upsert_flight_updates(spark, second_dir, output_dir)
    assert (collect_delay_stats(False), collect_delay_stats(True)) == (
        [(2, 0.0)],
        [(2, 15.0)],
    )


def test_changed_input_rebuilds_only_affected_months(spark, tmp_path):
    def list_partition_files():
        names = ("clean_flights", medallion.ENRICHED)
        return [
            files_by_period(Dataset(spark, output_dir / name)).items() for name in names
        ]

    output_dir = tmp_path / "out"
    january_report = report("2024-01-05")
    initial_rows = [
        january_report,
        report("2024-02-05", DepDelay=None),
        report("2024-03-05"),
    ]
    data_dir = write_tables(tmp_path / "data", raw_flights=initial_rows)
    enriched.medallion_build(spark, data_dir, output_dir)
    before = list_partition_files()
    new_rows = [
        report("2024-02-05", ArrDelay=None),
        report("2024-12-05"),
        january_report,
    ]
    pq.write_table(
        make_arrow_table("raw_flights", new_rows), f"{data_dir}/raw_flights.parquet"
    )
    enriched.medallion_build(spark, data_dir, output_dir)
    assert [
        dict(old & new).keys() for old, new in zip(before, list_partition_files())
    ] == [{BY_MONTH.period(2024, 1)}] * 2
    assert_same_rows(
        Dataset(spark, output_dir / medallion.ENRICHED).read(),
        run_statement(medallion.ENRICHED, data_dir),
    )


def test_enrichment_reads_clean_datasets_from_output_dir(spark, tmp_path):
    carriers = [{"Code": "Q7", "Description": "Old"}]
    data_dir = write_tables(
        tmp_path / "cleaned", raw_flights=[report()], raw_carriers=carriers
    )
    for job in (
        clean.clean_flights,
        clean.clean_airports,
        clean.clean_carriers,
        clean.clean_planes,
    ):
        job(spark, data_dir, tmp_path / "out")
    enriched_df = enriched.flights_enriched(
        spark, tmp_path / "no raw tables", tmp_path / "out"
    )
    assert collect_sorted_rows(enriched_df, "CarrierName") == [("Old",)]

    renamed_dir = write_tables(
        tmp_path / "renamed", raw_carriers=[{"Code": "Q7", "Description": "New"}]
    )
    assert collect_sorted_rows(
        enriched.refresh_enriched_carriers(spark, renamed_dir, tmp_path / "out")
    ) == [("Q7", "Old", "New", 1)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / medallion.ENRICHED)), "CarrierName"
    ) == [("New",)]


def test_datasets_derived_from_raw_tables_are_reused_with_built_datasets(
    spark, tmp_path
):
    renamed_carriers = [{"CARRIER": "Q7", "CARRIER_NAME": "Quill Air"}]
    tables = {
        "raw_flights": [report()],
        "raw_carriers_alt": renamed_carriers,
        "raw_flight_updates": [make_message(1, None)],
    }
    data_dir = write_tables(tmp_path / "data", **tables)
    output_dir = tmp_path / "built"
    for job in (
        explore.publish_delay_cube,
        enriched.medallion_build,
        enriched.refresh_enriched_carriers,
    ):
        job(spark, data_dir, output_dir)
    assert all(
        "/delay_cube/" in path
        for path in explore.delay_cube_rollup(spark, output_dir).inputFiles()
    )
    enriched.publish_flights_by_month(spark, output_dir, output_dir)
    enriched.refresh_enriched_months(spark, data_dir, output_dir)
    assert collect_sorted_rows(
        spark.read.parquet(str(output_dir / enriched.MONTHLY)), "CarrierName"
    ) == [("Quill Air",)]


def test_reports_ignore_stale_derived_datasets(spark, tmp_path):
    def run_build(num_flights):
        rows = [
            report(Origin="V1X", FlightNum=flight_num)
            for flight_num in range(num_flights)
        ]
        enriched.medallion_build(
            spark,
            write_tables(tmp_path / str(num_flights), raw_flights=rows),
            output_dir,
        )

    output_dir = tmp_path / "built"
    run_build(1)
    for job in (
        enriched.publish_flights_by_month,
        explore.publish_delay_cube,
        reports.distinct_aircraft_approx,
    ):
        job(spark, output_dir, output_dir)
    assert all(
        "/delay_cube/" in path
        for path in explore.delay_cube_rollup(spark, output_dir).inputFiles()
    )
    run_build(3)
    assert explore.dashboard_filter(spark, output_dir).count() == 3
    for job in (explore.delay_cube_rollup, reports.period_aircraft_approx):
        assert job(spark, output_dir).first().flights == 3


@pytest.mark.parametrize("limits", [{}, NO_BROADCASTS])
def test_affected_months_use_latest_plane_dimension_with_or_without_broadcast(
    spark, tmp_path, limits
):
    def refresh_with_plane_model(model, flights):
        plane = {"tailnum": "T1", "model": model, "year": "2000"}
        write_tables(
            data_dir,
            raw_planes=[plane],
            raw_flights=flights,
            raw_flight_updates=[make_message(1, None)],
        )
        append_raw_file(stream_dir, "raw_flights", flights)
        for table, rows in {
            "raw_planes": [plane],
            "raw_airports": [],
            "raw_carriers": [],
        }.items():
            pq.write_table(
                make_arrow_table(table, rows), stream_dir / f"{table}.parquet"
            )
        enriched.refresh_enriched_months(spark, data_dir, output_dir)
        return Dataset(
            spark, output_dir / enriched.MONTHLY
        ).read(), live.stream_flights_enriched(spark, stream_dir, output_dir)

    data_dir, stream_dir, output_dir = (
        tmp_path / name for name in ("data", "feed", "out")
    )
    with settings(spark, limits):
        refresh_with_plane_model("OLD", [report(), report(FlightNum=2)])
        assert [
            collect_sorted_rows(df, "PlaneModel")
            for df in refresh_with_plane_model("NEW", [report()])
        ] == [[("NEW",)] * 2] * 2


def test_capped_dataset_records_dropped_row_count(spark, tmp_path):
    for file_index in range(3):
        append_raw_file(
            tmp_path,
            "raw_flights",
            [
                report(TailNum=None),
                *[report(FlightNum=file_index * 10 + n) for n in range(4)],
            ],
        )
    assert clean.clean_flights_capped(spark, tmp_path, tmp_path, cap=6).count() == 6
    metadata = Dataset(spark, tmp_path / "clean_flights_capped").notes()
    assert metadata == {"cap": 6, "valid_reports": 12, "reports_cut": 6}


def test_incremental_month_refresh_matches_full_rebuild(spark, awkward_dir, tmp_path):
    first_dir, second_dir = message_batches(tmp_path)
    enriched.refresh_enriched_months(spark, first_dir, tmp_path / "out")
    with stopped_before_publishing(enriched.MONTHLY):
        enriched.refresh_enriched_months(spark, second_dir, tmp_path / "out")
    for batch_dir in (second_dir, first_dir):
        enriched.refresh_enriched_months(spark, batch_dir, tmp_path / "out")
    updated_df = enriched.upsert_flight_updates(spark, awkward_dir)
    rebuilt_df = enrich_flights(updated_df, Layers(spark, awkward_dir).dimensions())
    assert_same_rows(
        Dataset(spark, tmp_path / "out" / enriched.MONTHLY).read(),
        rebuilt_df.drop(AUDIT_COLUMN).toArrow(),
    )


@pytest.fixture
def two_months(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        raw_flights=[report("2024-01-05", UniqueCarrier="X2"), report("2024-02-05")],
        raw_flight_updates=[
            make_message(1, None, on="2024-02-05", DepDelay="30", ArrDelay=None),
            make_message(2, "2024-04-01", on="2024-04-01"),
            make_message(3, "2024-04-01", on="2024-01-05", TailNum="UNKNOW"),
        ],
        raw_carriers_alt=[{"CARRIER": "Q7", "CARRIER_NAME": "Quill Air"}],
    )
    enriched.publish_flights_by_month(spark, data_dir, tmp_path)
    return data_dir, Dataset(spark, tmp_path / enriched.MONTHLY)


def test_only_affected_months_are_rewritten(spark, two_months, tmp_path):
    data_dir, monthly = two_months
    before = files_by_period(monthly)
    assert collect_sorted_rows(
        enriched.refresh_enriched_months(spark, data_dir, tmp_path)
    ) == [
        (2024, 1, False, 1, 1, 0, 0),
        (2024, 2, True, 1, 1, 30, None),
        (2024, 4, True, 0, 1, 0, 0),
    ]
    assert dict(files_by_period(monthly).items() & before.items()).keys() == {
        BY_MONTH.period(2024, 1)
    }


def test_only_months_with_renamed_carriers_are_rewritten(spark, two_months, tmp_path):
    data_dir, monthly = two_months
    before = files_by_period(monthly)
    with stopped_before_publishing(enriched.MONTHLY):
        enriched.refresh_enriched_carriers(spark, data_dir, tmp_path)
    assert collect_sorted_rows(
        enriched.refresh_enriched_carriers(spark, data_dir, tmp_path)
    ) == [("Q7", None, "Quill Air", 1)]
    after = files_by_period(monthly)
    assert dict(after.items() & before.items()).keys() == {BY_MONTH.period(2024, 1)}
    assert enriched.refresh_enriched_carriers(spark, data_dir, tmp_path).isEmpty()
    assert files_by_period(monthly) == after


def test_carrier_name_refresh_matches_full_rebuild(spark, awkward_dir, tmp_path):
    enriched.refresh_enriched_carriers(spark, awkward_dir, tmp_path)
    layers = Layers(spark, awkward_dir)
    carriers_df = merge_carrier_dumps([layers.raw(table) for table in CARRIER_DUMPS])
    rebuilt_df = enrich_flights(
        layers.flights(), Dimensions(layers.airports(), carriers_df, layers.planes())
    )
    assert_same_rows(
        Dataset(spark, tmp_path / medallion.ENRICHED).read(),
        rebuilt_df.drop(AUDIT_COLUMN).toArrow(),
    )


def test_month_refresh_uses_refreshed_carrier_names(spark, two_months, tmp_path):
    data_dir, monthly = two_months
    enriched.refresh_enriched_carriers(spark, data_dir, tmp_path)
    for _ in range(2):
        enriched.refresh_enriched_months(spark, data_dir, tmp_path)
    assert collect_sorted_rows(monthly.read(), "Carrier", "CarrierName") == [
        ("Q7", "Quill Air"),
        ("Q7", "Quill Air"),
        ("X2", None),
    ]


def test_month_rebuild_applies_corrections_and_preserves_updates_and_carrier_names(
    spark, two_months, tmp_path
):
    data_dir, monthly = two_months
    enriched.refresh_enriched_months(spark, data_dir, tmp_path)
    enriched.refresh_enriched_carriers(spark, data_dir, tmp_path)
    april_files = files_by_period(monthly)[BY_MONTH.period(2024, 4)]

    corrected_rows = [
        report(day, DepDelay="7")
        for day in ("2023-12-31", "2024-02-05", "2024-03-31", "2024-04-02")
    ]
    corrected_dir = write_tables(tmp_path / "redelivered", raw_flights=corrected_rows)
    enriched.rebuild_enriched_months(
        spark, corrected_dir, tmp_path, date(2024, 1, 20), date(2024, 3, 2)
    )
    assert collect_sorted_rows(
        monthly.read(), "FlightDate", "DepDelay", "CarrierName"
    ) == [
        (date(2024, 2, 5), 30, "Quill Air"),
        (date(2024, 3, 31), 7, "Quill Air"),
        (date(2024, 4, 1), 0, "Quill Air"),
    ]
    assert files_by_period(monthly)[BY_MONTH.period(2024, 4)] == april_files


def test_rebuild_rejects_partial_periods(spark, two_months, tmp_path):
    layers = Layers(spark, two_months[0])
    monthly, applied_updates = (
        Dataset(spark, tmp_path / name, BY_MONTH)
        for name in (enriched.MONTHLY, enriched.APPLIED)
    )
    date_range = (date(2024, 1, 1), date(2024, 2, 28))
    with pytest.raises(ValueError, match="only part of .*Month=2"):
        updates.rebuild_periods(
            monthly, applied_updates, layers.flights(), layers.dimensions(), *date_range
        )
