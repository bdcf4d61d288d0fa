"""Test filters, lookups and links with non-default job parameters."""

import re
from datetime import date
from pathlib import Path

import pytest

from airledger.analytics.dashboard import Selection
from airledger.analytics.objects import LINK_KEY, link_targets
from airledger.cleaning.enrich import Dimensions
from airledger.cli import build_parser, main
from airledger.plans import enriched, explore, reports
from airledger.plans.catalog import JOBS
from airledger.plans.statements import build_statement
from airledger.schema import FLIGHT_KEY
from airledger.sources.datasets import Dataset
from tests.checks import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    settings,
    run_statement,
)
from tests.stops import stopped_before_publishing
from tests.tables import make_message, report, write_tables

NO_FILTERS = dict.fromkeys(
    ["carriers", "origins", "destinations", "tails", "first_date", "last_date"]
)


@pytest.mark.parametrize(
    "filters, condition",
    [
        ({}, "true"),
        ({"carriers": []}, "false"),
        (
            {"tails": ["T2", "UNKNOWN"], "destinations": ["", "AAA"]},
            "TailNum IN ('T2', 'UNKNOWN') AND Dest IN ('', 'AAA')",
        ),
        ({"last_date": date(1969, 12, 31)}, "FlightDate <= DATE '1969-12-31'"),
        (
            {"origins": "AAA", "first_date": date(2024, 3, 1)},
            "Origin = 'AAA' AND FlightDate >= DATE '2024-03-01'",
        ),
    ],
)
def test_dashboard_filters_match_sql_predicates(spark, awkward_dir, filters, condition):
    expected = run_sql(
        f"{build_statement('flights_enriched')} WHERE {condition}", awkward_dir
    )
    assert_same_rows(
        explore.dashboard_filter(spark, awkward_dir, **NO_FILTERS | filters), expected
    )


@pytest.mark.parametrize(
    "link, code, key",
    [
        ("origin", "Origin", "V1X"),
        ("carrier", "Carrier", "Q7"),
        ("aircraft", "TailNum", "T1"),
    ],
)
def test_each_link_type_supports_reverse_lookup(spark, awkward_dir, link, code, key):
    result_df = explore.flights_arriving_at(spark, awkward_dir, key, link)
    expected = run_sql(
        f"{build_statement('detailed_flights')} WHERE {code} = '{key}'", awkward_dir
    )
    assert expected.num_rows > 0
    assert_same_rows(result_df, expected.select(result_df.columns))


def test_linked_objects_returns_carriers_and_airports_for_aircraft(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_flights=[
            report(),
            report(),
            report("2024-03-09", Dest="unlisted"),
            report(FlightNum=2, TailNum="T2"),
        ],
        raw_airports=[{"iata": "AAA"}, {"iata": "aaa "}, {"iata": "BBB"}],
        raw_carriers=[{"Code": "Q7"}],
        raw_planes=[{"tailnum": "T1", "year": "2000"}],
    )
    first_date = date(2024, 3, 1)
    last_date = date(2024, 3, 9)
    assert collect_sorted_rows(
        explore.linked_objects(spark, data_dir, "T1", "aircraft")
    ) == [
        ("carrier", "Q7", 2, first_date, last_date),
        ("dest", "BBB", 1, first_date, first_date),
        ("origin", "AAA", 2, first_date, last_date),
    ]
    assert explore.linked_objects(spark, data_dir, "T2", "aircraft").isEmpty()


def test_key_missing_from_dimension_returns_no_flights(spark, awkward_dir):
    assert "CCC" in run_statement("clean_flights", awkward_dir)["Dest"].to_pylist()
    assert explore.flights_arriving_at(spark, awkward_dir, "CCC").isEmpty()
    with pytest.raises(ValueError, match="unknown link"):
        explore.flights_arriving_at(spark, awkward_dir, link="pilot")


def test_flight_lookup_by_key_is_null_safe(spark, awkward_dir):
    null_carrier_clause = "WHERE Carrier IS NULL AND year(FlightDate) = 2024 LIMIT 1"
    expected = run_sql(
        f"{build_statement('detailed_flights')} {null_carrier_clause}", awkward_dir
    )
    key = list(expected.select(FLIGHT_KEY).to_pylist()[0].values())
    assert_same_rows(explore.flight_object_view(spark, awkward_dir, *key), expected)
    assert explore.flight_object_view(
        spark, awkward_dir, *key[:-1], "nowhere"
    ).isEmpty()


def test_stored_objects_have_unique_keys_and_no_dangling_links(
    spark, awkward_dir, tmp_path
):
    explore.publish_object_links(spark, awkward_dir, tmp_path)
    keys = {
        "flight": "flight_id",
        "airport": "iata",
        "carrier": "carrier_code",
        "aircraft": "TailNum",
    }
    objects = {
        object_type: Dataset(spark, tmp_path / f"{object_type}_objects").read()
        for object_type in keys
    }
    for object_type, key in keys.items():
        assert (
            objects[object_type].select(key).dropna().distinct().count()
            == objects[object_type].count()
            > 0
        )

    flights_df, *dimensions = objects.values()
    links_df = Dataset(spark, tmp_path / "object_links").read()
    assert links_df.join(flights_df, "flight_id", "left_anti").isEmpty()
    assert links_df.join(
        link_targets(Dimensions(*dimensions)), LINK_KEY, "left_anti"
    ).isEmpty()

    original_ids = collect_sorted_rows(flights_df, "flight_id", *FLIGHT_KEY)
    explore.publish_object_links(spark, awkward_dir, tmp_path)
    republished_df = Dataset(spark, tmp_path / "flight_objects").read()
    assert collect_sorted_rows(republished_df, "flight_id", *FLIGHT_KEY) == original_ids


def test_link_lookups_use_partition_pruning_and_predicate_pushdown(
    spark, awkward_dir, tmp_path
):
    explore.publish_object_links(spark, awkward_dir, tmp_path)
    for name in ("flights_arriving_at", "linked_objects"):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
            result_df = JOBS[name](spark, tmp_path)
            assert re.search(
                r"PartitionFilters: \[[^]]*link.*PushedFilters.*EqualTo\(object_key,V1X",
                get_physical_plan(result_df),
            )
        assert_same_rows(result_df, run_statement(name, awkward_dir))
    assert_same_rows(
        explore.traverse_stored_links(spark, tmp_path),
        run_statement("traverse_stored_links", awkward_dir),
    )
    with pytest.raises(ValueError, match="does not start where"):
        explore.traverse_stored_links(
            spark, tmp_path, path=["dest", "aircraft", "carrier", "dest"]
        )


def test_refresh_adds_moves_and_removes_links_after_failed_commit(spark, tmp_path):
    tail_changes = {1: ("T1", "T2"), 2: ("T1", "T9"), 3: ("T9", "T1"), 4: ("T1", "T1")}
    data_dir = write_tables(
        tmp_path / "data",
        raw_flights=[
            report(FlightNum=number, TailNum=old)
            for number, (old, _) in tail_changes.items()
        ],
        raw_flight_updates=[
            make_message(number, None, FlightNum=number, TailNum=new)
            for number, (_, new) in tail_changes.items()
        ],
        raw_planes=[{"tailnum": tail, "year": "2000"} for tail in ("T1", "T2")],
    )
    explore.publish_object_links(spark, data_dir, tmp_path)
    with stopped_before_publishing("object_links"):
        explore.refresh_object_links(spark, data_dir, tmp_path)
    changes = collect_sorted_rows(
        explore.refresh_object_links(spark, data_dir, tmp_path),
        "update_id",
        "change",
        "old_key",
        "new_key",
    )
    assert changes == [
        (1, "moved", "T1", "T2"),
        (2, "removed", "T1", None),
        (3, "added", None, "T1"),
    ]
    assert explore.refresh_object_links(spark, data_dir, tmp_path).isEmpty()
    links_df = spark.read.parquet(str(tmp_path / "object_links"))
    assert collect_sorted_rows(links_df, "FlightNumber", "object_key") == [
        (1, "T2"),
        (3, "T1"),
        (4, "T1"),
    ]


@pytest.mark.parametrize(
    "job",
    [
        explore.dashboard_drilldown,
        reports.median_delay_by_carrier,
        reports.median_delay_by_route,
        reports.carrier_market_share,
        reports.punctuality_summary,
    ],
)
def test_filtered_metrics_include_only_matching_flights(spark, tmp_path, job):
    matching_rows = [report(DepDelay="5"), report(FlightNum=2, DepDelay="30")]
    excluded_rows = [
        report(UniqueCarrier="X2"),
        report(Origin="CCC"),
        report(FlightNum=3, TailNum="T2"),
        report("2024-03-02"),
    ]
    filters = {
        "carriers": ["Q7"],
        "origins": ["AAA"],
        "tails": ["T1"],
        "last_date": date(2024, 3, 1),
    }
    result_df = job(
        spark,
        write_tables(tmp_path / "all", raw_flights=matching_rows + excluded_rows),
        **filters,
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        job(spark, write_tables(tmp_path / "chosen", raw_flights=matching_rows))
    )


def test_dashboard_reads_published_monthly_dataset_and_cube(
    spark, awkward_dir, tmp_path
):
    enriched.publish_flights_by_month(spark, awkward_dir, tmp_path)
    explore.publish_delay_cube(spark, awkward_dir, tmp_path)
    filtered_df = explore.dashboard_filter(spark, tmp_path)
    assert re.search(r"PartitionFilters: \[[^]]*Year", get_physical_plan(filtered_df))
    assert_same_rows(filtered_df, run_statement("dashboard_filter", awkward_dir))
    assert_same_rows(
        explore.delay_cube_rollup(spark, tmp_path),
        run_statement("delay_cube_rollup", awkward_dir),
    )


def test_cli_options_map_to_job_parameters():
    filter_args = ["--tails", "T1,T2", "--origins", "", "--last-date", "2024-02-29"]
    options = build_parser().parse_args(["dashboard_filter", "data", *filter_args])
    assert (options.tails, options.origins, options.last_date) == (
        ["T1", "T2"],
        None,
        date(2024, 2, 29),
    )
    assert (
        build_parser().parse_args(["predict_late_arrival", "data", "--no-train"]).train
        is False
    )
    assert build_parser().parse_args(
        ["punctuality_summary", "data", "--carriers", "Q7"]
    ).carriers == ["Q7"]
    selection_args = ["--selections", '{"new": {"first_date": "2024-07-01"}}']
    panel_options = build_parser().parse_args(
        ["dashboard_panels", "data", *selection_args]
    )
    assert panel_options.selections == {"new": Selection(first_date=date(2024, 7, 1))}


def test_cli_prints_or_saves_result(spark, awkward_dir, tmp_path, capsys):
    main(["carrier_market_share", awkward_dir, "--save-to", str(tmp_path / "shares")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shares")),
        run_statement("carrier_market_share", awkward_dir),
    )
    main(["worst_delays_per_airport", awkward_dir, "--count", "1"])
    assert "delay_rank" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
