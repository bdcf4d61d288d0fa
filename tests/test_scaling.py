"""Tests for physical plan properties that matter on a cluster and code paths used only for large inputs."""

import re
from dataclasses import replace
from datetime import date
from unittest import mock

import pytest
from pyspark.sql import functions as F

from airledger.analytics import history, objects, rotations
from airledger.cleaning import enrich
from airledger.cleaning.flights import clean_flights
from airledger.maintenance import updates
from airledger.operators import sequences
from airledger.operators.joins import join_dimension
from airledger.operators.sizing import BROADCAST_LIMIT_SETTING
from airledger.plans import audits, clean, explore, reports
from airledger.plans.catalog import JOBS
from airledger.plans.layers import Layers
from airledger.schema import FLIGHT_KEY
from airledger.sources.datasets import BY_MONTH, Dataset
from airledger.sources.scratch import staged
from tests.checks import (
    KEEP_SMALL_PARTITIONS,
    NO_BROADCASTS,
    assert_same_rows,
    get_physical_plan,
    settings,
    run_statement,
)
from tests.tables import frame, make_message


def get_shuffle_keys(plan):
    """Return the first named partitioning column of each shuffle, or an empty string for a single-partition shuffle."""
    return re.findall(
        r"Exchange (?:hashpartitioning\((?:_w0#\w+, )?(\w+)|SinglePartition)", plan
    )


def test_partial_deduplication_runs_before_the_only_shuffle(spark, sample_dir):
    plan = get_physical_plan(Layers(spark, sample_dir).flights())
    assert get_shuffle_keys(plan) == ["FlightDate"]
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert "Remarks" not in plan


def test_enrichment_adds_no_shuffle_of_flights(spark, sample_dir):
    plan = get_physical_plan(Layers(spark, sample_dir).enriched())
    assert len(re.findall("BroadcastHashJoin.*LeftOuter, BuildRight", plan)) == 4
    assert sorted(get_shuffle_keys(plan)) == ["FlightDate", "carrier_code"]


def test_broadcast_size_is_checked_once_per_dimension(spark, sample_dir):
    with mock.patch.object(
        enrich, "fits_broadcast", return_value=True
    ) as mock_fits_broadcast:
        Layers(spark, sample_dir).enriched()
    assert mock_fits_broadcast.call_count == 3


def test_drilldown_deduplicates_once(spark, sample_dir):
    plan = get_physical_plan(explore.dashboard_drilldown(spark, sample_dir))
    assert plan.count("FileScan") == 1 and len(get_shuffle_keys(plan)) <= 6


def test_missed_connections_are_counted_without_a_join(spark, sample_dir):
    plan = get_physical_plan(JOBS["missed_connections"](spark, sample_dir))
    assert "Join" not in plan and len(get_shuffle_keys(plan)) == 3


def test_row_cap_avoids_single_partition_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        clean_flights(Layers(spark, sample_dir).raw("raw_flights"), row_cap=1000)
    )
    assert get_shuffle_keys(plan) == ["FlightDate"] and "GlobalLimit" not in plan


def test_date_filters_are_pushed_down_to_scan(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        plan = get_physical_plan(
            Layers(spark, sample_dir).flights(date(2024, 1, 1), date(2024, 1, 31))
        )
    assert re.search(
        r"PushedFilters.*GreaterThanOrEqual\(Year_Month_Day_Micros.*LessThan\(Year_Month_Day_Micros",
        plan,
    )


@pytest.mark.parametrize(
    "job, condition",
    [(clean.flights_key_sample, "xxhash64"), (explore.flights_arriving_at, "V1X")],
)
def test_key_filters_apply_before_shuffle(spark, sample_dir, job, condition):
    plan = get_physical_plan(job(spark, sample_dir))
    assert (
        condition
        in re.search(
            r"Exchange hashpartitioning\([^\n]*FlightDate(.*?)FileScan", plan, re.DOTALL
        )[1]
    )


def test_market_share_prunes_delay_columns(spark, sample_dir):
    assert "Delay" not in get_physical_plan(
        reports.carrier_market_share(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "facts, unread",
    [
        (["TailNum"], "Distance"),
        (["ActualDepTime", "Distance"], "ArrTime"),
        (["DepDelay"], "ArrDelay"),
    ],
)
def test_narrow_flights_match_clean_flights_and_prune_unneeded_columns(
    spark, awkward_dir, facts, unread
):
    narrow_df = Layers(spark, awkward_dir).narrow_flights(*facts)
    assert unread not in get_physical_plan(narrow_df)
    assert_same_rows(
        narrow_df,
        run_statement("clean_flights", awkward_dir).select([*FLIGHT_KEY, *facts]),
    )


def test_distinct_routes_skip_flight_deduplication_shuffle(spark, sample_dir):
    routes_df = (
        Layers(spark, sample_dir)
        .narrow_flights()
        .filter("Origin != Dest")
        .select("Origin", "Dest")
        .distinct()
    )
    assert get_shuffle_keys(get_physical_plan(routes_df)) == ["Origin"]


def test_duplicate_audit_filters_to_duplicate_keys_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(audits.duplicate_flight_keys(spark, sample_dir))
    assert re.search(
        "BroadcastHashJoin.*LeftSemi", plan[plan.rindex("Exchange hashpartitioning") :]
    )


def test_large_plane_dimension_shuffles_only_aircraft_links(spark, sample_dir):
    layers = Layers(spark, sample_dir)
    flights_df = layers.narrow_flights("TailNum", stored=True).withColumn(
        "flight_id", objects.flight_id()
    )
    dimensions = replace(
        layers.dimensions(),
        planes=spark.range(100_000).selectExpr("string(id) AS TailNum"),
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: str(1 << 20)}):
        plan = get_physical_plan(objects.resolved_links(flights_df, dimensions))
    broadcast_plan, shuffle_plan = plan.split("SortMergeJoin")
    assert "stack(3, carrier" in broadcast_plan and "stack(1, aircraft" in shuffle_plan


def test_dimension_with_underestimated_size_is_not_broadcast(spark, tmp_path):
    spark.range(2000).selectExpr("id AS k", "repeat('x', 10000) AS text").write.parquet(
        str(tmp_path / "wide")
    )
    fact_df = spark.range(10).toDF("k")
    dim_df = spark.read.parquet(str(tmp_path / "wide"))
    with settings(spark, {BROADCAST_LIMIT_SETTING: str(1 << 20)}):
        assert "SortMergeJoin" in get_physical_plan(
            join_dimension(fact_df, dim_df, "k")
        )
        assert "BroadcastHashJoin" in get_physical_plan(
            join_dimension(fact_df, dim_df.filter("k < 10"), "k")
        )


def test_highly_compressed_duplicates_are_not_broadcast(spark, tmp_path):
    duplicates_df = spark.range(50_000, numPartitions=1).selectExpr(
        "1L AS k", "repeat('x', 4000) AS text"
    )
    duplicates_df.write.parquet(f"{tmp_path}/t")
    assert sum(path.stat().st_size for path in tmp_path.glob("t/*.parquet")) < 100_000
    assert "SortMergeJoin" in get_physical_plan(
        join_dimension(
            spark.range(10).toDF("k"), spark.read.parquet(f"{tmp_path}/t"), "k"
        )
    )


@pytest.mark.parametrize("is_grouped", [False, True])
def test_skew_join_splits_hot_key_when_dimension_is_too_large_to_broadcast(
    spark, is_grouped
):
    fact_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "id"
    )
    dim_df = spark.range(60_000).selectExpr("id AS k", "-id AS detail")
    dim_df = (
        dim_df.groupBy((F.col("k") % 60_000).alias("k")).min("detail")
        if is_grouped
        else dim_df
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, NO_BROADCASTS | skew_conf):
        joined_df = join_dimension(fact_df, dim_df, "k")
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_outliers_are_scored_without_a_shuffle(spark, sample_dir):
    assert (
        get_shuffle_keys(get_physical_plan(reports.delay_outliers(spark, sample_dir)))
        == []
    )


def test_upsert_shuffles_only_changed_flights(spark, sample_dir, tmp_path):
    target = Dataset(spark, tmp_path, BY_MONTH).publish(
        updates.to_merge_schema(Layers(spark, sample_dir).flights())
    )
    with mock.patch.object(target, "replace_periods") as mock_replace_periods:
        updates.upsert_flights(
            target, frame(spark, "raw_flight_updates", [make_message(1, None)])
        )
    merged_df, periods = mock_replace_periods.call_args.args
    assert periods == {BY_MONTH.period(2024, 3)}
    assert get_shuffle_keys(get_physical_plan(merged_df)) == ["Year", "FlightDate"]
    assert re.search(
        r"\n   \+- BroadcastHashJoin[^\n]*LeftAnti", get_physical_plan(merged_df)
    )


@pytest.mark.parametrize(
    "name",
    [
        "flights_enriched",
        "flight_links",
        "publish_object_links",
        "traverse_stored_links",
        "refresh_object_links",
        "flight_object_view",
        "duplicate_flight_keys",
        "delay_by_aircraft_age",
        "delay_outliers",
        "upsert_flight_updates",
        "refresh_enriched_months",
        "earliest_arrival_from_hub",
    ],
)
def test_results_do_not_depend_on_broadcasts(spark, awkward_dir, name):
    with settings(spark, NO_BROADCASTS):
        assert_same_rows(
            JOBS[name](spark, awkward_dir), run_statement(name, awkward_dir)
        )


@pytest.mark.parametrize(
    "analysis",
    [
        rotations.aircraft_turnarounds,
        rotations.knock_on_delay_chains,
        rotations.aircraft_on_ground,
    ],
)
def test_rotations_are_sliced_for_skewed_tail_numbers(spark, awkward_dir, analysis):
    layers = Layers(spark, awkward_dir)
    with settings(spark, KEEP_SMALL_PARTITIONS), mock.patch.object(
        sequences, "staged", wraps=staged
    ) as mock_staged:
        result_df = analysis(layers.flights(), 30, layers.tail_census())
    assert "slices" in [call.args[1] for call in mock_staged.call_args_list]
    assert_same_rows(result_df, run_statement(analysis.__name__, awkward_dir))


def test_status_history_is_sliced_for_skewed_flight_keys(spark, awkward_dir):
    messages_df = updates.get_valid_messages(
        Layers(spark, awkward_dir).raw("raw_flight_updates")
    )
    with settings(spark, KEEP_SMALL_PARTITIONS):
        result_df = history.status_history(messages_df, max_group_rows=3)
    assert "_slice" in get_physical_plan(result_df)
    assert_same_rows(result_df, run_statement("flight_status_history", awkward_dir))
