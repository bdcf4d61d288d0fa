"""Tests that streaming results are unaffected by batching, ordering, duplicates or restarts."""

import os
from datetime import datetime
from unittest import mock

import pyarrow.parquet as pq
import pytest

from airledger.plans import ingest, live
from airledger.plans.layers import Layers
from airledger.sources.datasets import Dataset
from airledger.streaming.airports import DisruptionEpisodes, HourlyDepartures
from airledger.streaming.flights import EnrichedFlights, OverdueArrivals, StatusBoard
from tests import awkward
from tests.checks import (
    NO_BROADCASTS,
    assert_same_rows,
    collect_sorted_rows,
    settings,
    run_statement,
)
from tests.stops import stopped_before_publishing
from tests.tables import make_arrow_table, append_raw_file, frame, make_message

STATEMENTS = {
    EnrichedFlights: "stream_flights_enriched",
    StatusBoard: "stream_flight_status",
    HourlyDepartures: "stream_hourly_departures",
    DisruptionEpisodes: "stream_disruption_episodes",
    OverdueArrivals: "stream_overdue_arrivals",
}


@pytest.mark.parametrize("kind", STATEMENTS)
def test_result_is_unaffected_by_batching_and_restart(
    spark, awkward_dir, tmp_path, kind
):
    def run_stream():
        dimensions = (
            [Layers(spark, awkward_dir).dimensions()] if kind is EnrichedFlights else []
        )
        return kind(spark, tmp_path / "out", *dimensions).catch_up(
            tmp_path, files_per_delivery=1
        )

    rows = awkward.generate_tables()[kind.source]
    append_raw_file(tmp_path, kind.source, rows[0::3])
    run_stream()
    append_raw_file(tmp_path, kind.source, rows[1::3] + rows[:50])
    with stopped_before_publishing(kind.name):
        run_stream()
    append_raw_file(tmp_path, kind.source, [])
    late_file = append_raw_file(tmp_path, kind.source, rows[2::3])
    os.utime(late_file, (10**9, 10**9))
    assert_same_rows(run_stream(), run_statement(STATEMENTS[kind], awkward_dir))


def test_running_stream_picks_up_new_files(spark, tmp_path):
    board = StatusBoard(spark, tmp_path / "out")
    append_raw_file(
        tmp_path, board.source, [make_message(2, "2024-03-01 08:05", ArrTime=None)]
    )
    query = board.start(tmp_path, every="100 milliseconds")
    try:
        query.processAllAvailable()
        append_raw_file(
            tmp_path,
            board.source,
            [make_message(1, "2024-03-01 06:00", DepTime=None, ArrTime=None)],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(board.read(), "status", "update_id", "messages") == [
        ("departed", 2, 2)
    ]


def test_empty_source_directory_returns_empty_result(spark, tmp_path):
    (tmp_path / "raw_flight_updates.parquet").mkdir()
    assert StatusBoard(spark, tmp_path / "out").catch_up(tmp_path).collect() == []


def test_streaming_ingested_raw_layer_matches_batch_result(
    spark, awkward_dir, tmp_path
):
    ingest.ingest_raw_parquet(spark, awkward_dir, tmp_path)
    assert_same_rows(
        live.stream_flights_enriched(spark, tmp_path),
        run_statement("stream_flights_enriched", awkward_dir),
    )


@pytest.mark.parametrize("form", ["parquet", "csv"])
def test_stream_accepts_renamed_date_column_in_parquet_and_csv(spark, tmp_path, form):
    table = make_arrow_table(
        "raw_flight_updates", [make_message(1, "2024-03-01 09:00")]
    )
    table = table.rename_columns({"Year_Month_Day_Micros": "FL_DATE"})
    if form == "csv":
        table.to_pandas().to_csv(tmp_path / "raw_flight_updates.csv", index=False)
    else:
        pq.write_table(table, tmp_path / "raw_flight_updates.parquet")
    status_df = live.stream_flight_status(spark, tmp_path)
    assert collect_sorted_rows(status_df, "status", "last_updated_ts_utc") == [
        ("arrived", datetime(2024, 3, 1, 9))
    ]


def test_stream_fails_on_missing_source_or_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_flight_updates"):
        live.stream_flight_status(spark, tmp_path)
    append_raw_file(tmp_path, "raw_flight_updates", [make_message(1, None)])
    invalid_file = append_raw_file(
        tmp_path, "raw_flight_updates", [make_message(2, None)]
    )
    pq.write_table(pq.read_table(invalid_file).drop_columns("CRSDepTime"), invalid_file)
    with pytest.raises(Exception, match="missing column CRSDepTime"):
        live.stream_flight_status(spark, tmp_path)


def send_messages(stream, *messages):
    stream.apply(frame(stream.spark, stream.source, messages))
    return stream.read()


def test_micro_batch_rewrites_only_affected_day_partitions(spark, tmp_path):
    board = StatusBoard(spark, tmp_path)
    files_before = send_messages(
        board,
        make_message(1, None, on="2024-03-01"),
        make_message(2, None, on="2024-03-02"),
    ).inputFiles()
    files_after = send_messages(
        board, make_message(3, None, on="2024-03-02")
    ).inputFiles()
    (unchanged_file,) = set(files_before) & set(files_after)
    assert "/Day=1/" in unchanged_file


def test_stream_deletes_only_its_own_superseded_files(spark, tmp_path):
    (previous_run_file,) = send_messages(
        StatusBoard(spark, tmp_path), make_message(1, None)
    ).inputFiles()
    board = StatusBoard(spark, tmp_path)
    send_messages(board, make_message(2, None))
    (current_file,) = send_messages(board, make_message(3, None)).inputFiles()
    remaining_files = {
        path.name for path in (tmp_path / board.name).rglob("part-*.parquet")
    }
    assert remaining_files == set(
        map(os.path.basename, (previous_run_file, current_file))
    )


def test_micro_batch_recomputes_only_affected_flights(spark, tmp_path):
    board = StatusBoard(spark, tmp_path)
    send_messages(board, make_message(1, None, FlightNum=None), make_message(2, None))
    with mock.patch.object(board, "_board", wraps=board._board) as recompute_spy:
        updated_df = send_messages(board, make_message(3, None, FlightNum=None))
    assert collect_sorted_rows(recompute_spy.call_args.args[0], "update_id") == [
        (1,),
        (3,),
    ]
    assert collect_sorted_rows(updated_df, "FlightNumber", "update_id", "messages") == [
        (None, 3, 2),
        (1, 2, 1),
    ]
    with settings(spark, NO_BROADCASTS):
        assert collect_sorted_rows(
            send_messages(board, make_message(4, None)), "update_id", "messages"
        ) == [(3, 2), (4, 2)]


def test_sliding_windows_span_midnight(spark, tmp_path):
    hourly = HourlyDepartures(spark, tmp_path)
    send_messages(
        hourly, make_message(1, "2024-02-29 23:50", ArrTime=None, DepDelay="10")
    )
    windows_df = send_messages(
        hourly, make_message(2, "2024-03-01 00:15", ArrTime=None, DepDelay="20")
    )
    assert collect_sorted_rows(
        windows_df.where("reports = 2"),
        "window_start",
        "late_reports",
        "mean_dep_delay",
    ) == [
        (datetime(2024, 2, 29, 23, 30), 1, 15.0),
        (datetime(2024, 2, 29, 23, 45), 1, 15.0),
    ]


def test_late_message_merges_two_episodes(spark, tmp_path):
    episodes = DisruptionEpisodes(spark, tmp_path)
    separate_df = send_messages(
        episodes,
        make_message(1, "2024-03-01 22:00", DepDelay="20"),
        make_message(2, "2024-03-02 02:00", DepDelay="50"),
    )
    assert collect_sorted_rows(separate_df, "messages", "flights") == [(1, 1), (1, 1)]
    merged_df = send_messages(
        episodes, make_message(3, "2024-03-02 00:00", on="2024-03-02", DepDelay="16")
    )
    assert collect_sorted_rows(merged_df) == [
        ("AAA", datetime(2024, 3, 1, 22), datetime(2024, 3, 2, 2), 3, 2, 50)
    ]


def test_micro_batch_does_not_scan_older_episodes(spark, tmp_path):
    def make_delay_message(update_id, sent_at):
        return make_message(update_id, sent_at, on=sent_at[:10], DepDelay="20")

    def read_spy(*args):
        files_read.extend((df := original_read(*args)).inputFiles())
        return df

    episodes = DisruptionEpisodes(spark, tmp_path)
    files_read = []
    original_read = Dataset.read
    send_messages(
        episodes,
        make_delay_message(1, "2024-01-05 10:00"),
        make_delay_message(2, "2024-03-01 23:00"),
    )
    with mock.patch.object(Dataset, "read", read_spy):
        episodes.apply(
            frame(spark, episodes.source, [make_delay_message(3, "2024-03-02 00:30")])
        )
    assert files_read and not [path for path in files_read if "Month=1/" in path]
    assert collect_sorted_rows(episodes.read(), "messages") == [(1,), (2,)]


def test_alerts_fire_on_event_time_and_clear_on_late_arrival_message(spark, tmp_path):
    alerts = OverdueArrivals(spark, tmp_path)
    unrelated_flight = {"on": "2024-06-01", "DepTime": None, "ArrTime": None}
    assert send_messages(
        alerts, make_message(1, "2024-03-01 08:00", ArrTime=None)
    ).isEmpty()
    assert send_messages(
        alerts, make_message(2, "2024-03-01 20:00", **unrelated_flight)
    ).isEmpty()
    assert (
        send_messages(
            alerts, make_message(3, "2024-03-01 20:00:00.000001", **unrelated_flight)
        ).count()
        == 1
    )
    assert (
        send_messages(
            alerts, make_message(4, "2024-01-01 08:00", on="2024-01-01", ArrTime=None)
        ).count()
        == 2
    )
    assert collect_sorted_rows(
        send_messages(alerts, make_message(5, "2024-03-01 20:00")), "departure_reported"
    ) == [(datetime(2024, 1, 1, 8),)]
