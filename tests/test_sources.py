"""Tests for reading raw inputs and publishing datasets."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airledger.operators.columns import SchemaError
from airledger.plans import ingest
from airledger.sources import scratch
from airledger.sources.csv_lines import parse_lines
from airledger.sources.datasets import BY_DAY, BY_MONTH, Dataset
from airledger.sources.files import Folder, escape_glob
from airledger.sources.raw import fingerprint, read_raw
from airledger.sources.versions import VersionStore
from tests.checks import (
    assert_same_rows,
    count_files_read,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)
from tests.tables import SCHEMAS, append_raw_file, report, write_tables

JANUARY, FEBRUARY, MARCH = (BY_MONTH.period(2024, month) for month in (1, 2, 3))


def make_dated_rows(spark, **months):
    rows = [(date(2024, month, 5), name) for name, month in months.items()]
    return spark.createDataFrame(rows, "FlightDate date, name string")


def names(df):
    return "".join(name for (name,) in collect_sorted_rows(df, "name"))


def list_visible_folders(root):
    folders = (path.relative_to(root) for path in root.rglob("*") if path.is_dir())
    return sorted(str(folder) for folder in folders if not str(folder).startswith("_"))


def test_republish_overwrites_dataset_as_plain_parquet(spark, tmp_path):
    last_year_df = make_dated_rows(spark, z=7).withColumn(
        "FlightDate", F.add_months("FlightDate", -12)
    )
    dataset = Dataset(spark, tmp_path, BY_MONTH).publish(
        make_dated_rows(spark, a=1, b=2).union(last_year_df)
    )
    dataset.publish(make_dated_rows(spark, c=2, d=3))
    parquet_df = spark.read.parquet(str(tmp_path))
    assert names(parquet_df) == names(dataset.read()) == "cd"
    assert list_visible_folders(tmp_path) == ["Year=2024", FEBRUARY, MARCH]
    assert re.search(
        r"PartitionFilters: \[[^]]*Month#\d+ = 3",
        get_physical_plan(parquet_df.filter("Month = 3")),
    )


def test_publish_supports_partitioning_changes_and_empty_input(spark, tmp_path):
    path = tmp_path / "odd [name]*"
    Dataset(spark, path).publish(make_dated_rows(spark, a=1)).publish(
        make_dated_rows(spark, b=1)
    )
    assert names(spark.read.parquet(escape_glob(str(path)))) == "b"
    assert (
        names(Dataset(spark, path, BY_DAY).publish(make_dated_rows(spark, c=3)).read())
        == "c"
    )
    assert not list(path.glob("*.parquet"))
    assert (
        Dataset(spark, path).publish(make_dated_rows(spark)).read().collect()
        == list_visible_folders(path)
        == []
    )


def test_replace_periods_preserves_other_partitions(spark, tmp_path):
    dataset = Dataset(spark, tmp_path, BY_MONTH).publish(
        make_dated_rows(spark, a=1, b=2, c=3)
    )
    january_files = dataset.read([JANUARY]).inputFiles()
    dataset.replace_periods(
        make_dated_rows(spark, d=3, e=4),
        [BY_MONTH.period(2024, month) for month in (2, 3, 4)],
    )
    assert names(dataset.read()) == names(spark.read.parquet(str(tmp_path))) == "ade"
    assert dataset.read([JANUARY]).inputFiles() == january_files and all(
        JANUARY in path for path in january_files
    )
    assert FEBRUARY not in list_visible_folders(tmp_path)


@pytest.mark.parametrize("calendar", [BY_MONTH, BY_DAY])
def test_read_between_prunes_partitions(spark, tmp_path, calendar):
    dataset = Dataset(spark, tmp_path, calendar).publish(
        make_dated_rows(spark, a=1, b=2, c=3, d=11)
    )
    in_range_df = dataset.read_between(date(2024, 2, 5), date(2024, 3, 5))
    assert (names(in_range_df), count_files_read(in_range_df)) == ("bc", 2)
    assert names(dataset.read_between(date(2024, 2, 6), None)) == "cd"
    assert names(dataset.read_between(None, date(2024, 1, 4))) == ""


@pytest.mark.parametrize("moves", range(4))
def test_next_job_completes_interrupted_partition_swap(spark, tmp_path, moves):
    dataset = Dataset(spark, tmp_path, BY_MONTH)
    original_move = Folder.move
    allowed_moves = iter(range(moves))
    dataset.publish(make_dated_rows(spark, a=1, b=2, c=3))

    def move_or_fail(*args):
        if next(allowed_moves, None) is None:
            raise RuntimeError("stopped by the test")
        original_move(*args)

    with mock.patch.object(Folder, "move", move_or_fail), pytest.raises(
        RuntimeError, match="stopped"
    ):
        dataset.replace_periods(make_dated_rows(spark, d=2, e=3), [FEBRUARY, MARCH])
    assert (
        names(Dataset(spark, tmp_path).read())
        == names(spark.read.parquet(str(tmp_path)))
        == "ade"
    )


def test_replace_periods_rejects_writes_that_would_lose_data(spark, tmp_path):
    dataset = Dataset(spark, tmp_path, BY_MONTH).publish(make_dated_rows(spark, a=1))
    with pytest.raises(ValueError, match="not being replaced"):
        dataset.replace_periods(make_dated_rows(spark, b=1), [MARCH])
    with pytest.raises(ValueError, match="other columns"):
        dataset.replace_periods(make_dated_rows(spark, b=3).drop("name"), [MARCH])
    with pytest.raises(ValueError, match="calendar"):
        Dataset(spark, tmp_path, BY_DAY).replace_periods(
            make_dated_rows(spark, b=3), []
        )
    assert names(dataset.read()) == "a"


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    dataset = Dataset(spark, tmp_path)
    failing_df = make_dated_rows(spark, x=1, y=2).filter(
        F.assert_true(F.col("name") == "x", "disk on fire").isNull()
    )
    with pytest.raises(Exception, match="disk on fire"):
        dataset.publish(failing_df)
    with pytest.raises(FileNotFoundError):
        dataset.read()
    dataset.publish(make_dated_rows(spark, a=1))
    with pytest.raises(Exception, match="disk on fire"):
        dataset.publish(failing_df)
    assert names(dataset.read()) == "a"


def test_publish_preserves_unmanaged_files(spark, tmp_path):
    dataset = Dataset(spark, tmp_path, BY_MONTH).publish(make_dated_rows(spark, a=1))
    unmanaged_files = [tmp_path / "notes.txt", tmp_path / JANUARY / "notes.txt"]
    for path in unmanaged_files:
        path.write_text("mine")
    assert names(dataset.publish(make_dated_rows(spark, b=1)).read()) == "b"
    assert [path.read_text() for path in unmanaged_files] == ["mine"] * 2


def test_publish_does_not_overwrite_unmanaged_table(spark, tmp_path):
    make_dated_rows(spark, a=1).write.parquet(str(tmp_path / "theirs"))
    with pytest.raises(FileExistsError, match="not published"):
        Dataset(spark, tmp_path / "theirs").publish(make_dated_rows(spark, b=1))


def test_second_concurrent_commit_fails(spark, tmp_path):
    versions = VersionStore(spark, tmp_path)
    first_run, second_run = (versions.new_run(versions.current()) for _ in range(2))
    versions.commit(first_run, [], writer="first")
    with pytest.raises(FileExistsError):
        versions.commit(second_run, [], writer="second")
    assert versions.current()["writer"] == "first"


def test_workspace_deletes_only_its_own_staged_data(spark):
    external_df = scratch.staged(spark.range(1), "numbers")
    with scratch.Workspace(spark, "numbers") as workspace:
        dfs = [
            workspace.stage(spark.range(2)),
            workspace.keep(spark.range(3)),
            external_df,
        ]
        workspace.release(*dfs[1:])
    assert [Path(df.inputFiles()[0].removeprefix("file:")).exists() for df in dfs] == [
        False,
        True,
        True,
    ]


def test_scratch_uses_configured_checkpoint_dir(spark, tmp_path):
    assert scratch.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    staged_df = scratch.staged(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    append_raw_file(tmp_path, "raw_flights", [report()])
    before = fingerprint(spark, tmp_path, "raw_flights")
    assert fingerprint(spark, tmp_path, "raw_flights") == before
    append_raw_file(tmp_path, "raw_flights", [report()])
    assert fingerprint(spark, tmp_path, "raw_flights") != before


def test_csv_columns_are_cast_to_declared_types(spark, tmp_path):
    lines = [
        'iata,"airport",LAT,gates',
        'AAA,"Alder, ""Old"" Field",1.5,07',
        '"",,NA,',
        "",
        "#B,NA,-Infinity, \\",
    ]
    (tmp_path / "raw_airports.csv").write_text("\r\n".join(lines))
    assert collect_sorted_rows(read_raw(spark, tmp_path, "raw_airports")) == [
        ("", None, None, None),
        ("#B", "NA", float("-inf"), " \\"),
        ("AAA", 'Alder, "Old" Field', 1.5, "07"),
    ]
    with pytest.raises(FileNotFoundError, match="raw_planes"):
        read_raw(spark, tmp_path, "raw_planes")


def test_unclosed_quote_fails_read_and_quarantines_one_line_on_ingest(spark, tmp_path):
    # Synthetic carriers, with one intentionally malformed line.
    lines = [f'C{number},"Carrier {number}"' for number in range(100)]
    lines[1] = 'C1,"Unclosed'
    (tmp_path / "raw_carriers.csv").write_text("\n".join(["Code,Description", *lines]))
    with pytest.raises(Exception, match="bad_shape in raw_carriers.csv"):
        read_raw(spark, tmp_path, "raw_carriers").count()
    ingest.ingest_csv_tables(spark, tmp_path, tmp_path / "out", ["raw_carriers"])
    assert read_raw(spark, tmp_path / "out", "raw_carriers").count() == 99
    quarantine_df = spark.read.parquet(
        str(tmp_path / "out" / "raw_carriers_quarantine")
    )
    assert collect_sorted_rows(quarantine_df) == [
        ("raw_carriers", "raw_carriers.csv", lines[1], "bad_shape")
    ]


def test_large_csv_file_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "raw_carriers.csv").write_text("Code,Description\n" * 10_001)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        partition_counts = (
            read_raw(spark, tmp_path, "raw_carriers")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert (
        len(partition_counts) == 4
        and sum(row_count for _, row_count in partition_counts) == 10_000
    )


def test_rejects_csv_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "raw_carriers.csv").mkdir()
    (tmp_path / "raw_carriers.csv" / "a").write_text("Code,Description\nQ7,Quill")
    (tmp_path / "raw_carriers.csv" / "b").write_text("Description,Code\nXeno,X2")
    with pytest.raises(Exception, match="header does not conform"):
        read_raw(spark, tmp_path, "raw_carriers").collect()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_csv_lines_are_validated_independently(spark, ansi):
    # Synthetic lines, most of them intentionally malformed.
    long_text = 'a,""' * 50_000
    valid_lines = {
        '1,"a,""b""",x': (1, 'a,"b"', "x"),
        '"-2", a ,': (-2, " a ", None),
        'NA,NA,""': (None, "NA", None),
        '+3,"""",","': (3, '"', ","),
        f'4,"{long_text}",z': (4, long_text.replace('""', '"'), "z"),
    }
    bad_shape_lines = [
        "1,a",
        "1,a,b,c",
        "1;a;b",
        '1,"a,b',
        '1,a"b,c',
        '1,"a"b,c',
        '1, "a",c',
        " ",
        "x,a",
        '"' * 100_001,
    ]
    bad_number_lines = ["x,a,b", " 1,a,b", "1.0,a,b", "2147483648,a,b"]
    expected = {line: ("ok", *values) for line, values in valid_lines.items()}
    expected |= dict.fromkeys(bad_shape_lines, ("bad_shape", None, None, None))
    expected |= dict.fromkeys(bad_number_lines, ("bad_number", None, None, None))

    lines_df = spark.createDataFrame(
        [(line,) for line in [*expected, None, "", "n,s,t"]], "line_text string"
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed_rows = parse_lines(
            lines_df, {"n": "int", "s": "string", "t": "string"}
        ).collect()
    assert {row[0]: row[1:] for row in parsed_rows} == expected


def test_csv_ingest_loads_valid_rows_and_quarantines_malformed_lines(spark, tmp_path):
    record = ",".join(str(value) for value in report(Remarks="fine").values())
    (tmp_path / "drop.csv").write_text(
        "\r\n".join([",".join(SCHEMAS["raw_flights"]), record, "cut,short", ""])
    )
    status_df = ingest.ingest_flights_csv(
        spark, tmp_path, tmp_path / "out", drops=str(tmp_path / "drop.csv")
    )
    assert collect_sorted_rows(status_df, "status") == [("bad_shape",), ("ok",)]
    (stored_row,) = read_raw(spark, tmp_path / "out", "raw_flights").collect()
    assert stored_row.asDict() == report(Remarks="fine")
    quarantine_df = Dataset(spark, tmp_path / "out" / "quarantined_lines").read()
    assert collect_sorted_rows(quarantine_df, "file_name", "line_text", "status") == [
        ("drop.csv", "cut,short", "bad_shape")
    ]


def test_parquet_ingest_stores_raw_tables_unchanged(spark, awkward_dir, tmp_path):
    ingest.ingest_raw_parquet(spark, awkward_dir, tmp_path)
    for table in ("raw_flights", "raw_airports", "raw_carriers", "raw_planes"):
        assert_same_rows(
            read_raw(spark, tmp_path, table),
            pq.read_table(Path(awkward_dir) / f"{table}.parquet"),
        )


def test_parquet_ingest_writes_nothing_if_any_schema_is_invalid(spark, tmp_path):
    data_dir = Path(write_tables(tmp_path / "data"))
    airports = pq.read_table(data_dir / "raw_airports.parquet")
    pq.write_table(
        airports.set_column(5, "lat", airports["lat"].cast("bool")),
        data_dir / "raw_airports.parquet",
    )
    with pytest.raises(SchemaError, match="lat is boolean"):
        ingest.ingest_raw_parquet(spark, data_dir, tmp_path / "out")
    for table, column in (("raw_flights", "Dest"), ("raw_planes", "tailnum")):
        pq.write_table(
            pq.read_table(data_dir / f"{table}.parquet").drop_columns(column),
            data_dir / f"{table}.parquet",
        )
    with pytest.raises(
        SchemaError,
        match="raw_flights: missing column Dest; raw_planes: missing column tailnum",
    ):
        ingest.ingest_raw_parquet(spark, data_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()
