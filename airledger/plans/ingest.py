"""Jobs that ingest source data into the raw layer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.analytics.quality import column_completeness
from airledger.cleaning import airports, flights, planes
from airledger.maintenance.medallion import read_validated_raw_tables
from airledger.operators.columns import (
    find_column,
    raise_on_schema_errors,
    union_by_name,
)
from airledger.plans.layers import Layers, Outputs
from airledger.schema import RAW_SCHEMAS
from airledger.sources import csv_lines
from airledger.sources.files import escape_glob
from airledger.sources.raw import find_type_errors
from airledger.sources.scratch import Workspace, staged


def ingest_flights_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drops: str | None = None,
) -> DataFrame:
    """Load flight CSV files into ``raw_flights``, writing malformed lines to ``quarantined_lines``.

    Lines are read from the text files at ``drops`` if given, otherwise from ``raw_flight_lines``.
    Returns every record line with its parse status and typed values.
    """
    schema = RAW_SCHEMAS["raw_flights"]
    lines = (
        csv_lines.read_lines(spark, drops)
        if drops
        else Layers(spark, data_dir).raw("raw_flight_lines")
    )
    is_ok = F.col("status") == csv_lines.OK
    validated = csv_lines.parse_lines(
        lines.select("line_id", "file_name", "line_text"), schema
    )
    parsed = staged(
        validated.withColumn("line_text", F.when(~is_ok, F.col("line_text"))),
        "parsed-lines",
    )
    Outputs(spark, output_dir).publish_all(
        raw_flights=parsed.filter(is_ok).select(*schema),
        quarantined_lines=parsed.filter(~is_ok).select(
            "line_id", "file_name", "line_text", "status"
        ),
    )
    return parsed.drop("line_text")


def ingest_csv_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str] = ("raw_airports", "raw_carriers", "raw_planes"),
) -> DataFrame:
    """Load each ``<table>.csv`` into the raw layer, writing malformed lines to ``<table>_quarantine``.

    Returns one row per stored line, with its ``table_name``, its ``line_status`` and, if that is
    ``ok``, its values. Quoted empty strings stay distinct from null, and lines are parsed independently.
    """
    outputs = Outputs(spark, output_dir)
    is_ok = F.col("status") == csv_lines.OK

    def ingest_table(table: str) -> DataFrame:
        name_col = F.lit(table).alias("table_name")
        with Workspace(spark, "csv-lines") as workspace:
            path = escape_glob(f"{data_dir}/{table}.csv")
            lines = csv_lines.validate_files(spark, path, RAW_SCHEMAS.get(table, {}))
            parsed = workspace.stage(
                lines.withColumn("line_text", F.when(~is_ok, F.col("line_text")))
            )
            rejected = outputs.publish(
                f"{table}_quarantine",
                parsed.filter(~is_ok).select(name_col, "*").drop("record"),
            )
            valid = outputs.publish(table, parsed.filter(is_ok).select("record.*"))
        accepted = valid.select(name_col, F.lit(csv_lines.OK).alias("line_status"), "*")
        return union_by_name(
            [
                accepted,
                rejected.select("table_name", F.col("status").alias("line_status")),
            ]
        )

    return union_by_name(map(ingest_table, tables))


def _required_columns(table: str, rows: DataFrame) -> list[str]:
    if table == "raw_flights":
        names = [
            find_column(rows, name, *flights.ALIASES.get(name, ()))
            for name in flights.REQUIRED_COLUMNS
        ]
        return [rows.columns[0], *names]
    required = {
        "raw_airports": airports.REQUIRED_COLUMNS,
        "raw_planes": planes.REQUIRED_COLUMNS,
    }
    return [find_column(rows, name) for name in required.get(table, ())]


def ingest_raw_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the four sources, write them unchanged to the raw layer, and report column completeness."""
    sources = read_validated_raw_tables(spark, data_dir)
    raise_on_schema_errors(
        {table: find_type_errors(df, table) for table, df in sources.items()}
    )
    stored = Outputs(spark, output_dir).publish_all(**sources)
    return union_by_name(
        column_completeness(df, table, _required_columns(table, df))
        for table, df in stored.items()
    )
