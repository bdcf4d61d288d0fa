"""Batch and streaming readers for raw tables."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from airledger.operators.columns import (
    column,
    find_column,
    find_missing_columns,
    raise_on_schema_errors,
)
from airledger.schema import RAW_SCHEMAS
from airledger.sources import csv_lines
from airledger.sources.datasets import DATA_FILE_GLOB, Dataset
from airledger.sources.files import Folder, escape_glob

# Holds the source file path of each streamed row.
_SOURCE_FILE_COLUMN = "_delivered_in"


def _find_source_name(spark: SparkSession, data_dir: str, table: str) -> str | None:
    return next(
        filter(Folder(spark, data_dir).has, (f"{table}.parquet", f"{table}.csv")), None
    )


def _locate_table(spark: SparkSession, data_dir: str, table: str) -> str | Dataset:
    if name := _find_source_name(spark, data_dir, table):
        return name
    if (dataset := Dataset(spark, f"{data_dir}/{table}")).exists():
        return dataset
    raise FileNotFoundError(
        f"{data_dir} holds no {table}.parquet, {table}.csv or dataset {table}"
    )


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` or ``<table>.csv`` (file or directory), falling back to the dataset ``<table>``.

    A malformed CSV line fails the job. To quarantine such lines instead, ingest the files first.
    """
    source = _locate_table(spark, data_dir, table)
    if isinstance(source, Dataset):
        return source.read()
    path = escape_glob(f"{data_dir}/{source}")
    if source.endswith(".parquet"):
        return spark.read.parquet(path)
    return csv_lines.require_valid_records(
        csv_lines.validate_files(spark, path, RAW_SCHEMAS.get(table, {}))
    )


def find_type_errors(df: DataFrame, table: str) -> list[str]:
    """List type mismatches with the declared schema. Numeric and string columns pass, as cleaning casts them."""
    expected_types = {
        find_column(df, name): dtype for name, dtype in RAW_SCHEMAS[table].items()
    }
    return [
        f"column {field.name} is {field.dataType.simpleString()}, not {expected_types[field.name]}"
        for field in df.schema
        if expected_types.get(field.name) not in (None, field.dataType.simpleString())
        and not isinstance(field.dataType, (NumericType, StringType))
    ]


def stream_raw(
    spark: SparkSession, data_dir: str, table: str, files_per_trigger: int
) -> DataFrame:
    """Stream the same source as `read_raw`. Callers should pass each micro-batch to `validate_micro_batch`.

    The stream uses the table's current schema, or its declared schema if it has no files yet.
    """
    source = _locate_table(spark, data_dir, table)
    # By default Spark skips files over a week older than the newest one, but late files must be processed.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_trigger, maxFileAge="36500d"
    )
    # The file source requires a plain path to be a directory, whereas a glob can also match a single file.
    pattern = (
        f"{table}/{DATA_FILE_GLOB}" if isinstance(source, Dataset) else f"{{{source}}}"
    )
    path = f"{escape_glob(str(data_dir))}/{pattern}"
    empty_df = create_empty_raw(spark, table)
    if source == f"{table}.csv":
        return csv_lines.require_valid_records(
            csv_lines.validate_files(spark, path, RAW_SCHEMAS[table], reader)
        )
    has_files = (
        isinstance(source, Dataset)
        or spark.read.schema(empty_df.schema).parquet(path).inputFiles()
    )
    static_df = read_raw(spark, data_dir, table) if has_files else empty_df
    raise_on_schema_errors({table: find_type_errors(static_df, table)})
    return (
        reader.schema(static_df.schema)
        .parquet(path)
        .withColumn(_SOURCE_FILE_COLUMN, F.col("_metadata.file_path"))
    )


def validate_micro_batch(
    batch_df: DataFrame, optional_columns: tuple[str, ...] = ("Remarks",)
) -> DataFrame:
    """Return the rows of a `stream_raw` micro-batch, raising if a source file is missing a required column.

    Spark reads a missing column as nulls, so only files with an all-null required column need a schema check.
    """
    if _SOURCE_FILE_COLUMN not in batch_df.columns:
        return batch_df
    required = [
        name
        for name in batch_df.columns
        if name not in (_SOURCE_FILE_COLUMN, *optional_columns)
    ]
    min_non_null_count = F.array_min(
        F.array(*[F.count(column(name)) for name in required])
    )
    counts = batch_df.groupBy(_SOURCE_FILE_COLUMN).agg(
        min_non_null_count.alias("least")
    )
    files_to_check = [unquote(file) for file, _ in counts.filter("least = 0").collect()]
    read = batch_df.sparkSession.read.parquet
    raise_on_schema_errors(
        {
            file: find_missing_columns(read(escape_glob(file)), required)
            for file in files_to_check
        }
    )
    return batch_df.drop(_SOURCE_FILE_COLUMN)


def create_empty_raw(spark: SparkSession, table: str) -> DataFrame:
    """Create an empty DataFrame with the table's declared schema."""
    return spark.range(0).select(
        *[
            F.lit(None).cast(dtype).alias(name)
            for name, dtype in RAW_SCHEMAS[table].items()
        ]
    )


def fingerprint(spark: SparkSession, data_dir: str, table: str) -> str | None:
    """Return a metadata-only fingerprint for detecting changes to a raw table, or ``None`` if it does not exist."""
    name = _find_source_name(spark, data_dir, table)
    if name is None:
        return Dataset(spark, f"{data_dir}/{table}").version()
    if file_metadata := Folder(spark, data_dir).describe_file(name):
        return file_metadata
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(escape_glob(f"{data_dir}/{name}"))
    )
    count, digest = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count} files, digest {digest}"
