"""Strict, line-by-line CSV parsing.

Spark's CSV reader silently repairs misplaced quotes and does not report why it rejected a line. This module
validates each line independently, using non-backtracking regular expressions that run in the JVM. An
unclosed quote therefore invalidates only one line, and large files can be split across tasks.
"""

import csv
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

OK = "ok"
BAD_SHAPE = "bad_shape"
BAD_NUMBER = "bad_number"

# Values treated as null in numeric columns.
MISSING_NUMBERS = ["", "NA"]

_FIELD_PATTERN = r'(?>"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"(?i)\A(?:[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|inf|infinity)|nan)\z",
}
# Make Spark's CSV reader treat each line as a single value, while still validating and skipping each file's header.
_WHOLE_LINE_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "sep": "\ufffe\uffff",
    "quote": "",
    "escape": "",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into ``line_id`` (unique within this read), ``file_name`` and ``line_text`` columns."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line_text"),
    )


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"), fields
    )


def _unquote_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape inner ones. Unquoted empty fields become null."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(field != "", field)


def _cast_field(value: Column, dtype: str) -> Column:
    return (
        F.when(value.rlike(_TYPE_PATTERNS[dtype]), value.try_cast(dtype))
        if dtype in _TYPE_PATTERNS
        else value.try_cast(dtype)
    )


def validate_lines(lines_df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Validate each ``line_text``, adding a ``status`` and a parsed ``record`` struct (null unless ``ok``).

    * ``bad_shape``: misplaced quotes or the wrong number of fields;
    * ``bad_number``: a non-string column has a value that cannot be parsed or overflows its type.
    """
    # Unquote in one transform rather than per column to keep the generated code small enough for the JVM to compile.
    split_df = lines_df.withColumn(
        "_fields", F.transform(_split_fields(F.col("line_text")), _unquote_field)
    )
    raw_values = {name: F.get("_fields", index) for index, name in enumerate(schema)}
    record = F.struct(
        *[
            _cast_field(raw_values[name], dtype).alias(name)
            for name, dtype in schema.items()
        ]
    )
    non_string_columns = [name for name, dtype in schema.items() if dtype != "string"]
    cast_errors = [
        F.isnull(F.col("record")[name]) & ~raw_values[name].isin(MISSING_NUMBERS)
        for name in non_string_columns
    ]
    is_malformed = ~F.array_size("_fields").eqNullSafe(len(schema))
    has_cast_error = F.exists(F.array(F.lit(False), *cast_errors), lambda error: error)
    status = (
        F.when(is_malformed, BAD_SHAPE).when(has_cast_error, BAD_NUMBER).otherwise(OK)
    )
    validated_df = split_df.withColumn("record", record).withColumn("status", status)
    return validated_df.select(
        *lines_df.columns,
        "status",
        F.when(F.col("status") == OK, F.col("record")).alias("record"),
    )


def parse_lines(lines_df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Run `validate_lines` on standalone lines, flatten the records and convert empty strings to null.

    Null lines, empty lines and headers are skipped.
    """
    validated_df = validate_lines(
        lines_df.filter(~F.col("line_text").isin("", ",".join(schema))), schema
    )
    empty_to_null = {
        name: F.nullif(name, F.lit(""))
        for name, dtype in schema.items()
        if dtype == "string"
    }
    return validated_df.select(*lines_df.columns, "status", "record.*").withColumns(
        empty_to_null
    )


def validate_files(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    reader: DataFrameReader | DataStreamReader | None = None,
) -> DataFrame:
    """Return the ``file_name`` and `validate_lines` result for each non-blank line. All files must share a header.

    Column names come from the header. Types are looked up case-insensitively in ``column_types``
    and default to string.
    """
    first_row = spark.read.text(path).filter(F.trim("value") != "").first()
    header = first_row.value if first_row else ",".join(column_types)
    declared_types = {name.lower(): dtype for name, dtype in column_types.items()}
    schema = {
        name: declared_types.get(name.lower(), "string")
        for name in next(csv.reader([header]))
    }
    lines_df = (
        (reader or spark.read)
        .schema(StructType().add(header, "string"))
        .options(**_WHOLE_LINE_OPTIONS)
        .csv(path)
    )
    return validate_lines(
        lines_df.select("_metadata.file_name", "*").toDF("file_name", "line_text"),
        schema,
    )


def require_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the records from `validate_files`. Reading an invalid line raises an error that includes its text."""
    error_message = F.format_string(
        "%s in %s: %.200s", "status", "file_name", "line_text"
    )
    record_or_error = F.when(F.col("status") == OK, F.array("record")).otherwise(
        F.raise_error(error_message)
    )
    # A generator stops column pruning from dropping the check and filter pushdown from duplicating the parsing.
    return validated_df.select(F.inline_outer(record_or_error))
