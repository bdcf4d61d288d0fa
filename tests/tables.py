"""Helpers for building raw test tables. All codes and names are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from airledger.schema import RAW_SCHEMAS

DAY_MICROS = 86_400_000_000

# Midnight on 1899-12-30, the base date the feeds use for time-of-day values.
CLOCK_ZERO = -2_209_161_600_000_000

SCHEMAS = RAW_SCHEMAS

CLOCK_EPOCH_MICROS = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def date_micros(date_str):
    """Convert an ISO date to epoch microseconds, as stored in the feeds."""
    return (date.fromisoformat(date_str) - date(1970, 1, 1)).days * DAY_MICROS


def clock_micros(time_str):
    """Convert ``HH:MM`` or ``HH:MM:SS`` to epoch microseconds on the feeds' base date."""
    hours, minutes, seconds = map(int, [*time_str.split(":"), 0][:3])
    return CLOCK_ZERO + ((hours * 60 + minutes) * 60 + seconds) * 1_000_000


def report(on="2024-03-01", leaves="08:00", **overrides):
    """Build a valid row for the main feed, with optional column overrides."""
    return {
        "Year_Month_Day_Micros": date_micros(on),
        "UniqueCarrier": "Q7",
        "FlightNum": 1,
        "TailNum": "T1",
        "Origin": "AAA",
        "Dest": "BBB",
        "Distance": 300,
        "CRSDepTime": clock_micros(leaves),
        "DepTime": clock_micros(leaves),
        "CRSArrTime": clock_micros(leaves) + 3_600_000_000,
        "ArrTime": clock_micros(leaves) + 3_600_000_000,
        "CRSElapsedTime": 60,
        "DepDelay": "0",
        "ArrDelay": "0",
        **overrides,
    }


def make_message(update_id, updated_at, **overrides):
    """Build a valid status message, with optional column overrides."""
    return report(
        update_id=update_id,
        last_updated_ts_utc=updated_at and datetime.fromisoformat(updated_at),
        **overrides,
    )


def make_arrow_table(table_name, rows):
    schema = pa.schema(
        {
            name: CLOCK_EPOCH_MICROS[data_type]
            for name, data_type in SCHEMAS[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark, table_name, rows):
    """Create a DataFrame from dictionaries using the given raw table's schema."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in SCHEMAS[table_name].items()
    )
    return spark.createDataFrame(make_arrow_table(table_name, rows), schema)


def write_tables(data_dir, **rows_by_table):
    """Write each raw table as a single Parquet file. Omitted tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows_by_table.get(table_name, [])),
            Path(data_dir) / f"{table_name}.parquet",
        )
    return str(data_dir)


def append_raw_file(data_dir, table_name, rows):
    """Add a Parquet file to a raw table stored as a directory and return the file's path."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), path)
    return path
