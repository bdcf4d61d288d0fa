"""Test helpers for comparing results and inspecting query plans."""

import contextlib
import io

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airledger.operators.sizing import BROADCAST_LIMIT_SETTING
from airledger.plans.statements import build_statement
from airledger.schema import AUDIT_COLUMN
from tests.tables import SCHEMAS

# Settings that force small test tables through the code paths used for large ones.
NO_BROADCASTS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
KEEP_SMALL_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def run_statement(name, data_dir):
    """Run the named SQL statement in DuckDB and return the result as an Arrow table."""
    return run_sql(build_statement(name), data_dir)


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_table(table):
    floats_last = sorted(table.schema, key=lambda field: field.type == "double")
    return table.sort_by([(field.name, "ascending") for field in floats_last])


def _mismatch_mask(values, expected):
    """Return a boolean mask of mismatches, using null-safe equality and a tolerance for floats."""
    if values.type == "double":
        differs = pa.array(
            ~np.isclose(
                values.to_numpy(),
                expected.to_numpy(),
                rtol=1e-12,
                atol=1e-12,
                equal_nan=True,
            )
        )
    else:
        differs = pc.not_equal(values, expected).fill_null(False)
    return pc.or_(differs, pc.xor(values.is_null(), expected.is_null()))


def assert_same_rows(df, expected):
    """Assert that a DataFrame has the Arrow table's schema and rows, ignoring row order and the audit column."""
    actual = df.drop(AUDIT_COLUMN).toArrow()
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows in place of {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        index = pc.index(_mismatch_mask(actual[name], expected[name]), True).as_py()
        assert (
            index < 0
        ), f"{name}: {actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"


def collect_sorted_rows(df, *columns):
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns or df.columns)
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_physical_plan(df):
    """Return the physical plan as text. Once the DataFrame has been collected, this is the final executed plan."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_files_read(df):
    """Run a query and return the number of files scanned. The query must not contain a shuffle."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numFiles")
        .value()
    )


@contextlib.contextmanager
def settings(spark, values):
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
