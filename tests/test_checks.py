"""Test that ``assert_same_rows``, which most other tests rely on, detects mismatches."""

import pyarrow as pa
import pytest

from tests.checks import assert_same_rows

ROWS = {"name": ["a", "a", None], "share": [0.5, None, 0.25]}


@pytest.fixture(scope="module")
def result(spark):
    return spark.createDataFrame(pa.table(ROWS))


def test_ignores_row_order_and_rounding_error(result):
    assert_same_rows(
        result, pa.table({"name": [None, "a", "a"], "share": [0.25 + 1e-15, 0.5, None]})
    )


@pytest.mark.parametrize(
    "changed",
    [
        {"name": ["a", "b", None]},
        {"name": ["a", "a", "z"]},
        {"share": [0.5001, None, 0.25]},
        {"share": [0.5, float("nan"), 0.25]},
        {"share": [0.25, None, 0.5]},
        {"share": pa.array([0.5, None, 0.25], pa.float32())},
        {"name": ["a", None], "share": [0.5, 0.25]},
    ],
)
def test_detects_value_type_and_row_count_mismatches(result, changed):
    with pytest.raises(AssertionError):
        assert_same_rows(result, pa.table(ROWS | changed))
