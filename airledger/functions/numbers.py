"""Exact integer division, since ``Column`` division converts integers to doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def div_toward_zero(value: Column, divisor: int) -> Column:
    """Divide and truncate toward zero, returning a bigint: -90 divided by 60 gives -1."""
    return F.call_function("div", value, F.lit(divisor))


def floor_to(value: Column, step: int) -> Column:
    """Round down to a multiple of ``step``, returning a bigint."""
    return value.cast("bigint") - F.pmod(value, F.lit(step))


def div_floor(value: Column, divisor: int) -> Column:
    """Divide and round down, returning a bigint: -90 divided by 60 gives -2."""
    return div_toward_zero(floor_to(value, divisor), divisor)
