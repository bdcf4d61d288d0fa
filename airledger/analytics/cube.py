"""Pre-aggregated cube that gives exact delay metrics for any grouping without rescanning the flights.

Monthly or per-route medians cannot be merged, but their underlying histograms can. The cube stores one
histogram per month, carrier and route, so its size scales with the number of routes rather than flights.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.analytics.common import ARR, BOTH_DELAYS, DEP, flight_month
from airledger.operators.histograms import histogram, summarize
from airledger.schema import ON_TIME_MINUTES

CUBE_KEYS = ["month_start", "Carrier", "Origin", "Dest"]


def delay_cube(flights: DataFrame) -> DataFrame:
    """Count flights as ``weight`` per month, carrier, route, delay ``measure`` and ``value``."""
    return histogram(flights.select("*", flight_month()), CUBE_KEYS, BOTH_DELAYS)


def roll_up(cube: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute flight counts, median delays and on-time arrival share, grouped by one or more cube keys."""
    if not keys or not set(keys) <= set(CUBE_KEYS):
        raise ValueError(
            f"cannot group by {list(keys)}; choose among {', '.join(CUBE_KEYS)}"
        )
    return summarize(
        cube.groupBy(*keys, "measure", "value").agg(F.sum("weight").alias("weight")),
        keys,
        flights=DEP.rows(),
        median_dep_delay=DEP.median(),
        median_arr_delay=ARR.median(),
        on_time_share=ARR.share_up_to(ON_TIME_MINUTES),
    )
