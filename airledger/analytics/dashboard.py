"""Dashboard queries: flight filters, drill-downs and panel metrics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.analytics.common import ARR, DEP, flight_month
from airledger.cleaning.enrich import CARRIER, DEST, ORIGIN, Dimensions
from airledger.functions.clock import date_between
from airledger.operators.columns import union_by_name
from airledger.operators.histograms import Measure, summarize
from airledger.operators.joins import join_dimension
from airledger.schema import ON_TIME_MINUTES

DRILL_LEVELS = ["Carrier", "Origin", "Dest"]

_TAIL = Measure("TailNum")


@dataclass(frozen=True)
class Selection:
    """User-selected filters. A ``None`` filter matches all rows; a null code never matches an active filter."""

    carriers: Sequence[str] | None = None
    origins: Sequence[str] | None = None
    destinations: Sequence[str] | None = None
    tails: Sequence[str] | None = None
    first_date: date | None = None
    last_date: date | None = None

    def passes(self) -> Column:
        """Build the combined filter predicate for clean or enriched flights. Both date bounds are inclusive."""
        filters = {
            "Carrier": self.carriers,
            "Origin": self.origins,
            "Dest": self.destinations,
            "TailNum": self.tails,
        }
        condition = date_between(F.col("FlightDate"), self.first_date, self.last_date)
        for name, codes in filters.items():
            if codes is not None:
                condition &= F.col(name).isin(
                    [codes] if isinstance(codes, str) else list(codes)
                )
        return condition

    def apply(self, flights: DataFrame) -> DataFrame:
        """Return the flights that match all filters."""
        return flights.filter(self.passes())


def _build_partial_aggregates(flights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build both delay histograms and one row per ``tail`` for each key. Counts are additive across groups."""
    stack_args = f"'{DEP.name}', DepDelay, null, '{ARR.name}', ArrDelay, null, '{_TAIL.name}', null, TailNum"
    unpivoted = flights.selectExpr(
        *keys, "ActualDepTime", f"stack(3, {stack_args}) AS (measure, value, tail)"
    )
    count_aggs = F.count("*").alias("weight"), F.count_if(
        F.isnull("ActualDepTime")
    ).alias("grounded")
    return unpivoted.groupBy(*keys, "measure", "value", "tail").agg(*count_aggs)


def _summarize_partial_aggregates(
    partials: DataFrame, keys: Sequence[str], **metrics: Column
) -> DataFrame:
    """Compute ``flights``, ``aircraft`` and the given metrics per key. Tails are counted before the per-group sort."""
    sum_aggs = [F.sum(name).alias(name) for name in ("weight", "grounded")]
    merged = partials.groupBy(*keys, "measure", "value", "tail").agg(*sum_aggs)
    counts = merged.groupBy(*keys, "measure", "value").agg(
        *sum_aggs, F.count("tail").alias("tails")
    )
    return summarize(
        counts, keys, flights=DEP.rows(), aircraft=_TAIL.total("tails"), **metrics
    )


def drilldown(flights: DataFrame) -> DataFrame:
    """Compute volume and on-time performance overall (depth 0) and by carrier (1), origin (2) and route (3).

    Flights are scanned once and aggregated at the finest grain; only those partial aggregates are rolled up.
    """
    keys = ["depth", *DRILL_LEVELS]
    depth = F.col("depth")
    exploded = _build_partial_aggregates(flights, DRILL_LEVELS).withColumn(
        "depth", F.explode(F.lit(list(range(len(DRILL_LEVELS) + 1))))
    )
    level_cols = {
        name: F.when(depth > level, F.col(name))
        for level, name in enumerate(DRILL_LEVELS)
    }
    metrics = {
        "median_dep_delay": DEP.median(),
        "median_arr_delay": ARR.median(),
        "on_time_share": ARR.share_up_to(ON_TIME_MINUTES),
    }
    parent_keys = [
        F.when(depth > level + 1, F.col(name))
        for level, name in enumerate(DRILL_LEVELS[:-1])
    ]
    share = F.col("flights") / F.sum("flights").over(
        Window.partitionBy("depth", *parent_keys)
    )
    summary = _summarize_partial_aggregates(
        exploded.withColumns(level_cols), keys, **metrics
    )
    return summary.select(
        *keys, "flights", share.alias("share_of_parent"), "aircraft", *metrics
    )


def build_dashboard_panels(
    flights: DataFrame, dimensions: Dimensions, selections: Mapping[str, Selection]
) -> DataFrame:
    """Compute volume, share, fleet and on-time metrics per selection: overall and by carrier, origin, dest and month.

    All selections and panels are computed in a single scan of the flights.
    """
    keys = ["selection", "panel", "code", "month_start"]
    links = (CARRIER, ORIGIN, DEST)
    matches = F.array(
        *[F.when(selection.passes(), name) for name, selection in selections.items()]
    ).cast("array<string>")
    selected = flights.select(
        "*", flight_month(), F.explode(matches).alias("selection")
    ).filter("selection IS NOT NULL")
    stack_args = ", ".join(f"'{link.name}', {link.code}, null" for link in links)
    panel_expr = f"stack({len(links) + 1}, {stack_args}, 'month', null, month_start) AS (panel, code, month_start)"
    partials = _build_partial_aggregates(
        selected.selectExpr(
            "selection", panel_expr, "TailNum", "ActualDepTime", "DepDelay", "ArrDelay"
        ),
        keys,
    )

    # Reuse the carrier panel's partial aggregates to compute the total panel.
    panels = F.explode(
        F.expr(f"if(panel = '{CARRIER.name}', array(panel, 'total'), array(panel))")
    )
    with_total = partials.withColumn("panel", panels).withColumn(
        "code", F.expr("if(panel = 'total', null, code)")
    )
    metrics = {
        "not_departed": DEP.total("grounded"),
        "median_dep_delay": DEP.median(),
        "median_arr_delay": ARR.median(),
        "dep_on_time_share": DEP.share_up_to(ON_TIME_MINUTES),
        "arr_on_time_share": ARR.share_up_to(ON_TIME_MINUTES),
    }
    objects = dimensions.as_objects()
    labels = union_by_name(
        link.entries(objects.target_of(link), link.labels)
        .toDF("code", "label")
        .withColumn("panel", F.lit(link.name))
        for link in links
    )
    share = F.col("flights") / F.sum("flights").over(
        Window.partitionBy("selection", "panel")
    )
    labelled = join_dimension(
        _summarize_partial_aggregates(with_total, keys, **metrics),
        labels,
        ["panel", "code"],
    )
    return labelled.select(
        *keys, "label", "flights", "aircraft", share.alias("share"), *metrics
    )
