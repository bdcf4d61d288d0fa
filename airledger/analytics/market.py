"""Market share by flight count. These analyses require only the flight key columns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.analytics.common import flight_month, has_valid_route
from airledger.cleaning.enrich import CARRIER
from airledger.functions.text import has_text


def carrier_market_share(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Compute each carrier's flight count and share of all flights, including null and unmatched carriers."""
    counts = flights.groupBy("Carrier").agg(F.count("*").alias("flights"))
    share = F.col("flights") / counts.agg(F.sum("flights")).scalar()
    return CARRIER.follow(counts, carriers).select(
        "Carrier", "CarrierName", "flights", share.alias("share")
    )


def market_share_trend(flights: DataFrame) -> DataFrame:
    """Compute each carrier's monthly share and rank, along with its share one month and one year earlier.

    A prior share is 0 if only other carriers flew in that month, and null if the month has no flights.
    """
    month_window = Window.partitionBy("month_start")
    counts = flights.groupBy(flight_month(), "Carrier").agg(
        F.count("*").alias("flights")
    )
    trend = counts.withColumns(
        {
            "share": F.col("flights") / F.sum("flights").over(month_window),
            "share_rank": F.rank().over(month_window.orderBy(F.desc("flights"))),
        }
    )
    carrier_window = Window.partitionBy("Carrier").orderBy(
        F.year("month_start") * 12 + F.month("month_start")
    )
    totals = counts.groupBy("month_start").agg(F.sum("flights").alias("month_flights"))
    for name, lag_months in (("share_prior_month", 1), ("share_prior_year", 12)):
        prior_totals = totals.select(
            F.add_months("month_start", lag_months).alias("later_month"),
            "month_flights",
        )
        prior_share = F.coalesce(
            F.max("share").over(carrier_window.rangeBetween(-lag_months, -lag_months)),
            F.lit(0.0),
        )
        trend = (
            trend.join(
                prior_totals,
                F.col("month_start").eqNullSafe(F.col("later_month")),
                "left",
            )
            .withColumn(name, F.when(F.col("month_flights") > 0, prior_share))
            .drop(*prior_totals.columns)
        )
    return trend


def route_competition(flights: DataFrame) -> DataFrame:
    """Compute the leading carrier and market concentration per airport pair, combining both directions.

    ``concentration`` is the Herfindahl-Hirschman index (sum of squared carrier shares), 1 for a monopoly.
    """
    airport_pair = [
        F.least("Origin", "Dest").alias("airport_a"),
        F.greatest("Origin", "Dest").alias("airport_b"),
    ]
    counts = (
        flights.filter(has_valid_route() & has_text(F.col("Carrier")))
        .groupBy(*airport_pair, "Carrier")
        .count()
    )
    total = F.sum("count")
    return counts.groupBy("airport_a", "airport_b").agg(
        total.alias("flights"),
        F.count("*").alias("carriers"),
        F.min_by("Carrier", F.struct(-F.col("count"), "Carrier")).alias("leader"),
        (F.max("count") / total).alias("leader_share"),
        (F.sum(F.pow("count", 2)) / F.pow(total, 2)).alias("concentration"),
    )
