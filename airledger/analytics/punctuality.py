"""Punctuality metrics for carriers, routes and airports. All medians are exact and ignore nulls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.analytics.common import ARR, BOTH_DELAYS, DEP, flight_month
from airledger.cleaning.airports import deduplicate_airports
from airledger.cleaning.enrich import CARRIER
from airledger.functions.numbers import floor_to
from airledger.operators.histograms import histogram, summarize
from airledger.operators.spans import Spans
from airledger.schema import ON_TIME_MINUTES


def median_delay_by_carrier(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Compute flight counts and median delays per carrier. Null, empty and unmatched carriers keep their own rows."""
    counts = histogram(flights, ["Carrier"], BOTH_DELAYS)
    metrics = {
        "flights": DEP.rows(),
        "median_dep_delay": DEP.median(),
        "median_arr_delay": ARR.median(),
    }
    enriched = CARRIER.follow(summarize(counts, ["Carrier"], **metrics), carriers)
    return enriched.select("Carrier", "CarrierName", *metrics)


def median_delay_by_route(flights: DataFrame) -> DataFrame:
    """Compute flight counts and median delays per one-way route, with the sample size of each median."""
    route_keys = ["Origin", "Dest"]
    return summarize(
        histogram(flights, route_keys, BOTH_DELAYS),
        route_keys,
        flights=DEP.rows(),
        dep_delay_count=DEP.known(),
        arr_delay_count=ARR.known(),
        median_dep_delay=DEP.median(),
        median_arr_delay=ARR.median(),
    )


def punctuality_summary(flights: DataFrame) -> DataFrame:
    """Compute punctuality metrics per month and carrier. A null delay counts as neither on time nor late."""
    keys = ["month_start", "Carrier"]
    counts = histogram(
        flights.select("*", flight_month()),
        keys,
        BOTH_DELAYS,
        {"grounded": F.isnull("ActualDepTime")},
    )
    metrics = {"flights": DEP.rows(), "not_departed": DEP.total("grounded")}
    for direction, delay in (("dep", DEP), ("arr", ARR)):
        metrics[f"{direction}_delay_missing"] = delay.missing()
        metrics[f"mean_{direction}_delay"] = delay.mean()
        metrics[f"median_{direction}_delay"] = delay.median()
        metrics[f"{direction}_on_time_share"] = delay.share_up_to(ON_TIME_MINUTES)
    return summarize(counts, keys, **metrics)


def airport_map_metrics(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return every airport in the dimension with its coordinates, and flight counts and median delays by direction."""
    unpivoted = flights.selectExpr(
        f"stack(2, Origin, '{DEP.name}', DepDelay, Dest, '{ARR.name}', ArrDelay) AS (iata, measure, value)"
    )
    counts = unpivoted.groupBy("iata", "measure", "value").agg(
        F.count("*").alias("weight")
    )
    traffic = summarize(
        counts,
        ["iata"],
        departures=DEP.rows(),
        arrivals=ARR.rows(),
        median_dep_delay=DEP.median(),
        median_arr_delay=ARR.median(),
    )
    locations = deduplicate_airports(airports).select(
        "iata", "airport", "latitude", "longitude"
    )
    return locations.join(traffic, "iata", "left").fillna(0, ["departures", "arrivals"])


def delay_histogram(flights: DataFrame, bucket_minutes: int = 15) -> DataFrame:
    """Bucket arrival delays per carrier, with each bucket's lower bound ``delay_from``, share and cumulative share."""
    bucket = floor_to(F.col("ArrDelay"), bucket_minutes).alias("delay_from")
    buckets = (
        flights.filter(F.isnotnull("ArrDelay"))
        .groupBy("Carrier", bucket)
        .agg(F.count("*").alias("flights"))
    )
    carrier_window = Window.partitionBy("Carrier")
    total = F.sum("flights").over(carrier_window)
    running_total = F.sum("flights").over(carrier_window.orderBy("delay_from"))
    return buckets.withColumns(
        {"share": F.col("flights") / total, "cumulative_share": running_total / total}
    )


def delay_by_weekday_hour(flights: DataFrame) -> DataFrame:
    """Build a dense 168-cell delay heat map by scheduled departure weekday (Sunday is 1) and hour."""
    keys = {
        "DayOfWeek": F.dayofweek(F.col("ScheduledDepTime").cast("date")),
        "dep_hour": F.hour("ScheduledDepTime"),
    }
    metrics = summarize(
        histogram(flights.withColumns(keys), list(keys), [DEP.name]),
        list(keys),
        flights=DEP.rows(),
        median_dep_delay=DEP.median(),
        late_share=DEP.share_above(ON_TIME_MINUTES),
    )
    hours_of_week = flights.sparkSession.range(7 * 24, numPartitions=1)
    grid = hours_of_week.selectExpr(
        "int(id div 24 + 1) AS DayOfWeek", "int(id % 24) AS dep_hour"
    )
    return grid.join(metrics, list(keys), "left").fillna(0, ["flights"])


def rolling_airport_punctuality(flights: DataFrame) -> DataFrame:
    """Compute trailing 7-day punctuality, including the current day, for each airport and day with departures.

    The window slides over daily histograms, so the median is over individual flights, not daily
    aggregates. Day numbers are negated, which turns a forward-looking span into a trailing window.
    """
    week = Spans(7, time="days_back")
    keys = ["Origin"]
    daily_counts = histogram(
        flights.filter(F.isnotnull("Origin")), ["Origin", "FlightDate"], [DEP.name]
    )
    blocks = week.in_blocks(
        daily_counts.withColumn("days_back", -F.unix_date("FlightDate").cast("bigint"))
    )

    week_window = week.frame(keys)
    day_window = week.in_order(keys).rangeBetween(Window.currentRow, Window.currentRow)
    weight = F.col("weight")
    on_time_count = F.sum(
        F.when(F.col("value") <= ON_TIME_MINUTES, weight).otherwise(0)
    ).over(week_window)
    metrics = {
        "flights": F.sum(weight).over(day_window),
        "flights_7d": F.sum(weight).over(week_window),
        "median_dep_delay_7d": F.percentile("value", 0.5, weight).over(week_window),
        "on_time_share_7d": on_time_count
        / F.sum(F.when(F.isnotnull("value"), weight)).over(week_window),
    }
    is_day_start = (
        ~F.lag("days_back").over(week.in_order(keys)).eqNullSafe(F.col("days_back"))
    )
    days = blocks.withColumns({**metrics, "opens_day": is_day_start}).filter(
        F.col("opens_day") & week.is_original()
    )
    return days.select("Origin", "FlightDate", *metrics)
