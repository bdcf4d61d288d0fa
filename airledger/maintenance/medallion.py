"""End-to-end medallion pipeline: four raw tables, four clean datasets and one enriched dataset."""

import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger import __version__
from airledger.cleaning import airports, carriers, flights, planes
from airledger.cleaning.enrich import Dimensions, enrich_by_period
from airledger.functions.clock import micros_to_date
from airledger.operators.columns import column, raise_on_schema_errors, union_by_name
from airledger.schema import FLIGHT_KEY
from airledger.session import run_concurrently
from airledger.sources.datasets import BY_MONTH, Dataset
from airledger.sources.raw import fingerprint, read_raw

logger = logging.getLogger(__name__)

ENRICHED = "flights_enriched"

# Maps each clean dataset to its raw source table.
SOURCES = {
    "clean_flights": "raw_flights",
    "clean_airports": "raw_airports",
    "clean_carriers": "raw_carriers",
    "clean_planes": "raw_planes",
}

KEYS = {
    "clean_airports": ["iata"],
    "clean_carriers": ["carrier_code"],
    "clean_planes": ["TailNum"],
    "clean_flights": FLIGHT_KEY,
    ENRICHED: FLIGHT_KEY,
}


def read_validated_raw_tables(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    """Read and validate the four raw tables, reporting all schema errors in a single exception."""
    tables = SOURCES.values()
    raw_tables = dict(
        zip(tables, run_concurrently(spark, partial(read_raw, spark, data_dir), tables))
    )
    validators = {
        "raw_flights": flights,
        "raw_airports": airports,
        "raw_planes": planes,
    }
    raise_on_schema_errors(
        {
            table: validator.layout_faults(raw_tables[table])
            for table, validator in validators.items()
        }
    )
    return raw_tables


def describe_raw_inputs(
    spark: SparkSession, data_dir: str, name: str, as_of: date | None = None
) -> list | None:
    """Return a fingerprint of all inputs to a clean table, or ``None`` if its raw table is missing."""
    file_fingerprint = fingerprint(spark, data_dir, SOURCES[name])
    year = (as_of or datetime.now(timezone.utc)).year
    return file_fingerprint and (
        [file_fingerprint, year] if name == "clean_planes" else [file_fingerprint]
    )


def _publish_if_stale(
    dataset: Dataset, inputs: list, build_df: Callable[[], DataFrame]
) -> None:
    metadata = {"inputs": inputs, "built_by": __version__}
    if dataset.notes() == metadata:
        logger.info("%s is up to date", dataset.path)
    else:
        dataset.publish(build_df(), metadata)


def _raw_month_index(raw_df: DataFrame) -> Column:
    flight_date = micros_to_date(column(raw_df.columns[0]))
    return F.year(flight_date) * 12 + F.month(flight_date) - 1


def _compute_month_digests(raw_df: DataFrame) -> dict[str, str]:
    """Return a digest of each month's raw records for change detection. Scans the records without shuffling them."""
    # xxhash64 skips nulls, so add null flags to capture which columns were null.
    digest = F.xxhash64("*", *[F.isnull(column(name)) for name in raw_df.columns])
    row_digests = raw_df.select(
        _raw_month_index(raw_df).alias("month"), digest.alias("digest")
    ).filter("month IS NOT NULL")
    monthly_stats = (
        row_digests.groupBy("month")
        .agg(F.count("*"), F.bit_xor("digest"), F.sum(F.shiftright("digest", 40)))
        .collect()
    )
    return {
        BY_MONTH.period(month // 12, month % 12 + 1): str(stats)
        for month, *stats in monthly_stats
    }


def _find_changed_months(
    dataset: Dataset, metadata: dict, same: Sequence[str]
) -> set[str] | None:
    """Return the months whose digests differ from the stored ones.

    Returns ``None``, meaning a full rebuild, if digests are missing or any metadata entry named in ``same`` has changed.
    """
    stored_metadata = dataset.notes()
    is_comparable = stored_metadata.get("months") and metadata.get("months")
    if not is_comparable or any(
        stored_metadata.get(name) != metadata.get(name) for name in same
    ):
        return None
    return {
        month
        for month, _ in stored_metadata["months"].items() ^ metadata["months"].items()
    }


def _build_clean_flights(dataset: Dataset, inputs: list, raw_df: DataFrame) -> None:
    metadata = {
        "inputs": inputs,
        "built_by": __version__,
        "layout": raw_df.schema.simpleString(),
    }
    if metadata.items() <= dataset.notes().items():
        logger.info("%s is up to date", dataset.path)
        return
    clean = partial(flights.clean_flights, by_date=True)
    if not dataset.exists():
        # The initial load has no digests to compare against, so clean and compute digests concurrently.
        steps = [
            lambda: dataset.publish(clean(raw_df), metadata, regroup=False),
            lambda: _compute_month_digests(raw_df),
        ]
        dataset.annotate(
            {"months": run_concurrently(dataset.spark, lambda step: step(), steps)[1]}
        )
        return
    metadata["months"] = _compute_month_digests(raw_df)
    if (
        changed_months := _find_changed_months(
            dataset, metadata, same=["built_by", "layout"]
        )
    ) is None:
        dataset.publish(clean(raw_df), metadata, regroup=False)
    else:
        month_filter = _raw_month_index(raw_df).isin(
            [
                year * 12 + month - 1
                for year, month in map(BY_MONTH.position, changed_months)
            ]
        )
        dataset.replace_periods(
            clean(raw_df.filter(month_filter)), changed_months, metadata, regroup=False
        )


def _build_enriched(datasets: dict[str, Dataset], dimensions: Dimensions) -> None:
    clean_flights = datasets["clean_flights"]
    enriched = datasets[ENRICHED]
    input_versions = {name: datasets[name].notes()["inputs"] for name in SOURCES}
    metadata = {"built_from": input_versions, "built_by": __version__}
    if metadata.items() <= enriched.notes().items():
        logger.info("%s is up to date", enriched.path)
        return
    metadata = (
        clean_flights.notes()
        | metadata
        | {"dimensions": input_versions | {"clean_flights": None}}
    )
    changed_months = _find_changed_months(
        enriched,
        metadata,
        same=["built_by", "layout", "dimensions", "has_own_carriers"],
    )
    enriched_df = enrich_by_period(
        clean_flights.read(changed_months), dimensions, BY_MONTH
    )
    if changed_months is None:
        enriched.publish(enriched_df, metadata, regroup=False)
    else:
        enriched.replace_periods(enriched_df, changed_months, metadata, regroup=False)


def build(
    spark: SparkSession, data_dir: str, output_dir: str, as_of: date | None = None
) -> DataFrame:
    """Build the five datasets and return the input row, output row and distinct key counts of each.

    Each dataset records its inputs and is skipped if they are unchanged. An interrupted run can
    therefore resume, and new data rebuilds only the datasets that depend on it. Flights are
    partitioned by month, and only months whose raw records changed are cleaned and enriched again.
    """
    as_of = as_of or datetime.now(timezone.utc).date()
    raw_tables = read_validated_raw_tables(spark, data_dir)
    datasets = {
        name: Dataset(
            spark, f"{output_dir}/{name}", BY_MONTH if "flights" in name else None
        )
        for name in KEYS
    }
    cleaners = {
        "clean_airports": airports.clean_airports,
        "clean_carriers": carriers.clean_carriers,
        "clean_planes": partial(planes.clean_planes, as_of=as_of),
    }

    def build_clean_dataset(name: str) -> DataFrame:
        inputs = describe_raw_inputs(spark, data_dir, name, as_of)
        if name in cleaners:
            _publish_if_stale(
                datasets[name],
                inputs,
                lambda: cleaners[name](raw_tables[SOURCES[name]]),
            )
        else:
            _build_clean_flights(datasets[name], inputs, raw_tables[SOURCES[name]])
        return datasets[name].read()

    clean_tables = dict(
        zip(SOURCES, run_concurrently(spark, build_clean_dataset, SOURCES))
    )
    _build_enriched(
        datasets,
        Dimensions(
            clean_tables["clean_airports"],
            clean_tables["clean_carriers"],
            clean_tables["clean_planes"],
        ),
    )

    inputs = {name: raw_tables[table] for name, table in SOURCES.items()} | {
        ENRICHED: clean_tables["clean_flights"]
    }
    return _count_rows_by_dataset(
        inputs, clean_tables | {ENRICHED: datasets[ENRICHED].read()}
    )


def _count_rows_by_dataset(
    inputs: dict[str, DataFrame], outputs: dict[str, DataFrame]
) -> DataFrame:
    count_dfs = []
    for name, key_columns in KEYS.items():
        label = F.lit(name).alias("dataset")
        keys = outputs[name].select(*key_columns)
        # Flight keys are nearly unique, so partial aggregation would spill without reducing the shuffle.
        key_counts = (
            (
                keys.repartitionByRange(*key_columns)
                if key_columns == FLIGHT_KEY
                else keys
            )
            .groupBy(*key_columns)
            .count()
        )
        count_dfs.append(inputs[name].agg(label, F.count("*").alias("rows_in")))
        count_dfs.append(
            key_counts.agg(
                label,
                F.sum("count").alias("rows_out"),
                F.count("*").alias("distinct_keys"),
            )
        )
    totals = [
        F.sum(F.zeroifnull(name)).alias(name)
        for name in ("rows_in", "rows_out", "distinct_keys")
    ]
    return union_by_name(count_dfs).groupBy("dataset").agg(*totals)
