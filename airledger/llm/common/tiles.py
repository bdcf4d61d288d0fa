"""Pairwise comparisons within buckets of any size, split into tiles of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.kernels.arrays import run_bounds
from airledger.operators.joins import prepare_for_skew_join

TILE_KEY = ["route", "leader", "row_part", "column_part"]
TILE_SCHEMA = "route int, leader long, row_part long, column_part long, part long"


def drop_singleton_buckets(
    postings: DataFrame, bucket_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Drop buckets with a single posting, and add the bucket size (``members``) and minimum id (``leader``).

    Buckets are keyed by the integer column ``route`` and ``bucket_cols``. ``id_col`` must be
    an integer column that is unique within a route.
    """
    keys = ["route", *bucket_cols]
    bucket_stats = postings.groupBy(*keys).agg(
        F.count("*").alias("members"), F.min(id_col).alias("leader")
    )
    return postings.join(
        prepare_for_skew_join(bucket_stats.filter("members > 1")), keys
    )


def assign_tiles(postings: DataFrame, id_col: str, part_rows: int) -> DataFrame:
    """Assign the output of `drop_singleton_buckets` to tiles, so that every pair in a bucket shares a tile.

    A large bucket is hash-partitioned into parts of about ``part_rows`` rows, with one tile for each pair
    of parts and one for each part on its own. The ``TILE_KEY`` columns identify the tile, and ``part``
    identifies which of its parts a row belongs to.
    """
    with_part_count = postings.withColumn(
        "parts", F.ceil(F.col("members") / part_rows)
    ).drop("members")
    partitioned = with_part_count.withColumn(
        "part", F.pmod(F.xxhash64(id_col), F.col("parts"))
    )
    replicated = partitioned.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    tile_coords = {
        "row_part": F.least("part", "partner"),
        "column_part": F.greatest("part", "partner"),
    }
    return replicated.withColumns(tile_coords).drop("parts", "partner")


def tile_bounds(table: pa.Table) -> np.ndarray:
    """Return the tile boundaries in a table sorted by tile key."""
    return run_bounds(*(table[name].to_numpy() for name in TILE_KEY))


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.Table]:
    """Rebatch sorted rows into tables of complete tiles, grouping tiles that start in the same ``batch_size`` rows."""
    remainder = []
    for batch in batches:
        table = pa.Table.from_batches([*remainder, batch]).combine_chunks()
        starts = tile_bounds(table)[:-1]
        offset = 0
        for end in starts[run_bounds(starts // batch_size)[1:-1]].tolist():
            yield table.slice(offset, end - offset)
            offset = end
        remainder = table.slice(offset).to_batches()
    if remainder:
        yield pa.Table.from_batches(remainder)


def map_tiles(
    tiles: DataFrame,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
    batch_size: int = 2048,
) -> DataFrame:
    """Apply ``compare`` to batches of complete tiles. Most tiles are tiny, so each call gets about ``batch_size`` rows."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _align_batches_to_tiles(batches, batch_size):
            yield from compare(table).to_batches()

    return (
        tiles.repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY, "part")
        .mapInArrow(process_partition, schema)
    )
